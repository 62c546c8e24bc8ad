"""From raw documents to token ids: the stages that prepare a training corpus, in order."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from filingflow.llm.byte_bpe import decode_ids, default_vocabulary, encode_texts
from filingflow.llm.decontamination import find_benchmark_passages
from filingflow.llm.near_dedup import drop_near_duplicates
from filingflow.llm.substring_dedup import remove_repeated_passages
from filingflow.llm.tables import read_table, stored
from filingflow.llm.toxicity import held_out, learn_toxicity, score_toxicity

TOXIC = 0.5


def _with_text(documents: DataFrame, text: str) -> DataFrame:
    """The columns of documents with another text and its length."""
    found = documents.withColumn("text", F.col(text))
    if "n_chars" in found.columns:
        found = found.withColumn("n_chars", F.length("text").cast("long"))
    return found.drop("found")


def reject_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents with a toxicity of 0.5 or more; the model learns from the folder's labelled documents."""
    labels = read_table(spark, sf_dir, "labels").select("doc_id", "toxic").where(~held_out())
    model = learn_toxicity(read_table(spark, sf_dir, "documents"), labels)
    return score_toxicity(docs, model).where(F.col("toxicity") < TOXIC).select(docs.columns)


def drop_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near-duplicates."""
    return drop_near_duplicates(docs).select(docs.columns)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut passages that occur in several places; a document of which nothing is left goes."""
    found = remove_repeated_passages(docs).where("found.n_removed = 0 or found.n_removed < found.n_words")
    return _with_text(found, "found.text").select(docs.columns)


def cut_benchmark_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut passages of the benchmark; a document of which nothing is left goes."""
    found = find_benchmark_passages(docs, read_table(spark, sf_dir, "benchmark"))
    return _with_text(found.where("found.n_hit = 0 or found.n_hit < found.n_words"), "found.text").select(docs.columns)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every document, checked by decoding them."""
    encoded = encode_texts(docs.withColumn("_digest", F.sha2(F.coalesce("text", F.lit("")), 256)), default_vocabulary())
    # Stored in between, so that a task needs one Python worker at a time.
    decoded = decode_ids(stored(encoded.select("doc_id", "_digest", "ids"), "token-ids"), default_vocabulary())
    return decoded.select(
        "doc_id",
        "ids",
        F.floor(F.octet_length("ids") / 4).alias("n_tokens"),
        (F.sha2("text", 256) == F.col("_digest")).alias("decodes"),
    )


STAGES = [
    ("toxicity", reject_toxic),
    ("near_duplicates", drop_copies),
    ("repeated_passages", cut_repeated_passages),
    ("benchmark_passages", cut_benchmark_passages),
    ("byte_bpe", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the folder's documents; each result is written as Parquet and read again."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name)
    return docs
