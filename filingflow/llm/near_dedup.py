"""Near-duplicate texts by order MinHash, verified by a banded alignment.

A sketch of a text is made of the few shingles (runs of words) with the smallest
hashes, kept in text order.  Shingles carry the number of their occurrence, so
repetitions count.  Texts that share a sketch agree in wording and in order.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from filingflow.llm.components import connected_components
from filingflow.llm.tables import quoted, read_table, stored, text_key, unused_name, with_column
from filingflow.llm.words import FOLDED, Words, mix, range_hashes, ranges, split_words, text_slices
from filingflow.session import ship_library

SHINGLE = 5
SIMILARITY = 0.8
# Two texts at similarity 0.8 share one sketch with probability of about 0.8**3;
# all 16 sketches miss such a pair about once in 90,000 times.
SKETCHES = 16
PER_SKETCH = 3
# Members of a bucket are compared with its smallest text id and this many members
# picked at random, anew in each bucket.  Pairs that only share boilerplate meet in
# few buckets, similar ones in about half of theirs, so they also meet by themselves.
RANDOM_LEADERS = 3
# Members that the leaders leave apart are compared in cells of at most about twice as many texts.
BLOCK = 200


def shingles(words: Words, length: int = SHINGLE) -> tuple[np.ndarray, np.ndarray]:
    """Occurrence-labelled shingle hashes of all texts of a slice, and where each text's begin.

    A text of fewer words is one shingle; a text without words has none.
    """
    counts = words.counts()
    lengths = np.where(counts >= length, counts - length + 1, np.minimum(counts, 1))
    starts = ranges(words.first[:-1], lengths)
    bounds = np.concatenate([[0], np.cumsum(lengths)])
    ends = np.minimum(starts + length, np.repeat(words.first[1:], lengths))
    hashes = range_hashes(words.hashes, starts, ends)
    return _label_occurrences(hashes, np.repeat(np.arange(len(counts)), lengths)), bounds


def _label_occurrences(hashes: np.ndarray, texts: np.ndarray) -> np.ndarray:
    """Tell the second, third, ... occurrence of a hash in a text from the first."""
    if not len(hashes):
        return hashes
    order = np.lexsort((hashes, texts))
    ordered, of = hashes[order], texts[order]
    begins = np.concatenate([[True], (ordered[1:] != ordered[:-1]) | (of[1:] != of[:-1])])
    at = np.arange(len(order))
    number = np.empty(len(order), np.uint64)
    number[order] = at - np.maximum.accumulate(np.where(begins, at, 0))
    return np.where(number > 0, mix(hashes + number), hashes)


def order_sketches(hashes: np.ndarray, bounds: np.ndarray, sketches: int = SKETCHES, size: int = PER_SKETCH) -> np.ndarray:
    """One row of sketches per text that has shingles."""
    starts = bounds[:-1][np.diff(bounds) > 0]
    found = np.zeros((len(starts), sketches), np.uint64)
    if not len(starts):
        return found
    n = len(hashes)
    bits = np.uint64(max(n.bit_length(), 1))
    mask = (np.uint64(1) << bits) - np.uint64(1)
    places = np.arange(n, dtype=np.uint64)
    last = np.uint64(2**64 - 1)
    for k in range(sketches):
        factor = np.uint64(2 * int(mix(np.array([k + 1], np.uint64))[0] >> np.uint64(2)) + 1)
        values = (hashes * factor) >> bits << bits | places
        chosen = np.empty((len(starts), size), np.int64)
        for i in range(size):
            lowest = np.minimum.reduceat(values, starts)
            # A text with fewer shingles repeats its last place.
            chosen[:, i] = np.where(lowest == last, n, lowest & mask)
            values[chosen[chosen[:, i] < n, i]] = last
        chosen.sort(axis=1)
        sketch = np.full(len(starts), k, np.uint64)
        labelled = np.append(hashes, np.uint64(0))
        for i in range(size):
            sketch = mix(sketch + labelled[chosen[:, i]])
        found[:, k] = sketch
    return found


def aligned_similarity(a: np.ndarray, b: np.ndarray, least: float = SIMILARITY) -> float:
    """Shared share of two texts' labelled shingles that an alignment keeps in order.

    The alignment is the longest chain of equal shingles whose places rise in both
    texts, so the value is the Jaccard similarity where the order agrees, and less
    where it does not.  Matches outside the band cannot be part of an alignment of
    at least ``least``; where the similarity is lower the result may be too low.
    """
    needed = least * (len(a) + len(b)) / (1 + least)
    _, at_a, at_b = np.intersect1d(a, b, assume_unique=True, return_indices=True)
    if len(at_a) < needed:
        return 0.0
    near = np.abs(at_a - at_b) <= max(len(a), len(b)) - needed + 1
    at_a, at_b = at_a[near], at_b[near]
    path = at_b[np.argsort(at_a)]
    length = len(path)
    if length and (path[1:] < path[:-1]).any():
        ends: list[int] = []
        for place in path.tolist():
            i = bisect_left(ends, place)
            ends[i : i + 1] = [place]
        length = len(ends)
    return length / max(len(a) + len(b) - length, 1)


def _sketch_rows(documents: DataFrame) -> DataFrame:
    """(key, copy, sketches) of texts with words; ``copy`` names the word sequence."""

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, _, data, offsets in text_slices(batch.column("text")):
                words = split_words(data, offsets, FOLDED)
                worded = np.flatnonzero(words.counts())
                if not len(worded):
                    continue
                begin, end = words.first[:-1][worded], words.first[1:][worded]
                copy = np.stack([range_hashes(words.hashes, begin, end, second) for second in (False, True)], axis=1)
                found = order_sketches(*shingles(words))
                width = found.shape[1]
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column("key").take(pa.array(worded + row)),
                        pa.array([c.tobytes() for c in copy], pa.binary()),
                        pa.ListArray.from_arrays(
                            np.arange(len(worded) + 1, dtype=np.int32) * width, pa.array(found.reshape(-1).view(np.int64))
                        ),
                    ],
                    names=["key", "copy", "sketches"],
                )

    rows = documents.select("key", "text")
    return rows.mapInArrow(sketch, with_column(rows.select("key"), "copy binary, sketches array<long>"))


def _similar(pairs: DataFrame, similarity: float) -> DataFrame:
    """Of pairs (a, b, text_a, text_b) those that an alignment finds similar, as (a, b)."""

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(0, len(batch), 200):
                part = batch.slice(row, 200)
                sides = [_shingle_lists(part.column(c)) for c in ("text_a", "text_b")]
                alike = [aligned_similarity(a, b, similarity) >= similarity for a, b in zip(*sides, strict=True)]
                yield part.select(["a", "b"]).filter(pa.array(alike, pa.bool_()))

    return pairs.mapInArrow(align, pairs.select("a", "b").schema)


def _shingle_lists(texts: pa.Array) -> list[np.ndarray]:
    found = []
    for _, _, data, offsets in text_slices(texts):
        hashes, bounds = shingles(split_words(data, offsets, FOLDED))
        found += np.split(hashes, bounds[1:-1])
    return found


def joined_components(texts: list[np.ndarray], components: np.ndarray, least: float = SIMILARITY) -> list[tuple[int, int]]:
    """Pairs of places of similar texts that join all components with similar texts.

    ``texts`` are labelled shingles.  The shingles that two texts share are counted
    for all pairs by an index; only pairs with enough of them are aligned.
    """
    sizes = np.array([len(t) for t in texts])
    _, shingle, shared_by = np.unique(np.concatenate(texts), return_inverse=True, return_counts=True)
    owners = np.repeat(np.arange(len(texts)), sizes)[np.argsort(shingle, kind="stable")]
    begins = np.cumsum(shared_by) - shared_by
    root = np.unique(components, return_inverse=True)[1]
    needed = least * (sizes[:, None] + sizes) / (1 + least)
    found = []
    for a, of in enumerate(np.split(shingle, np.cumsum(sizes)[:-1])):
        of = of[shared_by[of] > 1]
        shared = np.bincount(owners[ranges(begins[of], shared_by[of])], minlength=len(texts))
        shared[: a + 1] = 0
        for b in np.flatnonzero((shared >= needed[a]) & (root != root[a])).tolist():
            if root[a] != root[b] and aligned_similarity(texts[a], texts[b], least) >= least:
                root[root == root[b]] = root[a]
                found.append((a, b))
    return found


def _links_across(members: DataFrame, spelled: DataFrame, similarity: float) -> DataFrame:
    """Links (a, b) between components with similar texts in one bucket.

    ``members`` has (bucket, key, component).  Only pairs of different components are
    of interest, so the texts outside a bucket's largest component are compared with
    all of its texts.  Both sides are dealt into blocks, and each pair of blocks is a
    cell that one task compares.
    """
    largest = (
        members.groupBy("bucket", "component")
        .agg(F.count(F.lit(1)).alias("n"))
        .groupBy("bucket")
        .agg(F.sum("n").alias("size"), F.max(F.struct("n", "component")).alias("largest"))
        .where("largest.n < size")
    )
    rows, columns = F.ceil((F.col("size") - F.col("largest.n")) / BLOCK), F.ceil(F.col("size") / BLOCK)
    row, column = F.pmod(F.xxhash64("key"), rows), F.pmod(F.xxhash64("key"), columns)
    cell = lambda i, j: F.struct(i.cast("long").alias("row"), j.cast("long").alias("column"))
    in_column = F.transform(F.sequence(F.lit(0).cast("long"), rows - 1), lambda i: cell(i, column))
    in_row = F.transform(F.sequence(F.lit(0).cast("long"), columns - 1), lambda j: cell(row, j))
    cells = F.when(F.col("component") == F.col("largest.component"), in_column).otherwise(F.array_union(in_column, in_row))
    dealt = members.join(largest, "bucket").select("bucket", F.explode(cells).alias("cell"), "key", "component")

    def compare(table: pa.Table) -> pa.Table:
        table = table.combine_chunks()
        numbers: dict[str, int] = {}
        components = np.array([numbers.setdefault(repr(c), len(numbers)) for c in table.column("component").to_pylist()])
        texts = [t for chunk in table.column("text").chunks for t in _shingle_lists(chunk)]
        found = np.array(joined_components(texts, components, similarity), np.int64).reshape(-1, 2)
        return pa.table({side: table.column("component").take(pa.array(found[:, k])) for k, side in enumerate("ab")})

    schema = dealt.select(F.col("component").alias("a"), F.col("component").alias("b")).schema
    return dealt.join(spelled, "key").select("bucket", "cell", "component", "text").groupBy("bucket", "cell").applyInArrow(compare, schema)


def near_duplicate_groups(documents: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """(key, group) of every text with words; ``group`` is the smallest key of its near-duplicates.

    ``documents`` has a ``key`` for each row and its ``text``.  Equal word sequences
    are one text from the start.  Two texts are linked if an alignment keeps at least
    ``similarity`` of their shingles, and groups are the components of these links.
    The members of a bucket are first compared with a few leaders.  That joins most
    near-duplicates; pairs that it leaves in different components are then compared
    inside the tasks, which return only the links.
    """
    rows = stored(_sketch_rows(documents), "sketches")
    texts = rows.groupBy("copy").agg(F.min(F.struct("key", "sketches")).alias("first")).select("copy", "first.*")
    texts = stored(texts, "texts")
    members = texts.select("key", F.explode("sketches").alias("bucket"))
    picks = [F.min(F.struct(F.xxhash64("bucket", "key", F.lit(i)), "key"))["key"] for i in range(RANDOM_LEADERS)]
    leaders = (
        members.groupBy("bucket")
        .agg(F.count(F.lit(1)).alias("size"), F.array(F.min("key"), *picks).alias("leaders"))
        .where("size > 1")
    )
    leaders = stored(leaders, "leaders")  # a join of two plain shuffles splits a common bucket
    led = members.join(leaders, "bucket")
    met = led.select("key", F.explode(F.array_distinct("leaders")).alias("leader"))
    pairs = met.where("key <> leader").select(F.greatest("key", "leader").alias("a"), F.least("key", "leader").alias("b"))
    spelled = documents.select("key", "text").join(texts.select("key"), "key", "left_semi")
    links = _similar(
        pairs.distinct()
        .join(spelled.select(F.col("key").alias("a"), F.col("text").alias("text_a")), "a")
        .join(spelled.select(F.col("key").alias("b"), F.col("text").alias("text_b")), "b"),
        similarity,
    )
    groups = connected_components(links)
    placed = texts.select("copy", "key").join(groups.withColumnRenamed("node", "key"), "key", "left")
    placed = stored(placed.select("copy", "key", F.coalesce("component", "key").alias("component")), "components")
    # Leaders have met every member of their bucket.
    others = led.where(~F.array_contains("leaders", F.col("key"))).select("bucket", "key")
    others = stored(others.join(placed.select("key", "component"), "key"), "members")
    across = connected_components(stored(_links_across(others, spelled, similarity), "links"))
    of = placed.join(across.select(F.col("node").alias("component"), F.col("component").alias("joined")), "component", "left")
    return rows.select("key", "copy").join(
        of.select("copy", F.coalesce("joined", "component").alias("group")), "copy"
    ).select("key", "group").distinct()


def mark_near_duplicates(documents: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """Add ``found`` to every document: group_id, the smallest doc_id of its near-duplicates, and kept.

    One text of each group is kept.  A text without words (null and empty ones too) is
    like no other and kept.  Rows that agree in doc_id and text are marked alike.  An
    existing column ``found`` is replaced.
    """
    ship_library(documents.sparkSession)
    rows = documents.drop("found")
    name, names = unused_name(rows, "_key"), rows.columns
    rows = rows.select(text_key("doc_id", "text").alias(name), *quoted(names))
    groups = near_duplicate_groups(rows.select(F.col(name).alias("key"), "text"), similarity)
    groups = groups.select(F.col("key").alias(name), F.col("group").alias(group := unused_name(rows, "_group")))
    found = F.struct(
        F.when(F.col(group).isNull(), F.col("doc_id")).otherwise(F.col(f"{group}.id")).alias("group_id"),
        (F.col(group).isNull() | (F.col(group) == F.col(name))).alias("kept"),
    )
    return rows.join(groups, name, "left").select(*quoted(names), found.alias("found"))


def drop_near_duplicates(documents: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """One document of each group of near-duplicates, and one of each repeated row."""
    kept = mark_near_duplicates(documents, similarity).where("found.kept").drop("found")
    name = unused_name(kept, "_key")
    return kept.withColumn(name, text_key("doc_id", "text")).dropDuplicates([name]).drop(name)


def near_duplicates(spark: SparkSession, source_dir: str) -> DataFrame:
    """The near-duplicate group of every document, and whether the document stays."""
    found = mark_near_duplicates(read_table(spark, source_dir, "documents").select("doc_id", "text"))
    return found.select("doc_id", "found.group_id", "found.kept")
