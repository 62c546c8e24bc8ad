"""Groups spelling variants: words that differ by one letter, under the most frequent of them.

The distinct words of a corpus are put into two tries, one read forwards and one backwards,
and the nodes of both are numbered.  A word cut at some place is then a pair of integers:
the node of what comes before and the node of what comes after.  Two words that differ in
one replaced letter have the same pair around it, and a word with one letter more has, around
that letter, the pair at which the shorter word is cut.  One join on these pairs finds all
neighbours exactly, however long the words are.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from os.path import commonprefix

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from filingflow.llm.tables import stored, with_column
from filingflow.session import ship_library

LETTERS = re.compile("[a-zÀ-ÿ]+")
# Bytes that are no part of a word; long texts are read in slices that end at one.
BREAK = re.compile(rb"[^A-Za-z\x80-\xff]")
SLICE = 1 << 22
HELD_WORDS = 200_000
LEAST_LENGTH = 5
LEAST_COUNT = 3
# A form is at least this many times as frequent as its variant.
FORM_RATIO = 2


def _slices(text: pa.Scalar) -> Iterator[str]:
    """The text with A to Z in lower case, in slices that cut no word."""
    data = text.as_buffer() if text.is_valid else b""
    at, size = 0, len(data)
    while at < size:
        end = size
        if size - at > SLICE and (found := BREAK.search(data, at + SLICE)):
            end = found.end()
        yield bytes(data[at:end]).lower().decode()
        at = end


def count_words(documents: DataFrame, least_length: int = LEAST_LENGTH, least_count: int = LEAST_COUNT) -> DataFrame:
    """(word, n) of the words in column ``text`` that are long and frequent enough.

    Words are runs of Latin letters with the accents of Western Europe; only A to Z are
    put into lower case.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter[str] = Counter()

        def batch() -> pa.RecordBatch:
            long = [(word, n) for word, n in counts.items() if len(word) >= least_length]
            counts.clear()
            return pa.RecordBatch.from_arrays([pa.array([w for w, _ in long], pa.string()), pa.array([n for _, n in long], pa.int64())], names=["word", "n"])

        for rows in batches:
            for text in rows.column(0):
                for part in _slices(text):
                    counts.update(LETTERS.findall(part))
                    if len(counts) > HELD_WORDS:
                        yield batch()
        yield batch()

    counted = documents.select("text").mapInArrow(count, "word string, n long")
    return counted.groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= least_count)


def _border_nodes(ends: list[tuple[str, str]]) -> list[tuple[list[int], list[int]]]:
    """For each piece of a sorted word list the nodes that it shares with the piece before and the one after.

    ``ends`` has the first and last word of each piece.  Shared nodes have negative numbers;
    the i-th one of a list stands for the prefix of i + 1 letters.
    """
    found: list[tuple[list[int], list[int]]] = [([], []) for _ in ends]
    used = 0
    for i in range(1, len(ends)):
        shared = len(commonprefix([ends[i - 1][1], ends[i][0]]))
        nodes = found[i - 1][0][: len(commonprefix(ends[i - 1]))][:shared]
        nodes = nodes + [-(used + k) for k in range(1, shared - len(nodes) + 1)]
        used += shared
        found[i][0][:] = nodes
        found[i - 1][1][:] = nodes
    return found


def number_nodes(words: DataFrame) -> DataFrame:
    """Add each word's ``place`` in code-point order and its path through the trie of all words, ``nodes``.

    ``new_letter`` tells for each letter whether it differs from the one before it.

    ``words`` has distinct values in ``word``; a path begins with the root, 0.  Words are
    sorted over the cluster, and a node is numbered where it first occurs.  The driver sees
    the first and last word of each piece only, to number the nodes that cross a border.
    """
    ranged = words.repartitionByRange("word").sortWithinPartitions("word").withColumn("piece", F.spark_partition_id())
    ranged = stored(ranged, "sorted-words")
    ends = ranged.groupBy("piece").agg(F.min("word"), F.max("word")).orderBy("piece").collect()
    shared = _border_nodes([(first, last) for _, first, last in ends])
    borders = {piece: (last, *nodes) for (piece, _, last), nodes in zip(ends, shared, strict=True)}

    def number(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        piece, before, path = None, "", [0]
        for batch in batches:
            places, nodes, letters = [], [], []
            for word, at in zip(batch.column("word").to_pylist(), batch.column("piece").to_pylist(), strict=True):
                if at != piece:
                    piece, before = at, ""
                    last, head, tail = borders[at]
                    path, fresh, place = [0, *head], at << 40, at << 40
                    known = len(head)
                else:
                    known = len(commonprefix([before, word]))
                path = path[: known + 1] + list(range(fresh + 1, fresh + 1 + len(word) - known))
                fresh += len(word) - known
                onward = min(len(commonprefix([word, last])), len(tail))
                path[1 : onward + 1] = tail[:onward]
                places.append(place)
                nodes.append(path)
                letters.append([a != b for a, b in zip(word, "\0" + word)])
                before, place = word, place + 1
            found = [pa.array(places, pa.int64()), pa.array(nodes, pa.list_(pa.int64())), pa.array(letters, pa.list_(pa.bool_()))]
            yield pa.RecordBatch.from_arrays([*batch.drop_columns(["piece"]).columns, *found], names=schema.names)

    schema = with_column(words, "place long, nodes array<long>, new_letter array<boolean>")
    return ranged.repartition("piece").sortWithinPartitions("piece", "word").mapInArrow(number, schema)


def near_pairs(words: DataFrame) -> DataFrame:
    """(a, b, n_b): places of all words that differ by one inserted, deleted or replaced letter, in both directions.

    ``words`` has the result of ``number_nodes`` with counts ``n``.  A pair of nodes spells the
    letters around one place.  It belongs to at most one word that is cut there, and to as
    many words as there are letters to skip there, which bounds the words compared with
    each other by the alphabet.
    """
    backwards = number_nodes(words.select(F.reverse("word").alias("word"))).select(F.reverse("word").alias("word"), F.col("nodes").alias("after"))
    size = F.size("nodes") - 1
    # Skipping either of two equal letters leaves the same word; only the first counts as deleted.
    pair = lambda i, j, skipped, deletes: F.struct(
        F.col("nodes")[i].alias("prefix"), F.col("after")[j].alias("suffix"), skipped.alias("skipped"), deletes.alias("deletes")
    )
    cut = F.transform(F.sequence(F.lit(0), size), lambda i: pair(i, size - i, F.lit(False), F.lit(False)))
    skip = F.transform(F.sequence(F.lit(0), size - 1), lambda i: pair(i, size - 1 - i, F.lit(True), F.col("new_letter")[i]))
    parts = words.join(backwards, "word").select("place", "n", F.inline(F.concat(cut, skip)))
    members = F.collect_list(F.struct("place", "n", "skipped", "deletes"))
    groups = parts.groupBy("prefix", "suffix").agg(members.alias("members")).where("size(members) > 1")
    met = groups.select(F.explode("members").alias("a"), "members").select("a", F.explode("members").alias("b"))
    replaced = F.col("a.skipped") & F.col("b.skipped") & (F.col("a.place") != F.col("b.place"))
    lengthened = (F.col("a.deletes") & ~F.col("b.skipped")) | (F.col("b.deletes") & ~F.col("a.skipped"))
    return met.where(replaced | lengthened).select(F.col("a.place").alias("a"), F.col("b.place").alias("b"), F.col("b.n").alias("n_b"))


def _roots(forms: DataFrame) -> DataFrame:
    """(place, root) from (place, form): the last form that following forms leads to.

    Forms are at least twice as frequent as their variants, so a chain has few words, and
    every round doubles the steps taken.
    """
    reached = stored(forms.select("place", F.col("form").alias("root")), "roots")
    while True:
        onward = reached.select(F.col("place").alias("root"), F.col("root").alias("next"))
        further = stored(reached.join(onward, "root", "left").select("place", F.coalesce("next", "root").alias("root"), "next"), "roots")
        reached = further.select("place", "root")
        if further.where("next is not null").isEmpty():
            return reached


def spelling_variants(words: DataFrame) -> DataFrame:
    """Every word with its ``form``, the most frequent near word if that is at least twice as frequent.

    ``words`` has distinct ``word``s and their counts ``n``.  Of equally frequent near words the
    first in code-point order is taken.  ``root`` is the word that following forms ends at,
    the word itself without a form; ``n_near`` counts near words, ``form_n`` is the form's
    count.  An empty table gives no rows.
    """
    ship_library(words.sparkSession)
    words = stored(number_nodes(words.select("word", "n")), "words")
    best = F.max(F.struct("n_b", (-F.col("b")).alias("b")))
    near = near_pairs(words).groupBy("a").agg(F.count(F.lit(1)).alias("n_near"), best.alias("best"))
    near = near.select(F.col("a").alias("place"), "n_near", F.col("best.n_b").alias("form_n"), (-F.col("best.b")).alias("form"))
    near = stored(near.join(words.select("place", "n"), "place"), "near-words")
    forms = near.where(F.col("form_n") >= FORM_RATIO * F.col("n")).select("place", "form", "form_n")
    spelled = lambda of: words.select(F.col("place").alias(of), F.col("word").alias(f"{of}_word"))
    named = _roots(forms).join(forms, "place").join(spelled("form"), "form").join(spelled("root"), "root")
    return (
        words.select("place", "word", "n")
        .join(near.select("place", "n_near"), "place", "left")
        .join(named.select("place", "form_word", "root_word", "form_n"), "place", "left")
        .select(
            "word",
            F.col("form_word").alias("form"),
            F.coalesce("root_word", "word").alias("root"),
            "n",
            F.coalesce("n_near", F.lit(0).cast("long")).alias("n_near"),
            "form_n",
        )
    )
