"""Remove passages that occur more than once in a corpus.

A window is a run of consecutive words.  Comparing every window of a corpus would
shuffle one row per word, so each window is filed under an anchor: the short word
run inside it with the smallest hash.  Equal windows choose equal anchors, and the
windows that share one anchor place form a segment.  Segments that repeat as a
whole settle all their windows at once; only segments whose anchor repeats in
other surroundings have their windows compared one by one, and of equal segments
only one.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from filingflow.llm.tables import map_batches, quoted, read_table, stored, text_key, unused_name, with_column
from filingflow.llm.words import UNSPACED, Words, mix, range_hashes, ranges, split_words, text_slices, without_words
from filingflow.session import ship_library

WINDOW = 35
ANCHOR = 10


class Segments:
    """The anchors of a slice of texts, with the windows that chose each of them."""

    def __init__(self, words: Words, window: int, anchor: int):
        self.words, self.window = words, window
        counts = words.counts()
        lengths = np.maximum(counts - window + 1, 0)
        self.windows = ranges(words.first[:-1], lengths)
        if not len(self.windows):
            self.places = self.begins = self.ends = self.texts = np.zeros(0, np.int64)
            return
        n = len(words.hashes) - anchor + 1
        runs = range_hashes(words.hashes, np.arange(n), np.arange(n) + anchor)
        # Hash above, place below: the smallest value is the smallest hash, leftmost.
        bits = np.uint64(max(int(n).bit_length(), 1))
        ranked = (runs >> bits << bits) | np.arange(n, dtype=np.uint64)
        lowest = _sliding_minimum(ranked, window - anchor + 1)[self.windows]
        chosen = (lowest & ((np.uint64(1) << bits) - np.uint64(1))).astype(np.int64)
        text = np.repeat(np.arange(len(counts)), lengths)
        change = np.concatenate([[True], (chosen[1:] != chosen[:-1]) | (text[1:] != text[:-1])])
        begin = np.flatnonzero(change)
        self.places = chosen[begin]
        self.texts = text[begin]
        self.begins = self.windows[begin]
        self.ends = self.windows[np.append(begin[1:], len(chosen)) - 1] + 1
        self.anchors = runs[self.places]

    def hashes(self) -> np.ndarray:
        """A hash of each segment's words and of the anchor's place in it."""
        whole = range_hashes(self.words.hashes, self.begins, self.ends + self.window - 1)
        return mix(whole + (self.places - self.begins).astype(np.uint64))

    def numbers(self) -> np.ndarray:
        """The number of each segment within its text."""
        first = np.searchsorted(self.texts, self.texts, "left")
        return np.arange(len(self.texts)) - first


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    """The minimum of each ``width`` neighbouring values."""
    reach, lowest = 1, values
    while reach * 2 <= width:
        lowest = np.minimum(lowest[:-reach], lowest[reach:])
        reach *= 2
    rest = width - reach
    return np.minimum(lowest[: len(lowest) - rest], lowest[rest:]) if rest else lowest


def _signed(values: np.ndarray) -> pa.Array:
    return pa.array(values.view(np.int64))


def _segment_rows(documents: DataFrame, window: int, anchor: int) -> DataFrame:
    """One row per segment: (key, number, anchor, segment)."""

    def segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, _, data, offsets in text_slices(batch.column("text")):
                found = Segments(split_words(data, offsets, UNSPACED), window, anchor)
                if len(found.places):
                    yield pa.RecordBatch.from_arrays(
                        [
                            batch.column("key").take(pa.array(found.texts + row)),
                            pa.array(found.numbers().astype(np.int32)),
                            _signed(found.anchors),
                            _signed(found.hashes()),
                        ],
                        names=["key", "number", "anchor", "segment"],
                    )

    rows = documents.select("key", "text")
    return rows.mapInArrow(segments, with_column(rows.select("key"), "number int, anchor long, segment long"))


def _window_rows(asked: DataFrame, window: int, anchor: int) -> DataFrame:
    """The windows of some segments of each text: (segment, place, window), 96 bits of hash each."""

    def windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            column, numbers = batch.column("text"), batch.column("numbers")
            for row, end, data, offsets in text_slices(column):
                found = Segments(split_words(data, offsets, UNSPACED), window, anchor)
                first = np.searchsorted(found.texts, np.arange(end - row))
                part = numbers.slice(row, end - row)
                of = np.repeat(np.arange(end - row), pa.compute.list_value_length(part).to_numpy(zero_copy_only=False))
                chosen = first[of] + part.flatten().to_numpy()
                lengths = found.ends[chosen] - found.begins[chosen]
                starts = ranges(found.begins[chosen], lengths)
                hashes = found.words.hashes
                yield pa.RecordBatch.from_arrays(
                    [
                        _signed(np.repeat(found.hashes()[chosen], lengths)),
                        pa.array(ranges(np.zeros(len(chosen), np.int64), lengths).astype(np.int32)),
                        _signed(range_hashes(hashes, starts, starts + window)),
                        pa.array((range_hashes(hashes, starts, starts + window, second=True) >> np.uint64(33)).astype(np.int32)),
                    ],
                    names=["segment", "place", "window", "more"],
                )

    return asked.mapInArrow(windows, "segment long, place int, window long, more int")


def repeated_windows(documents: DataFrame, window: int = WINDOW, anchor: int = ANCHOR) -> DataFrame:
    """Which windows repeat: (key, number, places), one row per segment with a repeated window.

    ``documents`` has a ``key`` for each row and its ``text``.  Bit i of ``places``
    stands for window i of the key's segment ``number``.
    """
    rows = _segment_rows(documents, window, anchor)
    # Stored, so that both sides of the join are plain shuffles and a common anchor is split over tasks.
    shared = stored(rows.groupBy("anchor").agg(F.count(F.lit(1)).alias("uses")).where("uses > 1"), "anchors")
    candidates = stored(rows.join(shared, "anchor").drop("anchor"), "segments")
    distinct = stored(
        candidates.groupBy("segment").agg(
            F.count(F.lit(1)).alias("copies"), F.first("uses").alias("uses"), F.min(F.struct("key", "number")).alias("at")
        ),
        "segments",
    )
    # Equal segments stand for each other, so one of them is asked for its windows.
    asked = distinct.where("copies < uses").groupBy("at.key").agg(F.collect_list("at.number").alias("numbers"))
    windows = stored(_window_rows(documents.join(asked, "key").select("text", "numbers"), window, anchor), "windows")
    several = windows.groupBy("window", "more").count().where("count > 1").drop("count")
    single = (
        windows.join(several, ["window", "more"])
        .groupBy("segment")
        .agg(F.bit_or(F.expr("shiftleft(1L, place)")).alias("places"))
    )
    settled = distinct.select("segment", "copies").join(single, "segment", "left").select(
        "segment", F.when(F.col("copies") > 1, F.lit(-1).cast("long")).otherwise(F.col("places")).alias("places")
    )
    # Stored like the anchors, so that the copies of a very common segment are split over tasks too.
    repeated = stored(settled.where("places is not null"), "segments")
    return candidates.join(repeated, "segment").select("key", "number", "places")


FOUND = "n_words:bigint,n_removed:bigint,text:string"


def remove_repeated_passages(documents: DataFrame, window: int = WINDOW, anchor: int = ANCHOR) -> DataFrame:
    """Replace ``text`` by ``found``: the text without repeated passages.

    Words are runs of anything but ASCII white space.  A word goes if a window of
    ``window`` words around it also starts at any other place of the corpus, in the
    same document or another one; all places lose it.  ``found`` holds n_words,
    n_removed and text, in which each removed word is cut up to the start of the next
    word.  Rows are told apart by ``doc_id`` and text, so repeated or null ids are
    fine; a null text has no words and stays null.  Columns named ``found`` or
    ``marks`` are replaced.
    """
    ship_library(documents.sparkSession)
    rows = documents.drop("found", "marks")
    others = [c for c in rows.columns if c != "text"]
    key = text_key("doc_id", "text").alias("key")
    name = unused_name(rows, "key")
    marks = (
        repeated_windows(rows.select(key, "text"), window, anchor)
        .groupBy("key")
        .agg(F.collect_list(F.struct("number", "places")).alias("marks"))
        .withColumnRenamed("key", name)
    )

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, end, data, offsets in text_slices(batch.column("text")):
                part = batch.slice(row, end - row)
                words = split_words(data, offsets, UNSPACED)
                removed = _removed_words(words, part.column("marks"), window, anchor)
                sums = np.concatenate([[0], np.cumsum(removed)])
                n_removed = sums[words.first[1:]] - sums[words.first[:-1]]
                found = pa.StructArray.from_arrays(
                    [
                        pa.array(words.counts(), pa.int64()),
                        pa.array(n_removed, pa.int64()),
                        without_words(words, removed, part.column("text")),
                    ],
                    ["n_words", "n_removed", "text"],
                )
                yield pa.RecordBatch.from_arrays([*(part.column(c) for c in others), found], names=[*others, "found"])

    joined = rows.select(key.alias(name), *quoted(rows.columns)).join(marks, name, "left").drop(name)
    return map_batches(joined, cut, with_column(rows.select(*quoted(others)), f"found struct<{FOUND}>"))


def _removed_words(words: Words, marks: pa.ListArray, window: int, anchor: int) -> np.ndarray:
    """Which words are covered by a marked window."""
    covered = np.zeros(len(words.hashes) + 1, np.int64)
    lengths = pa.compute.fill_null(pa.compute.list_value_length(marks), 0).to_numpy(zero_copy_only=False)
    if lengths.any():
        segments = Segments(words, window, anchor)
        of = np.repeat(np.arange(len(marks)), lengths)
        flat = marks.flatten()
        chosen = np.searchsorted(segments.texts, of) + flat.field("number").to_numpy()
        places = flat.field("places").to_numpy()
        for place in range(window - anchor + 1):
            starts = segments.begins[chosen] + place
            starts = starts[(places >> place & 1 == 1) & (starts < segments.ends[chosen])]
            covered[starts] += 1
            covered[starts + window] -= 1
    return np.cumsum(covered[:-1]) > 0


def kept_words_digest(text: str) -> Column:
    """SHA-256 of a text's words joined by one space."""
    return F.sha2(F.regexp_replace(F.regexp_replace(text, r"[ \t-\r]+", " "), "^ | $", ""), 256)


def documents_without_repeats(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per document: words, words in repeated passages, and a digest of the words that are left."""
    found = remove_repeated_passages(read_table(spark, source_dir, "documents").select("doc_id", "text"))
    return found.select(
        "doc_id",
        "found.n_words",
        "found.n_removed",
        F.coalesce(kept_words_digest("found.text"), F.sha2(F.lit(b""), 256)).alias("kept_sha256"),
    )
