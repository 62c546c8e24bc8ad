"""Find passages of benchmark questions and answers in documents.

One automaton over the words of all benchmark windows reads each text once.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from filingflow.llm.tables import map_batches, quoted, read_table, stored, with_column
from filingflow.llm.words import FOLDED, Words, ranges, split_words, text_slices, without_words
from filingflow.llm.workers import held
from filingflow.session import ship_library

WINDOW = 10
# Benchmark text that one automaton takes; more of it is matched block by block.
BLOCK_BYTES = 16_000_000

FOUND = "n_words:bigint,n_hit:bigint,items:array<string>,text:string"


class WindowAutomaton:
    """Aho-Corasick automaton over word numbers; finds every window of every item."""

    def __init__(self, items: list[tuple[str, str]], window: int):
        texts = pa.array([text for _, text in items], pa.large_string())
        known, windows = [], {}
        for first, _, data, offsets in text_slices(texts):
            words = split_words(data, offsets, FOLDED)
            for i, n in enumerate(words.counts()):
                hashes = words.hashes[words.first[i] : words.first[i + 1]]
                known.append(hashes)
                for start in range(max(1, n - window + 1) if n else 0):
                    windows.setdefault(tuple(hashes[start : start + window].tolist()), set()).add(items[first + i][0])
        self.vocabulary = np.unique(np.concatenate(known)) if known else np.zeros(0, np.uint64)
        numbers = {h: i + 1 for i, h in enumerate(self.vocabulary.tolist())}
        self.automaton = ahocorasick.Automaton(ahocorasick.STORE_ANY, ahocorasick.KEY_SEQUENCE)
        for hashes, owners in windows.items():
            self.automaton.add_word(tuple(numbers[h] for h in hashes), (len(hashes), frozenset(owners)))
        if windows:
            self.automaton.make_automaton()
        self.empty = not windows

    def scan(self, words: Words) -> tuple[np.ndarray, dict[int, set[str]]]:
        """Which words are in a window, and the items found by text of the slice."""
        hit = np.zeros(len(words.hashes) + 1, np.int64)
        items: dict[int, set[str]] = {}
        if self.empty or not len(words.hashes):
            return hit[:-1] > 0, items
        at = np.minimum(np.searchsorted(self.vocabulary, words.hashes), len(self.vocabulary) - 1)
        numbers = np.where(self.vocabulary[at] == words.hashes, at + 1, 0)
        # 0 is in no window; one between texts keeps windows inside a text.
        breaks = words.first[1:-1]
        line = np.insert(numbers, breaks, 0)
        for end, (length, owners) in self.automaton.iter(tuple(line.tolist())):
            text = int(np.searchsorted(breaks + np.arange(len(breaks)), end, "left"))
            last = end - text
            hit[last - length + 1] += 1
            hit[last + 1] -= 1
            items.setdefault(text, set()).update(owners)
        return np.cumsum(hit[:-1]) > 0, items


def _automaton(name: str, block: Broadcast, window: int) -> WindowAutomaton:
    """The automaton of a block, built once per Python worker; only the last one is kept."""
    return held(name, lambda: WindowAutomaton(block.value, window))


def find_benchmark_passages(
    documents: DataFrame, benchmark: DataFrame, window: int = WINDOW, block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """Add to every document what it shares with the benchmark.

    Words are runs of letters, digits and non-ASCII characters, with A-Z in lower
    case.  A window is ``window`` consecutive words of an item, or the whole item if
    it has fewer.  The column ``found`` holds n_words, n_hit (words inside any
    occurrence of a window), items (sorted ids of the items found) and text (the
    document without the hit words).  A null text has no words and stays null; null
    and wordless items match nothing.  An existing column ``found`` is replaced.

    The benchmark's size is measured first.  It is cut into blocks of about
    ``block_bytes``, and all documents are read once for each block, so a worker builds
    one automaton at a time and any size works.  An ordinary benchmark is one block.
    """
    ship_library(documents.sparkSession)
    items = benchmark.where("text is not null").select(F.col("item_id").cast("string").alias("id"), "text")
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    n_blocks = -(-size // block_bytes) or 1
    rows = documents.drop("found")
    for number in range(n_blocks):
        block = items.where(F.pmod(F.xxhash64("id", "text"), F.lit(n_blocks)) == number).collect()
        last = number == n_blocks - 1
        rows = _scan_block(rows, [(r["id"] or "", r["text"]) for r in block], window, last)
        if not last:
            rows = stored(rows, "benchmark-block")
    return rows


def _scan_block(rows: DataFrame, items: list[tuple[str, str]], window: int, last: bool) -> DataFrame:
    """Look for one block of items.

    Up to the last block ``found`` holds the hit words, one bit each, and the items so far;
    the last one replaces it and the text by the result.
    """
    block, name = rows.sparkSession.sparkContext.broadcast(items), uuid.uuid4().hex
    others = [c for c in rows.columns if c not in ("text", "found")]
    before = "found" in rows.columns

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        automaton = _automaton(name, block, window)
        for batch in batches:
            for row, end, data, offsets in text_slices(batch.column("text")):
                part = batch.slice(row, end - row)
                words = split_words(data, offsets, FOLDED)
                hit, owners = automaton.scan(words)
                items_of = [owners.get(i, set()) for i in range(end - row)]
                if before:
                    known = part.column("found")
                    hit |= np.unpackbits(np.frombuffer(b"".join(known.field("hits").to_pylist()), np.uint8))[_bits(words)] > 0
                    items_of = [a.union(b) for a, b in zip(items_of, known.field("items").to_pylist(), strict=True)]
                found_items = pa.array([sorted(i) for i in items_of], pa.list_(pa.string()))
                kept = [part.column(c) for c in others]
                if last:
                    sums = np.concatenate([[0], np.cumsum(hit)])
                    n_hit = pa.array(sums[words.first[1:]] - sums[words.first[:-1]])
                    result = [pa.array(words.counts(), pa.int64()), n_hit, found_items, without_words(words, hit, part.column("text"))]
                    found = pa.StructArray.from_arrays(result, ["n_words", "n_hit", "items", "text"])
                    yield pa.RecordBatch.from_arrays([*kept, found], names=[*others, "found"])
                    continue
                hits = [np.packbits(h).tobytes() for h in np.split(hit, words.first[1:-1])]
                found = pa.StructArray.from_arrays([pa.array(hits, pa.binary()), found_items], ["hits", "items"])
                yield pa.RecordBatch.from_arrays([*kept, part.column("text"), found], names=[*others, "text", "found"])

    if last:
        return map_batches(rows, scan, with_column(rows.select(*quoted(others)), f"found struct<{FOUND}>"))
    return map_batches(rows, scan, with_column(rows.select(*quoted([*others, "text"])), "found struct<hits:binary,items:array<string>>"))


def _bits(words: Words) -> np.ndarray:
    """Where the words' bits lie if every text begins a new byte."""
    counts = words.counts()
    size = (counts + 7) // 8 * 8
    return ranges(np.cumsum(size) - size, counts)


def benchmark_overlap(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per document: words, words shared with benchmark items, and which items."""
    documents = read_table(spark, source_dir, "documents").select("doc_id", "text")
    found = find_benchmark_passages(documents, read_table(spark, source_dir, "benchmark"))
    return found.select(
        "doc_id",
        "found.n_words",
        "found.n_hit",
        F.size("found.items").cast("long").alias("n_items"),
        F.sha2(F.concat_ws(",", "found.items"), 256).alias("items_sha256"),
        (F.col("found.n_hit") > 0).alias("contaminated"),
    )
