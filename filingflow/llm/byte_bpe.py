"""Encode texts with a byte-level BPE vocabulary in batched merge rounds, and decode them again."""

from __future__ import annotations

import json
import os
from collections.abc import Iterator
from functools import cached_property
from heapq import heappop, heappush

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from filingflow.llm.pretokens import PieceEncoder
from filingflow.llm.tables import map_batches, quoted, read_table, with_column
from filingflow.llm.words import ranges, text_slices
from filingflow.llm.workers import held
from filingflow.session import ship_library

VOCABULARY_FILE = "byte_bpe_50k.json"
NEVER = np.int64(2**62)
# Pieces of more characters are merged by themselves.
LONG_PIECE = 1000
# Texts encoded together: a larger slice has fewer distinct pieces to look up.
ENCODED_BYTES = 1_000_000


def default_vocabulary() -> str:
    """The byte-level vocabulary in the folder named by TOKENIZER_DIR."""
    return os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY_FILE)


def read_text_file(path: str) -> str:
    with open(path, encoding="utf-8") as file:
        return file.read()


def _byte_letters() -> dict[str, int]:
    """The byte that each character of a vocabulary entry stands for.

    Printable bytes stand for themselves; the others are numbered from 256 on.
    """
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    letters = {chr(b): b for b in printable}
    letters.update({chr(256 + i): b for i, b in enumerate(sorted(set(range(256)) - set(printable)))})
    return letters


class MergeTable:
    """A vocabulary's merges as sorted pair keys."""

    def __init__(self, vocabulary: str):
        content = json.loads(vocabulary)
        ids, merges = content["model"]["vocab"], content["model"]["merges"]
        letters = _byte_letters()
        self.byte_ids = np.zeros(256, np.int64)
        for letter, byte in letters.items():
            self.byte_ids[byte] = ids[letter]
        pairs = [m.split(" ") if isinstance(m, str) else m for m in merges]
        self.size = max([*ids.values(), *(t["id"] for t in content["added_tokens"])]) + 1
        keys = np.array([ids[a] * self.size + ids[b] for a, b in pairs], np.int64)
        order = np.argsort(keys, kind="stable")
        self.keys, self.ranks = keys[order], order
        self.merged = np.array([ids[a + b] for a, b in pairs], np.int64)
        self.special = {t["content"]: t["id"] for t in content["added_tokens"]}
        entries = {i: bytes(letters[c] for c in token) for token, i in ids.items()}
        entries.update({i: content.encode() for content, i in self.special.items()})
        self.entries = [entries.get(i, b"") for i in range(self.size)]

    @cached_property
    def spelled(self) -> tuple[np.ndarray, np.ndarray]:
        """The bytes of all tokens, one after the other, and where each token begins."""
        lengths = [len(e) for e in self.entries]
        return np.frombuffer(b"".join(self.entries), np.uint8), np.concatenate([[0], np.cumsum(lengths)])

    def encode(self, pieces: list[str]) -> list[list[int]]:
        """Token ids of each piece."""
        found: list[list[int]] = [[] for _ in pieces]
        plain = []
        for i, piece in enumerate(pieces):
            if piece in self.special:
                found[i] = [self.special[piece]]
            else:
                plain.append(i)
        for i in [i for i in plain if len(pieces[i]) > LONG_PIECE]:
            found[i] = self._encode_long(self.byte_ids[np.frombuffer(pieces[i].encode(), np.uint8)])
        plain = [i for i in plain if len(pieces[i]) <= LONG_PIECE]
        spelled = [pieces[i].encode() for i in plain]
        symbols = self.byte_ids[np.frombuffer(b"".join(spelled), np.uint8)]
        of = np.repeat(np.array(plain, np.int64), [len(s) for s in spelled])
        while len(symbols):
            ranks = self._pair_ranks(symbols, of)
            starts = np.flatnonzero(np.concatenate([[True], of[1:] != of[:-1]]))
            lengths = np.diff(np.append(starts, len(of)))
            lowest = np.minimum.reduceat(ranks, starts)
            done = np.repeat(lowest == NEVER, lengths)
            if done.any():
                ended = np.flatnonzero(lowest == NEVER)
                values = symbols.tolist()
                for k in ended.tolist():
                    found[of[starts[k]]] = values[starts[k] : starts[k] + lengths[k]]
            chosen = (ranks == np.repeat(lowest, lengths)) & ~done
            chosen = _apart(chosen)
            symbols = symbols.copy()
            symbols[chosen] = self.merged[ranks[chosen]]
            keep = ~done
            keep[np.flatnonzero(chosen) + 1] = False
            symbols, of = symbols[keep], of[keep]
        return found

    def _encode_long(self, symbols: np.ndarray) -> list[int]:
        """Token ids of one long piece.

        Its pairs are kept by rank, and a merge only looks again at the neighbours of the
        merged pairs, so a round costs as much as it changes.
        """
        n = len(symbols)
        symbols, after, before = symbols.copy(), np.arange(1, n + 1), np.arange(-1, n - 1)
        ranks = np.full(n + 1, NEVER)
        places: dict[int, list[np.ndarray]] = {}
        waiting: list[int] = []

        def look(at: np.ndarray) -> None:
            """Find the ranks of the pairs that begin at these places."""
            ranks[at] = NEVER
            at = at[after[at] < n]
            pairs = symbols[at] * self.size + symbols[after[at]]
            found = np.minimum(np.searchsorted(self.keys, pairs), len(self.keys) - 1)
            known = self.keys[found] == pairs
            if not known.any():
                return
            at, found = at[known], self.ranks[found[known]]
            ranks[at] = found
            order = np.argsort(found, kind="stable")
            values, begins = np.unique(found[order], return_index=True)
            for rank, group in zip(values.tolist(), np.split(at[order], begins[1:]), strict=True):
                if rank not in places:
                    heappush(waiting, rank)
                places.setdefault(rank, []).append(group)

        look(np.arange(n))
        while waiting:
            rank = heappop(waiting)
            at = np.unique(np.concatenate(places.pop(rank)))
            at = at[ranks[at] == rank]
            if not len(at):
                continue
            # Of overlapping pairs (a, a in a run of a), every other one from the left merges.
            begins = np.concatenate([[True], after[at[:-1]] != at[1:]])
            run = np.maximum.accumulate(np.where(begins, np.arange(len(at)), 0))
            at = at[(np.arange(len(at)) - run) % 2 == 0]
            gone = after[at]
            symbols[at], ranks[gone] = self.merged[rank], NEVER
            after[at] = after[gone]
            inner = at[after[at] < n]
            before[after[inner]] = inner
            look(np.unique(np.concatenate([at, before[at][before[at] >= 0]])))
        kept, at = [], 0
        while at < n:
            kept.append(int(symbols[at]))
            at = after[at]
        return kept

    def _pair_ranks(self, symbols: np.ndarray, of: np.ndarray) -> np.ndarray:
        """The merge rank of each symbol with its right neighbour in the same piece."""
        ranks = np.full(len(symbols), NEVER)
        inner = np.flatnonzero(of[1:] == of[:-1])
        pairs = symbols[inner] * self.size + symbols[inner + 1]
        at = np.minimum(np.searchsorted(self.keys, pairs), len(self.keys) - 1)
        known = self.keys[at] == pairs
        ranks[inner[known]] = self.ranks[at[known]]
        return ranks

    def decode(self, ids: np.ndarray, bounds: np.ndarray) -> list[str]:
        """The text of each range of ids; bytes that are no UTF-8 become U+FFFD."""
        letters, begins = self.spelled
        lengths = begins[ids + 1] - begins[ids]
        spelled = letters[ranges(begins[ids], lengths)].tobytes()
        at = np.concatenate([[0], np.cumsum(lengths)])[bounds].tolist()
        return [spelled[a:b].decode("utf-8", "replace") for a, b in zip(at, at[1:], strict=False)]


def _apart(chosen: np.ndarray) -> np.ndarray:
    """Of neighbouring choices (the pair a, a in a run of a), every other one from the left."""
    at = np.flatnonzero(chosen)
    if not len(at):
        return chosen
    begins = np.concatenate([[True], np.diff(at) > 1])
    run = np.maximum.accumulate(np.where(begins, np.arange(len(at)), 0))
    kept = np.zeros_like(chosen)
    kept[at[(np.arange(len(at)) - run) % 2 == 0]] = True
    return kept


class Codec:
    """A vocabulary's merge table, and its encoder from the first text that is encoded."""

    def __init__(self, vocabulary: str):
        self.vocabulary = vocabulary
        self.table = MergeTable(vocabulary)

    @cached_property
    def encoder(self) -> PieceEncoder:
        return PieceEncoder(Tokenizer.from_str(self.vocabulary), self.table.encode)


def _codec(vocabulary: str) -> Codec:
    """The codec of a vocabulary, made once per Python worker."""
    return held(f"vocabulary {hash(vocabulary)}", lambda: Codec(vocabulary))


def encode_texts(documents: DataFrame, vocabulary_file: str) -> DataFrame:
    """Replace ``text`` by its token ids: ``ids``, little-endian unsigned 32-bit integers.

    The whole text is encoded, without special tokens around it; the string of a
    special token in a text becomes that token.  A null or empty text has no ids.
    An existing column ``ids`` is replaced.  The file is read by the driver only.
    """
    ship_library(documents.sparkSession)
    vocabulary = documents.sparkSession.sparkContext.broadcast(read_text_file(vocabulary_file))
    rows = documents.drop("ids")
    others = [c for c in rows.columns if c != "text"]

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _codec(vocabulary.value).encoder
        for batch in batches:
            texts = batch.column("text")
            for row, end, _, _ in text_slices(texts, ENCODED_BYTES):
                ids, bounds = encoder(texts.slice(row, end - row).fill_null("").to_pylist())
                spelled, at = ids.astype("<u4").tobytes(), (bounds * 4).tolist()
                coded = pa.array([spelled[a:b] for a, b in zip(at, at[1:], strict=False)], pa.binary())
                part = batch.slice(row, end - row)
                yield pa.RecordBatch.from_arrays([*(part.column(c) for c in others), coded], names=[*others, "ids"])

    return map_batches(rows, encode, with_column(rows.select(*quoted(others)), "ids binary"))


def decode_ids(encoded: DataFrame, vocabulary_file: str) -> DataFrame:
    """Add ``text``, decoded from ``ids`` with special tokens kept; null ids give an empty text."""
    ship_library(encoded.sparkSession)
    vocabulary = encoded.sparkSession.sparkContext.broadcast(read_text_file(vocabulary_file))
    rows = encoded.drop("text")
    names = [*rows.columns, "text"]

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = _codec(vocabulary.value).table
        for batch in batches:
            for row in range(0, len(batch), 500):
                part = batch.slice(row, 500)
                coded = [ids or b"" for ids in part.column("ids").to_pylist()]
                bounds = np.concatenate([[0], np.cumsum([len(c) // 4 for c in coded])])
                texts = table.decode(np.frombuffer(b"".join(coded), "<u4").astype(np.int64), bounds)
                yield pa.RecordBatch.from_arrays([*part.columns, pa.array(texts, pa.string())], names=names)

    return map_batches(rows, decode, with_column(rows, "text string"))


def encoded_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Token count and digests of every document's ids and of the text decoded from them."""
    documents = read_table(spark, source_dir, "documents").select("doc_id", "text")
    decoded = decode_ids(encode_texts(documents, default_vocabulary()), default_vocabulary())
    return decoded.select(
        "doc_id",
        F.floor(F.octet_length("ids") / 4).alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("text", 256).alias("decoded_sha256"),
    )
