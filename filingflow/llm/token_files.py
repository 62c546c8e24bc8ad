"""Token ids in seekable zstandard files, in document order.

Each document is a zstandard frame of its own: its ids as little-endian unsigned
32-bit integers.  Two skippable frames follow, which any zstandard reader passes
over: the document ids (little-endian signed 64-bit), and a seek table with each
frame's compressed size, full size and checksum (the low 32 bits of XXH64).  A
reader finds a document from the end of the file and decompresses only its frame.
"""

from __future__ import annotations

import os
import struct
import uuid
from collections.abc import Collection, Iterator
from itertools import accumulate

import numpy as np
import pyarrow as pa
import xxhash
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from filingflow.llm.byte_bpe import ENCODED_BYTES, default_vocabulary, read_text_file
from filingflow.llm.files import file_system
from filingflow.llm.pretokens import PieceEncoder
from filingflow.llm.tables import new_folder, read_table
from filingflow.llm.words import text_slices
from filingflow.llm.workers import held
from filingflow.session import ship_library

IDS_MAGIC, TABLE_MAGIC, END_MAGIC = 0x184D2A50, 0x184D2A5E, 0x8F92EAB1
WITH_CHECKSUMS = 0x80
ENTRY = np.dtype([("packed", "<u4"), ("full", "<u4"), ("checksum", "<u4")])
FOOTER = struct.Struct("<IBI")
NO_ID = -(2**63)  # stands for a null document id


class TokenFileWriter:
    """Writes one file; ``close`` adds the document ids and the seek table."""

    def __init__(self, stream):
        self.stream = stream
        self.packer = zstandard.ZstdCompressor(level=3)
        self.doc_ids: list[int] = []
        self.entries: list[tuple[int, int, int]] = []
        self.n_tokens = 0

    def add(self, doc_id: int | None, ids: np.ndarray) -> None:
        content = ids.astype("<u4").tobytes()
        packed = self.packer.compress(content)
        self.stream.write(packed)
        self.doc_ids.append(NO_ID if doc_id is None else doc_id)
        self.entries.append((len(packed), len(content), xxhash.xxh64_intdigest(content) & 0xFFFFFFFF))
        self.n_tokens += len(ids)

    def close(self) -> None:
        doc_ids = np.array(self.doc_ids, "<i8").tobytes()
        self.stream.write(struct.pack("<II", IDS_MAGIC, len(doc_ids)) + doc_ids)
        table = np.array(self.entries, ENTRY).tobytes() + FOOTER.pack(len(self.entries), WITH_CHECKSUMS, END_MAGIC)
        self.stream.write(struct.pack("<II", TABLE_MAGIC, len(table)) + table)
        self.stream.close()


def read_token_file(stream, wanted: Collection[int | None] | None = None) -> Iterator[tuple[int | None, int, np.ndarray]]:
    """Yield (doc_id, start, ids) of the wanted documents, or of all; ``start`` counts ids in the file.

    ``stream`` is a random-access file.  Frames of other documents are not read.
    """
    stream.seek(stream.size() - FOOTER.size)
    n, _, magic = FOOTER.unpack(stream.read(FOOTER.size))
    if magic != END_MAGIC:
        raise ValueError("the file has no seek table; it may be cut off")
    tail = n * (ENTRY.itemsize + 8) + FOOTER.size + 8
    stream.seek(stream.size() - tail)
    doc_ids = np.frombuffer(stream.read(8 * n), "<i8").tolist()
    stream.seek(stream.size() - FOOTER.size - n * ENTRY.itemsize)
    entries = np.frombuffer(stream.read(n * ENTRY.itemsize), ENTRY)
    at = np.concatenate([[0], np.cumsum(entries["packed"], dtype=np.int64)])
    start = np.concatenate([[0], np.cumsum(entries["full"], dtype=np.int64)]) // 4
    unpacker = zstandard.ZstdDecompressor()
    position = None
    for i, doc_id in enumerate(doc_ids):
        doc_id = None if doc_id == NO_ID else doc_id
        if wanted is not None and doc_id not in wanted:
            continue
        if position != at[i]:
            stream.seek(int(at[i]))
        packed = stream.read(int(entries["packed"][i]))
        position = at[i + 1]
        content = unpacker.decompress(packed, max_output_size=int(entries["full"][i]))
        if xxhash.xxh64_intdigest(content) & 0xFFFFFFFF != entries["checksum"][i]:
            raise ValueError(f"checksum of document {doc_id} does not fit its frame")
        yield doc_id, int(start[i]), np.frombuffer(content, "<u4")


def _encoder(vocabulary: str) -> PieceEncoder:
    """The tokenizers library behind a memory of pieces."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    tokenizer = Tokenizer.from_str(vocabulary)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    encode = lambda pieces: [e.ids for e in tokenizer.encode_batch_fast(pieces, add_special_tokens=False)]
    return PieceEncoder(tokenizer, encode)


def write_token_files(documents: DataFrame, folder: str, vocabulary_file: str, end_id: int) -> list[tuple[str, int]]:
    """Encode every text and write token files to ``folder``; returns (path, first id's position) in order.

    Documents are sorted by ``doc_id`` over all files (nulls first, equal ids by
    text) and each ends with ``end_id``; a null text is empty.  A file belongs to
    one task and has a name of its own for each attempt, and only files of attempts
    that succeeded are returned, so a lost executor leaves no gap and no repetition.
    """
    ship_library(documents.sparkSession)
    vocabulary = documents.sparkSession.sparkContext.broadcast(read_text_file(vocabulary_file))

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        text = vocabulary.value
        encoder = held(f"token files {hash(text)}", lambda: _encoder(text))
        writer, path = None, ""
        for batch in batches:
            doc_ids, texts = batch.column("doc_id").to_pylist(), batch.column("text")
            for row, end, _, _ in text_slices(texts, ENCODED_BYTES):
                ids, bounds = encoder(texts.slice(row, end - row).fill_null("").to_pylist())
                for i in range(end - row):
                    if writer is None:
                        target, base = file_system(folder)
                        target.create_dir(base, recursive=True)
                        path = f"{base}/tokens-{uuid.uuid4().hex}.zst"
                        writer = TokenFileWriter(target.open_output_stream(path, compression=None))
                    writer.add(doc_ids[row + i], np.append(ids[bounds[i] : bounds[i + 1]], end_id))
        if writer is not None:
            writer.close()
            name = path.rpartition("/")[2]
            yield pa.RecordBatch.from_pylist([{"name": name, "first": writer.doc_ids[0], "n_tokens": writer.n_tokens}])

    ordered = documents.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id", F.hash("text"))
    files = ordered.mapInArrow(write, "name string, first long, n_tokens long").collect()
    files.sort(key=lambda f: f["first"])
    starts = accumulate((f["n_tokens"] for f in files), initial=0)
    return [(f"{folder}/{f['name']}", start) for f, start in zip(files, starts, strict=False)]


def read_token_files(spark: SparkSession, files: list[tuple[str, int]]) -> DataFrame:
    """Read token files back: (doc_id, start, ids), ids as little-endian unsigned 32-bit integers."""
    ship_library(spark)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for file in batch.to_pylist():
                source, path = file_system(file["path"])
                rows = []
                with source.open_input_file(path) as stream:
                    for doc_id, start, ids in read_token_file(stream):
                        rows.append({"doc_id": doc_id, "start": file["start"] + start, "ids": ids.tobytes()})
                        if len(rows) == 500:
                            yield pa.RecordBatch.from_pylist(rows, schema)
                            rows = []
                if rows:
                    yield pa.RecordBatch.from_pylist(rows, schema)

    schema = pa.schema([("doc_id", pa.int64()), ("start", pa.int64()), ("ids", pa.binary())])
    listed = spark.createDataFrame(files, "path string, start long")
    return listed.mapInArrow(read, "doc_id long, start long, ids binary")


def token_file_index(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write every document to token files, each ended by id 0, and report what the files hold."""
    documents = read_table(spark, source_dir, "documents")
    files = write_token_files(documents, new_folder(spark, "token-files"), default_vocabulary(), end_id=0)
    return read_token_files(spark, files).select(
        "doc_id", "start", F.floor(F.octet_length("ids") / 4).alias("n_tokens"), F.crc32("ids").alias("ids_crc32")
    )
