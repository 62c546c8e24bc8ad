"""WARC archives as a Spark data source.

``register_warc(spark)`` makes the format ``warc`` known.  Archives are gzip files
with one member per record.  Each member's gzip header holds the length of the
member (the ``sl`` extra field), so the reader can go to the next record without
unpacking the payload of one it does not want.
"""

from __future__ import annotations

import hashlib
import struct
import uuid
import zlib
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from datetime import UTC, datetime
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.datasource import (
    DataSource,
    DataSourceArrowWriter,
    DataSourceReader,
    EqualTo,
    Filter,
    In,
    InputPartition,
    IsNotNull,
    WriterCommitMessage,
)

from filingflow.llm.files import file_system
from filingflow.llm.tables import new_folder, read_table, stored
from filingflow.session import ship_library

SCHEMA = (
    "record_id string, record_type string, refers_to string, target_uri string, "
    "payload_digest string, payload_bytes long, payload binary"
)
HEADERS = {
    "record_id": "WARC-Record-ID",
    "record_type": "WARC-Type",
    "refers_to": "WARC-Refers-To",
    "target_uri": "WARC-Target-URI",
    "payload_digest": "WARC-Payload-Digest",
    "payload_bytes": "X-Payload-Length",
}
HTTP_HEADER = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n\r\n"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
# gzip member header with an extra field; its content is the field "sl" of 8 bytes:
# length of the member and length of the record.
GZIP_START = b"\x1f\x8b\x08\x04\x00\x00\x00\x00\x00\xff"
EXTRA = struct.Struct("<H2sHII")
TRAILER = struct.Struct("<II")
PREFIX = len(GZIP_START) + EXTRA.size
# An archive is closed once it is this large, so that big archives do not make long tasks.
ARCHIVE_BYTES = 256_000_000
BATCH_BYTES = 4_000_000


def pack_record(record: bytes) -> bytes:
    """One gzip member that tells its own length."""
    packer = zlib.compressobj(3, zlib.DEFLATED, -15)
    packed = packer.compress(record) + packer.flush()
    size = PREFIX + len(packed) + TRAILER.size
    extra = EXTRA.pack(EXTRA.size - 2, b"sl", 8, size, len(record) & 0xFFFFFFFF)
    return GZIP_START + extra + packed + TRAILER.pack(zlib.crc32(record), len(record) & 0xFFFFFFFF)


def format_record(row: dict, date: str) -> bytes:
    """The record's text: headers, then an HTTP response; a revisit has no payload."""
    revisit = row["record_type"] == "revisit"
    block = HTTP_HEADER if revisit else HTTP_HEADER + (row["payload"] or b"")
    uri = None if row["target_uri"] is None else quote(row["target_uri"], safe="!#$%&'()*+,/:;=?@[]~")
    fields = {
        "WARC-Type": row["record_type"],
        "WARC-Record-ID": f"<{row['record_id']}>",
        "WARC-Date": date,
        "WARC-Target-URI": uri,
        "WARC-Payload-Digest": f"sha256:{row['payload_digest']}",
        "X-Payload-Length": row["payload_bytes"],
        "WARC-Refers-To": None if row["refers_to"] is None else f"<{row['refers_to']}>",
        "WARC-Profile": REVISIT_PROFILE if revisit else None,
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    head = "".join(f"{name}: {value}\r\n" for name, value in fields.items() if value is not None)
    return b"WARC/1.1\r\n" + head.encode() + b"\r\n" + block + b"\r\n\r\n"


@dataclass
class Written(WriterCommitMessage):
    """Archives that one task has finished, still under their provisional names."""

    paths: list[str]


class WarcWriter(DataSourceArrowWriter):
    """Writes archives under provisional names; the commit gives them their final ones."""

    def __init__(self, folder: str):
        self.folder = folder
        self.date = datetime.now(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")

    def write(self, iterator: Iterator[pa.RecordBatch]) -> Written:
        target, base = file_system(self.folder)
        target.create_dir(base, recursive=True)
        paths, stream, size = [], None, 0
        for batch in iterator:
            for row in batch.to_pylist():
                if stream is None:
                    paths.append(f"{base}/_{uuid.uuid4().hex}.warc.gz")
                    stream, size = target.open_output_stream(paths[-1], compression=None), 0
                member = pack_record(format_record(row, self.date))
                stream.write(member)
                size += len(member)
                if size > ARCHIVE_BYTES:
                    stream.close()
                    stream = None
        if stream is not None:
            stream.close()
        return Written(paths)

    def commit(self, messages: list[Written | None]) -> None:
        target, _ = file_system(self.folder)
        for path in (p for m in messages if m for p in m.paths):
            base, _, name = path.rpartition("/_")
            target.move(path, f"{base}/{name}")

    def abort(self, messages: list[Written | None]) -> None:
        """Provisional archives are never read, so there is nothing to undo."""


@dataclass
class Archive(InputPartition):
    """One archive, read by one task."""

    path: str


class WarcReader(DataSourceReader):
    """Plans one partition per archive and reads only the payloads that are wanted."""

    def __init__(self, folder: str, with_payload: bool):
        self.folder = folder
        self.with_payload = with_payload
        self.wanted: list[tuple[str, frozenset]] = []

    def pushFilters(self, filters: list[Filter]) -> Iterable[Filter]:
        """Take equality and IN on header columns; Spark keeps every other filter."""
        for given in filters:
            column = given.attribute[0] if isinstance(given, (EqualTo, In, IsNotNull)) else None
            if column not in HEADERS or isinstance(given, IsNotNull):
                yield given
            else:
                values = given.value if isinstance(given, In) else [given.value]
                self.wanted.append((column, frozenset(values)))

    def partitions(self) -> list[Archive]:
        target, base = file_system(self.folder)
        found = target.get_file_info(fs.FileSelector(base, allow_not_found=True))
        return [Archive(f.path) for f in found if f.path.endswith(".warc.gz") and not f.base_name.startswith("_")]

    def read(self, partition: Archive | None) -> Iterator[pa.RecordBatch]:
        if partition is None:
            return
        target, _ = file_system(self.folder)
        rows, size = [], 0
        with target.open_input_file(partition.path) as stream:
            for row in read_records(stream, self.wanted, self.with_payload):
                rows.append(row)
                size += 500 + len(row["payload"] or b"")
                if size > BATCH_BYTES:
                    yield pa.RecordBatch.from_pylist(rows, ARROW_SCHEMA)
                    rows, size = [], 0
        if rows:
            yield pa.RecordBatch.from_pylist(rows, ARROW_SCHEMA)


ARROW_SCHEMA = pa.schema(
    [
        (name, pa.int64() if name == "payload_bytes" else pa.binary() if name == "payload" else pa.string())
        for name in (*HEADERS, "payload")
    ]
)


def read_records(stream, wanted: list[tuple[str, frozenset]], with_payload: bool) -> Iterator[dict]:
    """Rows of an archive whose header fields have the wanted values."""
    at, end = 0, stream.size()
    while at < end:
        stream.seek(at)
        start = stream.read(min(4096, end - at))
        size = EXTRA.unpack_from(start, len(GZIP_START))[3]
        unpacker = zlib.decompressobj(-15)
        text = unpacker.decompress(start[PREFIX:size], 2048)
        while b"\r\n\r\n" not in text:
            more = unpacker.unconsumed_tail or stream.read(4096)
            if not more:
                raise ValueError(f"a record at byte {at} has no end of its headers")
            text += unpacker.decompress(more, 2048)
        head, _, block = text.partition(b"\r\n\r\n")
        fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
        row = {column: fields.get(name) for column, name in HEADERS.items()}
        for column in ("record_id", "refers_to"):
            row[column] = row[column] and row[column].strip("<>")
        row["payload_digest"] = row["payload_digest"].removeprefix("sha256:")
        row["payload_bytes"] = int(row["payload_bytes"])
        row["payload"] = None
        if all(row[column] in values for column, values in wanted):
            if with_payload and row["record_type"] == "response":
                rest = unpacker.unconsumed_tail
                if stream.tell() < at + size:
                    rest += stream.read(at + size - stream.tell())
                block += unpacker.decompress(rest)
                block = block[: int(fields["Content-Length"])]
                row["payload"] = block.partition(b"\r\n\r\n")[2]
                if hashlib.sha256(row["payload"]).hexdigest() != row["payload_digest"]:
                    raise ValueError(f"the payload of {row['record_id']} does not fit its digest")
            yield row
        at += size


class WarcSource(DataSource):
    """``spark.read.format("warc")``; option ``payload=false`` reads headers only."""

    @classmethod
    def name(cls) -> str:
        return "warc"

    def schema(self) -> str:
        return SCHEMA

    def reader(self, schema) -> WarcReader:
        return WarcReader(self.options["path"], self.options.get("payload", "true").lower() == "true")

    def writer(self, schema, overwrite: bool) -> WarcWriter:
        if overwrite:
            raise ValueError("archives are only added; write with mode append")
        return WarcWriter(self.options["path"])


def register_warc(spark: SparkSession) -> None:
    """Make the format known to a session and let filters reach it."""
    ship_library(spark)
    spark.conf.set("spark.sql.python.filterPushdown.enabled", "true")
    spark.dataSource.register(WarcSource)


# Equal payloads of at least this many bytes are stored once.
REVISIT_BYTES = 100


def archive_records(pages: DataFrame, revisit_bytes: int = REVISIT_BYTES) -> DataFrame:
    """The WARC records of pages: (page_id, url, html) to the columns of the format.

    Of equal payloads of at least ``revisit_bytes`` bytes the row with the smallest
    page_id is stored and the others refer to it; rows that share that page_id are
    all stored, and so are rows without a page_id.  A null html is an empty payload.
    """
    payload = F.coalesce(F.encode("html", "UTF-8"), F.lit(b""))
    rows = pages.select("page_id", "url", payload.alias("payload")).select(
        "*", F.sha2("payload", 256).alias("payload_digest"), F.octet_length("payload").cast("long").alias("payload_bytes")
    )
    first = (
        rows.where(F.col("payload_bytes") >= revisit_bytes)
        .groupBy("payload_digest")
        .agg(F.min("page_id").alias("first_id"), F.count(F.lit(1)).alias("copies"))
        .where("copies > 1")
        .select("payload_digest", "first_id")
    )
    first = stored(first, "repeated-payloads")  # a join of two plain shuffles splits a common payload
    revisit = F.col("page_id") > F.col("first_id")
    urn = lambda column: F.concat(F.lit("urn:page:"), F.col(column).cast("string"))
    return rows.join(first, "payload_digest", "left").select(
        F.coalesce(urn("page_id"), F.lit("urn:page:")).alias("record_id"),
        F.when(revisit, "revisit").otherwise("response").alias("record_type"),
        F.when(revisit, urn("first_id")).alias("refers_to"),
        F.col("url").alias("target_uri"),
        "payload_digest",
        "payload_bytes",
        F.when(revisit, F.lit(None)).otherwise(F.col("payload")).alias("payload"),
    )


def archived_pages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write all pages to WARC archives and report the records that the archives hold."""
    register_warc(spark)
    folder = new_folder(spark, "warc")
    archive_records(read_table(spark, source_dir, "pages")).write.format("warc").mode("append").save(folder)
    page = lambda column: F.expr(f"try_cast(substring({column}, 10) AS BIGINT)")
    return spark.read.format("warc").load(folder).select(
        page("record_id").alias("page_id"),
        F.coalesce(F.octet_length("payload").cast("long"), "payload_bytes").alias("payload_bytes"),
        F.coalesce(F.sha2("payload", 256), "payload_digest").alias("payload_digest"),
        "record_type",
        page("refers_to").alias("refers_to"),
    )
