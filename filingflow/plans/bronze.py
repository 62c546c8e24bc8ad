"""Bronze tables: raw rows, quarantined rows and one header row per file.

* ``raw`` keeps every row, good and bad: the typed payload (NULL when the row
  did not parse), the row's own text in ``corrupted_record`` when it is
  corrupt, ``rescued_data`` and file lineage.
* ``quarantine`` keeps the corrupt rows with a validation verdict.
* ``file_headers`` has one row per listed file, driven by the listing so that
  files without rows or with only bad rows still get a header.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.filenames import batch_filename_fields
from ..layouts import Layout
from ..operators.diagnosis import INVALID, VALID, diagnosis
from ..session import lookup_join
from ..sources.envelope import parse_envelope, parse_loose_envelope
from ..sources.rows import file_name_of, parse_rows

DISABLED = "XSD validation disabled"


def file_times(listing: DataFrame) -> DataFrame:
    """(file_path, _file_modification_time) per listed file."""
    return listing.select("file_path", F.col("modified_at").alias("_file_modification_time")).dropDuplicates(
        ["file_path"]
    )


def add_lineage(rows: DataFrame, listing: DataFrame, ingested_at: Column | None = None) -> DataFrame:
    """File name, modification time (NULL for an unlisted file) and ingestion time."""
    out = lookup_join(rows, file_times(listing), "file_path", "left")
    return out.withColumns(
        {
            "file_name": file_name_of(F.col("file_path")),
            "_ingested_at": ingested_at if ingested_at is not None else F.current_timestamp(),
        }
    )


def raw_rows(
    spark: SparkSession,
    rows: DataFrame,
    listing: DataFrame,
    layout: Layout,
    validate: bool = True,
    text_col: str = "xml",
    elements: Iterable[str] | None = None,
) -> DataFrame:
    """The raw table for one regime: every row with payload (or its ``elements``), corrupt text and lineage."""
    parsed = parse_rows(spark, rows, text_col, layout, validate=validate and bool(layout.row.fields), elements=elements)
    with_lineage = add_lineage(parsed, listing)
    # A regime without a row layout keeps no payload column (an empty struct
    # cannot be stored).
    payload = ["row"] if layout.row.fields else []
    return with_lineage.select(
        "file_path",
        "file_name",
        "row_no",
        *payload,
        F.when(F.col("corrupt"), F.col(text_col)).alias("corrupted_record"),
        F.lit(None).cast("string").alias("rescued_data"),
        "parse_failed",
        "rule_failed",
        "_file_modification_time",
        "_ingested_at",
    )


def split_corrupt(raw: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(good, bad): rows whose corrupt record is empty, and the others."""
    return raw.filter(F.col("corrupted_record").isNull()), raw.filter(F.col("corrupted_record").isNotNull())


def validation_verdict(raw: DataFrame, layout: Layout, validate: bool) -> Column:
    """Verdict text for a quarantined row.

    ``XML is valid`` when the row passes the layout and value rules (only a type
    conversion failed), ``Invalid XML: <reason>`` otherwise, or the fixed
    ``XSD validation disabled`` when validation is off.
    """
    if not validate:
        return F.lit(DISABLED)
    reason = diagnosis(F.col("corrupted_record"), layout)
    return F.when(~F.col("rule_failed"), F.lit(VALID)).otherwise(
        F.when(reason == VALID, F.lit(INVALID + "rejected by the row schema")).otherwise(reason)
    )


def quarantine(raw: DataFrame, layout: Layout, validate: bool = True) -> DataFrame:
    """Corrupt rows only, with lineage, corrupt text, rescued data and a verdict."""
    _, bad = split_corrupt(raw)
    return bad.select(
        "file_path",
        "file_name",
        "_file_modification_time",
        "_ingested_at",
        "corrupted_record",
        "rescued_data",
        validation_verdict(bad, layout, validate).alias("xsd_validation_result"),
    )


def file_headers(listing: DataFrame, layout: Layout, filename_regex: bool = True) -> DataFrame:
    """One row per listed file: lineage, the typed envelope and the batch file-name fields."""
    files = listing.dropDuplicates(["file_path"])
    name = file_name_of(F.col("file_path"))
    batch = batch_filename_fields(name, filename_regex)
    parse = parse_loose_envelope if layout.loose_envelope else parse_envelope
    envelope = [parse(F.col("header_xml"), layout.envelope).alias("hdr_pyld_metadata")] if layout.envelope.fields else []
    return files.select(
        "file_path",
        name.alias("file_name"),
        F.col("modified_at").alias("_file_modification_time"),
        F.current_timestamp().alias("_ingested_at"),
        *envelope,
        batch["batch_index"].alias("FileBatchIndex"),
        batch["batch_size"].alias("FileBatchSize"),
        batch["file_version"].alias("FileVersion"),
        batch["esma_date_str"].alias("ESMADate"),
    )
