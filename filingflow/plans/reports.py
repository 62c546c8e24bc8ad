"""Reconciling rows with the files they came from.

Row tables are large and one file may hold a large share of all rows, while
the file side is one row per file.  Every report therefore aggregates rows per
file first (a partial, map-side combined aggregation that is immune to a hot
file) and only then joins the per-file result to the file side.  Both sides of
that join are per file, so adaptive execution chooses its strategy from the
measured sizes of the shuffled sides; rows themselves are only joined to a
per-file lookup through ``lookup_join``, which measures the lookup before
broadcasting it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import lookup_join


def records_per_file(rows: DataFrame) -> DataFrame:
    """(file_path, number_of_records): rows read per file, repeats and bad rows included."""
    return rows.groupBy("file_path").agg(F.count(F.lit(1)).alias("number_of_records"))


def record_count_check(files: DataFrame, rows: DataFrame) -> DataFrame:
    """Declared record count of each file against the rows read from it.

    ``files`` has (file_path, declared_records); a file without rows reads 0.
    """
    counts = records_per_file(rows).withColumnRenamed("number_of_records", "rows_read")
    joined = files.join(counts, "file_path", "left")
    rows_read = F.coalesce(F.col("rows_read"), F.lit(0)).cast("bigint")
    return joined.select(
        "file_path",
        "declared_records",
        rows_read.alias("rows_read"),
        (F.col("declared_records").cast("bigint") == rows_read).alias("matches"),
    )


def files_with_failures(files: DataFrame, raw: DataFrame) -> DataFrame:
    """Per file, how many of its rows were quarantined (0 when none)."""
    bad = (
        raw.filter(F.col("corrupt"))
        .groupBy("file_path")
        .agg(F.count(F.lit(1)).alias("quarantined_rows"))
    )
    joined = files.select("file_path").join(bad, "file_path", "left")
    n = F.coalesce(F.col("quarantined_rows"), F.lit(0)).cast("bigint")
    return joined.select("file_path", n.alias("quarantined_rows"), (n > 0).alias("has_failures"))


def quarantine_by_sender(files: DataFrame, raw: DataFrame) -> DataFrame:
    """Per envelope sender: files, rows read and rows quarantined.

    ``files`` has (file_path, sender_lei); a NULL sender forms its own group.
    """
    per_file = raw.groupBy("file_path").agg(
        F.count(F.lit(1)).alias("rows_read"),
        F.count(F.when(F.col("corrupt"), 1)).alias("quarantined"),
    )
    joined = files.join(per_file, "file_path", "left")
    return joined.groupBy("sender_lei").agg(
        F.count(F.lit(1)).alias("files"),
        F.coalesce(F.sum("rows_read"), F.lit(0)).cast("bigint").alias("rows_read"),
        F.coalesce(F.sum("quarantined"), F.lit(0)).cast("bigint").alias("quarantined"),
    )


def rows_with_envelope(rows: DataFrame, envelopes: DataFrame) -> DataFrame:
    """Attach per-file envelope columns to every row; unlisted files keep NULLs."""
    return lookup_join(rows, envelopes, "file_path", "left")


def new_and_cancelled_per_file(transactions: DataFrame) -> DataFrame:
    """Per file name and action: transaction count and total monetary price.

    ``transactions`` has (file_name, action_type, price_amount).
    """
    return transactions.groupBy("file_name", "action_type").agg(
        F.count(F.lit(1)).alias("transactions"),
        F.sum("price_amount").cast("decimal(38,5)").alias("price_total"),
    )
