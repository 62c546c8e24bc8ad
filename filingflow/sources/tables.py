"""Reading the landed data.

A source folder holds one Parquet dataset per table, ``<folder>/<table>.parquet``:

* ``landing_files`` – one row per received file (path, regime, times, envelope text);
  the listing can be replayed, so equal paths are copies.
* ``emir_stat_rows`` / ``mifir_tx_rows`` – one row per row element, as XML text.
* ``regime_settings`` – one row per configured regime.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

ROW_TABLES = {"EMIR": ("emir_stat_rows", "stat_xml"), "MIFIR": ("mifir_tx_rows", "tx_xml")}


def read_table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{source_dir.rstrip('/')}/{name}.parquet")


def spread(df: DataFrame) -> DataFrame:
    """Give a CPU-heavy stage at least one task per core.

    A scan with fewer input splits than the cluster's parallelism is spread
    round-robin; a large input already has more splits and is left as it is,
    so no shuffle is added at scale.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < cores:
        return df.repartition(cores)
    return df


def landing_listing(spark: SparkSession, source_dir: str, regime: str | None = None) -> DataFrame:
    """The file listing with replayed copies removed, optionally one regime's files."""
    files = read_table(spark, source_dir, "landing_files")
    if regime is not None:
        files = files.filter(F.col("regime") == regime)
    return files.dropDuplicates(["file_path"])


def row_table(spark: SparkSession, source_dir: str, regime: str, text_col: str = "xml") -> DataFrame:
    """(file_path, row_no, <text_col>) for every row element of a regime."""
    name, col = ROW_TABLES[regime]
    return read_table(spark, source_dir, name).select("file_path", "row_no", F.col(col).alias(text_col))


def regime_settings(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_table(spark, source_dir, "regime_settings")
