"""The landing area as the pipeline sees it.

Uploads arrive as two kinds of Parquet files, appended over time and never
rewritten::

    <landing>/landing_files/      the file listing (one row per received file)
    <landing>/rows/<REGIME>/      row elements: (file_path, row_no, xml)

Files may lie in folders below these.  Both are read as file streams, so every run takes only the files added since
the previous run, as recorded in the reading query's checkpoint.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import BooleanType, LongType, StringType, StructField, StructType, TimestampType

LISTING_SCHEMA = StructType(
    [
        StructField("file_path", StringType()),
        StructField("file_name", StringType()),
        StructField("regime", StringType()),
        StructField("size_bytes", LongType()),
        StructField("modified_at", TimestampType()),
        StructField("discovered_at", TimestampType()),
        StructField("header_xml", StringType()),
    ]
)
NESTED = {"recursiveFileLookup": "true"}
ROW_SCHEMA = StructType(
    [
        StructField("file_path", StringType()),
        StructField("row_no", LongType()),
        StructField("xml", StringType()),
    ]
)
SUBMITTED_ROW_SCHEMA = StructType([*ROW_SCHEMA.fields, StructField("complete", BooleanType())])


@dataclass(frozen=True)
class Landing:
    spark: SparkSession
    root: str

    @property
    def listing_path(self) -> str:
        return f"{self.root.rstrip('/')}/landing_files"

    def rows_path(self, regime: str) -> str:
        return f"{self.root.rstrip('/')}/rows/{regime.upper()}"

    def listing_stream(self) -> DataFrame:
        return self.spark.readStream.options(**NESTED).schema(LISTING_SCHEMA).parquet(self.listing_path)

    def rows_stream(self, regime: str) -> DataFrame:
        return self.spark.readStream.options(**NESTED).schema(ROW_SCHEMA).parquet(self.rows_path(regime))

    def listing(self) -> DataFrame:
        """Everything listed so far, as a static table (for lineage lookups)."""
        return self.spark.read.options(**NESTED).schema(LISTING_SCHEMA).parquet(self.listing_path)

    def submitted_rows(self, regime: str) -> DataFrame:
        """Rows read from whole files, and whether each was ``complete``."""
        return self.spark.read.options(**NESTED).schema(SUBMITTED_ROW_SCHEMA).parquet(self.rows_path(regime))

    def rows(self, regime: str) -> DataFrame:
        return self.spark.read.options(**NESTED).schema(ROW_SCHEMA).parquet(self.rows_path(regime))


def under(landing_path: str, file_path_col):
    """True for files below a regime's landing path."""
    from pyspark.sql import functions as F

    return file_path_col.startswith(F.lit(landing_path.rstrip("/") + "/"))
