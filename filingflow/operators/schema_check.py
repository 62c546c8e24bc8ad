"""Rows judged by every version of a message schema, before a regime changes to one."""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ..layouts import Layout
from ..layouts.schema_text import element_schema
from ..session import ship_library
from ..sources.rows import rule_check, strip_namespaces
from .schema_reasons import SchemaReasons


def valid_under(spark: SparkSession, text: Column, regime: str, row_tag: str, xsd_text: str) -> Column:
    """True for a well-formed row that keeps every rule of its declaration in the schema.

    Namespaces and prefixes don't count, so a row written for one version can be judged by another.
    """
    layout = Layout(regime, row_tag, StructType(), StructType(), row_schema=element_schema(xsd_text, row_tag))
    return ~rule_check(spark, text, layout)


def version_verdicts(rows: DataFrame, regime: str, row_tag: str, schemas: dict[int, str]) -> DataFrame:
    """Every row once for each schema version, with ``version`` and ``valid``; the row's text is read in one pass.

    ``rows`` has ``xml`` and ``complete``; ``schemas`` holds the XSD text of each version.
    """
    verdicts = [
        F.struct(
            F.lit(version).alias("version"),
            (F.col("complete") & valid_under(rows.sparkSession, F.col("xml"), regime, row_tag, text)).alias("valid"),
        )
        for version, text in schemas.items()
    ]
    return rows.select("*", F.inline(F.array(*verdicts)))


def rejection_reason(version: Column, text: Column, row_tag: str, schemas: dict[int, str]) -> Column:
    """The first breach of a rejected row by the schema of its version."""
    ship_library(SparkSession.getActiveSession())

    @F.pandas_udf("string")
    def explain(batches: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.Series]:
        reasons = {v: SchemaReasons(xsd, row_tag) for v, xsd in schemas.items()}
        for versions, texts in batches:
            yield pd.Series([reasons[v].reason(t) or "rejected by the schema" for v, t in zip(versions, texts, strict=True)], dtype=object)

    return explain(version, strip_namespaces(text))


def version_counts(files: DataFrame, rows: DataFrame, regime: str, row_tag: str, schemas: dict[int, str], rejected: str) -> DataFrame:
    """(file_path, version, rows, valid_rows, invalid_rows) for every file and version, also for files without rows.

    Every rejected row is appended to the Parquet table ``rejected`` with its text, the version
    and the reason.  Counts are taken from the verdicts stored beside it, so rows are judged once.
    """
    spark = rows.sparkSession
    verdicts = version_verdicts(rows, regime, row_tag, schemas)
    text = F.when(~F.col("valid"), F.col("xml")).alias("xml")
    verdicts.select("file_path", "row_no", "version", "valid", text).write.mode("append").parquet(f"{rejected}-verdicts")
    judged = spark.read.parquet(f"{rejected}-verdicts")
    reason = rejection_reason(F.col("version"), F.col("xml"), row_tag, schemas)
    invalid = judged.where(~F.col("valid"))
    invalid.select("file_path", "row_no", "version", reason.alias("reason"), "xml").write.mode("append").parquet(rejected)
    counted = judged.groupBy("file_path", "version").agg(
        F.count(F.lit(1)).alias("rows"), F.count_if("valid").alias("valid_rows")
    )
    every = files.distinct().select("file_path", F.explode(F.array(*map(F.lit, schemas))).alias("version"))
    filled = [F.coalesce(c, F.lit(0).cast("long")).alias(c) for c in ("rows", "valid_rows")]
    return every.join(counted, ["file_path", "version"], "left").select(
        "file_path", "version", *filled, (filled[0] - filled[1]).alias("invalid_rows")
    )
