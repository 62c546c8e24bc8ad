"""Shared pieces of the corpus operators: row keys, stored intermediates, shared folders."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator

from pyarrow import RecordBatch
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from filingflow.session import shared_dir


def read_table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """One Parquet table of a source folder."""
    return spark.read.parquet(f"{source_dir}/{name}.parquet")


def text_key(id_column: str, text_column: str) -> Column:
    """Names a row by its id and text, so a repeated or missing id does not mix up two texts.

    Rows that agree in both get the same key, and the same result.  The text stands as a
    hash of 128 bits.
    """
    return F.struct(
        F.col(id_column).alias("id"),
        F.xxhash64(F.col(text_column)).alias("text"),
        F.xxhash64(F.lit(1), F.col(text_column)).alias("again"),
    )


def quoted(names: list[str]) -> list[Column]:
    """The columns of these names, which may hold dots."""
    return [F.col(f"`{name}`") for name in names]


def unused_name(df: DataFrame, name: str) -> str:
    """``name``, or a longer one if ``df`` has such a column."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name += "_"
    return name


def new_folder(spark: SparkSession, kind: str) -> str:
    """A fresh path in the folder that all executors share; nothing is there yet."""
    return f"{shared_dir(spark)}/{kind}-{uuid.uuid4().hex}"


def stored(df: DataFrame, kind: str) -> DataFrame:
    """Write ``df`` as Parquet in the shared folder and go on from the written rows.

    This cuts the lineage like a checkpoint, but the rows are compressed and
    their columns can be pruned.
    """
    path = new_folder(df.sparkSession, kind)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def with_column(df: DataFrame, column: str) -> StructType:
    """The schema of ``df`` followed by more columns, written as ``name type, ...``."""
    return StructType([*df.schema.fields, *StructType.fromDDL(column).fields])


def map_batches(rows: DataFrame, function: Callable[[Iterator[RecordBatch]], Iterator[RecordBatch]], schema: StructType) -> DataFrame:
    """``rows.mapInArrow``, which by itself takes no column names with dots."""
    names = rows.columns
    numbered = StructType([StructField(f"_{i}", f.dataType) for i, f in enumerate(schema.fields)])

    def named(batches: Iterator[RecordBatch]) -> Iterator[RecordBatch]:
        return function(batch.rename_columns(names) for batch in batches)

    return rows.toDF(*(f"_{i}" for i in range(len(names)))).mapInArrow(named, numbered).toDF(*schema.names)
