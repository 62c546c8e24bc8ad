"""Size-checked joins and the shared folder."""

from __future__ import annotations

from pyspark.sql import functions as F

from filingflow.session import lookup_join, shared_dir


def _strategy(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_lookup_join_broadcasts_only_within_bounds(spark):
    big = spark.range(1000).select((F.col("id") % 10).alias("k"), F.col("id"))
    small = spark.range(10).select(F.col("id").alias("k"), F.lit("x" * 50).alias("v"))
    assert "BroadcastExchange" in _strategy(lookup_join(big, small, "k"))
    over = lookup_join(big, small, "k", max_broadcast_bytes=100)
    assert "_lookup_salt" in _strategy(over)
    assert over.count() == 1000
    assert over.filter(F.col("v").isNull()).count() == 0
    assert sorted(r.k for r in over.select("k").distinct().collect()) == list(range(10))


def test_salted_lookup_keeps_unmatched_rows_and_hot_keys(spark):
    # One key holds most rows; keys 7..9 have no lookup row.
    big = spark.range(5000).select(F.when(F.col("id") < 4000, 0).otherwise(F.col("id") % 10).alias("k"), "id")
    small = spark.range(7).select(F.col("id").cast("int").alias("k"), (F.col("id") * 10).alias("v"))
    joined = lookup_join(big, small, "k", max_broadcast_rows=1)
    expected = {r.id: (r.k * 10 if r.k < 7 else None) for r in big.collect()}
    assert {r.id: r.v for r in joined.collect()} == expected


def test_shared_dir_lies_in_the_checkpoint_dir(spark):
    # Spark registers a fresh sub-folder of the configured checkpoint folder.
    assert spark.conf.get("spark.checkpoint.dir").rstrip("/") in shared_dir(spark)
