"""Connected components of a link table, as repeated Spark joins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from filingflow.llm.tables import stored


def _large_star(edges: DataFrame) -> DataFrame:
    """Link each node's larger neighbours to the smallest node among it and its neighbours."""
    both = edges.select(F.col("high").alias("node"), F.col("low").alias("other")).unionAll(
        edges.select(F.col("low").alias("node"), F.col("high").alias("other"))
    )
    least = both.groupBy("node").agg(F.min("other").alias("least")).select("node", F.least("node", "least").alias("low"))
    least = stored(least, "links")  # a join of two plain shuffles splits a node with many links
    return both.where("other > node").join(least, "node").select(F.col("other").alias("high"), "low").distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Link each node and its smaller neighbours to the smallest of them."""
    least = edges.groupBy("high").agg(F.min("low").alias("least"))
    lower = edges.join(least, "high").where("low > least").select(F.col("low").alias("high"), F.col("least").alias("low"))
    return lower.unionAll(least.select("high", F.col("least").alias("low"))).distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component) for every linked node; ``component`` is the smallest node reachable from it.

    ``links`` has two columns of one type, in any order and with repetitions.  Each
    round replaces links by links to smaller nodes, so the number of rounds grows
    with the logarithm of the longest path.  A node with many links is counted
    before the shuffle and joined by a plain join, which Spark splits where needed.
    """
    a, b = (F.col(c) for c in links.columns)
    edges = links.where(a != b).select(F.greatest(a, b).alias("high"), F.least(a, b).alias("low")).distinct()
    edges, before = stored(edges, "links"), None
    while True:
        state = edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("high", "low").cast("decimal(20,0)"))).first()
        if state == before or not state[0]:
            break
        before = state
        edges = stored(_small_star(_large_star(edges)), "links")
    roots = edges.select(F.col("low").alias("node"), F.col("low").alias("component")).distinct()
    return edges.select(F.col("high").alias("node"), F.col("low").alias("component")).unionAll(roots)
