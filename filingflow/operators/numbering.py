"""Numbers for the rows of each group, in order, for groups of any size."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..session import cut_lineage


def numbered(rows: DataFrame, group: str, order: list[str], name: str) -> DataFrame:
    """Add ``name``: each row's place in its group, from 0, in ascending order (NULL first).

    ``group`` is never NULL.  A window over a group would sort it in one task.  Here the
    rows are first cut into parts that follow each other in the whole order, so a large
    group spans several parts; each part is numbered by itself, from the number of rows
    that the group has in earlier parts.
    """
    part, start = f"_{name}_part", f"_{name}_start"
    parts = cut_lineage(cut_lineage(rows).repartitionByRange(group, *order).withColumn(part, F.spark_partition_id()))
    earlier = Window.partitionBy(group).orderBy(part).rowsBetween(Window.unboundedPreceding, -1)
    sizes = parts.groupBy(group, part).agg(F.count(F.lit(1)).alias("_size"))
    # Only the first group of a part can have rows in earlier ones: at most one row per part.
    starts = sizes.select(group, part, F.sum("_size").over(earlier).alias(start)).where(F.col(start).isNotNull())
    place = F.row_number().over(Window.partitionBy(part, group).orderBy(*order)) - 1
    counted = parts.withColumn(name, place).join(F.broadcast(starts), [group, part], "left")
    return counted.withColumn(name, F.col(name) + F.coalesce(start, F.lit(0))).select(*rows.columns, name)
