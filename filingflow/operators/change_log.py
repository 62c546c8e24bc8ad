"""What changed from one report of a trade to the next, element by element."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..session import cut_lineage, ship_library
from ..sources.leaves import leaf_values
from .numbering import numbered

# Reports of one trade that a task compares in a row; a trade with more spreads over tasks.
BLOCK = 1000
_KEPT = ["trade_id", "reporting_ts", "file_path", "row_no"]


def leaf_changes(before: dict[str, str], after: dict[str, str]) -> list[tuple[str, str | None, str | None]]:
    """(path, old, new) of every leaf that was added, removed or changed."""
    paths = sorted(before.keys() | after.keys())
    return [(p, before.get(p), after.get(p)) for p in paths if before.get(p) != after.get(p)]


def _changes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    # A report is compared twice in succession: as the later one, then as the earlier one.
    last_text, last_leaves = None, {}
    for batch in batches:
        rows, found = [], []
        for row, (text, earlier) in enumerate(zip(*(batch.column(c).to_pylist() for c in ("xml", "earlier")), strict=True)):
            before = last_leaves if earlier == last_text else dict(leaf_values(earlier, numbered=True) or ())
            last_text, last_leaves = text, dict(leaf_values(text, numbered=True) or ())
            changes = leaf_changes(before, last_leaves)
            rows += [row] * len(changes)
            found += changes
        kept = batch.select(_KEPT).take(pa.array(rows, pa.int64()))
        columns = [pa.array([change[i] for change in found], pa.string()) for i in range(3)]
        yield pa.RecordBatch.from_arrays([*kept.columns, *columns], names=[*_KEPT, "path", "old_value", "new_value"])


def change_log(reports: DataFrame, block: int = BLOCK) -> DataFrame:
    """One row per leaf that differs between a report and the trade's previous one.

    ``reports`` has ``trade_id``, ``reporting_ts``, ``modified_at``, ``file_path``, ``row_no`` and ``xml``.
    A trade's reports follow each other by these times, then by file path and row number.
    The first report of a trade gives nothing, nor do reports without a trade id; a
    report that arrived several times counts once.
    """
    ship_library(reports.sparkSession)
    texts = cut_lineage(reports).where("trade_id is not null").dropDuplicates(["file_path", "row_no"])
    order = ["reporting_ts", "modified_at", "file_path", "row_no"]
    places = numbered(texts.select("trade_id", *order), "trade_id", order, "place")
    placed = texts.join(places.select("file_path", "row_no", "place"), ["file_path", "row_no"])
    # The last report of a block is also the first of the next one, where it is only compared with.
    number = F.floor(F.col("place") / block)
    blocks = F.when(F.col("place") % block == block - 1, F.array(number, number + 1)).otherwise(F.array(number))
    earlier = F.lag("xml").over(Window.partitionBy("trade_id", "block").orderBy("place"))
    pairs = placed.withColumn("block", F.explode(blocks)).withColumn("earlier", earlier)
    differing = pairs.where("earlier is not null and earlier <> xml").select(*_KEPT, "xml", "earlier")
    return differing.mapInArrow(
        _changes,
        "trade_id string, reporting_ts timestamp, file_path string, row_no long, path string, old_value string, new_value string",
    )
