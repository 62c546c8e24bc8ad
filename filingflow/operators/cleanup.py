"""Which landed files may be moved or deleted, and where to.

A file qualifies once its regime's retention has passed (measured from the
file's modification time) and its header has been read, i.e. it has a row in
the regime's file header table; a file not yet in the headers is never touched.

The plan is data: this module decides, it does not touch storage.  The moves
and deletions themselves belong to the storage's own lifecycle tooling, which
executes the plan rows.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..plans.inputs import RegimeSettings


def _regime_case(path: Column, regimes: list[RegimeSettings], value) -> Column:
    """Per-row lookup of a regime attribute by landing-path prefix (regimes are a small, fixed list)."""
    out = F.lit(None)
    for settings in sorted(regimes, key=lambda s: len(s.landing_path), reverse=True):
        prefix = settings.landing_path.rstrip("/") + "/"
        out = F.when(path.startswith(F.lit(prefix)), value(settings)).otherwise(out)
    return out


def cleanup_plan(files: DataFrame, headers: DataFrame, regimes: list[RegimeSettings], as_of: dt.datetime) -> DataFrame:
    """(file_path, action, destination) per distinct listed file.

    ``action`` is NONE, MOVE or DELETE; ``destination`` is set for MOVE only:
    the regime's destination followed by the path below its landing path.
    """
    path = F.col("file_path")
    mode = _regime_case(path, regimes, lambda s: F.lit((s.clean_source_mode or "OFF").upper()))
    retention = _regime_case(path, regimes, lambda s: F.lit(int(s.retention_days or 0)))
    landing = _regime_case(path, regimes, lambda s: F.lit(s.landing_path.rstrip("/")))
    target = _regime_case(path, regimes, lambda s: F.lit(s.clean_source_destination))
    cutoff = F.lit(as_of).cast("timestamp") - F.make_dt_interval(retention)
    read = headers.select("file_path").dropDuplicates(["file_path"]).withColumn("_has_header", F.lit(True))
    listed = files.select("file_path", "modified_at").dropDuplicates(["file_path"])
    joined = listed.join(read, "file_path", "left")
    due = mode.isin("MOVE", "DELETE") & (F.col("modified_at") <= cutoff) & F.col("_has_header").isNotNull()
    action = F.when(due, mode).otherwise(F.lit("NONE"))
    destination = F.when(
        due & (mode == "MOVE"),
        F.concat(F.regexp_replace(target, "/+$", ""), F.substring(path, F.length(landing) + 1, 1 << 30)),
    )
    return joined.select("file_path", action.alias("action"), destination.alias("destination"))


def not_yet_done(plan: DataFrame, done: DataFrame) -> DataFrame:
    """Plan rows for files not acted on by an earlier run (so no file is acted on twice)."""
    return plan.join(done.select("file_path").dropDuplicates(["file_path"]), "file_path", "left_anti")


def record_actions(plan: DataFrame, log_path: str, dry_run: bool = True) -> DataFrame:
    """The MOVE and DELETE rows of ``plan`` not yet in the action log at ``log_path``.

    Unless ``dry_run``, they are appended to the log under a fresh run id; the
    storage's lifecycle tooling executes logged actions, and a later run skips
    files already logged.  A dry run only returns the rows and writes nothing.
    """
    spark = plan.sparkSession
    try:
        done = spark.read.parquet(log_path)
    except AnalysisException:
        done = spark.createDataFrame([], "file_path string")
    due = not_yet_done(plan.filter(F.col("action") != "NONE"), done)
    if dry_run:
        return due
    run_id = uuid.uuid4().hex
    due.withColumns({"run_id": F.lit(run_id), "planned_at": F.current_timestamp()}).write.mode("append").parquet(
        log_path
    )
    logged = spark.read.parquet(log_path)
    return logged.filter(F.col("run_id") == run_id).select(*plan.columns)
