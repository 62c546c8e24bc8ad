"""Trade and transaction lifecycles across submissions.

* ``trade_latest_state``: EMIR reports a state of every open trade each day, so a
  trade id appears in many rows; the latest state per trade id is the usual
  starting point for position reporting.
* ``cancelled_transactions``: a MiFIR cancellation is a separate row carrying
  the id of an earlier transaction; this pairs each cancelled id with its new
  reports.

Both reduce rows per key with map-side partial aggregation before any shuffle,
so a key holding a large share of all rows costs one partial row per task.  No
window sort and no pairing of rows within a key is needed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.columns import at, path_root
from ..functions.filenames import emir_row_reporting_date
from ..session import cut_lineage
from . import emir_columns as C
from . import mifir_columns as M


def trade_latest_state(raw: DataFrame) -> DataFrame:
    """One row per EMIR trade id with its latest reported state.

    Latest means the greatest reporting time, then the latest file
    modification, then the greatest file path and row position (so repeated
    identical rows give one answer).  Rows that did not parse or carry no
    trade id are left out.  ``reports`` counts the rows of the trade.
    """
    r = path_root("row")
    t = C.TX
    states = raw.select(
        at(r, f"{t}.TxId.UnqTxIdr").alias("trade_id"),
        F.struct(
            at(r, "CtrPtySpcfcData.RptgTmStmp").alias("reporting_ts"),
            F.col("_file_modification_time").alias("file_modified_at"),
            F.col("file_path"),
            F.col("row_no"),
        ).alias("order"),
        F.struct(
            F.col("file_path"),
            F.col("row_no"),
            at(r, "CtrPtySpcfcData.RptgTmStmp").alias("reporting_ts"),
            emir_row_reporting_date(F.col("_file_modification_time")).alias("reporting_date"),
            at(r, "CmonTradData.CtrctMod.ActnTp").alias("action_type"),
            at(r, "CtrPtySpcfcData.CtrPty.RptgCtrPty.Id.Lgl.Id.LEI").alias("reporter_lei"),
            at(r, "CtrPtySpcfcData.CtrPty.OthrCtrPty.IdTp.Lgl.Id.LEI").alias("other_cp_lei"),
            at(r, "CmonTradData.CtrctData.AsstClss").alias("asset_class"),
            at(r, f"{t}.NtnlAmt.FrstLeg.Amt.Amt._VALUE").alias("notional_first_leg_amount"),
            at(r, f"{t}.NtnlAmt.FrstLeg.Amt.Amt._Ccy").alias("notional_first_leg_ccy"),
            at(r, "CtrPtySpcfcData.Valtn.CtrctVal.Amt._VALUE").alias("contract_value"),
            at(r, "CtrPtySpcfcData.Valtn.CtrctVal.Amt._Ccy").alias("contract_value_ccy"),
            at(r, "CtrPtySpcfcData.Valtn.CtrctVal.Sgn").alias("contract_value_sign"),
        ).alias("state"),
    )
    latest = cut_lineage(states).filter(F.col("trade_id").isNotNull()).groupBy("trade_id").agg(
        F.max_by("state", "order").alias("state"),
        F.count(F.lit(1)).alias("reports"),
    )
    return latest.select("trade_id", "state.*", "reports")


def cancelled_transactions(raw: DataFrame) -> DataFrame:
    """One row per MiFIR transaction id that has both new and cancellation rows.

    Both sides are counted in one pass over the rows of each id: row count, first
    file by path, earliest reporting date.
    """
    r = path_root("row")
    rows = cut_lineage(
        raw.select(
            M.action_type(r).alias("action_type"),
            M.transaction_id(r).alias("transaction_id"),
            "file_path",
            "reporting_date",
        )
    )

    def side(action: str, prefix: str) -> list[Column]:
        chosen = F.col("action_type") == action
        return [
            F.count(F.when(chosen, 1)).alias(f"{prefix}_reports"),
            F.min(F.when(chosen, F.col("file_path"))).alias(f"first_{prefix}_file"),
            F.min(F.when(chosen, F.col("reporting_date"))).alias(f"first_{prefix}_date"),
        ]

    both = rows.filter(F.col("transaction_id").isNotNull()).groupBy("transaction_id").agg(*side("NEW", "new"), *side("CXL", "cancel"))
    return both.filter("new_reports > 0 and cancel_reports > 0").withColumn(
        "days_to_cancel", F.datediff("first_cancel_date", "first_new_date")
    )


def late_trade_reports(raw: DataFrame, days: int = 7) -> DataFrame:
    """Per reporting counterparty LEI: reports, late reports and the worst lateness in days.

    A report is late when its file was modified more than ``days`` days after
    the report's reporting time.  Rows that did not parse, lack a reporting
    time, or come from an unlisted file are not counted; a NULL LEI forms its
    own group.  One group-by, combined per task before the shuffle, so a
    dominant reporter costs one partial row per task.
    """
    r = path_root("row")
    reported = at(r, "CtrPtySpcfcData.RptgTmStmp")
    lateness = (F.unix_seconds(F.col("_file_modification_time")) - F.unix_seconds(reported)) / 86400.0
    rows = cut_lineage(
        raw.select(
            at(r, "CtrPtySpcfcData.CtrPty.RptgCtrPty.Id.Lgl.Id.LEI").alias("reporter_lei"),
            lateness.alias("days_late"),
        )
    ).filter("days_late is not null")
    late = F.col("days_late") > F.lit(days)
    return rows.groupBy("reporter_lei").agg(
        F.count(F.lit(1)).alias("reports"),
        F.count(F.when(late, 1)).alias("late_reports"),
        F.max(F.when(late, F.floor("days_late"))).cast("int").alias("max_days_late"),
    )
