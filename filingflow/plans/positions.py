"""Open positions and daily turnover, from the latest report of each trade or transaction.

Every report is first cut down to the few columns a total needs.  ``max_by`` then
keeps the latest report per trade with a partial aggregation in each task, so a
trade reported very often costs one partial row per task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.columns import at, choice_value, path_root
from ..session import cut_lineage
from . import emir_columns as C
from . import mifir_columns as M

CLOSING_ACTIONS = ("TERM", "EROR")


def _signed(amount: Column, sign: Column) -> Column:
    return F.when(~sign, -amount).otherwise(amount)


def _total(amount: str) -> Column:
    return F.sum(amount).cast("decimal(38,5)")


def open_positions(raw: DataFrame) -> DataFrame:
    """Notional and contract value of open EMIR trades per reporter, asset class and currency.

    The latest report of a trade has the greatest reporting time, then file time,
    file path and row number; a trade whose latest action ends or voids it is not open.
    Rows that did not parse or name no trade are left out.  A trade whose notional and
    contract value have different currencies counts in both rows.
    """
    r = path_root("row")
    notional, value = f"{C.TX}.NtnlAmt.FrstLeg.Amt", "CtrPtySpcfcData.Valtn.CtrctVal"
    reporter = "CtrPtySpcfcData.CtrPty.RptgCtrPty.Id.Lgl.Id"
    reports = cut_lineage(
        raw.select(
            choice_value(at(r, f"{C.TX}.TxId.UnqTxIdr"), at(r, f"{C.TX}.TxId.Prtry.Id")).alias("trade_id"),
            F.struct(
                at(r, "CtrPtySpcfcData.RptgTmStmp").alias("reported"), "_file_modification_time", "file_path", "row_no"
            ).alias("order"),
            F.struct(
                at(r, "CmonTradData.CtrctMod.ActnTp").alias("action"),
                choice_value(at(r, f"{reporter}.LEI"), at(r, f"{reporter}.Othr.Id.Id")).alias("reporter_id"),
                at(r, "CmonTradData.CtrctData.AsstClss").alias("asset_class"),
                _signed(at(r, f"{notional}.Amt._VALUE"), at(r, f"{notional}.Sgn")).alias("notional"),
                at(r, f"{notional}.Amt._Ccy").alias("notional_ccy"),
                _signed(at(r, f"{value}.Amt._VALUE"), at(r, f"{value}.Sgn")).alias("valuation"),
                at(r, f"{value}.Amt._Ccy").alias("valuation_ccy"),
            ).alias("state"),
        )
    )
    latest = reports.where("trade_id is not null").groupBy("trade_id").agg(F.max_by("state", "order").alias("state"))
    still_open = latest.select("state.*").where(~F.coalesce(F.col("action").isin(*CLOSING_ACTIONS), F.lit(False)))
    # One entry per amount; the second does not count the trade again in the same currency.
    amounts = still_open.select(
        "reporter_id",
        "asset_class",
        F.expr(
            """inline(array(
                 named_struct('ccy', notional_ccy, 'notional', notional, 'valuation', null, 'trades', 1),
                 named_struct('ccy', valuation_ccy, 'notional', null, 'valuation', valuation,
                              'trades', if(notional is not null and notional_ccy <=> valuation_ccy, 0, 1))))"""
        ),
    ).where("notional is not null or valuation is not null")
    return amounts.groupBy("reporter_id", "asset_class", "ccy").agg(
        F.sum("trades").alias("trades"),
        _total("notional").alias("notional_total"),
        _total("valuation").alias("valuation_total"),
    )


def instrument_daily_turnover(raw: DataFrame) -> DataFrame:
    """Transactions, units and turnover per trade date (UTC), instrument, venue and currency.

    Reports with the same transaction id and executing party concern one transaction;
    its latest report (file time, then file path and row number) decides, and a
    cancelled transaction is left out.  Units and turnover cover the transactions
    that have both a number of units and a monetary price.
    """
    r = path_root("row")
    reports = cut_lineage(
        raw.select(
            M.transaction_id(r).alias("transaction_id"),
            choice_value(at(r, "New.ExctgPty"), at(r, "Cxl.ExctgPty")).alias("executing_party"),
            M.action_type(r).alias("action"),
            F.struct("_file_modification_time", "file_path", "row_no").alias("order"),
            F.struct(
                M.action_type(r).alias("action"),
                at(r, "New.Tx.TradDt").alias("traded_at"),
                choice_value(at(r, "New.FinInstrm.Id"), at(r, "New.FinInstrm.Othr.FinInstrmGnlAttrbts.Id")).alias(
                    "instrument_isin"
                ),
                at(r, "New.Tx.TradVn").alias("venue_mic"),
                at(r, "New.Tx.Pric.Pric.MntryVal.Amt._Ccy").alias("ccy"),
                at(r, "New.Tx.Qty.Unit").alias("units"),
                _signed(
                    at(r, "New.Tx.Pric.Pric.MntryVal.Amt._VALUE"), at(r, "New.Tx.Pric.Pric.MntryVal.Sgn")
                ).alias("price"),
            ).alias("report"),
        )
    )
    latest = (
        reports.where("action in ('NEW', 'CXL') and transaction_id is not null and executing_party is not null")
        .groupBy("transaction_id", "executing_party")
        .agg(F.max_by("report", "order").alias("report"))
        .select("report.*")
        .where("action = 'NEW'")
    )
    day = F.date_from_unix_date(F.floor(F.unix_seconds("traded_at") / 86400).cast("int"))
    return (
        latest.withColumns(
            {
                "trade_date": day,
                "turnover": F.col("units") * F.col("price"),
                "units": F.when(F.col("price").isNotNull(), F.col("units")),
            }
        )
        .groupBy("trade_date", "instrument_isin", "venue_mic", "ccy")
        .agg(F.count(F.lit(1)).alias("transactions"), _total("units").alias("units"), _total("turnover").alias("turnover"))
    )
