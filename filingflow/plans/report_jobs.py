"""Named reconciliation jobs: rows against the files and envelopes they came from."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.columns import at, path_root
from ..functions.filenames import to_int, utc_timestamp
from ..operators import path_profile
from ..sources.rows import file_name_of
from ..session import cut_lineage
from ..sources.tables import landing_listing, row_table, spread
from . import emir_columns, inputs, lifecycle, mifir, mifir_columns, positions, reports


# Expected result of records_per_file as DuckDB SQL; tests compare the job with it.
RECORDS_PER_FILE_SQL = """
SELECT file_path, CAST(count(*) AS BIGINT) AS number_of_records FROM mifir_tx_rows GROUP BY file_path
"""


def records_per_file(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rows read per MiFIR file, filling the envelope's missing record count."""
    return reports.records_per_file(row_table(spark, source_dir, "MIFIR").select("file_path"))


def record_count_check(spark: SparkSession, source_dir: str) -> DataFrame:
    """Declared record count of each EMIR file against the rows read from it."""
    declared = at(path_root("env"), "Pyld.Document.DerivsTradStatRpt.RptHdr.NbRcrds")
    files = inputs.envelopes(spark, source_dir, "EMIR").select(
        "file_path", to_int(F.trim(declared)).alias("declared_records")
    )
    return reports.record_count_check(files, row_table(spark, source_dir, "EMIR").select("file_path"))


def _validated_emir(spark: SparkSession, source_dir: str) -> DataFrame:
    validate = inputs.settings_for(spark, source_dir, "EMIR").enable_xsd_validation
    rows = inputs.parsed_rows(spark, source_dir, "EMIR", validate=validate, elements=())
    return cut_lineage(rows.select("file_path", "corrupt"))


def files_with_failures(spark: SparkSession, source_dir: str) -> DataFrame:
    """Which listed EMIR files had rows quarantined, and how many."""
    files = landing_listing(spark, source_dir, "EMIR")
    return reports.files_with_failures(files, _validated_emir(spark, source_dir))


def _emir_senders(spark: SparkSession, source_dir: str) -> DataFrame:
    return inputs.envelopes(spark, source_dir, "EMIR").select(
        "file_path", at(path_root("env"), "Hdr.AppHdr.Fr.OrgId.Id.OrgId.Othr.Id").alias("sender_lei")
    )


def quarantine_by_sender(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per envelope sender: EMIR files, rows read and rows quarantined."""
    return reports.quarantine_by_sender(_emir_senders(spark, source_dir), _validated_emir(spark, source_dir))


def emir_trades_with_envelope(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every EMIR row with the message id and sender of its file's envelope."""
    trade_id = f"{emir_columns.TX}.TxId.UnqTxIdr"
    rows = inputs.parsed_rows(spark, source_dir, "EMIR", elements=[trade_id]).select(
        "file_path", "row_no", at(path_root("row"), trade_id).alias("trade_id")
    )
    env = path_root("env")
    envelopes = inputs.envelopes(spark, source_dir, "EMIR").select(
        "file_path",
        at(env, "Hdr.AppHdr.BizMsgIdr").alias("biz_msg_id"),
        at(env, "Hdr.AppHdr.Fr.OrgId.Id.OrgId.Othr.Id").alias("sender_lei"),
    )
    return reports.rows_with_envelope(rows, cut_lineage(envelopes)).select("file_path", "row_no", "trade_id", "biz_msg_id", "sender_lei")


def rows_with_envelope(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every MiFIR row with the message id, client id and creation time of its file's envelope."""
    rows = inputs.parsed_rows(spark, source_dir, "MIFIR").select(
        "file_path", "row_no", mifir_columns.transaction_id(path_root("row")).alias("transaction_id")
    )
    env = path_root("env")
    envelopes = inputs.envelopes(spark, source_dir, "MIFIR").select(
        "file_path",
        at(env, "BizAppHeader.AppHdr.BizMsgIdr").alias("biz_msg_id"),
        at(env, "UVHeader.UVHeader.InternalClientId").alias("client_id"),
        utc_timestamp(at(env, "BizAppHeader.AppHdr.CreDt")).alias("header_creation_ts"),
    )
    return reports.rows_with_envelope(rows, cut_lineage(envelopes)).select(
        "file_path", "row_no", "transaction_id", "biz_msg_id", "client_id", "header_creation_ts"
    )


def new_and_cancelled_per_file(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per MiFIR file name and action: transactions and the sum of monetary prices."""
    rows = inputs.parsed_rows(spark, source_dir, "MIFIR")
    r = path_root("row")
    return reports.new_and_cancelled_per_file(
        rows.select(
            file_name_of(F.col("file_path")).alias("file_name"),
            mifir_columns.action_type(r).alias("action_type"),
            at(r, "New.Tx.Pric.Pric.MntryVal.Amt._VALUE").alias("price_amount"),
        )
    )


def trade_latest_state(spark: SparkSession, source_dir: str) -> DataFrame:
    """The latest reported state of every EMIR trade id, with its number of reports."""
    return lifecycle.trade_latest_state(inputs.raw(spark, source_dir, "EMIR", validate=False))


def cancelled_transactions(spark: SparkSession, source_dir: str) -> DataFrame:
    """MiFIR transaction ids with both new and cancellation rows, and when each was first filed."""
    regex = inputs.settings_for(spark, source_dir, "MIFIR").enable_filename_regex
    raw = inputs.raw(spark, source_dir, "MIFIR", validate=False)
    dated = raw.withColumn(
        "reporting_date", mifir.reporting_date(F.col("file_name"), F.col("_file_modification_time"), regex)
    )
    return lifecycle.cancelled_transactions(dated)


def late_trade_reports(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per EMIR reporting counterparty: reports, reports filed more than a week late, worst lateness."""
    return lifecycle.late_trade_reports(inputs.raw(spark, source_dir, "EMIR", validate=False))


def open_positions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Notional and contract value of every open EMIR trade, by reporter, asset class and currency."""
    return positions.open_positions(inputs.raw(spark, source_dir, "EMIR", validate=False))


def instrument_daily_turnover(spark: SparkSession, source_dir: str) -> DataFrame:
    """Daily MiFIR transactions, units and turnover per instrument, venue and currency, without cancelled ones."""
    return positions.instrument_daily_turnover(inputs.raw(spark, source_dir, "MIFIR", validate=False))


def element_path_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """How often the rows of each regime use each element and attribute."""
    emir, mifir_rows = (
        path_profile.path_profile(spread(row_table(spark, source_dir, regime)), "xml").select(F.lit(regime).alias("regime"), "*")
        for regime in ("EMIR", "MIFIR")
    )
    return emir.unionByName(mifir_rows)
