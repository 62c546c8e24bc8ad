"""Named jobs building the EMIR and MiFIR silver tables and their column groups.

Silver tables depend only on the typed payload, never on the validation
verdict, so these jobs parse rows without the validation pass.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.columns import built_once, path_root
from . import emir, emir_columns, inputs, mifir, mifir_columns


def _emir_group(name: str) -> Callable[[SparkSession, str], DataFrame]:
    group = emir_columns.GROUPS[name]

    def job(spark: SparkSession, source_dir: str) -> DataFrame:
        rows = inputs.parsed_rows(spark, source_dir, "EMIR", elements=emir_columns.ELEMENTS.get(name))
        return rows.select("file_path", "row_no", *built_once(name, lambda: group(path_root("row"))))

    job.__name__ = name
    job.__doc__ = f"The {name.removeprefix('emir_trade_').replace('_', ' ')} columns of each EMIR trade state row."
    return job


emir_trade_identifiers = _emir_group("emir_trade_identifiers")
emir_trade_counterparties = _emir_group("emir_trade_counterparties")
emir_trade_roles = _emir_group("emir_trade_roles")
emir_trade_contract = _emir_group("emir_trade_contract")
emir_trade_terms = _emir_group("emir_trade_terms")
emir_trade_price = _emir_group("emir_trade_price")
emir_trade_notional = _emir_group("emir_trade_notional")
emir_trade_clearing = _emir_group("emir_trade_clearing")
emir_trade_rate_legs = _emir_group("emir_trade_rate_legs")
emir_trade_fx = _emir_group("emir_trade_fx")
emir_trade_lifecycle = _emir_group("emir_trade_lifecycle")
emir_trade_valuation = _emir_group("emir_trade_valuation")
emir_trade_option = _emir_group("emir_trade_option")
emir_trade_credit = _emir_group("emir_trade_credit")
emir_trade_package_payments = _emir_group("emir_trade_package_payments")
emir_trade_commodity = _emir_group("emir_trade_commodity")
emir_trade_energy = _emir_group("emir_trade_energy")


def emir_trade_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    """Reconciliation flag, reporting time and date, and lineage of each EMIR row."""
    raw = inputs.raw(spark, source_dir, "EMIR", validate=False, elements=emir_columns.ELEMENTS["emir_trade_audit"])
    audit = emir_columns.audit(
        path_root("row"), F.col("file_path"), F.col("file_name"), F.col("_file_modification_time"), F.col("_ingested_at")
    )
    return raw.select("row_no", *audit).select(
        "file_path",
        "row_no",
        "reconciliation_flag",
        "reporting_ts",
        "reporting_date",
        "file_name",
        "ingested_at",
        "silver_processed_at",
    )


def emir_trade(spark: SparkSession, source_dir: str) -> DataFrame:
    """The 231-column EMIR trade table, one row per row element."""
    return emir.trade(inputs.raw(spark, source_dir, "EMIR", validate=False))


def emir_trade_schedule(spark: SparkSession, source_dir: str) -> DataFrame:
    """The six EMIR schedule arrays of good rows in one child table."""
    return emir.trade_schedule(inputs.raw(spark, source_dir, "EMIR", validate=False, saved=True))


def emir_trade_beneficiary(spark: SparkSession, source_dir: str) -> DataFrame:
    """One row per beneficiary of each good EMIR row."""
    return emir.trade_beneficiary(inputs.raw(spark, source_dir, "EMIR", validate=False, saved=True))


def emir_submission_file(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each EMIR file's envelope flattened into one 34-column row."""
    return emir.submission_file(inputs.headers(spark, source_dir, "EMIR"))


def _mifir_group(name: str) -> Callable[[SparkSession, str], DataFrame]:
    group = mifir_columns.TRANSACTION_GROUPS[name]

    def job(spark: SparkSession, source_dir: str) -> DataFrame:
        rows = inputs.parsed_rows(spark, source_dir, "MIFIR")
        return rows.select("file_path", "row_no", *built_once(name, lambda: group(path_root("row"))))

    job.__name__ = name
    job.__doc__ = f"The {name.removeprefix('mifir_txn_').replace('_', ' ')} columns of each MiFIR transaction row."
    return job


mifir_txn_buyer_seller = _mifir_group("mifir_txn_buyer_seller")
mifir_txn_trade_details = _mifir_group("mifir_txn_trade_details")
mifir_txn_instrument = _mifir_group("mifir_txn_instrument")
mifir_txn_underlying = _mifir_group("mifir_txn_underlying")
mifir_txn_persons = _mifir_group("mifir_txn_persons")
mifir_txn_indicators = _mifir_group("mifir_txn_indicators")


def mifir_txn_identity(spark: SparkSession, source_dir: str) -> DataFrame:
    """Action, ids, parties, investment-firm flag and lineage of each MiFIR row."""
    regex = inputs.settings_for(spark, source_dir, "MIFIR").enable_filename_regex
    raw = inputs.raw(spark, source_dir, "MIFIR", validate=False)
    return raw.select(
        "row_no", *mifir_columns.identity(path_root("row")), *mifir.lineage_tail(regex)
    ).select(
        "file_path",
        "row_no",
        "transaction_id",
        "action_type",
        "executing_party_lei",
        "submitting_party_lei",
        "investment_party_indicator",
        "file_name",
        "reporting_date",
        "ingested_at",
        "silver_processed_at",
    )


def mifir_transaction(spark: SparkSession, source_dir: str) -> DataFrame:
    """The 134-column MiFIR transaction table, cancellations included."""
    regex = inputs.settings_for(spark, source_dir, "MIFIR").enable_filename_regex
    return mifir.transaction(inputs.raw(spark, source_dir, "MIFIR", validate=False), regex)


def mifir_transaction_party(spark: SparkSession, source_dir: str) -> DataFrame:
    """One row per buyer and seller account owner and decision maker of good new transactions."""
    regex = inputs.settings_for(spark, source_dir, "MIFIR").enable_filename_regex
    return mifir.transaction_party(inputs.raw(spark, source_dir, "MIFIR", validate=False, saved=True), regex)


def mifir_submission_file(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each MiFIR file's full envelope flattened into one 277-column row."""
    regex = inputs.settings_for(spark, source_dir, "MIFIR").enable_filename_regex
    return mifir.submission_file(inputs.headers(spark, source_dir, "MIFIR"), regex)


def mifir_envelope_core(spark: SparkSession, source_dir: str) -> DataFrame:
    """File-name fields, reporting date, submission wrapper and business header of each MiFIR file."""
    regex = inputs.settings_for(spark, source_dir, "MIFIR").enable_filename_regex
    headers = inputs.headers(spark, source_dir, "MIFIR")
    return headers.select(*mifir.envelope_core(headers, regex))


def _header(spark: SparkSession, source_dir: str):
    headers = inputs.headers(spark, source_dir, "MIFIR")
    return headers, path_root("hdr_pyld_metadata").getField("BizAppHeader").getField("AppHdr")


def mifir_envelope_parties(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sender and recipient organisation blocks of each MiFIR envelope."""
    headers, h = _header(spark, source_dir)
    return headers.select("file_path", *mifir_columns.parties(h))


def mifir_envelope_institutions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sender and recipient financial-institution blocks of each MiFIR envelope."""
    headers, h = _header(spark, source_dir)
    return headers.select("file_path", *mifir_columns.institutions(h))


def mifir_envelope_related(spark: SparkSession, source_dir: str) -> DataFrame:
    """The related business header of each MiFIR envelope, prefixed related_."""
    headers, h = _header(spark, source_dir)
    return headers.select("file_path", *mifir_columns.related(h))
