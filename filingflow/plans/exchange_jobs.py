"""Named jobs on reports as they were received: their changes, their codes, and sharing them."""

from __future__ import annotations

import os
import secrets
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.columns import at, choice_value, path_root
from ..operators import change_log, forwarding, identifiers, masking
from ..session import cut_lineage, shared_dir
from ..sources.tables import landing_listing, row_table, spread
from . import emir_columns, inputs, mifir_columns
from .bronze import add_lineage

# Environment variable with the secret behind the pseudonyms of masked persons.
MASKING_SECRET = "FILINGFLOW_MASKING_SECRET"


def trade_change_log(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every element that changed from one report of an EMIR trade to the next."""
    r = path_root("row")
    ids = f"{emir_columns.TX}.TxId"
    reports = inputs.parsed_rows(spark, source_dir, "EMIR", elements=[ids, "CtrPtySpcfcData.RptgTmStmp"]).select(
        choice_value(at(r, f"{ids}.UnqTxIdr"), at(r, f"{ids}.Prtry.Id")).alias("trade_id"),
        at(r, "CtrPtySpcfcData.RptgTmStmp").alias("reporting_ts"),
        "file_path",
        "row_no",
        "xml",
    )
    timed = add_lineage(reports, landing_listing(spark, source_dir, "EMIR"))
    return change_log.change_log(
        timed.select("trade_id", "reporting_ts", F.col("_file_modification_time").alias("modified_at"), "file_path", "row_no", "xml")
    )


def invalid_identifiers(spark: SparkSession, source_dir: str) -> DataFrame:
    """LEIs and ISINs of all reports that fail their check digits, by regime and element."""
    emir, mifir = (
        identifiers.invalid_identifiers(spread(row_table(spark, source_dir, regime))).select(F.lit(regime).alias("regime"), "*")
        for regime in ("EMIR", "MIFIR")
    )
    return emir.unionByName(mifir)


def masked_transactions(spark: SparkSession, source_dir: str) -> DataFrame:
    """MiFIR rows with pseudonyms for natural persons.

    The secret comes from the environment variable ``FILINGFLOW_MASKING_SECRET``.  Without it
    every run draws a new one, so its pseudonyms match those of no other run.
    """
    secret = os.environ.get(MASKING_SECRET, "").encode() or secrets.token_bytes(32)
    return masking.mask_persons(spread(row_table(spark, source_dir, "MIFIR")), secret)


def authority_exchange(spark: SparkSession, source_dir: str) -> DataFrame:
    """Accepted MiFIR rows by the country whose authority gets them, and their places in the files written for it.

    The files lie in a new folder ``authority-files-...`` below the shared folder.
    """
    r = path_root("row")
    validate = inputs.settings_for(spark, source_dir, "MIFIR").enable_xsd_validation
    rows = inputs.parsed_rows(spark, source_dir, "MIFIR", validate=validate).select(
        "file_path",
        "row_no",
        "corrupt",
        mifir_columns.action_type(r).alias("action"),
        at(r, "New.Tx.CtryOfBrnch").alias("country"),
        mifir_columns.transaction_id(r).alias("transaction_id"),
        choice_value(at(r, "New.ExctgPty"), at(r, "Cxl.ExctgPty")).alias("executing_party"),
    )
    accepted = cut_lineage(add_lineage(rows, landing_listing(spark, source_dir, "MIFIR"))).where("not corrupt")
    routed = cut_lineage(forwarding.routes(accepted.withColumnRenamed("_file_modification_time", "modified_at")))
    folder = f"{shared_dir(spark)}/authority-files-{uuid.uuid4().hex}"
    forwarding.write_files(routed, row_table(spark, source_dir, "MIFIR"), folder).count()
    return routed
