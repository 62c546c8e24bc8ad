"""Named jobs showing each flattening primitive on the landed tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.columns import (
    array_pluck as pluck,
    at,
    element_count,
    first_element,
    flatten_paths as flatten_paths_cols,
    non_empty,
    path_root,
    presence_flag as presence,
    typed_null_columns as typed_nulls,
)
from ..functions.filenames import (
    batch_filename_fields as batch_fields,
    client_filename_fields as client_fields,
    emir_envelope_reporting_date,
    emir_row_reporting_date,
    mifir_reporting_date as mifir_date,
    to_int,
)
from ..session import cut_lineage
from ..sources.rows import file_name_of
from ..sources.tables import landing_listing, read_table
from . import bronze, emir, emir_columns, inputs, mifir, mifir_columns

TX = emir_columns.TX


def flatten_paths(spark: SparkSession, source_dir: str) -> DataFrame:
    """Nested EMIR leaves as named flat columns; arrays pass through whole."""
    rows = inputs.parsed_rows(spark, source_dir, "EMIR")
    r = path_root("row")
    return rows.select(
        "file_path",
        "row_no",
        *flatten_paths_cols(
            r,
            {
                "trade_id": f"{TX}.TxId.UnqTxIdr",
                "trade_id_proprietary": f"{TX}.TxId.Prtry.Id",
                "platform_id": f"{TX}.PltfmIdr",
                "execution_ts": f"{TX}.ExctnTmStmp",
                "expiration_dt": f"{TX}.XprtnDt",
            },
        ),
        emir_columns.settlement_dates(r).alias("settlement_dates"),
        at(r, f"{TX}.MstrAgrmt.Vrsn").alias("master_agreement_version"),
    )


def flatten_block(spark: SparkSession, source_dir: str) -> DataFrame:
    """The organisation block applied to broker, submitting agent and clearing member."""
    rows = inputs.parsed_rows(spark, source_dir, "EMIR")
    return rows.select(
        "file_path", "row_no", *emir_columns.roles(path_root("row"), ("broker", "submitting_agent", "clearing_member"))
    )


def choice_label(spark: SparkSession, source_dir: str) -> DataFrame:
    """Nature of the reporting and the other counterparty: FI, NFI, CCP or OTHR."""
    p = emir_columns.PARTIES
    rows = inputs.parsed_rows(spark, source_dir, "EMIR", elements=[f"{p}.RptgCtrPty.Ntr", f"{p}.OthrCtrPty.Ntr"])
    r = path_root("row")
    return rows.select(
        "file_path",
        "row_no",
        emir_columns.nature(r, f"{p}.RptgCtrPty.Ntr").alias("reporter_nature"),
        emir_columns.nature(r, f"{p}.OthrCtrPty.Ntr").alias("other_cp_nature"),
    )


def choice_value(spark: SparkSession, source_dir: str) -> DataFrame:
    """First non-NULL branch value: EMIR reporter sectors and MiFIR transaction ids."""
    e = inputs.parsed_rows(spark, source_dir, "EMIR").select(
        F.lit("EMIR").alias("source"),
        "file_path",
        "row_no",
        emir_columns.sectors(path_root("row"), f"{emir_columns.PARTIES}.RptgCtrPty.Ntr").alias("value"),
    )
    tid = mifir_columns.transaction_id(path_root("row"))
    m = inputs.parsed_rows(spark, source_dir, "MIFIR").select(
        F.lit("MIFIR").alias("source"), "file_path", "row_no", F.when(tid.isNotNull(), F.array(tid)).alias("value")
    )
    return e.unionByName(m)


def presence_flag(spark: SparkSession, source_dir: str) -> DataFrame:
    """Whether the trade is cleared and whether it names a prior trade."""
    rows = inputs.parsed_rows(spark, source_dir, "EMIR")
    r = path_root("row")
    return rows.select(
        "file_path",
        "row_no",
        presence(r, at(r, f"{TX}.TradClr.ClrSts.Clrd")).alias("is_cleared"),
        presence(r, at(r, f"{TX}.PrrTxId")).alias("has_prior_id"),
    )


def money_parts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Contract value split into value, currency and sign; the sign is not applied."""
    rows = inputs.parsed_rows(spark, source_dir, "EMIR", elements=emir_columns.ELEMENTS["emir_trade_valuation"])
    return rows.select("file_path", "row_no", *emir_columns.valuation(path_root("row"))[:3])


def typed_null_columns(spark: SparkSession, source_dir: str) -> DataFrame:
    """Transaction ids next to columns the input never has, typed so the schema is stable."""
    rows = inputs.parsed_rows(spark, source_dir, "MIFIR")
    return rows.select(
        "file_path",
        "row_no",
        mifir_columns.transaction_id(path_root("row")).alias("transaction_id"),
        *typed_nulls(
            {"instrument_commodity_derivative": "boolean", "instrument_maturity_dt": "date", "executing_person_lei": "string"}
        ),
    )


def explode_children(spark: SparkSession, source_dir: str) -> DataFrame:
    """One row per beneficiary of each good EMIR row, with its position."""
    r = path_root("row")
    elements = [f"{TX}.TxId.UnqTxIdr", f"{emir_columns.PARTIES}.Bnfcry"]
    rows = inputs.parsed_rows(spark, source_dir, "EMIR", elements=elements).select(
        "file_path",
        "row_no",
        at(r, f"{TX}.TxId.UnqTxIdr").alias("trade_id"),
        F.when(r.isNotNull(), emir.beneficiaries(r)).alias("children"),
    )
    return cut_lineage(rows).select("file_path", "row_no", "trade_id", F.inline("children")).select("file_path", "row_no", "trade_id", "sequence_no", "beneficiary_lei")


def union_tagged(spark: SparkSession, source_dir: str) -> DataFrame:
    """Buyer and seller account owners of good new transactions, tagged by side."""
    r = path_root("row")
    entries = F.filter(mifir.party_entries(r), lambda e: e.getField("party_role") == "ACCT_OWNR")
    rows = inputs.parsed_rows(spark, source_dir, "MIFIR").select(
        "file_path", "row_no", at(r, "New.TxId").alias("transaction_id"), entries.alias("entries")
    )
    return (
        cut_lineage(rows)
        .filter(F.col("transaction_id").isNotNull())
        .select("file_path", "row_no", "transaction_id", F.inline("entries"))
        .select("file_path", "row_no", "transaction_id", "side", "sequence_no", "party_lei", "party_mic")
    )


def array_pluck(spark: SparkSession, source_dir: str) -> DataFrame:
    """Aligned id, scheme and issuer arrays of the sender's other ids in each MiFIR envelope."""
    others = at(path_root("env"), "BizAppHeader.AppHdr.Fr.OrgId.Id.OrgId.Othr")
    return inputs.envelopes(spark, source_dir, "MIFIR").select(
        "file_path",
        non_empty(pluck(others, "Id")).alias("other_ids"),
        non_empty(pluck(others, "SchmeNm.Cd")).alias("other_scheme_codes"),
        non_empty(pluck(others, "Issr")).alias("other_issuers"),
    )


def array_reshape(spark: SparkSession, source_dir: str) -> DataFrame:
    """Basket constituents of each EMIR row as flat (isin, alternative_id) structs."""
    rows = inputs.parsed_rows(spark, source_dir, "EMIR")
    return rows.select("file_path", "row_no", emir_columns.basket_constituents(path_root("row")).alias("basket_constituents"))


def array_first_and_count(spark: SparkSession, source_dir: str) -> DataFrame:
    """The buyer's first account owner, and the counts of owners and decision makers."""
    rows = inputs.parsed_rows(spark, source_dir, "MIFIR")
    r = path_root("row")
    owner = first_element(at(r, "New.Buyr.AcctOwnr"))
    return rows.select(
        "file_path",
        "row_no",
        at(owner, "Id.LEI").alias("buyer_lei"),
        at(owner, "CtryOfBrnch").alias("buyer_country_of_branch"),
        element_count(at(r, "New.Buyr.AcctOwnr")).alias("buyer_account_owner_count"),
        element_count(at(r, "New.Buyr.DcsnMakr")).alias("buyer_decision_maker_count"),
    )


# Expected result of batch_filename_fields as DuckDB SQL over the tables as views; tests compare the job with it.
BATCH_FILENAME_FIELDS_SQL = r"""
WITH f AS (SELECT DISTINCT file_path, file_name FROM landing_files WHERE regime = 'EMIR'),
m AS (
  SELECT file_path, file_name,
         (SELECT enable_filename_regex FROM regime_settings WHERE regime = 'EMIR') AS enabled,
         NULLIF(regexp_extract(file_name, '\d{6}-\d', 0), '') AS b,
         NULLIF(regexp_extract(file_name, '-(\d{6})_', 1), '') AS d
  FROM f)
SELECT file_path, file_name,
       CASE WHEN enabled THEN substr(b, 1, 3) END AS batch_index,
       CASE WHEN enabled THEN substr(b, 4, 3) END AS batch_size,
       CASE WHEN enabled THEN substr(b, 8, 1) END AS file_version,
       CASE WHEN enabled AND d IS NOT NULL THEN substr(d, 1, 2) || '-' || substr(d, 3, 2) || '-' || substr(d, 5, 2) END
         AS esma_date_str,
       CASE WHEN enabled THEN TRY_CAST(substr(b, 1, 3) AS INTEGER) END AS batch_index_int,
       CASE WHEN enabled THEN TRY_CAST(substr(b, 4, 3) AS INTEGER) END AS batch_size_int,
       CASE WHEN enabled THEN TRY_CAST(substr(b, 8, 1) AS INTEGER) END AS file_version_int
FROM m
"""


def batch_filename_fields(spark: SparkSession, source_dir: str) -> DataFrame:
    """Batch index, size, version and report date parsed from EMIR file names."""
    enabled = inputs.settings_for(spark, source_dir, "EMIR").enable_filename_regex
    files = landing_listing(spark, source_dir, "EMIR")
    fields = batch_fields(F.col("file_name"), enabled)
    return files.select(
        "file_path",
        "file_name",
        *[c.alias(n) for n, c in fields.items()],
        *[(to_int(fields[n]) if enabled else F.lit(None).cast("int")).alias(f"{n}_int") for n in ("batch_index", "batch_size", "file_version")],
    )


# Expected result of client_filename_fields as DuckDB SQL; tests compare the job with it.
CLIENT_FILENAME_FIELDS_SQL = r"""
WITH f AS (SELECT DISTINCT file_path, file_name FROM landing_files WHERE regime = 'MIFIR'),
m AS (
  SELECT file_path,
         (SELECT enable_filename_regex FROM regime_settings WHERE regime = 'MIFIR') AS enabled,
         NULLIF(regexp_extract(file_name, '^(\d+)_', 1), '') AS client,
         NULLIF(regexp_extract(file_name, '^\d+_(\d{14})_', 1), '') AS ts,
         NULLIF(regexp_extract(file_name, '^\d+_\d{14}_(\d+)_', 1), '') AS seq
  FROM f)
SELECT file_path,
       CASE WHEN enabled THEN client END AS client_id_from_filename,
       CASE WHEN enabled THEN ts END AS filename_timestamp,
       CASE WHEN enabled THEN timezone('UTC', try_strptime(ts, '%Y%m%d%H%M%S')) END AS filename_timestamp_parsed,
       CASE WHEN enabled THEN TRY_CAST(seq AS INTEGER) END AS filename_sequence
FROM m
"""


def client_filename_fields(spark: SparkSession, source_dir: str) -> DataFrame:
    """Client id, file timestamp and sequence parsed from MiFIR file names."""
    enabled = inputs.settings_for(spark, source_dir, "MIFIR").enable_filename_regex
    files = landing_listing(spark, source_dir, "MIFIR")
    fields = client_fields(F.col("file_name"), enabled)
    return files.select("file_path", *[c.alias(n) for n, c in fields.items()])


# Expected result of emir_reporting_date as DuckDB SQL; tests compare the job with it.
EMIR_REPORTING_DATE_SQL = r"""
WITH listed AS (SELECT DISTINCT file_path, modified_at FROM landing_files),
f AS (
  SELECT DISTINCT file_path, file_name, modified_at,
         (SELECT enable_filename_regex FROM regime_settings WHERE regime = 'EMIR') AS enabled,
         NULLIF(regexp_extract(file_name, '-(\d{6})_', 1), '') AS d
  FROM landing_files WHERE regime = 'EMIR')
SELECT 'envelope' AS kind, file_path,
       COALESCE(
         CASE WHEN enabled THEN TRY_CAST('20' || substr(d, 1, 2) || '-' || substr(d, 3, 2) || '-' || substr(d, 5, 2) AS DATE) END,
         CAST(modified_at AT TIME ZONE 'UTC' AS DATE)) AS reporting_date
FROM f
UNION ALL
SELECT 'rows' AS kind, r.file_path, CAST(l.modified_at AT TIME ZONE 'UTC' AS DATE) AS reporting_date
FROM (SELECT DISTINCT file_path FROM emir_stat_rows) r LEFT JOIN listed l USING (file_path)
"""


def emir_reporting_date(spark: SparkSession, source_dir: str) -> DataFrame:
    """EMIR reporting date of envelopes (file-name date, else file time) and of rows (file time)."""
    enabled = inputs.settings_for(spark, source_dir, "EMIR").enable_filename_regex
    files = landing_listing(spark, source_dir, "EMIR")
    stamp = batch_fields(file_name_of(F.col("file_path")), enabled)["esma_date_str"]
    envelopes = files.select(
        F.lit("envelope").alias("kind"), "file_path", emir_envelope_reporting_date(stamp, F.col("modified_at")).alias("reporting_date")
    )
    row_files = read_table(spark, source_dir, "emir_stat_rows").select("file_path").distinct()
    times = bronze.file_times(landing_listing(spark, source_dir))
    rows = row_files.join(times, "file_path", "left").select(
        F.lit("rows").alias("kind"), "file_path", emir_row_reporting_date(F.col("_file_modification_time")).alias("reporting_date")
    )
    return envelopes.unionByName(rows)


# Expected result of mifir_reporting_date as DuckDB SQL; tests compare the job with it.
MIFIR_REPORTING_DATE_SQL = r"""
WITH f AS (
  SELECT DISTINCT file_path, file_name, modified_at,
         (SELECT enable_filename_regex FROM regime_settings WHERE regime = 'MIFIR') AS enabled,
         NULLIF(regexp_extract(file_name, '^\d+_(\d{14})_', 1), '') AS ts
  FROM landing_files WHERE regime = 'MIFIR')
SELECT file_path,
       COALESCE(CASE WHEN enabled THEN CAST(try_strptime(ts, '%Y%m%d%H%M%S') AS DATE) END,
                CAST(modified_at AT TIME ZONE 'UTC' AS DATE)) AS reporting_date
FROM f
"""


def mifir_reporting_date(spark: SparkSession, source_dir: str) -> DataFrame:
    """MiFIR reporting date: file-name timestamp date, else the file's modification date."""
    enabled = inputs.settings_for(spark, source_dir, "MIFIR").enable_filename_regex
    files = landing_listing(spark, source_dir, "MIFIR")
    parsed = client_fields(F.col("file_name"), enabled)["filename_timestamp_parsed"]
    return files.select("file_path", mifir_date(parsed, F.col("modified_at")).alias("reporting_date"))


def audit_columns(spark: SparkSession, source_dir: str) -> DataFrame:
    """Envelope rows stamped with run times and their regulation label."""
    files = landing_listing(spark, source_dir)
    return files.select(
        "file_path",
        F.col("regime").alias("regulation"),
        F.current_timestamp().alias("ingested_at"),
        F.current_timestamp().alias("silver_processed_at"),
    )
