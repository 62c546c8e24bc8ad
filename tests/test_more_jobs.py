"""Bronze raw, trade audit, tagged unions, aligned id arrays and payment lists against brute force."""

from __future__ import annotations

import collections
import datetime as dt

import brute_force as bf
import pyarrow.parquet as pq
from frames import _value, spark_rows

from filingflow.layouts import EMIR, MIFIR
from filingflow.plans import column_jobs, silver_jobs


def _listing(folder):
    return {r["file_path"]: r for r in pq.read_table(f"{folder}/landing_files.parquet").to_pylist()}


def test_trade_audit(spark, mid_dir):
    listed = _listing(mid_dir)
    expected = collections.Counter()
    for r in pq.read_table(f"{mid_dir}/emir_stat_rows.parquet").to_pylist():
        failed, _, p = bf.check(r["stat_xml"], EMIR.row, EMIR.row_tag)
        file = listed.get(r["file_path"])
        day = None if file is None else file["modified_at"].astimezone(dt.timezone.utc).date()
        expected[
            (
                r["file_path"],
                r["row_no"],
                None if failed else bf.get(p, "TechAttrbts.RcncltnFlg"),
                _value(None if failed else bf.get(p, "CtrPtySpcfcData.RptgTmStmp")),
                _value(day),
                r["file_path"].rsplit("/", 1)[-1],
            )
        ] += 1
    got = spark_rows(silver_jobs.emir_trade_audit(spark, mid_dir).drop("ingested_at", "silver_processed_at"))
    assert got == expected


def test_union_tagged(spark, mid_dir):
    expected = collections.Counter()
    for r in pq.read_table(f"{mid_dir}/mifir_tx_rows.parquet").to_pylist():
        failed, _, p = bf.check(r["tx_xml"], MIFIR.row, MIFIR.row_tag)
        if failed or bf.get(p, "New.TxId") is None:
            continue
        for side, label in (("Buyr", "BUYER"), ("Sellr", "SELLER")):
            for i, e in enumerate(bf.get(p, f"New.{side}.AcctOwnr") or []):
                if e is not None:
                    expected[(r["file_path"], r["row_no"], bf.get(p, "New.TxId"), label, i, bf.get(e, "Id.LEI"), bf.get(e, "Id.MIC"))] += 1
    assert spark_rows(column_jobs.union_tagged(spark, mid_dir)) == expected


def test_array_pluck_keeps_slots_aligned(spark, mid_dir):
    expected = collections.Counter()
    for path, f in _listing(mid_dir).items():
        if f["regime"] != "MIFIR":
            continue
        root = bf.envelope(f["header_xml"])
        org = None if root is None else root
        for step in "BizAppHeader.AppHdr.Fr.OrgId.Id.OrgId".split("."):
            org = None if org is None else next((c for c in org if bf.local(c.tag) == step), None)
        others = [] if org is None else [c for c in org if bf.local(c.tag) == "Othr"]
        if not others:
            expected[(path, None, None, None)] += 1
            continue
        expected[
            (
                path,
                tuple(bf.find_text(o, "Id") for o in others),
                tuple(bf.find_text(o, "SchmeNm.Cd") for o in others),
                tuple(bf.find_text(o, "Issr") for o in others),
            )
        ] += 1
    assert spark_rows(column_jobs.array_pluck(spark, mid_dir)) == expected


def test_other_payments(spark, mid_dir):
    expected = collections.Counter()
    for r in pq.read_table(f"{mid_dir}/emir_stat_rows.parquet").to_pylist():
        failed, _, p = bf.check(r["stat_xml"], EMIR.row, EMIR.row_tag)
        payments = None if failed else bf.get(p, "CmonTradData.TxData.OthrPmt")
        value = None
        if payments:
            value = [
                (
                    bf.get(e, "PmtTp.Tp"),
                    bf.get(e, "PmtAmt.Amt._VALUE"),
                    bf.get(e, "PmtAmt.Amt._Ccy"),
                    bf.get(e, "PmtAmt.Sgn"),
                    bf.get(e, "PmtDt"),
                    bf.get(e, "PmtPyer.Lgl.LEI"),
                    bf.get(e, "PmtPyer.Ntrl.Id.Id"),
                    bf.get(e, "PmtRcvr.Lgl.LEI"),
                    bf.get(e, "PmtRcvr.Ntrl.Id.Id"),
                )
                for e in payments
            ]
        expected[(r["file_path"], r["row_no"], _value(value))] += 1
    got = spark_rows(silver_jobs.emir_trade_package_payments(spark, mid_dir).select("file_path", "row_no", "other_payments"))
    assert got == expected
    assert any(k[2] for k in expected)
