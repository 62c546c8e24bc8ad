"""Lifecycle queries against brute force: latest trade state, cancelled transactions."""

from __future__ import annotations

import collections
import datetime as dt

import brute_force as bf
import pyarrow.parquet as pq

from filingflow.layouts import EMIR, MIFIR
from filingflow.plans import report_jobs


def _modified(folder):
    return {r["file_path"]: r["modified_at"] for r in pq.read_table(f"{folder}/landing_files.parquet").to_pylist()}


def test_trade_latest_state(spark, mid_dir):
    modified = _modified(mid_dir)
    best: dict = {}
    reports = collections.Counter()
    for r in pq.read_table(f"{mid_dir}/emir_stat_rows.parquet").to_pylist():
        failed, _, p = bf.check(r["stat_xml"], EMIR.row, EMIR.row_tag)
        trade_id = None if failed else bf.get(p, "CmonTradData.TxData.TxId.UnqTxIdr")
        if trade_id is None:
            continue
        reports[trade_id] += 1
        ts = bf.get(p, "CtrPtySpcfcData.RptgTmStmp")
        mod = modified.get(r["file_path"])
        # NULLs order first, as in Spark's struct ordering.
        key = (
            (ts is not None, ts or dt.datetime.min.replace(tzinfo=dt.timezone.utc)),
            (mod is not None, mod or dt.datetime.min.replace(tzinfo=dt.timezone.utc)),
            r["file_path"],
            r["row_no"],
        )
        if trade_id not in best or key > best[trade_id][0]:
            best[trade_id] = (key, (r["file_path"], r["row_no"], bf.get(p, "CmonTradData.CtrctMod.ActnTp")))
    expected = {t: (*v[1], reports[t]) for t, v in best.items()}
    got = {
        r.trade_id: (r.file_path, r.row_no, r.action_type, r.reports)
        for r in report_jobs.trade_latest_state(spark, mid_dir).collect()
    }
    assert got == expected
    assert any(n > 1 for n in reports.values())


def test_cancelled_transactions(spark, mid_dir):
    new, cancel = collections.defaultdict(list), collections.defaultdict(list)
    for r in pq.read_table(f"{mid_dir}/mifir_tx_rows.parquet").to_pylist():
        failed, _, p = bf.check(r["tx_xml"], MIFIR.row, MIFIR.row_tag)
        if failed:
            continue
        if p.get("New") is not None and bf.get(p, "New.TxId") is not None:
            new[bf.get(p, "New.TxId")].append(r["file_path"])
        elif p.get("New") is None and p.get("Cxl") is not None and bf.get(p, "Cxl.TxId") is not None:
            cancel[bf.get(p, "Cxl.TxId")].append(r["file_path"])
    expected = {t: (len(new[t]), min(new[t]), len(cancel[t]), min(cancel[t])) for t in new if t in cancel}
    got = {
        r.transaction_id: (r.new_reports, r.first_new_file, r.cancel_reports, r.first_cancel_file)
        for r in report_jobs.cancelled_transactions(spark, mid_dir).collect()
    }
    assert got == expected
    assert expected


def test_late_trade_reports(spark, mid_dir):
    import math

    modified = _modified(mid_dir)
    groups: dict = {}
    for r in pq.read_table(f"{mid_dir}/emir_stat_rows.parquet").to_pylist():
        failed, _, p = bf.check(r["stat_xml"], EMIR.row, EMIR.row_tag)
        ts = None if failed else bf.get(p, "CtrPtySpcfcData.RptgTmStmp")
        mod = modified.get(r["file_path"])
        if ts is None or mod is None:
            continue
        lei = bf.get(p, "CtrPtySpcfcData.CtrPty.RptgCtrPty.Id.Lgl.Id.LEI")
        days = (mod - ts).total_seconds() / 86400.0
        n, late, worst = groups.get(lei, (0, 0, None))
        if days > 7:
            late += 1
            worst = max(worst or -(10**9), math.floor(days))
        groups[lei] = (n + 1, late, worst)
    got = {r.reporter_lei: (r.reports, r.late_reports, r.max_days_late) for r in report_jobs.late_trade_reports(spark, mid_dir).collect()}
    assert got == groups
    assert any(v[1] for v in groups.values())
