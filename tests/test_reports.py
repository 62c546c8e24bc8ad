"""Reports and quarantine jobs compared with brute-force counts over the rows."""

from __future__ import annotations

import collections
import decimal

import brute_force as bf
import pyarrow.parquet as pq
import pytest
from frames import spark_rows

from filingflow.layouts import EMIR, MIFIR
from filingflow.plans import report_jobs


def _rows(folder, table):
    return pq.read_table(f"{folder}/{table}.parquet").to_pylist()


def _listed(folder, regime):
    return {r["file_path"]: r for r in _rows(folder, "landing_files") if r["regime"] == regime}


@pytest.mark.parametrize("which", ["mid_dir", "odd_dir"])
def test_new_and_cancelled_per_file(spark, request, which):
    folder = request.getfixturevalue(which)
    counts = collections.Counter()
    totals: dict = {}
    for r in _rows(folder, "mifir_tx_rows"):
        failed, _, p = bf.check(r["tx_xml"], MIFIR.row, MIFIR.row_tag)
        action = "UNKNOWN"
        if not failed and p.get("New") is not None:
            action = "NEW"
        elif not failed and p.get("Cxl") is not None:
            action = "CXL"
        key = (r["file_path"].rsplit("/", 1)[-1], action)
        counts[key] += 1
        price = None if failed else bf.get(p, "New.Tx.Pric.Pric.MntryVal.Amt._VALUE")
        if price is not None:
            totals[key] = (totals.get(key) or decimal.Decimal(0)) + price
        else:
            totals.setdefault(key, None)
    expected = collections.Counter(
        (k[0], k[1], n, None if totals.get(k) is None else str(totals[k].normalize()) if totals[k] != 0 else "0")
        for k, n in counts.items()
    )
    assert spark_rows(report_jobs.new_and_cancelled_per_file(spark, folder)) == expected


def _emir_corrupt(folder):
    out = collections.Counter()
    for r in _rows(folder, "emir_stat_rows"):
        parse_failed, rule_failed, _ = bf.check(r["stat_xml"], EMIR.row, EMIR.row_tag)
        out[(r["file_path"], parse_failed or rule_failed)] += 1
    return out


def test_files_with_failures(spark, mid_dir):
    corrupt = _emir_corrupt(mid_dir)
    expected = collections.Counter()
    for path in _listed(mid_dir, "EMIR"):
        bad = corrupt.get((path, True), 0)
        expected[(path, bad, bad > 0)] += 1
    assert spark_rows(report_jobs.files_with_failures(spark, mid_dir)) == expected


def test_quarantine_by_sender(spark, mid_dir):
    corrupt = _emir_corrupt(mid_dir)
    per_sender: dict = {}
    for path, r in _listed(mid_dir, "EMIR").items():
        root = bf.envelope(r["header_xml"])
        sender = None if root is None else bf.find_text(root, "Hdr.AppHdr.Fr.OrgId.Id.OrgId.Othr.Id")
        files, rows, bad = per_sender.get(sender, (0, 0, 0))
        good_n, bad_n = corrupt.get((path, False), 0), corrupt.get((path, True), 0)
        per_sender[sender] = (files + 1, rows + good_n + bad_n, bad + bad_n)
    expected = collections.Counter((s, f, n, b) for s, (f, n, b) in per_sender.items())
    assert spark_rows(report_jobs.quarantine_by_sender(spark, mid_dir)) == expected
