"""Leaf rules that are easy to get wrong: empty elements, choices, lists, aligned arrays."""

from __future__ import annotations

import collections

import brute_force as bf
import pyarrow.parquet as pq
import pytest
from frames import spark_rows

from filingflow.layouts import EMIR
from filingflow.plans import column_jobs


def _emir(folder):
    """(file_path, row_no, parsed root element or None when the row is corrupt)."""
    for r in pq.read_table(f"{folder}/emir_stat_rows.parquet").to_pylist():
        failed, _, _ = bf.check(r["stat_xml"], EMIR.row, EMIR.row_tag)
        yield r["file_path"], r["row_no"], None if failed else bf.parse(r["stat_xml"])


def _find(root, path):
    node = root
    for step in path.split("."):
        if node is None:
            return None
        node = next((c for c in node if bf.local(c.tag) == step), None)
    return node


def _all(root, path):
    head, _, last = path.rpartition(".")
    parent = _find(root, head) if head else root
    return [] if parent is None else [c for c in parent if bf.local(c.tag) == last]


@pytest.mark.parametrize("which", ["mid_dir", "odd_dir"])
def test_presence_flags(spark, request, which):
    folder = request.getfixturevalue(which)
    expected = collections.Counter()
    for path, row_no, root in _emir(folder):
        if root is None:
            expected[(path, row_no, None, None)] += 1
        else:
            cleared = _find(root, "CmonTradData.TxData.TradClr.ClrSts.Clrd") is not None
            prior = _find(root, "CmonTradData.TxData.PrrTxId") is not None
            expected[(path, row_no, cleared, prior)] += 1
    assert spark_rows(column_jobs.presence_flag(spark, folder)) == expected
    # Empty <Clrd/> elements occur and count as present.
    assert any(k[2] for k in expected)


def _nature(root, party):
    ntr = _find(root, f"CtrPtySpcfcData.CtrPty.{party}.Ntr")
    if ntr is None:
        return None
    for name, label in (("FI", "FI"), ("NFI", "NFI"), ("CntrlCntrPty", "CCP"), ("Othr", "OTHR")):
        if _find(ntr, name) is not None:
            return label
    return None


def test_choice_label(spark, mid_dir):
    expected = collections.Counter()
    for path, row_no, root in _emir(mid_dir):
        if root is None:
            expected[(path, row_no, None, None)] += 1
        else:
            expected[(path, row_no, _nature(root, "RptgCtrPty"), _nature(root, "OthrCtrPty"))] += 1
    assert spark_rows(column_jobs.choice_label(spark, mid_dir)) == expected


def test_sector_lists(spark, mid_dir):
    expected = collections.Counter()
    for path, row_no, root in _emir(mid_dir):
        value = None
        if root is not None:
            base = "CtrPtySpcfcData.CtrPty.RptgCtrPty.Ntr"
            fi = [(_find(s, "Cd").text or "").strip() for s in _all(root, f"{base}.FI.Sctr") if _find(s, "Cd") is not None]
            nfi = [(_find(s, "Id").text or "").strip() for s in _all(root, f"{base}.NFI.Sctr") if _find(s, "Id") is not None]
            value = tuple(fi) if fi else tuple(nfi) if nfi else None
        expected[("EMIR", path, row_no, value)] += 1
    got = spark_rows(column_jobs.choice_value(spark, mid_dir).filter("source = 'EMIR'"))
    assert got == expected
