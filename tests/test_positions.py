"""Open positions, daily turnover and the path profile against brute force."""

from __future__ import annotations

import collections
import datetime as dt
import decimal
import xml.etree.ElementTree as ET

import brute_force as bf
import pyarrow.parquet as pq
import pytest

from filingflow.layouts import EMIR, MIFIR
from filingflow.operators.path_profile import path_values
from filingflow.plans import report_jobs

EARLIEST = dt.datetime.min.replace(tzinfo=dt.timezone.utc)
CENT = decimal.Decimal("0.00001")


@pytest.fixture(params=["mid_dir", "odd_dir"])
def folder(request):
    return request.getfixturevalue(request.param)


def _latest(folder, table, column, layout, key, time):
    """The payload of the latest row of each key."""
    modified = {r["file_path"]: r["modified_at"] for r in pq.read_table(f"{folder}/landing_files.parquet").to_pylist()}
    best = {}
    for r in pq.read_table(f"{folder}/{table}.parquet").to_pylist():
        failed, _, p = bf.check(r[column], layout.row, layout.row_tag)
        k = None if failed else key(p)
        if k is None:
            continue
        order = (time(p) or EARLIEST, modified.get(r["file_path"]) or EARLIEST, r["file_path"], r["row_no"])
        if k not in best or order > best[k][0]:
            best[k] = (order, p)
    return [p for _, p in best.values()]


def _signed(p, amount, sign):
    value = bf.get(p, amount)
    return -value if value is not None and bf.get(p, sign) is False else value


def _add(total, value):
    return total if value is None else (total or 0) + value


def test_open_positions(spark, folder):
    tx, party = "CmonTradData.TxData", "CtrPtySpcfcData.CtrPty.RptgCtrPty.Id.Lgl.Id"
    trades = _latest(
        folder, "emir_stat_rows", "stat_xml", EMIR,
        lambda p: bf.get(p, f"{tx}.TxId.UnqTxIdr") or bf.get(p, f"{tx}.TxId.Prtry.Id"),
        lambda p: bf.get(p, "CtrPtySpcfcData.RptgTmStmp"),
    )
    expected = {}
    for p in trades:
        if bf.get(p, "CmonTradData.CtrctMod.ActnTp") in ("TERM", "EROR"):
            continue
        reporter = bf.get(p, f"{party}.LEI") or bf.get(p, f"{party}.Othr.Id.Id")
        seen = set()
        for place, path in enumerate((f"{tx}.NtnlAmt.FrstLeg.Amt", "CtrPtySpcfcData.Valtn.CtrctVal")):
            amount = _signed(p, f"{path}.Amt._VALUE", f"{path}.Sgn")
            if amount is None:
                continue
            key = (reporter, bf.get(p, "CmonTradData.CtrctData.AsstClss"), bf.get(p, f"{path}.Amt._Ccy"))
            row = expected.setdefault(key, [0, None, None])
            row[0] += key not in seen
            row[1 + place] = _add(row[1 + place], amount)
            seen.add(key)
    got = {tuple(r[:3]): list(r[3:]) for r in report_jobs.open_positions(spark, folder).collect()}
    assert got == expected
    assert expected


def test_instrument_daily_turnover(spark, folder):
    def key(p):
        side = "New" if p.get("New") is not None else "Cxl"
        found = bf.get(p, f"{side}.TxId"), bf.get(p, f"{side}.ExctgPty")
        return None if None in found else found

    expected = {}
    for p in _latest(folder, "mifir_tx_rows", "tx_xml", MIFIR, key, lambda p: None):
        if p.get("New") is None:
            continue
        price = "New.Tx.Pric.Pric.MntryVal"
        traded = bf.get(p, "New.Tx.TradDt")
        isin = bf.get(p, "New.FinInstrm.Id") or bf.get(p, "New.FinInstrm.Othr.FinInstrmGnlAttrbts.Id")
        row = expected.setdefault(
            (traded and traded.date(), isin, bf.get(p, "New.Tx.TradVn"), bf.get(p, f"{price}.Amt._Ccy")), [0, None, None]
        )
        units, amount = bf.get(p, "New.Tx.Qty.Unit"), _signed(p, f"{price}.Amt._VALUE", f"{price}.Sgn")
        row[0] += 1
        if units is not None and amount is not None:
            row[1], row[2] = _add(row[1], units), _add(row[2], units * amount)
    for row in expected.values():
        row[2] = row[2] and row[2].quantize(CENT, decimal.ROUND_HALF_UP)
    got = {tuple(r[:4]): list(r[4:]) for r in report_jobs.instrument_daily_turnover(spark, folder).collect()}
    assert got == expected
    assert any(row[2] for row in expected.values())


def test_path_values():
    # A made-up row with prefixes, mixed text and an empty element.
    text = '<a:Tx xmlns:a="urn:x" v="1"><a:B Ccy=" EUR "> x<C/>y </a:B><B/></a:Tx>'
    assert sorted(path_values(text)) == [("B", ""), ("B", "xy"), ("B.C", ""), ("B._Ccy", "EUR"), ("_v", "1")]
    assert path_values(text + "rest") is None


def test_element_path_profile(spark, small_dir):
    rows, counts, values = collections.Counter(), collections.Counter(), collections.defaultdict(set)
    for regime, table, column in (("EMIR", "emir_stat_rows", "stat_xml"), ("MIFIR", "mifir_tx_rows", "tx_xml")):
        for text in pq.read_table(f"{small_dir}/{table}.parquet")[column].to_pylist():
            root = bf.parse(text)
            if root is None:
                continue
            seen, stack = set(), [(root, "")]
            while stack:
                node, path = stack.pop()
                own = [(path, (node.text or "") + "".join(c.tail or "" for c in node))] if path else []
                for name, value in [*own, *((f"{path}._{k}".lstrip("."), v) for k, v in node.attrib.items())]:
                    seen.add((regime, name))
                    counts[regime, name] += 1
                    if value.strip():
                        values[regime, name].add(value.strip())
                stack += [(c, f"{path}.{bf.local(c.tag)}".lstrip(".")) for c in node if c.tag is not ET.Comment]
            rows.update(seen)
    got = {(r.regime, r.path): r for r in report_jobs.element_path_profile(spark, small_dir).collect()}
    assert {k: (r.rows_with_path, r.occurrences) for k, r in got.items()} == {k: (rows[k], counts[k]) for k in rows}
    assert all(abs(r.distinct_values - len(values[k])) <= 0.1 * len(values[k]) for k, r in got.items())
