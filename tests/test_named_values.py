"""Small jobs against elements read by name from each row's own text."""

from __future__ import annotations

import re
from collections import Counter
from decimal import Decimal

import brute_force as bf
import pyarrow.parquet as pq
from frames import _value, spark_rows

from filingflow.layouts import EMIR, MIFIR
from filingflow.plans import column_jobs


def good_rows(folder: str, table: str, column: str, layout):
    """(file_path, row_no, root element or None) of every row; None for a corrupt one."""
    for r in pq.read_table(f"{folder}/{table}.parquet").to_pylist():
        failed = bf.check(r[column], layout.row, layout.row_tag)[0]
        yield r["file_path"], r["row_no"], None if failed else bf.parse(r[column])


def text(element, path: str) -> str | None:
    found = None if element is None else element.find(path)
    return None if found is None else (found.text or "").strip() or None


def counted(rows) -> Counter:
    return Counter(tuple(map(_value, row)) for row in rows)


def test_contract_value_is_split(spark, odd_dir):
    expected = []
    for path, row_no, row in good_rows(odd_dir, "emir_stat_rows", "stat_xml", EMIR):
        value = None if row is None else row.find("CtrPtySpcfcData/Valtn/CtrctVal")
        amount, sign = text(value, "Amt"), text(value, "Sgn")
        currency = value.find("Amt").get("Ccy") if amount else None
        expected.append((path, row_no, amount and Decimal(amount), currency, {"true": True, "false": False}.get(sign)))
    assert spark_rows(column_jobs.money_parts(spark, odd_dir)) == counted(expected)


def test_beneficiaries_have_a_row_each(spark, odd_dir):
    expected = []
    for path, row_no, row in good_rows(odd_dir, "emir_stat_rows", "stat_xml", EMIR):
        trade = text(row, "CmonTradData/TxData/TxId/UnqTxIdr")
        for i, one in enumerate([] if row is None else row.findall("CtrPtySpcfcData/CtrPty/Bnfcry")):
            expected.append((path, row_no, trade, i, text(one, "Lgl/Id/LEI")))
    assert expected
    assert spark_rows(column_jobs.explode_children(spark, odd_dir)) == counted(expected)


def test_first_account_owner_and_counts(spark, odd_dir):
    expected = []
    for path, row_no, row in good_rows(odd_dir, "mifir_tx_rows", "tx_xml", MIFIR):
        buyer = None if row is None else row.find("New/Buyr")
        owners, makers = ([] if buyer is None else buyer.findall(name) for name in ("AcctOwnr", "DcsnMakr"))
        first = owners[0] if owners else None
        expected.append((path, row_no, text(first, "Id/LEI"), text(first, "CtryOfBrnch"), len(owners) or None, len(makers) or None))
    assert spark_rows(column_jobs.array_first_and_count(spark, odd_dir)) == counted(expected)
