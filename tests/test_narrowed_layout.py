"""Rows read for a few elements only; the broken texts are made up for the test."""

from __future__ import annotations

from pyspark.sql import functions as F

from filingflow.layouts import EMIR
from filingflow.layouts.types import STR
from filingflow.sources.rows import narrowed, parse_rows, strip_namespaces

PRICE = "CmonTradData.TxData.TxPric"


def test_unread_strings_are_left_out():
    row = narrowed(EMIR.row, [PRICE])
    trade = row["CmonTradData"].dataType["TxData"].dataType
    assert trade["TxPric"].dataType == EMIR.row["CmonTradData"].dataType["TxData"].dataType["TxPric"].dataType
    assert "PltfmIdr" not in trade.names
    assert all(f.dataType != STR for f in narrowed(EMIR.row, ())["CmonTradData"].dataType["TxData"].dataType.fields)


def test_verdicts_and_values_stay(spark):
    trade = "<Stat><CmonTradData><TxData><PltfmIdr>XOFF</PltfmIdr>{}<TxPric><Pric><Unit>{}</Unit></Pric></TxPric></TxData></CmonTradData></Stat>"
    texts = [
        trade.format("", "1.5"),
        trade.format("<ExctnTmStmp>soon</ExctnTmStmp>", "1.5"),
        trade.format("", "1,5"),
        trade.format("<x:Foo>1</x:Foo>", "2"),
        trade.format("", "2") + "rest",
        trade.format("<Qty>", "2"),
    ]
    rows = spark.createDataFrame([(t,) for t in texts], "xml string")
    for validate in (False, True):
        found = [
            parse_rows(spark, rows, "xml", EMIR, validate=validate, elements=elements)
            .select("parse_failed", "rule_failed", F.to_json(f"row.{PRICE}"))
            .collect()
            for elements in (None, [PRICE])
        ]
        assert found[0] == found[1]
        assert [r["parse_failed"] for r in found[1]] == [False, True, True, False, True, True]


def test_prefixes_go_and_times_stay(spark):
    texts = {"<a:T>10:30:00</a:T>": "<T>10:30:00</T>", "<T>10:30:00Z</T>": "<T>10:30:00Z</T>", "<T>1:2</T><b:U/>": "<T>1:2</T><U/>"}
    rows = spark.createDataFrame([(t,) for t in texts], "xml string")
    assert {r[0]: r[1] for r in rows.select("xml", strip_namespaces(F.col("xml"))).collect()} == texts
