"""Rows that match the pattern of valid rows pass the full checks; the odd texts are made up for the test."""

from __future__ import annotations

from pyspark.sql import functions as F

from filingflow.layouts import EMIR
from filingflow.layouts.row_pattern import row_pattern
from filingflow.sources.rows import parse_rows, rule_check

ROW = "<Stat><CtrPtySpcfcData><CtrPty><Brkr><LEI>{}</LEI></Brkr></CtrPty></CtrPtySpcfcData><CmonTradData><TxData>{}</TxData></CmonTradData></Stat>"
LEI = "QC4RXPSSNXKZFJUIZN50"
SOUND = [
    ROW.format(LEI, "<SttlmDt>2024-02-28</SttlmDt>"),
    ROW.format(f" {LEI}\n", "\n  <TxId><UnqTxIdr>A &amp; B</UnqTxIdr></TxId>\n"),
    ROW.format(LEI, "<TradClr><ClrSts><Clrd/></ClrSts></TradClr><ExctnTmStmp>2024-12-31T23:59:59Z</ExctnTmStmp>"),
]
BROKEN = {
    ROW.format("QC4", ""): (False, True),
    ROW.format(LEI, "<Foo>1</Foo>"): (False, True),
    ROW.format(LEI, "<SttlmDt>2023-02-29</SttlmDt>"): (True, False),
    ROW.format(LEI, "<TxPric><PricMltplr>1,5</PricMltplr></TxPric>"): (True, False),
    ROW.format(LEI, "<TxId><UnqTxIdr>A & B</UnqTxIdr></TxId>"): (True, True),
    ROW.format(LEI, "<TxId><UnqTxIdr>A \x01 B</UnqTxIdr></TxId>"): (True, True),
}


def test_valid_rows_skip_the_slow_checks(spark):
    rows = spark.createDataFrame([(t,) for t in SOUND], "xml string")
    pattern = row_pattern(EMIR.row_tag, EMIR.row)
    assert [r[0] for r in rows.select(F.col("xml").rlike(pattern)).collect()] == [True] * len(SOUND)
    assert [r[0] for r in rows.select(rule_check(spark, F.col("xml"), EMIR)).collect()] == [False] * len(SOUND)


def test_verdicts_do_not_depend_on_the_pattern(spark):
    expected = {t: (False, False) for t in SOUND} | BROKEN
    rows = spark.createDataFrame([(t,) for t in expected], "xml string")
    for elements in (None, (), ["CmonTradData.TxData.TxId"]):
        found = parse_rows(spark, rows, "xml", EMIR, validate=True, elements=elements).collect()
        assert {r["xml"]: (r["parse_failed"], r["rule_failed"]) for r in found} == expected
