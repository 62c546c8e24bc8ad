"""Texts that a lenient reader would accept, and envelopes with odd markup; all made up for the test."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from filingflow.functions.columns import path_root
from filingflow.layouts import EMIR, MIFIR
from filingflow.sources.envelope import open_elements, prune_empty_elements
from filingflow.sources.rows import parse_rows, strip_namespaces

AMOUNT = "<Tx><New><TxId>A</TxId><Tx><NetAmt>{}</NetAmt></Tx></New></Tx>"


def test_rows_are_read_strictly(spark):
    texts = {
        AMOUNT.format("1.50"): False,
        AMOUNT.format("1.50") + " <!-- end --> ": False,
        AMOUNT.format("1,50"): True,
        AMOUNT.format("1.50") + "rest": True,
        AMOUNT.format("1.50") * 2: True,
        AMOUNT.format("1.50") + "<Foo/>": True,
        AMOUNT.format("1.50") + "<!-- and --><Tx><Cxl/></Tx>": True,
        AMOUNT.format("1.50") + "<Foo><Tx></Tx>": True,
        AMOUNT.format("1.50") + "<?x y?>": False,
        AMOUNT.format("1.50<!-- <NetAmt>1,5</NetAmt> -->"): False,
        AMOUNT.format("1.50") + " " * 6000: False,
        "<Tx><New><TxId>A, B</TxId></New></Tx>": False,
        "<Tx/>": False,
        "<Tx><New><TxId>A</TxId><TxId>B</TxId>": True,
    }
    rows = spark.createDataFrame([(t,) for t in texts], "xml string")
    for validate in (False, True):
        read = parse_rows(spark, rows, "xml", MIFIR, validate=validate)
        found = {r["xml"]: (r["corrupt"], r["empty"]) for r in read.select("xml", "corrupt", path_root("row").isNull().alias("empty")).collect()}
        assert found == {t: (bad, bad) for t, bad in texts.items()}


def test_unknown_elements_may_hold_anything(spark):
    texts = ["<Tx><New><Foo><Tx>1</Tx><Tx>2</Tx></Foo></New></Tx>", "<Tx><New><Tx><Qty><Unit>1</Unit>" + "<a>1</a>" * 4000 + "</Qty></Tx></New></Tx>"]
    rows = spark.createDataFrame([(t,) for t in texts], "xml string")
    assert [r["corrupt"] for r in parse_rows(spark, rows, "xml", MIFIR).select("corrupt").collect()] == [False, False]


def test_text_that_looks_like_a_namespace_stays(spark):
    row = spark.createDataFrame([("""<a:Tx xmlns:a="u" b="1"><Nm>x xmlns="u"</Nm></a:Tx>""",)], "t string")
    assert row.select(strip_namespaces(F.col("t"))).first()[0] == """<Tx b="1"><Nm>x xmlns="u"</Nm></Tx>"""


def test_a_comma_counts_where_the_element_is_a_decimal(spark):
    trade = "<Stat><CmonTradData>{}</CmonTradData></Stat>"
    cases = {
        MIFIR: {
            "<Tx><New><Tx><Qty><Unit>{}</Unit></Qty></Tx></New></Tx>": True,
            "<Tx><New><Tx><Qty/></Tx><Term><Unit>{}</Unit></Term></New></Tx>": False,
        },
        EMIR: {
            trade.format("<TxData><Qty><Unit>{}</Unit></Qty></TxData>"): True,
            trade.format("<TxData><TxPric><Pric><Unit>{}</Unit></Pric></TxPric></TxData>"): True,
            trade.format("<TxData><TxPric><Pric><Othr><Ccy>EUR</Ccy><Val>{}</Val></Othr></Pric></TxPric></TxData>"): True,
            trade.format("<TxData><Optn><StrkPric><Unit>{}</Unit></StrkPric></Optn></TxData>"): True,
            trade.format("<TxData><Cdt><Vrsn>{}</Vrsn></Cdt></TxData>"): True,
            trade.format("<TxData><Qty><Unit>1</Unit></Qty><MstrAgrmt><Vrsn>{}</Vrsn></MstrAgrmt></TxData>"): False,
        },
    }
    for layout, texts in cases.items():
        expected = {t.format(v): bad and v == "1,50" for t, bad in texts.items() for v in ("1.50", "1,50")}
        rows = spark.createDataFrame([(t,) for t in expected], "xml string")
        found = parse_rows(spark, rows, "xml", layout).select("xml", "corrupt").collect()
        assert {r["xml"]: r["corrupt"] for r in found} == expected


def test_empty_elements_go_at_any_depth(spark):
    text = "<A><B><C><D><E><F></F></E></D></C></B><G/><H x='1'/><I>1</I></A>"
    row = spark.createDataFrame([(text,)], "t string").select(prune_empty_elements(F.col("t"))).first()
    assert row[0] == "<A><H x='1'/><I>1</I></A>"


def test_markup_in_comments_opens_nothing(spark):
    text = "<A><!-- <X> --><B><![CDATA[<Y>]]>"
    assert spark.createDataFrame([(text,)], "t string").select(open_elements(F.col("t"))).first()[0] == ["A", "B"]
