"""Paths and codes found in rows with odd markup; all texts are made up for the test."""

from __future__ import annotations

from filingflow.operators.identifiers import invalid_identifiers
from filingflow.operators.path_profile import path_profile

TEXTS = [
    '<a:T xmlns:a="u" xmlns:b="v" b:x=" 1 "><a:ISIN>X<!-- c -->Y</a:ISIN><b:ISIN></b:ISIN> t <N/> u</a:T>',
    '<p:T q:x=""><p:N><p:Id>1</p:Id></p:N><p:FinInstrm><p:Id> Z </p:Id></p:FinInstrm></p:T>',
    "<T><ISIN><N/>Q</ISIN>",
]


def test_prefixes_and_comments_do_not_hide_elements(spark):
    rows = spark.createDataFrame([("f", k, t) for k, t in enumerate(TEXTS)], "file_path string, row_no long, xml string")
    assert {tuple(r) for r in path_profile(rows, "xml").collect()} == {
        ("_x", 2, 2, 1, 1, 1),
        ("ISIN", 1, 2, 2, 1, 1),
        ("N", 2, 2, 1, 0, 0),
        ("N.Id", 1, 1, 1, 1, 1),
        ("FinInstrm", 1, 1, 1, 0, 0),
        ("FinInstrm.Id", 1, 1, 1, 1, 1),
    }
    assert {tuple(r) for r in invalid_identifiers(rows).collect()} == {
        ("ISIN", "XY", 1, 1),
        ("ISIN", "", 1, 1),
        ("FinInstrm.Id", "Z", 1, 1),
    }
