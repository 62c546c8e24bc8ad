"""Corrupt-row verdicts and key leaves agree with the brute-force reading."""

from __future__ import annotations

import collections

import brute_force as bf
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from filingflow.layouts import EMIR, MIFIR
from filingflow.plans import inputs

CASES = [(EMIR, "emir_stat_rows", "stat_xml"), (MIFIR, "mifir_tx_rows", "tx_xml")]


def expected_verdicts(folder: str, layout, table: str, column: str):
    rows = pq.read_table(f"{folder}/{table}.parquet", columns=["file_path", "row_no", column]).to_pylist()
    out = collections.Counter()
    for r in rows:
        parse_failed, rule_failed, _ = bf.check(r[column], layout.row, layout.row_tag)
        out[(r["file_path"], r["row_no"], parse_failed, parse_failed or rule_failed)] += 1
    return out


@pytest.mark.parametrize("layout,table,column", CASES, ids=["emir", "mifir"])
@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_verdicts_match(spark, request, which, layout, table, column):
    folder = request.getfixturevalue(which)
    expected = expected_verdicts(folder, layout, table, column)
    got = collections.Counter(
        (r.file_path, r.row_no, r.parse_failed, r.corrupt)
        for r in inputs.parsed_rows(spark, folder, layout.regime, validate=True)
        .select("file_path", "row_no", "parse_failed", "corrupt")
        .collect()
    )
    assert got == expected
    # Each kind of row occurs in the data, so the comparison means something.
    kinds = collections.Counter((k[2], k[3]) for k in expected.elements())
    assert kinds[(False, False)] > 0 and kinds[(True, True)] > 0 and kinds[(False, True)] > 0


def test_bad_row_does_not_hide_neighbours(spark):
    # Made-up rows for the test: a truncated row between two good ones.
    good = "<Tx><New><TxId>A1</TxId></New></Tx>"
    rows = spark.createDataFrame(
        [("f", 0, good), ("f", 1, "<Tx><New><TxId>B2</TxId></New"), ("f", 2, good.replace("A1", "C3"))],
        "file_path string, row_no bigint, xml string",
    )
    from filingflow.sources.rows import parse_rows

    out = parse_rows(spark, rows, "xml", MIFIR).select(
        "row_no", "corrupt", F.col("row.New.TxId").alias("id")
    ).orderBy("row_no")
    assert [tuple(r) for r in out.collect()] == [(0, False, "A1"), (1, True, None), (2, False, "C3")]
