"""File-name fields on made-up names, including the odd shapes submissions arrive with."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from filingflow.functions.filenames import (
    batch_filename_fields,
    client_filename_fields,
    emir_envelope_reporting_date,
    mifir_reporting_date,
)

MODIFIED = dt.datetime(2024, 5, 6, 23, 30, tzinfo=dt.timezone.utc)


def _row(spark, names, fields):
    df = spark.createDataFrame([(n,) for n in names], "name string")
    out = df.select("name", *[c.alias(k) for k, c in fields(F.col("name")).items()])
    return {r["name"]: r.asDict() for r in out.collect()}


def test_batch_fields(spark):
    got = _row(
        spark,
        ["TR_STATE-240628_001001-1.xml", "036027-3_240212_a.xml", "TR_STATE-241355_003004-3.XML", "state report 8.xml"],
        batch_filename_fields,
    )
    assert (got["TR_STATE-240628_001001-1.xml"]["batch_index"], got["TR_STATE-240628_001001-1.xml"]["esma_date_str"]) == (
        "001",
        "24-06-28",
    )
    assert got["036027-3_240212_a.xml"]["batch_size"] == "027" and got["036027-3_240212_a.xml"]["esma_date_str"] is None
    # An impossible date is still reported as text.
    assert got["TR_STATE-241355_003004-3.XML"]["esma_date_str"] == "24-13-55"
    assert all(v is None for k, v in got["state report 8.xml"].items() if k != "name")
    off = _row(spark, ["TR_STATE-240628_001001-1.xml"], lambda c: batch_filename_fields(c, enabled=False))
    assert all(v is None for k, v in off["TR_STATE-240628_001001-1.xml"].items() if k != "name")


def test_client_fields(spark):
    got = _row(
        spark,
        ["4711_20240125191246_1_tx.xml", "4711_20241301120000_2_tx.xml", "4711_20240125191246_tx.xml", "Übertrag 1.xml"],
        client_filename_fields,
    )
    good = got["4711_20240125191246_1_tx.xml"]
    assert good["client_id_from_filename"] == "4711" and good["filename_sequence"] == 1
    assert good["filename_timestamp_parsed"] == dt.datetime(2024, 1, 25, 19, 12, 46)
    assert got["4711_20241301120000_2_tx.xml"]["filename_timestamp_parsed"] is None
    assert got["4711_20240125191246_tx.xml"]["filename_sequence"] is None
    assert all(v is None for k, v in got["Übertrag 1.xml"].items() if k != "name")


def test_reporting_dates(spark):
    df = spark.createDataFrame(
        [("24-06-28", MODIFIED), ("24-13-55", MODIFIED), (None, MODIFIED)], "stamp string, modified timestamp"
    )
    got = [r[0] for r in df.select(emir_envelope_reporting_date(F.col("stamp"), F.col("modified"))).collect()]
    assert got == [dt.date(2024, 6, 28), dt.date(2024, 5, 6), dt.date(2024, 5, 6)]
    parsed = spark.createDataFrame([(None, MODIFIED)], "ts timestamp, modified timestamp")
    assert parsed.select(mifir_reporting_date(F.col("ts"), F.col("modified"))).first()[0] == dt.date(2024, 5, 6)
