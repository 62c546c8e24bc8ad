"""Triggered streaming runs on small made-up uploads: resume, no doubles, refresh."""

from __future__ import annotations

import datetime as dt

from filingflow.plans.inputs import RegimeSettings
from filingflow.streaming.landing import LISTING_SCHEMA, ROW_SCHEMA

T0 = dt.datetime(2024, 3, 1, 12, 0, tzinfo=dt.timezone.utc)
MIFIR = RegimeSettings("MIFIR", "Tx", "/landing/mifir", "mifir_", silver_module="mifir")


def _file(path):
    # Made up for the test: a listed file with a minimal envelope.
    header = "<Submission><BizAppHeader><AppHdr><BizMsgIdr>M1</BizMsgIdr></AppHdr></BizAppHeader><Document>"
    return (path, path.rsplit("/", 1)[-1], "MIFIR", 100, T0, T0, header)


def _tx(tx_id):
    # Made up for the test: a new transaction with one buyer account owner.
    return (
        f"<Tx><New><TxId>{tx_id}</TxId><Buyr><AcctOwnr><Id><LEI>ABCDEFGHIJKLMNOPQR12</LEI></Id></AcctOwnr>"
        f"</Buyr></New></Tx>"
    )


def _land(spark, landing, files, rows):
    spark.createDataFrame(files, LISTING_SCHEMA).write.mode("append").parquet(landing.listing_path)
    spark.createDataFrame(rows, ROW_SCHEMA).write.mode("append").parquet(landing.rows_path("MIFIR"))


def test_cleanup_acts_once_and_dry_run_writes_nothing(spark, scratch):
    from filingflow.operators.cleanup import cleanup_plan, record_actions

    regimes = [
        RegimeSettings("MIFIR", "Tx", "/landing/mifir", "mifir_", clean_source_mode="MOVE",
                       clean_source_destination="/archive/mifir", retention_days=7),
    ]
    files = spark.createDataFrame([_file("/landing/mifir/2024/a.xml"), _file("/landing/mifir/2024/b.xml")], LISTING_SCHEMA)
    headers = files.filter("file_path like '%a.xml'")
    plan = cleanup_plan(files, headers, regimes, T0 + dt.timedelta(days=30))
    assert {(r.file_path, r.action, r.destination) for r in plan.collect()} == {
        ("/landing/mifir/2024/a.xml", "MOVE", "/archive/mifir/2024/a.xml"),
        ("/landing/mifir/2024/b.xml", "NONE", None),
    }
    log = f"{scratch}/cleanup_log"
    assert record_actions(plan, log, dry_run=True).count() == 1
    assert record_actions(plan, log, dry_run=False).count() == 1
    assert record_actions(plan, log, dry_run=False).count() == 0
    assert spark.read.parquet(log).count() == 1
