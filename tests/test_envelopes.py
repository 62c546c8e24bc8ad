"""Envelope jobs compared with a brute-force reading of the cut envelopes."""

from __future__ import annotations

import collections

import brute_force as bf
import pyarrow.parquet as pq
import pytest
from frames import spark_rows

from filingflow.plans import report_jobs


def _listed(folder: str, regime: str | None):
    seen = {}
    for r in pq.read_table(f"{folder}/landing_files.parquet").to_pylist():
        if regime is None or r["regime"] == regime:
            seen[r["file_path"]] = r
    return seen


def _ts(value):
    return None if value is None else value.replace(tzinfo=None).isoformat()


def test_record_count_check(spark, mid_dir):
    rows = collections.Counter(r["file_path"] for r in pq.read_table(f"{mid_dir}/emir_stat_rows.parquet").to_pylist())
    expected = collections.Counter()
    for path, r in _listed(mid_dir, "EMIR").items():
        root = bf.envelope(r["header_xml"])
        declared = None if root is None else bf.to_int(bf.find_text(root, "Pyld.Document.DerivsTradStatRpt.RptHdr.NbRcrds"))
        read = rows.get(path, 0)
        expected[(path, declared, read, None if declared is None else declared == read)] += 1
    assert spark_rows(report_jobs.record_count_check(spark, mid_dir)) == expected


def test_rows_with_envelope(spark, mid_dir):
    from filingflow.layouts import MIFIR

    listed = _listed(mid_dir, None)
    expected = collections.Counter()
    for r in pq.read_table(f"{mid_dir}/mifir_tx_rows.parquet").to_pylist():
        failed, _, p = bf.check(r["tx_xml"], MIFIR.row, MIFIR.row_tag)
        tx = None if failed else (bf.get(p, "New.TxId") or bf.get(p, "Cxl.TxId"))
        file = listed.get(r["file_path"])
        root = None if file is None else bf.envelope(file["header_xml"])
        get = (lambda q: None) if root is None else (lambda q: bf.find_text(root, q))
        expected[
            (
                r["file_path"],
                r["row_no"],
                tx,
                get("BizAppHeader.AppHdr.BizMsgIdr"),
                get("UVHeader.UVHeader.InternalClientId"),
                _ts(bf.to_timestamp(get("BizAppHeader.AppHdr.CreDt"))),
            )
        ] += 1
    assert spark_rows(report_jobs.rows_with_envelope(spark, mid_dir)) == expected


def test_mifir_envelope_core(spark, mid_dir):
    from filingflow.plans import silver_jobs

    expected = collections.Counter()
    for path, r in _listed(mid_dir, "MIFIR").items():
        root = bf.envelope(r["header_xml"])
        get = (lambda p: None) if root is None else (lambda p: bf.find_text(root, p))
        dup = get("BizAppHeader.AppHdr.PssblDplct")
        expected[
            (
                path,
                get("UVHeader.UVHeader.InternalClientId"),
                get("UVHeader.UVHeader.DataCategory"),
                get("UVHeader.UVHeader.SubmittingEntityID"),
                get("UVHeader.UVHeader.FileID"),
                get("BizAppHeader.AppHdr.CharSet"),
                get("BizAppHeader.AppHdr.BizMsgIdr"),
                get("BizAppHeader.AppHdr.MsgDefIdr"),
                get("BizAppHeader.AppHdr.BizSvc"),
                _ts(bf.to_timestamp(get("BizAppHeader.AppHdr.CreDt"))),
                get("BizAppHeader.AppHdr.CpyDplct"),
                None if dup is None or dup.lower() not in ("true", "false") else dup.lower() == "true",
                get("BizAppHeader.AppHdr.Prty"),
                "MIFIR",
                None,
            )
        ] += 1
    cols = [
        "file_path", "unavista_internal_client_id", "unavista_data_category", "unavista_submitting_entity_id",
        "unavista_file_id", "header_char_set", "biz_msg_id", "message_def_id", "business_service",
        "header_creation_ts", "copy_duplicate_indicator", "possible_duplicate", "priority", "regulation",
        "number_of_records",
    ]
    assert spark_rows(silver_jobs.mifir_envelope_core(spark, mid_dir).select(*cols)) == expected
