"""Child tables (schedules, beneficiaries, parties) against a brute-force explode."""

from __future__ import annotations

import collections

import brute_force as bf
import pyarrow.parquet as pq
import pytest
from frames import _value, spark_rows

from filingflow.layouts import EMIR, MIFIR
from filingflow.plans import silver_jobs

SCHEDULES = [
    ("TxPric.SchdlPrd", "PRICE"),
    ("NtnlAmt.FrstLeg.SchdlPrd", "NTNL_AMT_LEG_1"),
    ("NtnlAmt.ScndLeg.SchdlPrd", "NTNL_AMT_LEG_2"),
    ("NtnlQty.FrstLeg.Dtls.SchdlPrd", "NTNL_QTY_LEG_1"),
    ("NtnlQty.ScndLeg.Dtls.SchdlPrd", "NTNL_QTY_LEG_2"),
    ("Optn.StrkPricSchdl", "STRIKE"),
]


def _good(folder, table, column, layout):
    for r in pq.read_table(f"{folder}/{table}.parquet").to_pylist():
        failed, _, p = bf.check(r[column], layout.row, layout.row_tag)
        if not failed:
            yield r, p


@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_trade_schedule(spark, request, which):
    folder = request.getfixturevalue(which)
    expected = collections.Counter()
    for _, p in _good(folder, "emir_stat_rows", "stat_xml", EMIR):
        tx = bf.get(p, "CmonTradData.TxData") or {}
        trade_id = bf.get(tx, "TxId.UnqTxIdr")
        for path, kind in SCHEDULES:
            for i, e in enumerate(bf.get(tx, path) or []):
                if e is None:
                    continue
                price = kind in ("PRICE", "STRIKE")
                amount_leg = kind.startswith("NTNL_AMT")
                amount = (
                    bf.get(e, "Pric.MntryVal.Amt._VALUE") if price else bf.get(e, "Amt.Amt._VALUE") if amount_leg else None
                )
                ccy = bf.get(e, "Pric.MntryVal.Amt._Ccy") if price else bf.get(e, "Amt.Amt._Ccy") if amount_leg else None
                expected[
                    tuple(
                        _value(v)
                        for v in (
                            trade_id,
                            i,
                            kind,
                            e.get("UadjstdFctvDt"),
                            e.get("UadjstdEndDt"),
                            amount,
                            ccy,
                            bf.get(e, "Pric.MntryVal.Sgn") if price else None,
                            bf.get(e, "Pric.Pctg") if price else None,
                            e.get("Qty") if kind.startswith("NTNL_QTY") else None,
                        )
                    )
                ] += 1
    cols = [
        "trade_id", "sequence_no", "schedule_type", "unadj_effective_dt", "unadj_end_dt",
        "amount", "amount_ccy", "amount_sign", "percentage", "quantity",
    ]
    got = spark_rows(silver_jobs.emir_trade_schedule(spark, folder).select(*cols))
    assert got == expected
    assert sum(expected.values()) > 0


def test_transaction_party(spark, small_dir):
    expected = collections.Counter()
    for _, p in _good(small_dir, "mifir_tx_rows", "tx_xml", MIFIR):
        tx_id = bf.get(p, "New.TxId")
        if tx_id is None:
            continue
        for side, side_name in (("Buyr", "BUYER"), ("Sellr", "SELLER")):
            for role, role_name in (("AcctOwnr", "ACCT_OWNR"), ("DcsnMakr", "DCSN_MAKR")):
                for i, e in enumerate(bf.get(p, f"New.{side}.{role}") or []):
                    if e is None:
                        continue
                    person = bf.get(e, "Id.Prsn") if role == "AcctOwnr" else e.get("Prsn")
                    lei = bf.get(e, "Id.LEI") if role == "AcctOwnr" else e.get("LEI")
                    expected[(tx_id, side_name, role_name, i, lei, bf.get(person, "FrstNm"), bf.get(person, "Nm"))] += 1
    got = spark_rows(
        silver_jobs.mifir_transaction_party(spark, small_dir).select(
            "transaction_id", "side", "party_role", "sequence_no", "party_lei", "person_first_name", "person_last_name"
        )
    )
    assert got == expected
    assert sum(expected.values()) > 0


def test_trade_beneficiary(spark, small_dir):
    expected = collections.Counter()
    for _, p in _good(small_dir, "emir_stat_rows", "stat_xml", EMIR):
        trade_id = bf.get(p, "CmonTradData.TxData.TxId.UnqTxIdr")
        for i, e in enumerate(bf.get(p, "CtrPtySpcfcData.CtrPty.Bnfcry") or []):
            if e is None:
                continue
            lei = bf.get(e, "Lgl.Id.LEI")
            person = bf.get(e, "Ntrl.Id.Id.Id")
            kind = "LEGAL" if lei is not None else "NATURAL" if person is not None else "OTHER"
            expected[(trade_id, i, lei, bf.get(e, "Lgl.Id.Othr.Id.Id"), person, kind)] += 1
    got = spark_rows(
        silver_jobs.emir_trade_beneficiary(spark, small_dir).select(
            "trade_id", "sequence_no", "beneficiary_lei", "beneficiary_other_id",
            "beneficiary_natural_person_id", "beneficiary_type",
        )
    )
    assert got == expected
