"""Change log, identifier checks, masking and forwarding against brute force."""

from __future__ import annotations

import collections
import datetime as dt
import glob
import re
import xml.etree.ElementTree as ET
from urllib.parse import unquote

import brute_force as bf
import pyarrow.parquet as pq
import pytest

from filingflow.layouts import EMIR, MIFIR
from filingflow.operators.change_log import change_log
from filingflow.operators.forwarding import embedded, routes, write_files
from filingflow.operators.identifiers import valid_isin, valid_lei
from filingflow.operators.masking import mask_persons, masked
from filingflow.operators.numbering import numbered
from filingflow.plans import exchange_jobs
from filingflow.session import shared_dir

EARLIEST = dt.datetime.min.replace(tzinfo=dt.timezone.utc)


@pytest.fixture(params=["mid_dir", "odd_dir"])
def folder(request):
    return request.getfixturevalue(request.param)


def _rows(folder, table, column):
    """Each different row once, with the time of its file."""
    times = {r["file_path"]: r["modified_at"] for r in pq.read_table(f"{folder}/landing_files.parquet").to_pylist()}
    rows = {(r["file_path"], r["row_no"]): r[column] for r in pq.read_table(f"{folder}/{table}.parquet").to_pylist()}
    return [(times.get(path) or EARLIEST, path, row_no, text) for (path, row_no), text in rows.items()]


def _leaves(node, path=""):
    """{path: text} of all leaves, siblings numbered."""
    found = {f"{path}._{name}".lstrip("."): value.strip() for name, value in node.attrib.items()}
    if path and not len(node):
        found[path] = (node.text or "").strip()
    seen = collections.Counter()
    for child in node:
        name = bf.local(child.tag)
        number = f"[{seen[name]}]" if seen[name] else ""
        seen[name] += 1
        found |= _leaves(child, f"{path}.{name}{number}".lstrip("."))
    return found


def test_trade_change_log(spark, folder):
    trades = collections.defaultdict(list)
    for time, path, row_no, text in _rows(folder, "emir_stat_rows", "stat_xml"):
        failed, _, p = bf.check(text, EMIR.row, EMIR.row_tag)
        ids = None if failed else bf.get(p, "CmonTradData.TxData.TxId.UnqTxIdr") or bf.get(p, "CmonTradData.TxData.TxId.Prtry.Id")
        if ids is not None:
            reported = bf.get(p, "CtrPtySpcfcData.RptgTmStmp")
            trades[ids].append((reported or EARLIEST, time, path, row_no, _leaves(bf.parse(text))))
    expected = set()
    for trade, reports in trades.items():
        reports.sort(key=lambda r: r[:4])
        for (*_, before), (_, _, path, row_no, after) in zip(reports, reports[1:]):
            for leaf in before.keys() | after.keys():
                if before.get(leaf) != after.get(leaf):
                    expected.add((trade, path, row_no, leaf, before.get(leaf), after.get(leaf)))
    got = exchange_jobs.trade_change_log(spark, folder).drop("reporting_ts").collect()
    assert {tuple(r) for r in got} == expected
    assert len(got) == len(expected) > 0


def test_change_log_of_one_trade_over_many_blocks(spark):
    # Made-up reports of one trade, every third one like the one before; the last arrived twice.
    rows = [("T", dt.datetime(2024, 1, 1), None, "f", n, f'<S><A v="{n - (n % 3 == 2)}"/><B>1</B><B/></S>') for n in range(50)]
    ddl = "trade_id string, reporting_ts timestamp, modified_at timestamp, file_path string, row_no long, xml string"
    reports = spark.createDataFrame([*rows, rows[-1], (None, None, None, "g", 0, "<S/>")], ddl)
    got = change_log(reports, block=4).collect()
    assert sorted(r.row_no for r in got) == [n for n in range(1, 50) if n % 3 != 2]
    assert {r.path for r in got} == {"A._v"}
    assert change_log(reports.limit(0)).count() == 0


def test_numbers_of_a_large_group(spark):
    from pyspark.sql import functions as F

    rows = spark.range(20_000).select(F.when(F.col("id") % 10 < 8, "hot").otherwise(F.col("id").cast("string")).alias("g"), "id")
    got = numbered(rows, "g", ["id"], "n").where("g = 'hot'").orderBy("id").collect()
    assert [r.n for r in got] == list(range(16_000))


def test_check_digits():
    # Published identifiers, and the same with one changed character.
    assert valid_lei("5493001KJTIIGC8Y1R12") and not valid_lei("5493001KJTIIGC8Y1R13")
    assert valid_isin("US0378331005") and valid_isin("AU0000XVGZA3") and not valid_isin("US0378331006")
    assert not valid_lei("") and not valid_isin("us0378331005")


def test_invalid_identifiers(spark, folder):
    places = collections.defaultdict(list)
    for regime, table, column in (("EMIR", "emir_stat_rows", "stat_xml"), ("MIFIR", "mifir_tx_rows", "tx_xml")):
        for _, file, _, text in _rows(folder, table, column):
            root = bf.parse(text)
            for path, value in _leaves(root).items() if root is not None else ():
                path = re.sub(r"\[\d+\]", "", path)
                name = path.rpartition(".")[2]
                lei = name in ("LEI", "ExctgPty", "SubmitgPty", "TrnsmttgBuyr", "TrnsmttgSellr")
                isin = name == "ISIN" or re.search(r"(^|\.)(FinInstrm|FinInstrmGnlAttrbts)\.Id$", path)
                if (lei and not valid_lei(value)) or (isin and not valid_isin(value)):
                    places[regime, path, value].append(file)
    got = {tuple(r[:3]): tuple(r[3:]) for r in exchange_jobs.invalid_identifiers(spark, folder).collect()}
    assert got == {key: (len(files), len(set(files))) for key, files in places.items()}
    assert got


# Made-up persons: the same one by identifier twice, one by names, and a note that names somebody.
PERSONS = (
    '<u:Tx xmlns:u="urn:x" a="1&amp;2"><Buyr><Prsn><CtryOfBrnch>DE</CtryOfBrnch><FrstNm>Ann</FrstNm>'
    "<BirthDt>1980-05-06</BirthDt><Othr><Id>x1</Id><SchmeNm><Cd>NIDN</Cd></SchmeNm></Othr></Prsn></Buyr><!-- Ann -->"
    "<Sellr><Prsn><Othr><Id> X1 </Id><SchmeNm><Cd>nidn</Cd></SchmeNm></Othr></Prsn></Sellr>"
    "<Othr><Prsn><FrstNm>Bo</FrstNm><Nm/><BirthDt>unknown</BirthDt></Prsn></Othr><Note>A &lt; B</Note></u:Tx>"
)


def test_masked_persons():
    text, people = masked(PERSONS, b"made-up secret")
    first, again, other = people
    assert first == again != other
    assert text == (
        f'<u:Tx xmlns:u="urn:x" a="1&amp;2"><Buyr><Prsn><CtryOfBrnch>DE</CtryOfBrnch><FrstNm>{first}</FrstNm>'
        f"<BirthDt>1980-01-01</BirthDt><Othr><Id>{first}</Id><SchmeNm><Cd>NIDN</Cd></SchmeNm></Othr></Prsn></Buyr>"
        f"<Sellr><Prsn><Othr><Id>{first}</Id><SchmeNm><Cd>nidn</Cd></SchmeNm></Othr></Prsn></Sellr>"
        f"<Othr><Prsn><FrstNm>{other}</FrstNm><Nm>{other}</Nm><BirthDt></BirthDt></Prsn></Othr><Note>A &lt; B</Note></u:Tx>"
    )
    assert masked(PERSONS, b"another")[1][0] != first
    assert masked("<Tx><Prsn></Tx>", b"s") is None


def test_masked_transactions(spark, folder, monkeypatch):
    monkeypatch.setenv(exchange_jobs.MASKING_SECRET, "made-up secret")
    got = exchange_jobs.masked_transactions(spark, folder).collect()
    source = pq.read_table(f"{folder}/mifir_tx_rows.parquet").to_pylist()
    texts = {(r["file_path"], r["row_no"]): r["tx_xml"] for r in source}
    assert len(got) == len(source)
    for r in got:
        root = bf.parse(texts[r.file_path, r.row_no])
        assert (root is None) == (r.masked_xml is None)
        if root is None:
            continue
        result = _leaves(bf.parse(r.masked_xml))
        before = _leaves(root)
        assert result.keys() == before.keys()
        for path, value in before.items():
            below = re.search(r"(^|\.)Prsn(\[\d+\])?\.(.*)$", path)
            if not below or "_" in path or "SchmeNm" in path or path.endswith("CtryOfBrnch"):
                assert result[path] == value
            elif path.endswith("BirthDt"):
                assert result[path] == value[:4] + "-01-01"
            else:
                assert result[path] in r.person_ids
        assert len(r.person_ids or ()) == sum(bf.local(e.tag) == "Prsn" for e in root.iter())
    assert mask_persons(spark.createDataFrame([("f", 0, None)], "file_path string, row_no long, xml string"), b"s").first()[2] is None


def test_authority_exchange(spark, folder):
    new, cancelled, told = [], [], collections.defaultdict(set)
    for row in _rows(folder, "mifir_tx_rows", "tx_xml"):
        failed, broken, p = bf.check(row[3], MIFIR.row, MIFIR.row_tag)
        if failed or broken:
            continue
        side = "New" if p.get("New") is not None else "Cxl"
        key = bf.get(p, f"{side}.TxId"), bf.get(p, f"{side}.ExctgPty")
        if side == "Cxl":
            cancelled.append((key, row))
        elif country := bf.get(p, "New.Tx.CtryOfBrnch"):
            new.append((country, row))
            if None not in key:
                told[key].add(country)
    sent = collections.defaultdict(list)
    for country, row in new + [(country, row) for key, row in cancelled for country in told[key]]:
        sent[country].append(row[:3])
    expected = {(c, n // 1000 + 1, n % 1000, *row[1:]) for c, rows in sent.items() for n, row in enumerate(sorted(rows))}
    got = exchange_jobs.authority_exchange(spark, folder).collect()
    assert {tuple(r) for r in got} == expected
    assert len(got) == len(expected) > 0


def test_files_for_authorities(spark):
    # Made-up reports: one to "A/B" by a prefix from outside the row, its cancellation, and a repeat.
    texts = ['<?xml version="1.0"?><p:Tx><a>1 &amp; 2</a></p:Tx>', "<Tx><b/></Tx>", "<Tx><![CDATA[<x>]]></Tx>"]
    rows = [
        ("f", 0, None, "NEW", "A/B", "T", "P"),
        ("e", 1, None, "CXL", None, "T", "P"),
        ("g", 2, None, "NEW", "A/B", None, "P"),
        ("g", 2, None, "NEW", "A/B", None, "P"),
        ("h", 3, None, "CXL", None, None, "P"),
        ("i", 4, None, "NEW", None, "U", "P"),
    ]
    ddl = "file_path string, row_no long, modified_at timestamp, action string, country string, transaction_id string, executing_party string"
    routed = routes(spark.createDataFrame(rows, ddl), file_rows=2)
    assert sorted(map(tuple, routed.collect())) == [("A/B", 1, 0, "e", 1), ("A/B", 1, 1, "f", 0), ("A/B", 2, 0, "g", 2)]
    source = spark.createDataFrame([(r[0], r[1], texts[r[1]]) for r in rows[:3]], "file_path string, row_no long, xml string")
    folder = f"{shared_dir(spark)}/authority-test"
    written = write_files(routed, source, folder).collect()
    assert sorted(r.lines for r in written) == [3, 4]
    files = sorted(glob.glob(f"{folder.removeprefix('file:')}/*/*.xml"))
    assert {unquote(f.split("/")[-2]) for f in files} == {"country-A/B"}
    found = [ET.tostring(e, "unicode", method="text").strip() for f in files for e in ET.parse(f).find("Document/FinInstrmRptgTxRpt")]
    assert found == ["", "1 & 2", "<x>"]
    assert embedded("<Tx/>") == "<Tx/>"
