"""Near-duplicates, toxicity and odd inputs; all texts are made up for the test."""

from __future__ import annotations

import random
import re

import numpy as np
import pytest
from tokenizers import Tokenizer

from filingflow.llm import byte_bpe, decontamination, license_scan, near_dedup, substring_dedup, toxicity

SCHEMA = "doc_id long, text string, found string, toxicity string, ids string, key string, _key string, `a.b` string"


def words(seed: int, n: int) -> list[str]:
    draw = random.Random(seed)
    return ["".join(draw.choices("abcdefghij", k=5)) for _ in range(n)]


def test_near_duplicates_form_groups(spark):
    base = words(1, 400)
    edited = [w if i % 90 else "changed" for i, w in enumerate(base)]
    moved = base[200:] + base[:200]
    rows = [
        (5, " ".join(base)), (3, " ".join(edited)), (9, " ".join(base).upper()), (1, " ".join(words(2, 400))),
        (7, " ".join(base[:150] + words(3, 250))), (8, " ".join(moved)), (20, None), (21, ""), (22, "one two"), (23, "One, two!"),
        (5, " ".join(base)), (None, "???"),
    ]
    found = near_dedup.mark_near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    groups = {r["doc_id"]: r["found"]["group_id"] for r in found}
    assert len(found) == len(rows)
    assert groups == {5: 3, 3: 3, 9: 3, 1: 1, 7: 7, 8: 8, 20: 20, 21: 21, 22: 22, 23: 22, None: None}
    left = near_dedup.drop_near_duplicates(spark.createDataFrame(rows, "doc_id long, text string"))
    assert sorted(-1 if r["doc_id"] is None else r["doc_id"] for r in left.collect()) == [-1, 1, 3, 7, 8, 20, 21, 22]


def test_many_edited_copies_join_their_original(spark):
    """Each copy is like the original, but no two copies are alike."""
    base, draw = words(4, 300), random.Random(5)
    rows = [(500, " ".join(base))]
    for i in range(450):
        edited = list(base)
        for part in range(6):
            edited[part * 50 + draw.randrange(5, 45)] = f"edit{i}"
        rows.append((300 + i if i < 200 else 301 + i, " ".join(edited)))
    marked = near_dedup.mark_near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r["found"]["group_id"] for r in marked} == {300}
    assert [r["doc_id"] for r in marked if r["found"]["kept"]] == [300]


def test_toxicity_on_held_out_documents(spark, mid_dir):
    scored = toxicity.toxicity_scores(spark, mid_dir).where("held_out")
    labels = spark.read.parquet(f"{mid_dir}/labels.parquet").select("doc_id", "toxic")
    rows = scored.join(labels, "doc_id").collect()
    right = sum(r["predicted"] == r["toxic"] for r in rows)
    assert right / len(rows) >= 0.93
    assert all(0 <= r["score"] <= 1 for r in rows)


def test_template_regions():
    automaton = license_scan.TokenAutomaton("under the <<beginOptional>> new <<endOptional>> <<var;max=2>> license")
    accepts = lambda text: automaton.accepts(license_scan._hashes(text))
    assert accepts("under the MIT license") == 4
    assert accepts("under the new BSD style license of") == 6
    assert accepts("under a MIT license") == 0
    assert accepts("under the one two three four license") == 0


def test_license_texts_are_told_from_notices():
    def labels(text: str) -> list[str]:
        words = license_scan._hashes(text)
        return license_scan._scan_words(np.array(words, np.uint64), np.array([0, len(words)])).field("licenses")[0].as_py()

    for label, name in (("mit", "software"), ("bsd", "the authors")):
        text = re.sub("<<var.*?>>", name, license_scan.TEMPLATES[label][0])
        text = re.sub("<<.*?>>", "", text)
        assert labels(text) == [label]
        assert labels(text.replace("conditions", "conditions: no commercial use;", 1)) == []
    gpl = "under the terms of the GNU General Public License as published by the Free Software Foundation, either version 3"
    assert labels(f"You can redistribute it {gpl} of the License") == ["gpl-3.0-notice"]
    assert labels("Released under the MIT License.") == ["mit-notice"]


def test_texts_without_an_id_are_told_apart(spark):
    # Both texts have the 32-bit hash that used to stand for them.
    seen: dict[int, str] = {}
    texts = [" ".join(words(i, 40)) for i in range(120_000)]
    hashed = spark.createDataFrame([(t,) for t in texts], "t string").selectExpr("t", "hash(t) h")
    for r in hashed.collect():
        if r["h"] in seen:
            break
        seen[r["h"]] = r["t"]
    rows = spark.createDataFrame([(None, seen[r["h"]]), (None, r["t"]), (None, r["t"])], "doc_id long, text string")
    found = substring_dedup.remove_repeated_passages(rows).collect()
    assert sorted(f["found"]["n_removed"] for f in found) == [0, 40, 40]


def test_long_unspaced_texts_are_encoded_whole():
    path = byte_bpe.default_vocabulary()
    with open(path) as file:
        table = byte_bpe.MergeTable(file.read())
    tokenizer = Tokenizer.from_file(path)
    draw = random.Random(1)
    for letters, n in (("ab", 1500), ("a", 4001), ("aaab", 3000), ("etaoinshrdlu", 200_000)):
        text = "".join(draw.choices(letters, k=n))
        assert table.encode(["x", text]) == [tokenizer.encode(t, add_special_tokens=False).ids for t in ("x", text)]


def test_a_large_benchmark_is_read_in_blocks(spark):
    benchmark = [(f"i{i}", " ".join(words(i, 14))) for i in range(40)] + [("none", None), ("short", "zz yy")]
    texts = [" ".join(words(i, 14)[2:] + words(100 + i, i % 11) + words(i + 1, 14)[:10]) + " zz yy" * (i % 2) for i in range(40)]
    rows = spark.createDataFrame([(i, t) for i, t in enumerate([*texts, None, ""])], "doc_id long, text string")
    items = spark.createDataFrame(benchmark, "item_id string, text string")
    found = [decontamination.find_benchmark_passages(rows, items, block_bytes=size).orderBy("doc_id").collect() for size in (10**6, 900)]
    assert found[0] == found[1]
    assert sum(r["found"]["n_hit"] > 0 for r in found[0]) == 40


JOBS = {
    "byte_bpe": lambda df: byte_bpe.decode_ids(byte_bpe.encode_texts(df, byte_bpe.default_vocabulary()), byte_bpe.default_vocabulary()),
    "decontamination": lambda df: decontamination.find_benchmark_passages(df, df.selectExpr("doc_id item_id", "text")),
    "licenses": license_scan.find_licenses,
    "near_duplicates": near_dedup.mark_near_duplicates,
    "repeated_passages": substring_dedup.remove_repeated_passages,
    "toxicity": lambda df: toxicity.score_toxicity(df, toxicity.learn_toxicity(df, df.selectExpr("doc_id", "1 toxic"))),
}


@pytest.mark.parametrize("job", JOBS)
def test_empty_tables_and_clashing_columns(spark, job):
    more = ("x", "y", "z", "k", "_k", "a.b")
    rows = [(1, None, *more), (None, "", *more), (2, "a b c", *[None] * 6), (2, "a b c", *[None] * 6)]
    assert JOBS[job](spark.createDataFrame([], SCHEMA)).count() == 0
    assert len(JOBS[job](spark.createDataFrame(rows, SCHEMA)).collect()) == 4
