"""Spelling variants against comparing all words with each other; words are made up for the test."""

from __future__ import annotations

import random

import pytest

from filingflow.llm import spelling_variants as sv


def near(a: str, b: str) -> bool:
    if a == b or abs(len(a) - len(b)) > 1:
        return False
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    a, b = sorted((a, b), key=len)
    return any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def expected(words: dict[str, int]) -> set[tuple]:
    forms, counts = {}, {}
    for word, n in words.items():
        found = [w for w in words if near(word, w)]
        counts[word] = len(found)
        best = min(found, key=lambda w: (-words[w], w), default=None)
        if best and words[best] >= 2 * n:
            forms[word] = best
    rows = set()
    for word, n in words.items():
        root = word
        while root in forms:
            root = forms[root]
        form = forms.get(word)
        rows.add((word, form, root, n, counts[word], words.get(form)))
    return rows


@pytest.mark.parametrize("partitions", ["1", "5"])
def test_variants_are_those_of_all_pairs(spark, partitions):
    dice = random.Random(11)
    words = {"".join(dice.choices("abàÿ", k=dice.randint(1, 6))): dice.choice([1, 2, 3, 5, 9, 20, 50]) for _ in range(700)}
    words |= {"a" * 20_000: 3, "a" * 20_001: 7, "a" * 9_000 + "b" + "a" * 10_999: 1, "😀a": 4, "😀": 9}
    kept = {k: spark.conf.get(k) for k in ("spark.sql.shuffle.partitions", "spark.sql.adaptive.coalescePartitions.enabled")}
    spark.conf.set("spark.sql.shuffle.partitions", partitions)
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        found = sv.spelling_variants(spark.createDataFrame(list(words.items()), "word string, n long")).collect()
    finally:
        for k, v in kept.items():
            spark.conf.set(k, v)
    assert len(found) == len(words)
    assert {tuple(r) for r in found} == expected(words)


def test_words_are_counted_over_whole_texts(spark):
    texts = [None, "", "Étude étude ÉTUDE", "Hello hello-HELLO, hello1hello", "日本" * 50 + "hello", "x" * 3_000_000 + " " + "Straße " * 900_000]
    rows = spark.createDataFrame([(t, "w", 1) for t in texts], "text string, word string, n int")
    assert {tuple(r) for r in sv.count_words(rows).collect()} == {("hello", 6), ("straße", 900_000)}
    rare = {("étude", 1), ("Étude", 2), ("x" * 3_000_000, 1)}
    assert {tuple(r) for r in sv.count_words(rows, least_count=1).collect()} == {("hello", 6), ("straße", 900_000)} | rare


def test_no_words(spark):
    assert sv.spelling_variants(sv.count_words(spark.createDataFrame([], "text string"))).collect() == []
