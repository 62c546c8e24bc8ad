"""Corpus jobs against plain readings of the same tables, one text at a time."""

from __future__ import annotations

import hashlib
import os
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from filingflow.llm import byte_bpe, decontamination, license_scan, substring_dedup, token_files, url_filter, warc

WORDS = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
UPPER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
sha = lambda data: hashlib.sha256(data).hexdigest()


def folded_words(text: str | None) -> list[str]:
    return WORDS.findall((text or "").translate(UPPER))


@pytest.fixture(scope="module")
def documents(spark, odd_dir):
    return [(r["doc_id"], r["text"]) for r in spark.read.parquet(f"{odd_dir}/documents.parquet").collect()]


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


def rows_of(df, *columns):
    return Counter(tuple(r) for r in df.select(*columns).collect())


def test_encoding_is_that_of_the_tokenizers_library(spark, odd_dir, documents, tokenizer):
    expected = Counter()
    for doc_id, text in documents:
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids
        decoded = tokenizer.decode(ids, skip_special_tokens=False)
        expected[doc_id, len(ids), sha(np.array(ids, "<u4").tobytes()), sha(decoded.encode())] += 1
    assert rows_of(byte_bpe.encoded_documents(spark, odd_dir), "doc_id", "n_tokens", "ids_sha256", "decoded_sha256") == expected


def test_token_files_hold_all_documents_in_order(spark, odd_dir, documents, tokenizer):
    found = token_files.token_file_index(spark, odd_dir).orderBy("start").collect()
    ids = {}
    for doc_id, text in documents:
        coded = np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 0], "<u4")
        ids.setdefault(doc_id, Counter())[len(coded), zlib.crc32(coded.tobytes())] += 1
    start = 0
    for row in found:
        assert row["start"] == start
        start += row["n_tokens"]
        ids[row["doc_id"]][row["n_tokens"], row["ids_crc32"]] -= 1
    assert not any(any(c.values()) for c in ids.values())
    order = [-1 if r["doc_id"] is None else r["doc_id"] for r in found]
    assert order == sorted(order)


def test_repeated_passages(spark, odd_dir, documents):
    split = [re.findall(r"[^\x20\x09-\x0D]+", text or "") for _, text in documents]
    starts = Counter(tuple(w[i : i + 35]) for w in split for i in range(len(w) - 34))
    expected = Counter()
    for (doc_id, _), words in zip(documents, split, strict=True):
        gone = {k for i in range(len(words) - 34) if starts[tuple(words[i : i + 35])] > 1 for k in range(i, i + 35)}
        kept = " ".join(w for i, w in enumerate(words) if i not in gone)
        expected[doc_id, len(words), len(gone), sha(kept.encode())] += 1
    found = substring_dedup.documents_without_repeats(spark, odd_dir)
    assert rows_of(found, "doc_id", "n_words", "n_removed", "kept_sha256") == expected


def test_benchmark_overlap(spark, odd_dir, documents):
    owners = defaultdict(set)
    for item in spark.read.parquet(f"{odd_dir}/benchmark.parquet").collect():
        words = folded_words(item["text"])
        for i in range(max(1, len(words) - 9) if words else 0):
            owners[tuple(words[i : i + 10])].add("" if item["item_id"] is None else str(item["item_id"]))
    lengths = {len(w) for w in owners}
    expected = Counter()
    for doc_id, text in documents:
        words, hit, items = folded_words(text), set(), set()
        for n in lengths:
            for i in range(len(words) - n + 1):
                if found := owners.get(tuple(words[i : i + n])):
                    hit.update(range(i, i + n))
                    items |= found
        expected[doc_id, len(words), len(hit), len(items), sha(",".join(sorted(items)).encode()), bool(hit)] += 1
    found = decontamination.benchmark_overlap(spark, odd_dir)
    assert rows_of(found, "doc_id", "n_words", "n_hit", "n_items", "items_sha256", "contaminated") == expected
    assert any(key[5] for key in expected)


def test_license_phrases(spark, odd_dir, documents):
    expected = Counter()
    for doc_id, text in documents:
        words, places, labels = folded_words(text), [], set()
        for phrase, label in license_scan.PHRASES.items():
            wanted = phrase.split()
            at = [i for i in range(len(words)) if words[i : i + len(wanted)] == wanted]
            places += at
            labels |= {label} if at else set()
        expected[doc_id, len(words), len(places), min(places, default=None), max(places, default=None), ",".join(sorted(labels))] += 1
    found = license_scan.license_labels(spark, odd_dir)
    assert rows_of(found, "doc_id", "n_words", "n_base", "first_word", "last_word", "base_labels") == expected
    assert all(set(filter(None, r[0].split(","))) <= set(r[1].split(",")) for r in rows_of(found, "base_labels", "labels"))


def test_archived_pages(spark, odd_dir):
    pages = [(r["page_id"], (r["html"] or "").encode()) for r in spark.read.parquet(f"{odd_dir}/pages.parquet").collect()]
    first = {}
    for page_id, html in pages:
        if page_id is not None:
            first[html] = min(page_id, first.get(html, page_id))
    expected = Counter()
    for page_id, html in pages:
        revisit = len(html) >= 100 and page_id is not None and first[html] < page_id
        expected[page_id, len(html), sha(html), "revisit" if revisit else "response", first[html] if revisit else None] += 1
    found = warc.archived_pages(spark, odd_dir)
    assert rows_of(found, "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to") == expected


def test_site_rules(spark, odd_dir):
    expected = Counter()
    for row in spark.read.parquet(f"{odd_dir}/pages.parquet").collect():
        host = path = ""
        if row["url"] and "://" in row["url"]:
            host, path = re.match(r"([^/?#]*)([^?#]*)", row["url"].split("://", 1)[1], re.S).groups()
            host = host.translate(UPPER)
        fits = [r for r in url_filter.SITE_RULES if f".{host}".endswith(f".{r.host}") and path.startswith(r.path)]
        best = max(fits, key=lambda r: len(r.host + r.path), default=None)
        expected[row["page_id"], host, path, best and best.host + best.path, best and best.verdict] += 1
    found = url_filter.url_verdicts(spark, odd_dir).collect()
    assert Counter((r["page_id"], r["host"], r["path"], r["rule"], r["verdict"] if r["rule"] else None) for r in found) == expected
