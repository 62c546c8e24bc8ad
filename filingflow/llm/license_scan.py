"""Find license statements in texts by matching templates with optional and replaceable regions."""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from filingflow.llm.tables import map_batches, quoted, read_table, with_column
from filingflow.llm.words import FOLDED, split_words, text_slices
from filingflow.session import ship_library

# Plain phrases: every place where their words stand one after the other counts.
PHRASES = {"cc by": "cc-by", "general public license": "gpl", "all rights reserved": "reserved"}

# License texts and statements as templates.  <<beginOptional>> ... <<endOptional>> may be
# left out; <<var;max=N>> stands for one to N words of any kind.  All other words
# are mandatory and must match exactly.  A plain label stands for the whole wording of a
# license; a label that ends in -notice for a statement that only names the license.
TEMPLATES = {
    "apache-2.0-notice": (
        "Licensed under the Apache License <<beginOptional>> Version <<endOptional>> 2.0",
        "SPDX License Identifier Apache 2.0",
    ),
    "bsd": (
        "Redistribution and use in source and binary forms, with or without modification, are permitted "
        "<<beginOptional>> (subject to the limitations in the disclaimer below) <<endOptional>> provided that "
        "the following conditions are met: "
        "<<beginOptional>> 1. <<endOptional>> Redistributions of source code must retain the above copyright notice, "
        "this list of conditions and the following disclaimer. "
        "<<beginOptional>> 2. <<endOptional>> Redistributions in binary form must reproduce the above copyright notice, "
        "this list of conditions and the following disclaimer in the documentation and/or other materials provided "
        "with the distribution. "
        "<<beginOptional>> 3. <<endOptional>> <<beginOptional>> Neither the name of <<var;max=20>> nor the names of "
        "<<var;max=8>> contributors may be used to endorse or promote products derived from this software without "
        "specific prior written permission. <<endOptional>> "
        "THIS SOFTWARE IS PROVIDED BY <<var;max=20>> \"AS IS\" AND ANY EXPRESS OR IMPLIED WARRANTIES, INCLUDING, BUT NOT "
        "LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE ARE DISCLAIMED. "
        "IN NO EVENT SHALL <<var;max=20>> BE LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL, SPECIAL, EXEMPLARY, OR "
        "CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS OR SERVICES; LOSS OF USE, "
        "DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY OF LIABILITY, WHETHER IN CONTRACT, "
        "STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT OF THE USE OF THIS SOFTWARE, "
        "EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE",
    ),
    "cc-by-4.0-notice": (
        "licensed under <<beginOptional>> a <<endOptional>> <<beginOptional>> the <<endOptional>> "
        "<<beginOptional>> Creative Commons <<endOptional>> CC BY 4.0",
        "Creative Commons Attribution 4.0 International",
    ),
    "cc-by-nc-4.0-notice": (
        "licensed under <<beginOptional>> the <<endOptional>> CC BY-NC 4.0",
        "Creative Commons Attribution-NonCommercial 4.0 International",
    ),
    "copyright": ("Copyright <<beginOptional>> (c) <<endOptional>> <<var;max=12>> All rights reserved",),
    "gpl-3.0-notice": (
        "under the terms of the GNU General Public License as published by the Free Software Foundation "
        "<<beginOptional>> either <<endOptional>> version 3",
        "licensed under the GNU General Public License <<beginOptional>> as published by the Free Software "
        "Foundation <<endOptional>> <<beginOptional>> either <<endOptional>> version 3",
        "SPDX License Identifier GPL 3.0 <<beginOptional>> only <<endOptional>>",
    ),
    "mit": (
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this <<var;max=8>> and associated "
        "documentation files (the \"Software\"), to deal in the Software without restriction, including without limitation "
        "the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to "
        "permit persons to whom the Software is furnished to do so, subject to the following conditions: "
        "The above copyright notice and this permission notice <<beginOptional>> (including the next paragraph) "
        "<<endOptional>> shall be included in all copies or substantial portions of the Software. "
        "THE SOFTWARE IS PROVIDED \"AS IS\", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO "
        "THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL "
        "<<var;max=20>> BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR "
        "OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE",
    ),
    "mit-notice": (
        "<<beginOptional>> Released <<endOptional>> under the <<beginOptional>> terms of the <<endOptional>> MIT License",
        "SPDX License Identifier MIT",
    ),
}


class TokenAutomaton:
    """A template compiled into states over word hashes.

    A state is a position in the list of parts.  An optional region adds a step
    past it; a replaceable region accepts any word up to its limit.
    """

    def __init__(self, template: str):
        parts = re.split(r"<<(.*?)>>", template)
        self.words: list[int | None] = []
        self.skips: dict[int, int] = {}
        opened = []
        for i, part in enumerate(parts):
            if i % 2 == 0:
                self.words += _hashes(part)
            elif part == "beginOptional":
                opened.append(len(self.words))
            elif part == "endOptional":
                self.skips[opened.pop()] = len(self.words)
            else:
                most = int(re.search(r"max=(\d+)", part)[1])
                for k in range(1, most):
                    self.skips[len(self.words) + k] = len(self.words) + most
                self.words += [None] * most
        self.end = len(self.words)
        self.begins = {self.words[s] for s in self._reached({0})}

    def _reached(self, states: set[int]) -> set[int]:
        found, new = set(states), list(states)
        while new:
            target = self.skips.get(new.pop())
            if target is not None and target not in found:
                found.add(target)
                new.append(target)
        return found

    def accepts(self, words: Sequence[int]) -> int:
        """Length of the longest accepted run at the start of ``words``; 0 if there is none."""
        states, longest = self._reached({0}), 0
        for n, word in enumerate(words, 1):
            states = self._reached({s + 1 for s in states if s < self.end and self.words[s] in (None, word)})
            if self.end in states:
                longest = n
            if not states:
                break
        return longest


def _hashes(text: str) -> list[int]:
    data = np.frombuffer(text.encode(), np.uint8)
    return split_words(data, np.array([0, len(data)]), FOLDED).hashes.tolist()


@cache
def _automata() -> list[tuple[str, TokenAutomaton]]:
    return [(label, TokenAutomaton(t)) for label, templates in TEMPLATES.items() for t in templates]


def phrase_starts(hashes: np.ndarray, phrase: str) -> np.ndarray:
    """Where the phrase's words stand one after the other."""
    wanted = _hashes(phrase)
    n = len(hashes) - len(wanted) + 1
    if n <= 0:
        return np.zeros(0, np.int64)
    fits = np.ones(n, bool)
    for k, word in enumerate(wanted):
        fits &= hashes[k : k + n] == np.uint64(word)
    return np.flatnonzero(fits)


FOUND = "n_words:bigint,n_phrases:bigint,first_word:bigint,last_word:bigint,phrases:array<string>,licenses:array<string>,n_license_words:bigint"


def find_licenses(documents: DataFrame) -> DataFrame:
    """Replace ``text`` by ``found``: phrases and license templates in each whole text.

    Words are runs of letters, digits and non-ASCII characters, A-Z in lower case.
    ``found`` holds n_words; the number of places of the plain phrases with their
    smallest and largest start (null without any) and sorted labels; the sorted
    labels of accepted templates; and the words that the longest one covers.  A null
    or empty text has no words and no labels.  An existing column ``found`` is replaced.
    """
    ship_library(documents.sparkSession)
    rows = documents.drop("found")
    others = [c for c in rows.columns if c != "text"]

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, end, data, offsets in text_slices(batch.column("text")):
                words = split_words(data, offsets, FOLDED)
                found = _scan_words(words.hashes, words.first)
                part = batch.slice(row, end - row)
                yield pa.RecordBatch.from_arrays([*(part.column(c) for c in others), found], names=[*others, "found"])

    return map_batches(rows, scan, with_column(rows.select(*quoted(others)), f"found struct<{FOUND}>"))


def _scan_words(hashes: np.ndarray, first: np.ndarray) -> pa.StructArray:
    n = len(first) - 1
    places: list[list[int]] = [[] for _ in range(n)]
    phrases: list[set[str]] = [set() for _ in range(n)]
    licenses: list[set[str]] = [set() for _ in range(n)]
    covered = [0] * n
    text_of = lambda at: int(np.searchsorted(first, at, "right")) - 1
    for phrase, label in PHRASES.items():
        length = len(phrase.split())
        for at in phrase_starts(hashes, phrase):
            text = text_of(at)
            if at + length <= first[text + 1]:
                places[text].append(int(at - first[text]))
                phrases[text].add(label)
    for label, automaton in _automata():
        for at in np.flatnonzero(np.isin(hashes, np.array(sorted(automaton.begins), np.uint64))):
            text = text_of(at)
            length = automaton.accepts(hashes[at : min(at + automaton.end, first[text + 1])].tolist())
            if length:
                licenses[text].add(label)
                covered[text] = max(covered[text], length)
    return pa.StructArray.from_arrays(
        [
            pa.array(np.diff(first), pa.int64()),
            pa.array([len(p) for p in places], pa.int64()),
            pa.array([min(p, default=None) for p in places], pa.int64()),
            pa.array([max(p, default=None) for p in places], pa.int64()),
            pa.array([sorted(p) for p in phrases], pa.list_(pa.string())),
            pa.array([sorted(p) for p in licenses], pa.list_(pa.string())),
            pa.array(covered, pa.int64()),
        ],
        ["n_words", "n_phrases", "first_word", "last_word", "phrases", "licenses", "n_license_words"],
    )


def license_labels(spark: SparkSession, source_dir: str) -> DataFrame:
    """License labels of every document.

    ``score`` is 1 where a license template is accepted, 0.5 where only a plain
    phrase occurs, and 0 elsewhere.
    """
    found = find_licenses(read_table(spark, source_dir, "documents").select("doc_id", "text"))
    return found.select(
        "doc_id",
        "found.n_words",
        F.col("found.n_phrases").alias("n_base"),
        "found.first_word",
        "found.last_word",
        F.array_join("found.phrases", ",").alias("base_labels"),
        F.array_join(F.array_sort(F.array_union("found.phrases", "found.licenses")), ",").alias("labels"),
        F.when(F.size("found.licenses") > 0, 1.0).when(F.col("found.n_phrases") > 0, 0.5).otherwise(0.0).alias("score"),
    )
