"""Toxicity scores from a bidirectional gated recurrent network, trained and run in numpy.

Each word enters the network as a few numbers: how much the word itself, and how
much its character sequences of several lengths, point to toxic texts.  Two gated
recurrent layers read a window of words from both ends, attention pools their
states, and a document is judged from all of its overlapping windows.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from filingflow.llm.tables import map_batches, read_table, with_column
from filingflow.llm.words import FOLDED, Words, mix, range_hashes, ranges, split_words, text_slices
from filingflow.session import ship_library

WINDOW = 64
STRIDE = 48
CHARACTERS = (3, 4, 5, 6, 7)  # lengths of character sequences, in bytes, word ends included
TABLE_BITS = 20
INPUTS = len(CHARACTERS) + 2
HIDDEN = 8
# The model learns from a random sample of this many labelled documents, of which
# at most so many windows each, evenly spread over the text, are gathered.
SAMPLE_DOCUMENTS = 3000
SAMPLE_WINDOWS = 16
TRAINED_WINDOWS = 6000
PASSES = 4


def word_features(words: Words, chosen: np.ndarray) -> list[tuple[np.ndarray, np.ndarray]]:
    """Table places of each chosen word and of its character sequences of each length.

    Each kind is (places, count per word), word after word.
    """
    lengths = words.ends[chosen] - words.starts[chosen]
    padded = lengths + 2
    begins = np.concatenate([[0], np.cumsum(padded)])
    letters = np.full(begins[-1], 1, np.uint64)  # 1 marks both ends of a word
    letters[ranges(begins[:-1] + 1, lengths)] = FOLDED[words.data[ranges(words.starts[chosen], lengths)]]
    place = lambda hashes: (hashes >> np.uint64(64 - TABLE_BITS)).astype(np.int64)
    found = [(place(words.hashes[chosen]), np.ones(len(chosen), np.int64))]
    for kind, length in enumerate(CHARACTERS, 1):
        count = np.maximum(padded - length + 1, 0)
        starts = ranges(begins[:-1], count)
        found.append((place(mix(range_hashes(letters, starts, starts + length) + np.uint64(kind))), count))
    return found


def word_inputs(table: np.ndarray, features: list[tuple[np.ndarray, np.ndarray]]) -> np.ndarray:
    """One row per word: its own weight, the largest of each sequence length, and a constant."""
    inputs = np.zeros((len(features[0][1]), INPUTS), np.float32)
    for kind, (places, count) in enumerate(features):
        some = count > 0
        if some.any():
            begins = np.cumsum(count) - count
            inputs[some, kind] = np.maximum.reduceat(table[places], begins[some])
    inputs[:, -1] = 1
    return inputs


def windows_of(counts: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Overlapping windows over all words of each text: (start, length, text)."""
    steps = np.where(counts > WINDOW, -(-(counts - WINDOW) // STRIDE) + 1, np.minimum(counts, 1))
    text = np.repeat(np.arange(len(counts)), steps)
    start = np.minimum(ranges(np.zeros(len(counts), np.int64), steps) * STRIDE, np.maximum(counts - WINDOW, 0)[text])
    return start + first[:-1][text], np.minimum(counts, WINDOW)[text], text


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * (np.tanh(0.5 * x) + 1)


class Network:
    """The recurrent network; parameters are a dict of arrays."""

    def __init__(self, seed: int = 3):
        draw = np.random.default_rng(seed)
        make = lambda *shape: (draw.standard_normal(shape) / np.sqrt(shape[0])).astype(np.float32)
        self.p = {}
        for side in "fb":
            self.p |= {f"{side}x": make(INPUTS, 3 * HIDDEN), f"{side}h": make(HIDDEN, 3 * HIDDEN)}
        self.p |= {"attend": make(2 * HIDDEN), "out": make(2 * HIDDEN), "bias": np.zeros(1, np.float32)}

    def _layer(self, side: str, steps: np.ndarray, mask: np.ndarray, keep: list | None) -> np.ndarray:
        """States after each step; ``steps`` has the projected inputs, (time, window, 3 * HIDDEN)."""
        h = np.zeros((steps.shape[1], HIDDEN), np.float32)
        states = np.empty((*steps.shape[:2], HIDDEN), np.float32)
        order = range(len(steps)) if side == "f" else range(len(steps) - 1, -1, -1)
        for t in order:
            given = h @ self.p[side + "h"]
            gates = _sigmoid(steps[t, :, : 2 * HIDDEN] + given[:, : 2 * HIDDEN])
            update, reset = gates[:, :HIDDEN] * mask[t], gates[:, HIDDEN:]
            new = np.tanh(steps[t, :, 2 * HIDDEN :] + reset * given[:, 2 * HIDDEN :])
            if keep is not None:
                keep.append((t, h, update, gates, new, given[:, 2 * HIDDEN :]))
            h = h + update * (new - h)
            states[t] = h
        return states

    def _pool(self, states: np.ndarray, mask: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        weights = states @ self.p["attend"] - 1e4 * (1 - mask[:, :, 0])
        weights = np.exp(weights - weights.max(0))
        weights /= weights.sum(0)
        pooled = np.einsum("tw,twh->wh", weights, states)
        return weights, pooled, pooled @ self.p["out"] + self.p["bias"][0]

    def score(self, inputs: np.ndarray, at: np.ndarray, mask: np.ndarray) -> np.ndarray:
        """Log-odds of each window; ``at`` (time, window) points to rows of ``inputs``."""
        sides = [self._layer(s, (inputs @ self.p[s + "x"])[at], mask, None) for s in "fb"]
        return self._pool(np.concatenate(sides, axis=2), mask)[2]

    def gradients(self, x: np.ndarray, mask: np.ndarray, labels: np.ndarray) -> dict[str, np.ndarray]:
        """Gradients of the logistic loss for inputs (time, window, INPUTS)."""
        kept = {"f": [], "b": []}
        states = np.concatenate([self._layer(s, x @ self.p[s + "x"], mask, kept[s]) for s in "fb"], axis=2)
        weights, pooled, logits = self._pool(states, mask)
        error = (_sigmoid(logits) - labels) / len(labels)
        g = {"out": pooled.T @ error, "bias": error.sum(keepdims=True)}
        to_pool = error[:, None] * self.p["out"]
        along = np.einsum("twh,wh->tw", states, to_pool)
        to_weight = weights * (along - (weights * along).sum(0))
        g["attend"] = np.einsum("tw,twh->h", to_weight, states)
        to_states = weights[:, :, None] * to_pool + to_weight[:, :, None] * self.p["attend"]
        for k, side in enumerate("fb"):
            own = to_states[:, :, k * HIDDEN : (k + 1) * HIDDEN]
            to_x, to_h = np.zeros_like(self.p[side + "x"]), np.zeros_like(self.p[side + "h"])
            flow = np.zeros_like(own[0])
            for t, h, update, gates, new, given in reversed(kept[side]):
                flow = flow + own[t]
                reset = gates[:, HIDDEN:]
                to_new = flow * update * (1 - new * new)
                to_update = flow * (new - h) * update * (1 - gates[:, :HIDDEN])
                to_reset = to_new * given * reset * (1 - reset)
                outer = np.concatenate([to_update, to_reset, to_new], axis=1)
                inner = np.concatenate([to_update, to_reset, to_new * reset], axis=1)
                to_x += x[t].T @ outer
                to_h += h.T @ inner
                flow = flow * (1 - update) + inner @ self.p[side + "h"].T
            g |= {side + "x": to_x, side + "h": to_h}
        return g

    def train(self, x: np.ndarray, mask: np.ndarray, labels: np.ndarray, batch: int = 250) -> None:
        """Adam over shuffled batches of windows."""
        draw = np.random.default_rng(11)
        moments = {k: (np.zeros_like(v), np.zeros_like(v)) for k, v in self.p.items()}
        step, rounds = 0, max(PASSES, -(-80 * batch // max(len(labels), 1)))
        for _ in range(min(rounds, 60)):
            order = draw.permutation(len(labels))
            for begin in range(0, len(order), batch):
                some = order[begin : begin + batch]
                step += 1
                for k, g in self.gradients(x[:, some], mask[:, some], labels[some]).items():
                    m, v = moments[k]
                    m += 0.1 * (g - m)
                    v += 0.01 * (g * g - v)
                    self.p[k] -= 0.02 * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.99**step)) + 1e-8)


@dataclass
class Model:
    """What scoring needs: feature weights, the network, and how windows make a document's score."""

    table: np.ndarray
    network: Network | None
    combine: np.ndarray
    base_rate: float

    def scores(self, words: Words) -> np.ndarray:
        """A score from 0 to 1 for each text of a slice."""
        counts = words.counts()
        found = np.full(len(counts), self.base_rate)
        if self.network is None or not counts.any():
            return found
        start, length, text = windows_of(counts, words.first)
        logits = self.window_logits(words, start, length)
        worded = np.flatnonzero(counts)
        found[worded] = _sigmoid(document_features(logits, text) @ self.combine)
        return found

    def window_logits(self, words: Words, start: np.ndarray, length: np.ndarray) -> np.ndarray:
        """Log-odds of each window."""
        _, sample, of = np.unique(words.hashes, return_index=True, return_inverse=True)
        inputs = word_inputs(self.table, word_features(words, sample))
        return np.concatenate(
            [
                self.network.score(inputs, *window_words(of, start[i : i + 1024], length[i : i + 1024]))
                for i in range(0, len(start), 1024)
            ]
        )


def window_words(of: np.ndarray, start: np.ndarray, length: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Word numbers (time, window) and a mask that is 0 past a window's end."""
    steps = np.arange(WINDOW)[:, None]
    mask = (steps < length).astype(np.float32)[:, :, None]
    return of[np.minimum(start + steps, len(of) - 1)], mask


def document_features(logits: np.ndarray, text: np.ndarray) -> np.ndarray:
    """Per text with windows: the mean window probability, the mean and largest log-odds, and a constant."""
    logits = np.clip(logits, -8, 8).astype(np.float64)
    begins = np.flatnonzero(np.concatenate([[True], text[1:] != text[:-1]]))
    count = np.diff(np.append(begins, len(text)))
    mean = lambda x: np.add.reduceat(x, begins) / count
    return np.stack([mean(_sigmoid(logits)), mean(logits), np.maximum.reduceat(logits, begins), np.ones(len(begins))], axis=1)


def _weights(features: list[tuple[np.ndarray, np.ndarray]], uses: np.ndarray, windows: np.ndarray) -> np.ndarray:
    """Smoothed log-ratio of how often toxic and other windows have words with each feature.

    ``uses`` (2, word) counts the other and the toxic windows of each word, and
    ``windows`` those in all.
    """
    counts = np.zeros((2, 1 << TABLE_BITS))
    for places, count in features:
        for label in (0, 1):
            counts[label] += np.bincount(places, np.repeat(uses[label], count), 1 << TABLE_BITS)
    share = (windows + 1) / (windows.sum() + 2)
    rate = [np.log((counts[k] + 2 * share[k]) / (windows[k] + 1)) for k in (0, 1)]
    return np.clip(rate[1] - rate[0], -4, 4).astype(np.float32)


def _words_of_all(texts: pa.Array) -> Words:
    """The words of all texts together, found slice by slice to keep temporary arrays small."""
    parts = [split_words(data, offsets, FOLDED) for _, _, data, offsets in text_slices(texts)]
    letters = np.cumsum([0, *(len(p.data) for p in parts)])
    words = np.cumsum([0, *(len(p.hashes) for p in parts)])
    return Words(
        np.concatenate([p.data for p in parts]),
        np.concatenate([*(p.offsets[:-1] + n for p, n in zip(parts, letters, strict=False)), letters[-1:]]),
        np.concatenate([p.hashes for p in parts]),
        np.concatenate([p.starts + n for p, n in zip(parts, letters, strict=False)]),
        np.concatenate([p.ends + n for p, n in zip(parts, letters, strict=False)]),
        np.concatenate([*(p.first[:-1] + n for p, n in zip(parts, words, strict=False)), words[-1:]]),
    )


def fit(texts: list[str], documents: np.ndarray, toxic: np.ndarray) -> Model:
    """Learn from windows of labelled documents; rows of one document stand together.

    Feature weights for a document's windows come from the other half of the
    documents, so that the network does not see weights that its own labels made.
    """
    base_rate = float(toxic.mean()) if len(toxic) else 0.0
    if not 0 < base_rate < 1:
        return Model(np.zeros(1), None, np.zeros(4), base_rate)
    words = _words_of_all(pa.array(texts, pa.large_string()))
    counts = words.counts()
    window = np.repeat(np.arange(len(counts)), counts)
    _, first, of = np.unique(words.hashes, return_index=True, return_inverse=True)
    features = word_features(words, first)
    at_window, word = np.divmod(np.unique(window * len(first) + of), len(first))
    half = documents % 2
    uses, windows = np.zeros((2, 2, len(first))), np.zeros((2, 2))
    for side in (0, 1):
        for label in (0, 1):
            chosen = (half == side) & (toxic == label)
            uses[side, label] = np.bincount(word[chosen[at_window]], minlength=len(first))
            windows[side, label] = chosen.sum()
    del at_window, word
    inputs = np.zeros((len(words.hashes), INPUTS), np.float32)
    for side in (0, 1):
        other = half[window] != side
        inputs[other] = word_inputs(_weights(features, uses[side], windows[side]), features)[of[other]]
    table = _weights(features, uses.sum(0), windows.sum(0))
    at, mask = window_words(np.arange(len(words.hashes)), words.first[:-1], counts)
    network = Network()
    some = np.random.default_rng(5).permutation(np.flatnonzero(counts))[:TRAINED_WINDOWS]
    network.train(inputs[at[:, some]], mask[:, some], toxic[some].astype(np.float32))
    worded = np.flatnonzero(counts)
    logits = []
    for part in np.array_split(worded, len(worded) // 1024 + 1):
        rows = inputs[at[:, part].ravel()]
        logits.append(network.score(rows, np.arange(len(rows)).reshape(WINDOW, -1), mask[:, part]))
    logits = np.concatenate(logits)
    begins = np.flatnonzero(np.concatenate([[True], np.diff(documents[worded]) != 0]))
    combine = _logistic(document_features(logits, documents[worded]), toxic[worded][begins])
    return Model(table, network, combine, float(toxic[worded][begins].mean()))


def _logistic(x: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """Ridge logistic regression by Newton steps."""
    weights = np.zeros(x.shape[1])
    for _ in range(25):
        p = _sigmoid(x @ weights)
        slope = x.T @ (p - labels) + 0.1 * weights
        curve = (x * (p * (1 - p))[:, None]).T @ x + 0.1 * np.eye(x.shape[1])
        weights -= np.linalg.solve(curve, slope)
    return weights


def learn_toxicity(documents: DataFrame, labels: DataFrame, sample: int = SAMPLE_DOCUMENTS) -> Model:
    """Train on a random sample of at most ``sample`` labelled documents.

    ``labels`` has doc_id and toxic (0 or 1); a null or other label is no label.
    Conflicting labels of one document count as toxic.
    """
    ship_library(documents.sparkSession)
    known = labels.where("toxic in (0, 1) and doc_id is not null").groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    picked = known.orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, _, data, offsets in text_slices(batch.column("text")):
                words = split_words(data, offsets, FOLDED)
                start, length, text = windows_of(words.counts(), words.first)
                count = np.bincount(text, minlength=len(offsets) - 1)[text]
                number = np.arange(len(text)) - np.searchsorted(text, text)
                spread = number * SAMPLE_WINDOWS // np.maximum(count, 1)
                before = (number - 1) * SAMPLE_WINDOWS // np.maximum(count, 1)
                keep = np.flatnonzero((count <= SAMPLE_WINDOWS) | (spread != before))
                begin, end = words.starts[start[keep]], words.ends[start[keep] + length[keep] - 1]
                cuts = [data[a:b].tobytes().decode() for a, b in zip(begin, end, strict=True)]
                rows = pa.array(text[keep] + row)
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").take(rows), batch.column("toxic").take(rows), pa.array(cuts, pa.string())],
                    names=["doc_id", "toxic", "text"],
                )

    chosen = documents.select("doc_id", "text").join(F.broadcast(picked), "doc_id").select("doc_id", "toxic", "text")
    rows = chosen.mapInArrow(cut, chosen.schema).toPandas().sort_values(["doc_id", "text"], kind="stable")
    return fit(rows["text"].tolist(), rows["doc_id"].rank(method="dense").to_numpy(np.int64), rows["toxic"].to_numpy())


def score_toxicity(documents: DataFrame, model: Model) -> DataFrame:
    """Add ``toxicity``, from 0 to 1, to every document; only the text is looked at.

    A text without words (null or empty too) gets the share of toxic documents in the
    training sample.  An existing column ``toxicity`` is replaced.
    """
    ship_library(documents.sparkSession)
    shared = documents.sparkSession.sparkContext.broadcast(model)
    rows = documents.drop("toxicity")
    names = [*rows.columns, "toxicity"]

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, end, data, offsets in text_slices(batch.column("text")):
                scores = shared.value.scores(split_words(data, offsets, FOLDED))
                part = batch.slice(row, end - row)
                yield pa.RecordBatch.from_arrays([*part.columns, pa.array(scores, pa.float64())], names=names)

    return map_batches(rows, score, with_column(rows, "toxicity double"))


def held_out() -> Column:
    """A fifth of all documents, by their id, never used for training."""
    return F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit("")).cast("binary")) % 5 == 0


def toxicity_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """Toxicity of every document, from a model that has not seen the held-out ones."""
    documents = read_table(spark, source_dir, "documents").select("doc_id", "text")
    labels = read_table(spark, source_dir, "labels").select("doc_id", "toxic").where(~held_out())
    scored = score_toxicity(documents, learn_toxicity(documents, labels))
    return scored.select(
        "doc_id",
        held_out().alias("held_out"),
        F.col("toxicity").alias("score"),
        (F.col("toxicity") >= 0.5).cast("int").alias("predicted"),
    )
