"""Byte-level BPE vocabulary files: splitting texts into pieces, and encoding each distinct piece once.

The split rule is that of byte-level BPE tokenizers: contractions, then runs of
letters, of digits or of other characters, each with a space in front, then
white space.  Character classes come from the tokenizer itself, so that its
Unicode version holds.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
from tokenizers import Tokenizer

from filingflow.llm.words import range_hashes, ranges

OTHER, LETTER, DIGIT, SPACE = 0, 1, 2, 3
UNKNOWN = 255
CONTRACTIONS = ("s", "t", "re", "ve", "m", "ll", "d")
# Distinct pieces whose ids a worker remembers before it starts anew.
REMEMBERED = 500_000


class Splitter:
    """Finds piece boundaries in an array of code points."""

    def __init__(self, tokenizer: Tokenizer):
        self.split = tokenizer.pre_tokenizer.pre_tokenize_str
        self.classes = np.full(0x110000, UNKNOWN, np.uint8)

    def _learn(self, points: np.ndarray) -> None:
        """Classify characters by the neighbours that the tokenizer leaves them with."""
        for point in points.tolist():
            char = chr(point)
            joins = lambda other, c=char: len(self.split(other + c)) == 1
            if joins("a"):
                self.classes[point] = LETTER
            elif joins("1"):
                self.classes[point] = DIGIT
            elif joins("!"):
                self.classes[point] = OTHER
            else:
                self.classes[point] = SPACE

    def starts(self, points: np.ndarray, texts: np.ndarray) -> np.ndarray:
        """Start of each piece; ``texts`` are the starts of the texts in ``points``."""
        n = len(points)
        if not n:
            return np.zeros(0, np.int64)
        kinds = self.classes[points]
        if (unknown := kinds == UNKNOWN).any():
            self._learn(np.unique(points[unknown]))
            kinds = self.classes[points]
        first = np.zeros(n + 1, bool)
        first[texts[texts < n]] = True
        first[n] = True
        start = first.copy()
        start[1:n] |= kinds[1:] != kinds[:-1]
        # The last white space before a word: a plain space belongs to the word,
        # any other one is a piece of its own.
        last = np.flatnonzero((kinds == SPACE) & start[1:] & ~first[1:])
        start[last] = True
        start[last[points[last] == 0x20] + 1] = False
        # A lone apostrophe takes the ending that follows; the rest is a new piece.
        quote = np.flatnonzero((points == 0x27) & start[:n] & start[1:] & ~first[1:])
        for ending in CONTRACTIONS:
            codes = [ord(c) for c in ending]
            fits = quote[quote + len(codes) < n]
            for k, code in enumerate(codes, 1):
                fits = fits[(points[fits + k] == code) & ~first[fits + k]]
            start[fits + 1] = False
            start[fits + 1 + len(codes)] = True
            quote = np.setdiff1d(quote, fits, assume_unique=True)
        return np.flatnonzero(start[:n])


class PieceEncoder:
    """Token ids of many texts; each distinct piece is encoded once and remembered."""

    def __init__(self, tokenizer: Tokenizer, encode: Callable[[list[str]], list[list[int]]]):
        self.splitter = Splitter(tokenizer)
        self.encode = encode
        self.special = {t.content: i for i, t in tokenizer.get_added_tokens_decoder().items()}
        self._forget()

    def _forget(self) -> None:
        self.known: dict[int, int] = {}
        self.ids = np.zeros(1 << 20, np.uint32)
        self.bounds = np.zeros(1 << 20, np.int64)

    def _numbers(self, hashes: np.ndarray, points: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """A number for each distinct piece, encoding those not seen before."""
        if len(self.known) > REMEMBERED:
            self._forget()
        numbers = [self.known.get(h, -1) for h in hashes.tolist()]
        new = [i for i, number in enumerate(numbers) if number < 0]
        if new:
            pieces = [points[starts[i] : ends[i]].tobytes().decode("utf-32-le") for i in new]
            for i, ids in zip(new, self.encode(pieces), strict=True):
                number = len(self.known)
                begin, end = self.bounds[number], self.bounds[number] + len(ids)
                if end > len(self.ids):
                    self.ids = np.concatenate([self.ids, np.zeros(max(len(self.ids), len(ids)), np.uint32)])
                if number + 2 > len(self.bounds):
                    self.bounds = np.concatenate([self.bounds, np.zeros_like(self.bounds)])
                self.ids[begin:end] = ids
                self.bounds[number + 1] = end
                self.known[int(hashes[i])] = numbers[i] = number
        return np.array(numbers, np.int64)

    def __call__(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts, one after the other, and where each text begins and ends in them."""
        points = np.frombuffer("".join(texts).encode("utf-32-le"), np.uint32)
        bounds = np.concatenate([[0], np.cumsum([len(t) for t in texts])]).astype(np.int64)
        cuts, special = self._special_tokens(texts, bounds)
        starts = self.splitter.starts(points, np.union1d(bounds[:-1], cuts))
        ends = np.append(starts[1:], len(points))
        if special:
            at = np.array(sorted(special))
            # A special token is one piece, whatever the split rule makes of its characters.
            inside = np.searchsorted(cuts, starts, "right") % 2 == 1
            keep = ~inside | np.isin(starts, at)
            starts = starts[keep]
            ends = np.append(starts[1:], len(points))
        hashes = range_hashes(points.astype(np.uint64) + np.uint64(1), starts, ends)
        distinct, first, of = np.unique(hashes, return_index=True, return_inverse=True)
        numbers = self._numbers(distinct, points, starts[first], ends[first])[of]
        lengths = self.bounds[numbers + 1] - self.bounds[numbers]
        ids = self.ids[ranges(self.bounds[numbers], lengths)]
        total = np.concatenate([[0], np.cumsum(lengths)])
        return ids, total[np.searchsorted(starts, bounds)]

    def _special_tokens(self, texts: list[str], bounds: np.ndarray) -> tuple[np.ndarray, set[int]]:
        """Starts and ends of special tokens, and their starts alone."""
        cuts, starts = [], set()
        for content in self.special:
            for i, text in enumerate(texts):
                at = text.find(content)
                while at >= 0:
                    begin = int(bounds[i]) + at
                    cuts += [begin, begin + len(content)]
                    starts.add(begin)
                    at = text.find(content, at + len(content))
        return np.array(sorted(cuts), np.int64), starts
