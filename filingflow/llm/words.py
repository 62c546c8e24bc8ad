"""Words of many texts at once, as arrays over the texts' UTF-8 bytes.

A batch of texts is one flat byte array.  Byte tables say which bytes belong to
a word and how they are folded, so words are found, hashed and compared without
a Python object for each of them.  Bytes of non-ASCII characters are all 0x80 or
above, so a table over bytes describes a character class exactly.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

# Odd multipliers: each has an inverse modulo 2**64, so a range of a running
# sum of value * BASE**i can be moved back to power 0.
BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(BASE, -1, 2**64)
SECOND_BASE = 0xD6E8FEB86659FD93
_SECOND_INVERSE = pow(SECOND_BASE, -1, 2**64)

# Texts are handled in slices of about this many bytes, which bounds the size of
# the temporary arrays; a longer text is a slice of its own.
SLICE_BYTES = 500_000


def _table(in_word, fold_case: bool) -> np.ndarray:
    """For each byte the value it counts as in a word, 0 where it separates words."""
    table = np.zeros(256, np.uint8)
    for byte in range(256):
        folded = byte + 32 if fold_case and 0x41 <= byte <= 0x5A else byte
        if in_word(folded):
            table[byte] = folded
    return table


# Letters, digits and every non-ASCII character, A-Z in lower case.
FOLDED = _table(lambda b: 0x30 <= b <= 0x39 or 0x61 <= b <= 0x7A or b >= 0x80, True)
# Everything but ASCII white space, unchanged.  NUL is a word character; a
# Unicode text has no byte 0xFF, so NUL counts as 0xFF.
UNSPACED = _table(lambda b: b != 0x20 and not 0x09 <= b <= 0x0D, False)
UNSPACED[0] = 0xFF


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (the splitmix64 finaliser)."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> np.uint64(27))
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_POWERS: dict[int, np.ndarray] = {}


def _powers(base: int, n: int) -> np.ndarray:
    known = _POWERS.get(base)
    if known is None or len(known) < n:
        steps = np.full(max(n, 1 << 16), base, np.uint64)
        steps[0] = 1
        known = np.multiply.accumulate(steps)
        if len(known) <= 4 * SLICE_BYTES:
            _POWERS[base] = known
    return known[:n]


def range_hashes(values: np.ndarray, starts: np.ndarray, ends: np.ndarray, second: bool = False) -> np.ndarray:
    """A 64-bit hash of values[start:end] for each range; equal ranges hash alike."""
    base, inverse = (SECOND_BASE, _SECOND_INVERSE) if second else (BASE, _INVERSE)
    sums = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * _powers(base, len(values)), out=sums[1:])
    found = (sums[ends] - sums[starts]) * _powers(inverse, len(values) + 1)[starts]
    return mix(found + (ends - starts).astype(np.uint64))


@dataclass
class Words:
    """The words of a slice of texts, in order.

    ``hashes`` has one value per word; ``starts`` and ``ends`` are byte positions
    in ``data``; ``first[i]:first[i + 1]`` are the words of text i, whose bytes are
    ``data[offsets[i]:offsets[i + 1]]``.
    """

    data: np.ndarray
    offsets: np.ndarray
    hashes: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray

    def counts(self) -> np.ndarray:
        return np.diff(self.first)


def split_words(data: np.ndarray, offsets: np.ndarray, table: np.ndarray) -> Words:
    """Find and hash the words of texts whose bytes lie one after the other in ``data``."""
    codes = table[data]
    inside = codes != 0
    edge = np.empty(len(data) + 1, bool)
    edge[1:-1] = inside[1:] != inside[:-1]
    edge[0], edge[-1] = (inside[0], inside[-1]) if len(data) else (False, False)
    # A word ends with its text, even if the next text goes on with a word.
    inner = offsets[1:-1]
    inner = np.unique(inner[(inner > 0) & (inner < len(data))])
    joined = inner[inside[inner] & inside[inner - 1]]
    bounds = np.flatnonzero(edge)
    if len(joined):
        bounds = np.sort(np.concatenate([bounds, joined, joined]))
    starts, ends = bounds[::2], bounds[1::2]
    hashes = range_hashes(codes.astype(np.uint64), starts, ends)
    return Words(data, offsets, hashes, starts, ends, np.searchsorted(starts, offsets))


def text_slices(texts: pa.Array, max_bytes: int = SLICE_BYTES) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Cut a column of texts into slices: (first row, end row, bytes, offsets); null is empty."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = texts.cast(pa.large_string()).fill_null("")
    if not len(texts):
        return
    _, offset_buffer, data_buffer = texts.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(data_buffer, np.uint8) if data_buffer is not None else np.zeros(0, np.uint8)
    row = 0
    while row < len(texts):
        end = int(np.searchsorted(offsets, offsets[row] + max_bytes, "right")) - 1
        end = min(max(end, row + 1), len(texts))
        yield row, end, data[offsets[row] : offsets[end]], offsets[row : end + 1] - offsets[row]
        row = end
    # Workers wait for their next task with what earlier batches took.
    pa.default_memory_pool().release_unused()


def ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The numbers start, start + 1, ... of each range, one range after the other."""
    total = int(lengths.sum())
    shift = np.repeat(starts - np.concatenate([[0], np.cumsum(lengths)[:-1]]), lengths) if total else np.zeros(0, np.int64)
    return np.arange(total) + shift


def without_words(words: Words, removed: np.ndarray, texts: pa.Array) -> pa.Array:
    """The texts of the slice without some words, each cut up to the start of the next word."""
    if not removed.any():
        return texts.cast(pa.string())
    chosen = np.flatnonzero(removed)
    of = np.searchsorted(words.first, chosen, "right") - 1
    following = np.minimum(np.append(words.starts, len(words.data))[chosen + 1], words.offsets[of + 1])
    keep = np.ones(len(words.data), bool)
    keep[ranges(words.starts[chosen], following - words.starts[chosen])] = False
    bounds = np.concatenate([[0], np.cumsum(keep)])[words.offsets].tolist()
    data = words.data[keep].tobytes()
    nulls = texts.is_null().to_pylist()
    cut = [None if null else data[a:b].decode() for null, a, b in zip(nulls, bounds, bounds[1:], strict=False)]
    return pa.array(cut, pa.string())
