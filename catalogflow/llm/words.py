"""Words of many texts at once, as numpy arrays over an Arrow column.

A word is a longest run of characters other than space, tab, line feed,
vertical tab, form feed and carriage return.  All of these are single bytes
in UTF-8 that never occur inside another character, so words are found on
the raw bytes of a whole column without decoding or a loop over texts.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

U = np.uint64
PIECE_BYTES = 1 << 21  # texts are handled in pieces of about this size; a longer text is a piece of its own
BASE = U(0x9E3779B97F4A7C15)
BASE_INVERSE = U(pow(0x9E3779B97F4A7C15, -1, 1 << 64))
STEP = U(0xD1342543DE82EF95)

SEPARATOR = np.zeros(256, bool)
SEPARATOR[[9, 10, 11, 12, 13, 32]] = True
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of each 64-bit number over all of its bits."""
    x = (x ^ (x >> U(30))) * U(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> U(27))) * U(0x94D049BB133111EB)
    return x ^ (x >> U(31))


BYTE_CODES = mix(np.arange(1, 257, dtype=U) * BASE)

def _powers(base: np.uint64, n: int) -> np.ndarray:
    """base**i modulo 2**64 for i below n."""
    steps = np.full(n, base, U)
    steps[0] = 1
    return np.cumprod(steps)


@dataclass
class Words:
    """Words of texts number first, first + 1, ... of a column.

    data holds the texts' bytes; word i is data[start[i]:end[i]] with 64-bit
    hash code[i]; the words of the text at place k are bounds[k]:bounds[k+1],
    its bytes are offsets[k]:offsets[k+1].
    """

    first: int
    data: np.ndarray
    offsets: np.ndarray
    start: np.ndarray
    end: np.ndarray
    code: np.ndarray
    bounds: np.ndarray

    def __len__(self) -> int:
        return len(self.bounds) - 1

    def counts(self) -> np.ndarray:
        return np.diff(self.bounds)

    def text_of_word(self) -> np.ndarray:
        return np.repeat(np.arange(len(self)), self.counts())


def find_words(column: pa.Array, lower: bool = False) -> Iterator[Words]:
    """The words of a string column, in pieces that cover all its texts.

    A null text has no words.  lower=True folds A-Z to a-z before hashing.
    """
    column = column.cast(pa.large_string()).fill_null("")
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset : column.offset + len(column) + 1]
    raw = column.buffers()[2]
    everything = np.frombuffer(raw, np.uint8) if raw is not None and raw.size else np.zeros(0, np.uint8)
    at = 0
    while at < len(column):
        to = max(at + 1, int(np.searchsorted(offsets, offsets[at] + PIECE_BYTES, "right")) - 1)
        yield _words(at, everything[offsets[at] : offsets[to]], offsets[at : to + 1] - offsets[at], lower)
        at = to


def _words(first: int, data: np.ndarray, offsets: np.ndarray, lower: bool) -> Words:
    inside = np.zeros(len(data) + 2, bool)
    inside[1:-1] = ~SEPARATOR[data]
    opens = inside[1:-1] & ~inside[:-2]
    closes = inside[1:-1] & ~inside[2:]
    edges = offsets[1:-1]
    edges = edges[(edges > 0) & (edges < len(data))]  # a text's first byte opens a word, the one before closes one
    opens[edges] = inside[1:-1][edges]
    closes[edges - 1] = inside[1:-1][edges - 1]
    start, end = np.flatnonzero(opens), np.flatnonzero(closes) + 1
    return Words(first, data, offsets, start, end, span_codes(data, start, end, lower), np.searchsorted(start, offsets))


def span_codes(data: np.ndarray, start: np.ndarray, end: np.ndarray, lower: bool = False) -> np.ndarray:
    """A 64-bit hash of each data[start:end]."""
    total = np.zeros(len(data) + 1, U)
    np.cumsum(BYTE_CODES[LOWER[data] if lower else data] * _powers(BASE, len(data) + 1)[:-1], out=total[1:])
    return mix((total[end] - total[start]) * _powers(BASE_INVERSE, len(data) + 1)[start] + (end - start).astype(U))


def runs_of(code: np.ndarray, k: int) -> np.ndarray:
    """A hash for each run of k consecutive codes: result[i] covers code[i:i+k].

    Runs that cross from one text into the next are included; callers mask
    them with run_mask.
    """
    if len(code) < k:
        return np.zeros(0, U)
    done, have = None, 0
    part, size = code.copy(), 1
    left = k
    while True:  # part covers size codes, a power of two; done covers the low bits of k
        if left & 1:
            done, have = (part, size) if done is None else (_join(done, have, part, size), have + size)
        left >>= 1
        if not left:
            return mix(done[: len(code) - k + 1])
        part, size = _join(part, size, part, size), size * 2


def _join(a: np.ndarray, size: int, b: np.ndarray, next_size: int) -> np.ndarray:
    """Hashes of runs made of a run of size codes, hashed in a, and the next next_size codes, hashed in b."""
    n = max(0, len(b) - size)
    return a[:n] * U(pow(int(STEP), next_size, 1 << 64)) + b[size : size + n]


def run_mask(bounds: np.ndarray, n_words: int, k: int) -> np.ndarray:
    """True at word i where words i .. i+k-1 lie in one text; n_words - k + 1 long."""
    n = max(0, n_words - k + 1)
    ok = np.zeros(n_words + 1, np.int32)
    size = np.diff(bounds)
    full = size >= k
    np.add.at(ok, bounds[:-1][full], 1)
    np.add.at(ok, bounds[1:][full] - k + 1, -1)
    return np.cumsum(ok)[:n] > 0


class Numbers(dict):
    """Numbers new pieces in order of appearance and lists them."""

    def __init__(self) -> None:
        self.new: list[str] = []

    def __missing__(self, piece: str) -> int:
        self[piece] = number = len(self)
        self.new.append(piece)
        return number
