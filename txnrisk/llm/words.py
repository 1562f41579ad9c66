"""Word positions and hashes of whole batches of texts, computed with numpy on Arrow buffers.

A text never becomes a Python string here.  One pass over the bytes finds the words of every text of
a batch, and prefix sums give the hash of any word, or of any run of consecutive words, in constant
time.  Hashes are 64 bits wide and equal on every machine.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

ASCII_SPACE = b" \t\n\x0b\f\r"
ASCII_PUNCTUATION = bytes(b for b in range(128) if not chr(b).isalnum())

BYTE_BASE, WORD_BASE = 0x9E3779B97F4A7C15, 0xD1342543DE82EF95
_CODES = np.random.default_rng(7).integers(1, 2**63, 256, dtype=np.uint64)
_BLOCK_BYTES = 1 << 20


def mix(h: np.ndarray) -> np.ndarray:
    """Spread the entropy of 64-bit sums over all bits."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, dtype=np.uint64)
    out[:1] = 1
    return np.cumprod(out, dtype=np.uint64)


class RunHash:
    """Hash of any run ``values[start:end]``, by prefix sums modulo 2**64."""

    def __init__(self, values: np.ndarray, base: int) -> None:
        n = len(values)
        self.sums = np.zeros(n + 1, dtype=np.uint64)
        np.cumsum(values * _powers(base, n), out=self.sums[1:])
        self.inverse = _powers(pow(base, -1, 2**64), n + 1)

    def __call__(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        return mix((self.sums[end] - self.sums[start]) * self.inverse[start])


@dataclass
class Words:
    """Words of consecutive texts: those of text ``i`` are ``first[i]`` to ``first[i + 1]``."""

    first: np.ndarray
    start: np.ndarray
    end: np.ndarray
    data: np.ndarray
    bytes_hash: RunHash

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.first)

    def hashes(self) -> np.ndarray:
        return self.bytes_hash(self.start, self.end)


def blocks(texts: pa.Array, size: int = _BLOCK_BYTES) -> Iterator[pa.Array]:
    """Slices of about ``size`` bytes of text, so that working arrays stay small; a longer text stands alone."""
    texts = texts.fill_null("")
    ends = np.cumsum(np.diff(offsets(texts)), dtype=np.int64)
    at = 0
    while at < len(texts):
        done = ends[at - 1] if at else 0
        to = max(at + 1, int(np.searchsorted(ends, done + size, side="right")))
        yield texts.slice(at, to - at)
        at = to


def offsets(texts: pa.Array) -> np.ndarray:
    kind = np.int64 if pa.types.is_large_string(texts.type) else np.int32
    return np.frombuffer(texts.buffers()[1], kind)[texts.offset:texts.offset + len(texts) + 1]


def find_words(texts: pa.Array, separators: bytes = ASCII_SPACE, fold_case: bool = True) -> Words:
    """Maximal runs of bytes that are no ``separators``; ``fold_case`` hashes A-Z like a-z."""
    bounds = offsets(texts)
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)[bounds[0]:bounds[-1]]
    bounds = (bounds - bounds[0]).astype(np.int64)
    inside = np.ones(256, dtype=bool)
    inside[list(separators)] = False
    codes = _CODES.copy()
    if fold_case:
        codes[65:91] = codes[97:123]
    word = inside[data]
    held = bounds[:-1] < bounds[1:]
    before, after = np.zeros_like(word), np.zeros_like(word)
    before[1:], after[:-1] = word[:-1], word[1:]
    before[bounds[:-1][held]] = False
    after[bounds[1:][held] - 1] = False
    start = np.flatnonzero(word & ~before)
    return Words(np.searchsorted(start, bounds), start, np.flatnonzero(word & ~after) + 1, data,
                 RunHash(codes[data], BYTE_BASE))


def windows(first: np.ndarray, size: int, short: bool) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Text, first word and end word of each run of ``size`` words within one text.

    With ``short``, a text of fewer words, but not none, is one run.
    """
    counts = np.diff(first)
    each = np.maximum(counts - size + 1, (counts > 0) if short else 0)
    text = np.repeat(np.arange(len(counts)), each)
    start = np.arange(len(text)) - np.repeat(np.cumsum(each) - each, each) + first[text]
    return text, start, np.minimum(start + size, first[text + 1])
