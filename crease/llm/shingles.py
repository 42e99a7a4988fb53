"""Vectorised 64-bit hashes of words and word n-grams.

Words are maximal runs of characters other than space, tab, newline, vertical
tab, form feed and carriage return.  Every word gets a polynomial hash over
its UTF-8 bytes, computed for a whole text at once with NumPy.
"""

from __future__ import annotations

import re

import numpy as np

WHITESPACE = b" \t\n\x0b\x0c\r"
BLOCK_BYTES = 1 << 20

_SPACE = re.compile(rb"[ \t-\r]")
_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits."""
    h = (h ^ (h >> np.uint64(33))) * np.uint64(0xFF51AFD7ED558CCD)
    h = (h ^ (h >> np.uint64(33))) * np.uint64(0xC4CEB9FE1A85EC53)
    return h ^ (h >> np.uint64(33))


_BYTE_VALUES = mix(np.arange(1, 257, dtype=np.uint64))
_BYTE_VALUES[list(WHITESPACE)] = 0
_IS_SPACE = _BYTE_VALUES == 0


class _Powers:
    """Powers of the base and of its inverse, extended on demand."""

    up = down = np.ones(1, np.uint64)

    @classmethod
    def to(cls, n: int) -> tuple[np.ndarray, np.ndarray]:
        if len(cls.up) < n:
            size = 1 << int(n).bit_length()
            steps = [np.full(size, b, np.uint64) for b in (_BASE, _INVERSE)]
            for s in steps:
                s[0] = 1
            cls.up, cls.down = (np.multiply.accumulate(s) for s in steps)
        return cls.up, cls.down


def _hash_block(data: bytes) -> np.ndarray:
    a = np.frombuffer(data, np.uint8)
    space = _IS_SPACE[a]
    starts = np.flatnonzero(~space & np.concatenate(([True], space[:-1])))
    if not len(starts):
        return np.zeros(0, np.uint64)
    up, down = _Powers.to(len(a))
    return mix(np.add.reduceat(_BYTE_VALUES[a] * up[:len(a)], starts) * down[starts])


def word_hashes(data: bytes) -> np.ndarray:
    """One hash per word of a UTF-8 text, in order; long texts go in blocks cut at white space."""
    if len(data) <= BLOCK_BYTES:
        return _hash_block(data)
    parts, at = [], 0
    while at < len(data):
        cut = _SPACE.search(data, at + BLOCK_BYTES)
        end = cut.start() if cut else len(data)
        parts.append(_hash_block(data[at:end]))
        at = end
    return np.concatenate(parts)


def ngrams(words: np.ndarray, size: int) -> np.ndarray:
    """Hash of every run of ``size`` consecutive words; empty when there are fewer."""
    n = len(words) - size + 1
    if n < 1:
        return np.zeros(0, np.uint64)
    h = np.zeros(n, np.uint64)
    for i in range(size):
        h = h * np.uint64(_BASE) + words[i:i + n]
    return mix(h + np.uint64(size))


def shingle_set(text: str | None, size: int) -> np.ndarray:
    """Sorted distinct shingles of a text, with A-Z lower-cased.

    A text of fewer than ``size`` words has its whole word sequence as its one
    shingle; a null, empty or blank text has none.
    """
    words = word_hashes((text or "").encode("utf-8", "surrogatepass").lower())
    return np.unique(ngrams(words, min(size, len(words)))) if len(words) else words
