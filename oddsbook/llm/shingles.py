"""Word shingles of texts as sorted 64-bit hashes."""

from __future__ import annotations

import numpy as np

PRIME = np.uint64(0x9E3779B97F4A7C15)
BASE = 0x100000001B3


def mix(x: np.ndarray) -> np.ndarray:
    """Scatter 64-bit values so that close ones end up far apart."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of an odd base modulo 2**64, and of its inverse."""
    with np.errstate(over="ignore"):
        step = np.full(n, BASE, np.uint64)
        back = np.full(n, pow(BASE, -1, 1 << 64), np.uint64)
        step[0] = back[0] = 1
        return np.multiply.accumulate(step), np.multiply.accumulate(back)


_UP, _DOWN = powers(1 << 16)


def word_hashes(raw: bytes) -> np.ndarray:
    """A hash of each word (run of bytes other than ASCII white space) of a text."""
    global _UP, _DOWN
    data = np.frombuffer(raw, np.uint8)
    if len(data) > len(_UP):
        _UP, _DOWN = powers(2 * len(data))
    ink = (data != 32) & ((data < 9) | (data > 13))
    edge = np.flatnonzero(np.diff(ink.view(np.int8), prepend=0, append=0))
    starts, ends = edge[::2], edge[1::2]
    total = np.zeros(len(data) + 1, np.uint64)
    np.cumsum((data.astype(np.uint64) + np.uint64(1)) * _UP[:len(data)], out=total[1:])
    return mix((total[ends] - total[starts]) * _DOWN[starts] + (ends - starts).astype(np.uint64))


def shingle_set(text: str, size: int = 5) -> np.ndarray:
    """Sorted distinct hashes of all runs of ``size`` words, with A-Z in lower
    case.  A text with fewer words has one shingle, all its words; a text
    without words has none."""
    words = word_hashes(text.encode().lower())
    if not len(words):
        return words
    width = min(size, len(words))
    runs = words[:len(words) - width + 1].copy()
    for i in range(1, width):
        runs = runs * PRIME + words[i:len(words) - width + 1 + i]
    return np.unique(mix(runs + np.uint64(width)))
