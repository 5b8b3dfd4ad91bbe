"""Wavelet matrix over an array of token ids.

One bit-plane per binary digit, most significant first.  Each plane stably
moves the ids with a 0 before those with a 1.  With a count of ones per
block, any id can be read, counted or located without unpacking the rest.
"""

from __future__ import annotations

import struct

import numpy as np

BLOCK = 512  # bits per entry of the rank directory
HEADER = struct.Struct("<4sQQI")
MAGIC = b"TWM1"


class WaveletMatrix:
    def __init__(self, size: int, planes: np.ndarray, zeros: np.ndarray, ranks: np.ndarray):
        self.size, self.planes, self.zeros, self.ranks = size, planes, zeros, ranks

    @classmethod
    def build(cls, ids: np.ndarray) -> WaveletMatrix:
        size = len(ids)
        levels = max(1, int(ids.max()).bit_length()) if size else 1
        blocks = size // BLOCK + 1
        planes = np.zeros((levels, blocks * BLOCK // 8), np.uint8)
        zeros = np.zeros(levels, np.uint64)
        now = ids.astype(np.uint16 if levels <= 16 else np.uint32)
        for level in range(levels):
            ones = (now & (1 << (levels - 1 - level))).astype(bool)
            packed = np.packbits(ones, bitorder="little")
            planes[level, :len(packed)] = packed
            low = now.compress(~ones)
            zeros[level] = len(low)
            now = np.concatenate([low, now.compress(ones)])
        counts = np.bitwise_count(planes).reshape(levels, blocks, BLOCK // 8).sum(axis=2, dtype=np.uint32)
        ranks = np.zeros((levels, blocks + 1), np.uint32)
        ranks[:, 1:] = np.cumsum(counts, axis=1)
        return cls(size, planes, zeros, ranks)

    def _ones(self, level: int, at: np.ndarray) -> np.ndarray:
        """Ones in a plane before each position."""
        block = at // BLOCK
        rows = self.planes[level].reshape(-1, BLOCK // 8)[block]
        inside = np.unpackbits(rows, axis=1, bitorder="little")
        inside = (inside * (np.arange(BLOCK) < (at % BLOCK)[:, None])).sum(axis=1, dtype=np.int64)
        return self.ranks[level][block].astype(np.int64) + inside

    def _select(self, level: int, bit: int, nth: np.ndarray) -> np.ndarray:
        """Position in a plane of each nth (from 0) occurrence of a bit."""
        before = self.ranks[level].astype(np.int64)
        if not bit:
            before = np.arange(len(before)) * BLOCK - before
        block = np.searchsorted(before, nth, side="right") - 1
        rows = np.unpackbits(self.planes[level].reshape(-1, BLOCK // 8)[block], axis=1, bitorder="little")
        seen = np.cumsum(rows == bit, axis=1)
        return block * BLOCK + (seen <= (nth - before[block])[:, None]).sum(axis=1)

    def access(self, at: np.ndarray) -> np.ndarray:
        """The ids at the given positions."""
        at = np.asarray(at, np.int64)
        out = np.zeros(len(at), np.int64)
        for level in range(len(self.planes)):
            bit = (self.planes[level][at // 8] >> (at % 8)) & 1
            ones = self._ones(level, at)
            at = np.where(bit == 1, int(self.zeros[level]) + ones, at - ones)
            out = out << 1 | bit
        return out

    def _range(self, token: int, start: int, stop: int) -> tuple[int, int]:
        """Where the token's occurrences in a range lie below the last plane."""
        if token < 0 or token >> len(self.planes):
            return 0, 0
        ends = np.array([start, stop], np.int64)
        for level in range(len(self.planes)):
            ones = self._ones(level, ends)
            ends = int(self.zeros[level]) + ones if token >> (len(self.planes) - 1 - level) & 1 else ends - ones
        return int(ends[0]), int(ends[1])

    def count(self, token: int, start: int = 0, stop: int | None = None) -> int:
        """Occurrences of a token in a range of positions."""
        first, last = self._range(token, start, self.size if stop is None else stop)
        return last - first

    def positions(self, token: int) -> np.ndarray:
        """All positions of a token, ascending."""
        at = np.arange(*self._range(token, 0, self.size))
        for level in reversed(range(len(self.planes))):
            bit = token >> (len(self.planes) - 1 - level) & 1
            at = self._select(level, bit, at - int(self.zeros[level]) if bit else at)
        return at

    def to_array(self) -> np.ndarray:
        """All ids, rebuilt plane by plane from the last to the first."""
        levels = len(self.planes)
        now = np.zeros(self.size, np.uint16 if levels <= 16 else np.uint32)
        for level in reversed(range(levels)):
            ones = np.unpackbits(self.planes[level], count=self.size, bitorder="little").view(bool)
            low = int(self.zeros[level])
            above = np.empty_like(now)
            # Places as numbers: numpy is slower at filling by a mask of mixed bits.
            above[np.flatnonzero(~ones)] = now[:low]
            above[np.flatnonzero(ones)] = now[low:] | (1 << (levels - 1 - level))
            now = above
        return now

    def to_bytes(self) -> bytes:
        head = HEADER.pack(MAGIC, self.size, self.planes.shape[1], len(self.planes))
        return b"".join([head, self.zeros.tobytes(), self.ranks.tobytes(), self.planes.tobytes()])

    @classmethod
    def from_bytes(cls, raw: bytes) -> WaveletMatrix:
        magic, size, width, levels = HEADER.unpack_from(raw)
        if magic != MAGIC:
            raise ValueError("not a token file")
        blocks, at = width * 8 // BLOCK + 1, HEADER.size
        zeros = np.frombuffer(raw, np.uint64, levels, at)
        ranks = np.frombuffer(raw, np.uint32, levels * blocks, at + zeros.nbytes).reshape(levels, blocks)
        planes = np.frombuffer(raw, np.uint8, levels * width, at + zeros.nbytes + ranks.nbytes)
        return cls(size, planes.reshape(levels, width), zeros, ranks)
