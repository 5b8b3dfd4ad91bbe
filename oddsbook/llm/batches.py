"""Helpers for operators that work on Arrow batches inside tasks."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Bytes of text handled at once: bounds a task's memory whatever the
# number of rows in a batch.
SLICE_BYTES = 2_000_000


def text_slices(batches: Iterator[pa.RecordBatch], text: int = 1,
                size: int = SLICE_BYTES) -> Iterator[tuple[pa.RecordBatch, list[str]]]:
    """Cut batches into runs of rows with at most ``size`` bytes of
    text (or one longer row), each with its texts; a null text is empty."""
    for batch in batches:
        if not batch.num_rows:
            continue
        ends = np.cumsum(pc.binary_length(batch.column(text)).fill_null(0).to_numpy(), dtype=np.int64)
        start = 0
        while start < batch.num_rows:
            done = ends[start - 1] if start else 0
            stop = max(start + 1, int(np.searchsorted(ends, done + size, side="right")))
            part = batch.slice(start, stop - start)
            yield part, [t or "" for t in part.column(text).to_pylist()]
            start = stop


def take_runs(flat: np.ndarray, starts: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The runs ``flat[starts[i]:starts[i + 1]]`` for every i in ``at``, one
    after the other, and their lengths."""
    first = starts[at]
    lengths = starts[at + 1] - first
    ends = np.cumsum(lengths)
    total = int(ends[-1]) if len(ends) else 0
    return flat[np.arange(total) + np.repeat(first - (ends - lengths), lengths)], lengths


def run_sums(values: np.ndarray, counts: np.ndarray | list[int]) -> np.ndarray:
    """Sums of the first ``counts[0]`` values, of the next ``counts[1]`` and so on."""
    totals = np.concatenate([[0], np.cumsum(values)])
    return np.diff(totals[np.concatenate([[0], np.cumsum(counts)]).astype(np.int64)])


class _Codes(dict):
    """Numbers words in the order in which they are first asked for."""

    def __missing__(self, word: str) -> int:
        self[word] = code = len(self)
        return code


class WordIds:
    """Ids of words, encoded once per distinct word.

    ``encode`` takes a list of new words and returns their ids as one flat
    array and the number of ids of each.  The table is emptied when it holds
    more than ``limit`` words, so its memory does not grow with the corpus.
    """

    def __init__(self, encode: Callable[[list[str]], tuple[np.ndarray, np.ndarray]],
                 limit: int = 700_000):
        self.encode, self.limit = encode, limit
        self._clear()

    def _clear(self) -> None:
        self.codes = _Codes()
        self.flat = np.zeros(0, np.int32)
        self.starts = np.zeros(1, np.int64)

    def lookup(self, words: list[str] | np.ndarray, per_text: list[int] | np.ndarray,
               order: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all ``words`` in order, and the number of ids of each text,
        where text i has the next ``per_text[i]`` words.  With ``order``, the
        texts' words are ``words[order[0]]``, ``words[order[1]]`` and so on."""
        if len(self.codes) > self.limit:
            self._clear()
        known = len(self.codes)
        code = np.fromiter(map(self.codes.__getitem__, words), np.int64, len(words))
        if len(self.codes) > known:
            flat, lengths = self.encode(list(islice(self.codes, known, None)))
            self.flat = np.concatenate([self.flat, flat.astype(np.int32)])
            self.starts = np.concatenate([self.starts, self.starts[-1] + np.cumsum(lengths)])
        if order is not None:
            code = code[order]
        ids, lengths = take_runs(self.flat, self.starts, code)
        return ids, run_sums(lengths, per_text)
