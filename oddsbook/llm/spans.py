"""Marked spans of text: ``(start, kind, end)`` in code points, end exclusive.

``kind`` is an index into a detector's list of kinds, so that sorting spans
puts them in order of start and then of kind.
"""

from __future__ import annotations

from bisect import bisect_left
from collections import Counter
from collections.abc import Callable, Iterable, Iterator
from hashlib import blake2b, sha256

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from oddsbook.llm.batches import text_slices

ENOUGH = 200  # texts with a kind of span, from which a model can learn it
EXCERPT = 4000  # characters around a span

Span = tuple[int, int, int]
Finder = Callable[[list[str]], list[tuple[list[Span], list[Span]]]]


def join_spans(spans: list[Span], kinds: tuple[str, ...]) -> str:
    return ",".join(f"{kinds[k]}:{start}:{end}" for start, k, end in sorted(spans))


class Covered:
    """The stretches of a text that spans cover, for quick overlap checks."""

    def __init__(self, spans: list[Span]):
        self.starts: list[int] = []
        self.ends: list[int] = []
        for start, _, end in sorted(spans):
            if self.ends and start <= self.ends[-1]:
                self.ends[-1] = max(self.ends[-1], end)
            else:
                self.starts.append(start)
                self.ends.append(end)

    def free(self, start: int, end: int) -> bool:
        """Whether nothing between ``start`` and ``end`` is covered."""
        last = bisect_left(self.starts, end)
        return not last or self.ends[last - 1] <= start


def by_hash(values: Iterable[str]) -> list[str]:
    """Distinct values in an order that has nothing to do with how they are spelt."""
    return sorted(set(values), key=lambda v: (blake2b(v.encode("utf-8", "surrogatepass"), digest_size=8).digest(), v))


def find_spans(docs: DataFrame, kinds: tuple[str, ...], make_finder: Callable[[], Finder],
               id_col: str, text_col: str) -> DataFrame:
    """Run a detector over every whole text.

    The finder returns, per text, the spans of its fixed patterns and those
    that its model adds.  The result has a row per document: its id,
    ``n_<kind>`` (pattern spans of each kind), ``base_sha256`` (hex SHA-256 of
    the joined pattern spans) and ``spans`` (all spans as ``kind:start:end``).
    A null text is empty and has no spans.
    """
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    names = [f"n_{k}" for k in kinds]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        find = make_finder()
        for part, texts in text_slices(batches):
            found = find(texts)
            counts = [pa.array([sum(s[1] == k for s in base) for base, _ in found], pa.int64())
                      for k in range(len(kinds))]
            digests = [sha256(join_spans(base, kinds).encode()).hexdigest() for base, _ in found]
            joined = [join_spans(base + added, kinds) for base, added in found]
            yield pa.RecordBatch.from_arrays([part.column(0), *counts, pa.array(digests), pa.array(joined)],
                                             names=["id", *names, "base_sha256", "spans"])

    id_type = rows.schema["id"].dataType.simpleString()
    schema = f"id {id_type}, {', '.join(f'{n} bigint' for n in names)}, base_sha256 string, spans string"
    return rows.mapInArrow(run, schema).withColumnRenamed("id", id_col)


def sample_texts(docs: DataFrame, id_col: str, text_col: str, rows: int, longest: int = 20_000) -> list[str]:
    """Texts of at most ``rows`` documents to fit a model on, chosen by a hash
    of the id among texts of at most ``longest`` bytes."""
    chosen = (docs.select(F.col(id_col).alias("id")).orderBy(F.xxhash64("id"), "id").limit(rows).distinct())
    texts = (docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
             .filter(F.octet_length("text") <= longest)
             .join(F.broadcast(chosen), "id", "left_semi").select("text"))
    return sorted(texts.limit(rows).toArrow().column(0).to_pylist())


def labelled_texts(docs: DataFrame, id_col: str, text_col: str, rows: int,
                   patterns: Callable[[str], list[Span]], kinds: tuple[str, ...]) -> list[str]:
    """Texts to fit a model on: ``sample_texts``, and excerpts for rare kinds.

    For each kind that the patterns find in fewer than ``ENOUGH`` of the
    sampled texts, all documents are searched, and up to ``ENOUGH`` of those
    with such a span are chosen by a hash of the id.
    """
    texts = sample_texts(docs, id_col, text_col, rows)
    seen = Counter(kind for text in texts for kind in {k for _, k, _ in patterns(text)})
    rare = {k for k in range(len(kinds)) if seen[k] < ENOUGH}
    if not rare:
        return texts
    docs = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, own in text_slices(batches):
            found = [(i, k, at) for i, text in enumerate(own)
                     for k, at in {k: at for at, k, _ in reversed(patterns(text or ""))}.items() if k in rare]
            row, kind, at = zip(*found) if found else ((), (), ())
            yield pa.RecordBatch.from_arrays([part.column(0).take(pa.array(row, pa.int64())), pa.array(kind, pa.int64()),
                                              pa.array(at, pa.int64())], names=["id", "kind", "at"])

    found = docs.mapInArrow(run, f"id {docs.schema['id'].dataType.simpleString()}, kind bigint, at bigint")
    order = F.row_number().over(Window.partitionBy("kind").orderBy(F.xxhash64("id"), "id"))
    chosen = found.withColumn("order", order).filter(F.col("order") <= ENOUGH).select("id", "at")
    start = F.when(F.length("text") <= EXCERPT, 1).otherwise(F.greatest(F.lit(1), F.col("at") - EXCERPT // 2))
    excerpts = docs.join(F.broadcast(chosen), "id").select(
        F.substring("text", start.cast("int"), F.lit(EXCERPT)).alias("text")).distinct()
    return texts + sorted(set(excerpts.toArrow().column(0).to_pylist()) - set(texts))
