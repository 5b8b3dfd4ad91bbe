"""Benchmark items in documents, found with a budget of edits.

An item with an edit budget of ``e`` is cut into ``e + 1`` pieces.  Wherever
a text holds the item with at most ``e`` edits, one piece is intact.  All
pieces of all items are searched in one pass over a text, and each hit is
verified with Myers' bit-parallel edit distance around it.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from oddsbook.llm.batches import text_slices

BUDGET = 0.08  # edits per character of an item
ITEM_BLOCK = 20_000  # items searched in one pass over the documents


def normalise(text: str | None) -> str:
    """Lower case, with single spaces between words."""
    return " ".join((text or "").lower().split())


class Pattern:
    """An item ready for bit-parallel matching within longer texts."""

    def __init__(self, text: str):
        self.text, self.size = text, len(text)
        self.masks: dict[str, int] = defaultdict(int)
        for i, c in enumerate(text):
            self.masks[c] |= 1 << i
        self.masks = dict(self.masks)

    def distance(self, text: str, budget: int) -> int | None:
        """Fewest edits between the item and any part of ``text``, if within budget."""
        if self.text in text:
            return 0
        last, full = 1 << self.size - 1, (1 << self.size) - 1
        plus, minus, score, best = full, 0, self.size, self.size
        for left, c in zip(range(len(text) - 1, -1, -1), text):
            match = self.masks.get(c, 0)
            down = match | minus
            across = (((match & plus) + plus) ^ plus) | match
            more, less = minus | ~(across | plus) & full, plus & across
            if more & last:
                score += 1
            elif less & last:
                score -= 1
                best = min(best, score)
            more, less = more << 1, less << 1 & full
            plus, minus = (less | ~(down | more)) & full, more & down & full
            if min(best, score - left) > budget:
                return None  # even a match at every remaining step comes too late
        return best if best <= budget else None


class ItemSearch:
    def __init__(self, items: list[tuple[int, str]], budget: float = BUDGET):
        import ahocorasick

        self.items, self.finder = [], ahocorasick.Automaton()
        places = defaultdict(list)
        for item_id, text in items:
            text = normalise(text)
            if not text:
                continue
            edits = int(len(text) * budget)
            cuts = [len(text) * i // (edits + 1) for i in range(edits + 2)]
            for start, end in zip(cuts, cuts[1:]):
                places[text[start:end]].append((len(self.items), start))
            self.items.append((item_id, Pattern(text), edits))
        for piece, where in places.items():
            self.finder.add_word(piece, (len(piece), where))
        self.finder.make_automaton()

    def find(self, text: str) -> list[tuple[int, int]]:
        """``(item_id, edits)`` of every item that the text holds."""
        text = normalise(text)
        tried: set[tuple[int, int]] = set()
        best: dict[int, int] = {}
        for end, (size, where) in self.finder.iter(text) if self.items and text else ():
            for number, offset in where:
                _, pattern, edits = self.items[number]
                # Hits of one occurrence differ in where it begins by its
                # edits at most: a window for each stretch of begins is enough.
                step = max(edits, 8)
                slot = (end + 1 - size - offset) // step
                if best.get(number) == 0 or (number, slot) in tried:
                    continue
                tried.add((number, slot))
                start = max(0, slot * step - edits)
                found = pattern.distance(text[start:max(0, (slot + 1) * step + pattern.size + edits)], edits)
                if found is not None and found < best.get(number, edits + 1):
                    best[number] = found
        return [(self.items[number][0], edits) for number, edits in sorted(best.items())]


def find_items(docs: DataFrame, items: DataFrame, id_col: str = "doc_id", text_col: str = "text",
               item_id_col: str = "item_id", item_col: str = "text", budget: float = BUDGET) -> DataFrame:
    """``(id, item_id, edits)``: every item that a document holds.

    Null and empty texts hold nothing, and null and empty items are in
    nothing.  Case and white space do not count.  Items go to the tasks in
    blocks of bounded number, each searched in one pass over the documents.
    """
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    items = items.select(F.col(item_id_col).cast("bigint").alias("item_id"), F.col(item_col).alias("text"))
    id_type = rows.schema["id"].dataType.simpleString()
    blocks = max(1, -(-items.count() // ITEM_BLOCK))
    found = None
    for block in range(blocks):
        own = items.filter(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block).toArrow()
        part = rows.mapInArrow(_searcher(list(zip(*(c.to_pylist() for c in own.columns))), budget),
                               f"id {id_type}, item_id bigint, edits int")
        found = part if found is None else found.unionByName(part)
    return found.withColumnRenamed("id", id_col)


def _searcher(items: list[tuple[int, str]], budget: float):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        search = ItemSearch(items, budget)
        for part, texts in text_slices(batches):
            hits = [(i, item, edits) for i, text in enumerate(texts) for item, edits in search.find(text)]
            at, found, edits = zip(*hits) if hits else ((), (), ())
            yield pa.RecordBatch.from_arrays([part.column(0).take(pa.array(at, pa.int64())), pa.array(found, pa.int64()),
                                              pa.array(edits, pa.int32())], names=["id", "item_id", "edits"])

    return run
