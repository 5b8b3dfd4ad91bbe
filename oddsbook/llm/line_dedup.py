"""Removal of repeated and nearly repeated lines across documents.

Two lines are alike if few of their words are inserted, deleted or replaced: one
for every ten words of the longer line, and three at most.  Lines of fewer than
ten words are compared by their characters in the same way.

Lines within ``k`` edits are found by segments.  The shorter line is cut into
``k + 1`` of them, of which the edits leave at least one whole.  The other line
looks up only its substrings that can be such a segment: its length bounds where
a segment lies and how long it is.  Spark's ``levenshtein`` verifies the pairs;
for words, it compares strings that have one letter for every word.

Lines that share a key are first compared with the smallest of them only, which
connects copies with one comparison each.  Where that leaves several parts of a
large group, each line is compared with a few others, which connects most lines of
a group of near copies.  In the end, the lines outside the largest part are
compared with all others, in bounded blocks.
"""

from __future__ import annotations

import json
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from oddsbook.llm.groups import attach, deal
from oddsbook.operators.graph import connected_components
from oddsbook.session import new_run_dir

EDITS = 3        # most edits between similar lines
SHARE = 10       # one edit is allowed for so many words or characters
SHORTEST = 40    # characters; shorter lines repeat only if they are equal
CELL_LINES = 32  # lines of a large group that are compared first
BLOCK_LINES = 1000  # most lines of each side compared at once
SPELLINGS = 4    # letters that stand for a word, each in a string of its own


def allowed_edits(size: Column) -> Column:
    """Most edits between similar lines of which the longer has ``size`` symbols."""
    return F.least(F.lit(EDITS), F.floor(size / SHARE).cast("int"))


def _words(line: Column) -> Column:
    return F.split(F.btrim(line, F.lit(" \t\r\x0b\x0c")), r"\s+")


def spelled(line: Column) -> Column:
    """A line as ``alike`` compares it: its number of words, its text if they are
    few, and strings in which a letter stands for each word.

    The letters of a word are taken from its hash, 14 bits each, so two
    different words have equal letters in all strings once in 2**56 cases.
    """
    # Every four hexadecimal digits are a letter between U+4000 and U+7FFF.
    digits = F.transform(_words(line), lambda word: F.hex(
        F.xxhash64(word).bitwiseAND(F.lit(0x3FFF3FFF3FFF3FFF)).bitwiseOR(F.lit(0x4000400040004000))))

    def string(digits: Column, at: int) -> Column:
        letters = F.transform(digits, lambda d: F.substring(d, 4 * at + 1, 4))
        return F.decode(F.unhex(F.array_join(letters, "")), "UTF-16BE")

    # As the only element of an array, the digits are computed once for all strings.
    return F.transform(F.array(digits), lambda digits: F.struct(
        F.when(F.size(digits) < SHARE, line).alias("text"), F.size(digits).alias("n_words"),
        F.array(*[string(digits, at) for at in range(SPELLINGS)]).alias("words")))[0]


def alike(a: Column, b: Column) -> Column:
    """Whether two ``spelled`` lines are within the edits that their length allows."""
    def within(one: Column, two: Column, size: Column) -> Column:
        return F.call_function("levenshtein", one, two, allowed_edits(size)) >= 0

    n_words = F.greatest(a["n_words"], b["n_words"])
    by_words = reduce(Column.__and__, [within(a["words"][i], b["words"][i], n_words) for i in range(SPELLINGS)])
    return F.when(n_words >= SHARE, by_words).otherwise(
        within(a["text"], b["text"], F.greatest(F.length(a["text"]), F.length(b["text"]))))


def _segments(size: int) -> list[tuple[int, int, int, int]]:
    """Every substring that a line of ``size`` symbols has a key for, as
    ``(k, at, shift, extra)``: with ``q = size // (k + 1)``, it begins at
    ``q * at + shift`` and has ``q + extra`` symbols.

    Of ``k`` edits, at most ``i`` lie before the i-th segment or at most
    ``k - i`` behind it; that bounds its shift from both sides.
    """
    def segment(k: int, i: int, shorter: int = 0, shift: int = 0) -> tuple[int, int, int, int]:
        q = size // (k + 1)
        start, end = ((size - shorter) * at // (k + 1) for at in (i, i + 1))
        return k, i, start + shift - q * i, end - start - q

    k = min(EDITS, size // SHARE)
    found = {segment(k, i, shorter, shift) for shorter in range(k + 1) for i in range(k + 1)
             for shift in range(max(-i, shorter - (k - i)), min(i, shorter + k - i) + 1)} if k else set()
    # A longer line may allow for one edit more.
    if k < EDITS and size + k + 1 >= (k + 1) * SHARE:
        found |= {segment(k + 1, i) for i in range(k + 2)}
    return sorted(found)


def _segments_of(size: Column) -> Column:
    """``_segments`` as an array.  From ``EDITS * SHARE`` symbols on, they depend
    only on the remainder that the cut leaves."""
    whole, parts = -(-EDITS * SHARE // (EDITS + 1)) * (EDITS + 1), EDITS + 1
    table = json.dumps([[dict(zip(("k", "at", "shift", "extra"), s)) for s in _segments(n)] for n in range(whole + parts)])
    known = F.from_json(F.lit(table), "array<array<struct<k: int, at: int, shift: int, extra: int>>>")
    return F.get(known, F.when(size < whole, size).otherwise(whole + size % parts))


def line_keys(lines: DataFrame) -> DataFrame:
    """``(key, node)`` of ``lines(node, line)``: similar lines share at least one key.
    A line of nine words can be similar to longer and to shorter ones."""
    n_words = F.size("words")
    ways = F.when(n_words >= SHARE, F.array(F.lit(True))).when(n_words < SHARE - 1, F.array(F.lit(False)))
    cut = (lines.select("node", "line", F.transform(_words(F.col("line")), lambda word: F.xxhash64(word)).alias("words"))
           .select("*", F.explode(ways.otherwise(F.array(F.lit(True), F.lit(False)))).alias("by_words"))
           .withColumn("size", F.when(F.col("by_words"), n_words).otherwise(F.length("line")))
           .select("*", F.explode(_segments_of(F.col("size"))).alias("cut")))
    q = F.floor(F.col("size") / (F.col("cut.k") + 1)).cast("int")
    start, length = q * F.col("cut.at") + F.col("cut.shift") + 1, q + F.col("cut.extra")
    part = F.when(F.col("by_words"), F.xxhash64(F.slice("words", start, length))).otherwise(
        F.xxhash64(F.substring("line", start, length)))
    return cut.select(F.xxhash64(part, length, "cut.k").alias("key"), "node")


def _lines(docs: DataFrame) -> DataFrame:
    """``(id, at, line, name)`` of every line that is not blank."""
    return (docs.select("id", F.posexplode(F.split("text", "\n")).alias("at", "line"))
            .filter(F.btrim("line", F.lit(" \t\r\x0b\x0c")) != "").withColumn("name", F.xxhash64("line")))


def _ends(links: DataFrame) -> DataFrame:
    return links.select(F.col("src").alias("node")).unionByName(links.select(F.col("dst").alias("node"))).distinct()


def similar_lines(lines: DataFrame, store) -> DataFrame:
    """``(src, dst)``: links that connect all lines that are alike, in chains if
    need be."""
    keyed = line_keys(lines.filter(F.length("line") >= SHORTEST).select(F.col("name").alias("node"), "line"))
    leader = F.min("node").over(Window.partitionBy("key"))
    stars = store(keyed.withColumn("leader", leader).filter("leader != node").select("leader", "node").distinct(), "stars")
    wanted = _ends(stars.toDF("src", "dst")).withColumnRenamed("node", "name")
    texts = store(lines.join(wanted, "name", "left_semi").select(F.col("name").alias("node"), "line")
                  .dropDuplicates(["node"]).select("node", spelled(F.col("line")).alias("line")), "texts")
    links = store(stars.toDF("src", "dst").join(texts.toDF("src", "a"), "src").join(texts.toDF("dst", "b"), "dst")
                  .filter(alike(F.col("a"), F.col("b"))).select("src", "dst"), "links")

    def apart(links: DataFrame, name: str) -> DataFrame:
        """Members of the groups that ``links`` leave in several parts."""
        connected = store(connected_components(_ends(links), links), f"connected-{name}")
        members = (stars.unionByName(stars.select("leader", F.col("leader").alias("node")).distinct())
                   .join(connected, "node", "left").withColumn("component", F.coalesce("component", "node")))
        largest = (members.groupBy("leader", "component").count().groupBy("leader")
                   .agg(F.max_by("component", F.struct("count", "component")).alias("largest"),
                        F.count("*").alias("parts"), F.sum("count").alias("n_lines"))
                   .filter("parts > 1").select("leader", "largest", "n_lines"))
        return store(members.join(largest, "leader").withColumn("outside", F.col("component") != F.col("largest")), name)

    def joining(asking: DataFrame, others: DataFrame, block: list[str], name: str) -> DataFrame:
        """Links between parts.  One to each part is enough, as its lines are connected."""
        one = asking.join(texts, "node").select(*block, F.col("node").alias("src"), F.col("component").alias("own"),
                                                F.col("line").alias("a"))
        two = others.join(texts, "node").select(*block, F.col("node").alias("dst"), "component", F.col("line").alias("b"))
        return store(one.join(two, block).filter((F.col("own") != F.col("component")) & alike(F.col("a"), F.col("b")))
                     .groupBy("src", "component").agg(F.min("dst").alias("dst")).select("src", "dst"), name)

    parts = apart(links, "parts")
    crowds = (parts.filter(F.col("n_lines") > 4 * CELL_LINES)
              .withColumn("cells", F.ceil(F.col("n_lines") / CELL_LINES))
              .withColumn("cell", F.pmod(F.xxhash64("node"), "cells")))
    # Each cell also meets the next one, so links can run through the whole group.
    around = crowds.withColumn("cell", F.explode(F.array("cell", F.pmod(F.col("cell") + 1, F.col("cells")))))
    near = joining(crowds, around, ["leader", "cell"], "near-links")
    if not near.isEmpty():
        links = links.unionByName(near)
        parts = apart(links, "rest")
    dealt = deal(parts, F.lit(1), BLOCK_LINES)
    return links.unionByName(joining(dealt.filter("asking"), dealt.filter("not asking"), ["leader", "i", "j"], "more-links"))


def deduplicate_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Documents without the lines that repeat a line of an earlier document.

    Of equal lines, and of lines that are alike, linked in chains if need
    be, only the first one of the document with the smallest id stays.
    Lines of fewer than ``SHORTEST`` characters go only if they are equal to an
    earlier one, and blank lines always stay.  All columns are
    returned, with the text renewed and ``n_removed``, the number of lines
    taken out.  A null text stays null, and a repeated row is treated like
    the row that it repeats.
    """
    spark = docs.sparkSession
    folder = new_run_dir(spark, "lines")

    def store(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(f"{folder}/{name}")
        return spark.read.schema(df.schema).parquet(f"{folder}/{name}")

    lines = _lines(docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")))
    links = similar_lines(lines, store)
    parts = connected_components(_ends(links), links).select(F.col("node").alias("name"), F.col("component").alias("part"))

    # The lines that are found again, with the document that keeps them.
    seen = store(lines.groupBy("name").agg(F.min("id").alias("first"), F.count("*").alias("n")), "seen")
    seen = seen.join(parts, "name", "left").filter("n > 1 or part is not null")
    seen = store(seen.withColumn("part", F.coalesce("part", "name")), "repeated")
    owner = seen.groupBy("part").agg(F.min("first").alias("owner"))
    seen = store(seen.join(owner, "part").select("name", "n", "part", "owner"), "owned")

    found = attach(lines.select("id", "at", "name"), seen, "name", "n", "id").filter("part is not null")
    own = found.groupBy("id", "part", "owner").agg(F.min("at").alias("first"), F.collect_set("at").alias("at"))
    drop = F.when(F.col("id") == F.col("owner"), F.array_remove("at", F.col("first"))).otherwise(F.col("at"))
    gone = own.groupBy("id").agg(F.flatten(F.collect_list(drop)).alias("_gone")).filter(F.size("_gone") > 0)
    kept = F.filter(F.split(text_col, "\n"), lambda _, at: ~F.array_contains("_gone", at))
    return (docs.join(gone.withColumnRenamed("id", id_col), id_col, "left")
            .withColumn(text_col, F.when(F.col("_gone").isNull(), F.col(text_col)).otherwise(F.array_join(kept, "\n")))
            .withColumn("n_removed", F.coalesce(F.size("_gone"), F.lit(0))).select(*docs.columns, "n_removed"))
