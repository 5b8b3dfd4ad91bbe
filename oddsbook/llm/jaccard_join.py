"""Exact Jaccard join of documents on word shingles, by PartEnum signatures.

Two sets with Jaccard similarity ``3/4`` or more differ in at most a seventh
of their summed sizes.  For each band of sizes, the hash domain is cut into
more partitions than that.  Similar sets then agree in whole partitions, and
each partition's content is a signature (see ``signatures``).

Sets that share a signature gather around the smallest of them.  Within such
a neighbourhood, parity bitmaps rule out most pairs for certain, and the
rest are compared in full.  Equal sets count as one from the start, and
large neighbourhoods are compared in blocks.  Only links that join parts not
yet connected leave a task, so no group of copies turns into all its pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from oddsbook.llm.batches import text_slices
from oddsbook.llm.groups import attach
from oddsbook.llm.shingles import mix, shingle_set
from oddsbook.operators.graph import connected_components
from oddsbook.session import new_run_dir

SHINGLE_WORDS = 5
BLOCK_SHINGLES = 1_000_000  # most shingles of a neighbourhood in one block


def _bands() -> np.ndarray:
    """Least set size of each band; a set's partners lie in its own band or
    in a neighbouring one.  Smaller sets have no partner but their equals."""
    sizes = [3]
    while sizes[-1] < 1 << 40:
        sizes.append(max(sizes[-1] + 1, sizes[-1] * 4 // 3))
    return np.array(sizes)


BANDS = _bands()


def _partitions(band: int) -> tuple[int, int]:
    """Partitions of a band, and in how many of them two similar sets may
    differ when one is of this band and the other at most a third larger."""
    largest = int(BANDS[band + 1]) - 1
    differ = (largest + largest * 4 // 3) // 7
    return differ * 5 // 4 + 3, differ


def signatures(shingles: np.ndarray) -> np.ndarray:
    """Signatures of a sorted set: equal for two similar sets at least once.

    A set signs in its own band, and in the one below if a similar set can
    lie there.  Similar sets agree in more partitions than are usually empty,
    so only contents are signed; a set with too many empty partitions to be
    sure of that signs those as well.
    """
    size, out = len(shingles), [np.zeros(0, np.uint64)]
    own = int(np.searchsorted(BANDS, size, side="right")) - 1
    for band in (own, own - 1):
        if band < 0 or (band < own and size * 3 > (int(BANDS[own]) - 1) * 4):
            continue
        count, differ = _partitions(band)
        part = ((shingles >> np.uint64(32)) * np.uint64(count)) >> np.uint64(32)
        starts = np.flatnonzero(np.diff(part, prepend=np.uint64(count)))
        content, part = np.add.reduceat(mix(shingles), starts), part[starts]
        if count - len(part) >= count - differ:
            content = np.concatenate([content, np.zeros(count - len(part), np.uint64)])
            part = np.concatenate([part, np.setdiff1d(np.arange(count, dtype=np.uint64), part)])
        out.append(mix(content + mix(part * np.uint64(1024) + np.uint64(band))))
    return np.concatenate(out) >> np.uint64(8)  # shorter values shuffle in less space


def parity_bits(shingles: np.ndarray) -> bytes:
    """A bitmap in which every shingle flips one bit.  Two bitmaps never
    differ in more bits than their sets in shingles."""
    width = max(64, 1 << (4 * len(shingles) - 1).bit_length())
    flips = np.bincount((shingles & np.uint64(width - 1)).astype(np.int64), minlength=width) & 1
    return np.packbits(flips.astype(np.uint8), bitorder="little").tobytes()


def _same_width(bitmaps: list[bytes]) -> np.ndarray:
    """Bitmaps as rows of equal width; folding a half onto the other keeps
    the bound."""
    width = min(map(len, bitmaps))
    rows = np.zeros((len(bitmaps), width // 8), np.uint64)
    for i, raw in enumerate(bitmaps):
        rows[i] = np.bitwise_xor.reduce(np.frombuffer(raw, np.uint64).reshape(-1, width // 8), axis=0)
    return rows


def _maybe_similar(rows: np.ndarray, sizes: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """For each row, the later rows that the bitmaps do not rule out."""
    for i in range(len(rows) - 1):
        apart = np.bitwise_count(rows[i] ^ rows[i + 1:]).sum(axis=1, dtype=np.int64)
        yield i, i + 1 + np.flatnonzero(apart * 7 <= sizes[i] + sizes[i + 1:])


def set_id(shingles: np.ndarray) -> int:
    """A 64-bit name for a set: equal sets have equal names."""
    total = mix(np.array([mix(shingles).sum(dtype=np.uint64) + np.uint64(len(shingles))], np.uint64))
    return int(total.view(np.int64)[0])


def _sets(docs: DataFrame) -> DataFrame:
    """``(id, node, n, bits)``: the name, size and bitmap of each text's set."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, texts in text_slices(batches):
            sets = [shingle_set(t, SHINGLE_WORDS) for t in texts]
            yield pa.RecordBatch.from_arrays([
                part.column(0), pa.array([set_id(s) if len(s) else None for s in sets], pa.int64()),
                pa.array([len(s) for s in sets], pa.int64()), pa.array([parity_bits(s) for s in sets], pa.binary()),
            ], names=["id", "node", "n", "bits"])

    return docs.mapInArrow(run, "id bigint, node bigint, n bigint, bits binary")


def _signed(docs: DataFrame) -> DataFrame:
    """``(signature, node)``, once for each distinct set that a task meets."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[int] = set()
        for _, texts in text_slices(batches):
            signs, nodes = [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)]
            for text in texts:
                shingles = shingle_set(text, SHINGLE_WORDS)
                name = set_id(shingles)
                if name not in seen:
                    signs.append(signatures(shingles))
                    nodes.append(np.full(len(signs[-1]), name))
                    seen.add(name)
            if len(seen) > 500_000:
                seen.clear()
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(signs).view(np.int64)),
                                              pa.array(np.concatenate(nodes))], names=["signature", "node"])

    return docs.mapInArrow(run, "signature bigint, node bigint")


def _in_blocks(members: DataFrame) -> DataFrame:
    """Deal large neighbourhoods into blocks so that any two members meet in
    one: a block holds two parts of the neighbourhood."""
    total = F.sum("n").over(Window.partitionBy("leader"))
    return (members.withColumn("parts", F.ceil(total / BLOCK_SHINGLES))
            .withColumn("own", F.pmod(F.xxhash64("node"), "parts"))
            .withColumn("other", F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("parts") - 1)))
            .withColumn("low", F.least("own", "other")).withColumn("high", F.greatest("own", "other"))
            .drop("parts", "own", "other"))


def _close_members(group: pa.Table) -> pa.Table:
    """Members that the bitmaps do not tell apart from all others."""
    close = np.zeros(group.num_rows, bool)
    if group.num_rows > 1:
        for i, others in _maybe_similar(_same_width(group["bits"].to_pylist()), group["n"].to_numpy()):
            if len(others):
                close[i] = close[others] = True
    return group.select(["leader", "node"]).filter(pa.array(close))


def _links(group: pa.Table) -> pa.Table:
    """Links between similar members, as few as keep them connected."""
    names, found = group["node"].to_numpy(), []
    sets = [np.frombuffer(raw.as_py(), np.uint64) for raw in group["shingles"]]
    root = np.arange(len(sets))
    rows = _same_width([parity_bits(s) for s in sets]) if sets else np.zeros((0, 1), np.uint64)
    for i, others in _maybe_similar(rows, np.array([len(s) for s in sets])):
        for j in others.tolist():
            if root[i] == root[j]:
                continue
            at = np.searchsorted(sets[i], sets[j])
            common = int((sets[i][np.minimum(at, len(sets[i]) - 1)] == sets[j]).sum())
            if 100 * common >= 75 * (len(sets[i]) + len(sets[j]) - common):
                found.append((names[i], names[j]))
                root[root == root[j]] = root[i]
    src, dst = zip(*found) if found else ((), ())
    return pa.table({"src": pa.array(src, pa.int64()), "dst": pa.array(dst, pa.int64())})


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(id, n_shingles, component_id)`` of every document.

    Documents link when the Jaccard similarity of their sets of five-word
    shingles is at least 0.75.  ``component_id`` is the smallest id that
    links reach.  Null and empty texts have no shingles and link with
    nothing; a repeated row belongs with its copies.
    """
    spark = docs.sparkSession
    folder = new_run_dir(spark, "near-duplicates")

    def store(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(f"{folder}/{name}")
        return spark.read.schema(df.schema).parquet(f"{folder}/{name}")

    docs = docs.select(F.col(id_col).cast("bigint").alias("id"), F.col(text_col).alias("text"))
    rows = store(_sets(docs), "sets")
    # One row per distinct set, with its first document.
    nodes = store(rows.filter("node is not null").groupBy("node").agg(
        F.min("id").alias("first"), F.count("*").alias("copies"), F.first("n").alias("n"),
        F.first("bits").alias("bits")), "nodes")

    leader = F.min("node").over(Window.partitionBy("signature"))
    pairs = store(_signed(docs).withColumn("leader", leader).filter("leader != node")
                  .select("leader", "node").distinct(), "neighbourhoods")
    members = pairs.unionByName(pairs.select("leader", F.col("leader").alias("node")).distinct())
    close = store(_in_blocks(members.join(nodes.select("node", "n", "bits"), "node"))
                  .groupBy("leader", "low", "high").applyInArrow(_close_members, "leader bigint, node bigint")
                  .distinct(), "close")

    wanted = close.select("node").distinct().join(nodes, "node").select(F.col("first").alias("id"), "node", "n")
    texts = docs.join(wanted, "id").dropDuplicates(["node"]).select("node", "n", "text")
    links = (_in_blocks(close.join(_full_sets(texts), "node"))
             .groupBy("leader", "low", "high").applyInArrow(_links, "src bigint, dst bigint"))
    first = nodes.select("node", "first")
    links = (links.join(first.toDF("src", "a"), "src").join(first.toDF("dst", "b"), "dst")
             .select(F.col("a").alias("src"), F.col("b").alias("dst")))
    linked = store(links, "links")
    ends = linked.select(F.col("src").alias("node")).unionByName(linked.select(F.col("dst").alias("node")))
    component = connected_components(ends, linked).withColumnRenamed("node", "first")
    groups = store(nodes.join(component, "first", "left")
                   .select("node", "copies", F.coalesce("component", "first").alias("component_id"))
                   .filter("copies > 1 or component_id is not null"), "components")
    return (attach(rows.select("id", "node", "n"), groups, "node", "copies", "id")
            .select(F.col("id").alias(id_col), F.col("n").alias("n_shingles"),
                    F.coalesce("component_id", "id").alias("component_id")))


def _full_sets(texts: DataFrame) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, own in text_slices(batches, text=2):
            yield pa.RecordBatch.from_arrays(
                [part.column(0), part.column(1),
                 pa.array([shingle_set(t, SHINGLE_WORDS).tobytes() for t in own], pa.binary())],
                names=["node", "n", "shingles"])

    return texts.mapInArrow(run, "node bigint, n bigint, shingles binary")
