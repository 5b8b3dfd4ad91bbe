"""Near duplicates by MinHash bands, odd sketches and a check of the full sets.

Every document's set of two-word shingles gives ``BANDS * ROWS`` MinHash
samples.  Sets that agree in a whole band of samples are candidates; a pair at
the threshold agrees nowhere with a chance of two in a hundred million.  The
samples are also folded into a bitmap in which each sample flips one bit.  The
number of bits that differ between two such odd sketches tells how many samples
do, and most precisely for similar sets.  Pairs that it leaves are confirmed on
their full sets.

Equal sets count as one from the start.  A band's members are first compared
with the smallest of them only, their leader.  That connects groups of copies,
whatever their size, with one comparison per member.  Where the members around a
leader are still not all connected, those outside the largest part are compared
with all others, in blocks of bounded size.  Only links that join parts leave a
task, so no group turns into all its pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from oddsbook.llm.batches import text_slices
from oddsbook.llm.groups import attach, deal
from oddsbook.llm.shingles import mix, shingle_set
from oddsbook.operators.graph import connected_components
from oddsbook.session import new_run_dir

SHINGLE_WORDS = 2
SIMILARITY = 80          # least Jaccard similarity of linked sets, in hundredths
BANDS, ROWS = 75, 7
SKETCH_BITS = 1024
MARGIN = 0.13            # how far below the threshold an estimate may lie
BLOCK = 4000             # most sketches of each side compared at once
BLOCK_SHINGLES = 2_000_000  # most shingles of each side compared at once
CHUNK = 1024             # shingles hashed at once

_RANDOM = np.random.default_rng(20)
_FLIPS = _RANDOM.integers(0, 1 << 32, (BANDS * ROWS, 1), dtype=np.uint32)
_FACTORS = _RANDOM.integers(0, 1 << 32, (BANDS * ROWS, 1), dtype=np.uint32) | np.uint32(1)
_PLACES = mix(np.arange(1, BANDS * ROWS + 1, dtype=np.uint64))


def samples(shingles: np.ndarray) -> np.ndarray:
    """The least value of a set under each of the hash functions."""
    short = (shingles >> np.uint64(32)).astype(np.uint32)
    least = np.full(BANDS * ROWS, (1 << 32) - 1, np.uint32)
    for start in range(0, len(short), CHUNK):
        values = short[start:start + CHUNK] ^ _FLIPS
        values *= _FACTORS
        np.minimum(least, values.min(axis=1), out=least)
    return least


def band_keys(least: np.ndarray) -> np.ndarray:
    """One key per band: equal if all samples of the band are."""
    return mix(mix(least.astype(np.uint64) + _PLACES).reshape(BANDS, ROWS).sum(axis=1))


def odd_sketch(least: np.ndarray) -> np.ndarray:
    """A bitmap as 64-bit words in which every sample flips one bit."""
    places = mix(least.astype(np.uint64) ^ _PLACES) & np.uint64(SKETCH_BITS - 1)
    odd = np.bincount(places.astype(np.int64), minlength=SKETCH_BITS) & 1
    return np.packbits(odd.astype(np.uint8)).view(np.uint64)


def expected_difference(similarity: float) -> float:
    """Bits in which two sketches differ, on average, at a Jaccard similarity."""
    apart = 2 * BANDS * ROWS * (1 - similarity)
    return SKETCH_BITS / 2 * (1 - np.exp(-2 * apart / SKETCH_BITS))


MOST_APART = int(expected_difference(SIMILARITY / 100 - MARGIN))


def set_name(shingles: np.ndarray) -> int | None:
    """A 64-bit name for a set, equal for equal sets; None for an empty one."""
    total = mix(mix(shingles).sum(keepdims=True) + np.uint64(len(shingles)))
    return int(total.view(np.int64)[0]) if len(shingles) else None


def _rows(docs: DataFrame) -> DataFrame:
    """``(id, node, n, sketch, keys)`` of every text.  ``node`` names its set;
    a task gives the last two once for each set that it meets."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[int] = set()
        for part, texts in text_slices(batches):
            nodes, sizes, sketches, keys = [], [], [], []
            for text in texts:
                own = shingle_set(text, SHINGLE_WORDS)
                name = set_name(own)
                nodes.append(name)
                sizes.append(len(own))
                if name is None or name in seen:
                    sketches.append(None)
                    keys.append(None)
                else:
                    seen.add(name)
                    least = samples(own)
                    sketches.append(odd_sketch(least).view(np.int64))
                    keys.append(band_keys(least).view(np.int64))
            if len(seen) > 500_000:
                seen.clear()
            longs = pa.list_(pa.int64())
            yield pa.RecordBatch.from_arrays(
                [part.column(0), pa.array(nodes, pa.int64()), pa.array(sizes, pa.int64()), pa.array(sketches, longs),
                 pa.array(keys, longs)], names=["id", "node", "n", "sketch", "keys"])

    return docs.mapInArrow(run, "id bigint, node bigint, n bigint, sketch array<bigint>, keys array<bigint>")


def _apart(a: str, b: str) -> Column:
    """Number of bits in which two sketches differ."""
    return sum((F.bit_count(F.get(a, i).bitwiseXOR(F.get(b, i))) for i in range(SKETCH_BITS // 64)), F.lit(0))


def _sets(texts: DataFrame) -> DataFrame:
    """``(node, shingles)`` of texts whose set has that name; a repeated id may
    come with other texts."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, own in text_slices(batches):
            sets = [shingle_set(t, SHINGLE_WORDS) for t in own]
            named = pa.array([set_name(s) == node for s, node in zip(sets, part.column(0).to_pylist())])
            yield pa.RecordBatch.from_arrays([part.column(0), pa.array([s.tobytes() for s in sets], pa.binary())],
                                             names=["node", "shingles"]).filter(named)

    return texts.mapInArrow(run, "node bigint, shingles binary").dropDuplicates(["node"])


def _similar(a: np.ndarray, b: np.ndarray) -> bool:
    common = int((a[np.minimum(np.searchsorted(a, b), len(a) - 1)] == b).sum())
    return 100 * common >= SIMILARITY * (len(a) + len(b) - common)


def _confirmed(pairs: DataFrame) -> DataFrame:
    """Pairs whose full sets are similar enough."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            good = np.zeros(batch.num_rows, bool)
            for i, (a, b) in enumerate(zip(batch.column(2), batch.column(3))):
                good[i] = _similar(*(np.frombuffer(x.as_buffer(), np.uint64) for x in (a, b)))
            yield batch.select(["src", "dst"]).filter(pa.array(good))

    return pairs.select("src", "dst", "a_set", "b_set").mapInArrow(run, "src bigint, dst bigint")


def _close(group: pa.Table) -> pa.Table:
    """Members with a close sketch in another part."""
    sketches = np.array(group["sketch"].to_pylist(), np.int64).reshape(group.num_rows, -1).view(np.uint64)
    part, asking = group["component"].to_numpy(), group["asking"].to_numpy()
    rows, close = np.flatnonzero(~asking), np.zeros(group.num_rows, bool)
    for i in np.flatnonzero(asking):
        apart = np.bitwise_count(sketches[rows] ^ sketches[i]).sum(axis=1, dtype=np.int64)
        near = rows[(apart <= MOST_APART) & (part[rows] != part[i])]
        close[near], close[i] = True, len(near) > 0
    return group.select(["leader", "node", "n", "component", "outside"]).filter(pa.array(close))


def _joining_links(group: pa.Table) -> pa.Table:
    """Links between similar members of different parts, as few as join them."""
    sets = [np.frombuffer(x.as_buffer(), np.uint64) for x in group["shingles"].combine_chunks()]
    sketches = np.array(group["sketch"].to_pylist(), np.int64).reshape(len(sets), -1).view(np.uint64)
    node, asking, part = group["node"].to_numpy(), group["asking"].to_numpy(), group["component"].to_numpy().copy()
    rows, found = np.flatnonzero(~asking), []
    for i in np.flatnonzero(asking):
        near = rows[np.bitwise_count(sketches[rows] ^ sketches[i]).sum(axis=1, dtype=np.int64) <= MOST_APART]
        for j in near.tolist():
            if part[i] != part[j] and _similar(sets[i], sets[j]):
                found.append((node[i], node[j]))
                part[part == part[j]] = part[i]
    src, dst = zip(*found) if found else ((), ())
    return pa.table({"src": pa.array(src, pa.int64()), "dst": pa.array(dst, pa.int64())})


def _ends(links: DataFrame) -> DataFrame:
    return links.select(F.col("src").alias("node")).unionByName(links.select(F.col("dst").alias("node"))).distinct()


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(id, n_shingles, component_id, kept)`` of every document.

    Documents link when the Jaccard similarity of their sets of two-word
    shingles is at least 0.8.  ``component_id`` is the smallest id that links
    reach; ``kept`` marks the document that has it.  Null and empty texts have
    no shingles and link with nothing; a repeated row belongs with its copies.
    """
    spark = docs.sparkSession
    folder = new_run_dir(spark, "odd-sketches")

    def store(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(f"{folder}/{name}")
        return spark.read.schema(df.schema).parquet(f"{folder}/{name}")

    docs = docs.select(F.col(id_col).cast("bigint").alias("id"), F.col(text_col).alias("text"))
    rows = store(_rows(docs), "samples")
    nodes = store(rows.filter("node is not null").groupBy("node").agg(
        F.min("id").alias("first"), F.count("*").alias("copies"), F.first("n").alias("n")), "nodes")
    keys = rows.filter("keys is not null").select("node", F.explode("keys").alias("key"))
    leaders = keys.groupBy("key").agg(F.min("node").alias("leader"), F.max("node").alias("last")).filter("leader < last")
    shared = store(keys.join(leaders.select("key", "leader"), "key").distinct(), "bands")
    sketches = store(rows.filter("keys is not null").join(shared.select("node").distinct(), "node", "left_semi")
                     .dropDuplicates(["node"])
                     .select("node", "n", "sketch"), "sketches")

    def full_sets(wanted: DataFrame, name: str) -> DataFrame:
        texts = docs.join(nodes.join(wanted, "node", "left_semi").select(F.col("first").alias("id"), "node"), "id")
        return store(_sets(texts.select("node", "text")), name)

    def parts(found: DataFrame) -> DataFrame:
        return connected_components(_ends(found), found)

    a = sketches.select(F.col("node").alias("leader"), F.col("n").alias("a_n"), F.col("sketch").alias("a"))
    b = sketches.select("node", F.col("n").alias("b_n"), F.col("sketch").alias("b"))
    stars = store(shared.filter("node != leader").select("leader", "node").distinct(), "neighbourhoods")
    near = store(stars.join(a, "leader").join(b, "node")
                 .filter(F.least("a_n", "b_n") * 100 >= F.greatest("a_n", "b_n") * SIMILARITY)
                 .filter(_apart("a", "b") <= MOST_APART)
                 .select(F.col("leader").alias("src"), F.col("node").alias("dst")), "near")
    sets = full_sets(_ends(near), "near-sets")
    links = store(_confirmed(near.join(sets.toDF("src", "a_set"), "src").join(sets.toDF("dst", "b_set"), "dst")), "links")
    connected = store(parts(links), "connected")

    # Neighbourhoods that are not connected as a whole.
    members = (stars.unionByName(stars.select("leader", F.col("leader").alias("node")).distinct())
               .join(connected, "node", "left").withColumn("component", F.coalesce("component", "node")))
    largest = (members.groupBy("leader", "component").count().groupBy("leader")
               .agg(F.max_by("component", F.struct("count", "component")).alias("largest"), F.count("*").alias("parts"))
               .filter("parts > 1").select("leader", "largest"))
    rest = (members.join(largest, "leader").withColumn("outside", F.col("component") != F.col("largest"))
            .join(sketches, "node").select("leader", "node", "n", "component", "outside", "sketch"))
    close = store(deal(store(rest, "rest"), F.lit(1), BLOCK).groupBy("leader", "i", "j").applyInArrow(
        _close, "leader bigint, node bigint, n bigint, component bigint, outside boolean").distinct(), "close")
    payload = full_sets(close.select("node").distinct(), "close-sets").join(sketches.select("node", "sketch"), "node")
    more = store(deal(close, F.col("n"), BLOCK_SHINGLES).join(payload, "node").groupBy("leader", "i", "j").applyInArrow(
        _joining_links, "src bigint, dst bigint"), "more-links")
    final = parts(links.unionByName(more)) if more.limit(1).count() else connected
    named = store(nodes.join(final, "node", "left").withColumn("component", F.coalesce("component", "node")), "named")
    firsts = store(named.groupBy("component").agg(F.min("first").alias("component_id"), F.count("*").alias("size")), "firsts")
    groups = store(attach(named, firsts, "component", "size", "node").select("node", "copies", "component_id"), "groups")
    return (attach(rows.select("id", "node", "n"), groups, "node", "copies", "id")
            .select(F.col("id").alias(id_col), F.col("n").alias("n_shingles"),
                    F.coalesce("component_id", "id").alias("component_id"))
            .withColumn("kept", F.col(id_col) == F.col("component_id")))
