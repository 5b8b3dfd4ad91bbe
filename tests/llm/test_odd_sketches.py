"""Near duplicates by sketches against brute force on small made-up texts."""

import random

import numpy as np

from oddsbook.llm import odd_sketches
from tests.llm.test_duplicates import components, variants


def shingles(text):
    words = (text or "").lower().split()
    return frozenset(zip(words, words[1:])) if len(words) > 1 else frozenset(map(tuple, [words] if words else []))


def check(spark, texts):
    sets = [shingles(t) for t in texts]
    links = [(i, j) for i, a in enumerate(sets) for j, b in enumerate(sets[:i])
             if a and 100 * len(a & b) >= 80 * len(a | b)]
    expected = components(len(texts), links)
    docs = spark.createDataFrame([(i, "x", t) for i, t in enumerate(texts)], "doc_id bigint, node string, text string")
    got = {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in odd_sketches.near_duplicates(docs).collect()}
    assert got == {i: (len(s), expected[i], expected[i] == i) for i, s in enumerate(sets)}
    return expected


def test_near_duplicates_equal_brute_force(spark):
    texts = variants(1, 20, 12, 150, 12) + variants(2, 60, 2, 12, 1)
    check(spark, texts + ["", None, " \n", "one", "ONE", "a b", "a b c d e f", "a b c d e f g", "word " * 200_000])


def test_members_that_the_smallest_does_not_link(spark):
    """A chain in which every text links only with its neighbours."""
    rng = random.Random(6)
    words = [str(rng.randrange(10 ** 6)) for _ in range(400)]
    found = check(spark, [" ".join(words[i:i + 100]) for i in range(0, 300, 8)] + [" ".join(words[::-1])])
    assert len(set(found)) == 2


def test_blocks_of_large_bands(spark, monkeypatch):
    monkeypatch.setattr(odd_sketches, "BLOCK", 3)
    monkeypatch.setattr(odd_sketches, "BLOCK_SHINGLES", 250)
    rng = random.Random(7)
    words = [str(rng.randrange(10 ** 6)) for _ in range(200)]
    check(spark, [" ".join(words[i:i + 100]) for i in range(0, 100, 5)])


def test_repeated_ids_and_empty_tables(spark):
    docs = spark.createDataFrame([(3, "a b c"), (3, "a b c"), (3, "other words here"), (5, "A  b\tc"), (None, "a b c")],
                                 "doc_id bigint, text string")
    got = sorted((r.doc_id or 0, r.component_id) for r in odd_sketches.near_duplicates(docs).collect())
    assert got == [(0, 3), (3, 3), (3, 3), (3, 3), (5, 3)]
    assert odd_sketches.near_duplicates(docs.filter("false")).count() == 0


def test_sketches_tell_similar_sets_apart():
    """At the threshold no pair is lost; far below it, none is left."""
    rng = np.random.default_rng(8)
    for size in (9, 90, 900):
        for shared, similar in ((8 / 9, True), (4 / 9, False)):
            apart = []
            for _ in range(100):
                pool = rng.integers(0, 1 << 63, 2 * size).astype(np.uint64)
                common = round(size * shared)
                pair = [np.sort(pool[:size]), np.sort(np.concatenate([pool[:common], pool[size:2 * size - common]]))]
                a, b = (odd_sketches.odd_sketch(odd_sketches.samples(s)) for s in pair)
                apart.append(int(np.bitwise_count(a ^ b).sum()))
            assert (max(apart) <= odd_sketches.MOST_APART) if similar else (min(apart) > odd_sketches.MOST_APART)
