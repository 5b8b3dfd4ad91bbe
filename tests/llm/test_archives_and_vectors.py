"""Web archives as a round trip, and nearest vectors against brute force."""

import numpy as np
from pyspark.sql import functions as F

from oddsbook.llm import nearest, warc


def test_archives_keep_every_page(spark, scratch):
    pages = [(1, "u", "<p>a</p>"), (2, None, None), (3, "u v", ""), (4, "w", "<p>a</p>"), (5, "x", "é" * 300_000)]
    table = spark.createDataFrame(pages, "page_id bigint, url string, html string")
    rows = {r.id: r for r in warc.read_archives(warc.write_archives(table, scratch), with_payload=True).collect()}
    assert {i: (r.record_type, r.refers_to, r.payload_bytes) for i, r in rows.items()} == {
        1: ("revisit", 4, 8), 2: ("revisit", 3, 0), 3: ("response", None, 0), 4: ("response", None, 8),
        5: ("response", None, 600_000)}
    assert all(r.digest_ok and r.payload_digest == warc.sha1_base32((pages[i - 1][2] or "").encode()) for i, r in rows.items())
    assert rows[5].html == "é" * 300_000 and rows[1].html is None
    assert warc.read_archives(warc.write_archives(table.filter("false"), f"{scratch}/none")).count() == 0


def test_nearest_vectors(spark, monkeypatch):
    monkeypatch.setattr(nearest, "VECTOR_BLOCK", 700)
    rng = np.random.default_rng(3)
    centres = rng.standard_normal((20, 16))
    vectors = np.float32(centres[rng.integers(0, 20, 2000)] + 0.3 * rng.standard_normal((2000, 16)))
    vectors[10] = vectors[20] = vectors[30]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    rows += [(5000, None), (5100, [0.0] * 16), (5200, [float("nan")] * 16), (5300, [None] * 16)]
    table = spark.createDataFrame(rows, "vec_id bigint, embedding array<float>")
    got = {}
    for r in nearest.nearest(table, table.filter("vec_id % 100 = 0 or vec_id = 10")).collect():
        got.setdefault(r.query_id, {})[r["rank"]] = r.vec_id
    assert set(got) == {10, *range(0, 2000, 100)}
    assert [got[10][1], got[10][2]] == [20, 30]
    hits = 0
    for query, found in got.items():
        distance = np.sqrt(((vectors.astype(float) - vectors[query]) ** 2).sum(axis=1))
        distance[query] = np.inf
        hits += len(set(found.values()) & set(np.lexsort((np.arange(2000), distance))[:10].tolist()))
    assert hits >= 0.95 * 10 * len(got)


def test_repeated_and_missing_vectors(spark):
    rows = [(i, [float(i), 1.0], "x") for i in range(1, 15)]
    rows += rows + [(3, [90.0, 1.0], "x")]
    # Columns that share names with those used inside.
    table = spark.createDataFrame(rows, "vec_id bigint, embedding array<double>, block string").withColumn("id", F.lit(7))
    found = nearest.nearest(table, table.filter("vec_id = 1")).orderBy("rank").collect()
    assert [(r["rank"], r.vec_id, r.score) for r in found] == [(i, i + 1, float(i)) for i in range(1, 11)]
    assert nearest.nearest(table.filter("false"), table).count() == 0
    assert nearest.nearest(table, table.filter("false")).count() == 0


def test_search_may_begin_at_any_width():
    rng = np.random.default_rng(4)
    ids = rng.permutation(600)
    vectors = np.concatenate([rng.standard_normal((500, 12)), rng.integers(0, 2, (100, 12))])
    index = nearest.ProjectionIndex(vectors)
    places = vectors @ index.axes
    for own in (3, 250, 599):
        # Widen from the start, count afresh and measure every vector met.
        distance = np.sqrt(((vectors - vectors[own]) ** 2).sum(axis=1))
        gaps = np.abs(places - vectors[own] @ index.axes)
        half = np.median(np.abs(index.sorted[:, ::9] - (vectors[own] @ index.axes)[:, None])) / 50
        while True:
            met = np.flatnonzero(((gaps <= half).sum(axis=1) >= nearest.COLLISIONS * nearest.LINES) & (ids != ids[own]))
            expected = met[np.lexsort((ids[met], distance[met]))][:5]
            if len(met) == 599 or len(met) >= 5 and half >= nearest.REACH * distance[expected[-1]]:
                break
            half *= nearest.WIDEN
        for index.last_step in (0, 7, 30):
            at, found = index.search(vectors[own], 5, ids, ids[own])
            assert at.tolist() == expected.tolist() and found.tolist() == distance[expected].tolist()


def test_floats_are_not_widened_before_the_shuffle(spark):
    rows = [(i, [i / 7, 1.0]) for i in range(1, 30)]
    floats = spark.createDataFrame(rows, "vec_id bigint, embedding array<float>")
    doubles = floats.withColumn("embedding", F.col("embedding").cast("array<double>"))
    found = nearest.nearest(floats, floats.filter("vec_id % 9 = 0"))
    assert "array<double>" not in found._jdf.queryExecution().optimizedPlan().toString()
    assert set(found.collect()) == set(nearest.nearest(doubles, floats.filter("vec_id % 9 = 0")).collect())
