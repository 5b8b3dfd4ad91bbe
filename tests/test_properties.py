"""Properties of the fold on random made-up feeds.

* the distributed fold equals a sequential replay of the same lines;
* admitted plus orphan ticks are all ticks;
* numbering and running maxima ignore how rows are partitioned.
"""

import json
import random

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from oddsbook.operators.sequence import number_within_groups, prior_max_within_groups
from oddsbook.plans import ingest
from tests.feeds import replay


def random_feed(seed: int) -> list[tuple[str, int, str]]:
    """Made-up feed: folders of market files with definitions and ticks in
    random order, duplicate lines, foreign definitions and broken lines."""
    rnd = random.Random(seed)
    rows = []
    for folder in [str(100 + i) for i in range(rnd.randint(1, 3))]:
        for m in range(rnd.randint(1, 3)):
            market = f"1.{folder}{m}"
            file_name = market if rnd.random() < 0.8 else f"{market}_x"
            runners = list(range(1, rnd.randint(2, 4)))
            values = []
            for _ in range(rnd.randint(2, 12)):
                pt = 1_700_000_000_000 + rnd.randint(0, 20) * 500
                change = {"id": market}
                if rnd.random() < 0.35:
                    change["marketDefinition"] = {
                        "eventId": folder if rnd.random() < 0.9 else "999",
                        "eventName": f"Team{folder} v Other{m}",
                        "openDate": "2024-01-02T15:00:00.000Z",
                        "marketType": rnd.choice(["MATCH_ODDS", "OVER_UNDER_25"]),
                        "runners": [{"id": r, "name": rnd.choice([f"R{r}", f"r{r}"]),
                                     "status": rnd.choice(["ACTIVE", "WINNER", "LOSER"])}
                                    for r in runners],
                    }
                if rnd.random() < 0.8:
                    change["rc"] = [{"id": rnd.choice(runners + [9]),
                                     "ltp": rnd.choice([1.5, 2.0, 2.5, 500.0, 1000.0])}
                                    for _ in range(rnd.randint(1, 3))]
                values.append(json.dumps({"pt": pt, "mc": [change]}))
                if rnd.random() < 0.1:
                    values.append(values[-1])
                if rnd.random() < 0.05:
                    values.append('{"pt": 1, "mc": [')
            rows += [(f"{folder}/{file_name}", i, v) for i, v in enumerate(values, start=1)]
    return rows


@settings(max_examples=6, deadline=None, suppress_health_check=list(HealthCheck))
@given(seed=st.integers(min_value=0, max_value=10_000))
def test_fold_equals_sequential_replay(spark, seed):
    rows = random_feed(seed)
    df = spark.createDataFrame(rows, "path string, line_no bigint, value string").repartition(3)
    fold = ingest.FeedFold(df)
    expected = replay(rows)
    assert {tuple(r) for r in fold.rates.select("event_id", "instance_id", "ts", "rate")
            .collect()} == expected["rates"]
    got_instances = {(r.event_id, r.instance_id): (r.instance_name, r.market_type, r.result)
                     for r in fold.instances.collect()}
    assert got_instances == {k: (v["name"], v["market_type"], v["result"])
                             for k, v in expected["instances"].items()}
    assert sorted(tuple(r) for r in fold.orphans.collect()) == sorted(expected["orphans"])
    # Admitted plus orphan ticks are all ticks.
    marked = fold.marked_ticks
    assert marked.filter("admitted").count() + fold.orphans.count() == fold.ticks.count()


def test_numbering_ignores_partitioning(spark):
    rnd = random.Random(7)
    # One hot group holding most rows, plus small ones and exact ties.
    rows = [("hot" if rnd.random() < 0.7 else f"g{rnd.randint(0, 5)}", rnd.randint(0, 50))
            for _ in range(3000)]
    df = spark.createDataFrame(rows, "g string, k int")
    expected = {}
    for g, k in rows:
        expected.setdefault(g, []).append(k)
    for n in (1, 4, 13):
        numbered = number_within_groups(df, ["g"], ["k"], num_partitions=n)
        got = {}
        for r in numbered.collect():
            got.setdefault(r.g, []).append((r.seq, r.k))
        for g, ks in expected.items():
            seqs = sorted(got[g])
            assert [s for s, _ in seqs] == list(range(1, len(ks) + 1))
            assert [k for _, k in seqs] == sorted(ks)


def test_prior_max_ignores_partitioning(spark):
    rnd = random.Random(11)
    rows = [("hot" if rnd.random() < 0.8 else "cold", i, rnd.randint(0, 1000))
            for i in range(2000)]
    rows += rows[:50]  # repeated order keys share their prior maximum
    df = spark.createDataFrame(rows, "g string, k int, v int")
    expected = {}
    for g, k, _ in rows:
        prior = [v for g2, k2, v in rows if g2 == g and k2 < k]
        expected[(g, k)] = max(prior) if prior else None
    for n in (1, 5, 17):
        got = prior_max_within_groups(df, ["g"], "k", "v", num_partitions=n).collect()
        assert len(got) == len(rows)
        assert all(expected[(r.g, r.k)] == r.prior_max for r in got)


def test_timeline_is_the_same_for_any_split(spark):
    rows = random_feed(3)
    df = spark.createDataFrame(rows, "path string, line_no bigint, value string")
    a = ingest.FeedFold(df.repartition(1)).timeline()
    b = ingest.FeedFold(df.repartition(7, F.rand(5))).timeline()
    key = ["event_id", "seq"]
    left = sorted((r.event_id, r.seq, r.pt) for r in a.select(*key, "pt").collect())
    right = sorted((r.event_id, r.seq, r.pt) for r in b.select(*key, "pt").collect())
    assert left == right


def test_a_long_chain_is_one_component(spark):
    from oddsbook.operators.graph import connected_components

    # The two smallest names sit at the ends.
    chain = ["a0", *(f"t{i:03}" for i in range(299)), "a1"]
    nodes = spark.createDataFrame([(n,) for n in [*chain, "alone"]], "node string")
    edges = spark.createDataFrame(list(zip(chain, chain[1:])), "src string, dst string")
    found = {r.node: r.component for r in connected_components(nodes, edges).collect()}
    assert found == {**dict.fromkeys(chain, "a0"), "alone": "alone"}
