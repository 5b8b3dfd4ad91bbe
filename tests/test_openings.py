"""Sweeps against plain loops over small made-up rates."""

import random
from datetime import datetime, timedelta
from decimal import Decimal

import pytest

from oddsbook.operators.scan import Scan, scan_within_groups
from oddsbook.plans import openings
from oddsbook.sources.tables import Repository

START = datetime(2020, 1, 1)


def at(seconds):
    return START + timedelta(seconds=seconds)


def shuffles(df):
    return df._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning")


@pytest.mark.parametrize("options", [{}, {"small_groups": True}])
def test_running_values(spark, options):
    rng = random.Random(1)
    rows = [(rng.choice(["hot", "hot", "cold", None]), i, rng.choice([None, rng.randrange(50)])) for i in range(300)]
    data = spark.createDataFrame(rows, "g string, at int, v int")
    got = scan_within_groups(data, ["g"], ["at"], **options, high=Scan("max", "v"),
                             before=Scan("sum", "v", excluding=True), later=Scan("max", "v", later=True)).collect()
    assert len(got) == len(rows)
    for r in got:
        own = [(i, v) for g, i, v in rows if g == r.g and v is not None]
        assert r.high == max((v for i, v in own if i <= r.at), default=None)
        assert r.before == (sum(v for i, v in own if i < r.at) if any(i < r.at for i, _ in own) else None)
        assert r.later == max((v for i, v in own if i > r.at), default=None)


@pytest.mark.parametrize("small_groups", [False, True])
def test_running_values_with_ties(spark, small_groups):
    rows = [("hot", i // 3, i) for i in range(90)] + [(None, 1, 5), (None, 1, None)]
    got = scan_within_groups(spark.createDataFrame(rows, "g string, at int, v int"), ["g"], ["at"], small_groups,
                             total=Scan("sum", "v", ties=True)).collect()
    assert len(got) == len(rows)
    assert all(r.total == sum(v or 0 for g, i, v in rows if g == r.g and i <= r.at) for r in got)


def test_small_groups_stay_where_they_are(spark):
    data = spark.range(9).selectExpr("id % 2 as g", "id % 3 as part", "id").repartition("g")
    swept = scan_within_groups(data, ["g", "part"], ["id"], small_groups=True, total=Scan("sum", "id"))
    assert shuffles(scan_within_groups(swept, ["g"], ["id"], small_groups=True, high=Scan("max", "total"))) == 1


def test_bets_at_the_second_of_a_tick(spark):
    rates = spark.createDataFrame([("a", at(5), 2.1), ("a", at(5), 2.0), ("a", at(9), 2.1), ("a", at(9), 600.0),
                                   ("a", at(12), 2.1)], "instance_id string, ts timestamp_ntz, rate double")
    bets = spark.createDataFrame(
        [(i, "a" if i else "b", Decimal("2.10"), t and at(t)) for i, t in enumerate([5, 4, 5, 9, 12, None])],
        "bet_id bigint, instance_id string, rate decimal(10,2), placed_at timestamp_ntz")
    got = {r.bet_id: tuple(r)[3:] for r in openings.bet_or_wait(bets, rates).collect()}
    assert got == {0: (None, None, None, False), 1: (None, 2.1, at(5), False), 2: (2.0, 2.1, at(9), False),
                   3: (2.1, 2.1, at(12), False), 4: (2.1, None, None, False), 5: (None, None, None, None)}


@pytest.mark.parametrize("task_rows", [200_000, 60, 20])
def test_windows_equal_a_replay_second_by_second(spark, scratch, monkeypatch, task_rows):
    # Markets have 50 to 75 ticks, 25 by runner: all are small, some, or none.
    monkeypatch.setattr(openings, "TASK_ROWS", task_rows)
    rng = random.Random(2)
    runners = [(f"1.{m}_{r}", f"e{m}", f"1.{m}", 1) for m in range(4) for r in range(2 + m % 2)]
    ticks = [(i, e, at(rng.randrange(60)), rng.choice([1.5, 2.0, 2.5, 3.0, 4.0]), 1)
             for i, e, _, _ in runners for _ in range(25) if i != "1.3_0"]
    repo = Repository(spark, [], write_root=scratch)
    repo.append("match_event", spark.createDataFrame([(f"e{m}", 1) for m in range(4)], "event_id string, load_id bigint"))
    # Repeated rows count once, and runners without a market not at all.
    repo.append("market_instance", spark.createDataFrame(
        runners + runners[:3] + [("1.9_0", "e0", None, 1)],
        "instance_id string, event_id string, market_id string, load_id bigint"))
    repo.append("instance_rate", spark.createDataFrame(
        ticks + ticks[:9] + [("1.9_0", "e0", at(1), 9.0, 1), ("1.9_1", "e0", at(1), 9.0, 1)],
        "instance_id string, event_id string, ts timestamp_ntz, rate double, load_id bigint"))
    expected = []
    for m in range(4):
        own = [i for i, e, _, _ in runners if e == f"e{m}"]
        books, now = [], {}
        for ts in sorted({t[2] for t in ticks if t[1] == f"e{m}"}):
            for i in own:
                now[i] = min((t[3] for t in ticks if t[0] == i and t[2] == ts), default=now.get(i))
            if all(now.get(i) for i in own):
                books.append((ts, sum(1 / now[i] for i in own)))
        window = None
        for ts, book in books + [(None, 2.0)]:
            if book < 1 - 1e-9:
                window = (window[0], min(window[1], book)) if window else (ts, book)
            elif window:
                expected.append((f"e{m}", f"1.{m}", window[0], ts, round(window[1], 9)))
                window = None
    windows = openings.underround(repo)
    if task_rows == 200_000:
        # Rates move to their runner and then to their market.
        assert shuffles(windows) <= 3
    got = [(*tuple(r)[:4], round(r.lowest_book, 9)) for r in windows.collect()]
    assert sorted(got, key=str) == sorted(expected, key=str) and expected
