"""The hand-derived feed: every expected row was worked out by hand."""

import os
import tempfile
from datetime import datetime
from decimal import Decimal

import pytest

from oddsbook.plans import dashboard, ingest
from oddsbook.sources.tables import Repository
from tests.feeds import GOLDEN_FILES, lines_frame, replay, lines_rows, write_tables


def dt(text):
    return datetime.fromisoformat(text)


@pytest.fixture()
def fold(spark):
    return ingest.FeedFold(lines_frame(spark, GOLDEN_FILES))


def test_events_take_the_first_definition(fold):
    rows = {r.event_id: r for r in fold.events.collect()}
    assert set(rows) == {"100", "200", "300"}
    assert rows["100"].event_name == "Alpha v Beta"
    assert rows["100"].event_date == dt("2024-01-02 15:00:00")
    assert rows["100"].country_code == "GB"
    # The first definition in replay order has no country; the later US does not fill it.
    assert rows["200"].country_code == ""
    assert rows["200"].event_date == dt("2024-01-03 18:30:00")
    assert rows["300"].regulators == ["R1", "R2"]
    assert {k: r.message_count for k, r in rows.items()} == {"100": 8, "200": 2, "300": 1}


def test_market_instances(fold):
    rows = {r.instance_id: r for r in fold.instances.collect()}
    expected = {
        "1.10_1": ("100", "MATCH_ODDS", "Alpha", "WINNER", "2024-01-01 00:00:01", "2024-01-01 00:00:09"),
        "1.10_2": ("100", "MATCH_ODDS", "Beta", "LOSER", "2024-01-01 00:00:01", "2024-01-01 00:00:09"),
        "1.10_3": ("100", "MATCH_ODDS", "The Draw", "LOSER", "2024-01-01 00:00:01", "2024-01-01 00:00:09"),
        "1.11_7": ("100", "None", "Over", "ACTIVE", "2024-01-01 00:00:01", "2024-01-01 00:00:01"),
        "1.20_1": ("200", "MATCH_ODDS", "Alpha", "REMOVED", "2024-01-02 00:00:00", "2024-01-02 00:00:05"),
        "1.20_4": ("200", "MATCH_ODDS", "Gamma", "WINNER", "2024-01-02 00:00:00", "2024-01-02 00:00:05"),
        "1.30_4": ("300", "MATCH_ODDS", "Gamma", "ACTIVE", "2024-01-03 00:00:00", "2024-01-03 00:00:00"),
        "1.30_5": ("300", "MATCH_ODDS", "Alpha Youth", "ACTIVE", "2024-01-03 00:00:00", "2024-01-03 00:00:00"),
    }
    assert set(rows) == set(expected)
    for key, (event, mtype, name, result, start, end) in expected.items():
        r = rows[key]
        assert (r.event_id, r.market_type, r.instance_name, r.result) == (event, mtype, name, result)
        assert (r.start_time, r.end_time) == (dt(start), dt(end))
        assert r.betting_type == "ODDS"
    assert rows["1.10_1"].market_time == dt("2024-01-02 15:00:00")
    assert rows["1.11_7"].market_time is None
    assert rows["1.10_1"].event_date == dt("2024-01-02 15:00:00")
    # Never traded: no tick span.
    assert rows["1.10_3"].first_tick_time is None
    assert rows["1.10_2"].first_tick_time == dt("2024-01-01 00:00:02")
    assert rows["1.10_2"].last_tick_time == dt("2024-01-01 00:00:03")


def test_rates_and_orphans(fold):
    rates = sorted((r.instance_id, r.ts, r.rate) for r in fold.rates.collect())
    assert rates == sorted([
        ("1.10_1", dt("2024-01-01 00:00:01"), 2.0),
        ("1.10_1", dt("2024-01-01 00:00:02"), 2.5),
        ("1.10_1", dt("2024-01-01 00:00:03"), 2.5),
        ("1.10_2", dt("2024-01-01 00:00:02"), 4.0),
        ("1.10_2", dt("2024-01-01 00:00:02"), 4.5),
        ("1.10_2", dt("2024-01-01 00:00:03"), 500.0),
        ("1.11_7", dt("2024-01-01 00:00:01"), 1000.0),
        ("1.20_1", dt("2024-01-02 00:00:00"), 3.0),
        ("1.20_4", dt("2024-01-02 00:00:00"), 1.5),
        ("1.30_5", dt("2024-01-03 00:00:00"), 6.0),
    ])
    orphans = sorted((r.instance_id, r.pt, r.rate, r.path, r.line_no, r.rc_pos)
                     for r in fold.orphans.collect())
    assert orphans == [
        ("1.10_1", 1704067200000, 9.0, "100/1.10", 1, 0),
        ("1.10_99", 1704067202100, 7.0, "100/1.10", 3, 2),
        ("1.11_7", 1704067201000, 3.0, "100/1.11", 1, 0),
    ]


def test_fold_matches_sequential_replay(fold):
    expected = replay(lines_rows(GOLDEN_FILES))
    got = {(r.event_id, r.instance_id, r.ts, r.rate) for r in fold.rates.collect()}
    assert got == expected["rates"]
    assert len(fold.orphans.collect()) == len(expected["orphans"])


def test_timeline_numbers_in_replay_order(fold):
    rows = sorted((r.event_id, r.seq, r.path, r.line_no) for r in fold.timeline().collect())
    folder_200 = [(r[2], r[3]) for r in rows if r[0] == "200"]
    assert folder_200 == [("200/1.20", 2), ("200/1.20", 1)]
    folder_100 = [(r[2], r[3]) for r in rows if r[0] == "100"]
    assert folder_100[:4] == [("100/1.10", 1), ("100/1.10", 2), ("100/1.11", 1), ("100/1.11", 2)]
    assert [r[1] for r in rows if r[0] == "100"] == list(range(1, 9))


@pytest.fixture(scope="module")
def golden_repo(spark):
    scratch = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    src = os.path.join(scratch, "src")
    write_tables(spark, src, GOLDEN_FILES)
    target = os.path.join(scratch, "repo")
    report = ingest.load_feed_batch(spark, src, target=target)
    return report, Repository(spark, [target])


def test_load_report(golden_repo):
    report, _ = golden_repo
    rows = {r.event_id: r for r in report.collect()}
    assert {k: (r.has_definition, r.message_count, r.instance_count, r.rate_count,
                r.orphan_count, r.reject_count) for k, r in rows.items()} == {
        "100": (True, 8, 4, 7, 3, 0),
        "200": (True, 2, 2, 2, 0, 0),
        "300": (True, 1, 2, 1, 0, 0),
    }


def test_peak_rates_flagship(spark, golden_repo):
    _, repo = golden_repo
    rows = [tuple(r) for r in dashboard.peak_rates(spark, repo, "alpha", "match_odds").select(
        "instance_id", "instance_name", "result", "rate", "ts").collect()]
    assert rows == [
        ("1.10_1", "Alpha", "WINNER", 2.5, dt("2024-01-01 00:00:02")),
        ("1.10_2", "Beta", "LOSER", 4.5, dt("2024-01-01 00:00:02")),
        ("1.10_1", "Alpha", "WINNER", 2.5, dt("2024-01-01 00:00:03")),
        ("1.20_1", "Alpha", "REMOVED", 3.0, dt("2024-01-02 00:00:00")),
        ("1.20_4", "Gamma", "WINNER", 1.5, dt("2024-01-02 00:00:00")),
        ("1.30_5", "Alpha Youth", "ACTIVE", 6.0, dt("2024-01-03 00:00:00")),
    ]
    # The only tick of the untyped market is over the cap.
    assert dashboard.peak_rates(spark, repo, "alpha", "None").count() == 0


def test_picker_and_market_types(spark, golden_repo):
    _, repo = golden_repo
    names = [r.instance_name for r in dashboard.team_names(spark, repo).collect()]
    assert names == ["Alpha", "Alpha Youth", "Beta", "Gamma", "The Draw"]
    types = [tuple(r) for r in dashboard.team_market_types(spark, repo, "alpha").collect()]
    assert types == [("MATCH_ODDS", "1.10_1"), ("None", "1.11_7")]


def test_series_and_captions(spark, golden_repo):
    _, repo = golden_repo
    series = [(r.instance_name, r.series_order, r.point_count)
              for r in dashboard.peak_series(spark, repo, "alpha", "match_odds")
              .orderBy("series_order").collect()]
    assert series == [("Alpha", 1, 3), ("Beta", 2, 1), ("Gamma", 3, 1), ("Alpha Youth", 4, 1)]
    captions = {(r.instance_id, r.ts): r.caption
                for r in dashboard.peak_captions(spark, repo, "alpha", "match_odds").collect()}
    assert captions[("1.10_1", dt("2024-01-01 00:00:02"))] == (
        "Maximum Rate of 2.5 was given during : Alpha v Beta that happened on "
        "02 January, 2024 for a winning cause")
    assert captions[("1.20_1", dt("2024-01-02 00:00:00"))].endswith("for a losing cause")


def test_settlement(spark, golden_repo):
    _, repo = golden_repo
    from oddsbook.operators.settlement import settle

    bets = spark.createDataFrame(
        [(1, "1.10_1", Decimal("100.00"), Decimal("2.00")),
         (2, "1.10_2", Decimal("100.00"), Decimal("4.00")),
         (3, "1.20_1", Decimal("10.00"), Decimal("3.00")),
         (4, "9.99_9", Decimal("5.00"), Decimal("2.00"))],
        "bet_id bigint, instance_id string, stake decimal(18,2), rate decimal(10,2)")
    rows = {r.bet_id: (r.result, r.payout, r.profit) for r in settle(bets, repo.instances()).collect()}
    assert rows[1] == ("WINNER", Decimal("200.0000"), Decimal("100.0000"))
    assert rows[2] == ("LOSER", Decimal("0.0000"), Decimal("-100.0000"))
    assert rows[3] == ("REMOVED", None, None)
    assert rows[4] == (None, None, None)


def test_series_equal_a_grouping_of_the_peak_rows(spark, odd_dir):
    peaks = dashboard.peak_rates(spark, odd_dir).collect()
    expected = {}
    for r in peaks:
        expected.setdefault(r.instance_name, []).append(
            (r.ts, r.instance_id, r.rate, r.event_name, r.result))
    order = sorted(expected, key=lambda name: min((p[0], p[1]) for p in expected[name]))
    got = dashboard.peak_series(spark, odd_dir).collect()
    assert {r.instance_name for r in got} == set(expected)
    for r in got:
        points = [tuple(p) for p in r.points]
        assert points == sorted(expected[r.instance_name])
        assert r.point_count == len(points)
        assert r.series_order == order.index(r.instance_name) + 1
