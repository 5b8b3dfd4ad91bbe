"""Closed markets: emitted once, at any batch size, and then forgotten."""

import json
import os

from pyspark.sql import functions as F

from oddsbook.sources.tables import read_table
from oddsbook.streaming import closings
from tests.feeds import lines_frame
from tests.oracle import assert_same_rows


def change(pt, rates=(), status=None, runners=(), event="9"):
    """A made-up message of market 1.9."""
    body = {"id": "1.9", "rc": [{"id": i, "ltp": r} for i, r in rates]}
    if status:
        body["marketDefinition"] = {"eventId": event, "status": status,
                                    "runners": [{"id": i, "name": n, "status": s} for i, n, s in runners]}
    return json.dumps({"pt": pt, "mc": [body]})


FEED = {"9/1.9": [
    change(1000, [(1, 90.0)]),  # before any definition
    change(2000, [(1, 3.0)], "OPEN", [(1, "Ash", "ACTIVE"), (2, "Elm", "ACTIVE")]),
    change(3000, [(1, 5.0), (2, 500.0)]),
    change(9500, [(1, 5.0)], "CLOSED", [(1, "Oak", "LOSER")], event="8"),  # another event's definition
    change(9000, [(1, 5.0)], "SUSPENDED", [(1, "Oak", "ACTIVE"), (3, "Fir", "ACTIVE")]),
    change(9900, [(3, 7.0)], "CLOSED", [(1, "Oak", "WINNER"), (2, "Elm", "LOSER")]),
    change(10000, [(1, 8.0)], "CLOSED", [(1, "Oak", "LOSER")]),  # after the market closed
]}


def run_by_lines(spark, cuts):
    lines = lines_frame(spark, FEED)
    out = []
    state = spark.createDataFrame([], closings.STATE_SCHEMA)
    for first, last in zip(cuts, cuts[1:]):
        closed, state = closings.fold_closings(lines.filter(F.col("line_no").between(first + 1, last)), state)
        out += [tuple(r)[3:6] + (r.closed_at.second, r.peak_rate, r.peak_ts and r.peak_ts.second)
                for r in closed.collect()]
        left = [tuple(r) for r in state.collect()]
        state = spark.createDataFrame(left, closings.STATE_SCHEMA)
    return sorted(out), left


def test_any_cut_gives_the_same_rows_and_leaves_only_a_marker(spark):
    expected = [(1, "Ash", "WINNER", 9, 5.0, 3), (2, "Elm", "LOSER", 9, None, None)]
    for cuts in ([0, 7], [0, 1, 3, 5, 6, 7]):
        assert run_by_lines(spark, cuts) == (expected, [("9/1.9", "1.9", None, None, None)])


def test_stream_resumes_after_a_stop(spark, odd_dir, scratch):
    source, work = os.path.join(scratch, "src"), os.path.join(scratch, "work")
    lines = read_table(spark, odd_dir, "feed_lines")
    middle = lines.approxQuantile("line_no", [0.5], 0.0)[0]
    for part in (F.col("line_no") <= middle, F.col("line_no") > middle):
        lines.filter(part).coalesce(1).write.mode("append").parquet(os.path.join(source, "feed_lines"))
        got = closings.closed_markets_stream(spark, source, work)
    assert got.count()
    assert_same_rows(got, odd_dir, closings.CLOSED_MARKETS_STREAM_SQL)


def test_an_interrupted_batch_is_repeated_without_traces(spark, scratch, monkeypatch):
    source, work = os.path.join(scratch, "src"), os.path.join(scratch, "work")
    lines_frame(spark, FEED).coalesce(1).write.parquet(os.path.join(source, "feed_lines"))

    def stop(*_):
        raise RuntimeError("stopped before the commit")

    with monkeypatch.context() as patched:
        patched.setattr(closings, "commit_batch", stop)
        try:
            closings.closed_markets_stream(spark, source, work)
        except Exception as error:
            assert "stopped before the commit" in str(error)
    assert closings.closed_markets_stream(spark, source, work).count() == 2
