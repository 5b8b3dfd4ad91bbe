"""The stored peak summary equals one computed afresh after every update."""

import pytest

from oddsbook.plans import peak_summary

# Made-up loads: event a is loaded again, b stays, c comes later, d goes.
RATES = [("a", "a1", 2.0, 1), ("a", "a2", 3.0, 1), ("a", "a1", 1.5, 2), ("a", "a1", 900.0, 2), ("b", "b1", 4.0, 1),
         ("c", "c1", 600.0, 3), ("d", "d1", 5.0, 1)]


def test_updates(spark, scratch, monkeypatch):
    rates = spark.createDataFrame(RATES, "event_id string, instance_id string, rate double, load_id bigint")

    def update(number, loads):
        events = spark.createDataFrame(list(loads.items()), "event_id string, load_id bigint")
        return {r.instance_id: tuple(r)[2:] for r in peak_summary.refresh(scratch, events, rates, number).collect()}

    assert update(1, {}) == {}
    first = update(1, {"a": 1, "b": 1, "d": 1, "empty": 1})
    assert first == {"a1": (2.0, 2.0, 1, 1), "a2": (3.0, 3.0, 1, 1), "b1": (4.0, 4.0, 1, 1), "d1": (5.0, 5.0, 1, 1)}
    assert update(2, {"a": 1, "b": 1, "d": 1, "empty": 1}) == first

    def stopped(*args):
        raise OSError("stopped")

    now = {"a": 2, "b": 1, "c": 3, "empty": 1}
    with monkeypatch.context() as patch:
        patch.setattr(peak_summary, "switch_version", stopped)
        with pytest.raises(OSError):
            update(3, now)
    assert {r.instance_id: tuple(r)[2:] for r in peak_summary.read_summary(spark, scratch).collect()} == first
    assert update(3, now) == {"a1": (900.0, 1.5, 2, 3), "b1": (4.0, 4.0, 1, 1), "c1": (600.0, None, 1, 3)}
