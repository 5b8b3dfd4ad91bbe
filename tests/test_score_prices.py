"""Both markets' rates of one made-up match, worked out by hand."""

from datetime import datetime

from oddsbook.plans import score_prices
from oddsbook.sources.tables import Repository

START = datetime(2020, 1, 1)


def test_outcomes_of_one_match(spark, monkeypatch):
    names = {"1.1": ["ASH ", "elm", "The Draw", "elm"], "1.2": ["1 - 0", "10 - 9", "0 - 0", "Any Other Away Win", "0 - 1", None]}
    rates = {"1.1": [2.0, 3.0, 4.0, 5.0], "1.2": [4.0, 4.0, 5.0, None, 8.0, 9.0]}
    instances = spark.createDataFrame(
        [("9", m, f"{m}_{i}", {"1.1": "MATCH_ODDS", "1.2": "correct_score"}[m], n, START)
         for m, own in names.items() for i, n in enumerate(own)],
        "event_id string, market_id string, instance_id string, market_type string, instance_name string, "
        "market_time timestamp_ntz")
    ticks = spark.createDataFrame([("9", f"{m}_{i}", START, r) for m, own in rates.items() for i, r in enumerate(own) if r],
                                  "event_id string, instance_id string, ts timestamp_ntz, rate double")
    monkeypatch.setattr(Repository, "instances", lambda _: instances)
    monkeypatch.setattr(Repository, "rates", lambda _: ticks)
    monkeypatch.setattr(Repository, "events", lambda _: spark.createDataFrame(
        [("9", "Ash V Elm")], "event_id string, event_name string"))
    got = {r.outcome: tuple(r)[4:] for r in score_prices.compare_scores(Repository(spark)).collect()}
    assert got == {"home": (2.0, 2.0, 1, 1.0), "draw": (4.0, 5.0, 1, 1.25), "away": (None, 8.0, 2, None)}
