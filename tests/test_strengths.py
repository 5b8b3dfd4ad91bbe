"""Team strengths satisfy their equations, on real tables and on made-up teams."""

import os

from pyspark.sql import functions as F

from oddsbook.plans import strengths
from oddsbook.sources.tables import Repository


def largest_error(matches, found):
    """Largest relative error of a strength, from how far its equation is off."""
    found = {r.team.lower(): (r.strength, r.points) for r in found}
    won, slope = ({t: s / (s + 1) for t, (s, _) in found.items()}, {t: s / (s + 1) ** 2 for t, (s, _) in found.items()})
    for one, two in matches:
        a, b = found[one][0], found[two][0]
        for team, other in ((one, b), (two, a)):
            own = found[team][0]
            won[team] += own / (own + other)
            slope[team] += own * other / (own + other) ** 2
    return max(abs(won[t] - p - 0.5) / slope[t] for t, (_, p) in found.items())


def test_every_equation_holds(spark, data_dir):
    repo = Repository(spark, [os.path.join(data_dir, "sf0.1")])
    found = strengths.team_strengths(spark, repo).collect()
    matches = [(r.one.name, r.two.name) for r in strengths.decided_matches(repo).collect()]
    assert len(found) > 20 and sum(r.matches for r in found) == 2 * len(matches)
    assert largest_error(matches, found) < 2e-4


def test_which_markets_count(spark, scratch):
    markets = [  # (name, result) of every runner
        [("Alpha", "WINNER"), ("Beta", "LOSER"), ("The Draw", "LOSER")],
        [("ALPHA", "LOSER"), ("beta", "LOSER"), ("the draw", "WINNER")],
        [("Alpha", "WINNER"), ("alpha", "LOSER")],
        [("Alpha", "WINNER"), (None, "LOSER")],
        [("Alpha", "WINNER"), ("Beta", "WINNER")],
        [("Alpha", "WINNER"), ("Beta", "LOSER"), ("Gamma", "LOSER")],
        [("Delta", "LOSER"), ("Beta", "WINNER")]]
    rows = [("e", f"1.{m}_{i}", f"1.{m}", name, result, "Match_Odds", 1)
            for m, runners in enumerate(markets) for i, (name, result) in enumerate(runners)]
    repo = Repository(spark, [], write_root=scratch)
    assert strengths.team_strengths(spark, repo).count() == 0
    repo.append("match_event", spark.createDataFrame([("e", 1)], "event_id string, load_id bigint"))
    repo.append("market_instance", spark.createDataFrame(
        rows + rows[:2], "event_id string, instance_id string, market_id string, instance_name string, result string, "
        "market_type string, load_id bigint"))
    found = strengths.team_strengths(spark, repo).collect()
    assert {r.team: (r.matches, r.points) for r in found} == {"ALPHA": (2, 1.5), "Beta": (3, 1.5), "Delta": (1, 0.0)}
    assert largest_error([("alpha", "beta"), ("alpha", "beta"), ("delta", "beta")], found) < 1e-4
    swapped = repo.table("market_instance").withColumn("instance_id", F.reverse("instance_id"))
    other = Repository(spark, [], write_root=os.path.join(scratch, "swapped"))
    other.append("match_event", repo.events())
    other.append("market_instance", swapped)
    again = {r.team: r.strength for r in strengths.team_strengths(spark, other).collect()}
    assert all(abs(again[r.team] / r.strength - 1) < 1e-3 for r in found)
