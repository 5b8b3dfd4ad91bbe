"""The same outcome at two prices: match odds against correct scores."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from oddsbook.operators.pricing import pre_start_rates
from oddsbook.plans.dashboard import COMMITTED_CTE
from oddsbook.sources.tables import Repository, open_repository

OUTCOMES = ("home", "draw", "away")
SCORE = r"^([0-9]+) - ([0-9]+)$"


def _name(name: str | Column) -> Column:
    return F.trim(F.lower(name))


def _score_outcome(name: Column) -> Column:
    """The outcome that a correct-score runner stands for, or null."""
    home, away = (F.regexp_extract(name, SCORE, i).try_cast("bigint") for i in (1, 2))
    return (F.when(home > away, "home").when(home == away, "draw").when(home < away, "away")
            .when(name == "any other home win", "home").when(name == "any other draw", "draw")
            .when(name == "any other away win", "away"))


def compare_scores(repo: Repository) -> DataFrame:
    """Each outcome's rate in both markets at the scheduled start.

    One row per event, pair of its match-odds and correct-score markets, and
    outcome.  ``correct_score_rate`` is what backing all of the outcome's
    priced scores returns per unit staked; ``missing_scores`` counts its scores
    without a rate and the market's runners that fit no outcome.  A match-odds
    rate is null unless exactly one runner fits the outcome.
    """
    runners = (repo.instances().filter(F.lower("market_type").isin("match_odds", "correct_score"))
               .select("event_id", "market_id", "instance_id", "market_time", F.lower("market_type").alias("type"),
                       _name("instance_name").alias("name")).dropDuplicates(["event_id", "instance_id"]))
    priced = runners.join(pre_start_rates(repo.rates(), runners).select("event_id", "instance_id", "start_rate"),
                          ["event_id", "instance_id"], "left")
    event = F.lower("event_name")
    cut = F.instr(event, " v ")
    teams = repo.events().select(
        "event_id", F.when(cut > 0, F.trim(F.substring(event, F.lit(1), cut - 1))).alias("home"), F.lit("the draw").alias("draw"),
        F.when(cut > 0, F.trim(F.substring(event, cut + 3, F.length(event)))).alias("away"))

    matches = priced.filter("type = 'match_odds'").join(teams, "event_id").groupBy(
        "event_id", F.col("market_id").alias("match_odds_market_id")).agg(*[
            F.when(F.count_if(F.col("name") == F.col(o)) == 1,
                   F.max(F.when(F.col("name") == F.col(o), F.col("start_rate")))).alias(f"match_{o}") for o in OUTCOMES])
    outcome = F.col("outcome")
    scores = (priced.filter("type = 'correct_score'").withColumn("outcome", _score_outcome(F.col("name")))
              .groupBy("event_id", F.col("market_id").alias("correct_score_market_id")).agg(*[c for o in OUTCOMES for c in (
                  (1 / F.sum(F.when(outcome == o, 1 / F.col("start_rate")))).alias(f"score_{o}"),
                  F.count_if(outcome.isNull() | ((outcome == o) & F.col("start_rate").isNull())).alias(f"missing_{o}"))]))
    rows = matches.join(scores, "event_id").select(
        "event_id", "match_odds_market_id", "correct_score_market_id", F.inline(F.array(*[F.struct(
            F.lit(o).alias("outcome"), F.col(f"match_{o}").alias("match_odds_rate"),
            F.col(f"score_{o}").alias("correct_score_rate"), F.col(f"missing_{o}").alias("missing_scores"))
            for o in OUTCOMES])))
    return rows.withColumn("rate_ratio", F.col("correct_score_rate") / F.col("match_odds_rate"))


def correct_score_consistency(spark: SparkSession, root: str) -> DataFrame:
    """Where the repository's markets offered one outcome at two different rates."""
    return compare_scores(open_repository(spark, root))


# --- the answer as a DuckDB statement ------------------------------------

CORRECT_SCORE_CONSISTENCY_SQL = COMMITTED_CTE + r"""
, runners AS (
    SELECT DISTINCT event_id, market_id, instance_id, lower(market_type) AS type, trim(lower(instance_name)) AS name,
           (SELECT arg_max(r.low, r.ts) FROM (
                SELECT ts, min(rate) AS low FROM ir
                WHERE ir.event_id = mi.event_id AND ir.instance_id = mi.instance_id AND ir.ts <= mi.market_time
                GROUP BY ts) r) AS rate
    FROM mi WHERE lower(market_type) IN ('match_odds', 'correct_score')
),
scores AS (
    SELECT *, CASE WHEN regexp_full_match(name, '[0-9]+ - [0-9]+') THEN
                  CASE sign(CAST(split_part(name, ' - ', 1) AS BIGINT) - CAST(split_part(name, ' - ', 2) AS BIGINT))
                      WHEN 1 THEN 'home' WHEN 0 THEN 'draw' ELSE 'away' END
              WHEN name = 'any other home win' THEN 'home' WHEN name = 'any other draw' THEN 'draw'
              WHEN name = 'any other away win' THEN 'away' END AS fits
    FROM runners WHERE type = 'correct_score'
),
outcomes AS (
    SELECT event_id, 'home' AS outcome, trim(regexp_extract(lower(event_name), '^(.*?) v (.*)$', 1)) AS name FROM match_event
    UNION ALL SELECT event_id, 'draw', 'the draw' FROM match_event
    UNION ALL SELECT event_id, 'away', trim(regexp_extract(lower(event_name), '^(.*?) v (.*)$', 2)) FROM match_event
),
match_side AS (
    SELECT m.event_id, m.market_id, o.outcome,
           CASE WHEN count(*) FILTER (m.name = o.name) = 1 THEN max(m.rate) FILTER (m.name = o.name) END AS rate
    FROM runners m JOIN outcomes o USING (event_id) WHERE m.type = 'match_odds' GROUP BY ALL
),
score_side AS (
    SELECT s.event_id, s.market_id, o.outcome, 1 / sum(1 / s.rate) FILTER (s.fits = o.outcome) AS rate,
           count(*) FILTER (s.fits IS NULL OR (s.fits = o.outcome AND s.rate IS NULL)) AS missing
    FROM scores s JOIN outcomes o USING (event_id) GROUP BY ALL
)
SELECT m.event_id, m.market_id AS match_odds_market_id, s.market_id AS correct_score_market_id, outcome,
       m.rate AS match_odds_rate, s.rate AS correct_score_rate, s.missing AS missing_scores,
       s.rate / m.rate AS rate_ratio
FROM match_side m JOIN score_side s USING (event_id, outcome)
"""
