"""Dashboard jobs over the committed repository.

The picker lists teams; choosing a team lists the market types its matches
traded; choosing a market type shows, for every runner of those matches,
each tick at the runner's highest rate below the cap, split into one series
per runner name, with a caption per point.  All jobs read committed rows
only: instance and rate rows whose ``(event_id, load_id)`` has an event row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from oddsbook.functions.columns import (display_date, matches_team, outcome, rate_text,
                                        team_side)
from oddsbook.operators.peaks import DEFAULT_CAP, max_rates as _max_rates, rows_at_peak as _rows_at_peak
from oddsbook.operators.settlement import settle
from oddsbook.sources.tables import Repository, of_events, open_repository, read_table

# A team and market type used when a caller gives none: a club present at
# every scale of the sample repository, with an accented name.
DEFAULT_TEAM = "Éviver FC"
DEFAULT_MARKET_TYPE = "match_odds"
# A second club that has met DEFAULT_TEAM, for head-to-head listings.
DEFAULT_OPPONENT = "Dunvale"


def _repo(spark: SparkSession, root: str | Repository) -> Repository:
    return root if isinstance(root, Repository) else open_repository(spark, root)


def _is_match_odds(col: str = "market_type"):
    return F.lower(F.col(col)) == F.lit("match_odds")


def _picker_names(repo: Repository) -> DataFrame:
    """Distinct match-odds runner names, case folded (``_folded``), unsorted."""
    inst = repo.instances()
    return (inst.filter(_is_match_odds() & F.col("instance_name").isNotNull())
            .groupBy(F.lower("instance_name").alias("_folded"))
            .agg(F.min("instance_name").alias("instance_name")))


def team_names(spark: SparkSession, root) -> DataFrame:
    """Distinct runner names of match-odds markets, case folded, sorted."""
    names = _picker_names(_repo(spark, root))
    return names.orderBy("_folded", "instance_name").select("instance_name")


def team_events(spark: SparkSession, root, team: str = DEFAULT_TEAM) -> DataFrame:
    """Matches whose name starts or ends with the team, with its side."""
    ev = _repo(spark, root).events()
    return (ev.filter(matches_team("event_name", team))
            .select("event_id", "event_name", "event_date",
                    team_side("event_name", team).alias("side")))


def _team_event_rows(repo: Repository, team: str) -> DataFrame:
    return (repo.events().filter(matches_team("event_name", team))
            .select("event_id", "event_name", "event_date"))


def rate_history(spark: SparkSession, root, team: str = DEFAULT_TEAM) -> DataFrame:
    """Every committed tick of a team's matches with its runner and event."""
    repo = _repo(spark, root)
    events = _team_event_rows(repo, team)
    inst = repo.instances().select("event_id", "instance_id", "instance_name",
                                   "market_type", "result")
    return (of_events(repo.rates(), events)
            .join(inst, ["event_id", "instance_id"])
            .join(events, "event_id")
            .select("event_name", "event_date", "instance_name", "market_type", "result",
                    "instance_id", "rate", "ts"))


def team_market_types(spark: SparkSession, root, team: str = DEFAULT_TEAM) -> DataFrame:
    """Market types with at least one traded rate in the team's matches."""
    repo = _repo(spark, root)
    events = _team_event_rows(repo, team).select("event_id")
    inst = repo.instances().join(events, "event_id", "left_semi")
    traded = inst.join(of_events(repo.rates(), events).select("event_id", "instance_id"),
                       ["event_id", "instance_id"], "left_semi")
    return (traded.groupBy("market_type")
            .agg(F.min("instance_id").alias("first_instance_id"))
            .orderBy("first_instance_id"))


def peak_rates(spark: SparkSession, root, team: str = DEFAULT_TEAM,
               market_type: str = DEFAULT_MARKET_TYPE, cap: float = DEFAULT_CAP) -> DataFrame:
    """Flagship: every tick at each runner's highest rate below the cap.

    For the team's matches and the chosen market type (case ignored); ties
    all kept; ordered by time, then instance.
    """
    repo = _repo(spark, root)
    events = _team_event_rows(repo, team)
    inst = (repo.instances()
            .filter(F.lower("market_type") == F.lower(F.lit(market_type)))
            .join(events.select("event_id"), "event_id", "left_semi")
            .select("event_id", "instance_id", "instance_name", "market_type", "result"))
    rates = of_events(repo.rates(), events).join(
        inst.select("event_id", "instance_id"), ["event_id", "instance_id"], "left_semi")
    peaks = _rows_at_peak(rates.select("event_id", "instance_id", "rate", "ts"), cap)
    return (peaks.join(inst, ["event_id", "instance_id"])
            .join(events, "event_id")
            .select("event_name", "event_date", "instance_name", "market_type", "result",
                    "instance_id", "rate", "ts")
            .orderBy("ts", "instance_id"))


def peak_series(spark: SparkSession, root, team: str = DEFAULT_TEAM,
                market_type: str = DEFAULT_MARKET_TYPE, cap: float = DEFAULT_CAP) -> DataFrame:
    """Peak rows split into one time series per runner name (case kept).

    Series are numbered by their first point over one ordered window; it
    holds one row per runner name of one team's matches, so it stays small
    however large the repository grows.
    """
    peaks = peak_rates(spark, root, team, market_type, cap)
    point = F.struct("ts", "instance_id", "rate", "event_name", "result")
    series = peaks.groupBy("instance_name").agg(
        F.sort_array(F.collect_list(point)).alias("points"),
        F.min(F.struct("ts", "instance_id")).alias("_first"),
        F.count(F.lit(1)).alias("point_count"))
    order = Window.orderBy("_first")
    return series.select(
        "instance_name",
        F.row_number().over(order).cast("int").alias("series_order"),
        "point_count", "points")


def peak_captions(spark: SparkSession, root, team: str = DEFAULT_TEAM,
                  market_type: str = DEFAULT_MARKET_TYPE, cap: float = DEFAULT_CAP) -> DataFrame:
    """One readable sentence per peak row."""
    peaks = peak_rates(spark, root, team, market_type, cap)
    caption = F.concat(
        F.lit("Maximum Rate of "), rate_text("rate"),
        F.lit(" was given during : "), F.col("event_name"),
        F.lit(" that happened on "), display_date("event_date"),
        F.lit(" for a "), outcome("result"), F.lit(" cause"))
    return peaks.select("instance_id", "ts", "rate", caption.alias("caption"))


def peak_rates_all_teams(spark: SparkSession, root, cap: float = DEFAULT_CAP) -> DataFrame:
    """The flagship answer for every team of the picker at once.

    Peaks are computed once per instance; each team is then matched to the
    events whose name starts or ends with it.  Team names and event names
    are both bounded by the number of events, and the match is an equi-join
    on every prefix and suffix of the (lower-cased) event name, so no team x
    event cross product is formed.
    """
    repo = _repo(spark, root)
    teams = _picker_names(repo).select(
        F.col("instance_name").alias("team"), F.col("_folded").alias("needle"))
    events = repo.events().select("event_id", F.lower("event_name").alias("name"))
    # Every prefix and suffix of each event name, the empty one included
    # (an empty team name starts every name), as join keys.
    lengths = F.sequence(F.lit(0), F.length("name"))
    affixes = events.select(
        "event_id", "name", F.explode(lengths).alias("k")
    ).select("event_id", F.array_distinct(F.array(
        F.expr("substring(name, 1, k)"), F.expr("right(name, k)"))).alias("parts"))
    affixes = affixes.select("event_id", F.explode("parts").alias("needle")).distinct()
    team_events_df = affixes.join(teams, "needle").select("team", "event_id").distinct()
    inst = repo.instances().select("event_id", "instance_id", "market_type", "result")
    peaks = _rows_at_peak(repo.rates().select("event_id", "instance_id", "rate", "ts"), cap)
    peaks = peaks.join(inst, ["event_id", "instance_id"])
    return (peaks.join(team_events_df, "event_id")
            .select("team", "event_id", "instance_id", "market_type", "result", "rate", "ts"))


def max_rates(spark: SparkSession, root, cap: float = DEFAULT_CAP) -> DataFrame:
    """Highest committed rate per instance, uncapped and below the cap."""
    return _max_rates(_repo(spark, root).rates(), cap)


def rows_at_peak(spark: SparkSession, root, cap: float = DEFAULT_CAP) -> DataFrame:
    """Every committed rate row at its instance's peak below the cap."""
    repo = _repo(spark, root)
    inst = repo.instances().select("event_id", "instance_id", "market_type", "result")
    peaks = _rows_at_peak(repo.rates().select("event_id", "instance_id", "rate", "ts"), cap)
    return (peaks.join(inst, ["event_id", "instance_id"])
            .select("instance_id", "event_id", "market_type", "result", "rate", "ts"))


def head_to_head(spark: SparkSession, root, team_a: str = DEFAULT_TEAM,
                 team_b: str = DEFAULT_OPPONENT) -> DataFrame:
    """Matches between two teams with date and match-odds winner."""
    repo = _repo(spark, root)
    name = F.lower("event_name")
    pair = (name == F.lower(F.lit(f"{team_a} v {team_b}"))) | (
        name == F.lower(F.lit(f"{team_b} v {team_a}")))
    events = repo.events().filter(pair).select("event_id", "event_name", "event_date")
    winners = (repo.instances()
               .filter(_is_match_odds() & (F.col("result") == "WINNER"))
               .join(events.select("event_id"), "event_id", "left_semi")
               .groupBy("event_id").agg(F.min("instance_name").alias("winner")))
    return (events.join(winners, "event_id", "left")
            .select("event_id", "event_name", "event_date", "winner")
            .orderBy("event_date", "event_id"))


def settle_bets(spark: SparkSession, root) -> DataFrame:
    """Settle every bet against its committed runner's result."""
    repo = _repo(spark, root)
    bets = read_table(spark, root, "bets").select("bet_id", "instance_id", "stake", "rate")
    return settle(bets, repo.instances())


def committed_instances(spark: SparkSession, root) -> DataFrame:
    """Committed instance rows with their committed rate counts."""
    repo = _repo(spark, root)
    counts = (repo.rates().groupBy("instance_id", "event_id", "load_id")
              .agg(F.count(F.lit(1)).alias("rate_count")))
    inst = repo.instances()
    return (inst.join(counts, ["instance_id", "event_id", "load_id"], "left")
            .withColumn("rate_count", F.coalesce("rate_count", F.lit(0)).cast("long"))
            .select(*inst.columns, "rate_count"))


def failed_load_leftovers(spark: SparkSession, root) -> DataFrame:
    """Instance and rate rows whose load never wrote its event row."""
    repo = _repo(spark, root)
    events = repo.events()
    inst = (repo.table("market_instance").groupBy("event_id", "load_id")
            .agg(F.count(F.lit(1)).alias("instance_rows")))
    rates = (repo.table("instance_rate").groupBy("event_id", "load_id")
             .agg(F.count(F.lit(1)).alias("rate_rows")))
    loads = inst.join(rates, ["event_id", "load_id"], "full")
    orphaned = loads.join(events.select("event_id", "load_id"), ["event_id", "load_id"], "left_anti")
    committed_events = events.select("event_id").distinct().withColumn("committed", F.lit(True))
    return (orphaned.join(committed_events, "event_id", "left")
            .select("event_id", "load_id",
                    F.coalesce("instance_rows", F.lit(0)).cast("long").alias("instance_rows"),
                    F.coalesce("rate_rows", F.lit(0)).cast("long").alias("rate_rows"),
                    F.coalesce("committed", F.lit(False)).alias("committed")))


# --- the answers as DuckDB statements ------------------------------------
# The same answers written directly over the three repository tables, with
# the default parameters above.

def _sql_text(value: str) -> str:
    return "'" + value.replace("'", "''") + "'"


COMMITTED_CTE = """
WITH mi AS (
    SELECT m.* FROM market_instance m
    WHERE EXISTS (SELECT 1 FROM match_event e WHERE e.event_id = m.event_id AND e.load_id = m.load_id)
),
ir AS (
    SELECT r.* FROM instance_rate r
    WHERE EXISTS (SELECT 1 FROM match_event e WHERE e.event_id = r.event_id AND e.load_id = r.load_id)
)
"""

_TEAM = _sql_text(DEFAULT_TEAM)
_TEAM_MATCH = (f"(starts_with(lower(event_name), lower({_TEAM})) "
               f"OR ends_with(lower(event_name), lower({_TEAM})))")

TEAM_NAMES_SQL = COMMITTED_CTE + """
SELECT min(instance_name) AS instance_name FROM mi
WHERE lower(market_type) = 'match_odds' AND instance_name IS NOT NULL
GROUP BY lower(instance_name)
"""

TEAM_EVENTS_SQL = f"""
SELECT event_id, event_name, event_date,
       CASE WHEN starts_with(lower(event_name), lower({_TEAM}))
                 AND ends_with(lower(event_name), lower({_TEAM})) THEN 'both'
            WHEN starts_with(lower(event_name), lower({_TEAM})) THEN 'home'
            ELSE 'away' END AS side
FROM match_event WHERE {_TEAM_MATCH}
"""

RATE_HISTORY_SQL = COMMITTED_CTE + f"""
SELECT e.event_name, e.event_date, mi.instance_name, mi.market_type, mi.result,
       ir.instance_id, ir.rate, ir.ts
FROM (SELECT * FROM match_event WHERE {_TEAM_MATCH}) e
JOIN mi ON mi.event_id = e.event_id
JOIN ir ON ir.instance_id = mi.instance_id AND ir.event_id = mi.event_id
"""

TEAM_MARKET_TYPES_SQL = COMMITTED_CTE + f"""
SELECT market_type, min(instance_id) AS first_instance_id
FROM mi
WHERE event_id IN (SELECT event_id FROM match_event WHERE {_TEAM_MATCH})
  AND EXISTS (SELECT 1 FROM ir WHERE ir.instance_id = mi.instance_id AND ir.event_id = mi.event_id)
GROUP BY market_type
"""

PEAK_RATES_SQL = COMMITTED_CTE + f"""
, hist AS (
    SELECT e.event_name, e.event_date, mi.instance_name, mi.market_type, mi.result,
           ir.instance_id, ir.rate, ir.ts
    FROM (SELECT * FROM match_event WHERE {_TEAM_MATCH}) e
    JOIN mi ON mi.event_id = e.event_id
    JOIN ir ON ir.instance_id = mi.instance_id AND ir.event_id = mi.event_id
    WHERE lower(mi.market_type) = lower({_sql_text(DEFAULT_MARKET_TYPE)}) AND ir.rate < {DEFAULT_CAP}
)
SELECT h.* FROM hist h
JOIN (SELECT instance_id, max(rate) AS peak FROM hist GROUP BY instance_id) p
  ON p.instance_id = h.instance_id AND h.rate = p.peak
"""

PEAK_CAPTIONS_SQL = PEAK_RATES_SQL.replace("SELECT h.* FROM hist h", """
SELECT h.instance_id, h.ts, h.rate,
       'Maximum Rate of ' || CAST(h.rate AS VARCHAR) || ' was given during : ' || h.event_name
       || ' that happened on ' || strftime(h.event_date, '%d %B, %Y') || ' for a '
       || CASE WHEN h.result = 'WINNER' THEN 'winning' ELSE 'losing' END || ' cause' AS caption
FROM hist h""")

MAX_RATES_SQL = COMMITTED_CTE + f"""
SELECT instance_id, max(rate) AS max_rate,
       max(rate) FILTER (WHERE rate < {DEFAULT_CAP}) AS max_rate_capped,
       count(*) AS tick_count
FROM ir GROUP BY instance_id
"""

ROWS_AT_PEAK_SQL = COMMITTED_CTE + f"""
SELECT ir.instance_id, ir.event_id, mi.market_type, mi.result, ir.rate, ir.ts
FROM ir
JOIN mi ON mi.instance_id = ir.instance_id AND mi.event_id = ir.event_id
JOIN (SELECT instance_id, max(rate) AS peak FROM ir WHERE rate < {DEFAULT_CAP} GROUP BY instance_id) p
  ON p.instance_id = ir.instance_id AND ir.rate = p.peak
"""

PEAK_RATES_ALL_TEAMS_SQL = COMMITTED_CTE + f"""
, teams AS (
    SELECT min(instance_name) AS team FROM mi
    WHERE lower(market_type) = 'match_odds' AND instance_name IS NOT NULL
    GROUP BY lower(instance_name)
),
team_events AS (
    SELECT t.team, e.event_id FROM teams t JOIN match_event e
      ON starts_with(lower(e.event_name), lower(t.team)) OR ends_with(lower(e.event_name), lower(t.team))
),
peaks AS (
    SELECT ir.instance_id, ir.event_id, mi.market_type, mi.result, ir.rate, ir.ts
    FROM ir
    JOIN mi ON mi.instance_id = ir.instance_id AND mi.event_id = ir.event_id
    JOIN (SELECT instance_id, max(rate) AS peak FROM ir WHERE rate < {DEFAULT_CAP} GROUP BY instance_id) p
      ON p.instance_id = ir.instance_id AND ir.rate = p.peak
)
SELECT te.team, p.event_id, p.instance_id, p.market_type, p.result, p.rate, p.ts
FROM peaks p JOIN team_events te ON te.event_id = p.event_id
"""

HEAD_TO_HEAD_SQL = COMMITTED_CTE + f"""
SELECT e.event_id, e.event_name, e.event_date,
       (SELECT min(instance_name) FROM mi
        WHERE mi.event_id = e.event_id AND lower(mi.market_type) = 'match_odds'
          AND mi.result = 'WINNER') AS winner
FROM match_event e
WHERE lower(e.event_name) IN (lower({_sql_text(DEFAULT_TEAM + ' v ' + DEFAULT_OPPONENT)}),
                              lower({_sql_text(DEFAULT_OPPONENT + ' v ' + DEFAULT_TEAM)}))
"""

SETTLE_BETS_SQL = COMMITTED_CTE + """
, res AS (SELECT instance_id, min(result) AS result FROM mi GROUP BY instance_id)
SELECT b.bet_id, b.instance_id, b.stake, b.rate, res.result,
       CAST(CASE WHEN res.result = 'WINNER' THEN b.stake * b.rate
                 WHEN res.result = 'LOSER' THEN 0 END AS DECIMAL(29, 4)) AS payout,
       CAST(CASE WHEN res.result = 'WINNER' THEN b.stake * b.rate - b.stake
                 WHEN res.result = 'LOSER' THEN -b.stake END AS DECIMAL(30, 4)) AS profit
FROM bets b LEFT JOIN res USING (instance_id)
"""

COMMITTED_INSTANCES_SQL = COMMITTED_CTE + """
SELECT mi.*, (SELECT count(*) FROM ir WHERE ir.instance_id = mi.instance_id
              AND ir.event_id = mi.event_id AND ir.load_id = mi.load_id) AS rate_count
FROM mi
"""

FAILED_LOAD_LEFTOVERS_SQL = """
WITH loads AS (
    SELECT event_id, load_id FROM market_instance
    UNION SELECT event_id, load_id FROM instance_rate
)
SELECT l.event_id, l.load_id,
       (SELECT count(*) FROM market_instance m WHERE m.event_id = l.event_id AND m.load_id = l.load_id) AS instance_rows,
       (SELECT count(*) FROM instance_rate r WHERE r.event_id = l.event_id AND r.load_id = l.load_id) AS rate_rows,
       EXISTS (SELECT 1 FROM match_event e WHERE e.event_id = l.event_id) AS committed
FROM loads l
WHERE NOT EXISTS (SELECT 1 FROM match_event e WHERE e.event_id = l.event_id AND e.load_id = l.load_id)
"""
