"""Team-level views: circles of opponents."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from oddsbook.operators.graph import connected_components
from oddsbook.sources.tables import Repository, open_repository

# Runner name of the draw in match-odds markets; not a team.
DRAW = "The Draw"


def _repo(spark: SparkSession, root) -> Repository:
    return root if isinstance(root, Repository) else open_repository(spark, root)


def opponent_components(spark: SparkSession, root) -> DataFrame:
    """Teams grouped into connected circles of opponents.

    Teams of one market are linked to that market's smallest team name (a
    star), which connects them exactly as linking every pair would, with one
    edge per team instead of one per pair.
    """
    inst = _repo(spark, root).instances().filter(
        (F.lower("market_type") == "match_odds") & F.col("instance_name").isNotNull()
        & (F.col("instance_name") != DRAW))
    runners = inst.select("market_id", F.col("instance_name").alias("team")).distinct()
    hubs = runners.groupBy("market_id").agg(F.min("team").alias("hub"))
    edges = (runners.join(hubs, "market_id")
             .select(F.col("team").alias("src"), F.col("hub").alias("dst")))
    nodes = runners.select(F.col("team").alias("node")).distinct()
    comps = connected_components(nodes, edges)
    sizes = comps.groupBy("component").agg(F.count(F.lit(1)).alias("component_size"))
    return (comps.join(sizes, "component")
            .select(F.col("node").alias("team"), "component", "component_size"))


# --- the answers as DuckDB statements ------------------------------------
# Components by a recursive walk over all pairs of teams in one market.

OPPONENT_COMPONENTS_SQL = f"""
WITH RECURSIVE teams AS (
    SELECT DISTINCT m.market_id, m.instance_name AS team
    FROM market_instance m
    WHERE EXISTS (SELECT 1 FROM match_event e WHERE e.event_id = m.event_id AND e.load_id = m.load_id)
      AND lower(m.market_type) = 'match_odds' AND m.instance_name IS NOT NULL
      AND m.instance_name <> '{DRAW}'
),
links AS (
    SELECT DISTINCT a.team AS src, b.team AS dst FROM teams a JOIN teams b USING (market_id)
),
reach(src, dst) AS (
    SELECT src, dst FROM links
    UNION
    SELECT r.src, l.dst FROM reach r JOIN links l ON l.src = r.dst
),
comp AS (SELECT src AS team, min(dst) AS component FROM reach GROUP BY src)
SELECT team, component, count(*) OVER (PARTITION BY component) AS component_size FROM comp
"""
