"""Strengths of teams from who beat whom, comparable across leagues.

A team of strength ``s`` beats one of strength ``o`` with a chance of
``s / (s + o)``.  The strengths sought explain every team's points: over its
matches, and one more that it half wins against strength 1, the chances add up
to what it scored.  That extra match ties teams that never met to one scale, and
gives a team that never won a small strength instead of none.

These are the equations of a logistic regression without intercept in which a
match counts one team as 1 and the other as -1, so Spark's distributed solver
finds the strengths' logarithms.  Results between the same two teams are added
up first.  The driver holds one number per team.
"""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import StringIndexer
from pyspark.ml.linalg import Vectors, VectorUDT
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from oddsbook.plans.teams import DRAW
from oddsbook.sources.tables import Repository, open_repository

SCHEMA = "team string, matches bigint, points double, strength double"


def decided_matches(repo: Repository) -> DataFrame:
    """``(one, two, points)`` of every match-odds market with two teams and one
    winner: both teams as ``(name, spelling)`` and the points of the first,
    half a point for a draw.  Letter case does not matter in names."""
    runners = (repo.instances().filter(F.lower("market_type") == "match_odds")
               .select("event_id", "market_id", "instance_id", "instance_name", "result").distinct()
               .withColumn("name", F.lower("instance_name")))
    team = F.when(F.col("name") != DRAW.lower(), F.struct("name", F.col("instance_name").alias("spelling")))
    markets = runners.groupBy("event_id", "market_id").agg(
        F.min(team).alias("one"), F.max(team).alias("two"), F.count(team).alias("teams"),
        F.count_if(F.col("name").isNull()).alias("unnamed"), F.count_if(F.col("result") == "WINNER").alias("winners"),
        F.max(F.when(F.col("result") == "WINNER", F.col("name"))).alias("winner"))
    points = F.when(F.col("winner") == F.col("one.name"), 1.0).when(F.col("winner") == F.col("two.name"), 0.0).otherwise(0.5)
    return (markets.filter("teams = 2 and unnamed = 0 and winners = 1 and one.name != two.name")
            .select("one", "two", points.alias("points")))


def solve(pairs: DataFrame) -> DataFrame:
    """``(name, strength)`` from ``pairs(one, two, matches, points)``: the number
    of matches between two teams and the points of the first."""
    names = pairs.select(F.col("one").alias("name")).union(pairs.select("two")).distinct()
    indexer = StringIndexer(inputCol="name", outputCol="at").fit(names)
    labels = indexer.labels
    numbers = indexer.transform(names).select("name", F.col("at").cast("int").alias("at"))
    size = len(labels)
    vector = F.udf(lambda one, two: Vectors.sparse(size, sorted([(one, 1.0)] + ([(two, -1.0)] if two is not None else []))),
                   VectorUDT())
    played = (pairs.join(numbers.toDF("one", "a"), "one").join(numbers.toDF("two", "b"), "two")
              .select("a", "b", "points", (F.col("matches") - F.col("points")).alias("lost")))
    anchored = numbers.select(F.col("at").alias("a"), F.lit(None).cast("int").alias("b"), F.lit(0.5).alias("points"),
                              F.lit(0.5).alias("lost"))
    rows = (played.unionByName(anchored).withColumn("features", vector("a", "b"))
            .select("features", F.inline(F.array(
                F.struct(F.lit(1.0).alias("label"), F.col("points").cast("double").alias("weight")),
                F.struct(F.lit(0.0).alias("label"), F.col("lost").cast("double").alias("weight")))))
            .filter("weight > 0"))
    model = LogisticRegression(weightCol="weight", fitIntercept=False, standardization=False, maxIter=1000,
                               tol=1e-12).fit(rows)
    return pairs.sparkSession.createDataFrame(
        list(zip(labels, model.coefficients.toArray().tolist())), "name string, log_strength double").select(
        "name", F.exp("log_strength").alias("strength"))


def team_strengths(spark: SparkSession, root) -> DataFrame:
    """Every team with a decided match: its matches, points and strength."""
    repo = root if isinstance(root, Repository) else open_repository(spark, root)
    matches = decided_matches(repo)
    sides = matches.select("one.*", "points").union(matches.select("two.*", 1 - F.col("points")))
    teams = sides.groupBy("name").agg(F.min("spelling").alias("team"), F.count("*").alias("matches"),
                                      F.sum("points").alias("points"))
    pairs = matches.groupBy(F.col("one.name").alias("one"), F.col("two.name").alias("two")).agg(
        F.count("*").alias("matches"), F.sum("points").alias("points"))
    if pairs.isEmpty():
        return spark.createDataFrame([], SCHEMA)
    return teams.join(solve(pairs), "name").select("team", "matches", "points", "strength")
