"""Approximate summaries for large repositories.

The sketches here are mergeable aggregates: each task builds a sketch of
its rows and only sketches are shuffled, so the cost grows with the number
of groups, not with rows per group.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from oddsbook.sources.tables import Repository, open_repository

# HyperLogLog sketch size (log2 of buckets): about 0.8% relative error; in
# its exact-list and coupon-set modes small counts come out exact.
HLL_LG_K = 14
# Rank accuracy of the quantile sketch: relative rank error 1/accuracy.
QUANTILE_ACCURACY = 10_000
# Number of runner names in the heavy-hitter report.
HEAVY_TOP = 20


def _repo(spark: SparkSession, root) -> Repository:
    return root if isinstance(root, Repository) else open_repository(spark, root)


def approx_distinct_runner_names(spark: SparkSession, root) -> DataFrame:
    """Per market type: exact instance count and an HLL estimate of the
    number of distinct runner names."""
    inst = _repo(spark, root).instances()
    return inst.groupBy("market_type").agg(
        F.count(F.lit(1)).alias("instances"),
        F.hll_sketch_estimate(F.hll_sketch_agg("instance_name", HLL_LG_K)).alias("approx_names"))


def approx_rate_quantiles(spark: SparkSession, root) -> DataFrame:
    """Per market type: committed rate rows and approximate p50, p90, p99."""
    repo = _repo(spark, root)
    types = repo.instances().select("event_id", "instance_id", "market_type").dropDuplicates(
        ["event_id", "instance_id"])
    rates = repo.rates().select("event_id", "instance_id", "rate").join(
        types, ["event_id", "instance_id"])
    q = F.percentile_approx("rate", [0.5, 0.9, 0.99], QUANTILE_ACCURACY)
    return (rates.groupBy("market_type")
            .agg(F.count(F.lit(1)).alias("rate_rows"), q.alias("q"))
            .select("market_type", "rate_rows", F.col("q")[0].alias("p50"),
                    F.col("q")[1].alias("p90"), F.col("q")[2].alias("p99")))


def approx_heavy_runners(spark: SparkSession, root, top: int = HEAVY_TOP) -> DataFrame:
    """The runner names with the most committed rate rows.

    Rate rows are first counted per instance (a partial aggregation that
    shrinks the largest table to one row per instance before any join), so
    the per-name totals are exact at the cost of an approximate method; the
    top names come from a distributed top-k.
    """
    repo = _repo(spark, root)
    per_inst = repo.rates().groupBy("event_id", "instance_id").agg(F.count(F.lit(1)).alias("n"))
    names = (repo.instances().filter(F.col("instance_name").isNotNull())
             .select("event_id", "instance_id", "instance_name")
             .dropDuplicates(["event_id", "instance_id"]))
    totals = (per_inst.join(names, ["event_id", "instance_id"])
              .groupBy("instance_name").agg(F.sum("n").cast("long").alias("approx_rows")))
    return totals.orderBy(F.col("approx_rows").desc(), F.col("instance_name")).limit(top)
