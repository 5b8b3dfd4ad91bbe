"""A stored summary of the highest rates, kept up to date load by load.

An update reads the rates of events that are new or were loaded again, and
copies the summary rows of all others: one row per instance instead of every
rate.  It writes a new version of the summary and switches readers to it when it
is complete, so an update that fails leaves the old one as it was.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from oddsbook.operators.peaks import DEFAULT_CAP
from oddsbook.session import stage
from oddsbook.sources.tables import VERSIONS, current_root, new_version, of_events, switch_version

PEAKS = ("event_id string, instance_id string, max_rate double, max_rate_capped double, tick_count bigint, "
         "refreshed_in int")
LOADS = "event_id string, load_id bigint, refreshed_in int"


def _stored(spark: SparkSession, folder: str, name: str, schema: str) -> DataFrame:
    root = current_root(folder)
    return spark.createDataFrame([], schema) if root == folder else spark.read.schema(schema).parquet(f"{root}/{name}")


def read_summary(spark: SparkSession, folder: str) -> DataFrame:
    """The summary as of the last complete update: the highest rate of every
    instance, the highest below the cap, its rate rows, and the update that last
    read its event."""
    return _stored(spark, folder, "peaks", PEAKS)


def refresh(folder: str, events: DataFrame, rates: DataFrame, update: int, cap: float = DEFAULT_CAP) -> DataFrame:
    """Bring the summary in ``folder`` up to date; return it.

    ``events(event_id, load_id)`` are the loads that count now, ``rates`` the
    repository's rate rows of any load, ``update`` the number of this update.
    Rows of events that are gone, and of instances that a new load lacks, go.  If
    no event has changed, nothing is written.
    """
    spark = events.sparkSession
    loads = _stored(spark, folder, "loads", LOADS)
    now = stage(events.select("event_id", "load_id").distinct().join(loads, ["event_id", "load_id"], "left"), "loads")
    changed = now.filter("refreshed_in is null").drop("refreshed_in")
    if changed.isEmpty() and now.count() == loads.count():
        return read_summary(spark, folder)
    fresh = (of_events(rates, changed).join(changed, ["event_id", "load_id"], "left_semi")
             .groupBy("event_id", "instance_id").agg(
                 F.max("rate").alias("max_rate"), F.max(F.when(F.col("rate") < cap, F.col("rate"))).alias("max_rate_capped"),
                 F.count("*").alias("tick_count"))
             .withColumn("refreshed_in", F.lit(update)))
    kept = read_summary(spark, folder).join(now.filter("refreshed_in is not null"), "event_id", "left_semi")
    version = new_version()
    target = os.path.join(folder, VERSIONS, version)
    kept.unionByName(fresh).write.parquet(f"{target}/peaks")
    now.withColumn("refreshed_in", F.coalesce("refreshed_in", F.lit(update))).write.parquet(f"{target}/loads")
    switch_version(folder, version)
    return read_summary(spark, folder)
