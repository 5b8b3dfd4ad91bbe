"""Fold an event folder's replay into repository rows.

Every step is an aggregate over the replay key or an equi-join, so the work
is partitioned by ``(event_id, instance_id)`` rather than by event folder:

* event header  -- first counting definition of the folder (``min_by``);
* instance      -- first attributes, last status, first and last definition
                   time per runner (one aggregation);
* admission     -- a tick counts if its runner's first counting definition
                   comes strictly earlier in replay order (an equi-join on
                   the instance key, then a comparison of replay keys);
* rates         -- distinct ``(event_id, instance_id, ts, rate)`` of
                   admitted ticks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from oddsbook.functions.columns import epoch_ms_to_second, iso_to_utc_second
from oddsbook.session import task_count


def message_counts(messages: DataFrame) -> DataFrame:
    """Messages per folder, repeats included: ``event_id, message_count``."""
    return messages.groupBy("event_id").agg(F.count(F.lit(1)).alias("message_count"))


def event_headers(defs: DataFrame, counts: DataFrame) -> DataFrame:
    """One event row per folder with a counting definition.

    Name, country ('' if absent), regulators and date come from the first
    counting definition in replay order; later ones never change them.
    """
    counting = defs.filter("counting").withColumn(
        "replay_key", F.struct("pt", "file", "line_no", "mc_pos"))
    first = counting.groupBy("event_id").agg(F.min_by(F.struct(
        "event_name",
        F.coalesce(F.col("country_code"), F.lit("")).alias("country_code"),
        "regulators",
        "open_date",
    ), "replay_key").alias("h"))
    return (first.join(counts, "event_id", "left")
            .select(
                "event_id",
                F.col("h.event_name").alias("event_name"),
                iso_to_utc_second(F.col("h.open_date")).alias("event_date"),
                F.col("h.country_code").alias("country_code"),
                F.col("h.regulators").alias("regulators"),
                F.coalesce(F.col("message_count"), F.lit(0)).cast("long").alias("message_count"),
            ))


def instance_states(entries: DataFrame) -> DataFrame:
    """Per ``(event_id, instance_id)`` of counting definitions: first
    attributes, last status and definition span (``first_def_key`` is the
    replay key of the first listing, used for tick admission)."""
    counting = entries.filter(F.col("counting") & F.col("instance_id").isNotNull())
    return counting.groupBy("event_id", "instance_id").agg(
        F.min_by(F.struct(
            "market_id", "runner_id", "event_type_id", "betting_type", "market_type",
            "market_time_text", F.col("runner_name").alias("instance_name"),
        ), "replay_key").alias("first"),
        F.max_by("status", "replay_key").alias("result"),
        F.min("replay_key").alias("first_def_key"),
        F.min("pt").alias("first_def_pt"),
        F.max("pt").alias("last_def_pt"),
    )


def admit_ticks(ticks: DataFrame, states: DataFrame) -> DataFrame:
    """Mark each tick ``admitted`` or not.

    The runner's first counting definition must come strictly earlier in
    replay order.  One left join on the instance key serves both the
    admitted ticks and the orphans.  Both sides are dealt out by that key to as
    many tasks as the ticks need, so what a task sorts does not grow with the feed.
    """
    key = ["event_id", "instance_id"]
    tasks = task_count(ticks)
    first_defs = states.select(*key, "first_def_key").repartition(tasks, *key)
    joined = ticks.repartition(tasks, *key).join(first_defs, key, "left")
    admitted = F.coalesce(F.col("first_def_key") < F.col("replay_key"), F.lit(False))
    return joined.withColumn("admitted", admitted).drop("first_def_key")


def instance_rates(marked_ticks: DataFrame) -> DataFrame:
    """Distinct per-second rate rows of admitted ticks."""
    return (marked_ticks.filter("admitted")
            .select("event_id", "instance_id", "ts", "rate")
            .dropDuplicates(["event_id", "instance_id", "ts", "rate"]))


def orphan_ticks(marked_ticks: DataFrame) -> DataFrame:
    """Ticks that were not admitted, repeats kept."""
    return (marked_ticks.filter(~F.col("admitted"))
            .select("event_id", "path", "line_no", "rc_pos", "instance_id", "pt", "rate"))


def tick_spans(marked_ticks: DataFrame) -> DataFrame:
    """First and last admitted tick time per instance."""
    return (marked_ticks.filter("admitted")
            .groupBy("event_id", "instance_id")
            .agg(F.min("pt").alias("first_tick_pt"), F.max("pt").alias("last_tick_pt")))


def market_instances(states: DataFrame, spans: DataFrame, events: DataFrame) -> DataFrame:
    """Repository instance rows: attributes, result, spans and event date."""
    dates = events.select("event_id", "event_date")
    return (states.join(spans, ["event_id", "instance_id"], "left")
            .join(dates, "event_id", "left")
            .select(
                "instance_id", "event_id",
                F.col("first.market_id").alias("market_id"),
                F.col("first.runner_id").alias("runner_id"),
                F.col("first.event_type_id").alias("event_type_id"),
                F.col("first.betting_type").alias("betting_type"),
                F.col("first.market_type").alias("market_type"),
                iso_to_utc_second(F.col("first.market_time_text")).alias("market_time"),
                epoch_ms_to_second("first_def_pt").alias("start_time"),
                epoch_ms_to_second("last_def_pt").alias("end_time"),
                epoch_ms_to_second("first_tick_pt").alias("first_tick_time"),
                epoch_ms_to_second("last_tick_pt").alias("last_tick_time"),
                F.col("first.instance_name").alias("instance_name"),
                "result",
                "event_date",
            ))
