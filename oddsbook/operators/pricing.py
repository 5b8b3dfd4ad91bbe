"""Rates at chosen moments: at the scheduled start, as of a time, per minute.

"The rate at a second" is the lowest of the rates traded in that second, so
each pick is one mergeable aggregate over a struct: ``max(struct(ts, -rate))``
is the latest second with its lowest rate, ``min(struct(ts, rate))`` the
earliest.  Partial aggregation runs before the shuffle, so an instance with
very many ticks costs no more than any other.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from oddsbook.functions.columns import epoch_ntz


def latest_lowest(ts: str = "ts", rate: str = "rate") -> Column:
    """Aggregate: struct(ts, neg_rate) of the latest second, lowest rate."""
    return F.max(F.struct(F.col(ts).alias("ts"), (-F.col(rate)).alias("neg_rate")))


def earliest_lowest(ts: str = "ts", rate: str = "rate") -> Column:
    """Aggregate: struct(ts, rate) of the earliest second, lowest rate."""
    return F.min(F.struct(F.col(ts).alias("ts"), F.col(rate).alias("rate")))


def pre_start_rates(rates: DataFrame, instances: DataFrame) -> DataFrame:
    """Per instance, over rate rows not after its market_time: first and
    start (last pre-start) rates and the number of such rows.

    Columns: event_id, instance_id, first_rate, start_rate, start_ts,
    pre_ticks.  Instances without market_time or without such rows are
    absent.
    """
    times = (instances.filter(F.col("market_time").isNotNull())
             .select("event_id", "instance_id", "market_time")
             .dropDuplicates(["event_id", "instance_id"]))
    pre = (rates.join(times, ["event_id", "instance_id"])
           .filter(F.col("ts") <= F.col("market_time")))
    agg = pre.groupBy("event_id", "instance_id").agg(
        earliest_lowest().alias("_first"),
        latest_lowest().alias("_last"),
        F.count(F.lit(1)).alias("pre_ticks"))
    return agg.select(
        "event_id", "instance_id",
        F.col("_first.rate").alias("first_rate"),
        (-F.col("_last.neg_rate")).alias("start_rate"),
        F.col("_last.ts").alias("start_ts"),
        "pre_ticks")


def rates_as_of(rates: DataFrame, at) -> DataFrame:
    """Latest second at or before ``at`` per instance, with its lowest rate."""
    at_col = F.lit(at).cast("timestamp_ntz") if not isinstance(at, Column) else at
    agg = (rates.filter(F.col("ts") <= at_col)
           .groupBy("event_id", "instance_id")
           .agg(latest_lowest().alias("_last")))
    return agg.select("event_id", "instance_id",
                      F.col("_last.ts").alias("as_of_ts"),
                      (-F.col("_last.neg_rate")).alias("rate"))


def minute_bars(rates: DataFrame) -> DataFrame:
    """Open, high, low, close and count per instance and minute."""
    minute = truncate_to_minute("ts")
    agg = (rates.withColumn("minute", minute)
           .groupBy("instance_id", "minute")
           .agg(earliest_lowest().alias("_open"),
                F.max("rate").alias("high"),
                F.min("rate").alias("low"),
                latest_lowest().alias("_close"),
                F.count(F.lit(1)).alias("tick_count")))
    return agg.select("instance_id", "minute",
                      F.col("_open.rate").alias("open"), "high", "low",
                      (-F.col("_close.neg_rate")).alias("close"), "tick_count")


def truncate_to_minute(ts: str) -> Column:
    """A zone-less timestamp truncated to its minute, without a time zone."""
    minutes = F.floor(F.timestamp_diff("SECOND", epoch_ntz(), F.col(ts)) / F.lit(60)).cast("long")
    return F.timestamp_add("MINUTE", minutes, epoch_ntz())
