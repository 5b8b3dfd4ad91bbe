"""Physical plans have the shape the jobs rely on at scale."""

import pytest

from pyspark.sql import functions as F

from oddsbook import session
from oddsbook.operators import normalize
from oddsbook.plans import dashboard, ingest


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_peaks_are_limited_before_the_shuffle(spark, sf001):
    df = dashboard.peak_rates(spark, sf001)
    df.collect()
    text = df._jdf.queryExecution().executedPlan().toString()
    assert "WindowGroupLimit" in text
    optimized = df._jdf.queryExecution().optimizedPlan().toString()
    assert "WindowGroupLimit" in optimized


def test_cap_and_columns_reach_the_scan(spark, sf001):
    df = dashboard.peak_rates(spark, sf001)
    text = plan_text(df)
    assert "LessThan(rate,500.0)" in text
    # The rate scan reads only the columns the job uses.
    assert "ReadSchema: struct<instance_id:string,event_id:string,ts:timestamp_ntz,rate:double,load_id:bigint>" in df._jdf.queryExecution().explainString(
        spark._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted"))


def test_rate_dedupe_reuses_the_join_partitioning(spark, sf001):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        text = plan_text(ingest.ingest_instance_rates(spark, sf001))
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    # The distinct rate rows are grouped right above the join: its
    # partitioning on (event_id, instance_id) is reused, with no exchange.
    above_join = text.split("SortMergeJoin")[0]
    assert "HashAggregate" in above_join
    assert "Exchange" not in above_join


def test_tasks_of_the_rate_dedupe_do_not_grow_with_the_ticks(spark, monkeypatch):
    monkeypatch.setattr(session, "TASK_ROWS", 1000)
    event, runner = F.format_string("e%d", F.col("id") % 9), F.format_string("1.1_%d", F.col("id") % 900)
    ticks = spark.range(18_000).select(
        event.alias("event_id"), runner.alias("instance_id"), F.struct(F.col("id") + 1).alias("replay_key"),
        F.timestamp_seconds("id").alias("ts"), F.lit(2.0).alias("rate"))
    states = spark.range(900).select(
        event.alias("event_id"), runner.alias("instance_id"), F.struct(F.lit(0).cast("long")).alias("first_def_key"))
    rates = normalize.instance_rates(normalize.admit_ticks(ticks, states))
    tasks = [r["count"] for r in rates.groupBy(F.spark_partition_id()).count().collect()]
    assert sum(tasks) == 18_000 and max(tasks) < 2000
