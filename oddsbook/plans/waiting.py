"""Will a better rate come before the start?  A model that advises to bet or wait.

Every second in which a runner traded before its market's start is an example:
was there a higher rate later, still before the start?  Features hold only what
was known at that second, which one sweep over each runner's rates gives: the
rate, how far it lies from the highest and lowest so far and from the last one,
how much was traded, and the time left.  A logistic regression learns from
earlier seasons and scores later ones.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import PolynomialExpansion, StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from oddsbook.operators.scan import Scan, scan_within_groups
from oddsbook.session import stage, task_count
from oddsbook.sources.tables import Repository, open_repository

# Markets that start before this moment train the model; the others are scored.
SPLIT_TIME = "2019-01-01 00:00:00"
FEATURES = ["log_rate", "log_left", "below_high", "above_low", "log_ticks", "log_age", "log_move", "log_pause"]
SCHEMA = "event_id string, instance_id string, ts timestamp_ntz, rate double, label int, probability double"


def moments(repo: Repository) -> DataFrame:
    """One row per runner and traded second before the start: rate, label, features."""
    # Dealt out by runner to as many tasks as the rates need.
    runner, tasks = ["event_id", "instance_id"], task_count(repo.rates(committed=False))
    times = (repo.instances().filter(F.col("market_time").isNotNull())
             .groupBy(*runner).agg(F.max("market_time").alias("market_time")).repartition(tasks, *runner))
    seconds = (repo.rates().repartition(tasks, *runner).join(times, runner).filter("ts <= market_time")
               .groupBy("event_id", "instance_id", "ts").agg(
                   F.min("rate").alias("rate"), F.max("rate").alias("top"), F.max("market_time").alias("market_time")))
    swept = scan_within_groups(
        seconds, ["event_id", "instance_id"], ["ts"], high=Scan("max", "top"), low=Scan("max", -F.col("rate")),
        ticks=Scan("sum", F.lit(1)), first=Scan("max", -F.unix_seconds(F.col("ts").cast("timestamp"))),
        last=Scan("max", F.struct("ts", "rate"), excluding=True), later=Scan("max", "top", later=True))

    def seconds_between(a, b):
        return F.log1p(F.timestamp_diff("SECOND", a, b).cast("double"))

    return swept.select(
        "event_id", "instance_id", "ts", "rate", "market_time",
        F.coalesce((F.col("later") > F.col("rate")).cast("int"), F.lit(0)).alias("label"),
        F.log("rate").alias("log_rate"), seconds_between(F.col("ts"), F.col("market_time")).alias("log_left"),
        F.log(F.col("high") / F.col("rate")).alias("below_high"), F.log(F.col("rate") / -F.col("low")).alias("above_low"),
        F.log1p("ticks").alias("log_ticks"),
        F.log1p((F.unix_seconds(F.col("ts").cast("timestamp")) + F.col("first")).cast("double")).alias("log_age"),
        F.coalesce(F.log(F.col("rate") / F.col("last.rate")), F.lit(0.0)).alias("log_move"),
        F.coalesce(seconds_between(F.col("last.ts"), F.col("ts")), F.lit(0.0)).alias("log_pause"))


def better_rate_model(spark: SparkSession, root, split: str = SPLIT_TIME) -> DataFrame:
    """Chance of a higher rate before the start, at every traded second of the
    markets that start at ``split`` or later.

    Without earlier markets to learn from there are no predictions.
    """
    repo = root if isinstance(root, Repository) else open_repository(spark, root)
    rows = stage(moments(repo), "moments")
    early = F.col("market_time") < F.lit(split).cast("timestamp_ntz")
    train = rows.filter(early)
    if train.isEmpty():
        return spark.createDataFrame([], SCHEMA)
    # The regression keeps its examples, with all products of features, and reads
    # them in every iteration: a task gets a bounded number of them.
    train = train.repartition(task_count(train), "event_id", "instance_id", "ts")
    model = Pipeline(stages=[
        VectorAssembler(inputCols=FEATURES, outputCol="known"), StandardScaler(inputCol="known", outputCol="scaled", withMean=True),
        PolynomialExpansion(inputCol="scaled", outputCol="features", degree=2),
        LogisticRegression(maxIter=100, regParam=1e-4)]).fit(train)
    return model.transform(rows.filter(~early)).select(
        "event_id", "instance_id", "ts", "rate", "label", vector_to_array("probability")[1].alias("probability"))
