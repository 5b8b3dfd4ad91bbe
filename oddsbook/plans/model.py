"""Win probability of match-odds runners from pre-start trading.

Examples are committed match-odds runners settled as winner or loser with a
start rate (the lowest rate at the latest second not after the scheduled
start).  Features use only pre-start rates of the runner and of its
market's other runners:

* the market's normalised implied probability (1 / start rate divided by
  the market's sum), as log-odds;
* the raw implied probability, as log-odds;
* the drift from the first traded pre-start rate to the start rate;
* the number of runners in the market.

A logistic regression (Spark MLlib, distributed) is fitted on events before
the split date and scores the later ones.
"""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from oddsbook.operators.pricing import pre_start_rates
from oddsbook.sources.tables import Repository, open_repository

# Events before this date train the model; events from it on are scored.
SPLIT_DATE = "2019-01-01 00:00:00"
FEATURES = ["logit_share", "logit_implied", "log_drift", "runners"]
# Probabilities are kept inside (EPS, 1 - EPS) before taking log-odds.
EPS = 1e-6


def _repo(spark: SparkSession, root) -> Repository:
    return root if isinstance(root, Repository) else open_repository(spark, root)


def _logit(p):
    q = F.least(F.greatest(p, F.lit(EPS)), F.lit(1 - EPS))
    return F.log(q / (F.lit(1.0) - q))


def examples(repo: Repository) -> DataFrame:
    """Feature rows of every settled match-odds runner with a start rate."""
    inst = repo.instances().filter(F.lower("market_type") == "match_odds")
    pre = pre_start_rates(repo.rates(), inst)
    priced = inst.join(pre, ["event_id", "instance_id"])
    market = Window.partitionBy("market_id")
    implied = F.lit(1.0) / F.col("start_rate")
    rows = (priced
            .withColumn("implied", implied)
            .withColumn("share", F.col("implied") / F.sum("implied").over(market))
            .withColumn("runners", F.count(F.lit(1)).over(market).cast("double"))
            .filter(F.col("result").isin("WINNER", "LOSER")))
    return rows.select(
        "instance_id", "event_date",
        F.when(F.col("result") == "WINNER", 1).otherwise(0).cast("int").alias("label"),
        _logit(F.col("share")).alias("logit_share"),
        _logit(F.col("implied")).alias("logit_implied"),
        F.log(F.col("start_rate") / F.col("first_rate")).alias("log_drift"),
        "runners")


def win_probability_model(spark: SparkSession, root, split: str = SPLIT_DATE) -> DataFrame:
    """Held-out win probabilities: ``instance_id, label, probability``."""
    rows = examples(_repo(spark, root))
    split_ts = F.lit(split).cast("timestamp_ntz")
    assembler = VectorAssembler(inputCols=FEATURES, outputCol="features")
    train = assembler.transform(rows.filter(F.col("event_date") < split_ts))
    test = assembler.transform(rows.filter(F.col("event_date") >= split_ts))
    model = LogisticRegression(labelCol="label", featuresCol="features", maxIter=100,
                               regParam=1e-4).fit(train)
    scored = model.transform(test)
    return scored.select("instance_id", "label",
                         vector_to_array("probability")[1].alias("probability"))
