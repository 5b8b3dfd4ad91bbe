"""The better-rate model: quality on later seasons, and no look ahead."""

import os
from datetime import datetime, timedelta

from pyspark.ml import Pipeline
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import functions as F

from oddsbook import session
from oddsbook.plans import waiting
from oddsbook.sources.tables import Repository


def test_predictions_beat_the_base_rate(spark, data_dir):
    repo = Repository(spark, [os.path.join(data_dir, "sf0.1")])
    scored = waiting.better_rate_model(spark, repo).cache()
    share = waiting.moments(repo).filter(f"market_time < timestamp_ntz'{waiting.SPLIT_TIME}'").agg(F.avg("label")).first()[0]
    p = F.least(F.greatest("probability", F.lit(1e-9)), F.lit(1 - 1e-9))

    def loss(q):
        return F.avg(-F.when(F.col("label") == 1, F.log(q)).otherwise(F.log(1 - q)))

    n, own, base = scored.agg(F.count("*"), loss(p), loss(F.lit(share))).first()
    area = BinaryClassificationEvaluator(rawPredictionCol="probability").evaluate(
        scored.withColumn("label", F.col("label").cast("double")))
    print(n, own, base, area)
    assert n > 1000 and own < 0.95 * base and area > 0.65


def repository(spark, folder, rates):
    """A made-up runner and its rates: ``(second, rate)``, start at second 100."""
    start = datetime(2018, 5, 1)
    repo = Repository(spark, [], write_root=folder)
    repo.append("match_event", spark.createDataFrame([("e", 1)], "event_id string, load_id bigint"))
    repo.append("market_instance", spark.createDataFrame(
        [("e", "1.1_1", start + timedelta(seconds=100), 1), ("e", "1.1_2", None, 1)],
        "event_id string, instance_id string, market_time timestamp_ntz, load_id bigint"))
    repo.append("instance_rate", spark.createDataFrame(
        [("e", i, start + timedelta(seconds=s), r, 1) for s, r in rates for i in ("1.1_1", "1.1_2")],
        "event_id string, instance_id string, ts timestamp_ntz, rate double, load_id bigint"))
    return repo


def test_later_rates_change_labels_only(spark, scratch):
    known = [(10, 2.0), (10, 2.2), (20, 3.0), (30, 2.5)]
    now = repository(spark, os.path.join(scratch, "now"), known)
    later = repository(spark, os.path.join(scratch, "later"), known + [(40, 9.0), (100, 2.0), (101, 99.0)])
    before, after = ({(r.ts.minute * 60 + r.ts.second): r for r in waiting.moments(repo).collect()} for repo in (now, later))
    assert {s: r.label for s, r in before.items()} == {10: 1, 20: 0, 30: 0}
    assert {s: r.label for s, r in after.items()} == {10: 1, 20: 1, 30: 1, 40: 0, 100: 0}
    for s, r in before.items():
        assert all(r[c] == after[s][c] for c in ["rate", *waiting.FEATURES])
    assert waiting.better_rate_model(spark, later, split="2018-01-01 00:00:00").count() == 0


def test_training_examples_are_dealt_out_by_their_number(spark, scratch, monkeypatch):
    repo = repository(spark, scratch, [(s, 2.0 + s % 7) for s in range(90)])
    tasks, fit = [], Pipeline.fit

    def counted(self, rows):
        tasks.extend(r["count"] for r in rows.groupBy(F.spark_partition_id()).count().collect())
        return fit(self, rows)

    monkeypatch.setattr(session, "TASK_ROWS", 5)
    monkeypatch.setattr(Pipeline, "fit", counted)
    waiting.better_rate_model(spark, repo)
    assert sum(tasks) == 90 and max(tasks) < 20
