"""Held-out quality of the win model; error bounds of the sketches."""

import os

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from oddsbook.plans import approx, model
from oddsbook.sources.tables import open_repository


def _auc(y, p) -> float:
    y = np.asarray(y)
    ranks = pd.Series(np.asarray(p)).rank(method="average").to_numpy()
    pos = y.sum()
    neg = len(y) - pos
    return float((ranks[y == 1].sum() - pos * (pos + 1) / 2) / (pos * neg))


def _log_loss(y, p) -> float:
    p = np.clip(np.asarray(p, dtype=float), 1e-15, 1 - 1e-15)
    y = np.asarray(y)
    return float(-np.mean(y * np.log(p) + (1 - y) * np.log(1 - p)))


@pytest.fixture(scope="module")
def sf01(data_dir):
    return os.path.join(data_dir, "sf0.1")


def test_win_model_beats_the_price_baselines(spark, sf01):
    scored = model.win_probability_model(spark, sf01).toPandas()
    examples = model.examples(open_repository(spark, sf01)).toPandas()
    held_out = examples[examples.event_date >= pd.Timestamp(model.SPLIT_DATE)]
    merged = scored.merge(held_out[["instance_id", "logit_share", "logit_implied"]],
                          on="instance_id")
    assert len(merged) == len(scored) == len(held_out) > 50
    assert scored.probability.between(0, 1).all()
    implied = 1 / (1 + np.exp(-merged.logit_implied))
    share = 1 / (1 + np.exp(-merged.logit_share))
    assert _auc(merged.label, merged.probability) >= _auc(merged.label, implied) - 0.01
    assert _log_loss(merged.label, merged.probability) <= _log_loss(merged.label, share) + 0.02


def test_distinct_name_estimate(spark, sf01):
    est = {r.market_type: r.approx_names
           for r in approx.approx_distinct_runner_names(spark, sf01).collect()}
    inst = open_repository(spark, sf01).instances()
    exact = {r.market_type: r.n for r in inst.groupBy("market_type")
             .agg(F.countDistinct("instance_name").alias("n")).collect()}
    for market_type, n in exact.items():
        if n < 100:
            assert est[market_type] == n
        else:
            assert abs(est[market_type] - n) <= 0.05 * n


def test_rate_quantiles_are_within_rank_error(spark, sf01):
    got = {r.market_type: r for r in approx.approx_rate_quantiles(spark, sf01).collect()}
    repo = open_repository(spark, sf01)
    types = repo.instances().select("event_id", "instance_id", "market_type")
    rates = repo.rates().join(types, ["event_id", "instance_id"]).select(
        "market_type", "rate").toPandas()
    for market_type, group in rates.groupby("market_type"):
        values = np.sort(group.rate.to_numpy())
        n = len(values)
        row = got[market_type]
        assert row.rate_rows == n
        for q, pq in ((0.5, row.p50), (0.9, row.p90), (0.99, row.p99)):
            assert pq in set(values)
            assert (values <= pq).sum() >= (q - 0.01) * n
            assert (values >= pq).sum() >= (1 - q - 0.01) * n


def test_heavy_runners(spark, sf01):
    got = approx.approx_heavy_runners(spark, sf01).collect()
    repo = open_repository(spark, sf01)
    names = repo.instances().select("event_id", "instance_id", "instance_name")
    exact = (repo.rates().join(names, ["event_id", "instance_id"])
             .filter(F.col("instance_name").isNotNull())
             .groupBy("instance_name").count().toPandas()
             .sort_values("count", ascending=False))
    assert len(got) == min(20, len(exact))
    twentieth = exact["count"].iloc[min(20, len(exact)) - 1]
    counts = dict(zip(exact.instance_name, exact["count"]))
    for row in got:
        assert abs(row.approx_rows - counts[row.instance_name]) <= 0.01 * counts[row.instance_name]
        assert counts[row.instance_name] >= 0.98 * twentieth
