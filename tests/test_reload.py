"""Reloading events, and reading one event's rates, on the golden feed."""

import json
import os

import pytest
from pyspark.sql import functions as F

from oddsbook.plans import dashboard, ingest, maintenance
from oddsbook.sources.archives import read_event_folders
from oddsbook.sources.tables import Repository
from tests.feeds import GOLDEN_FILES, lines_frame


def rows(repo):
    """Committed rows without their load ids."""
    return [sorted(map(str, df.drop("load_id").collect())) for df in (repo.events(), repo.instances(), repo.rates())]


@pytest.fixture()
def loaded(spark, scratch):
    """A repository with the golden events, of which one missed a file."""
    repo = Repository(spark, [], write_root=os.path.join(scratch, "repo"))
    ingest.load_feed(lines_frame(spark, {k: v for k, v in GOLDEN_FILES.items() if k != "100/1.11"}), repo)
    return repo


def test_reload_takes_in_late_files(spark, scratch, loaded):
    lines = lines_frame(spark, GOLDEN_FILES | {"900/1.90": GOLDEN_FILES["200/1.20"]})
    fresh = Repository(spark, [], write_root=os.path.join(scratch, "fresh"))
    ingest.load_feed(lines_frame(spark, GOLDEN_FILES), fresh)
    before = {r.event_id: (r.instances, r.rates) for r in counts(loaded).collect()}
    report = {r.event_id: r for r in ingest.reload(lines, loaded).collect()}
    assert set(report) == {"100", "200", "300"} and all(r.replaced for r in report.values())
    assert {k: (r.old_instances, r.old_rates) for k, r in report.items()} == before
    assert {k: (r.new_instances, r.new_rates) for k, r in report.items()} == {
        r.event_id: (r.instances, r.rates) for r in counts(fresh).collect()}
    assert rows(loaded) == rows(fresh)
    again = ingest.reload(lines, loaded).collect()
    assert all((r.old_instances, r.old_rates) == (r.new_instances, r.new_rates) for r in again)
    assert rows(loaded) == rows(fresh)
    maintenance.compact(loaded, os.path.join(scratch, "compacted"))
    assert rows(Repository(spark, [os.path.join(scratch, "compacted")])) == rows(fresh)


def counts(repo):
    return (repo.instances().groupBy("event_id").agg(F.count("*").alias("instances"))
            .join(repo.rates().groupBy("event_id").agg(F.count("*").alias("rates")), "event_id"))


def test_a_failed_reload_changes_nothing(spark, loaded, monkeypatch):
    before, append = rows(loaded), Repository.append

    def failing(self, name, *args):
        if name == "reloaded_event":
            raise OSError("stopped")
        return append(self, name, *args)

    monkeypatch.setattr(Repository, "append", failing)
    with pytest.raises(OSError):
        ingest.reload(lines_frame(spark, GOLDEN_FILES), loaded)
    assert rows(loaded) == before


def test_events_without_usable_lines_keep_their_rows(spark, loaded):
    before = rows(loaded)
    tick = json.dumps({"pt": 1, "mc": [{"id": "1.20", "rc": [{"id": 4, "ltp": 2}]}]})
    [report] = ingest.reload(lines_frame(spark, {"200/1.20": [tick]}), loaded).collect()
    assert (report.event_id, report.replaced, report.new_instances, report.new_rates) == ("200", False, 0, 0)
    assert ingest.reload(lines_frame(spark, GOLDEN_FILES).filter("false"), loaded).count() == 0
    assert rows(loaded) == before


def test_only_chosen_event_folders_are_opened(spark, scratch):
    for path, lines in GOLDEN_FILES.items():
        os.makedirs(os.path.join(scratch, os.path.dirname(path)), exist_ok=True)
        with open(os.path.join(scratch, path), "w") as out:
            out.write("\n".join(lines))
    read = read_event_folders(spark, scratch, ["100", "unknown"])
    assert {os.path.basename(os.path.dirname(f)) for f in read.inputFiles()} == {"100"}
    assert read.count() == sum(len(v) for k, v in GOLDEN_FILES.items() if k.startswith("100/"))
    assert read_event_folders(spark, scratch, ["unknown"]).count() == 0


def scanned_rates(df):
    """Rate rows that the scans of a plan returned."""
    df.collect()
    nodes, total = [df._jdf.queryExecution().executedPlan()], 0
    while nodes:
        node = nodes.pop()
        if node.nodeName() == "AdaptiveSparkPlan":
            nodes.append(node.executedPlan())
        elif node.nodeName().endswith("QueryStage"):
            nodes.append(node.plan())
        elif node.nodeName().startswith("Scan parquet") and "rate#" in node.toString():
            total += node.metrics().apply("numOutputRows").value()
        children = node.children()
        nodes += [children.apply(i) for i in range(children.size())]
    return total


def test_a_team_reads_only_its_own_rates(spark, scratch):
    """Made-up rates of 40 events, of which one is the team's."""
    repo = Repository(spark, [], write_root=os.path.join(scratch, "repo"))
    events = spark.range(40).select(
        F.col("id").cast("string").alias("event_id"), F.lit(1).alias("load_id"),
        F.when(F.col("id") == 7, "Alpha v Beta").otherwise("Gamma v Delta").alias("event_name"))
    repo.append("match_event", events)
    runner = events.withColumn("instance_id", F.concat(F.lit("1.1_"), "event_id")).withColumn(
        "market_type", F.lit("MATCH_ODDS")).withColumn("instance_name", F.lit("Alpha"))
    repo.append("market_instance", runner)
    # Keep the small table in several files, as a large one would be.
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    repo.append("instance_rate", runner.withColumn("second", F.explode(F.sequence(F.lit(1), F.lit(500)))).select(
        "instance_id", "event_id", F.timestamp_seconds("second").alias("ts"), F.lit(2.0).alias("rate"), "load_id"))
    spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert dashboard.peak_rates(spark, repo, team="Alpha").count() == 500
    assert scanned_rates(dashboard.peak_rates(spark, repo, team="Alpha")) <= 20_000 / 2
