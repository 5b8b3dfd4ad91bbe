"""Jobs run again over folders that changed since: loads, compaction, live peaks."""

import os

from pyspark.sql import functions as F

from oddsbook.plans import dashboard, ingest, maintenance
from oddsbook.sources.tables import Repository, open_repository, read_table
from tests.feeds import GOLDEN_FILES, lines_frame


def _land(spark, src, event_id):
    files = {path: lines for path, lines in GOLDEN_FILES.items() if path.startswith(f"{event_id}/")}
    lines_frame(spark, files).write.mode("append").parquet(os.path.join(src, "feed_lines.parquet"))


def test_each_load_stores_and_reports_the_newly_landed_folder(spark, scratch):
    src, target = os.path.join(scratch, "src"), f"file://{scratch}/repo"
    expected = {"100": (2, 8, 5, 7), "200": (1, 2, 2, 2), "300": (1, 1, 2, 1)}
    seen = []
    for event_id in expected:
        _land(spark, src, event_id)
        report = ingest.load_feed_batch(spark, src, target=target).collect()
        assert [r.event_id for r in report] == [event_id]
        repo = open_repository(spark, target)
        mine = F.col("event_id") == event_id
        assert report[0].message_count == expected[event_id][1]
        assert report[0].instance_count == repo.instances().filter(mine).count() > 0
        assert report[0].rate_count == repo.rates().filter(mine).count() == expected[event_id][3]
        seen.append(event_id)
        assert sorted(r.event_id for r in repo.events().collect()) == seen
        assert sorted(r.event_id for r in ingest.message_counts(spark, src).collect()) == seen
        assert sorted(r.event_id for r in ingest.ingest_events(spark, src).collect()) == seen


def test_compaction_in_place_replaces_the_tables(spark, sf001, scratch):
    for name in ("match_event", "market_instance", "instance_rate"):
        rows = read_table(spark, sf001, name)
        if name != "match_event":  # Rows of a load that never committed.
            rows = rows.union(rows.limit(3).withColumn("load_id", F.lit(-1).cast("long")))
        rows.write.parquet(os.path.join(scratch, f"{name}.parquet"))
    peaks = sorted(map(str, dashboard.peak_rates(spark, scratch).collect()))
    assert dashboard.failed_load_leftovers(spark, scratch).count() > 0
    report = {r.table_name: (r.rows_before, r.rows_after)
              for r in maintenance.compact_repository(spark, scratch, target=scratch).collect()}
    assert dashboard.failed_load_leftovers(spark, scratch).count() == 0
    assert sorted(map(str, dashboard.peak_rates(spark, scratch).collect())) == peaks
    assert report["instance_rate"][1] == open_repository(spark, scratch).table("instance_rate").count()
    # A later load adds to the compacted tables.
    repo = Repository(spark, [scratch], write_root=scratch)
    before = repo.events().count()
    ingest.load_feed(lines_frame(spark, GOLDEN_FILES), repo)
    assert repo.events().count() == before + 3
