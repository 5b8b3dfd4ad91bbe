"""Repository maintenance: compaction and publishing to a database."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from oddsbook.session import new_run_dir
from oddsbook.sources import paths
from oddsbook.sources.commits import COMMITS
from oddsbook.sources.tables import (RATE_ORDER, REPOSITORY_TABLES, VERSIONS, Repository, committed_only, new_version,
                                     open_repository, switch_version)


def compact(repo: Repository, target: str) -> DataFrame:
    """Write ``repo`` keeping committed loads only; report rows per table.

    The tables go to a new version folder of ``target``.  When all three are
    complete, one empty file switches readers to them, so no reader sees a
    partial compaction.  ``target`` may be the compacted repository itself;
    its old files stay in place, unread.  No load may run meanwhile.  A
    repository that a manifest stream writes to cannot be compacted in
    place, because the stream continues from its batch folders.
    """
    spark = repo.spark
    if paths.exists(os.path.join(target, COMMITS)):
        raise ValueError(f"{target} is written by a stream; compact it into another folder")
    events = repo.events()
    tables = {
        "match_event": events,
        "market_instance": committed_only(repo.table("market_instance"), events),
        "instance_rate": committed_only(repo.table("instance_rate"), events),
    }
    version = new_version()
    counts = []
    for name in REPOSITORY_TABLES:
        folder = os.path.join(target, VERSIONS, version, name)
        rows = tables[name]
        if name == "instance_rate":
            rows = rows.repartitionByRange(*RATE_ORDER).sortWithinPartitions(*RATE_ORDER)
        rows.write.mode("errorifexists").parquet(folder)
        counts.append((name, repo.table(name).count(), spark.read.parquet(folder).count()))
    switch_version(target, version)
    return spark.createDataFrame(counts, "table_name string, rows_before bigint, rows_after bigint")


def compact_repository(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Compact the repository at ``root`` into ``target``: ``root`` itself to
    replace its tables, by default a fresh folder under the work folder."""
    target = target or new_run_dir(spark, "compacted")
    return compact(open_repository(spark, root), target)


def publish_repository_jdbc(spark: SparkSession, root: str, url: str,
                            properties: dict | None = None,
                            table_names: dict | None = None) -> DataFrame:
    """Append the committed repository rows to a relational database.

    Child rows go first and event rows last, as in a load, so the
    database's readers can keep only committed loads the same way.  The
    JDBC driver for ``url`` must be on Spark's classpath.  Returns the
    number of rows sent per table.
    """
    repo = open_repository(spark, root)
    events = repo.events()
    frames = {
        "market_instance": repo.instances(),
        "instance_rate": repo.rates(),
        "match_event": events,
    }
    names = table_names or {}
    counts = []
    for name in REPOSITORY_TABLES:
        df = frames[name]
        df.write.jdbc(url, names.get(name, name), mode="append", properties=properties or {})
        counts.append((name, df.count()))
    return spark.createDataFrame(counts, "table_name string, rows bigint")


# --- the answers as DuckDB statements ------------------------------------

COMPACT_REPOSITORY_SQL = """
SELECT 'match_event' AS table_name, count(*) AS rows_before, count(*) AS rows_after FROM match_event
UNION ALL
SELECT 'market_instance', count(*), count(*) FILTER (WHERE EXISTS (
    SELECT 1 FROM match_event e WHERE e.event_id = m.event_id AND e.load_id = m.load_id))
FROM market_instance m
UNION ALL
SELECT 'instance_rate', count(*), count(*) FILTER (WHERE EXISTS (
    SELECT 1 FROM match_event e WHERE e.event_id = r.event_id AND e.load_id = r.load_id))
FROM instance_rate r
"""
