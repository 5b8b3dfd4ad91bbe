"""Named Parquet tables and the repository of loaded events.

A table ``name`` under a root folder is either ``<root>/<name>.parquet`` (a
file or a folder) or a folder ``<root>/<name>``.  The repository is read from
one or more roots and appended to in one of them, so a job can add loads
beside a read-only snapshot without copying it.  A compaction leaves a new
version of the repository tables in its root; readers follow the newest one.
"""

from __future__ import annotations

import os
import time
import uuid
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from oddsbook.sources import paths
from oddsbook.sources.commits import (ATTEMPT_COLUMN, BATCH_COLUMN, attempt_folder, keep_committed,
                                      read_or_none)

# The repository's three tables, in the order they are written by a load:
# child rows first, the event row last (it marks the load as committed).
REPOSITORY_TABLES = ("market_instance", "instance_rate", "match_event")

# Under a compacted root: the versions, and an empty file for each version
# that readers were switched to. The greatest name counts.
VERSIONS = "_versions"
CURRENT = "_current"

# Event rows of events that were loaded anew. Each replaces the event's earlier
# row, and with it the rows that count as committed.
RELOADED = "reloaded_event"

# How rate rows are ordered when they are written: an event's rows lie together,
# so a reader of a few events skips the rest by the files' statistics.
RATE_ORDER = ("event_id", "instance_id", "ts")

# Most event ids that are passed to a scan as values; more are joined only.
MOST_LISTED_EVENTS = 1000

# Schemas of the repository tables, used when a root holds no copy yet.
REPOSITORY_SCHEMAS = {
    "match_event": (
        "event_id string, event_name string, event_date timestamp_ntz, "
        "country_code string, regulators array<string>, message_count bigint, "
        "load_id bigint"),
    "market_instance": (
        "instance_id string, event_id string, market_id string, runner_id bigint, "
        "event_type_id string, betting_type string, market_type string, "
        "market_time timestamp_ntz, start_time timestamp_ntz, end_time timestamp_ntz, "
        "first_tick_time timestamp_ntz, last_tick_time timestamp_ntz, "
        "instance_name string, result string, event_date timestamp_ntz, load_id bigint"),
    "instance_rate": (
        "instance_id string, event_id string, ts timestamp_ntz, rate double, load_id bigint"),
}
REPOSITORY_SCHEMAS[RELOADED] = REPOSITORY_SCHEMAS["match_event"]


def table_path(root: str, name: str) -> str | None:
    """Location of table ``name`` under ``root``, or None if absent."""
    for candidate in (os.path.join(root, f"{name}.parquet"), os.path.join(root, name)):
        if paths.exists(candidate):
            return candidate
    return None


def current_root(root: str) -> str:
    """Folder that holds the repository tables of ``root``: its newest
    version, or ``root`` itself if it was never compacted."""
    versions = paths.names(os.path.join(root, CURRENT))
    return os.path.join(root, VERSIONS, max(versions)) if versions else root


def new_version() -> str:
    """Name for a new version of repository tables, greater than earlier ones."""
    return f"{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"


def switch_version(root: str, version: str) -> None:
    """Make readers of ``root`` use ``version``: creating one empty file."""
    paths.create_marker(os.path.join(root, CURRENT, version))


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read table ``name`` from ``root``."""
    path = table_path(root, name)
    if path is None:
        raise FileNotFoundError(f"table {name!r} not found under {root!r}")
    return spark.read.parquet(path)


def _conform(df: DataFrame, schema: str) -> DataFrame:
    """Select and cast columns to a fixed schema (by name)."""
    from pyspark.sql.types import _parse_datatype_string

    st = _parse_datatype_string(schema)
    cols = []
    for f in st.fields:
        if f.name in df.columns:
            cols.append(F.col(f.name).cast(f.dataType).alias(f.name))
        else:
            cols.append(F.lit(None).cast(f.dataType).alias(f.name))
    return df.select(*cols)


@dataclass
class Repository:
    """The event, instance and rate tables of one or more roots.

    ``read_roots`` are scanned together (a union); ``write_root`` receives
    appends and is scanned too.  Committed rows are those whose
    ``(event_id, load_id)`` has a ``match_event`` row.
    """

    spark: SparkSession
    read_roots: list[str] = field(default_factory=list)
    write_root: str | None = None

    def _roots(self) -> list[str]:
        roots = list(self.read_roots)
        if self.write_root and self.write_root not in roots:
            roots.append(self.write_root)
        return roots

    def table(self, name: str) -> DataFrame:
        """All rows of a repository table, committed or not.

        A root written by micro-batches holds attempt folders; only the
        committed attempt of each batch is read from it.
        """
        schema = REPOSITORY_SCHEMAS[name]
        parts = []
        for root in self._roots():
            path = table_path(current_root(root), name)
            if path is None:
                continue
            # Each root is read on its own: a root written by micro-batches
            # has partitions that another root's layout does not share.
            rows = self.spark.read.parquet(path)
            if BATCH_COLUMN in rows.columns and ATTEMPT_COLUMN in rows.columns:
                rows = keep_committed(rows, root)
            parts.append(_conform(rows, schema))
        if not parts:
            return self.spark.createDataFrame([], schema)
        out = parts[0]
        for part in parts[1:]:
            out = out.unionByName(part)
        return out

    def events(self) -> DataFrame:
        """The current row of every loaded event."""
        loaded = self.table("match_event")
        if not any(table_path(current_root(root), RELOADED) for root in self._roots()):
            return loaded
        row = F.struct(*[F.col(c) for c in loaded.columns])
        anew = self.table(RELOADED).groupBy("event_id").agg(F.max_by(row, "load_id").alias("row")).select("row.*")
        return loaded.join(anew.select("event_id"), "event_id", "left_anti").select(loaded.columns).unionByName(anew)

    def instances(self, committed: bool = True) -> DataFrame:
        df = self.table("market_instance")
        return committed_only(df, self.events()) if committed else df

    def rates(self, committed: bool = True) -> DataFrame:
        df = self.table("instance_rate")
        return committed_only(df, self.events()) if committed else df

    def append(self, name: str, df: DataFrame, batch: int | None = None,
               attempt: str | None = None) -> str:
        """Append rows to a table of the write root; return the folder written to.

        With ``batch`` and ``attempt`` the rows go to that micro-batch
        attempt's own folder; they are read once the attempt is committed
        (see ``oddsbook.sources.commits``).  A write root is used either
        with micro-batches or without.
        """
        if not self.write_root:
            raise ValueError("this repository has no write root")
        out = _conform(df, REPOSITORY_SCHEMAS[name])
        if name == "instance_rate":
            out = out.repartitionByRange(*RATE_ORDER).sortWithinPartitions(*RATE_ORDER)
        path = os.path.join(current_root(self.write_root), name)
        if batch is None:
            out.write.mode("append").parquet(path)
        else:
            path = attempt_folder(path, batch, attempt)
            out.write.mode("errorifexists").parquet(path)
        return path

    def written_events(self, before_batch: int) -> DataFrame:
        """Committed event rows of the write root from batches before ``before_batch``."""
        path = table_path(self.write_root, "match_event") if self.write_root else None
        rows = read_or_none(self.spark, path) if path else None
        if rows is None:
            return self.spark.createDataFrame([], REPOSITORY_SCHEMAS["match_event"])
        rows = keep_committed(rows, self.write_root).filter(F.col(BATCH_COLUMN) < before_batch)
        return _conform(rows, REPOSITORY_SCHEMAS["match_event"])


def committed_only(children: DataFrame, events: DataFrame) -> DataFrame:
    """Child rows whose ``(event_id, load_id)`` has an event row.

    A semi join: the event table has one row per event, far fewer than the
    children, and AQE broadcasts it at run time when it is small.
    """
    keys = events.select("event_id", "load_id")
    return children.join(keys, ["event_id", "load_id"], "left_semi").select(*children.columns)


def of_events(rows: DataFrame, events: DataFrame) -> DataFrame:
    """``rows``, read for the given events only where these are few.

    Their ids go to the scan as values, so files and row groups that hold other
    events are skipped.  Of more events, all rows are returned.
    """
    ids = [r.event_id for r in events.select("event_id").distinct().limit(MOST_LISTED_EVENTS + 1).collect()]
    return rows.filter(F.col("event_id").isin(ids)) if len(ids) <= MOST_LISTED_EVENTS else rows


def register_views(repo: Repository, committed: bool = True) -> None:
    """Register the repository tables as temporary views for Spark SQL.

    With ``committed`` the instance and rate views hold committed rows only.
    Queries can then take values as named parameters, never pasted into the
    text: ``spark.sql("... WHERE event_name ILIKE :pattern", args={...})``.
    """
    repo.events().createOrReplaceTempView("match_event")
    repo.instances(committed).createOrReplaceTempView("market_instance")
    repo.rates(committed).createOrReplaceTempView("instance_rate")


def open_repository(spark: SparkSession, root: str) -> Repository:
    """The repository stored under ``root`` (read only)."""
    return Repository(spark, [root])


def stream_table(spark: SparkSession, root: str, name: str,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """Read table ``name`` under ``root`` as a stream of its files.

    A table stored as a folder streams its files as they land; a table
    stored as one file ``<name>.parquet`` is picked out of ``root`` with a
    file-name filter.
    """
    path = table_path(root, name)
    if path is None:
        raise FileNotFoundError(f"table {name!r} not found under {root!r}")
    schema = spark.read.parquet(path).schema
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if not path.endswith(".parquet"):
        return reader.parquet(path)
    return reader.option("pathGlobFilter", os.path.basename(path)).parquet(os.path.dirname(path))
