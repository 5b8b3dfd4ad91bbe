"""Batch ingest: landed feed lines to repository rows.

``FeedFold`` parses the lines once and stages the parsed rows in the shared
work folder; every output -- events, market instances, rate rows, orphan
ticks, rejects, message counts -- is derived from them.  ``load_feed`` appends a load to a repository: instance
and rate rows first, the event row last under the same fresh ``load_id``,
so readers that keep only committed loads never see a half-written one.
"""

from __future__ import annotations

import os
import random
import time
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from oddsbook.functions.columns import folder_of
from oddsbook.operators import normalize, replay
from oddsbook.operators.parse import line_rows, line_table, parse_changes, parse_messages, rejects
from oddsbook.operators.sequence import number_within_groups
from oddsbook.session import new_run_dir, stage, task_count
from oddsbook.sources.tables import RELOADED, Repository, read_table


@dataclass
class FeedFold:
    """Everything ingest derives from one set of feed lines."""

    lines: DataFrame
    reuse_ticks: bool = False

    @cached_property
    def changes(self) -> DataFrame:
        """One row per rate change of every message (one per change without
        rate changes, one per other line), staged.  Raw text is kept for
        rejects only."""
        return stage(parse_changes(self.lines), "changes")

    @cached_property
    def classified(self) -> DataFrame:
        """One row per line with its kind, reason and pt."""
        return line_rows(self.changes)

    @cached_property
    def messages(self) -> DataFrame:
        return (self.classified.filter(F.col("kind") == "message")
                .select("event_id", "path", "file", "line_no", "pt"))

    @cached_property
    def rejects(self) -> DataFrame:
        return (self.classified.filter(F.col("kind") == "reject")
                .select("path", "line_no", "reason", "value"))

    @cached_property
    def definitions(self) -> DataFrame:
        return replay.definitions(self.changes)

    @cached_property
    def runner_entries(self) -> DataFrame:
        return replay.runner_entries(self.changes)

    @cached_property
    def ticks(self) -> DataFrame:
        return replay.ticks(self.changes)

    @cached_property
    def message_counts(self) -> DataFrame:
        return normalize.message_counts(self.messages)

    @cached_property
    def states(self) -> DataFrame:
        return normalize.instance_states(self.runner_entries)

    @cached_property
    def marked_ticks(self) -> DataFrame:
        """Ticks with their admission flag, as flat columns.

        With ``reuse_ticks`` (a load, where rates, orphans and tick spans
        all read it) the result is staged so the admission join runs once.
        """
        marked = normalize.admit_ticks(self.ticks, self.states).select(
            "event_id", "path", "line_no", "rc_pos", "instance_id", "pt", "rate", "ts",
            "admitted")
        if self.reuse_ticks:
            marked = stage(marked, "ticks")
        return marked

    @cached_property
    def events(self) -> DataFrame:
        return normalize.event_headers(self.definitions, self.message_counts)

    @cached_property
    def instances(self) -> DataFrame:
        spans = normalize.tick_spans(self.marked_ticks)
        return normalize.market_instances(self.states, spans, self.events)

    @cached_property
    def rates(self) -> DataFrame:
        ticks = self.marked_ticks
        if self.reuse_ticks:
            # Read back, they are no longer dealt out by instance.
            ticks = ticks.repartition(task_count(ticks), "event_id", "instance_id")
        return normalize.instance_rates(ticks)

    @cached_property
    def orphans(self) -> DataFrame:
        return normalize.orphan_ticks(self.marked_ticks)

    def timeline(self) -> DataFrame:
        """Messages numbered 1, 2, ... per folder in replay order.

        Needs only each line's kind and pt, so it classifies the lines
        without exploding their changes.
        """
        msgs = parse_messages(self.lines)
        numbered = number_within_groups(msgs, ["event_id"], ["pt", "file", "line_no"])
        return numbered.select("event_id", "path", "line_no", "pt", "seq")


def read_feed_lines(spark: SparkSession, root: str) -> DataFrame:
    """The ``feed_lines`` table: ``path, line_no, value`` per landed line."""
    return read_table(spark, root, "feed_lines").select("path", "line_no", "value")


def fold_table(spark: SparkSession, root: str) -> FeedFold:
    return FeedFold(read_feed_lines(spark, root))


# --- jobs over the feed_lines table -------------------------------------

def ingest_events(spark: SparkSession, root: str) -> DataFrame:
    """One event row per folder, from its first counting definition."""
    return fold_table(spark, root).events


def ingest_market_instances(spark: SparkSession, root: str) -> DataFrame:
    """One row per runner of each market defined in a folder."""
    return fold_table(spark, root).instances


def ingest_instance_rates(spark: SparkSession, root: str) -> DataFrame:
    """Distinct per-second rate rows of admitted ticks."""
    return fold_table(spark, root).rates


def ingest_orphan_ticks(spark: SparkSession, root: str) -> DataFrame:
    """Ticks dropped because their runner was not defined earlier."""
    return fold_table(spark, root).orphans


def ingest_rejects(spark: SparkSession, root: str) -> DataFrame:
    """Lines that are not usable messages, each with a reason."""
    return rejects(read_feed_lines(spark, root))


def message_counts(spark: SparkSession, root: str) -> DataFrame:
    """Messages per folder, repeats included (classifies lines only)."""
    return normalize.message_counts(parse_messages(read_feed_lines(spark, root)))


def parse_feed_messages(spark: SparkSession, root: str) -> DataFrame:
    """Every valid message of the feed: folder, position, publish time and
    number of market changes.  Repeated lines give repeated rows; rejects
    and blank lines are left out."""
    lines = line_table(read_feed_lines(spark, root), keep_value="none")
    return (lines.filter(F.col("kind") == "message")
            .select("event_id", "path", "line_no", "pt", "change_count"))


def event_timeline(spark: SparkSession, root: str) -> DataFrame:
    """Every message numbered in its folder's replay order."""
    return fold_table(spark, root).timeline()


# --- loading into a repository ------------------------------------------

def new_load_id() -> int:
    """A fresh load id: milliseconds since the epoch times 1000 plus noise."""
    return int(time.time() * 1000) * 1000 + random.randrange(1000)


def pending_lines(lines: DataFrame, loaded: DataFrame) -> DataFrame:
    """Lines of folders that have no event row in ``loaded`` yet.

    The anti join runs on the folder list (one row per folder), not on the
    lines.  The list is staged, so rows that the load itself commits do not
    change which folders it is loading.
    """
    keyed = lines.withColumn("_folder", folder_of("path"))
    folders = keyed.select("_folder").distinct()
    done = loaded.select(F.col("event_id").alias("_folder")).distinct()
    pending = stage(folders.join(done, "_folder", "left_anti"), "pending-folders")
    return keyed.join(pending, "_folder", "left_semi").drop("_folder")


def load_feed(lines: DataFrame, repo: Repository, load_id: int | None = None,
              report_dir: str | None = None, batch: int | None = None,
              attempt: str | None = None, loaded: DataFrame | None = None) -> DataFrame:
    """Load the feed's pending folders into ``repo``; return a per-folder report.

    Writes instance and rate rows, then event rows, all under one fresh
    ``load_id``.  Folders already loaded (``loaded``: a DataFrame with
    ``event_id``; default all event rows of ``repo``) are skipped, so a
    rerun, or a retry after a failed attempt, leaves the committed rows
    unchanged.  With ``batch`` and ``attempt`` the rows go to that
    micro-batch attempt's folders.  The report has one row per folder read:
    has_definition, message_count and the number of instance, rate, orphan
    and reject rows that this load wrote.  ``report_dir`` must be a new folder.
    """
    spark = lines.sparkSession
    load_id = load_id if load_id is not None else new_load_id()
    if loaded is None:
        loaded = repo.events()
    fold = FeedFold(pending_lines(lines, loaded), reuse_ticks=True)
    lid = F.lit(load_id).cast("long")
    side_dir = report_dir or new_run_dir(spark, f"load-{load_id}")

    instances = repo.append("market_instance", fold.instances.withColumn("load_id", lid), batch, attempt)
    rates = repo.append("instance_rate", fold.rates.withColumn("load_id", lid), batch, attempt)
    fold.orphans.write.mode("errorifexists").parquet(os.path.join(side_dir, "orphan_ticks"))
    fold.rejects.write.mode("errorifexists").parquet(os.path.join(side_dir, "rejects"))
    repo.append("match_event", fold.events.withColumn("load_id", lid), batch, attempt)

    orphans = spark.read.parquet(os.path.join(side_dir, "orphan_ticks"))
    folders = fold.classified.groupBy("event_id").agg(
        F.count_if(F.col("kind") == "message").alias("message_count"),
        F.count_if(F.col("kind") == "reject").alias("reject_count"))
    with_defs = fold.definitions.filter("counting").select("event_id").distinct() \
        .withColumn("has_definition", F.lit(True))

    def per_folder(df: DataFrame, name: str) -> DataFrame:
        return df.groupBy("event_id").agg(F.count(F.lit(1)).alias(name))

    def written(path: str) -> DataFrame:
        return spark.read.parquet(path).filter(F.col("load_id") == lid)

    report = (folders
              .join(with_defs, "event_id", "left")
              .join(per_folder(written(instances), "instance_count"), "event_id", "left")
              .join(per_folder(written(rates), "rate_count"), "event_id", "left")
              .join(per_folder(orphans, "orphan_count"), "event_id", "left")
              .select(
                  "event_id",
                  F.coalesce("has_definition", F.lit(False)).alias("has_definition"),
                  F.col("message_count").cast("long"),
                  F.coalesce("instance_count", F.lit(0)).cast("long").alias("instance_count"),
                  F.coalesce("rate_count", F.lit(0)).cast("long").alias("rate_count"),
                  F.coalesce("orphan_count", F.lit(0)).cast("long").alias("orphan_count"),
                  F.col("reject_count").cast("long"),
              ))
    report_path = os.path.join(side_dir, "report")
    report.write.mode("errorifexists").parquet(report_path)
    return spark.read.parquet(report_path)


def load_feed_batch(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Batch ingest of ``<root>/feed_lines`` beside the repository at ``root``.

    New rows go to ``target`` (default: a fresh folder under the work
    folder); the repository read for skipping is ``root`` plus ``target``.
    """
    target = target or new_run_dir(spark, "repository")
    repo = Repository(spark, [root], write_root=target)
    return load_feed(read_feed_lines(spark, root), repo,
                     report_dir=os.path.join(target, "_load_reports", str(time.time_ns())))


def reload(lines: DataFrame, repo: Repository, load_id: int | None = None) -> DataFrame:
    """Replay loaded events from all their lines and replace their rows.

    Lines of events that are not in ``repo`` are ignored.  The new instance and
    rate rows are written under a fresh load id, where no reader sees them.  The
    new event rows, written last, switch each event to them: an event row lies in
    one file, so an event is switched whole or not at all, and a run that fails
    earlier changes nothing.  Old rows stay in place, unread, until a compaction.

    Returns one row per event that has lines: whether it was replaced (it is
    kept if its lines hold no definition) and its committed rows before and new.
    To open only some events' files, pass ``archives.read_event_folders``.
    """
    spark = lines.sparkSession
    events = repo.events().select("event_id").distinct()
    keyed = lines.withColumn("_folder", folder_of("path"))
    chosen = stage(keyed.select(F.col("_folder").alias("event_id")).distinct().join(events, "event_id", "left_semi"),
                   "reloaded-events")
    own = keyed.join(chosen, F.col("_folder") == F.col("event_id"), "left_semi").drop("_folder")

    def per_event(df: DataFrame, name: str) -> DataFrame:
        return df.join(chosen, "event_id", "left_semi").groupBy("event_id").agg(F.count("*").alias(name))

    before = stage(chosen.join(per_event(repo.instances(), "old_instances"), "event_id", "left")
                   .join(per_event(repo.rates(), "old_rates"), "event_id", "left"), "rows-before")
    fold = FeedFold(own, reuse_ticks=True)
    lid = F.lit(load_id if load_id is not None else new_load_id()).cast("long")
    headers = stage(fold.events.withColumn("load_id", lid), "event-rows")
    written = {name: spark.read.parquet(repo.append(name, rows.withColumn("load_id", lid))).filter(F.col("load_id") == lid)
               for name, rows in (("market_instance", fold.instances), ("instance_rate", fold.rates))}
    report = stage(before.join(headers.select("event_id", F.lit(True).alias("replaced")), "event_id", "left")
                   .join(per_event(written["market_instance"], "new_instances"), "event_id", "left")
                   .join(per_event(written["instance_rate"], "new_rates"), "event_id", "left")
                   .select("event_id", F.coalesce("replaced", F.lit(False)).alias("replaced"),
                           *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c)
                             for c in ("old_instances", "old_rates", "new_instances", "new_rates")]), "reload-report")
    repo.append(RELOADED, headers)
    return report


def reload_events(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Reload every event of the repository at ``root`` that has landed lines.

    New rows go to ``target``, by default a fresh folder under the work folder;
    readers of ``root`` and ``target`` together see the reloaded events.
    """
    repo = Repository(spark, [root], write_root=target or new_run_dir(spark, "reloaded"))
    return reload(read_feed_lines(spark, root), repo)


# --- the answers as DuckDB statements ------------------------------------
# Independent statements of what the feed jobs above return, written
# directly over the ``feed_lines`` table with DuckDB's JSON functions.  They
# test admission with an EXISTS over all earlier definitions, unlike the
# first-definition join the Spark jobs use.

FEED_MESSAGES_CTE = r"""
WITH lines AS (
    SELECT row_number() OVER () AS rid, path, line_no, value,
           split_part(path, '/', 1) AS event_id,
           CASE WHEN strpos(path, '/') > 0 THEN substr(path, strpos(path, '/') + 1) END AS file
    FROM feed_lines
),
docs AS (
    SELECT *, CASE WHEN json_valid(value) THEN value::JSON END AS doc
    FROM lines
    WHERE NOT regexp_matches(coalesce(value, ''), '^\s*$')
),
changes AS (
    SELECT rid,
           unnest(json_extract(doc, '$.mc[*]')) AS ch,
           unnest(generate_series(0, CAST(json_array_length(doc, '$.mc') AS BIGINT) - 1)) AS mc_pos
    FROM docs
    WHERE json_type(doc) = 'OBJECT' AND json_type(doc, '$.mc') = 'ARRAY'
),
entries AS (
    SELECT rid, mc_pos,
           unnest(json_extract(ch, '$.rc[*]')) AS e,
           unnest(generate_series(0, CAST(json_array_length(ch, '$.rc') AS BIGINT) - 1)) AS rc_pos
    FROM changes
    WHERE json_type(ch, '$.rc') = 'ARRAY'
),
bad_changes AS (
    SELECT rid, bool_or(coalesce(json_type(ch, '$.id'), 'NULL') = 'NULL') AS no_id
    FROM changes GROUP BY rid
),
bad_entries AS (
    SELECT rid,
           bool_or(coalesce(json_type(e, '$.id'), 'NULL') = 'NULL') AS no_id,
           bool_or(coalesce(json_type(e, '$.ltp'), 'NULL') = 'NULL') AS no_ltp
    FROM entries GROUP BY rid
),
classified AS (
    SELECT d.*,
           CASE
             WHEN d.doc IS NULL OR json_type(d.doc) <> 'OBJECT' THEN 'malformed'
             WHEN coalesce(json_type(d.doc, '$.pt'), 'NULL') NOT IN ('UBIGINT', 'BIGINT') THEN 'missing_pt'
             WHEN coalesce(json_type(d.doc, '$.mc'), 'NULL') <> 'ARRAY' THEN 'missing_mc'
             WHEN coalesce(bc.no_id, false) OR coalesce(be.no_id, false) THEN 'missing_id'
             WHEN coalesce(be.no_ltp, false) THEN 'missing_ltp'
           END AS reason
    FROM docs d
    LEFT JOIN bad_changes bc USING (rid)
    LEFT JOIN bad_entries be USING (rid)
),
messages AS (
    SELECT rid, event_id, path, file, line_no, value, doc,
           CAST(json_extract(doc, '$.pt') AS BIGINT) AS pt
    FROM classified WHERE reason IS NULL
),
defs AS (
    SELECT m.rid, m.event_id, m.path, m.file, m.line_no, m.pt, c.mc_pos,
           json_extract_string(c.ch, '$.id') AS market_id,
           json_extract(c.ch, '$.marketDefinition') AS md,
           json_extract_string(c.ch, '$.marketDefinition.eventId') AS payload_event_id
    FROM messages m JOIN changes c USING (rid)
    WHERE coalesce(json_type(c.ch, '$.marketDefinition'), 'NULL') <> 'NULL'
),
counting AS (
    SELECT * FROM defs WHERE payload_event_id = event_id
),
runner_rows AS (
    SELECT d.*,
           unnest(json_extract(md, '$.runners[*]')) AS r,
           unnest(generate_series(0, CAST(json_array_length(md, '$.runners') AS BIGINT) - 1)) AS runner_pos
    FROM counting d
    WHERE json_type(md, '$.runners') = 'ARRAY'
),
listings AS (
    SELECT event_id, path, file, line_no, pt, mc_pos, runner_pos, market_id,
           CAST(json_extract(r, '$.id') AS BIGINT) AS runner_id,
           market_id || '_' || CAST(CAST(json_extract(r, '$.id') AS BIGINT) AS VARCHAR) AS instance_id,
           json_extract_string(r, '$.name') AS runner_name,
           json_extract_string(r, '$.status') AS status,
           coalesce(json_extract_string(md, '$.marketType'), 'None') AS market_type,
           json_extract_string(md, '$.bettingType') AS betting_type,
           json_extract_string(md, '$.eventTypeId') AS event_type_id,
           json_extract_string(md, '$.marketTime') AS market_time_text
    FROM runner_rows
    WHERE json_extract(r, '$.id') IS NOT NULL AND json_type(r, '$.id') <> 'NULL'
),
all_ticks AS (
    SELECT m.event_id, m.path, m.file, m.line_no, m.pt, en.mc_pos, en.rc_pos,
           json_extract_string(c.ch, '$.id') AS market_id,
           CAST(json_extract(en.e, '$.id') AS BIGINT) AS runner_id,
           json_extract_string(c.ch, '$.id') || '_' || CAST(CAST(json_extract(en.e, '$.id') AS BIGINT) AS VARCHAR) AS instance_id,
           CAST(json_extract(en.e, '$.ltp') AS DOUBLE) AS rate
    FROM messages m
    JOIN entries en USING (rid)
    JOIN changes c ON c.rid = en.rid AND c.mc_pos = en.mc_pos
),
marked_ticks AS (
    SELECT t.*, EXISTS (
        SELECT 1 FROM listings d
        WHERE d.event_id = t.event_id AND d.instance_id = t.instance_id
          AND (d.pt < t.pt OR (d.pt = t.pt AND (d.file < t.file OR (d.file = t.file AND (
               d.line_no < t.line_no OR (d.line_no = t.line_no AND d.mc_pos <= t.mc_pos))))))
    ) AS admitted
    FROM all_ticks t
)
"""

INGEST_REJECTS_SQL = FEED_MESSAGES_CTE + """
SELECT path, line_no, reason, value FROM classified WHERE reason IS NOT NULL
"""

MESSAGE_COUNTS_SQL = FEED_MESSAGES_CTE + """
SELECT event_id, count(*) AS message_count FROM messages GROUP BY event_id
"""

PARSE_FEED_MESSAGES_SQL = FEED_MESSAGES_CTE + """
SELECT event_id, path, line_no, pt, CAST(json_array_length(doc, '$.mc') AS INTEGER) AS change_count
FROM messages
"""

EVENT_TIMELINE_SQL = FEED_MESSAGES_CTE + """
SELECT event_id, path, line_no, pt,
       row_number() OVER (PARTITION BY event_id ORDER BY pt, file, line_no) AS seq
FROM messages
"""

INGEST_EVENTS_SQL = FEED_MESSAGES_CTE + """
, first_def AS (
    SELECT event_id, md, row_number() OVER (
        PARTITION BY event_id ORDER BY pt, file, line_no, mc_pos) AS k
    FROM counting
)
SELECT f.event_id,
       json_extract_string(f.md, '$.eventName') AS event_name,
       date_trunc('second', CAST(try_cast(json_extract_string(f.md, '$.openDate') AS TIMESTAMPTZ)
                                 AT TIME ZONE 'UTC' AS TIMESTAMP)) AS event_date,
       coalesce(json_extract_string(f.md, '$.countryCode'), '') AS country_code,
       CAST(json_extract(f.md, '$.regulators') AS VARCHAR[]) AS regulators,
       (SELECT count(*) FROM messages m WHERE m.event_id = f.event_id) AS message_count
FROM first_def f WHERE k = 1
"""

INGEST_INSTANCE_RATES_SQL = FEED_MESSAGES_CTE + """
SELECT DISTINCT event_id, instance_id,
       make_timestamp((pt // 1000) * 1000000) AS ts, rate
FROM marked_ticks WHERE admitted
"""

INGEST_ORPHAN_TICKS_SQL = FEED_MESSAGES_CTE + """
SELECT event_id, path, line_no, CAST(rc_pos AS INTEGER) AS rc_pos, instance_id, pt, rate
FROM marked_ticks WHERE NOT admitted
"""

INGEST_MARKET_INSTANCES_SQL = FEED_MESSAGES_CTE + """
, ordered AS (
    SELECT *,
           row_number() OVER (PARTITION BY event_id, instance_id
                              ORDER BY pt, file, line_no, mc_pos, runner_pos) AS first_k,
           row_number() OVER (PARTITION BY event_id, instance_id
                              ORDER BY pt DESC, file DESC, line_no DESC, mc_pos DESC, runner_pos DESC) AS last_k
    FROM listings
),
firsts AS (SELECT * FROM ordered WHERE first_k = 1),
lasts AS (SELECT event_id, instance_id, status AS result FROM ordered WHERE last_k = 1),
spans AS (SELECT event_id, instance_id, min(pt) AS p0, max(pt) AS p1 FROM listings GROUP BY ALL),
tick_spans AS (
    SELECT event_id, instance_id, min(pt) AS t0, max(pt) AS t1
    FROM marked_ticks WHERE admitted GROUP BY ALL
),
event_dates AS (
    SELECT event_id,
           date_trunc('second', CAST(try_cast(json_extract_string(md, '$.openDate') AS TIMESTAMPTZ)
                                     AT TIME ZONE 'UTC' AS TIMESTAMP)) AS event_date
    FROM (SELECT event_id, md, row_number() OVER (
              PARTITION BY event_id ORDER BY pt, file, line_no, mc_pos) AS k FROM counting)
    WHERE k = 1
)
SELECT f.instance_id, f.event_id, f.market_id, f.runner_id, f.event_type_id, f.betting_type,
       f.market_type,
       date_trunc('second', CAST(try_cast(f.market_time_text AS TIMESTAMPTZ)
                                 AT TIME ZONE 'UTC' AS TIMESTAMP)) AS market_time,
       make_timestamp((s.p0 // 1000) * 1000000) AS start_time,
       make_timestamp((s.p1 // 1000) * 1000000) AS end_time,
       make_timestamp((ts.t0 // 1000) * 1000000) AS first_tick_time,
       make_timestamp((ts.t1 // 1000) * 1000000) AS last_tick_time,
       f.runner_name AS instance_name, l.result, e.event_date
FROM firsts f
JOIN lasts l USING (event_id, instance_id)
JOIN spans s USING (event_id, instance_id)
LEFT JOIN tick_spans ts USING (event_id, instance_id)
LEFT JOIN event_dates e USING (event_id)
"""
