"""Results and best rates of markets, passed on as soon as they close.

Each micro-batch starts from the state that the batch before it left: one row
per runner of an open market, and one marker per closed market.  It adds its
own definitions and best rates to them, emits the runners of markets that
close in it, and writes the state for the next batch.  Only that one state is
read, so a batch costs as much late in a stream as early on.

Ticks are reduced to one row per runner by ordinary joins and aggregations,
so a heavily traded market is spread over many tasks.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from oddsbook.functions.columns import epoch_ms_to_second
from oddsbook.operators.parse import parse_changes
from oddsbook.operators.peaks import DEFAULT_CAP
from oddsbook.operators.replay import definitions, runner_entries, ticks
from oddsbook.plans.ingest import FEED_MESSAGES_CTE
from oddsbook.session import new_run_dir, stage
from oddsbook.sources.commits import attempt_folder, begin_batch, commit_batch, committed_attempt
from oddsbook.sources.tables import stream_table
from oddsbook.streaming.runner import read_batches, run_stream, write_batch

MARKET = ["path", "market_id"]
RUNNER = [*MARKET, "runner_id"]
# ``peak`` holds the rate and, negated, its time: the greatest is the highest
# rate at its earliest time.  A closed market keeps a row without a runner.
STATE_SCHEMA = ("path string, market_id string, runner_id bigint, instance_name string, "
                "peak struct<rate: double, before: bigint>")
CLOSED_SCHEMA = ("path string, event_id string, market_id string, runner_id bigint, instance_name string, "
                 "result string, closed_at timestamp_ntz, peak_rate double, peak_ts timestamp_ntz")


def fold_closings(lines: DataFrame, state: DataFrame, cap: float = DEFAULT_CAP) -> tuple[DataFrame, DataFrame]:
    """The runners of markets that close in ``lines``, and the state after them."""
    changes = stage(parse_changes(lines.select("path", "line_no", "value"), keep_value="none"), "closing-changes")
    at = F.struct("line_no", "mc_pos")
    shut = state.filter("runner_id is null").select(*MARKET)
    closings = (definitions(changes).filter("counting and md_status = 'CLOSED'")
                .groupBy(*MARKET).agg(F.min(F.struct("line_no", "mc_pos", "pt", "event_id")).alias("closing"))
                .join(shut, MARKET, "left_anti"))
    listed = (runner_entries(changes).filter("counting and runner_id is not null")
              .join(shut, MARKET, "left_anti"))
    results = (listed.join(closings, MARKET)
               .filter((F.col("line_no") == F.col("closing.line_no")) & (F.col("mc_pos") == F.col("closing.mc_pos")))
               .groupBy(*RUNNER).agg(F.max_by("status", "runner_pos").alias("result")))
    firsts = listed.groupBy(*RUNNER).agg(F.min(at).alias("since"),
                                         F.min_by("runner_name", F.struct("line_no", "mc_pos", "runner_pos"))
                                         .alias("instance_name"))
    known = state.filter("runner_id is not null")
    # Runners of earlier batches were listed before any line of this one.
    since = (known.select(*RUNNER, F.lit(None).cast(firsts.schema["since"].dataType).alias("since"))
             .unionByName(firsts.join(known, RUNNER, "left_anti").select(*RUNNER, "since")))
    peaks = (ticks(changes).filter(F.col("rate") < cap)
             .join(since, RUNNER).filter(F.col("since").isNull() | (at >= F.col("since")))
             .join(closings, MARKET, "left")
             .filter(F.col("closing").isNull() | (F.col("line_no") <= F.col("closing.line_no")))
             .groupBy(*RUNNER).agg(F.max(F.struct("rate", (-F.col("pt")).alias("before"))).alias("peak")))
    new = firsts.join(peaks, RUNNER, "full").select(
        *RUNNER, F.when(F.col("since").isNotNull(), F.struct(F.lit(1).alias("turn"), "instance_name")).alias("name"),
        "peak")
    old = known.select(*RUNNER, F.struct(F.lit(0).alias("turn"), "instance_name").alias("name"), "peak")
    runners = (old.unionByName(new).groupBy(*RUNNER)
               .agg(F.min_by("name.instance_name", "name.turn").alias("instance_name"), F.max("peak").alias("peak")))
    closed = runners.join(results, RUNNER).join(closings, MARKET).select(
        "path", F.col("closing.event_id").alias("event_id"), "market_id", "runner_id", "instance_name", "result",
        epoch_ms_to_second("closing.pt").alias("closed_at"), F.col("peak.rate").alias("peak_rate"),
        epoch_ms_to_second(-F.col("peak.before")).alias("peak_ts"))
    after = (runners.join(closings, MARKET, "left_anti")
             .unionByName(shut.unionByName(closings.select(*MARKET)), allowMissingColumns=True))
    return closed, after


def read_state(spark: SparkSession, output_dir: str, batch_id: int) -> DataFrame:
    """What batch ``batch_id`` left for the next one; empty before the first."""
    attempt = committed_attempt(spark, output_dir, batch_id)
    if attempt is None:
        return spark.createDataFrame([], STATE_SCHEMA)
    folder = attempt_folder(os.path.join(output_dir, "state"), batch_id, attempt)
    return spark.read.schema(STATE_SCHEMA).parquet(folder)


def closed_markets(lines: DataFrame, output_dir: str, checkpoint_dir: str, cap: float = DEFAULT_CAP) -> DataFrame:
    """Run a stream of feed lines to its end; return all runners of closed markets.

    A market closes with its first counting definition of status CLOSED, and
    nothing after that line changes its rows.  Each file's lines have to
    arrive in order, over any number of micro-batches.  ``peak_rate`` is a
    runner's highest rate below ``cap`` since a definition first listed it, and
    ``peak_ts`` the first time it was offered; both are null without one.
    """
    spark = lines.sparkSession

    def process(batch: DataFrame, batch_id: int) -> None:
        attempt = begin_batch(spark, output_dir, batch_id)
        if attempt is None:
            return
        closed, after = fold_closings(batch, read_state(spark, output_dir, batch_id - 1), cap)
        write_batch(closed, os.path.join(output_dir, "closed"), batch_id, attempt)
        write_batch(after, os.path.join(output_dir, "state"), batch_id, attempt)
        commit_batch(spark, output_dir, batch_id, attempt)

    run_stream(lines, process, checkpoint_dir)
    return read_batches(spark, os.path.join(output_dir, "closed"), CLOSED_SCHEMA, output_dir).drop("batch_id")


def closed_markets_stream(spark: SparkSession, root: str, work: str | None = None,
                          max_files_per_trigger: int = 1) -> DataFrame:
    """Results and best rates of closed markets over ``<root>/feed_lines`` read as a stream."""
    work = work or new_run_dir(spark, "closed-markets")
    lines = stream_table(spark, root, "feed_lines", max_files_per_trigger)
    return closed_markets(lines, os.path.join(work, "markets"), os.path.join(work, "_checkpoint"))


# --- the answer as a DuckDB statement ------------------------------------

CLOSED_MARKETS_STREAM_SQL = FEED_MESSAGES_CTE + f"""
, closings AS (
    SELECT path, market_id, event_id, line_no, mc_pos, pt FROM counting
    WHERE json_extract_string(md, '$.status') = 'CLOSED'
    QUALIFY row_number() OVER (PARTITION BY path, market_id ORDER BY line_no, mc_pos) = 1
),
results AS (
    SELECT l.path, c.event_id, l.market_id, l.runner_id, c.line_no, c.pt, arg_max_null(l.status, l.runner_pos) AS result
    FROM listings l JOIN closings c USING (path, market_id, line_no, mc_pos) GROUP BY ALL
),
firsts AS (
    SELECT path, market_id, runner_id, line_no AS since_line, mc_pos AS since_change, runner_name FROM listings
    QUALIFY row_number() OVER (PARTITION BY path, market_id, runner_id ORDER BY line_no, mc_pos, runner_pos) = 1
),
peaks AS (
    SELECT t.path, t.market_id, t.runner_id, t.rate, t.pt
    FROM all_ticks t JOIN results r USING (path, market_id, runner_id) JOIN firsts f USING (path, market_id, runner_id)
    WHERE t.rate < {DEFAULT_CAP} AND t.line_no <= r.line_no AND (t.line_no, t.mc_pos) >= (f.since_line, f.since_change)
    QUALIFY row_number() OVER (PARTITION BY path, market_id, runner_id ORDER BY t.rate DESC, t.pt) = 1
)
SELECT r.path, r.event_id, r.market_id, r.runner_id, f.runner_name AS instance_name, r.result,
       make_timestamp((r.pt // 1000) * 1000000) AS closed_at, p.rate AS peak_rate,
       make_timestamp((p.pt // 1000) * 1000000) AS peak_ts
FROM results r JOIN firsts f USING (path, market_id, runner_id) LEFT JOIN peaks p USING (path, market_id, runner_id)
"""
