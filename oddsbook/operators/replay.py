"""Replay order of an event folder, and the flat rows the fold works on.

An event folder's messages are replayed in the order ``pt``, then file name
(binary order), then line number; inside a message, changes in list order;
inside one change the market definition applies before its rate changes,
and rate changes follow list order.  That order is a plain comparable value,
``replay_key``, so "first definition", "last status" and "was this runner
defined before this tick" become ordinary aggregates and joins (``min_by``,
``max_by``, a comparison after an equi-join) instead of a sequential fold
over one event in one task.  A very large event folder is therefore spread
over many tasks like any other data.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from oddsbook.functions.columns import epoch_ms_to_second, instance_key
from oddsbook.operators.parse import vget

# Inside one change the definition (0) comes before its rate changes (1).
DEFINITION_STEP = 0
TICK_STEP = 1


def replay_key(step: int | Column, item_pos) -> Column:
    """Comparable replay position of a definition entry or a tick."""
    step_col = step if isinstance(step, Column) else F.lit(step)
    item_col = item_pos if isinstance(item_pos, Column) else F.col(item_pos)
    return F.struct(
        F.col("pt").alias("pt"),
        F.col("file").alias("file"),
        F.col("line_no").alias("line_no"),
        F.col("mc_pos").alias("mc_pos"),
        step_col.alias("step"),
        item_col.alias("item_pos"),
    )


# Market-definition keys read into definition rows, with their Spark types.
DEFINITION_FIELDS = {
    "payload_event_id": ("eventId", "string"),
    "event_name": ("eventName", "string"),
    "country_code": ("countryCode", "string"),
    "regulators": ("regulators", "array<string>"),
    "open_date": ("openDate", "string"),
    "market_type": ("marketType", "string"),
    "betting_type": ("bettingType", "string"),
    "event_type_id": ("eventTypeId", "string"),
    "market_time": ("marketTime", "string"),
    "md_status": ("status", "string"),
    "in_play": ("inPlay", "boolean"),
}


def _definition_changes(changes: DataFrame) -> DataFrame:
    defs = changes.filter(F.col("md").isNotNull())
    fields = [vget("md", f"$.{key}", type_).alias(name)
              for name, (key, type_) in DEFINITION_FIELDS.items()]
    return defs.select("event_id", "path", "file", "line_no", "pt", "mc_pos", "market_id",
                       "md", *fields).withColumn(
        "counting", F.coalesce(F.col("payload_event_id") == F.col("event_id"), F.lit(False)))


def definitions(changes: DataFrame) -> DataFrame:
    """One row per change that carries a market definition.

    ``counting`` is true when the definition's eventId equals the folder:
    only those shape the repository.  Columns: event_id, path, file, line_no,
    pt, mc_pos, market_id, payload_event_id, counting, the definition's
    fields (event_name, country_code, regulators, open_date, market_type,
    betting_type, event_type_id, market_time, md_status, in_play) and
    active_runners.
    """
    defs = _definition_changes(changes)
    runners = vget("md", "$.runners", "array<variant>")
    active = F.size(F.filter(runners, lambda r: F.coalesce(
        vget(r, "$.status", "string") == F.lit("ACTIVE"), F.lit(False))))
    return defs.select(
        "event_id", "path", "file", "line_no", "pt", "mc_pos", "market_id",
        "payload_event_id", "counting", *[n for n in DEFINITION_FIELDS if n != "payload_event_id"],
        F.when(runners.isNull(), F.lit(0)).otherwise(active).cast("int").alias("active_runners"))


def runner_entries(changes: DataFrame) -> DataFrame:
    """One row per runner listed by a definition, with its replay key."""
    defs = _definition_changes(changes)
    rows = defs.select("*", F.posexplode(vget("md", "$.runners", "array<variant>"))
                       .alias("runner_pos", "_r"))
    return rows.select(
        "event_id", "path", "file", "line_no", "pt", "mc_pos", "runner_pos",
        "market_id", "payload_event_id", "counting",
        vget("_r", "$.id", "bigint").alias("runner_id"),
        instance_key("market_id", vget("_r", "$.id", "bigint")).alias("instance_id"),
        vget("_r", "$.name", "string").alias("runner_name"),
        vget("_r", "$.status", "string").alias("status"),
        F.coalesce(F.col("market_type"), F.lit("None")).alias("market_type"),
        "betting_type", "event_type_id",
        F.col("market_time").alias("market_time_text"),
        replay_key(DEFINITION_STEP, "runner_pos").alias("replay_key"),
    )


def ticks(changes: DataFrame) -> DataFrame:
    """One row per rate-change entry of every change, before admission."""
    rows = changes.filter(F.col("rc_pos").isNotNull())
    return rows.select(
        "event_id", "path", "file", "line_no", "pt", "mc_pos", "rc_pos", "market_id",
        "runner_id",
        instance_key("market_id", "runner_id").alias("instance_id"),
        "rate",
        epoch_ms_to_second("pt").alias("ts"),
        replay_key(TICK_STEP, "rc_pos").alias("replay_key"),
    )
