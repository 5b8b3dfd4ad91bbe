"""Parse landed feed lines into per-change rows, with a quarantine for bad lines.

Input is any DataFrame of ``(path, line_no, value)``: one row per line of a
landed market file.  Each line is parsed once into a VARIANT, which keeps
exact JSON types, so the checks below can tell an integer ``pt`` from a
decimal or a string.  Fields are read with ``try_variant_get`` one by one,
so one odd field never hides the rest of a message.

A line is

* ``blank``  -- empty or white space only; skipped, never a reject;
* a reject  -- the first failing test gives the reason:
  ``malformed`` (not a JSON object), ``missing_pt`` (pt absent, null or not
  an integer), ``missing_mc`` (mc absent or not an array), ``missing_id`` (a
  change or a rate-change entry without id), ``missing_ltp`` (a rate-change
  entry without ltp);
* otherwise a message.

``parse_changes`` explodes every message into one row per rate change
(``mc`` element, then ``rc`` entry), with the runner id and rate as plain
columns and the change's market definition kept as a VARIANT on the
change's first row.  That table is flat, so it is cheap to write and read again; ticks, lines and
definitions are filters of it and runners one more explode (see
``oddsbook.operators.replay``).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from oddsbook.functions.columns import file_of, folder_of
from oddsbook.session import stage

# Reject reasons, in the order the tests are applied.
REJECT_REASONS = ("malformed", "missing_pt", "missing_mc", "missing_id", "missing_ltp")

LINE_COLUMNS = ["event_id", "path", "file", "line_no", "kind", "reason", "pt"]



def vget(v, path: str, type_: str) -> Column:
    """A typed field of a VARIANT value; null if absent or of another type."""
    return F.try_variant_get(F.col(v) if isinstance(v, str) else v, path, type_)


def _typed_changes(mc: Column) -> Column:
    """The changes as ``array<struct<id, md: VARIANT, rc: array<struct<id, ltp>>>>``.

    Each field is read once here; validation and the explodes then use the
    typed values instead of reading the VARIANT again.
    """
    return F.transform(mc, lambda c: F.struct(
        vget(c, "$.id", "string").alias("id"),
        F.variant_get(c, "$.marketDefinition", "variant").alias("md"),
        F.transform(vget(c, "$.rc", "array<variant>"), lambda e: F.struct(
            vget(e, "$.id", "bigint").alias("id"),
            vget(e, "$.ltp", "double").alias("ltp"))).alias("rc")))


def _missing_id(mc: Column) -> Column:
    return F.exists(mc, lambda c: c["id"].isNull() | F.exists(c["rc"], lambda e: e["id"].isNull()))


def _missing_ltp(mc: Column) -> Column:
    return F.exists(mc, lambda c: F.exists(c["rc"], lambda e: e["ltp"].isNull()))


def classify_lines(lines: DataFrame, keep_value: str = "reject") -> DataFrame:
    """One row per line: event_id, path, file, line_no, kind, reason, pt,
    value and ``mc`` (the message's changes: id, market definition as a
    VARIANT, and rate changes as (id, ltp) pairs).

    ``value`` is the raw text: for rejects only (``keep_value='reject'``),
    for every line (``'all'``) or never (``'none'``).
    """
    value = F.col("value")
    blank = F.coalesce(value.rlike(r"^\s*$"), F.lit(True))
    staged = lines.select(
        "path", "line_no", "value",
        folder_of("path").alias("event_id"),
        file_of("path").alias("file"),
        blank.alias("_blank"),
        # As the first of two list elements, so that text after the object shows.
        F.when(~blank, F.try_parse_json(F.concat(F.lit("["), value, F.lit(',"#end"]')))).alias("_list"),
    )
    followed = F.try_variant_get("_list", "$[1]", "string") == "#end"
    staged = staged.withColumn("_v", F.when(followed, F.try_variant_get("_list", "$[0]", "variant"))).drop("_list")
    v = F.col("_v")
    staged = staged.select(
        "*",
        (v.isNotNull() & value.rlike(r"^\s*\{")).alias("_object"),
        F.schema_of_variant(F.variant_get(v, "$.pt", "variant")).alias("_pt_type"),
        _typed_changes(vget(v, "$.mc", "array<variant>")).alias("_mc"),
    )
    mc = F.col("_mc")
    reason = (F.when(F.col("_blank"), F.lit(None).cast("string"))
              .when(~F.col("_object"), F.lit("malformed"))
              .when(F.coalesce(F.col("_pt_type"), F.lit("")) != F.lit("BIGINT"), F.lit("missing_pt"))
              .when(mc.isNull(), F.lit("missing_mc"))
              .when(_missing_id(mc), F.lit("missing_id"))
              .when(_missing_ltp(mc), F.lit("missing_ltp")))
    staged = staged.withColumn("reason", reason)
    kind = (F.when(F.col("_blank"), F.lit("blank"))
            .when(F.col("reason").isNotNull(), F.lit("reject"))
            .otherwise(F.lit("message")))
    staged = staged.withColumn("kind", kind)
    message = F.col("kind") == F.lit("message")
    if keep_value == "all":
        kept = value
    elif keep_value == "reject":
        kept = F.when(F.col("kind") == F.lit("reject"), value)
    else:
        kept = F.lit(None).cast("string")
    return staged.select(
        "event_id", "path", "file", "line_no", "kind", "reason",
        F.when(message, vget(v, "$.pt", "bigint")).alias("pt"),
        kept.alias("value"),
        F.when(message, mc).alias("mc"))


def parse_changes(lines: DataFrame, keep_value: str = "reject") -> DataFrame:
    """One row per rate change of every message, flat.

    Each change of ``mc`` is exploded, then each entry of its ``rc``; a
    change without rate changes, and any line that is not a message (or a
    message with an empty ``mc``), keeps one row with null positions.
    Columns: event_id, path, file, line_no, kind, reason, pt, value, mc_pos,
    market_id, rc_pos, runner_id, rate, md.  ``md`` (the change's market
    definition, VARIANT) is set on the change's first row only, so each
    definition appears once.
    """
    lines_ = classify_lines(lines, keep_value)
    changes = lines_.select(*LINE_COLUMNS, "value",
                            F.posexplode_outer("mc").alias("mc_pos", "_c"))
    md = F.col("_c.md")
    changes = changes.select(
        *LINE_COLUMNS, "value", "mc_pos",
        F.col("_c.id").alias("market_id"),
        F.when(md.isNotNull() & ~F.is_variant_null(md), md).alias("_md"),
        F.col("_c.rc").alias("_rc"))
    entries = changes.select("*", F.posexplode_outer("_rc").alias("rc_pos", "_e"))
    first_of_change = F.col("rc_pos").isNull() | (F.col("rc_pos") == 0)
    return entries.select(
        *LINE_COLUMNS, "value", "mc_pos", "market_id", "rc_pos",
        F.col("_e.id").alias("runner_id"),
        F.col("_e.ltp").alias("rate"),
        F.when(first_of_change, F.col("_md")).alias("md"))


def line_rows(changes: DataFrame) -> DataFrame:
    """One row per line of a ``parse_changes`` table."""
    first = ((F.col("mc_pos").isNull() | (F.col("mc_pos") == 0))
             & (F.col("rc_pos").isNull() | (F.col("rc_pos") == 0)))
    return changes.filter(first).select(*LINE_COLUMNS, "value")


def line_table(lines: DataFrame, keep_value: str = "reject") -> DataFrame:
    """One row per line (event_id, path, file, line_no, kind, reason, pt,
    value, change_count), staged.

    Filters on ``kind`` are applied to this staged table: a filter placed
    directly over the parse would be pushed below it, and the optimizer
    would then evaluate the parse once for the filter and again for the
    columns.
    """
    counted = classify_lines(lines, keep_value).select(
        *LINE_COLUMNS, "value",
        F.when(F.col("kind") == "message", F.size("mc")).cast("int").alias("change_count"))
    return stage(counted, "feed-lines")


def parse_messages(lines: DataFrame, keep_value: bool = False) -> DataFrame:
    """Messages only: ``event_id, path, file, line_no, pt[, value]``."""
    rows = line_table(lines, "all" if keep_value else "none")
    cols = ["event_id", "path", "file", "line_no", "pt"] + (["value"] if keep_value else [])
    return rows.filter(F.col("kind") == "message").select(*cols)


def rejects(lines: DataFrame) -> DataFrame:
    """Rejected lines with their reason: ``path, line_no, reason, value``."""
    return (line_table(lines).filter(F.col("kind") == "reject")
            .select("path", "line_no", "reason", "value"))
