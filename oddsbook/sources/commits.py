"""Append-only micro-batch output with commit markers.

Each attempt at micro-batch ``n`` writes into folders
``.../batch_id=<n>/attempt=<id>``; when all of the batch's writes are done a
marker ``<root>/_commits/batch_id=<n>/attempt=<id>`` is written last.
Readers keep, per batch, the committed attempt only.  A failed attempt's
files are never read, and nothing is overwritten or deleted.
"""

from __future__ import annotations

import os
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

BATCH_COLUMN = "batch_id"
ATTEMPT_COLUMN = "attempt"
COMMITS = "_commits"


def read_or_none(spark: SparkSession, path: str) -> DataFrame | None:
    try:
        return spark.read.parquet(path)
    except AnalysisException:
        # Nothing written there yet: the folder is absent or empty.
        return None


def committed_attempts(spark: SparkSession, root: str) -> DataFrame:
    """``(batch_id, attempt)`` of every committed micro-batch under ``root``."""
    marks = read_or_none(spark, os.path.join(root, COMMITS))
    if marks is None:
        return spark.createDataFrame([], f"{BATCH_COLUMN} bigint, {ATTEMPT_COLUMN} string")
    return marks.select(F.col(BATCH_COLUMN).cast("long"), F.col(ATTEMPT_COLUMN).cast("string"))


def committed_attempt(spark: SparkSession, root: str, batch_id: int) -> str | None:
    """The committed attempt of one micro-batch; reads that batch's marker only."""
    mark = read_or_none(spark, os.path.join(root, COMMITS, f"{BATCH_COLUMN}={batch_id}"))
    row = None if mark is None else mark.select(F.col(ATTEMPT_COLUMN).cast("string")).first()
    return row and row[0]


def begin_batch(spark: SparkSession, root: str, batch_id: int) -> str | None:
    """A new attempt id for ``batch_id``, or None if it is committed already."""
    if committed_attempt(spark, root, batch_id) is not None:
        return None
    # The letter in front keeps an id of digits from being read as a number.
    return "a" + uuid.uuid4().hex[:16]


def commit_batch(spark: SparkSession, root: str, batch_id: int, attempt: str) -> None:
    """Mark ``attempt`` as the committed output of ``batch_id``."""
    marker = spark.createDataFrame([(attempt,)], f"{ATTEMPT_COLUMN} string")
    marker.write.mode("errorifexists").parquet(
        os.path.join(root, COMMITS, f"{BATCH_COLUMN}={batch_id}", f"{ATTEMPT_COLUMN}={attempt}"))


def attempt_folder(output_dir: str, batch_id: int, attempt: str) -> str:
    return os.path.join(output_dir, f"{BATCH_COLUMN}={batch_id}", f"{ATTEMPT_COLUMN}={attempt}")


def keep_committed(rows: DataFrame, commits_root: str) -> DataFrame:
    """Rows of committed attempts only (rows carry batch_id and attempt)."""
    rows = (rows.withColumn(BATCH_COLUMN, F.col(BATCH_COLUMN).cast("long"))
            .withColumn(ATTEMPT_COLUMN, F.col(ATTEMPT_COLUMN).cast("string")))
    committed = committed_attempts(rows.sparkSession, commits_root)
    return rows.join(committed, [BATCH_COLUMN, ATTEMPT_COLUMN], "left_semi")
