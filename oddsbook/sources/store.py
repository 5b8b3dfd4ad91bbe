"""Listing a landing store of files ``<root>/<event id>/<file>``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def list_landing_store(spark: SparkSession, root: str) -> DataFrame:
    """Every object under ``root`` as ``path, size_bytes, modified_at``.

    The shape of the ``feed_files`` table, so the store jobs run on a real
    landing folder.  Spark's ``binaryFile`` source lists the files without
    reading their content (only ``path``, ``length`` and
    ``modificationTime`` are selected); like every Spark file source it
    skips hidden names (a leading '.' or '_'), and it leaves out zero-byte
    files.  Both are objects the manifests skip anyway.
    """
    base = root.rstrip("/")
    files = (spark.read.format("binaryFile")
             .option("recursiveFileLookup", "true")
             .load(base)
             .select("path", "length", "modificationTime"))
    rel = F.regexp_extract(F.url_decode(F.col("path")), r"([^/]+/[^/]+|[^/]+)$", 1)
    return files.select(rel.alias("path"), F.col("length").alias("size_bytes"),
                        F.col("modificationTime").cast("timestamp_ntz").alias("modified_at"))
