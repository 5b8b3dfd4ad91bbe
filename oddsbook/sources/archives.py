"""Downloaded tar archives of bz2-compressed market files.

Archives hold members ``data/xds/historic/BASIC/<event id>/<file>.bz2``.
The scan lists archive paths with Spark's ``binaryFile`` source (without
reading their content on the driver), spreads them over tasks, and each
task streams its archives member by member: a member is decompressed and
split into lines in bounded batches, never extracted to disk and never
held whole in a pandas frame.  Empty members, and uncompressed ones with a
hidden name (a leading '.' or '_'), yield nothing.
"""

from __future__ import annotations

import bz2
import io
import tarfile
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from oddsbook.sources import paths
from oddsbook.sources.manifests import file_named_in

# Folder prefix of market files inside the downloaded archives.
MEMBER_PREFIX = "data/xds/historic/BASIC/"
# Suffix of compressed market files.
COMPRESSED_SUFFIX = ".bz2"

LINES_SCHEMA = "path string, line_no bigint, value string"
# Rows per pandas frame handed back to Spark.
BATCH_ROWS = 50_000


def _open(path: str):
    """Open a local or remote archive path as a binary stream."""
    if path.startswith("file:"):
        from urllib.parse import urlparse

        return open(urlparse(path).path, "rb")
    if "://" not in path:
        return open(path, "rb")
    from pyarrow import fs

    filesystem, inner = fs.FileSystem.from_uri(path)
    return filesystem.open_input_stream(inner)


def member_path(name: str, prefix: str = MEMBER_PREFIX) -> str | None:
    """Landed path of an archive member, or None for a member to skip."""
    if not name.startswith(prefix):
        return None
    rel = name[len(prefix):]
    compressed = rel.endswith(COMPRESSED_SUFFIX)
    if compressed:
        rel = rel[: -len(COMPRESSED_SUFFIX)]
    file_name = rel.rsplit("/", 1)[-1]
    junk = not compressed and file_name.startswith((".", "_"))
    if not file_name or "/" not in rel or junk:
        return None
    return rel


def split_lines(text: str) -> list[str]:
    """Lines of a text file: a final line without a newline is kept, and
    the empty piece after a final newline is not a line."""
    lines = text.split("\n")
    if lines and lines[-1] == "":
        lines.pop()
    return lines


def _archive_lines(path: str, prefix: str) -> Iterator[tuple[str, int, str]]:
    with _open(path) as raw, tarfile.open(fileobj=raw, mode="r|*") as tar:
        for member in tar:
            if not member.isfile() or member.size == 0:
                continue
            landed = member_path(member.name, prefix)
            if landed is None:
                continue
            data = tar.extractfile(member).read()
            if member.name.endswith(COMPRESSED_SUFFIX):
                data = bz2.decompress(data)
            text = io.TextIOWrapper(io.BytesIO(data), encoding="utf-8", newline="").read()
            for i, line in enumerate(split_lines(text), start=1):
                yield landed, i, line


def _unpack(prefix: str):
    def unpack(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rows: list[tuple[str, int, str]] = []
        for frame in frames:
            for path in frame["path"]:
                for row in _archive_lines(path, prefix):
                    rows.append(row)
                    if len(rows) >= BATCH_ROWS:
                        yield pd.DataFrame(rows, columns=["path", "line_no", "value"])
                        rows = []
        if rows:
            yield pd.DataFrame(rows, columns=["path", "line_no", "value"])
    return unpack


def read_archives(spark: SparkSession, root: str, prefix: str = MEMBER_PREFIX,
                  pattern: str = "*.tar") -> DataFrame:
    """Lines of every market file inside the tar archives under ``root``.

    Returns ``path, line_no, value`` like the ``feed_lines`` table.
    """
    listing = (spark.read.format("binaryFile")
               .option("recursiveFileLookup", "true")
               .option("pathGlobFilter", pattern)
               .load(root)
               .select("path", "length"))
    # One archive per task: archives are few and large, lines are many.
    tasks = max(1, listing.count())
    spread = listing.repartition(tasks, "path").select("path")
    return spread.mapInPandas(_unpack(prefix), LINES_SCHEMA)


def read_landed_files(spark: SparkSession, root: str) -> DataFrame:
    """Lines of landed market files ``<root>/<event id>/<file>[.bz2]``.

    Each file is read whole (market files are small; Hadoop's codec
    decompresses ``.bz2``) and split with its exact line numbers, so the
    order of lines never depends on how a file is split into tasks.
    """
    files = (spark.read.option("recursiveFileLookup", "true")
             .text(root, wholetext=True)
             .select(F.col("_metadata.file_path").alias("file_path"), "value"))
    return _split_files(files)


def _split_files(files: DataFrame) -> DataFrame:
    """``(file_path, value)`` of whole files to ``(path, line_no, value)``."""
    # Landed files sit exactly two levels down: <event id>/<file>.
    rel = F.regexp_replace(
        F.regexp_extract(F.url_decode(F.col("file_path")), r"([^/]+/[^/]+)$", 1), r"\.bz2$", "")
    pieces = F.split(F.col("value"), "\n")
    # Drop the empty piece after a final newline.
    lines = F.when(F.element_at(pieces, -1) == "", F.slice(pieces, 1, F.size(pieces) - 1)).otherwise(pieces)
    return (files.select(rel.alias("path"), F.posexplode(lines).alias("pos", "value"))
            .select("path", (F.col("pos") + 1).cast("long").alias("line_no"), "value"))


def read_named_files(spark: SparkSession, root: str, manifests: dict[str, str]) -> DataFrame:
    """Lines of the landed files ``<root>/<event id>/<file>`` that manifests
    (event id to manifest text) name.

    Each event's folder is listed once and only the named files are read.  A
    file may have landed compressed, under its ``.bz2`` name; named files
    that are absent are skipped.
    """
    found = []
    for event_key, value in manifests.items():
        folder = f"{root.rstrip('/')}/{event_key}"
        landed = set(paths.names(folder))
        for name in sorted(landed):
            plain = name.removesuffix(COMPRESSED_SUFFIX)
            if file_named_in(value, plain) and (name == plain or plain not in landed):
                found.append(f"{folder}/{name}")
    if not found:
        return spark.createDataFrame([], LINES_SCHEMA)
    files = (spark.read.option("ignoreMissingFiles", "true").text(found, wholetext=True)
             .select(F.col("_metadata.file_path").alias("file_path"), "value"))
    return _split_files(files)


def read_event_folders(spark: SparkSession, root: str, event_ids: list[str]) -> DataFrame:
    """Lines of all landed files of some events; no other folder is opened."""
    folders = [f"{root.rstrip('/')}/{event_id}" for event_id in event_ids]
    folders = [folder for folder in folders if paths.names(folder)]
    if not folders:
        return spark.createDataFrame([], LINES_SCHEMA)
    return _split_files(spark.read.text(folders, wholetext=True)
                        .select(F.col("_metadata.file_path").alias("file_path"), "value"))


def merge_feeds(*feeds: DataFrame) -> DataFrame:
    """All lines of several feed sources (archives, landed files, tables),
    as one ``path, line_no, value`` DataFrame; repeated lines are kept."""
    if not feeds:
        raise ValueError("merge_feeds needs at least one feed")
    merged = feeds[0].select("path", "line_no", "value")
    for feed in feeds[1:]:
        merged = merged.unionByName(feed.select("path", "line_no", "value"))
    return merged
