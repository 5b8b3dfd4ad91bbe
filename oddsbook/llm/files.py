"""Files that tasks write and read in storage shared by all executors."""

from __future__ import annotations

import uuid

from pyarrow import fs
from pyspark.sql import DataFrame


def _open(path: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(path)


def one_task_each(files: DataFrame) -> DataFrame:
    """Deal a table of file paths over as many tasks as a shuffle has.  The
    number is explicit, because the rows are few bytes but much work."""
    return files.repartition(int(files.sparkSession.conf.get("spark.sql.shuffle.partitions")), "path")


def create(folder: str, suffix: str) -> tuple[str, object]:
    """A new file under ``folder`` with a name no other attempt of the task
    uses, and an output stream for it.  Files of lost attempts stay unread,
    because readers follow the table of written files."""
    store, base = _open(folder)
    store.create_dir(base, recursive=True)
    name = f"{uuid.uuid4().hex}{suffix}"
    return f"{folder.rstrip('/')}/{name}", store.open_output_stream(f"{base.rstrip('/')}/{name}", compression=None)


def reader(path: str):
    """A sequential input stream of the raw bytes of a file."""
    store, base = _open(path)
    return store.open_input_stream(base, compression=None)
