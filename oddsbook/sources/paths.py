"""Looking at folders through Hadoop's file system.

Spark resolves a path without a scheme against the cluster's default store,
so existence is asked there too, never on the driver's own disk.
"""

from __future__ import annotations

from pyspark import SparkContext


def _resolve(path: str):
    context = SparkContext.getOrCreate()
    hadoop_path = context._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(context._jsc.hadoopConfiguration()), hadoop_path


def exists(path: str) -> bool:
    store, hadoop_path = _resolve(path)
    return store.exists(hadoop_path)


def names(folder: str) -> list[str]:
    """Names of the objects directly under ``folder``; none if it is absent."""
    store, hadoop_path = _resolve(folder)
    if not store.exists(hadoop_path):
        return []
    return [status.getPath().getName() for status in store.listStatus(hadoop_path)]


def create_marker(path: str) -> None:
    """Create an empty file; an existing one is an error."""
    store, hadoop_path = _resolve(path)
    store.create(hadoop_path, False).close()
