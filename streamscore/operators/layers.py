"""Layers of table folders, switched in at once.

A warehouse consists of one or more layers, oldest first. New batches go to the newest; where two layers hold the same
batch, the newer one counts. The list of layers is published as the name of an empty file with a rising number: creating a
file is atomic, so readers see either the old list or the new one, and files that an old reader still uses stay in place.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

_FOLDER = "_layers"


def file_system(spark: SparkSession, path: str):
    """A Hadoop path and the file system that holds it."""
    p = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return p, p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def exists(spark: SparkSession, path: str) -> bool:
    p, fs = file_system(spark, path)
    return fs.exists(p)


def _published(spark: SparkSession, folder: str) -> list[str]:
    path, fs = file_system(spark, f"{folder}/{_FOLDER}")
    return sorted(entry.getPath().getName() for entry in fs.listStatus(path)) if fs.exists(path) else []


def current_layers(spark: SparkSession, folder: str) -> list[str]:
    """Prefixes of table folders, oldest first. A warehouse that was never compacted has one, without a name."""
    names = _published(spark, folder)
    return [f"{layer}/" if layer else "" for layer in names[-1].split(".")[1:]] if names else [""]


def publish_layers(spark: SparkSession, folder: str, layers: list[str]) -> None:
    """Let the warehouse in ``folder`` consist of ``layers`` from now on."""
    number = len(_published(spark, folder)) + 1
    name = ".".join([f"{number:08d}", *(layer.rstrip("/") for layer in layers)])
    path, fs = file_system(spark, f"{folder}/{_FOLDER}/{name}")
    fs.mkdirs(path.getParent())
    if not fs.createNewFile(path):
        raise RuntimeError("another compaction is running")
