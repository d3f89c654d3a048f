"""Outputs that are written again and again: each write makes a new version, and readers see the last complete one.

Nothing is deleted or changed in place.  A reader always finds a whole table, also
while the next version is being written or after a write that was stopped.
"""

from __future__ import annotations

import os

from pyspark.sql import SparkSession


def _versions(spark: SparkSession, path: str) -> dict[int, bool]:
    """Number of every version below ``path``, and whether it is complete."""
    hadoop = spark._jvm.org.apache.hadoop.fs
    folder = hadoop.Path(path)
    files = folder.getFileSystem(spark._jsc.hadoopConfiguration())
    if not files.exists(folder):
        return {}
    names = [(s.getPath(), s.getPath().getName()) for s in files.listStatus(folder)]
    return {int(name.removeprefix("version-")): files.exists(hadoop.Path(at, "_SUCCESS")) for at, name in names if name.startswith("version-")}


def next_version(spark: SparkSession, path: str) -> str:
    """A new folder below ``path`` for the next version; it counts once Spark has written all of it."""
    return os.path.join(path, f"version-{max(_versions(spark, path), default=0) + 1:06d}")


def current_version(spark: SparkSession, path: str) -> str:
    """The folder of the last complete version below ``path``; an error if there is none."""
    complete = [number for number, whole in _versions(spark, path).items() if whole]
    if not complete:
        raise FileNotFoundError(f"no complete version below {path}")
    return os.path.join(path, f"version-{max(complete):06d}")
