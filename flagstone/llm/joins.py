"""Joins of large texts with lists of keys, and numbers that tell their rows apart."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flagstone.session import materialize, scratch_path

#: Keys that are sent to every task at most (about 50 MB); longer lists are joined by exchanging both sides.
SENT_KEYS = 1_000_000


def key_list(keys: DataFrame) -> DataFrame:
    """The distinct keys, written once and marked for broadcast if their number is within ``SENT_KEYS``.

    With a short list, texts are filtered where they are read and only those
    that are wanted get exchanged.
    """
    keys = materialize(keys.distinct())
    return F.broadcast(keys) if keys.count() <= SENT_KEYS else keys


def numbered(rows: DataFrame, name: str) -> DataFrame:
    """``rows`` with a number of its own for each in the column ``name``, also for equal rows and null keys.

    They are written once, as compressed files in the shared scratch folder, so
    a row has the same number however often it is read.
    """
    rows = rows.withColumn(name, F.monotonically_increasing_id())
    path = scratch_path(rows.sparkSession, "numbered")
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)
