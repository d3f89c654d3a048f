"""Session helpers: shared scratch folders and reliable materialization.

Jobs that must cut lineage (dense row positions, flag tables reused by several
controls) checkpoint into the folder the cluster names in
``spark.checkpoint.dir``.  On a cluster that folder must be shared storage; the
library never invents a machine-local folder there.  Only a local-mode session
without a configured folder gets a fresh one under the system temp folder.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession


def checkpoint_dir(spark: SparkSession) -> str:
    """The session's checkpoint folder, set up for local sessions when unset."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir() or configured
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at shared storage "
            "(for example an HDFS or object-store folder) before running jobs "
            "that checkpoint"
        )
    local = tempfile.mkdtemp(prefix="flagstone-ckpt-")
    sc.setCheckpointDir(local)
    return sc.getCheckpointDir() or local


def scratch_path(spark: SparkSession, name: str) -> str:
    """A new, unique folder path under the shared checkpoint folder."""
    base = checkpoint_dir(spark)
    return os.path.join(base.rstrip("/"), "flagstone-out", f"{name}-{uuid.uuid4().hex}")


def materialize(df: DataFrame) -> DataFrame:
    """Reliably checkpoint ``df`` (eager) so later actions reuse one result.

    The frame is persisted first, so writing the checkpoint reads the
    computed partitions instead of computing them a second time.  They lie
    on disk, as executors need their memory for the work itself.
    """
    checkpoint_dir(df.sparkSession)
    cached = df.persist(StorageLevel.DISK_ONLY)
    try:
        return cached.checkpoint(eager=True)
    finally:
        cached.unpersist()


def stored(df: DataFrame) -> DataFrame:
    """``df`` written once below the shared checkpoint folder and read back, for later actions to reuse.

    Much cheaper than ``materialize`` for many rows, as they lie there by column.
    Rows may come back in other partitions, so it does not suit positions.
    """
    path = scratch_path(df.sparkSession, "table")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
