"""Connected components of a link table by alternating large-star and small-star steps."""

from __future__ import annotations

import gc

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flagstone.session import materialize


def release_unused(spark: SparkSession) -> None:
    """Let Spark delete the shuffle and checkpoint files of frames that are no longer referenced.

    Spark's cleaner acts only after a garbage collection on the driver, which
    iterative jobs with a small driver load may not see for half an hour.
    Checkpoints go only with ``spark.cleaner.referenceTracking.cleanCheckpoints``.
    """
    gc.collect()
    spark.sparkContext._jvm.System.gc()


def _stars(pairs: DataFrame) -> DataFrame:
    """``pairs`` (u, v) with ``m``, the smallest of u and its neighbours.

    The minima are written first: the join then reads plain rows on both sides,
    so Spark can split the partitions of a node with very many neighbours.
    """
    lowest = materialize(pairs.groupBy("u").agg(F.min("v").alias("m")).where("m < u"))
    return pairs.join(lowest, "u", "left").select("u", "v", F.coalesce("m", "u").alias("m"))


def _are_stars(edges: DataFrame) -> bool:
    """Whether every node of ``edges`` (u, v) is either a centre or linked with one centre only."""
    ends = edges.select(F.explode(F.array(F.struct(F.col("u").alias("node"), F.lit(1).alias("leaf")), F.struct(F.col("v").alias("node"), F.lit(0).alias("leaf")))).alias("e")).select("e.*")
    links = ends.groupBy("node").agg(F.sum("leaf").alias("centres"), F.min("leaf").alias("leaf"))
    return links.where("centres > leaf").count() == 0


def connected_components(links: DataFrame, left: str, right: str) -> DataFrame:
    """``node`` and ``component`` (its smallest reachable node) for every node with a link to another.

    Links may come in any direction and repeat; a node's links to itself and
    links with a null end count for nothing.
    """
    edges = links.select(F.greatest(left, right).alias("u"), F.least(left, right).alias("v"))
    edges = materialize(edges.where(F.col(left).isNotNull() & F.col(right).isNotNull() & (F.col("u") != F.col("v"))).distinct())
    while not _are_stars(edges):
        both = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        large = materialize(_stars(both).where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct())
        small = _stars(large)
        hooks = small.select(F.explode(F.array(F.struct("u", F.col("m").alias("v")), F.struct(F.col("v").alias("u"), F.col("m").alias("v")))).alias("e")).select("e.*")
        edges = materialize(hooks.where("u != v").distinct())
        del both, large, small, hooks
        release_unused(edges.sparkSession)
    # Edges lead from larger to smaller nodes, so the centre of a star is its smallest node.
    return edges.select(F.col("u").alias("node"), F.col("v").alias("component")).unionByName(edges.select("v", "v").distinct().toDF("node", "component"))
