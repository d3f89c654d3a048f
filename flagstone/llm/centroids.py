"""Clusters around centroids, with exact integer distances and bounds that save most of them.

The distances of every vector to a few fixed pivots are stored once.  For two pivots
p and q, Ptolemy's inequality bounds the distance of a vector x and a centroid c from below:

    d(x, c) >= |d(x, p) d(c, q) - d(x, q) d(c, p)| / d(p, q)

Only centroids whose bound does not exceed the best distance known are compared exactly.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flagstone.llm.vectors import is_finite, scaled_floor
from flagstone.session import scratch_path

#: Pivots whose distances are stored, and the share by which a bound is lowered against rounding.
PIVOTS, SLACK = 5, 1e-9
#: Vectors that are compared at once.
ROWS = 8192


def distances(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
    """Distances of all points to all centres, rounded."""
    return np.sqrt(np.stack([((points - c).astype(np.float64) ** 2).sum(1) for c in centres], 1)) if len(centres) else np.zeros((len(points), 0))


def lower_bounds(to_pivots: np.ndarray, centres: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    """For all points and centres a number that their distance is not below, from the distances of both to the pivots."""
    across, apart = distances(centres, pivots), distances(pivots, pivots)
    bounds = np.zeros((len(to_pivots), len(centres)))
    for p, q in combinations(range(len(pivots)), 2):
        if apart[p, q]:
            one, two = to_pivots[:, p, None] * across[None, :, q], to_pivots[:, q, None] * across[None, :, p]
            np.maximum(bounds, (np.abs(one - two) - SLACK * (one + two)) / apart[p, q], out=bounds)
    return bounds * (1 - SLACK)


def nearest(points: np.ndarray, to_pivots: np.ndarray, centres: np.ndarray, pivots: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Number of the nearest centre of each point, the smaller one of several, and the squared distance."""

    def exact(rows: np.ndarray, centre: np.ndarray | int) -> np.ndarray:
        apart = points[rows] - centres[centre]
        return np.einsum("ij,ij->i", apart, apart)

    bounds = lower_bounds(to_pivots, centres, pivots)
    chosen = bounds.argmin(1)
    best = exact(np.arange(len(points)), chosen)
    for centre in range(len(centres)):
        open_ = np.flatnonzero((bounds[:, centre] <= np.sqrt(best) * (1 + SLACK)) & (chosen != centre))
        found = exact(open_, centre)
        closer = (found < best[open_]) | (found == best[open_]) & (centre < chosen[open_])
        chosen[open_[closer]], best[open_[closer]] = centre, found[closer]
    return chosen, best


def _floor_means(assigned: DataFrame, centres: np.ndarray) -> np.ndarray:
    """``centres`` with each replaced by the floor of the mean of its vectors, if it has any."""
    out = centres.copy()
    sums = assigned.groupBy("cluster", "place").agg(F.sum("total").alias("total"), F.sum("n").alias("n"))
    for row in sums.collect():
        out[row.cluster, row.place] = int(row.total) // row.n
    return out


def centroid_clusters(
    vectors: DataFrame, n_clusters: int = 16, n_rounds: int = 3, dimensions: int = 64, scale: float = 64, seed: int = 1, embedding: str = "embedding", key: str = "vec_id"
) -> DataFrame:
    """One row per vector: key, ``cluster``, squared ``distance``, ``cluster_inertia``, ``inertia`` and ``centroid_sha256``.

    Vectors count with ``floor(scale * x)`` of each component x.  Centroids start as
    the vectors whose keys have the smallest digests with ``seed``, and are replaced
    ``n_rounds`` times by the floor of the means of their vectors; one without vectors
    stays.  Ties go to the centroid with the smaller number.  The inertias are the
    distances summed over the cluster and over all; the digest is that of the
    centroid's components.

    Vectors that are null, of other than ``dimensions`` components, or with null
    or non-finite ones are left out.  Keys may repeat or be null; rows without one are the last
    to become centroids.  Squared distances must fit in 64 bits.  Only centroids pass through the driver.
    """
    spark = vectors.sparkSession
    rows = vectors.select(F.col(key).alias("key"), F.col(embedding).alias("vector")).where((F.size(embedding) == dimensions) & is_finite("vector"))
    first = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("key").cast("string")), 256)
    start = rows.orderBy(first.asc_nulls_last(), "vector").limit(n_clusters).select("vector").toArrow().column(0).combine_chunks()
    centres = scaled_floor(start, scale, dimensions)
    pivots = centres[:PIVOTS]
    kind = vectors.schema[key].dataType.simpleString()

    def slices(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
        for batch in batches:
            for part in (batch.slice(at, ROWS) for at in range(0, len(batch), ROWS)):
                yield part, scaled_floor(part.column("vector"), scale, dimensions)

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, points in slices(batches):
            found = distances(points, pivots)
            lists = pa.ListArray.from_arrays(pa.array(np.arange(len(part) + 1) * len(pivots), pa.int32()), pa.array(found.ravel()))
            yield pa.RecordBatch.from_arrays([*part.columns, lists], ["key", "vector", "to_pivots"])

    def assigned(batches: Iterator[pa.RecordBatch], centres: np.ndarray) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray, np.ndarray]]:
        for part, points in slices(batches):
            to_pivots = part.column("to_pivots").flatten().to_numpy().reshape(len(part), -1)
            yield part, points, *nearest(points, to_pivots, centres, pivots)

    path = scratch_path(spark, "pivot-distances")
    element = vectors.schema[embedding].dataType.simpleString()
    rows.mapInArrow(measure, f"key {kind}, vector {element}, to_pivots array<double>").write.parquet(path)
    measured = spark.read.parquet(path)

    for _ in range(n_rounds):

        def add(batches: Iterator[pa.RecordBatch], centres: np.ndarray = centres) -> Iterator[pa.RecordBatch]:
            totals, counts = np.zeros(centres.shape, object), np.zeros(len(centres), np.int64)
            for _, points, cluster, _ in assigned(batches, centres):
                for c in np.unique(cluster).tolist():
                    members = points[cluster == c]
                    totals[c] += members.sum(0)
                    counts[c] += len(members)
            held = np.flatnonzero(counts)
            place = np.tile(np.arange(dimensions), len(held))
            sums = pa.array([str(x) for x in totals[held].ravel()], pa.string())
            yield pa.RecordBatch.from_arrays([pa.array(np.repeat(held, dimensions)), pa.array(place), sums, pa.array(np.repeat(counts[held], dimensions))], ["cluster", "place", "total", "n"])

        sums = measured.mapInArrow(add, "cluster long, place long, total string, n long")
        centres = _floor_means(sums.withColumn("total", F.col("total").cast("decimal(38, 0)")), centres)

    def label(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, _, cluster, distance in assigned(batches, centres):
            yield pa.RecordBatch.from_arrays([part.column("key"), pa.array(cluster.astype(np.int32)), pa.array(distance)], ["key", "cluster", "distance"])

    path = scratch_path(spark, "clusters")
    measured.mapInArrow(label, f"key {kind}, cluster int, distance long").write.parquet(path)
    labelled = spark.read.parquet(path)
    inertias = {row.cluster: row.inertia for row in labelled.groupBy("cluster").agg(F.sum("distance").alias("inertia")).collect()}
    digests = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centres.tolist()]
    clusters = spark.createDataFrame([(c, inertia, sum(inertias.values()), digests[c]) for c, inertia in inertias.items()], "cluster int, cluster_inertia long, inertia long, centroid_sha256 string")
    return labelled.join(F.broadcast(clusters), "cluster").select(F.col("key").alias(key), "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")
