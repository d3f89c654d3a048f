"""Searches and clusters of vectors against plain versions, on vectors made up for these tests."""

from __future__ import annotations

import hashlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from flagstone.llm import inner_products
from flagstone.llm.centroids import centroid_clusters, distances, lower_bounds

SCHEMA = "vec_id long, embedding array<double>, key string, number int, vector int, asks boolean, cluster int"


def made_vectors(spark, n: int, width: int):
    """Vectors with copies, ties and zeros, and rows that take no part; returns the table and the plain rows."""
    rng = np.random.default_rng(8)
    values = np.round(rng.normal(size=(n, width)), 1) * (rng.random((n, width)) > 0.3)
    values[n // 2 :: 3] = values[0]
    rows = [(i * 5, v) for i, v in enumerate(values.tolist())]
    odd = [None, [float("nan")] + [1.0] * (width - 1), [None] + [1.0] * (width - 1), [float("inf")] * width]
    rows += [(10**6 + 5 * i, v) for i, v in enumerate(odd)]
    table = spark.createDataFrame([(i, v, "x", 1, 2, None, 3) for i, v in rows], SCHEMA)
    return table, rows[:n]


@pytest.mark.parametrize("block", [8192, 40])
def test_best_inner_products_equal_a_full_sort(spark, monkeypatch, block):
    monkeypatch.setattr(inner_products, "BLOCK_ROWS", block)
    monkeypatch.setattr(inner_products, "TILE", 30)
    table, rows = made_vectors(spark, 150, 8)
    rows += [(7, [1.0, 2.0]), (9, [])]
    table = table.unionByName(spark.createDataFrame(rows[-2:] + [(None, [9.0] * 8)], "vec_id long, embedding array<double>"), allowMissingColumns=True)
    found = inner_products.top_inner_products(table, F.col("vec_id") % 10 < 8, k=7)
    padded = {i: np.floor(256 * np.array([*v, *[0.0] * (8 - len(v))])) for i, v in rows}
    expected = set()
    for query in (i for i in padded if i % 10 < 8):
        best = sorted((-int(padded[query] @ v), i) for i, v in padded.items() if i != query)[:7]
        expected |= {(query, rank, i, -score) for rank, (score, i) in enumerate(best, 1)}
    found = list(map(tuple, found.collect()))
    assert len(found) == len(expected) and set(found) == expected


def test_rows_with_one_key_search_on_their_own(spark):
    table = spark.createDataFrame([(0, [1.0]), (0, [1.0]), (3, [2.0])], "vec_id long, embedding array<double>")
    found = inner_products.top_inner_products(table, F.col("vec_id") == 0, scale=1).collect()
    assert sorted(map(tuple, found)) == [(0, 1, 3, 2), (0, 1, 3, 2), (0, 2, 0, 1), (0, 2, 0, 1)]


def test_clusters_equal_plain_rounds(spark):
    table, rows = made_vectors(spark, 150, 8)
    points = np.floor(64 * np.array([v for _, v in rows])).astype(int)
    order = sorted(range(150), key=lambda i: hashlib.sha256(f"1:{rows[i][0]}".encode()).hexdigest())
    centres = points[order[:16]]
    for last in (False, False, False, True):
        squares = ((points[:, None] - centres[None]) ** 2).sum(2)
        cluster, distance = squares.argmin(1), squares.min(1)
        if not last:
            centres = np.array([points[cluster == c].sum(0) // max(1, (cluster == c).sum()) if (cluster == c).any() else centres[c] for c in range(16)])
    digests = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centres.tolist()]
    expected = [(rows[i][0], c, distance[i], distance[cluster == c].sum(), distance.sum(), digests[c]) for i, c in enumerate(cluster)]
    assert sorted(map(tuple, centroid_clusters(table, dimensions=8).collect())) == expected


def test_bounds_from_pivots_never_exceed_distances(spark):
    points, centres = np.random.default_rng(2).integers(-99, 99, (2, 60, 5))
    pivots = np.concatenate([centres[:4], centres[:1]])
    bounds = lower_bounds(distances(points, pivots), centres, pivots)
    assert (bounds <= distances(points, centres)).all() and (bounds > 0).mean() > 0.9


def test_tables_without_usable_vectors(spark):
    table, _ = made_vectors(spark, 10, 4)
    for rows in (table.limit(0), table.where("vec_id >= 1000000")):
        assert inner_products.top_inner_products(rows, F.lit(True)).count() == 0
        assert centroid_clusters(rows, dimensions=4).count() == 0
