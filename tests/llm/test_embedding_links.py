"""Embedding links compared with all pairs, on made-up vectors with copies, chains and odd rows."""

import numpy as np

from flagstone.llm import covertree
from flagstone.llm.covertree import build, embedding_links, linked_nodes


def test_embedding_links_equal_all_pairs(spark):
    rng = np.random.default_rng(5)
    centres = rng.normal(size=(12, 8))
    vectors = [(centres[i % 12] + rng.normal(size=8) * 0.25).tolist() for i in range(150)]
    vectors += [vectors[3], vectors[3], [2 * x for x in vectors[7]]]
    odd = [None, [0.0] * 8, [float("nan")] + [1.0] * 7, [None] + [1.0] * 7, []]
    rows = list(enumerate(vectors + odd))
    found = {r.vec_id: r for r in embedding_links(spark.createDataFrame(rows, "vec_id long, embedding array<double>")).collect()}

    unit = np.array(vectors) / np.linalg.norm(vectors, axis=1, keepdims=True)
    linked = unit @ unit.T >= 0.9
    lowest = np.arange(len(vectors))
    for _ in vectors:
        lowest = np.where(linked, lowest[None, :], len(vectors)).min(1)
    expected = {i: (int(linked[i].sum()) - 1, int(lowest[i])) for i in range(len(vectors))}
    expected |= {i: (0, i) for i in range(len(vectors), len(rows))}
    assert {i: (r.n_links, r.component_id) for i, r in found.items()} == expected
    assert all(r.kept == (r.component_id == i) for i, r in found.items())


def test_rows_with_repeated_or_null_keys_are_vectors_of_their_own(spark):
    rows = [(5, [1.0, 0.0]), (5, [1.0, 0.0]), (None, [1.0, 0.1]), (None, [0.0, 1.0]), (7, [0.0, 2.0]), (None, [-1.0, 0.0]), (8, None)]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    found = sorted(map(tuple, embedding_links(vectors).collect()), key=str)
    assert found == sorted([(5, 2, 5, True), (5, 2, 5, False), (None, 2, 5, False), (None, 1, 7, False), (7, 1, 7, True), (None, 0, None, True), (8, 0, 8, True)], key=str)
    assert embedding_links(vectors.limit(0)).count() == 0


def test_centres_stay_centres_and_cover_their_points():
    points = np.random.default_rng(8).normal(size=(900, 5))
    points /= np.linalg.norm(points, axis=1, keepdims=True)
    order, levels = build(points)
    assert sorted(order) == list(range(900))
    for upper, lower in zip(levels, levels[1:]):
        for i, (first, end) in enumerate(zip(upper.bounds, upper.bounds[1:])):
            assert (lower.centres[first:end] == upper.centres[i]).all(1).any()
            members = points[order][upper.points[i] : upper.points[i + 1]]
            assert np.linalg.norm(members - upper.centres[i], axis=1).max() <= upper.radii[i] + 1e-7


def test_nodes_at_too_wide_an_angle_are_dropped_with_all_below_them(monkeypatch):
    wide = build(np.array([[1.0, 0.0], [0.5, 0.75**0.5]]))[1]
    single = build(np.array([[0.0, -1.0]]))[1]
    # Lists the children of nodes that are followed.
    monkeypatch.setattr(covertree, "ragged", None)
    assert not list(linked_nodes(wide, single, 0.9))


def test_thousands_of_near_copies_are_linked_as_wholes(spark):
    rng = np.random.default_rng(9)
    centres = rng.normal(size=(3, 16))
    points = np.concatenate([c / np.linalg.norm(c) + rng.normal(size=(n, 16)) * 0.002 for c, n in zip(centres, (3000, 400, 1))])
    unit = points / np.linalg.norm(points, axis=1, keepdims=True)
    _, levels = build(unit)
    assert sum(len(a) for _, a, _ in linked_nodes(levels, levels, 0.9)) < 100
    found = embedding_links(spark.createDataFrame([(i, p.tolist()) for i, p in enumerate(points)], "vec_id long, embedding array<double>"))
    rows = found.groupBy("component_id", "n_links").count().collect()
    assert sorted(map(tuple, rows)) == [(0, 2999, 3000), (3000, 399, 400), (3400, 0, 1)]
