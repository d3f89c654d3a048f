"""Exact near-duplicate embeddings by dual traversal of cover trees.

A cover tree nests levels of centres whose radii halve from one level to the
next.  Two trees are compared from their roots down, and a pair of nodes is
dropped when the angle of its centres and their covering radii show that no
members can be close enough.  When they show that all members are close enough, the
two nodes are linked as wholes, so copies by the thousand are never listed in pairs.
What is left are pairs of vectors, decided by their cosine in double precision.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flagstone.llm.components import connected_components
from flagstone.llm.joins import numbered
from flagstone.llm.tokens import ragged
from flagstone.session import materialize

#: Radii of the levels below the root, on unit vectors.
RADII = (1.0, 0.5, 0.25, 0.125)
#: Vectors of a block, and distances computed at once.
BLOCK_ROWS, TILE = 8192, 1 << 21
#: Child pairs of two nodes beyond which they are compared by a matrix product, and node pairs expanded at once.
DENSE, PAIRS = 4096, 4096
#: Rounding of a dot product of unit vectors stays below this.
ROUNDING = 1e-9


@dataclass
class Level:
    """Nodes of one level: centre vectors, true covering radii, and the bounds of their children one level below and of their points."""

    centres: np.ndarray
    radii: np.ndarray
    bounds: np.ndarray
    points: np.ndarray


def build(points: np.ndarray) -> tuple[np.ndarray, list[Level]]:
    """Order of the points in which every node is a run, and the levels from the root to the single points.

    The centre of a node is also the centre of one of its children.
    """
    n = len(points)
    labels = np.zeros((len(RADII) + 1, n), np.int64)
    for depth, radius in enumerate(RADII, 1):
        _, parent = np.unique(labels[depth - 1], return_inverse=True)
        order = np.argsort(parent, kind="stable")
        labels[depth] = np.arange(n)
        for members in np.split(order, np.flatnonzero(np.diff(parent[order])) + 1) if n > len(np.unique(parent)) else ():
            if len(members) == 1:
                continue
            centre = labels[depth - 1, members[0]]
            open_ = np.concatenate([[centre], members[members != centre]])
            while len(open_):
                # The first open points that are farther than the radius from each other become centres.
                some = open_[:256]
                near = points[some] @ points[some].T >= 1 - radius * radius / 2
                chosen = []
                for i in range(len(some)):
                    if not near[i, chosen].any():
                        chosen.append(i)
                new = some[chosen]
                close = points[open_] @ points[new].T
                best = close.argmax(1)
                inside = close[np.arange(len(open_)), best] >= 1 - radius * radius / 2
                inside[np.isin(open_, new)] = True
                labels[depth, open_[inside]] = new[best[inside]]
                labels[depth, new] = new
                open_ = open_[~inside]
    order = np.lexsort(labels[::-1])
    levels, below = [], np.arange(n + 1)
    levels.append(Level(points[order], np.zeros(n), below, below))
    starts_below = np.arange(n)
    for depth in range(len(RADII), -1, -1):
        keys = labels[: depth + 1, order]
        starts = np.flatnonzero(np.concatenate([[True], (keys[:, 1:] != keys[:, :-1]).any(0)])) if n else np.zeros(0, np.int64)
        centres = points[labels[depth, order[starts]]]
        owner = np.repeat(np.arange(len(starts)), np.diff(np.append(starts, n)))
        cosine = np.einsum("ij,ij->i", points[order], centres[owner])
        radii = np.sqrt(np.maximum(0, 2 - 2 * np.minimum.reduceat(cosine, starts))) + ROUNDING if n else np.zeros(0)
        levels.append(Level(centres, radii, np.append(np.searchsorted(starts_below, starts), len(starts_below)), np.append(starts, n)))
        starts_below = starts
    return order, levels[::-1]


def linked_nodes(left: list[Level], right: list[Level], cosine: float) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Level and positions of node pairs all of whose points have a cosine of at least ``cosine``, in parts.

    Every such pair of points lies below exactly one of them.  A tree compared with
    itself gives each pair once, the lower position first, and every point with itself.
    """
    # Angles add up along the sphere, which bounds unit vectors more closely than adding distances.
    reach = np.arccos(cosine)
    spreads = [[2 * np.arcsin(np.minimum(level.radii / 2, 1)) for level in tree] for tree in (left, right)]
    last, same = len(left) - 1, left is right

    def spread(depth: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """How far the angle of two points may differ from that of their nodes' centres."""
        return spreads[0][depth][a] + spreads[1][depth][b] + ROUNDING

    def lowest(depth: int, a: np.ndarray, b: np.ndarray) -> np.ndarray | float:
        """The least dot product of centres at which two nodes may hold a pair."""
        return cosine if depth == last else np.cos(np.minimum(reach + spread(depth, a, b), np.pi)) - ROUNDING

    def compare(depth: int, a: np.ndarray, b: np.ndarray, dots: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Which nodes with these dot products of centres may hold a pair, and which hold nothing else."""
        keep = (dots >= lowest(depth, a, b)) & (a <= b if same else True)
        if depth == last:
            return keep, np.ones(dots.shape, bool)
        least = reach - spread(depth, a, b)
        return keep, (least > ROUNDING) & (dots >= np.cos(least) + ROUNDING)

    def descend(depth: int, a: np.ndarray, b: np.ndarray) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """Compare the node pairs ``(a[i], b[i])`` of one level, and below them."""
        size = TILE // (16 * left[0].centres.shape[1])
        for at in range(0, len(a), size):
            i, j = a[at : at + size], b[at : at + size]
            keep, whole = compare(depth, i, j, np.einsum("ij,ij->i", left[depth].centres[i], right[depth].centres[j]))
            yield from below(depth, i[keep], j[keep], whole[keep])

    def below(depth: int, a: np.ndarray, b: np.ndarray, whole: np.ndarray) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        if whole.any():
            yield depth, a[whole], b[whole]
        a, b = a[~whole], b[~whole]
        if not len(a):
            return
        l, r = left[depth].bounds, right[depth].bounds
        work = (l[a + 1] - l[a]) * (r[b + 1] - r[b])
        for i in np.flatnonzero(work > DENSE).tolist():
            yield from dense(depth + 1, slice(l[a[i]], l[a[i] + 1]), slice(r[b[i]], r[b[i] + 1]))
        a, b = a[work <= DENSE], b[work <= DENSE]
        for at in range(0, len(a), PAIRS):
            i, j = a[at : at + PAIRS], b[at : at + PAIRS]
            tall, wide = l[i + 1] - l[i], r[j + 1] - r[j]
            rows, wide, first = ragged(l[i], tall), np.repeat(wide, tall), np.repeat(r[j], tall)
            yield from descend(depth + 1, np.repeat(rows, wide), ragged(first, wide))

    def dense(depth: int, a: slice, b: slice) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """Compare every node of one run with every node of another by matrix products.

        Nodes of like radii are compared together: the largest radius among them gives one
        bound for each node of the other run, which rules out most pairs at once.
        """
        every = np.arange(b.start, b.stop)
        rows = a.start + np.argsort(left[depth].radii[a], kind="stable")
        step = max(1, TILE // len(every))
        for at in range(0, len(rows), step):
            part = rows[at : at + step]
            dots = left[depth].centres[part] @ right[depth].centres[b].T
            near = np.flatnonzero(dots >= lowest(depth, part[-1], every))
            i, j = np.divmod(near, len(every))
            dots, i, j = dots.ravel()[near], part[i], every[j]
            keep, whole = compare(depth, i, j, dots)
            yield from below(depth, i[keep], j[keep], whole[keep])

    if len(left[-1].centres) and len(right[-1].centres):
        yield from dense(0, slice(0, len(left[0].centres)), slice(0, len(right[0].centres)))


def _count(steps: np.ndarray, nodes: np.ndarray, starts: np.ndarray, others: np.ndarray, other_starts: np.ndarray, before: np.ndarray) -> None:
    """Add to all points of ``nodes`` the weight of ``others``; ``steps`` holds how sums change from point to point."""
    weight = before[other_starts[others + 1]] - before[other_starts[others]]
    np.add.at(steps, starts[nodes], weight)
    np.subtract.at(steps, starts[nodes + 1], weight)


def _edges(nodes: np.ndarray, starts: np.ndarray, firsts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Links that join each node's points with one point that all of them link with, and its first point with all of ``firsts``."""
    once, at = np.unique(nodes, return_index=True)
    size = starts[once + 1] - starts[once]
    return np.concatenate([ragged(starts[once], size), starts[nodes]]), np.concatenate([np.repeat(firsts[at], size), firsts])


def _join(labels: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
    """Give linked items the same, smallest label; a label is the position of an item that has it."""
    while len(a):
        low = np.minimum(labels[a], labels[b])
        np.minimum.at(labels, labels[a], low)
        np.minimum.at(labels, labels[b], low)
        while (labels[labels] != labels).any():
            labels[:] = labels[labels]
        open_ = labels[a] != labels[b]
        a, b = a[open_], b[open_]


def _unit(column: pa.ChunkedArray, size: int) -> np.ndarray:
    values = np.asarray(column.combine_chunks().flatten(), np.float64).reshape(-1, size)
    values = values / np.abs(values).max(1, keepdims=True)
    return values / np.linalg.norm(values, axis=1, keepdims=True)


def links_of_blocks(table: pa.Table, cosine: float) -> pa.Table:
    """Links between two blocks of vectors, or within one: per linked vector their number and a vector it is joined with."""
    size, low, high = (table.column(c)[0].as_py() for c in ("size", "low", "high"))
    blocks = table.column("block").to_numpy()
    sides = [table.filter(pa.array(blocks == b)) for b in ((low,) if low == high else (low, high))]
    trees = [build(_unit(side.column("embedding"), size)) if len(side) else (np.zeros(0, np.int64), []) for side in sides]
    ids = pa.chunked_array([c for side, (order, _) in zip(sides, trees) for c in side.column("key").take(pa.array(order)).chunks], table.schema.field("key").type)
    weights = np.concatenate([side.column("weight").to_numpy()[order] for side, (order, _) in zip(sides, trees)])
    shift = 0 if low == high else len(sides[0])
    # Positions of the right side follow those of the left; weights are summed up to each position.
    before = np.concatenate([[0], np.cumsum(weights)])
    steps, labels = np.zeros(len(ids) + 1, np.int64), np.arange(len(ids))
    if all(levels for _, levels in trees):
        for depth, a, b in linked_nodes(trees[0][1], trees[-1][1], cosine):
            left, right = trees[0][1][depth].points, trees[-1][1][depth].points + shift
            _count(steps, a, left, b, right, before)
            other = a != b if low == high else slice(None)
            _count(steps, b[other], right, a[other], left, before)
            for nodes, starts, firsts in ((a, left, right[b]), (b, right, left[a])):
                _join(labels, *_edges(nodes, starts, firsts))
    counts = np.cumsum(steps)[:-1]
    linked = np.flatnonzero(counts)
    return pa.table({"key": ids.take(pa.array(linked)), "n": pa.array(counts[linked]), "other": ids.take(pa.array(labels[linked]))})


def _links_of_rows(rows: DataFrame, cosine: float) -> DataFrame:
    """``key``, ``n_links`` and ``component`` (the smallest key reachable) for rows of ``key``, a number of each row's own, and ``embedding``."""
    fine = F.expr("size(embedding) > 0 and exists(embedding, x -> x != 0) and not exists(embedding, x -> x is null or isnan(x) or abs(x) = double('inf'))")
    valid = rows.where(F.coalesce(fine, F.lit(False)))
    groups = materialize(valid.groupBy("embedding").agg(F.min("key").alias("first"), F.count("*").alias("weight")))
    n_blocks = max(1, -(-groups.count() // BLOCK_ROWS))

    # Every block meets itself and each other block once; a group of rows is two blocks at most.
    block = F.pmod(F.xxhash64("first"), F.lit(n_blocks))
    sides = groups.select(F.col("first").alias("key"), "weight", "embedding", F.size("embedding").alias("size"), block.alias("block"))
    met = sides.withColumn("other", F.explode(F.sequence(F.lit(0), F.lit(n_blocks - 1))))
    met = met.withColumn("low", F.least("block", "other")).withColumn("high", F.greatest("block", "other")).drop("other")

    def run(table: pa.Table) -> pa.Table:
        return links_of_blocks(table, cosine)

    found = materialize(met.groupBy("size", "low", "high").applyInArrow(run, "key long, n long, other long"))
    counts = found.groupBy("key").agg(F.sum("n").alias("n"))
    parts = connected_components(found, "key", "other")
    firsts = groups.select("first").join(counts, F.col("first") == F.col("key"), "left").drop("key").join(parts, F.col("first") == F.col("node"), "left")
    firsts = materialize(firsts.select("first", F.coalesce("n", F.lit(1)).alias("n"), F.coalesce("component", "first").alias("component")))

    copies = materialize(valid.join(groups.where("weight > 1"), "embedding").select("key", "first"))
    out = rows.select("key").join(copies, "key", "left").withColumn("first", F.coalesce("first", "key")).join(firsts, "first", "left")
    return out.select("key", F.coalesce(F.col("n") - 1, F.lit(0)).alias("n_links"), F.coalesce("component", "key").alias("component"))


def embedding_links(vectors: DataFrame, cosine: float = 0.9, embedding: str = "embedding", key: str = "vec_id") -> DataFrame:
    """One row per vector: key, ``n_links``, ``component_id`` (the smallest key reachable by links) and ``kept``.

    Equal vectors are compared once and counted as often as they occur.  Vectors
    that are null, empty, zero, or hold null or non-finite components link with
    nothing, and vectors of different lengths never link.  Keys may repeat or be null:
    every row is a vector of its own, and one row of each component is kept, that with
    the smallest key.  Other columns are not read.
    """
    rows = numbered(vectors.select(F.col(key).alias("name"), F.col(embedding).alias("embedding")), "key")
    found = materialize(_links_of_rows(rows.select("key", "embedding"), cosine).join(rows.select("key", "name"), "key"))
    least = found.groupBy("component").agg(F.min(F.struct(F.col("name").isNull().alias("unnamed"), "name", "key")).alias("least"))
    out = found.join(least, "component")
    return out.select(F.col("name").alias(key), "n_links", F.col("least.name").alias("component_id"), (F.col("least.key") == F.col("key")).alias("kept"))
