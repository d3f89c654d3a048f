"""Multivariate detectors: local outlier factor (exact) and isolation forest.

LOF (Breunig et al. 2000) on complete rows, unscaled Euclidean distance,
``k = min_pts - 1`` neighbours with ties at the k-distance included.  The
neighbour search never compares every pair of rows:

1. equal coordinates collapse into one weighted point, so a value repeated
   by a third of the table is one point;
2. space is cut into cells of about equally many points, always across the
   widest side, so that cells are compact whatever the units of the features;
   the cuts come from a hashed sample and have no influence on the result;
3. inside each cell the k-distance among the cell's own points bounds the
   true k-distance from above, so each point only needs the cells its ball of
   that radius reaches, for most points just their own; a co-grouped Pandas
   task per cell returns the cell's points inside each ball;
4. neighbourhoods, reachability, lrd and LOF are then plain Spark window,
   join and aggregate steps keyed by point.

The isolation forest (Liu, Ting and Zhou 2008) draws one hashed pool of at
most ``ntrees x sample_size`` rows, gives every tree its own hashed sample of
that pool, builds trees in a grouped Pandas task (one group per tree),
collects the small forest and scores every row batch-wise with
``mapInPandas``.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from flagstone.functions.draws import uniform
from flagstone.functions.numeric import lenient_double, round_even
from flagstone.operators.quantiles import exact_quantiles
from flagstone.schema import as_flags, empty_flags
from flagstone.session import stored

LOF_LABEL = "multivariate.LOF"
IF_LABEL = "multivariate.IF"
INF = float("inf")
# Most points that the cuts between cells are taken from.
MAX_CUT_SAMPLE = 1_000_000


def complete_rows(df: DataFrame, cols: Sequence[str], row_key: str = "row_id") -> DataFrame:
    """Rows whose features are all present (after lenient coercion), with their ids."""
    base = df.select(F.col(row_key).cast("long").alias("row_index"), *[lenient_double(c).alias(c) for c in cols])
    return base.na.drop(subset=list(cols))


def feature_rows(df: DataFrame, cols: Sequence[str], row_key: str = "row_id") -> DataFrame:
    """``(row_id, features)`` of complete rows, features unscaled and in column order."""
    rows = complete_rows(df, cols, row_key)
    return rows.select(F.col("row_index").alias("row_id"), F.array(*[F.col(c) for c in cols]).alias("features"))


# ---------------------------------------------------------------------------
# LOF


def _distances(Q: np.ndarray, P: np.ndarray) -> np.ndarray:
    return np.sqrt(sum((Q[:, j, None] - P[None, :, j]) ** 2 for j in range(P.shape[1])))


def _kth_radius(X: np.ndarray, W: np.ndarray, k: int) -> np.ndarray:
    """Per point: distance at which the weight of other points reaches k, else inf."""
    m = len(X)
    out = np.full(m, INF)
    near = min(k + 1, m)
    step = max(1, 1_000_000 // max(m, 1))
    for s in range(0, m, step):
        d = _distances(X[s : s + step], X)
        rows = np.arange(len(d))
        # The point itself comes first, with the weight of its copies; k others are always enough.
        d[rows, rows + s] = -1.0
        order = np.argpartition(d, near - 1, axis=1)[:, :near]
        ds = np.take_along_axis(d, order, 1)
        by_distance = np.argsort(ds, axis=1)
        order, ds = np.take_along_axis(order, by_distance, 1), np.take_along_axis(ds, by_distance, 1)
        w = W[order]
        w[:, 0] -= 1
        reach = np.cumsum(w, axis=1) >= k
        kth = np.maximum(ds[rows, reach.argmax(axis=1)], 0.0)
        out[s : s + step] = np.where(reach.any(axis=1), kth, INF)
    return out


def _cut_cells(X: np.ndarray, size: int) -> np.ndarray:
    """Cut points into cells of at most ``size``, each time at the median of the widest side.

    Returns a row for each node: feature (-1: a cell), threshold, and the nodes below and not below it.
    """
    nodes: list[tuple] = []
    pending = [(np.arange(len(X)), -1, 0)]
    while pending:
        idx, parent, side = pending.pop()
        me = len(nodes)
        if parent >= 0:
            nodes[parent][side] = me
        nodes.append([-1, 0.0, -1, -1])
        if len(idx) <= size:
            continue
        sub = X[idx]
        low = sub.min(axis=0)
        f = int(np.argmax(sub.max(axis=0) - low))
        x = sub[:, f]
        t = np.partition(x, len(x) // 2)[len(x) // 2]
        if t == low[f]:
            above = x[x > t]
            if not len(above):
                continue
            t = above.min()
        nodes[me][:2] = [f, float(t)]
        pending += [(idx[x < t], me, 2), (idx[x >= t], me, 3)]
    return np.array(nodes)


def _cells_reached(low: np.ndarray, high: np.ndarray, nodes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(row, cell) for every cell that the box from ``low`` to ``high`` of a row meets."""
    feature, threshold, below, above = nodes[:, 0].astype(int), nodes[:, 1], nodes[:, 2].astype(int), nodes[:, 3].astype(int)
    rows, at = np.arange(len(low)), np.zeros(len(low), int)
    found = []
    while len(rows):
        cell = feature[at] < 0
        found.append((rows[cell], at[cell]))
        rows, at = rows[~cell], at[~cell]
        f, t = feature[at], threshold[at]
        left, right = low[rows, f] < t, high[rows, f] >= t
        rows, at = np.concatenate([rows[left], rows[right]]), np.concatenate([below[at[left]], above[at[right]]])
    if not found:
        return rows, at
    return np.concatenate([r for r, _ in found]), np.concatenate([c for _, c in found])


def _neighbours(points: DataFrame, cols: list[str], k: int, cell_target: int) -> tuple[DataFrame, DataFrame]:
    """Neighbours within the k-distance of weighted, distinct ``points`` (``pid``, ``w``, ``cols``).

    Returns ``(pid, oid, d, w)`` for each neighbour, copies of the point itself included, and ``(pid, kdist)``.
    """
    spark = points.sparkSession
    m = points.count()
    cell_target = max(cell_target, 4 * k)
    share = min(1.0, max(16 / cell_target, 20_000 / m), MAX_CUT_SAMPLE / m)
    sample = points.where(uniform(0, "cells", "pid") < share).select(*cols).toArrow()
    X = np.column_stack([sample[c].to_numpy() for c in cols])
    shared = spark.sparkContext.broadcast((_cut_cells(X, max(4, int(cell_target * share))), X))
    fields = ", ".join(f"`{c}` double" for c in cols)

    def place(batches):
        for pdf in batches:
            X = pdf[cols].to_numpy(float)
            rows, cell = _cells_reached(X, X, shared.value[0])
            yield pdf.iloc[rows].assign(cell=cell)

    def reach(pdf: pd.DataFrame) -> pd.DataFrame:
        X = pdf[cols].to_numpy(float)
        r = _kth_radius(X, pdf["w"].to_numpy(), k)
        cuts, drawn = shared.value
        if len(drawn) > k:
            # Where a cell holds too few other points, those that the cuts were taken from give a bound.
            for i in np.nonzero(r == INF)[0]:
                r[i] = np.partition(_distances(X[i : i + 1], drawn)[0], k)[k]
        # A little wider than the ball, so that rounding loses no point on its surface.
        wide = r[:, None] + 1e-12 * (np.abs(X) + r[:, None])
        rows, cell = _cells_reached(X - wide, X + wide, cuts)
        alone = np.bincount(rows, minlength=len(X)) == 1
        return pdf[["pid", *cols]].iloc[rows].assign(r=r[rows], alone=alone[rows], cell=cell)

    def within(queries: pd.DataFrame, cell: pd.DataFrame) -> pd.DataFrame:
        Q, R, QP, alone = queries[cols].to_numpy(float), queries["r"].to_numpy(), queries["pid"].to_numpy(), queries["alone"].to_numpy(bool)
        P, W, PP = cell[cols].to_numpy(float), cell["w"].to_numpy(), cell["pid"].to_numpy()
        parts = [pd.DataFrame({"pid": QP[:0], "oid": PP[:0], "d": R[:0], "w": W[:0], "alone": alone[:0]})]
        step = max(1, 1_000_000 // max(len(P), 1))
        for s in range(0, len(Q) if len(P) else 0, step):
            d = _distances(Q[s : s + step], P)
            qi, pj = np.nonzero(d <= R[s : s + step, None])
            w = W[pj] - (QP[s + qi] == PP[pj])
            qi, pj, w = qi[w > 0], pj[w > 0], w[w > 0]
            parts.append(pd.DataFrame({"pid": QP[s + qi], "oid": PP[pj], "d": d[qi, pj], "w": w, "alone": alone[s + qi]}))
        return pd.concat(parts, ignore_index=True)

    placed = stored(points.select("pid", "w", *cols).mapInPandas(place, f"pid long, w long, {fields}, cell long"))
    queries = stored(placed.groupBy("cell").applyInPandas(reach, f"pid long, {fields}, r double, alone boolean, cell long"))
    found = stored(queries.groupBy("cell").cogroup(placed.groupBy("cell")).applyInPandas(
        within, "pid long, oid long, d double, w long, alone boolean"))
    # A ball inside one cell has the true k-distance as its radius; others are cut to it here.
    nearer = Window.partitionBy("pid").orderBy("d").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    several = found.where(~F.col("alone")).withColumn("cw", F.sum("w").over(nearer))
    several = several.withColumn("kdist", F.min(F.when(F.col("cw") >= k, F.col("d"))).over(Window.partitionBy("pid")))
    several = stored(several.where(F.col("d") <= F.col("kdist")).select("pid", "oid", "d", "w", "kdist"))
    nb = found.where("alone").select("pid", "oid", "d", "w").unionByName(several.drop("kdist"))
    kd = queries.where("alone").select("pid", F.col("r").alias("kdist"))
    return nb, kd.unionByName(several.groupBy("pid").agg(F.first("kdist").alias("kdist")))


def lof_scores(
    df: DataFrame, cols: Sequence[str], row_key: str = "row_id", min_pts: int = 10, cell_target: int = 512
) -> DataFrame:
    """``(row_index, lof)`` for every complete row; empty with fewer than ``min_pts`` rows."""
    spark = df.sparkSession
    cols = list(cols)
    k = int(min_pts) - 1
    pts = stored(complete_rows(df, cols, row_key))
    if k < 1 or not cols or pts.count() < min_pts:
        return spark.createDataFrame([], "row_index long, lof double")
    uniq = stored(pts.groupBy(*cols).agg(F.count(F.lit(1)).alias("w"), F.min("row_index").alias("pid")))
    nb, kd = _neighbours(uniq, cols, k, cell_target)
    kd_o = kd.select(F.col("pid").alias("oid"), F.col("kdist").alias("kdist_o"))
    reach = nb.join(kd_o, "oid").withColumn("reach", F.greatest("kdist_o", "d"))
    lrd = reach.groupBy("pid").agg((F.sum(F.col("w") * F.col("reach")) / F.sum("w")).alias("mr"))
    lrd = stored(lrd.select("pid", F.when(F.col("mr") == 0, F.lit(INF)).otherwise(1.0 / F.col("mr")).alias("lrd")))
    lrd_o = lrd.select(F.col("pid").alias("oid"), F.col("lrd").alias("lrd_o"))
    around = nb.join(lrd_o, "oid").groupBy("pid").agg(
        (F.sum(F.col("w") * F.col("lrd_o")) / F.sum("w")).alias("mean"),
        (F.sum(F.when(F.col("lrd_o") == INF, F.col("w")).otherwise(0)) / F.sum("w")).alias("infinite"),
    )
    # Mean of lrd(o) / lrd(p), with infinite / infinite taken as 1.
    lof = around.join(lrd, "pid").select(
        "pid", F.when(F.col("lrd") == INF, F.col("infinite")).otherwise(F.col("mean") / F.col("lrd")).alias("lof")
    )
    rows = pts.join(uniq.select(*cols, "pid"), cols).join(lof, "pid")
    return rows.select("row_index", "lof")


def lof_threshold(scores: DataFrame, quantile: float = 0.98) -> float | None:
    q = exact_quantiles(scores, "lof", [quantile], names=["thr"]).first()
    return None if q is None else q["thr"]


def lof_flags(
    df: DataFrame, cols: Sequence[str], row_key: str = "row_id", min_pts: int = 10, quantile: float = 0.98,
    thresholds: dict[str, tuple[float | None, float]] | None = None,
) -> DataFrame:
    """Complete rows whose LOF is at least its ``quantile`` (0.98) over all rows.

    ``thresholds``, if given, receives the cut-off and its quantile under the detector's label.
    """
    scores = stored(lof_scores(df, cols, row_key, min_pts))
    thr = lof_threshold(scores, quantile)
    if thresholds is not None:
        thresholds[LOF_LABEL] = thr, quantile
    if thr is None:
        return empty_flags(df.sparkSession)
    thr_c = F.lit(float(thr))
    out = scores.where(F.col("lof") >= thr_c).select(
        "row_index",
        F.lit(LOF_LABEL).alias("detector"),
        round_even("lof", 5).alias("score"),
        F.when(F.col("lof") >= thr_c + F.lit(0.25), "high").otherwise("medium").alias("severity"),
        F.lit(",".join(cols)).alias("columns"),
        F.format_string("thr=%.5f minPts=%d", round_even(thr_c, 5), F.lit(int(min_pts))).alias("notes"),
    )
    return as_flags(out)


# ---------------------------------------------------------------------------
# Isolation forest


def _c(m: float) -> float:
    """Average unsuccessful-search path length in a binary search tree of m points."""
    if m <= 1:
        return 0.0
    if m == 2:
        return 1.0
    return 2.0 * (math.log(m - 1) + 0.5772156649015329) - 2.0 * (m - 1) / m


TREE_SCHEMA = "tree int, node int, feature int, threshold double, left int, right int, size long, n_left long, n_right long, depth int"


def _build_tree(X: np.ndarray, rng: np.random.Generator, limit: int) -> list[tuple]:
    nodes: list[list] = []

    def grow(idx: np.ndarray, depth: int) -> int:
        me = len(nodes)
        nodes.append([-1, 0.0, -1, -1, len(idx), 0, 0, depth])
        if depth >= limit or len(idx) <= 1:
            return me
        sub = X[idx]
        lo = np.nanmin(np.where(np.isnan(sub), np.inf, sub), axis=0)
        hi = np.nanmax(np.where(np.isnan(sub), -np.inf, sub), axis=0)
        usable = np.nonzero(np.isfinite(lo) & np.isfinite(hi) & (hi > lo))[0]
        if len(usable) == 0:
            return me
        f = int(rng.choice(usable))
        t = float(rng.uniform(lo[f], hi[f]))
        col = sub[:, f]
        missing = np.isnan(col)
        coin = rng.random(len(idx)) < 0.5
        go_left = np.where(missing, coin, col < t)
        left = grow(idx[go_left], depth + 1)
        right = grow(idx[~go_left], depth + 1)
        nodes[me][0:4] = [f, t, left, right]
        nodes[me][5] = int(go_left.sum())
        nodes[me][6] = int((~go_left).sum())
        return me

    grow(np.arange(len(X)), 0)
    return nodes


def _leaf_lengths(tree: pd.DataFrame) -> np.ndarray:
    """Path length of a row that ends in a node, for every node of the tree."""
    sizes, which = np.unique(tree["size"].to_numpy(), return_inverse=True)
    return tree["depth"].to_numpy() + np.array([_c(size) for size in sizes])[which]


def _complete_path_lengths(X: np.ndarray, tree: pd.DataFrame, levels: int) -> np.ndarray:
    """Path lengths of rows without missing values, which take one way down the tree."""
    feature, threshold, left, right = (tree[c].to_numpy() for c in ("feature", "threshold", "left", "right"))
    length = _leaf_lengths(tree)
    at, rows = np.zeros(len(X), np.int64), np.arange(len(X))
    for _ in range(levels):
        split = feature[at]
        below = np.where(X[rows, split] < threshold[at], left[at], right[at])
        at = np.where(split < 0, at, below)
    return length[at]


def _path_lengths(X: np.ndarray, tree: pd.DataFrame) -> np.ndarray:
    """Expected path lengths; a row with a missing value goes both ways, by the shares of the tree's sample."""
    feature, threshold, left, right, n_left, n_right = (
        tree[c].to_numpy() for c in ("feature", "threshold", "left", "right", "n_left", "n_right"))
    length = _leaf_lengths(tree)
    share = n_left / np.maximum(n_left + n_right, 1)
    total = np.zeros(len(X))
    # Each entry is a row on one of its ways, with the probability of that way.
    rows, at, prob = np.arange(len(X)), np.zeros(len(X), np.int64), np.ones(len(X))
    while len(rows):
        leaf = feature[at] < 0
        total += np.bincount(rows[leaf], prob[leaf] * length[at[leaf]], len(X))
        rows, at, prob = rows[~leaf], at[~leaf], prob[~leaf]
        x = X[rows, feature[at]]
        down = np.where(np.isnan(x), share[at], x < threshold[at])
        rows, at, prob = np.tile(rows, 2), np.concatenate([left[at], right[at]]), np.concatenate([prob * down, prob * (1 - down)])
        rows, at, prob = rows[prob > 0], at[prob > 0], prob[prob > 0]
    return total


def isolation_scores(
    df: DataFrame,
    cols: Sequence[str],
    row_key: str = "row_id",
    ntrees: int = 200,
    sample_size: int = 256,
    seed: int = 42,
) -> DataFrame:
    """``(row_index, score)``: ``2^(-E[h] / c(sample))`` for every row (nulls allowed)."""
    spark = df.sparkSession
    cols = list(cols)
    X = df.select(F.col(row_key).cast("long").alias("row_index"), *[lenient_double(c).alias(c) for c in cols])
    # Scoring costs far more than reading, so it isn't left to the few splits of a small file.
    X = stored(X.repartition(int(spark.conf.get("spark.sql.shuffle.partitions")), "row_index"))
    n = X.count()
    if n == 0 or not cols:
        return spark.createDataFrame([], "row_index long, score double")
    S = int(min(sample_size, n))
    # Every tree gets about twice the rows it needs, drawn from the whole table: a drawn row serves
    # ``copies`` neighbouring trees, and only one if the table is large.
    wanted = 2.0 * ntrees * S
    copies = int(min(ntrees, math.ceil(wanted / n)))
    first = F.floor(uniform(seed, "first", "row_index") * ntrees)
    drawn = X.where(uniform(seed, "pool", "row_index") < wanted / (n * copies)) if copies < ntrees else X
    pairs = drawn.withColumn("tree", F.explode(F.sequence(first, first + copies - 1)))
    pairs = pairs.withColumn("tree", (F.col("tree") % ntrees).cast("int")).withColumn("_h2", uniform(seed, "tree", "tree", "row_index"))
    limit = int(math.ceil(math.log2(max(S, 2))))

    def build(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values(["_h2", "row_index"]).head(S)
        tree_id = int(pdf["tree"].iloc[0])
        rng = np.random.default_rng([int(seed), tree_id])
        nodes = _build_tree(pdf[cols].to_numpy(float), rng, limit)
        rows = [(tree_id, i, *nd[:4], *nd[4:]) for i, nd in enumerate(nodes)]
        return pd.DataFrame(
            rows, columns=["tree", "node", "feature", "threshold", "left", "right", "size", "n_left", "n_right", "depth"]
        )

    forest = pairs.groupBy("tree").applyInPandas(build, TREE_SCHEMA).toPandas()
    forest = forest.sort_values(["tree", "node"])
    trees = [g.reset_index(drop=True) for _, g in forest.groupby("tree")]
    shared = spark.sparkContext.broadcast(trees)
    norm = _c(S)

    def score(batches):
        forest_local = shared.value
        for pdf in batches:
            Xb = pdf[cols].to_numpy(float)
            h = np.zeros(len(Xb))
            partial = np.isnan(Xb).any(1)
            for tr in forest_local:
                h[~partial] += _complete_path_lengths(Xb[~partial], tr, limit)
                if partial.any():
                    h[partial] += _path_lengths(Xb[partial], tr)
            h /= max(len(forest_local), 1)
            s = np.power(2.0, -h / norm) if norm > 0 else np.full(len(Xb), 0.5)
            yield pd.DataFrame({"row_index": pdf["row_index"].to_numpy(), "score": s})

    return X.mapInPandas(score, "row_index long, score double")


def isolation_threshold(scores: DataFrame, contamination: float | None = 0.02) -> tuple[float | None, float]:
    """(threshold, quantile): the score quantile at ``1 - contamination`` (0.98 if unusable)."""
    if contamination is None or not isinstance(contamination, (int, float)) or not math.isfinite(contamination) or contamination <= 0:
        q = 0.98
    else:
        q = 1.0 - float(contamination)
    row = exact_quantiles(scores, "score", [q], names=["thr"]).first()
    return (None if row is None else row["thr"], q)


def isolation_forest_flags(
    df: DataFrame,
    cols: Sequence[str],
    row_key: str = "row_id",
    contamination: float | None = 0.02,
    ntrees: int = 200,
    sample_size: int = 256,
    seed: int = 42,
    thresholds: dict[str, tuple[float | None, float]] | None = None,
) -> DataFrame:
    """Rows in the top ``contamination`` share of isolation scores; ``thresholds`` as in ``lof_flags``."""
    spark = df.sparkSession
    scores = stored(isolation_scores(df, cols, row_key, ntrees, sample_size, seed))
    thr, quantile = isolation_threshold(scores, contamination)
    if thresholds is not None:
        thresholds[IF_LABEL] = thr, quantile
    n = scores.count()
    if thr is None:
        return empty_flags(spark)
    sample = int(min(sample_size, n))
    thr_c = F.lit(float(thr))
    notes = f"contamination={contamination} ntrees={int(ntrees)} sample={sample}"
    out = scores.where(F.col("score") >= thr_c).select(
        "row_index",
        F.lit(IF_LABEL).alias("detector"),
        round_even("score", 5).alias("score"),
        F.when(F.col("score") >= thr_c + F.lit(0.1 * abs(float(thr))), "high").otherwise("medium").alias("severity"),
        F.lit(",".join(cols)).alias("columns"),
        F.concat(F.format_string("thr=%.5f ", round_even(thr_c, 5)), F.lit(notes)).alias("notes"),
    )
    return as_flags(out)
