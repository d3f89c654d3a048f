"""Exact search for the highest inner products, term by term over lists of postings.

Vectors are cut to integers, and a component that is not zero is a term of its
vector.  A block of candidates keeps, for each term, the candidates that have it and
their weights.  Every query adds the weighted postings of its terms into an array of
scores for the whole block, of which the best are taken; the best of all
blocks are merged.  No candidate is left out before its score is complete.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from flagstone.llm.joins import numbered
from flagstone.llm.vectors import is_finite, scaled_floor

#: Candidates and queries of a block, and candidates that are scored at once.
BLOCK_ROWS, TILE = 8192, 4096


def postings(candidates: np.ndarray) -> list[tuple[np.ndarray | slice, np.ndarray]]:
    """For each term, the candidates that have it and their weights; all of them as one slice if few lack it."""
    found = []
    for weights in np.ascontiguousarray(candidates.T):
        rows = np.flatnonzero(weights)
        found.append((slice(None), weights) if 4 * len(rows) > len(weights) else (rows, weights[rows]))
    return found


def best_of_block(table: pa.Table, k: int, scale: float) -> pa.Table:
    """The ``k`` best candidates of a block for each query in it; of equal scores those with the smaller key."""
    table = table.combine_chunks()
    vectors = table.column("vector").combine_chunks()
    weights = scaled_floor(vectors, scale)
    asks = table.column("asks").to_numpy()
    numbers, keys = table.column("number").to_numpy(), table.column("key").combine_chunks()
    candidates = np.flatnonzero(~asks)
    candidates = candidates[pa.compute.sort_indices(keys.take(pa.array(candidates))).to_numpy()]
    tiles = [candidates[at : at + TILE] for at in range(0, len(candidates), TILE)]
    lists = [postings(weights[tile]) for tile in tiles]

    query, chosen, scores = [], [], []
    for asking in np.flatnonzero(asks).tolist():
        terms = np.flatnonzero(weights[asking])
        best_rows, best = np.zeros(0, np.int64), np.zeros(0, np.int64)
        for tile, lists_of in zip(tiles, lists):
            score = np.zeros(len(tile), np.int64)
            for term in terms.tolist():
                rows, held = lists_of[term]
                score[rows] += weights[asking, term] * held
            other = numbers[tile] != numbers[asking]
            # Later tiles hold larger keys, so there only higher scores can replace a full list.
            likely = np.flatnonzero(other & (score > best[-1]) if len(best) == k else other)
            if len(likely) > k:
                least = np.partition(score[likely], len(likely) - k)[len(likely) - k]
                likely = likely[score[likely] >= least]
            if len(likely):
                best_rows, best = np.concatenate([best_rows, tile[likely]]), np.concatenate([best, score[likely]])
                order = np.argsort(-best, kind="stable")[:k]
                best_rows, best = best_rows[order], best[order]
        query.append(np.full(len(best), asking))
        chosen.append(best_rows)
        scores.append(best)
    query, chosen, scores = (np.concatenate([np.zeros(0, np.int64), *x]) for x in (query, chosen, scores))
    return pa.table({"number": numbers[query], "query_id": keys.take(pa.array(query)), "key": keys.take(pa.array(chosen)), "score": scores})


def top_inner_products(vectors: DataFrame, queries: Column, k: int = 5, scale: float = 256, embedding: str = "embedding", key: str = "vec_id") -> DataFrame:
    """The ``k`` rows with the highest inner products for each row that the condition ``queries`` holds for.

    One row per query and place: ``query_id``, ``rank`` from 1, the found key and
    its ``score``, the inner product of the components as ``floor(scale * x)``; ties go to
    the smaller key.  A query never finds its own row, but finds others with an equal
    key or vector, and rows with one key ask on their own.  Rows without a key, and
    vectors that are null or hold null or non-finite components, take no part.  A
    shorter vector counts as filled up with zeros.  Scores must fit in 64 bits.

    Candidates and queries meet in blocks, each pair of blocks in a task of its own.
    """
    rows = vectors.select(F.col(key).alias("key"), F.col(embedding).alias("vector"), F.coalesce(queries, F.lit(False)).alias("asks"))
    rows = numbered(rows.where(F.col("key").isNotNull() & is_finite("vector")), "number")
    total, asking = rows.agg(F.count("*"), F.count_if("asks")).first()
    n_blocks, n_asking = (max(1, -(-n // BLOCK_ROWS)) for n in (total, asking))

    def dealt(n: int) -> Column:
        return F.pmod(F.xxhash64("number"), F.lit(n)).cast("int")

    def every(n: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(n - 1)))

    candidates = rows.select("number", "key", "vector", F.lit(False).alias("asks"), dealt(n_blocks).alias("block"), every(n_asking).alias("group"))
    asked = rows.where("asks").select("number", "key", "vector", "asks", every(n_blocks).alias("block"), dealt(n_asking).alias("group"))
    kind = vectors.schema[key].dataType.simpleString()

    def run(table: pa.Table) -> pa.Table:
        return best_of_block(table, k, scale)

    found = candidates.unionByName(asked).groupBy("block", "group").applyInArrow(run, f"number long, query_id {kind}, key {kind}, score long")
    place = F.row_number().over(Window.partitionBy("number").orderBy(F.desc("score"), "key"))
    return found.withColumn("rank", place).where(F.col("rank") <= k).select("query_id", "rank", F.col("key").alias(key), "score")
