"""Near-duplicate documents by MinHash signatures, banding and exact confirmation.

Documents with equal shingle sets fall together first.  Of the rest, those that
share a band of their signatures meet in a bucket.  Candidates pass the signature
estimate and are then confirmed on their full shingle sets, and confirmed links
are joined into components.

A bucket's documents are first compared with one of them, its hub, which brings
large groups of copies together in one linear step.  Documents of buckets that
still lie in several components are then compared with each other in blocks, so
no link that could join two components is left untried.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flagstone.llm.components import connected_components, release_unused
from flagstone.llm.joins import key_list
from flagstone.llm.texts import mix, shingles, text_slices
from flagstone.llm.tokens import binary_array, ragged
from flagstone.session import materialize

#: Documents of a block in which loose documents are compared.
BLOCK_ROWS = 4096


@dataclass(frozen=True)
class MinHashSettings:
    """``bands`` times ``rows`` universal hash minima; a link has a Jaccard similarity of ``percent`` / 100 or more.

    A pair at the threshold of 75 percent misses all 32 bands of 4 rows with a
    probability of 5 in a million.  ``slack`` is how far below the threshold a
    signature's estimate may lie before the exact check is skipped: four
    standard deviations.
    """

    words: int = 5
    percent: int = 75
    bands: int = 32
    rows: int = 4
    slack: float = 0.16


def _distinct(hashes: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Mask of one occurrence of each hash in every text."""
    owner = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
    keys = mix(hashes + mix(owner.astype(np.uint64)))
    order = np.argsort(keys)
    mask = np.ones(len(keys), bool)
    mask[order[1:][keys[order[1:]] == keys[order[:-1]]]] = False
    return mask


def _signatures(hashes: np.ndarray, bounds: np.ndarray, n: int) -> np.ndarray:
    """``n`` minima of universal hashes over each text's shingles."""
    factors, shifts = np.random.default_rng(11).integers(1, 1 << 63, (2, n), np.uint64)
    out = np.zeros((len(bounds) - 1, n), np.uint32)
    filled = np.flatnonzero(np.diff(bounds))
    if len(filled):
        for i in range(n):
            values = ((hashes * (factors[i] | np.uint64(1)) + shifts[i]) >> np.uint64(32)).astype(np.uint32)
            out[filled, i] = np.minimum.reduceat(values, bounds[filled])
    return out


def sketch(docs: DataFrame, settings: MinHashSettings, text: str, key: str) -> DataFrame:
    """Per document: ``key``, ``n_shingles``, ``set_hash`` (equal for equal sets), ``buckets`` and ``signature``.

    ``buckets`` has a hash of each band; ``signature`` has the low byte of each
    minimum, which is enough for an estimate and a quarter of the size.
    """
    n = settings.bands * settings.rows

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for lo, hi, data, offsets in text_slices(batch.column(1)):
                hashes, bounds = shingles(data, offsets, settings.words)
                once = _distinct(hashes, bounds)
                total = np.zeros((2, len(hashes) + 1), np.uint64)
                np.cumsum(mix(hashes) * once, out=total[0, 1:])
                np.cumsum(once, out=total[1, 1:])
                sets, sizes = total[:, bounds[1:]] - total[:, bounds[:-1]]
                minima = _signatures(hashes, bounds, n)
                buckets = np.broadcast_to(np.arange(settings.bands, dtype=np.uint64), (hi - lo, settings.bands))
                for row in range(settings.rows):
                    buckets = mix(buckets + minima[:, row :: settings.rows] + np.uint64(1))
                buckets = pa.ListArray.from_arrays(pa.array(np.arange(hi - lo + 1) * settings.bands, pa.int32()), pa.array(buckets.ravel().view(np.int64)))
                signatures = binary_array(minima.astype(np.uint8).ravel(), np.arange(hi - lo + 1) * n)
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(lo, hi - lo), pa.array(sizes.view(np.int64)), pa.array(sets.view(np.int64)), buckets, signatures], ["key", "n_shingles", "set_hash", "buckets", "signature"])

    kind = docs.schema[key].dataType.simpleString()
    return docs.select(F.col(key).alias("key"), F.col(text).alias("text")).mapInArrow(run, f"key {kind}, n_shingles long, set_hash long, buckets array<bigint>, signature binary")


def shingle_sets(docs: DataFrame, words: int, text: str, key: str) -> DataFrame:
    """Per document: ``key`` and ``shingles``, the hashes of its distinct shingles."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for lo, hi, data, offsets in text_slices(batch.column(1)):
                hashes, bounds = shingles(data, offsets, words)
                once = _distinct(hashes, bounds)
                ends = np.concatenate([[0], np.cumsum(once)])[bounds]
                sets = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(hashes[once].view(np.int64)))
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(lo, hi - lo), sets], ["key", "shingles"])

    kind = docs.schema[key].dataType.simpleString()
    return docs.select(F.col(key).alias("key"), F.col(text).alias("text")).mapInArrow(run, f"key {kind}, shingles array<bigint>")


def _estimated(pairs: DataFrame, sketches: DataFrame, settings: MinHashSettings) -> DataFrame:
    """The pairs (a, b) whose signatures agree often enough to be worth an exact check."""
    n, least = settings.bands * settings.rows, settings.percent / 100 - settings.slack

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            left, right = (np.frombuffer(b"".join(batch.column(c).to_pylist()), np.uint8).reshape(-1, n) for c in (2, 3))
            yield batch.select([0, 1]).filter(pa.array((left == right).mean(1) >= least))

    kind = sketches.schema["key"].dataType.simpleString()
    sides = [sketches.select(F.col("key").alias(c), F.col("signature").alias(f"{c}_signature")) for c in "ab"]
    return pairs.join(sides[0], "a").join(sides[1], "b").select("a", "b", "a_signature", "b_signature").mapInArrow(run, f"a {kind}, b {kind}")


def _sets_of(pairs: DataFrame, docs: DataFrame, settings: MinHashSettings, text: str, key: str) -> DataFrame:
    """The shingle sets of all documents that stand in ``pairs``."""
    wanted = key_list(pairs.select(F.explode(F.array("a", "b")).alias(key)))
    return materialize(shingle_sets(docs.select(key, text).join(wanted, key, "left_semi"), settings.words, text, key))


def _confirmed(pairs: DataFrame, sets: DataFrame, settings: MinHashSettings) -> DataFrame:
    """The pairs whose full shingle sets reach the threshold."""
    both = pairs.join(sets.toDF("a", "a_set"), "a").join(sets.toDF("b", "b_set"), "b")
    common = F.size(F.array_intersect("a_set", "b_set"))
    return both.withColumn("common", common).where(100 * F.col("common") >= settings.percent * (F.size("a_set") + F.size("b_set") - F.col("common"))).select("a", "b")


def _loose(members: DataFrame, parts: DataFrame) -> DataFrame:
    """Documents (``key``, ``component``, ``family``) of buckets that lie in several components.

    Documents that meet in such buckets, directly or over others, are one family.
    """
    placed = members.join(parts, F.col("key") == F.col("node"), "left").select("bucket", "key", "hub", F.coalesce("component", "key").alias("component"))
    placed = materialize(placed)
    several = placed.groupBy("bucket").agg(F.min("component").alias("low"), F.max("component").alias("high")).where("low < high")
    open_ = materialize(placed.join(materialize(several.select("bucket")), "bucket").select("key", "hub", "component").distinct())
    families = materialize(connected_components(open_, "key", "hub"))
    return materialize(open_.select("key", "component").distinct().join(families.toDF("key", "family"), "key"))


def links_of_blocks(table: pa.Table, settings: MinHashSettings) -> pa.Table:
    """Links between documents of two blocks, or within one, that lie in different components: one for each two components."""
    blocks, low, high = table.column("block").to_numpy(), table.column("low")[0].as_py(), table.column("high")[0].as_py()
    component = table.column("component").combine_chunks().dictionary_encode().indices.to_numpy()
    signs = np.frombuffer(b"".join(table.column("signature").to_pylist()), np.uint8).reshape(len(table), -1)
    lists = table.column("shingles").combine_chunks()
    bounds = lists.offsets.to_numpy().astype(np.int64)
    items = np.unique(lists.values.to_numpy(), return_inverse=True)[1]
    sizes, marks = np.diff(bounds), np.zeros(items.max() + 1, bool)
    left, right = np.flatnonzero(blocks == low), np.flatnonzero(blocks == high)
    # Members of the largest component need no comparison with each other.
    main = np.bincount(component).argmax()
    found: dict[tuple[int, int], tuple[int, int]] = {}
    for ours, theirs in ((left, right), (right, left))[: 1 if low == high else 2]:
        ours = ours[component[ours] != main]
        others = np.ascontiguousarray(signs[theirs].T)
        for some in (ours[i : i + 256] for i in range(0, len(ours), 256)):
            agree = np.zeros((len(some), len(theirs)), np.uint8)
            for column, other in zip(signs[some].T, others):
                agree += column[:, None] == other[None, :]
            likely = (agree >= (settings.percent / 100 - settings.slack) * len(others)) & (component[some][:, None] != component[theirs][None, :])
            for row in np.flatnonzero(likely.any(1)).tolist():
                x, near = some[row], theirs[likely[row]]
                own = items[bounds[x] : bounds[x + 1]]
                marks[own] = True
                ends = np.concatenate([[0], np.cumsum(marks[items[ragged(bounds[near], sizes[near])]])])[np.concatenate([[0], np.cumsum(sizes[near])])]
                marks[own] = False
                common = np.diff(ends)
                for y in near[100 * common >= settings.percent * (sizes[x] + sizes[near] - common)].tolist():
                    found.setdefault((component[x], component[y]), (x, y))
    keys = table.column("key").combine_chunks()
    return pa.table({name: keys.take(pa.array([pair[side] for pair in found.values()], pa.int64())) for side, name in enumerate("ab")})


def _links_of_families(loose: DataFrame, sketches: DataFrame, sets: DataFrame, settings: MinHashSettings) -> DataFrame:
    """Links (a, b) between documents of one family that lie in different components.

    Large families are compared block by block; small ones share a block.
    """
    sizes = materialize(loose.groupBy("family").agg(F.count("*").alias("n")))
    shared = max(1, -(-sizes.count() // 100))
    n_blocks = F.ceil(F.col("n") / BLOCK_ROWS).cast("int")
    small = F.col("n") <= 100
    rows = loose.join(sizes, "family").select("key", "component", F.when(small, F.pmod(F.xxhash64("family"), F.lit(shared))).alias("bin"), F.when(~small, F.col("family")).alias("family"), F.pmod(F.xxhash64("key"), n_blocks).cast("int").alias("block"), F.explode(F.sequence(F.lit(0), n_blocks - 1)).alias("other"))
    rows = rows.join(sketches.select("key", "signature"), "key").join(sets, "key").withColumn("low", F.least("block", "other")).withColumn("high", F.greatest("block", "other")).drop("other")
    kind = sketches.schema["key"].dataType.simpleString()

    def run(table: pa.Table) -> pa.Table:
        return links_of_blocks(table, settings)

    return rows.groupBy("bin", "family", "low", "high").applyInArrow(run, f"a {kind}, b {kind}")


def near_duplicates(docs: DataFrame, settings: MinHashSettings = MinHashSettings(), text: str = "text", key: str = "doc_id") -> DataFrame:
    """One row per document: key, ``n_shingles``, ``component_id`` (the smallest key reachable by links) and ``kept``.

    Keys must be unique and not null.  Documents without words are linked with
    nothing.  Columns other than key and text are not read.
    """
    sketches = materialize(sketch(docs, settings, text, key))
    same = materialize(sketches.where("n_shingles > 0").groupBy("set_hash", "n_shingles").agg(F.min("key").alias("first"), F.count("*").alias("n")))
    copies = sketches.select("key", "set_hash", "n_shingles").join(same.where("n > 1"), ["set_hash", "n_shingles"]).where("key != first").select("key", "first")
    copies = materialize(copies)
    distinct = sketches.where("n_shingles > 0").join(copies, "key", "left_anti")

    met = distinct.select("key", F.explode("buckets").alias("bucket"))
    buckets = materialize(met.groupBy("bucket").agg(F.min("key").alias("hub"), F.count("*").alias("n")).where("n > 1"))
    members = materialize(met.join(buckets, "bucket"))
    tried = members.where("key != hub").select(F.col("hub").alias("a"), F.col("key").alias("b")).distinct()
    likely = materialize(_estimated(tried, sketches, settings))
    links = materialize(_confirmed(likely, _sets_of(likely, docs, settings, text, key), settings))
    parts = materialize(connected_components(links, "a", "b"))
    loose = _loose(members.where("n > 2"), parts)
    del met, buckets, members, tried, likely, parts
    release_unused(docs.sparkSession)
    sets = shingle_sets(docs.select(key, text).join(key_list(loose.select(F.col("key").alias(key))), key, "left_semi"), settings.words, text, key)
    links = links.unionByName(materialize(_links_of_families(loose, sketches, sets, settings)))

    groups = materialize(connected_components(links.unionByName(copies.toDF("b", "a")), "a", "b"))
    out = sketches.select("key", "n_shingles").join(groups, F.col("key") == F.col("node"), "left")
    component = F.coalesce("component", "key")
    return out.select(F.col("key").alias(key), "n_shingles", component.alias("component_id"), (component == F.col("key")).alias("kept"))
