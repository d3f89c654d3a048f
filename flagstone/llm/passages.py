"""Removal of passages that occur more than once, by suffix arrays over shards of the corpus.

Every window of ``length`` bytes has an anchor, the smallest hash of the shorter
strings in it, so equal windows have equal anchors wherever they stand.  Runs of
windows with one anchor are the unit of work: only runs whose anchor occurs again
are sorted, equal runs are sorted once, and runs with the same anchor go to the
same shard, whose suffix array shows which windows start anywhere else.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from flagstone.llm.components import release_unused
from flagstone.llm.joins import key_list, numbered
from flagstone.llm.suffix_arrays import common_prefixes, suffix_array
from flagstone.llm.texts import rolling, span_hash, spans, text_slices
from flagstone.llm.tokens import binary_array, ragged
from flagstone.session import materialize

#: Bytes of the strings that anchors are chosen from.
ANCHOR_BYTES = 48
#: Bytes of a shard, on average, and runs of one anchor beyond which its windows are dealt out one by one.
SHARD_BYTES, CROWD = 1 << 21, 4096


def _window_minima(values: np.ndarray, size: int) -> np.ndarray:
    """The smallest of each ``size`` consecutive values."""
    n = len(values)
    blocks = np.append(values, np.full(-n % size, np.iinfo(values.dtype).max, values.dtype)).reshape(-1, size)
    ahead = np.minimum.accumulate(blocks, 1).ravel()
    behind = np.minimum.accumulate(blocks[:, ::-1], 1)[:, ::-1].ravel()
    return np.minimum(behind[: n - size + 1], ahead[size - 1 : n])


def runs(data: np.ndarray, offsets: np.ndarray, length: int) -> tuple[np.ndarray, ...]:
    """Text, start in the slice, number of windows, anchor hash and content hash of all runs of windows with one anchor."""
    none = np.zeros(0, np.int64)
    if len(data) < length:
        return none, none, none, none, none
    prefix = rolling(data)
    grams = np.arange(len(data) - ANCHOR_BYTES + 1)
    hashes = span_hash(prefix, grams, grams + ANCHOR_BYTES)
    place_bits = np.uint64(len(data).bit_length())
    lowest = _window_minima(hashes >> place_bits << place_bits | grams.astype(np.uint64), length - ANCHOR_BYTES + 1)
    anchors = (lowest & ((np.uint64(1) << place_bits) - np.uint64(1))).astype(np.int64)
    fits = np.zeros(len(anchors), bool)
    sizes = np.diff(offsets) - length + 1
    whole = np.flatnonzero(sizes > 0)
    fits[ragged(offsets[whole], sizes[whole])] = True
    change = np.flatnonzero(np.diff(anchors)) + 1
    starts, ends = spans(fits, np.unique(np.concatenate([offsets[offsets < len(fits)], change])))
    return np.searchsorted(offsets, starts, "right") - 1, starts, ends - starts, hashes[anchors[starts]], span_hash(prefix, starts, ends + length - 1)


def _run_table(docs: DataFrame, length: int, only_anchors: bool) -> DataFrame:
    kind = docs.schema["key"].dataType.simpleString()

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for lo, _, data, offsets in text_slices(batch.column(1)):
                text, start, n, anchor, content = runs(data, offsets, length)
                anchor = pa.array(anchor.view(np.int64))
                if only_anchors:
                    yield pa.RecordBatch.from_arrays([anchor], ["anchor"])
                else:
                    keys = batch.column(0).take(pa.array(text + lo))
                    yield pa.RecordBatch.from_arrays([anchor, pa.array(content.view(np.int64)), keys, pa.array(start - offsets[text]), pa.array(n, pa.int32())], ["anchor", "content", "key", "start", "n"])

    return docs.mapInArrow(find, "anchor long" if only_anchors else f"anchor long, content long, key {kind}, start long, n int")


def _cut(docs: DataFrame, wanted: DataFrame, length: int, single: bool) -> DataFrame:
    """The bytes of the wanted runs; with ``single``, a row with a hash of its own for each of their windows."""
    kind = docs.schema["key"].dataType.simpleString()
    lists = wanted.groupBy("key").agg(F.collect_list(F.struct("start", "n", "anchor", "content", "copies")).alias("runs"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for lo, hi, data, offsets in text_slices(batch.column(1)):
                lists = batch.column(2).slice(lo, hi - lo)
                text = np.repeat(np.arange(hi - lo), lists.value_lengths().to_numpy())
                start, n, anchor, content, copies = lists.flatten().flatten()
                at, n = start.to_numpy() + offsets[text], n.to_numpy().astype(np.int64)
                if single:
                    text, at = np.repeat(text, n), ragged(at, n)
                    hashes = pa.array(span_hash(rolling(data), at, at + length).view(np.int64))
                    keys = batch.column(0).take(pa.array(text + lo))
                    yield pa.RecordBatch.from_arrays([hashes, hashes, keys, pa.array(at - offsets[text]), pa.array(np.ones(len(at)), pa.int32())], ["anchor", "content", "key", "start", "n"])
                    continue
                sizes = n + length - 1
                for some in (slice(i, i + 4096) for i in range(0, len(at), 4096)):
                    values = binary_array(data[ragged(at[some], sizes[some])], np.concatenate([[0], np.cumsum(sizes[some])]))
                    yield pa.RecordBatch.from_arrays([anchor[some], content[some], copies[some], values], ["anchor", "content", "copies", "bytes"])

    out = f"anchor long, content long, key {kind}, start long, n int" if single else "anchor long, content long, copies long, bytes binary"
    docs = docs.join(key_list(wanted.select("key")), "key", "left_semi")
    return docs.join(lists, "key").select("key", "text", "runs").mapInArrow(cut, out)


def repeated_windows(table: pa.Table, length: int) -> pa.Table:
    """For the runs of one shard, which of their windows start more than once: ``first`` and ``last`` of each stretch."""
    column = table.column("bytes").combine_chunks()
    sizes = np.diff(np.frombuffer(column.buffers()[1], np.int32, len(column) + 1, column.offset * 4)).astype(np.int64)
    starts = np.cumsum(sizes + 1) - sizes - 1
    # Runs are parted by a byte 0; matches reach over it or into a zero of the text only beyond the windows that count.
    text = np.frombuffer(b"\0".join(column.to_pylist()) + b"\0", np.uint8)
    order = suffix_array(text)
    # A run has fewer windows than a window has bytes, so twice the length reaches to the end of its last.
    shared = common_prefixes(text, order, starts, 2 * length)[order] >= length
    group = np.cumsum(~shared)
    windows = sizes - length + 1
    weights = np.zeros(len(text), np.int64)
    weights[ragged(starts, windows)] = np.repeat(table.column("copies").to_numpy(), windows)
    repeated = np.zeros(len(text), bool)
    repeated[order] = np.bincount(group, weights[order])[group] > 1
    first, end = spans(repeated & (weights > 0), np.append(starts, len(text)))
    run = np.searchsorted(starts, first, "right") - 1
    columns = [table.column(c).take(pa.array(run)) for c in ("anchor", "content")]
    return pa.table([*columns, pa.array(first - starts[run]), pa.array(end - 1 - starts[run])], ["anchor", "content", "first", "last"])


def _repeating(found: DataFrame, anchors: DataFrame) -> DataFrame:
    return found.join(materialize(anchors.groupBy("anchor").count().where("count > 1").select("anchor")), "anchor")


def repeated_spans(docs: DataFrame, length: int) -> DataFrame:
    """``key``, ``first`` and ``last``: stretches of windows of ``docs`` (key, text) that start anywhere else, too."""
    places = materialize(_repeating(_run_table(docs, length, False), _run_table(docs, length, True)))
    release_unused(docs.sparkSession)
    kinds = materialize(places.groupBy("anchor", "content").agg(F.count("*").alias("copies"), F.min(F.struct("key", "start", "n")).alias("at")))
    crowded = materialize(kinds.groupBy("anchor").count().where(F.col("count") > CROWD).select("anchor"))
    if not crowded.isEmpty():
        # Very many different runs around one anchor: part them by the hashes of their single windows.
        crowd = places.join(crowded, "anchor").withColumn("copies", F.lit(1).cast("long"))
        windows = _cut(docs, crowd, length, True)
        places = materialize(places.join(crowded, "anchor", "left_anti").unionByName(_repeating(windows, windows.select("anchor"))))
        kinds = materialize(places.groupBy("anchor", "content").agg(F.count("*").alias("copies"), F.min(F.struct("key", "start", "n")).alias("at")))
    total = kinds.agg(F.sum(F.col("at.n") + length)).first()[0] or 0
    shards = max(1, -(-total // SHARD_BYTES))
    texts = _cut(docs, kinds.select("anchor", "content", "copies", "at.*"), length, False)

    def run(table: pa.Table) -> pa.Table:
        return repeated_windows(table, length)

    shard = F.pmod(F.xxhash64("anchor"), F.lit(shards)).alias("shard")
    stretches = materialize(texts.groupBy(shard).applyInArrow(run, "anchor long, content long, first long, last long"))
    del kinds, texts
    release_unused(docs.sparkSession)
    return places.join(stretches, ["anchor", "content"]).select("key", (F.col("start") + F.col("first")).alias("first"), (F.col("start") + F.col("last")).alias("last"))


def remove_repeated_passages(docs: DataFrame, length: int = 200, text: str = "text", key: str = "doc_id", carry: tuple[str, ...] = ()) -> DataFrame:
    """One row per document: key, ``n_bytes``, ``n_removed``, ``n_spans`` (maximal removed runs), ``kept`` (the bytes that are left) and ``carried``.

    A byte goes if a string of ``length`` bytes that covers it also starts
    anywhere else in the table, the same document included.  Matches never cross
    documents.  A null text counts as empty; keys may be null or repeat, and rows
    with one key are documents of their own.
    ``carried`` is a struct of the columns named by ``carry``.
    """
    own = docs.select(F.col(text).alias("text"), F.struct(F.col(key).alias("key"), F.struct(F.lit(None).cast("int").alias("none"), *carry).alias("carried")).alias("rest"))
    whole = numbered(own, "key")
    stretches = materialize(repeated_spans(whole.select("key", "text"), length))
    release_unused(docs.sparkSession)
    touched = key_list(stretches.select("key"))
    found = stretches.groupBy("key").agg(F.collect_list(F.struct("first", "last")).alias("spans"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for lo, hi, data, offsets in text_slices(batch.column(0)):
                lists = batch.column(1).slice(lo, hi - lo)
                owner = np.repeat(np.arange(hi - lo), lists.value_lengths().fill_null(0).to_numpy())
                first, last = (x.to_numpy() + offsets[owner] for x in lists.flatten().flatten())
                edges = np.zeros(len(data) + 1, np.int64)
                np.add.at(edges, first, 1)
                np.subtract.at(edges, last + length, 1)
                gone = np.cumsum(edges[:-1]) > 0
                kept = np.concatenate([[0], np.cumsum(~gone)])[offsets]
                runs_of = np.diff(np.searchsorted(spans(gone, offsets)[0], offsets))
                yield pa.RecordBatch.from_arrays([pa.array(np.diff(offsets)), pa.array(np.diff(offsets) - np.diff(kept)), pa.array(runs_of), binary_array(data[~gone], kept), batch.column(2).slice(lo, hi - lo)], ["n_bytes", "n_removed", "n_spans", "kept", "rest"])

    joined = whole.join(touched, "key", "left_semi").join(found, "key").select("text", "spans", "rest")
    joined = joined.unionByName(whole.join(touched, "key", "left_anti").select("text", F.lit(None).cast(joined.schema["spans"].dataType).alias("spans"), "rest"))
    out = T.StructType.fromDDL("n_bytes long, n_removed long, n_spans long, kept binary").add("rest", joined.schema["rest"].dataType)
    return joined.mapInArrow(cut, out).select(F.col("rest.key").alias(key), "n_bytes", "n_removed", "n_spans", "kept", "rest.carried")
