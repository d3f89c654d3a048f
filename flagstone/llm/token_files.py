"""Token-id files: ids in byte or bit planes, compressed plane by plane, with a chunk index.

A dataset of token files is a Parquet folder whose rows are chunks of whole
documents.  The ids of a chunk are cut into blocks of a fixed size; each block is
transposed into planes (all lowest bytes, then all second bytes, ...), and every
plane is compressed with zstandard on its own.  ``plane_ends`` indexes the planes
in ``data``, and ``shard`` and ``shard_start`` place the chunk in the dataset.
Spark's writer commits the files, so a lost executor leaves no partial output.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from flagstone.llm.tokens import binary_array, encode_texts, library_encoder

#: Ids of a block, and ids after which a chunk ends with the current document.
BLOCK_IDS, CHUNK_IDS = 1 << 14, 1 << 18


def to_planes(ids: np.ndarray, bits: bool) -> list[bytes]:
    """The planes of one block of unsigned 32-bit ids: 32 bit planes or 4 byte planes, lowest first."""
    grid = ids.astype("<u4").view(np.uint8).reshape(-1, 4)
    if bits:
        return [p.tobytes() for p in np.packbits(np.unpackbits(grid, axis=1, bitorder="little").T, axis=1)]
    return [p.tobytes() for p in grid.T]


def from_planes(planes: list[bytes], n_ids: int) -> np.ndarray:
    """The ids of a block from its planes."""
    grid = np.frombuffer(b"".join(planes), np.uint8).reshape(len(planes), -1)
    if len(planes) == 32:
        grid = np.packbits(np.unpackbits(grid, axis=1)[:, :n_ids].T, axis=1, bitorder="little").T
    return np.ascontiguousarray(grid.T).view("<u4").ravel()


def write_token_files(docs: DataFrame, path: str, model: str, end_id: int, bits: bool = False, text: str = "text", key: str = "doc_id") -> None:
    """Encode all documents, append ``end_id`` to each, and write them to the folder ``path`` in ascending key order.

    A null text counts as empty and gives the end id alone.  Rows with equal keys
    stand next to each other; rows without a key come first.
    """
    kind = docs.schema[key].dataType.simpleString()
    ordered = docs.select(F.col(key).alias("key"), F.col(text).alias("text")).repartitionByRange("key").sortWithinPartitions("key")
    encoded = encode_texts(ordered, library_encoder, model, end_id, key="key")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard, start = TaskContext.get().partitionId(), 0
        press = zstandard.ZstdCompressor(level=3)
        keys: list = []
        lengths: list[int] = []
        parts: list[bytes] = []

        def chunk() -> pa.RecordBatch:
            ids = np.frombuffer(b"".join(parts), "<u4")
            planes = [press.compress(p) for at in range(0, len(ids), BLOCK_IDS) for p in to_planes(ids[at : at + BLOCK_IDS], bits)]
            row = {"shard": shard, "shard_start": start, "n_ids": len(ids), "keys": keys, "lengths": lengths, "plane_ends": np.cumsum([len(p) for p in planes]), "data": b"".join(planes)}
            return pa.RecordBatch.from_arrays([pa.array([row[f.name]], f.type) for f in schema], schema=schema)

        schema, held = None, 0
        for batch in batches:
            schema = schema or pa.schema([("shard", pa.int64()), ("shard_start", pa.int64()), ("n_ids", pa.int64()), ("keys", pa.list_(batch.schema.field(0).type)), ("lengths", pa.list_(pa.int64())), ("plane_ends", pa.list_(pa.int64())), ("data", pa.binary())])
            for key_, n, ids in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), batch.column(2)):
                keys.append(key_)
                lengths.append(n)
                parts.append(ids.as_buffer().to_pybytes())
                held += n
                if held >= CHUNK_IDS:
                    yield chunk()
                    start, held = start + held, 0
                    keys, lengths, parts = [], [], []
        if keys:
            yield chunk()

    out = f"shard long, shard_start long, n_ids long, keys array<{kind}>, lengths array<bigint>, plane_ends array<bigint>, data binary"
    encoded.mapInArrow(run, out).write.option("compression", "none").parquet(path)


def read_token_files(spark: SparkSession, path: str, key: str = "doc_id") -> DataFrame:
    """One row per document of the dataset: key, ``start`` (ids of all documents before it), ``n_tokens`` and ``ids``."""
    chunks = spark.read.parquet(path)
    kind = chunks.schema["keys"].dataType.elementType.simpleString()
    totals = chunks.groupBy("shard").agg(F.sum("n_ids").alias("total"))
    before = F.coalesce(F.sum("total").over(Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    placed = chunks.join(totals.select("shard", before.alias("before")), "shard")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        press = zstandard.ZstdDecompressor()
        for batch in batches:
            for i in range(len(batch)):
                start, n_ids, lengths, ends, data = (batch.column(c)[i].as_py() for c in (0, 1, 3, 4, 5))
                blocks = -(-n_ids // BLOCK_IDS)
                planes = [press.decompress(data[a:b]) for a, b in zip([0, *ends], ends)]
                each = len(planes) // max(blocks, 1)
                ids = [from_planes(planes[b * each : (b + 1) * each], min(BLOCK_IDS, n_ids - b * BLOCK_IDS)) for b in range(blocks)]
                bounds = np.concatenate([[0], np.cumsum(lengths)]).astype(np.int64)
                keys = batch.column(2).slice(i, 1).flatten()
                yield pa.RecordBatch.from_arrays([keys, pa.array(start + bounds[:-1]), pa.array(np.diff(bounds)), binary_array(np.concatenate([*ids, np.zeros(0, "<u4")]), bounds)], ["key", "start", "n_tokens", "ids"])

    rows = placed.select((F.col("before") + F.col("shard_start")).alias("start"), "n_ids", "keys", "lengths", "plane_ends", "data")
    return rows.mapInArrow(run, f"key {kind}, start long, n_tokens long, ids binary").withColumnRenamed("key", key)
