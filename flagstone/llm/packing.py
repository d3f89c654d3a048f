"""Harmonic packing of token documents into sequences of a fixed capacity.

A piece of length ``n`` belongs to class ``k = capacity // n``, and a sequence of
class ``k`` holds exactly ``k`` pieces, so filling needs no search and no
exchange: every worker packs its own documents.  Documents are cut where that
saves padding: whole sequences first, then pieces that fill their class well.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flagstone.llm.tokens import batch_encoder, library_encoder

#: Sequence ids of one worker: its partition number above this many bits.
SEQUENCE_BITS = 40
#: Share of a sequence that may be padding.
PADDING = 0.03


@lru_cache(maxsize=1 << 16)
def cuts(length: int, capacity: int, padding: float) -> tuple[int, ...]:
    """Lengths of the pieces of a document's rest, shorter than ``capacity``.

    A piece is kept if a sequence of its class would have at most the share
    ``padding`` of padding; else the length of the next class is cut off.
    """
    out = []
    while length:
        k = capacity // length
        size = length if k * length >= (1 - padding) * capacity else capacity // (k + 1)
        out.append(size)
        length -= size
    return tuple(out)


def _batch_packer(capacity: int, padding: float) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """A function for ``mapInArrow`` that packs documents (``key``, ``n_tokens``, ``ids``) into sequences."""
    if capacity & (capacity - 1):
        raise ValueError("capacity must be a power of two")
    names = ["key", "start", "length", "ids", "doc_tokens", "sequence_id", "offset"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sequence = TaskContext.get().partitionId() << SEQUENCE_BITS
        waiting: dict[int, list[tuple]] = defaultdict(list)
        rows: list[tuple] = []
        key_type = None

        def close(pieces: list[tuple]) -> None:
            nonlocal sequence
            offset = 0
            for key_, start, ids, total in pieces:
                rows.append((key_, start, len(ids) // 4, ids, total, sequence, offset))
                offset += len(ids) // 4
            sequence += 1

        def batch_of() -> pa.RecordBatch:
            types = [key_type, pa.int64(), pa.int64(), pa.binary(), pa.int64(), pa.int64(), pa.int64()]
            out = pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names)
            rows.clear()
            return out

        for batch in batches:
            key_type = batch.schema.field(0).type
            for key_, total, ids in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), batch.column(2).to_pylist()):
                start = 0
                for size in (capacity,) * (total // capacity) + cuts(total % capacity, capacity, padding):
                    k = capacity // size
                    waiting[k].append((key_, start, ids[4 * start : 4 * (start + size)], total))
                    start += size
                    if len(waiting[k]) == k:
                        close(waiting.pop(k))
                if len(rows) >= 2000:
                    yield batch_of()
        left = [piece for k in sorted(waiting) for piece in waiting[k]]
        rest = sum(len(p[2]) for p in left) // 4
        while rest:
            room = filled = min(capacity, 1 << (rest.bit_length() - 1))
            taken = []
            while room:
                key_, start, ids, total = left.pop(0)
                taken.append((key_, start, ids[: 4 * room], total))
                if len(ids) > 4 * room:
                    left.insert(0, (key_, start + room, ids[4 * room :], total))
                room -= len(taken[-1][2]) // 4
            close(taken)
            rest -= filled
        if rows:
            yield batch_of()

    return run


def _piece_schema(kind: str) -> str:
    return f"key {kind}, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long"


def pack(encoded: DataFrame, capacity: int = 2048, padding: float = PADDING, key: str = "doc_id") -> DataFrame:
    """One row per piece: key, ``start`` in its document, ``length``, ``ids``, ``doc_tokens``, ``sequence_id`` and ``offset`` there.

    ``encoded`` has key, ``n_tokens`` and ``ids`` per document; a document without
    ids gives no piece.  When a worker's documents end, the pieces of its unfilled
    sequences are laid end to end and cut anew, the last of them into powers of
    two, so that they need no padding (``capacity`` must be a power of two).
    """
    kind = encoded.schema[key].dataType.simpleString()
    return encoded.select(key, "n_tokens", "ids").mapInArrow(_batch_packer(capacity, padding), _piece_schema(kind)).withColumnRenamed("key", key)


def pack_documents(docs: DataFrame, model: str, end_id: int, capacity: int = 2048, text: str = "text", key: str = "doc_id") -> DataFrame:
    """Encode every whole text (null: empty), append ``end_id`` and pack the ids into sequences, as ``pack`` does.

    One worker does both for its documents, so their ids pass between no processes.
    """
    encode, fill = batch_encoder(library_encoder, model, end_id), _batch_packer(capacity, PADDING)
    rows = docs.select(F.col(key).alias("key"), F.col(text).alias("text"))
    kind = docs.schema[key].dataType.simpleString()
    return rows.mapInArrow(lambda batches: fill(encode(batches)), _piece_schema(kind)).withColumnRenamed("key", key)
