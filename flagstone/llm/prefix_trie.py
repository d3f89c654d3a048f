"""Trie of the openings that conversations share, with what a cache of them would save.

Every turn gets an id of fixed width, and a conversation is the row of its ids.
Tasks put the conversations they hold into adaptive radix trees; only depths at
which a turn ends are nodes of the trie.  Nodes carry a digest of all turns up to
them, so one opening has the same node in every task, and its counts add up.

Turns are dealt out by ranges of conversation and turn.  A conversation of very many
turns lies in several tasks, each of which starts from the digest of what came before.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flagstone.llm.radix_tree import RadixNode, insert
from flagstone.session import materialize

#: Bytes of a turn id: a digest of role and text, then the number of characters of the text.
DIGEST_BYTES, LENGTH_BYTES = 16, 4
TURN_BYTES = DIGEST_BYTES + LENGTH_BYTES
#: Bytes of keys that a task holds in its trees, and of one conversation before its turns so far are counted.
TREE_BYTES, PART_BYTES = 1 << 22, 1 << 20
#: Digests of openings are polynomials of their turn ids at this point, modulo a prime.
PRIME, POINT = (1 << 127) - 1, 0x2545F4914F6CDD1D9E3779B97F4A7C15

#: A place in the trie: how many turns lead to it, and their digest.
Place = tuple[int, int]
ROOT: Place = (0, 1)


def _extended(place: Place, turns: bytes) -> Place:
    depth, digest = place
    for at in range(0, len(turns), TURN_BYTES):
        digest = (digest * POINT + int.from_bytes(turns[at : at + TURN_BYTES])) % PRIME
    return depth + len(turns) // TURN_BYTES, digest


def _runs(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int, int, bytes]]:
    """Partition, conversation and turn ids in a row for each run of one conversation's rows in a batch."""
    for batch in batches:
        if not len(batch):
            continue
        keys, ids = batch.column(1).to_numpy(), batch.column(2)
        bounds = np.frombuffer(ids.buffers()[1], np.int32, len(ids) + 1, ids.offset * 4)
        data = memoryview(ids.buffers()[2] or b"")
        starts = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]]))
        ends = np.append(starts[1:], len(keys))
        part = batch.column(0)[0].as_py()
        for key, start, end in zip(keys[starts].tolist(), bounds[starts].tolist(), bounds[ends].tolist()):
            yield part, key, bytes(data[start:end])


class _Openings:
    """The radix trees of a task, one for each place at which conversations or their parts begin."""

    def __init__(self):
        self.trees: dict[Place, RadixNode] = {}
        self.size = 0

    def put(self, place: Place, key: bytes, conversation: int, ended: bool) -> None:
        if place not in self.trees:
            self.trees[place] = RadixNode(b"", 0, None)
        insert(self.trees[place], key, conversation, ended)
        self.size += len(key) + TURN_BYTES

    def rows(self) -> Iterator[tuple]:
        """A row of ``NODE_PARTS`` for every place at which a turn ends; the trees are empty after that."""
        for place, root in self.trees.items():
            # Whoever comes from another part was counted there at the place where this part begins.
            if place == ROOT or root.ends:
                yield self._row(place, None, None, root.count if place == ROOT else 0, root.first, root.ends)
            open_ = [(child, place, b"") for child in root.children()]
            while open_:
                node, above, rest = open_.pop()
                turns = rest + node.path
                whole = len(turns) - len(turns) % TURN_BYTES
                for at in range(0, whole, TURN_BYTES):
                    turn = turns[at : at + TURN_BYTES]
                    here = _extended(above, turn)
                    ends = node.ends if at + TURN_BYTES == len(turns) else []
                    yield self._row(here, above, int.from_bytes(turn[DIGEST_BYTES:]), node.count, node.first, ends)
                    above = here
                open_ += [(child, above, turns[whole:]) for child in node.children()]
        self.__init__()

    @staticmethod
    def _row(place: Place, above: Place | None, chars: int | None, count: int, first: int, ends: list[int]) -> tuple:
        parent = above and above[1].to_bytes(16)
        return place[1].to_bytes(16), parent, place[0], chars, count, first, len(ends), ends[0] if ends else None, ",".join(map(str, ends))


NODE_PARTS = {"node": "binary", "parent": "binary", "depth": "long", "chars": "long", "n_convs": "long", "conv_id": "long", "n_ends": "long", "ends_from": "long", "ends": "string"}
_TYPES = {"binary": pa.binary(), "long": pa.int64(), "string": pa.string()}


def _batches(rows: Iterator[tuple]) -> Iterator[pa.RecordBatch]:
    for some in batched(rows, 1 << 14):
        yield pa.RecordBatch.from_arrays([pa.array(column, _TYPES[kind]) for column, kind in zip(zip(*some), NODE_PARTS.values())], list(NODE_PARTS))


def _carried(turns: DataFrame) -> tuple[dict[int, tuple[int, Place]], dict[int, int]]:
    """For conversations cut by the bounds of partitions: where each partition begins, and which one goes on after it.

    The driver sees at most two rows for every partition.
    """
    ends = sorted(map(tuple, turns.groupBy("part").agg(F.min("conv"), F.max("conv")).collect()))
    goes_on = {part: last for (part, _, last), (_, first, _) in zip(ends, ends[1:]) if last == first}
    if not goes_on:
        return {}, {}

    def digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: dict[tuple[int, int], Place] = {}
        for part, conversation, ids in _runs(batches):
            found[part, conversation] = _extended(found.get((part, conversation), (0, 0)), ids)
        rows = [(part, conversation, depth, digest.to_bytes(16)) for (part, conversation), (depth, digest) in found.items()]
        if rows:
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*rows)], ["part", "conv", "depth", "digest"])

    cut = turns.where(F.col("conv").isin(sorted(set(goes_on.values()))))
    starts, before = {}, {}
    for part, conversation, depth, digest in sorted(map(tuple, cut.mapInArrow(digests, "part long, conv long, depth long, digest binary").collect())):
        if conversation in before:
            starts[part] = (conversation, before[conversation])
        n, so_far = before.get(conversation, ROOT)
        before[conversation] = (n + depth, (so_far * pow(POINT, depth, PRIME) + int.from_bytes(digest)) % PRIME)
    return starts, goes_on


def _node_parts(turns: DataFrame) -> DataFrame:
    """Counts of every node by the conversations of each task."""
    starts, goes_on = _carried(turns)

    def grow(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def rows() -> Iterator[tuple]:
            openings, conversation, part = _Openings(), None, None
            place, key = ROOT, b""
            for part, owner, ids in _runs(batches):
                if owner != conversation:
                    if conversation is not None:
                        openings.put(place, key, conversation, True)
                    first, start = starts.get(part, (None, ROOT)) if conversation is None else (None, ROOT)
                    conversation, place, key = owner, start if first == owner else ROOT, b""
                key += ids
                if len(key) > PART_BYTES:
                    openings.put(place, key, conversation, False)
                    place, key = _extended(place, key), b""
                if openings.size > TREE_BYTES:
                    yield from openings.rows()
            if conversation is not None:
                openings.put(place, key, conversation, goes_on.get(part) != conversation)
            yield from openings.rows()

        yield from _batches(rows())

    return turns.mapInArrow(grow, ", ".join(f"{name} {kind}" for name, kind in NODE_PARTS.items()))


def _subtree_sums(nodes: DataFrame, depth: int, columns: list[str]) -> DataFrame:
    """``node`` and each column summed over the node and all below it.

    Every round adds what nodes have gathered to the node twice as far above as in
    the round before, so there are as many rounds as ``depth`` has binary digits.
    """
    state = nodes.select("node", F.col("parent").alias("up"), "depth", *columns)
    for step in range(depth.bit_length()):
        gains = state.where(F.col("depth") >= 1 << step).groupBy(F.col("up").alias("node")).agg(*[F.sum(c).alias(f"more_{c}") for c in columns])
        above = state.select(F.col("node").alias("up"), F.col("up").alias("next"))
        # Nodes that have reached the root meet themselves, as they would all share one key otherwise.
        via = F.when(F.col("depth") >= 2 << step, F.col("up")).otherwise(F.col("node")).alias("up")
        sums = [(F.col(c) + F.coalesce(f"more_{c}", F.lit(0))).alias(c) for c in columns]
        state = materialize(state.join(gains, "node", "left").select("node", via, "depth", *sums).join(above, "up").select("node", F.col("next").alias("up"), "depth", *columns))
    return state.select("node", *columns)


def _ends_digests(parts: DataFrame) -> DataFrame:
    """``node`` and ``ends_sha256`` for nodes at which conversations end; their keys pass through in order, not all at once."""

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        node, running = None, None
        for batch in batches:
            done = []
            for this, keys in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                if this != node:
                    if node is not None:
                        done.append((node, running.hexdigest()))
                    node, running = this, hashlib.sha256()
                else:
                    running.update(b",")
                running.update(keys.encode())
            yield pa.RecordBatch.from_arrays([pa.array([n for n, _ in done], pa.binary()), pa.array([d for _, d in done], pa.string())], ["node", "ends_sha256"])
        if node is not None:
            yield pa.RecordBatch.from_arrays([pa.array([node]), pa.array([running.hexdigest()])], ["node", "ends_sha256"])

    ends = parts.where("n_ends > 0").select("node", "ends", "ends_from").repartition("node").sortWithinPartitions("node", "ends_from")
    return ends.select("node", "ends").mapInArrow(digest, "node binary, ends_sha256 string")


def conversation_trie(turns: DataFrame, conversations: DataFrame | None = None, conversation: str = "conv_id", turn: str = "turn", role: str = "role", text: str = "text") -> DataFrame:
    """One row per distinct opening, the empty one included, of conversations given as a row per turn.

    ``conv_id`` is the smallest conversation with this opening, ``depth`` its number
    of turns, ``parent_conv_id`` the ``conv_id`` of the opening without its last turn,
    ``n_convs`` and ``n_children`` count conversations and longer openings by one turn,
    ``n_leaves`` the openings from here on that nothing continues.  ``saved_tokens``
    is what remembering this opening and all that continue it saves: the characters
    of each one's last text for every conversation but the first.  ``ends_sha256``
    digests the keys, in ascending order with commas between, of the
    conversations that end here.

    Turns are put in order by number, null first; those of one number by a digest of
    role and text.  A null role or text counts as empty, and equal rows are turns of
    their own.  Turns without a conversation are left out.  ``conversations`` may
    name conversations that have no turns; keys are integers.
    """
    who = F.coalesce(role, F.lit("")), F.coalesce(text, F.lit(""))
    digest = F.unhex(F.md5(F.concat(F.length(who[0]).cast("string"), F.lit(":"), *who)))
    length = F.unhex(F.lpad(F.hex(F.length(who[1])), 2 * LENGTH_BYTES, "0"))
    key = F.col(conversation).cast("long").alias("conv")
    rows = turns.select(key, F.col(turn).alias("turn"), F.concat(digest, length).alias("id"))
    if conversations is not None:
        bare = conversations.select(key).distinct().join(rows.select("conv").distinct(), "conv", "left_anti")
        rows = rows.unionByName(bare, allowMissingColumns=True)
    order = [F.col("conv"), F.col("turn").asc_nulls_first(), F.col("id")]
    rows = rows.where("conv is not null").repartitionByRange(*order).sortWithinPartitions(*order)
    parts = materialize(_node_parts(materialize(rows.select(F.spark_partition_id().alias("part"), "conv", "id"))))

    kinds = [F.max(c).alias(c) for c in ("parent", "depth", "chars")] + [F.sum(c).alias(c) for c in ("n_convs", "n_ends")]
    nodes = materialize(parts.groupBy("node").agg(*kinds, F.min("conv_id").alias("conv_id")))
    saved = F.coalesce((F.col("n_convs") - 1) * F.col("chars"), F.lit(0))
    own = nodes.select("node", "parent", "depth", (F.col("n_convs") == F.col("n_ends")).cast("long").alias("n_leaves"), saved.alias("saved_tokens"))
    sums = _subtree_sums(own, nodes.agg(F.max("depth")).first()[0] or 0, ["n_leaves", "saved_tokens"])
    children = nodes.groupBy(F.col("parent").alias("node")).agg(F.count("*").alias("n_children"))
    parents = nodes.select(F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id"))

    out = nodes.join(sums, "node").join(children, "node", "left").join(_ends_digests(parts), "node", "left").join(parents, "parent", "left")
    none = F.lit(hashlib.sha256().hexdigest())
    return out.select(
        "conv_id", "depth", "parent_conv_id", "n_convs", F.coalesce("n_children", F.lit(0).cast("long")).alias("n_children"),
        "n_leaves", "saved_tokens", F.coalesce("ends_sha256", none).alias("ends_sha256"),
    )
