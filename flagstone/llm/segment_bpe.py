"""Byte-pair encoding with a segment tree over the ranks of adjacent pairs, and its decoding.

The leaves of a word's tree hold the merge rank of each symbol with its right
neighbour.  The root is the lowest rank, the leftmost on ties; merging there
changes three leaves, each updated in logarithmic time, until no pair can merge.
NumPy runs the trees of many words of similar length side by side.
"""

from __future__ import annotations

import json
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flagstone.llm.tokens import PieceEncoder, binary_array, byte_letters, encode_texts, ragged

#: How byte-level vocabularies of this kind split text before merging.
SPLIT = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")

NEVER = np.int64(1) << 62
#: Symbols in the trees that are merged side by side.
TREE_SYMBOLS = 1 << 18


class SegmentTreeBpe:
    """A byte-level vocabulary with its merges, read from the text of a tokenizer file."""

    def __init__(self, model: str):
        spec = json.loads(model)
        vocab, letters = spec["model"]["vocab"], byte_letters()
        self.byte_ids = np.zeros(256, np.int64)
        for letter, byte in letters.items():
            self.byte_ids[byte] = vocab[letter]
        merges = [m.split(" ") if isinstance(m, str) else m for m in spec["model"]["merges"]]
        keys = np.array([vocab[a] << 32 | vocab[b] for a, b in merges], np.int64)
        self.merged = np.array([vocab[a + b] for a, b in merges], np.int64)
        order = np.argsort(keys, kind="stable")
        self.pair_keys, self.pair_ranks = keys[order], order.astype(np.int64)
        self.added = {x["content"]: x["id"] for x in spec["added_tokens"]}
        self.added_split = regex.compile("(" + "|".join(map(regex.escape, sorted(self.added, key=len, reverse=True))) + ")") if self.added else None
        parts = {i: bytes(letters[c] for c in token) for token, i in vocab.items()} | {i: token.encode() for token, i in self.added.items()}
        token_bytes = [parts.get(i, b"") for i in range(max(parts) + 1)]
        self.token_lengths = np.array([len(b) for b in token_bytes], np.int64)
        self.token_starts = np.cumsum(self.token_lengths) - self.token_lengths
        self.token_data = np.frombuffer(b"".join(token_bytes), np.uint8)

    def _ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        keys = left << 32 | right
        at = np.minimum(np.searchsorted(self.pair_keys, keys), len(self.pair_keys) - 1)
        return np.where(self.pair_keys[at] == keys, self.pair_ranks[at], NEVER)

    def _merge(self, data: np.ndarray, starts: np.ndarray, lengths: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Ids of words of at most ``width`` bytes (a power of two), and the number of ids of each."""
        n = len(starts)
        place = np.arange(width)[:, None]
        alive = place < lengths
        symbols = np.where(alive, self.byte_ids[data[np.minimum(starts + place, len(data) - 1)]], -1)
        after = np.where(place + 1 < lengths, place + 1, width)
        before = np.repeat(place - 1, n, 1)
        tree = np.full((2 * width, n), NEVER)
        if width > 1:
            ranks = self._ranks(symbols[:-1], symbols[1:])
            tree[width:-1] = np.where((ranks < NEVER) & alive[1:], ranks * width + place[:-1], NEVER)
        level = width // 2
        while level:
            np.minimum(tree[2 * level : 4 * level : 2], tree[2 * level + 1 : 4 * level : 2], out=tree[level : 2 * level])
            level //= 2
        word = np.flatnonzero(tree[1] < NEVER)
        while len(word):
            rank, at = np.divmod(tree[1, word], width)
            gone = after[at, word]
            right, left = after[gone, word], before[at, word]
            new = self.merged[rank]
            symbols[at, word] = new
            alive[gone, word] = False
            after[at, word] = right
            inner, outer = right < width, left >= 0
            before[right[inner], word[inner]] = at[inner]
            tree[width + gone, word] = NEVER
            ranks = self._ranks(new, symbols[np.minimum(right, width - 1), word])
            tree[width + at, word] = np.where(inner & (ranks < NEVER), ranks * width + at, NEVER)
            ranks = self._ranks(symbols[left, word], new)
            left = np.where(outer, left, at)
            tree[width + left, word] = np.where(outer, np.where(ranks < NEVER, ranks * width + left, NEVER), tree[width + at, word])
            nodes = [width + gone, width + at, width + left]
            for _ in range(width.bit_length() - 1):
                nodes = [node >> 1 for node in nodes]
                for node in nodes:
                    tree[node, word] = np.minimum(tree[2 * node, word], tree[2 * node + 1, word])
            word = word[tree[1, word] < NEVER]
        return symbols.T[alive.T].astype(np.uint32), alive.sum(0)

    def encode_words(self, words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """All ids of the words in a row, and the number of ids of each."""
        lengths = np.array([len(w) for w in words], np.int64)
        starts, data = np.cumsum(lengths) - lengths, np.frombuffer(b"".join(words), np.uint8)
        widths = 1 << np.ceil(np.log2(np.maximum(lengths, 1))).astype(np.int64)
        counts, found = np.zeros(len(words), np.int64), []
        for width in np.unique(widths).tolist():
            group = np.flatnonzero(widths == width)
            step = max(1, TREE_SYMBOLS // width)
            for part in (group[i : i + step] for i in range(0, len(group), step)):
                ids, counts[part] = self._merge(data, starts[part], lengths[part], width)
                found.append((part, ids))
        ends = np.cumsum(counts)
        out = np.zeros(ends[-1] if len(ends) else 0, np.uint32)
        for part, ids in found:
            out[ragged((ends - counts)[part], counts[part])] = ids
        return out, counts

    def encode_strings(self, strings: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """All ids of the strings in a row, and the number of ids of each; added tokens keep their own ids."""
        words: dict[str, int] = {}
        parts: list[int] = []
        counts = np.zeros(len(strings), np.int64)
        for i, string in enumerate(strings):
            before = len(parts)
            if self.added_split is not None and "<" in string:
                for piece in self.added_split.split(string):
                    if piece in self.added:
                        parts.append(-1 - self.added[piece])
                    else:
                        parts += [words.setdefault(w, len(words)) for w in SPLIT.findall(piece)]
            else:
                parts += [words.setdefault(w, len(words)) for w in SPLIT.findall(string)]
            counts[i] = len(parts) - before
        ids, lengths = self.encode_words([w.encode() for w in words])
        part = np.array(parts, np.int64)
        special = part < 0
        starts = np.append(np.cumsum(lengths) - lengths, len(ids) + np.arange(special.sum()))
        all_lengths = np.append(lengths, np.ones(special.sum(), np.int64))
        ids = np.append(ids, (-1 - part[special]).astype(np.uint32))
        part[special] = len(lengths) + np.arange(special.sum())
        total = np.concatenate([[0], np.cumsum(all_lengths[part])])
        bounds = np.concatenate([[0], np.cumsum(counts)])
        return ids[ragged(starts[part], all_lengths[part])], np.diff(total[bounds])

    def decode(self, ids: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """UTF-8 bytes of the texts whose ids lie between ``bounds``, and the bounds of each text's bytes."""
        lengths = self.token_lengths[ids]
        ends = np.concatenate([[0], np.cumsum(lengths)])
        return self.token_data[ragged(self.token_starts[ids], lengths)], ends[bounds]


@lru_cache(maxsize=2)
def vocabulary(model: str) -> SegmentTreeBpe:
    return SegmentTreeBpe(model)


@lru_cache(maxsize=2)
def segment_tree_encoder(model: str) -> PieceEncoder:
    return PieceEncoder(vocabulary(model).encode_strings)


def encode_documents(docs: DataFrame, model: str, text: str = "text", key: str = "doc_id") -> DataFrame:
    """Key, ``n_tokens`` and ``ids`` (little-endian unsigned 32-bit) of every document; a null text is empty."""
    return encode_texts(docs, segment_tree_encoder, model, text=text, key=key)


def decode_documents(encoded: DataFrame, model: str) -> DataFrame:
    """Add ``decoded``, the text of each row's ``ids``; bytes that are no UTF-8 become replacement characters."""
    schema = encoded.withColumn("decoded", F.lit("")).schema

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = vocabulary(model)
        for batch in batches:
            column = batch.column(batch.schema.get_field_index("ids"))
            for row in range(0, len(column), 256):
                part = column.slice(row, 256).fill_null(b"")
                bounds = np.frombuffer(part.buffers()[1], np.int32, len(part) + 1, part.offset * 4).astype(np.int64)
                raw = part.buffers()[2]
                ids = np.frombuffer(raw, np.uint8)[bounds[0] : bounds[-1]].view(np.uint32) if raw is not None else np.zeros(0, np.uint32)
                data, ends = bpe.decode(ids, (bounds - bounds[0]) // 4)
                texts = binary_array(data, ends)
                try:
                    texts = texts.cast(pa.string())
                except pa.ArrowInvalid:
                    texts = pa.array([x.decode("utf-8", "replace") for x in texts.to_pylist()], pa.string())
                yield pa.RecordBatch.from_arrays([*batch.slice(row, 256).columns, texts], [*batch.schema.names, "decoded"])

    return encoded.mapInArrow(run, schema)
