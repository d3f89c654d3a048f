"""Whole-text tokenization that encodes every distinct word once.

Byte-pair encodings never merge across the white space that their pre-tokenizers
split at, so a text is cut there, equal pieces are found by hash, and only pieces
that a worker has not met before go through the encoder.
"""

from __future__ import annotations

import json
import os
from collections.abc import Callable, Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flagstone.llm.texts import SPACE, rolling, span_hash, text_slices, word_spans

#: Distinct pieces and ids that a task remembers; it starts anew beyond either.
CACHE_PIECES, CACHE_IDS = 3_000_000, 16_000_000

#: Takes strings, returns all their ids in a row and the number of ids of each.
EncodeStrings = Callable[[list[str]], tuple[np.ndarray, np.ndarray]]


def ragged(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Indices of all items of the spans, span after span."""
    ends = np.cumsum(lengths)
    return np.repeat(starts - (ends - lengths), lengths) + np.arange(ends[-1] if len(ends) else 0)


def _odd_texts(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Indices of texts whose words can't be cut out one by one: they hold white space beyond ASCII or ``<|``."""
    at = np.flatnonzero((data >= 0xC2) & (data <= 0xE3) & ((data == 0xC2) | (data >= 0xE1)) | (data >= 0x1C) & (data <= 0x1F) | (data == 60))
    one, two, three = data[at], data[np.minimum(at + 1, len(data) - 1)], data[np.minimum(at + 2, len(data) - 1)]
    wide = (one == 0xE2) & (two == 0x80) & ((three <= 0x8A) | np.isin(three, [0xA8, 0xA9, 0xAF]))
    odd = wide | (one < 0x20) | (one == 60) & (two == 124) | (one == 0xC2) & ((two == 0x85) | (two == 0xA0))
    odd |= (one == 0xE1) & (two == 0x9A) & (three == 0x80) | (one == 0xE2) & (two == 0x81) & (three == 0x9F) | (one == 0xE3) & (two == 0x80) & (three == 0x80)
    return np.unique(np.searchsorted(offsets, at[odd], "right") - 1)


def pieces(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Bounds of pieces whose encodings, put in a row, are the encodings of the texts, and each text's first piece.

    A piece is a word with the one space before it, or what white space is left
    between words; the last character of white space that does not end in a space
    stands alone.
    """
    starts, ends, _ = word_spans(data, offsets)
    cut = np.zeros(len(data) + 1, bool)
    cut[ends] = True
    begins = np.zeros(len(data) + 1, bool)
    begins[offsets] = True
    led = ~begins[starts] & SPACE[data[starts - 1]]
    cut[starts[led] - 1] = True
    bare = starts[~led | (data[starts - 1] != 32)]
    cut[bare] = True
    for text in _odd_texts(data, offsets):
        cut[offsets[text] : offsets[text + 1]] = False
    cut[offsets] = True
    bounds = np.flatnonzero(cut)
    return bounds, np.searchsorted(bounds, offsets)


class PieceEncoder:
    """Encodes slices of texts, remembering the ids of every distinct piece."""

    def __init__(self, encode: EncodeStrings):
        self.encode_strings = encode
        self.forget()

    def forget(self) -> None:
        """Drop the ids of all pieces."""
        self.keys = np.zeros(0, np.uint64)
        self.starts, self.lengths = np.zeros(0, np.int64), np.zeros(0, np.int64)
        self.blocks, self.size = np.zeros(1 << 16, np.uint32), 0

    def _learn(self, keys: np.ndarray, strings: list[str]) -> None:
        ids, lengths = self.encode_strings(strings)
        if self.size + len(ids) > len(self.blocks):
            self.blocks = np.concatenate([self.blocks[: self.size], np.zeros(max(len(ids), self.size), np.uint32)])
        self.blocks[self.size : self.size + len(ids)] = ids
        at = np.searchsorted(self.keys, keys)
        self.starts = np.insert(self.starts, at, self.size + np.cumsum(lengths) - lengths)
        self.lengths = np.insert(self.lengths, at, lengths)
        self.keys = np.insert(self.keys, at, keys)
        self.size += len(ids)

    def encode(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """All ids of the texts in a row, and the bounds of each text's ids."""
        if len(self.keys) > CACHE_PIECES or self.size > CACHE_IDS:
            self.forget()
        if not len(data):
            return np.zeros(0, np.uint32), np.zeros(len(offsets), np.int64)
        bounds, first = pieces(data, offsets)
        keys, example, which = np.unique(span_hash(rolling(data), bounds[:-1], bounds[1:]), return_index=True, return_inverse=True)
        at = np.searchsorted(self.keys, keys)
        known = self.keys[np.minimum(at, len(self.keys) - 1)] == keys if len(self.keys) else np.zeros(len(keys), bool)
        if not known.all():
            raw = data.tobytes()
            new = example[~known]
            self._learn(keys[~known], [raw[s:e].decode("utf-8", "replace") for s, e in zip(bounds[new].tolist(), bounds[new + 1].tolist())])
            at = np.searchsorted(self.keys, keys)
        slot = at[which]
        lengths = self.lengths[slot]
        ends = np.concatenate([[0], np.cumsum(lengths)])
        return self.blocks[ragged(self.starts[slot], lengths)], ends[first]


def byte_letters() -> dict[str, int]:
    """The printable letter that stands for each byte in byte-level vocabularies: itself where printable, else the next from 256 on."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(others)}


def _word_form(spec: dict) -> Callable[[str], str] | None:
    """How the tokenizer hands a word of Latin letters, with or without a space before it, to its merging model.

    Two layouts are known: byte-level words that keep their space and case, and
    lower-case words without white space.  None for any other.
    """
    letters = {b: c for c, b in byte_letters().items()}
    steps = spec["pre_tokenizer"].get("pretokenizers", [spec["pre_tokenizer"]])
    normalizers = [n["type"] for n in (spec["normalizer"] or {}).get("normalizers", [])]
    if [s["type"] for s in steps] == ["ByteLevel"] and not steps[0]["add_prefix_space"] and spec["normalizer"] is None:
        return lambda word: word.encode().decode("latin-1").translate(letters)
    if [s["type"] for s in steps] == ["Split", "ByteLevel"] and steps[0]["behavior"] == "Removed" and normalizers == ["NFC", "Replace", "Lowercase"]:
        return lambda word: word.strip(" ").lower().encode().decode("latin-1").translate(letters)
    return None


#: A word of Latin letters, and the ASCII punctuation after it; both layouts split exactly between the two.
PLAIN_WORD = regex.compile(r"( ?[A-Za-zÀ-ÖØ-öø-ÿ]+)([!-&(-/:;=-@\[-`{-~]{0,4})")


@lru_cache(maxsize=4)
def library_encoder(model: str) -> PieceEncoder:
    """Encoder that runs the ``tokenizers`` library on new pieces; ``model`` is the text of a tokenizer file.

    Plain words go straight to the library's merging model, every other piece
    through its whole chain of normalizing and splitting.
    """
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_str(model)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    merge, form = tokenizer.model.tokenize, _word_form(json.loads(model))
    tails: dict[str, list[int]] = {"": []}

    def encode(strings: list[str]) -> tuple[np.ndarray, np.ndarray]:
        found: list[list[int]] = []
        others = []
        for i, string in enumerate(strings):
            plain = form and PLAIN_WORD.fullmatch(string)
            if not plain:
                others.append(i)
                found.append([])
                continue
            word, tail = plain.groups()
            if tail not in tails:
                tails[tail] = [t.id for t in merge(form(tail))]
            found.append([t.id for t in merge(form(word))] + tails[tail])
        for i, x in zip(others, tokenizer.encode_batch_fast([strings[i] for i in others], add_special_tokens=False)):
            found[i] = x.ids
        return np.fromiter(chain.from_iterable(found), np.uint32), np.array([len(ids) for ids in found], np.int64)

    return PieceEncoder(encode)


def read_model(path: str) -> str:
    """Text of a tokenizer file, read once by the session that plans the job; tasks receive it with their code."""
    with open(path, encoding="utf-8") as file:
        text = file.read()
    json.loads(text)
    return text


def binary_array(values: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """Arrow binaries over the little-endian bytes of ``values`` between ``bounds``."""
    values = np.ascontiguousarray(values)
    return pa.Array.from_buffers(pa.binary(), len(bounds) - 1, [None, pa.py_buffer((bounds * values.itemsize).astype(np.int32)), pa.py_buffer(values)])


def batch_encoder(encoder: Callable[[str], PieceEncoder], model: str, end_id: int | None = None) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """A function for ``mapInArrow`` that turns keys and texts into ``key``, ``n_tokens`` and ``ids``, as ``encode_texts`` returns them."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = encoder(model)
        for batch in batches:
            for lo, hi, data, offsets in text_slices(batch.column(1)):
                ids, bounds = coder.encode(data, offsets)
                if end_id is not None:
                    ids, bounds = np.insert(ids, bounds[1:], end_id), bounds + np.arange(len(bounds))
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(lo, hi - lo), pa.array(np.diff(bounds)), binary_array(ids, bounds)], ["key", "n_tokens", "ids"])
        coder.forget()

    return run


def encode_texts(docs: DataFrame, encoder: Callable[[str], PieceEncoder], model: str, end_id: int | None = None, text: str = "text", key: str = "doc_id") -> DataFrame:
    """One row per document: key, ``n_tokens`` and ``ids``, the token ids as little-endian unsigned 32-bit integers.

    A null text counts as empty; ``end_id``, if given, follows each document's ids.
    """
    kind = docs.schema[key].dataType.simpleString()
    rows = docs.select(F.col(key).alias("key"), F.col(text).alias("text"))
    return rows.mapInArrow(batch_encoder(encoder, model, end_id), f"key {kind}, n_tokens long, ids binary").withColumnRenamed("key", key)
