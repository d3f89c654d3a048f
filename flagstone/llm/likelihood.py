"""Log-likelihood of whole documents under a recurrent language model learned from a corpus.

Word counts cover the whole training corpus and stay distributed.  The network
predicts frequent words one by one and all others by class; within such a class a
word has its share of the training tokens, and words never seen share what
Good-Turing estimation leaves for them, so the probabilities sum to one.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flagstone.llm import gru
from flagstone.llm.texts import LOWER, rolling, span_hash, text_slices, word_spans
from flagstone.session import materialize

#: Stands for the end of a document among the hashes of words.
END = np.uint64(0x5EED0FE0D)
#: Most frequent words whose counts every task holds; counts of all others are joined.
HELD_WORDS = 200_000
#: Documents that a task trains on side by side.
LANES = 128


def tokens(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashes of all lower-case words with an end after each text, their tail classes, and the bounds of each text's tokens."""
    data = LOWER[data]
    starts, ends, first = word_spans(data, offsets)
    close = data[ends - 1].astype(np.int64) * 31 + data[np.maximum(ends - 2, starts)] * 7 + np.minimum(ends - starts, 12) // 4
    bounds = first + np.arange(len(first))
    return np.insert(span_hash(rolling(data), starts, ends), first[1:], END), np.insert(close % gru.TAIL_CLASSES, first[1:], 0), bounds


class Vocabulary:
    """What tasks know of the corpus: counts of the most frequent words, totals, and figures of the tail classes."""

    def __init__(self, words: np.ndarray, counts: np.ndarray, total: int, distinct: int, tail: dict[int, tuple[int, int]]):
        self.head = np.full(gru.HEAD, END)
        self.head[: min(len(words), gru.HEAD)] = words[: gru.HEAD]
        self.head_counts = np.zeros(gru.HEAD)
        self.head_counts[: min(len(words), gru.HEAD)] = counts[: gru.HEAD]
        order = np.argsort(words)
        self.words, self.counts, self.ranks = words[order], counts[order], order
        self.total, self.distinct = total, distinct
        figures = np.array([tail.get(c, (0, 0)) for c in range(gru.TAIL_CLASSES)], np.float64)
        self.tail_counts = figures[:, 0]
        # The share of tokens seen once estimates that of tokens never seen.
        self.unseen = np.where(figures[:, 0] > 0, (figures[:, 1] + 0.5) / (figures[:, 0] + 1), 1.0)

    def look_up(self, hashes: np.ndarray, classes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Network ids of the tokens, and their counts where held, else -1."""
        if not len(self.words):
            return gru.HEAD + classes, np.full(len(hashes), -1)
        at = np.minimum(np.searchsorted(self.words, hashes), len(self.words) - 1)
        held = self.words[at] == hashes
        rank = np.where(held, self.ranks[at], gru.HEAD)
        return np.where(rank < gru.HEAD, rank, gru.HEAD + classes), np.where(held, self.counts[at], -1)


def count_words(rows: DataFrame) -> DataFrame:
    """``word`` (its hash), ``tail`` class and count ``n`` of all tokens of the texts."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, _, data, offsets in text_slices(batch.column(1)):
                hashes, classes, _ = tokens(data, offsets)
                words, example, n = np.unique(hashes, return_index=True, return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(words.view(np.int64)), pa.array(classes[example], pa.int32()), pa.array(n)], ["word", "tail", "n"])

    return materialize(rows.mapInArrow(run, "word long, tail int, n long").groupBy("word", "tail").agg(F.sum("n").alias("n")))


def _vocabulary(counts: DataFrame) -> Vocabulary:
    most = counts.orderBy(F.desc("n"), "word").limit(HELD_WORDS).toArrow()
    words, n = most.column("word").to_numpy().view(np.uint64), most.column("n").to_numpy()
    total, distinct = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    tail = {r["tail"]: [r["n"], r["once"]] for r in counts.groupBy("tail").agg(F.sum("n").alias("n"), F.count_if(F.col("n") == 1).alias("once")).collect()}
    for c, count in zip(most.column("tail").to_numpy()[: gru.HEAD].tolist(), n[: gru.HEAD].tolist()):
        tail[c][0] -= count
        tail[c][1] -= count == 1
    return Vocabulary(words, n, total, distinct, {c: tuple(v) for c, v in tail.items()})


def _average(parts: DataFrame) -> DataFrame:
    """One row of weights for every 64, each counting by its tokens."""

    def run(table: pa.Table) -> pa.Table:
        sizes = table.column("tokens").to_numpy()
        mean = sum(np.frombuffer(w.as_buffer(), np.float32) * np.float32(n / sizes.sum()) for w, n in zip(table.column("weights"), sizes))
        return pa.table({"part": [table.column("part")[0].as_py() // 64], "tokens": [int(sizes.sum())], "weights": pa.array([mean.tobytes()], pa.binary())})

    return parts.groupBy(F.expr("part div 64")).applyInArrow(run, "part long, tokens long, weights binary")


def train_network(rows: DataFrame, vocabulary: Vocabulary, rounds: int) -> gru.Weights:
    """Train on all partitions at once, average their weights, and repeat from there.

    Every token of every document takes part, in the order of the text.
    """
    weights = gru.initial(vocabulary.head_counts, vocabulary.tail_counts)
    shapes = {k: v.shape for k, v in weights.items()}
    start_id = int(vocabulary.look_up(np.array([END]), np.array([0]))[0][0])

    def unpack(flat: np.ndarray) -> gru.Weights:
        ends = np.cumsum([int(np.prod(s)) for s in shapes.values()])
        return {k: part.reshape(shapes[k]).copy() for k, part in zip(shapes, np.split(flat, ends[:-1]))}

    for _ in range(rounds):
        packed = np.concatenate([v.ravel() for v in weights.values()])

        def texts(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
            for batch in batches:
                for _, _, data, offsets in text_slices(batch.column(1)):
                    hashes, classes, bounds = tokens(data, offsets)
                    yield from np.split(vocabulary.look_up(hashes, classes)[0].astype(np.int16), bounds[1:-1])

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            own = unpack(packed)
            done = gru.train(own, texts(batches), start_id, LANES)
            if done:
                flat = np.concatenate([v.ravel() for v in own.values()]).astype(np.float32)
                yield pa.RecordBatch.from_arrays([pa.array([TaskContext.get().partitionId()]), pa.array([done]), pa.array([flat.tobytes()], pa.binary())], ["part", "tokens", "weights"])

        parts = materialize(rows.mapInArrow(run, "part long, tokens long, weights binary"))
        while parts.count() > 1:
            parts = materialize(_average(parts))
        found = parts.first()
        if found is None:
            break
        weights = unpack(np.frombuffer(found["weights"], np.float32))
    return weights


def document_likelihood(docs: DataFrame, training: DataFrame, rounds: int = 2, text: str = "text", key: str = "doc_id") -> DataFrame:
    """One row per document: key, ``n_tokens``, ``n_known``, ``train_tokens``, ``base_score`` and ``score``.

    Scores are log10 probabilities of the whole text and its end: ``base_score``
    under add-one word frequencies of ``training``, ``score`` under the network.
    A null text counts as empty and has its end alone; keys must be unique.
    """
    rows, learned = (x.select(F.col(key).alias("key"), F.col(text).alias("text")) for x in (docs, training))
    counts = count_words(learned)
    vocabulary = _vocabulary(counts)
    weights = train_network(learned, vocabulary, rounds)
    start_id = int(vocabulary.look_up(np.array([END]), np.array([0]))[0][0])
    kind = docs.schema[key].dataType.simpleString()
    below = vocabulary.total + vocabulary.distinct + 1

    def rare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for lo, hi, data, offsets in text_slices(batch.column(1)):
                hashes, classes, bounds = tokens(data, offsets)
                open_ = np.flatnonzero(vocabulary.look_up(hashes, classes)[1] < 0)
                owner = np.searchsorted(bounds, open_, "right") - 1 + lo
                yield pa.RecordBatch.from_arrays([batch.column(0).take(pa.array(owner)), pa.array(hashes[open_].view(np.int64)), pa.array(classes[open_], pa.int32())], ["key", "word", "tail"])

    def network(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, sizes, known, base, model = ([] for _ in range(5))
            for _, _, data, offsets in text_slices(batch.column(1)):
                hashes, classes, bounds = tokens(data, offsets)
                found, n = vocabulary.look_up(hashes, classes)
                held = n >= 0
                within = held & (found >= gru.HEAD)
                share = np.zeros(len(n))
                share[within] = np.log10((1 - vocabulary.unseen[classes[within]]) * n[within] / vocabulary.tail_counts[classes[within]])
                ids.append(found.astype(np.int32))
                sizes.append(np.diff(bounds))
                for out, values in ((known, held), (base, np.where(held, np.log10((np.maximum(n, 0) + 1) / below), 0)), (model, share)):
                    out.append(np.add.reduceat(values.astype(np.float64), bounds[:-1]))
            if sizes:
                lengths = np.concatenate(sizes)
                logs = gru.score(weights, np.concatenate(ids), np.concatenate([[0], np.cumsum(lengths)]), start_id) / np.log(10)
                yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(lengths), pa.array(np.concatenate(known).astype(np.int64)), pa.array(np.concatenate(base)), pa.array(np.concatenate(model) + logs)], ["key", "n_tokens", "held", "base", "model"])

    tail = F.create_map(*(F.lit(x) for c in range(gru.TAIL_CLASSES) for x in (c, float(vocabulary.unseen[c]))))[F.col("tail")]
    size = F.create_map(*(F.lit(x) for c in range(gru.TAIL_CLASSES) for x in (c, float(vocabulary.tail_counts[c]))))[F.col("tail")]
    n = F.coalesce("n", F.lit(0))
    joined = rows.mapInArrow(rare, f"key {kind}, word long, tail int").join(counts.select("word", "n"), "word", "left")
    rest = joined.groupBy("key").agg(F.count_if(n > 0).alias("more"), F.sum(F.log10((n + 1) / below)).alias("more_base"), F.sum(F.when(n > 0, F.log10((1 - tail) * n / size)).otherwise(F.log10(tail))).alias("more_model"))
    whole = rows.mapInArrow(network, f"key {kind}, n_tokens long, held long, base double, model double").join(rest, "key", "left")
    zero = lambda c: F.coalesce(c, F.lit(0))
    return whole.select(F.col("key").alias(key), "n_tokens", (F.col("held") + zero("more")).alias("n_known"), F.lit(vocabulary.total).cast("long").alias("train_tokens"), (F.col("base") + zero("more_base")).alias("base_score"), (F.col("model") + zero("more_model")).alias("score"))
