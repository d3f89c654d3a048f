"""Language identification in two steps: the language family, then close languages within it.

Texts become frequencies of hashed byte n-grams.  Linear support vector machines
decide one pair of classes each and vote: first between families, then between
the languages of the chosen family only.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flagstone.llm.texts import LOWER, text_slices

FEATURES = 4096
#: Lengths of the n-grams in bytes.
GRAMS = (1, 2, 3)
#: Rows of features that are fitted at once.
BLOCK_ROWS = 64

#: Families of common languages; any other language is a family of its own.
FAMILIES = {
    "en": "germanic", "de": "germanic", "nl": "germanic", "sv": "germanic", "da": "germanic", "no": "germanic",
    "fr": "romance", "es": "romance", "it": "romance", "pt": "romance", "ro": "romance", "ca": "romance",
    "ru": "slavic", "uk": "slavic", "pl": "slavic", "cs": "slavic", "bg": "slavic", "sr": "slavic",
}


def frequencies(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Shares of the hashed n-grams of every text; all zero for an empty one."""
    data = LOWER[data].astype(np.uint32)
    n = len(offsets) - 1
    owner = np.repeat(np.arange(n), np.diff(offsets))
    out = np.zeros(n * FEATURES)
    code = np.zeros(len(data), np.uint32)
    for size in range(1, max(GRAMS) + 1):
        code = code[: len(data) - size + 1] * np.uint32(257) + data[size - 1 :]
        if size in GRAMS and len(code):
            own = owner[: len(code)]
            inside = own == owner[size - 1 :]
            slot = (code * np.uint32(2654435761) + np.uint32(size * 40503)) >> np.uint32(20)
            out += np.bincount((own * FEATURES + slot)[inside], minlength=n * FEATURES)
    out = out.reshape(n, FEATURES)
    return (out / np.maximum(out.sum(1, keepdims=True), 1)).astype(np.float32)


def has_letters(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Whether each text holds a letter of any script."""
    letter = (LOWER[data] >= 97) & (LOWER[data] <= 122)
    total = np.concatenate([[0], np.cumsum(letter)])[offsets]
    out = np.diff(total) > 0
    for i in np.flatnonzero(~out & (np.diff(offsets) > 0)).tolist():
        out[i] = any(c.isalpha() for c in data[offsets[i] : offsets[i + 1]].tobytes().decode("utf-8", "replace"))
    return out


def lettered(text: Column) -> Column:
    """Whether each text holds a letter of any script; false for null."""

    def run(column: pa.Array) -> pa.Array:
        found = [has_letters(data, offsets) for _, _, data, offsets in text_slices(column)]
        return pa.array(np.concatenate([np.zeros(0, bool), *found]))

    return F.arrow_udf(run, "boolean")(text)


@dataclass
class Separator:
    """One linear machine for each two of ``classes``; positive margins speak for the first."""

    classes: list[str]
    pairs: list[tuple[int, int]]
    weights: np.ndarray
    bias: np.ndarray

    def predict(self, features: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Index of the class with most votes (larger margins on ties) and a score between 0 and 1."""
        votes = np.zeros((len(features), len(self.classes)))
        sure = np.ones((len(features), len(self.classes)))
        margins = features @ self.weights + self.bias
        for k, (i, j) in enumerate(self.pairs):
            first = 1 / (1 + np.exp(-np.clip(3 * margins[:, k].astype(np.float64), -50, 50)))
            votes[:, i] += (first >= 0.5) + 1e-3 * first
            votes[:, j] += (first < 0.5) + 1e-3 * (1 - first)
            sure[:, i], sure[:, j] = np.minimum(sure[:, i], first), np.minimum(sure[:, j], 1 - first)
        best = votes.argmax(1)
        return best, sure[np.arange(len(best)), best]


def _machine(features: list[np.ndarray], copies: np.ndarray, rows: np.ndarray, signs: np.ndarray, rounds: int = 300, penalty: float = 1e-4) -> tuple[np.ndarray, float]:
    """Weights and bias of a linear machine with squared hinge loss for some ``rows``, by accelerated gradient descent.

    A row counts as often as it has ``copies``.  Rows are widened a block at a
    time, as the driver has little memory to spare.
    """

    def blocks() -> Iterator[tuple[slice, np.ndarray]]:
        for i in range(0, len(rows), BLOCK_ROWS):
            block = [features[r] for r in rows[i : i + BLOCK_ROWS]]
            yield slice(i, i + len(block)), np.concatenate(block, dtype=np.float64).reshape(len(block), -1)

    n = copies[rows].astype(np.float64)
    mean = sum(n[at] @ x for at, x in blocks()) / n.sum()
    spread = np.sqrt(sum(n[at] @ (x - mean) ** 2 for at, x in blocks()) / n.sum()) + 1e-5
    root = np.sqrt(len(mean))
    # Features count as (x - mean) / unit, next to a constant one for the bias.
    unit = spread * root
    share = 0.5 * n / np.where(signs > 0, n[signs > 0].sum(), n[signs < 0].sum())
    step = 1 / (2 * sum(share[at] @ ((((x - mean) / unit) ** 2).sum(1) + 1 / root**2) for at, x in blocks()) + penalty)
    now = ahead = np.zeros(len(mean) + 1)
    for t in range(rounds):
        inner = ahead[:-1] / unit
        bias = ahead[-1] / root - inner @ mean
        pull, total = np.zeros(len(mean)), 0.0
        for at, x in blocks():
            push = share[at] * signs[at] * np.maximum(0, 1 - signs[at] * (x @ inner + bias))
            pull += push @ x
            total += push.sum()
        new = ahead - step * (penalty * ahead - 2 * np.append((pull - total * mean) / unit, total / root))
        now, ahead = new, new + t / (t + 3) * (new - now)
    weights = now[:-1] / unit
    return weights, now[-1] / root - weights @ mean


def _separator(features: list[np.ndarray], copies: np.ndarray, labels: np.ndarray, inside: np.ndarray | None = None) -> Separator:
    """Machines between the labels of all rows, or of those ``inside``."""
    inside = np.ones(len(labels), bool) if inside is None else inside
    classes = sorted(set(labels[inside].tolist()))
    pairs = list(combinations(range(len(classes)), 2))
    fitted = []
    for i, j in pairs:
        rows = np.flatnonzero(inside & np.isin(labels, [classes[i], classes[j]]))
        fitted.append(_machine(features, copies, rows, np.where(labels[rows] == classes[i], 1.0, -1.0)))
    weights = np.array([w for w, _ in fitted]).reshape(-1, FEATURES).T
    return Separator(classes, pairs, weights.astype(np.float32), np.array([b for _, b in fitted]))


def fit(labelled: DataFrame, sample_per_language: int, text: str, lang: str) -> tuple[Separator | None, dict[str, Separator]]:
    """Machines between families, and between the languages of each, from about ``sample_per_language`` rows of each language.

    The sample is drawn by a hash of the text, so copies are drawn together; they
    are measured once and weigh by their number.  Rows without language or text
    are not used.
    """
    rows = labelled.where(F.col(lang).isNotNull() & (F.length(text) > 0)).select(F.col(text).alias("text"), F.col(lang).alias("lang"))
    counts = {r["lang"]: r["count"] for r in rows.groupBy("lang").count().collect()}
    if not counts:
        return None, {}
    draw = F.pmod(F.xxhash64("text"), F.lit(1 << 30)) / (1 << 30)
    wanted = F.lit(False)
    for name, n in counts.items():
        wanted = wanted | ((F.col("lang") == name) & (draw < sample_per_language / n))

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for lo, hi, data, offsets in text_slices(batch.column(0)):
                found = frequencies(data, offsets)
                yield pa.RecordBatch.from_arrays([batch.column(1).slice(lo, hi - lo), batch.column(2).slice(lo, hi - lo), pa.array([f.tobytes() for f in found], pa.binary())], ["lang", "copies", "features"])

    drawn = rows.where(wanted).groupBy("text", "lang").agg(F.count("*").alias("copies"))
    sample = drawn.mapInArrow(measure, "lang string, copies long, features binary").toArrow()
    labels, copies = np.array(sample.column("lang").to_pylist()), sample.column("copies").to_numpy()
    # Read where Arrow keeps them, without a copy.
    features = [np.frombuffer(value.as_buffer(), np.float32) for value in sample.column("features")]
    if not len(labels):
        return None, {}
    families = np.array([FAMILIES.get(x, x) for x in labels.tolist()])
    return _separator(features, copies, families), {f: _separator(features, copies, labels, families == f) for f in sorted(set(families.tolist()))}


def language_of(text: Column, machines: tuple[Separator | None, dict[str, Separator]]) -> Column:
    """Struct of ``lang_pred`` and ``score`` (0 to 1) of each text, by the machines that ``fit`` returns."""
    between, within = machines

    def run(column: pa.Array) -> pa.Array:
        names, scores = np.full(len(column), "und", object), np.zeros(len(column))
        for lo, _, data, offsets in text_slices(column) if between else ():
            known = np.flatnonzero(has_letters(data, offsets))
            features = frequencies(data, offsets)[known]
            family, sure = between.predict(features)
            for i in np.unique(family).tolist():
                inner, rows = within[between.classes[i]], np.flatnonzero(family == i)
                best, own = inner.predict(features[rows])
                names[lo + known[rows]] = np.array(inner.classes, object)[best]
                scores[lo + known[rows]] = sure[rows] * own
        return pa.StructArray.from_arrays([pa.array(names.tolist(), pa.string()), pa.array(scores)], ["lang_pred", "score"])

    # Else Spark would copy the costly call into a filter on its result and run it twice for every row.
    return F.arrow_udf(run, "lang_pred string, score double").asNondeterministic()(text)


def identify_languages(docs: DataFrame, labelled: DataFrame, sample_per_language: int = 600, text: str = "text", key: str = "doc_id", lang: str = "lang") -> DataFrame:
    """One row per document: key, ``lang_pred`` and ``score``, learned from the texts and languages of ``labelled``.

    A text that is null or without letters is ``und`` with score 0, and so is
    every text if there is nothing to learn from.
    """
    machines = fit(labelled, sample_per_language, text, lang)
    return docs.select(key, language_of(F.col(text), machines).alias("found")).select(key, "found.*")


def keep_identified(docs: DataFrame, sample_per_language: int = 600, text: str = "text", lang: str = "lang") -> DataFrame:
    """The documents whose text has letters, their label replaced by the language found.

    The languages are learned from the labels of ``docs``.  If it has none, there
    is nothing to tell them apart by, and the label stays null.
    """
    machines = fit(docs, sample_per_language, text, lang)
    if machines[0] is None:
        return docs.where(lettered(F.col(text))).withColumn(lang, F.lit(None).cast("string"))
    found = docs.withColumn(lang, language_of(F.col(text), machines)["lang_pred"])
    return found.where(F.col(lang) != "und")
