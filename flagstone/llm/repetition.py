"""Quality rules on repetition: how much of a text lies inside repeated word sequences and lines.

Rolling hashes of several n-gram lengths find, in NumPy, every word window that
occurs more than once in its document; the rules look at the share of word
characters that these windows and repeated lines cover.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flagstone.llm.texts import mix, rolling, span_hash, spans, sums, text_slices, window_hashes, word_spans

SYMBOLS = np.isin(np.arange(256), list(b"#*$%&|<>"))


@dataclass(frozen=True)
class RepetitionRules:
    """Limits of the quality rules.

    ``ngram_shares`` maps a window length in words to the largest share of word
    characters that may lie in windows of that length found twice or more.
    """

    min_words: int = 50
    max_repeat_word_percent: int = 50
    ngram_shares: tuple[tuple[int, float], ...] = ((5, 0.30), (7, 0.26), (10, 0.20))
    max_duplicate_line_char_share: float = 0.20
    max_symbols_per_word: float = 0.1


def _repeated(owner: np.ndarray, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Masks of the hashes that occur twice or more in their text, and of those that occurred earlier in it."""
    keys = mix(hashes + mix(owner.astype(np.uint64)))
    order = np.argsort(keys, kind="stable")
    same = keys[order[1:]] == keys[order[:-1]]
    any_, later = np.zeros(len(keys), bool), np.zeros(len(keys), bool)
    later[order[1:][same]] = True
    any_[order[:-1][same]] = True
    return any_ | later, later


def _covered(starts: np.ndarray, size: int, n: int) -> np.ndarray:
    """Mask of the ``n`` items that lie in a window of ``size`` items beginning at ``starts``."""
    edges = np.zeros(n + 1, np.int32)
    np.add.at(edges, starts, 1)
    np.subtract.at(edges, starts + size, 1)
    return np.cumsum(edges[:-1]) > 0


def measure(data: np.ndarray, offsets: np.ndarray, lengths: tuple[int, ...]) -> dict[str, np.ndarray]:
    """Repetition figures of every text in a slice."""
    starts, ends, first = word_spans(data, offsets)
    words = span_hash(rolling(data), starts, ends)
    owner = np.repeat(np.arange(len(offsets) - 1), np.diff(first))
    points = np.zeros(len(data) + 1, np.int64)
    np.cumsum((data & 0xC0) != 0x80, out=points[1:])
    chars = points[ends] - points[starts]
    out = {"n_words": np.diff(first), "word_chars": sums(chars, first), "n_symbols": sums(SYMBOLS[data], offsets)}

    line_starts, line_ends = spans(data != 10, offsets)
    has_word = np.searchsorted(starts, line_ends) > np.searchsorted(starts, line_starts)
    line_starts, line_ends = line_starts[has_word], line_ends[has_word]
    line_first = np.searchsorted(line_starts, offsets)
    _, again = _repeated(np.repeat(np.arange(len(offsets) - 1), np.diff(line_first)), span_hash(rolling(data), line_starts, line_ends))
    out["n_dup_lines"] = sums(again, line_first)
    total = np.concatenate([[0], np.cumsum(chars)])
    line_chars = total[np.searchsorted(starts, line_ends)] - total[np.searchsorted(starts, line_starts)]
    out["dup_line_chars"] = sums(line_chars * again, line_first)

    for size in (3, *lengths):
        at, hashes = window_hashes(words, first, size)
        repeated, _ = _repeated(owner[at], hashes)
        covered = _covered(at[repeated], size, len(words))
        if size == 3:
            out["n_repeat_words"] = sums(covered, first)
        if size in lengths:
            out[f"repeat_{size}gram_chars"] = sums(chars * covered, first)
    return out


def _names(rules: RepetitionRules) -> list[str]:
    return ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "dup_line_chars", *(f"repeat_{n}gram_chars" for n, _ in rules.ngram_shares)]


def repetition_figures(text: Column, rules: RepetitionRules = RepetitionRules()) -> Column:
    """Struct of the repetition figures of each text; a null text has no words."""
    names, lengths = _names(rules), tuple(n for n, _ in rules.ngram_shares)

    def run(column: pa.Array) -> pa.Array:
        found = [measure(data, offsets, lengths) for _, _, data, offsets in text_slices(column)]
        return pa.StructArray.from_arrays([pa.array(np.concatenate([f[n] for f in found] or [np.zeros(0)]), pa.int64()) for n in names], names)

    return F.arrow_udf(run, ", ".join(f"{n} long" for n in names))(text)


def verdict(figures: Column, rules: RepetitionRules = RepetitionRules()) -> tuple[Column, Column]:
    """Whether a text fails the basic rules on length and repeated words, and whether it passes all rules."""
    words = figures["n_words"]
    failed = (words < rules.min_words) | (100 * figures["n_repeat_words"] > rules.max_repeat_word_percent * words)
    fine = figures["dup_line_chars"] <= rules.max_duplicate_line_char_share * figures["word_chars"]
    fine &= figures["n_symbols"] <= rules.max_symbols_per_word * words
    for n, share in rules.ngram_shares:
        fine &= figures[f"repeat_{n}gram_chars"] <= share * figures["word_chars"]
    return failed, ~failed & fine


def repetition_quality(docs: DataFrame, rules: RepetitionRules = RepetitionRules(), text: str = "text", key: str = "doc_id") -> DataFrame:
    """One row per document with its repetition figures, ``base_failed`` and ``kept``.

    A null or empty text has no words and fails the minimum length.  Repeated
    rows are judged one by one, and columns other than key and text are not read.
    """
    rows = docs.select(key, repetition_figures(F.col(text), rules).alias("figures"))
    failed, kept = verdict(F.col("figures"), rules)
    names = _names(rules)
    return rows.select(key, *(f"figures.{n}" for n in names[:5]), failed.alias("base_failed"), kept.alias("kept"), *(f"figures.{n}" for n in names[5:]))


def keep_clean(docs: DataFrame, rules: RepetitionRules = RepetitionRules(), text: str = "text") -> DataFrame:
    """The documents that pass the rules, with all their columns."""
    return docs.where(verdict(repetition_figures(F.col(text), rules), rules)[1])
