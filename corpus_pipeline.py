"""Preparation of a training corpus: from raw documents to packed token sequences.

``STAGES`` lists the steps in order.  Each takes the session, the documents its
predecessor kept and the data folder, and returns the documents that go on, with
their columns ``doc_id``, ``text``, ``lang``, ``source`` and ``n_chars``; the last
returns the pieces of the packed sequences with their token ids.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from flagstone.llm import jobs, language, minhash, passages, repetition
from flagstone.llm.joins import numbered
from flagstone.session import scratch_path
from flagstone.sources.tables import read_table


def drop_repetitive(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are very short, full of symbols or mostly repetition."""
    return repetition.keep_clean(docs)


def label_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Label every document with the language found in its text; drop those without any."""
    return language.keep_identified(docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row of each group of near-duplicates, also where rows repeat or have no ``doc_id``."""
    row = "row" + "_" * max(map(len, docs.columns))
    rows = numbered(docs, row)
    found = minhash.near_duplicates(rows, key=row)
    return rows.join(found.where(~F.col("kept")).select(row), row, "left_anti").select(docs.columns)


def _without_broken_characters(text: Column) -> Column:
    """``text`` without bytes that are no UTF-8; replacement characters of its own stay, hidden for the while as escapes."""
    escapes = {"\x1a": "\x1aa", "�": "\x1ab"}
    for plain, escape in escapes.items():
        text = F.replace(text, F.lit(plain), F.lit(escape))
    text = F.replace(F.make_valid_utf8(text), F.lit("�"), F.lit(""))
    for plain, escape in reversed(escapes.items()):
        text = F.replace(text, F.lit(escape), F.lit(plain))
    return text


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut every passage of 200 bytes or more that occurs again, and what this leaves of split characters."""
    others = tuple(c for c in docs.columns if c not in ("doc_id", "text", "n_chars"))
    found = passages.remove_repeated_passages(docs, carry=others)
    text = F.col("kept").cast("string")
    text = F.when(F.col("n_removed") > 0, _without_broken_characters(text)).otherwise(text)
    found = found.select("doc_id", text.alias("text"), "carried.*").withColumn("n_chars", F.length("text").cast("long"))
    return found.select(docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode the documents and pack them into sequences of 2,048 tokens."""
    return jobs.packed_pieces(docs)


STAGES = [
    ("repetition rules", drop_repetitive),
    ("language identification", label_languages),
    ("near-duplicates", drop_near_duplicates),
    ("repeated passages", cut_repeated_passages),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents``, each written and read again before the next."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        path = scratch_path(spark, "corpus")
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
