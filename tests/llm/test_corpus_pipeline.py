"""Stages of the corpus pipeline on texts made up for these tests."""

from __future__ import annotations

import os
import random
from collections import defaultdict

import numpy as np
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def made_rows(keys: list[int | None]) -> list[tuple]:
    rng = random.Random(4)
    texts = [" ".join("".join(rng.choice("abcdefgh") for _ in range(5)) for _ in range(80)) for _ in keys]
    return [(key, text, None, "made up", len(text)) for key, text in zip(keys, texts)]


def test_one_of_several_equal_rows_keeps_its_whole_text(spark):
    rows = made_rows([1, 2, None])
    docs = spark.createDataFrame([*rows, rows[0], rows[0], rows[2]], SCHEMA)
    for stage in (corpus_pipeline.drop_near_duplicates, corpus_pipeline.cut_repeated_passages):
        docs = stage(spark, docs, "")
    assert sorted(map(tuple, docs.collect()), key=str) == sorted(rows, key=str)


def test_documents_without_any_language_label_go_on(spark):
    rows = made_rows([1, 2])
    docs = spark.createDataFrame([*rows, (3, None, None, None, None), (4, "12 %", None, None, 4), (5, "да", None, None, 2)], SCHEMA)
    kept = corpus_pipeline.label_languages(spark, docs, "").collect()
    assert {(r.doc_id, r.lang) for r in kept} == {(1, None), (2, None), (5, None)}


def test_language_of_each_document_is_found_once(spark, capsys):
    made_up = [(i, text, lang, "made up", len(text)) for i, (text, lang) in enumerate([("the cat and the dog", "en"), ("der Hund und die Katze", "de")] * 5)]
    docs = spark.createDataFrame(made_up, SCHEMA)
    labelled = corpus_pipeline.label_languages(spark, docs, "")
    capsys.readouterr()
    labelled.explain()
    assert capsys.readouterr().out.count("ArrowEvalPython") == 1
    assert {(r.text, r.lang) for r in labelled.collect()} == {(text, lang) for _, text, lang, *_ in made_up}


def test_texts_that_are_cut_keep_their_own_replacement_characters(spark):
    shared, own = "é" * 150, "\x1aa�\x1ab\x1a "
    docs = spark.createDataFrame([(1, own + "x" + shared, None, None, 0), (2, "yz" + shared, None, None, 0)], SCHEMA)
    found = {row.doc_id: row.text for row in corpus_pipeline.cut_repeated_passages(spark, docs, "").collect()}
    assert found == {1: own + "x", 2: "yz"}
    # Made up: 0xC3 begins both letters, so 201 equal bytes leave only their second bytes.
    docs = spark.createDataFrame([(1, own + "é" + "a" * 200, None, None, 0), (2, "a" * 200 + "é", None, None, 0), (3, "a" * 200 + "è", None, None, 0)], SCHEMA)
    found = {row.doc_id: row.text for row in corpus_pipeline.cut_repeated_passages(spark, docs, "").collect()}
    assert found == {1: own + "é", 2: "", 3: ""}


def test_whole_pipeline_returns_the_tokens_of_clean_documents(spark, tmp_path):
    rows = made_rows(list(range(6)))
    texts = [*rows, (6, "short", None, None, 5), (7, "word " * 400, None, None, 2000), (8, rows[0][1] + " end", None, None, 1)]
    docs = spark.createDataFrame(texts, SCHEMA).withColumn("row", F.lit("x"))
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    found = defaultdict(list)
    for piece in corpus_pipeline.run(spark, str(tmp_path)).orderBy("start").collect():
        found[piece.doc_id] += np.frombuffer(piece.ids, "<u4").tolist()
    assert {key: tokenizer.decode(ids[:-1], skip_special_tokens=False) for key, ids in found.items()} == {row[0]: row[1] for row in rows}
    assert corpus_pipeline.drop_near_duplicates(spark, docs, "").columns == docs.columns
