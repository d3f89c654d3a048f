"""Operators on texts against plain versions of what they compute, on texts made up for these tests."""

from __future__ import annotations

import hashlib
import os
import random
import re
import tracemalloc
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from flagstone.llm import language, likelihood, minhash, packing, passages, repetition, segment_bpe, sharding, token_files
from flagstone.llm.suffix_arrays import common_prefixes, suffix_array
from flagstone.llm.tokens import read_model

WORD = re.compile(r"[^\x20\x09-\x0D]+")
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def made_texts() -> list[str | None]:
    rng = random.Random(5)
    words = ["".join(rng.choice("abcdeé") for _ in range(rng.randint(1, 7))) for _ in range(300)]
    passages_ = [" ".join(rng.choice(words) for _ in range(70)) for _ in range(8)]
    texts = [" ".join(rng.choice(words) for _ in range(rng.randint(0, 150))) for _ in range(120)]
    texts += [rng.choice(passages_) + "\n" + texts[i] + rng.choice(passages_) for i in range(40)]
    for i in range(30):
        near = texts[i].split(" ")
        near[len(near) // 2] = "Changed"
        texts += [texts[i], " ".join(near)]
    odd = [None, "", " ", "\n\n a  b\t\n", "<|endoftext|>x <|", "a" * 3000, "it's 's  12３ ok.", "\x00\x1cz　 q", "#$%" * 40, "one two"]
    return texts + odd


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i * 3, text, "x", 1) for i, text in enumerate(made_texts())]
    return spark.createDataFrame(rows, "doc_id long, text string, key string, ids int")


@pytest.fixture(scope="module")
def texts(docs):
    return {r.doc_id: r.text or "" for r in docs.collect()}


def tokenizer(name: str) -> tuple[str, Tokenizer]:
    model = read_model(os.path.join(os.environ["TOKENIZER_DIR"], name))
    plain = Tokenizer.from_str(model)
    plain.no_truncation()
    plain.no_padding()
    return model, plain


def packed(ids: list[int]) -> bytes:
    return np.array(ids, "<u4").tobytes()


def test_repetition_figures(docs, texts):
    for row in repetition.repetition_quality(docs).collect():
        text = texts[row.doc_id]
        words = WORD.findall(text)
        windows = list(zip(words, words[1:], words[2:]))
        often = Counter(windows)
        inside = {j for i, w in enumerate(windows) if often[w] > 1 for j in range(i, i + 3)}
        lines = Counter(line for line in text.split("\n") if WORD.search(line))
        expected = (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), sum(lines.values()) - len(lines), len(inside))
        assert (row.n_words, row.word_chars, row.n_symbols, row.n_dup_lines, row.n_repeat_words) == expected
        assert row.base_failed == (len(words) < 50 or 2 * len(inside) > len(words))
        assert not (row.base_failed and row.kept)


def test_segment_tree_encoding_equals_the_library_and_decodes_to_the_text(docs, texts):
    model, plain = tokenizer("byte_bpe_50k.json")
    for row in segment_bpe.decode_documents(segment_bpe.encode_documents(docs, model), model).collect():
        assert bytes(row.ids) == packed(plain.encode(texts[row.doc_id], add_special_tokens=False).ids)
        assert row.decoded == texts[row.doc_id]


@pytest.mark.parametrize("bits", [False, True])
def test_token_files_return_all_ids_in_key_order(spark, docs, texts, out_dir, bits):
    model, plain = tokenizer("word_bpe_49k.json")
    token_files.write_token_files(docs, out_dir + "/ids", model, 2, bits=bits)
    start = 0
    for row in sorted(token_files.read_token_files(spark, out_dir + "/ids").collect()):
        ids = plain.encode(texts[row.doc_id], add_special_tokens=False).ids + [2]
        assert (row.start, row.n_tokens, bytes(row.ids)) == (start, len(ids), packed(ids))
        start += len(ids)


def test_packing_places_every_id_once(docs, texts):
    model, plain = tokenizer("byte_bpe_50k.json")
    pieces, sequences = defaultdict(list), defaultdict(list)
    for row in packing.pack_documents(docs, model, 1, capacity=64).collect():
        pieces[row.doc_id].append((row.start, bytes(row.ids)))
        sequences[row.sequence_id].append((row.offset, row.length))
    for key, text in texts.items():
        assert b"".join(ids for _, ids in sorted(pieces[key])) == packed(plain.encode(text, add_special_tokens=False).ids + [1])
    padding = 0
    for parts in sequences.values():
        end = 0
        for offset, length in sorted(parts):
            assert offset == end
            end += length
        assert end <= 64
        padding += 64 - end if end & (end - 1) else 0
    assert padding <= 0.05 * 64 * len(sequences)


def test_shards_fit_and_are_only_split_where_needed(spark, docs):
    copies = docs.unionByName(spark.createDataFrame([(7, "y" * 100, "x", 1)] * 50, docs.schema))
    rows = sharding.extendible_shards(copies, 2000).collect()
    shards = defaultdict(list)
    for row in rows:
        shards[row.shard].append(row.n_bytes)
        assert len(row.shard) == row.depth
    names = sorted(shards)
    assert len(rows) == copies.count() and not any(b.startswith(a) for a, b in zip(names, names[1:]))
    assert all(sum(sizes) <= 2000 or len(sizes) == 1 for sizes in shards.values())
    assert sharding.extendible_shards(docs.limit(0), 2000).count() == 0


def test_near_duplicates_equal_all_pairs(docs, texts):
    sets = {}
    for key, text in texts.items():
        words = WORD.findall(text.translate(LOWER))
        sets[key] = {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()
    label = {key: key for key in sets}
    for a in sets:
        for b in sets:
            if a < b and label[a] != label[b] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]) > 0:
                low, high = sorted((label[a], label[b]))
                label = {k: low if v == high else v for k, v in label.items()}
    found = minhash.near_duplicates(docs).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in found} == {k: (len(s), label[k], label[k] == k) for k, s in sets.items()}


def test_loose_documents_are_linked_within_their_blocks(spark):
    settings = minhash.MinHashSettings()
    words = [f"w{i}" for i in range(60)]
    rows = [(i, " ".join(words[i : i + 50])) for i in range(8)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    loose = spark.createDataFrame([(i, i, 0) for i in range(8)], "key long, component long, family long")
    found = minhash._links_of_families(loose, minhash.sketch(docs, settings, "text", "doc_id"), minhash.shingle_sets(docs, 5, "text", "doc_id"), settings)
    assert {(min(r), max(r)) for r in found.collect()} == {(a, b) for a in range(8) for b in range(a + 1, 8) if 100 * (46 - b + a) >= 75 * (46 + b - a)}


def test_suffix_arrays_and_common_prefixes():
    rng = np.random.default_rng(1)
    for n in range(60):
        text = np.append(rng.integers(0, 1 + n % 4, n), 0).astype(np.uint8)
        raw = text.tobytes()
        order = sorted(range(len(raw)), key=lambda i: raw[i:])
        assert suffix_array(text).tolist() == order
        shared = common_prefixes(text, np.array(order), np.array([0]))
        for a, b in zip(order, order[1:]):
            assert shared[b] == len(os.path.commonprefix([raw[a:], raw[b:]]))


@pytest.mark.parametrize("crowd", [4096, 2])
def test_repeated_passages_equal_all_windows(docs, texts, monkeypatch, crowd):
    monkeypatch.setattr(passages, "CROWD", crowd)
    raw = {key: text.encode() for key, text in texts.items()}
    often = Counter(t[i : i + 200] for t in raw.values() for i in range(len(t) - 199))
    for row in passages.remove_repeated_passages(docs).collect():
        text = raw[row.doc_id]
        gone = np.zeros(len(text) + 1, bool)
        for i in range(len(text) - 199):
            if often[text[i : i + 200]] > 1:
                gone[i : i + 200] = True
        kept = bytes(c for c, g in zip(text, gone) if not g)
        assert (row.n_bytes, row.n_removed, hashlib.sha256(row.kept).digest()) == (len(text), len(text) - len(kept), hashlib.sha256(kept).digest())
        assert row.n_spans == (np.diff(gone.astype(int), prepend=0) == 1).sum()


def test_repeated_passages_go_from_rows_without_or_with_equal_keys(spark):
    rng = random.Random(2)
    own = ["".join(rng.choice("abcdef ") for _ in range(300)) + end for end in "12345"]
    rows = [(key, text + own[4]) for key, text in zip((None, 1, 2, 2), own)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = {(r.doc_id, r.n_removed, bytes(r.kept).decode()) for r in passages.remove_repeated_passages(docs).collect()}
    assert found == {(key, 301, text) for key, text in zip((None, 1, 2, 2), own)}


@pytest.mark.parametrize("length", [700, 1500])
def test_long_repeated_passages_are_found(spark, length):
    rng = random.Random(3)
    shared = "".join(rng.choice("abcdef ") for _ in range(2 * length))
    docs = spark.createDataFrame([(1, "x" + shared), (2, "y" + shared)], "doc_id long, text string")
    assert [bytes(r.kept) for r in passages.remove_repeated_passages(docs, length).orderBy("doc_id").collect()] == [b"x", b"y"]


def test_languages_are_fitted_in_little_memory_however_many_copies_there_are(spark, monkeypatch):
    # Texts made up for this test.
    rng = random.Random(3)
    words = {"en": ["the", "and", "with", "house"], "fr": ["le", "avec", "maison", "été"]}
    made = [(" ".join(rng.choices(words[lang], k=30)), lang) for lang in words for _ in range(600)]
    table = spark.createDataFrame(made + made[:1] * 900, "text string, lang string")
    fitted, separator = [], language._separator
    monkeypatch.setattr(language, "_separator", lambda features, *rest: fitted.append(len(features)) or separator(features, *rest))
    tracemalloc.start()
    machines = language.fit(table, 10_000, "text", "lang")
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert fitted[0] == len(set(made))
    # What the features of all distinct texts would take in double precision.
    assert peak < len(set(made)) * language.FEATURES * 8
    found = table.select(language.language_of(F.col("text"), machines)["lang_pred"].alias("found"), "lang")
    assert found.where("found != lang").count() == 0


def test_languages_of_held_out_texts(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    found = language.identify_languages(docs, docs.where("doc_id % 3 != 0")).join(docs.where("doc_id % 3 = 0"), "doc_id")
    assert found.selectExpr("avg(if(lang = lang_pred, 1, 0))").first()[0] > 0.97
    odd = spark.createDataFrame([(1, None, "en"), (2, "12 %", "en")], "doc_id long, text string, lang string")
    assert {tuple(r) for r in language.identify_languages(odd, docs).collect()} == {(1, "und", 0.0), (2, "und", 0.0)}


def test_document_likelihood_beats_word_frequencies_on_held_out_texts(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet").select("doc_id", "text")
    docs = docs.unionByName(spark.createDataFrame([(10**9, None)], docs.schema))
    found = {r.doc_id: r for r in likelihood.document_likelihood(docs, docs.where("doc_id % 7 != 2")).collect()}
    texts = {r.doc_id: [*WORD.findall((r.text or "").translate(LOWER)), None] for r in docs.collect()}
    counts = Counter(w for key, words in texts.items() if key % 7 != 2 for w in words)
    total = sum(counts.values())
    for key, words in texts.items():
        base = sum(np.log10((counts[w] + 1) / (total + len(counts) + 1)) for w in words)
        assert (found[key].n_tokens, found[key].n_known) == (len(words), sum(counts[w] > 0 for w in words))
        assert found[key].base_score == pytest.approx(base)
    held_out = [found[k] for k in texts if k % 7 == 2]
    assert sum(r.score for r in held_out) > sum(r.base_score for r in held_out)


def test_the_network_learns_from_whole_texts(spark):
    parts = [" ".join([*word] * 100) for word in ("abcdefgh", "ijklmnop", "qrstuvwx")]
    docs = spark.createDataFrame([(i, " ".join(parts)) for i in range(64)], "doc_id long, text string").coalesce(1)
    alone = spark.createDataFrame(list(enumerate(parts)), docs.schema)
    for row in likelihood.document_likelihood(alone, docs).collect():
        assert row.score > 0.5 * row.base_score
