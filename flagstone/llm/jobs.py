"""Named jobs over a folder of Parquet tables: one per operator, each over its whole table."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flagstone.llm import centroids, covertree, inner_products, language, likelihood, minhash, packing, passages, repetition, segment_bpe, sharding, token_files
from flagstone.llm.tokens import read_model
from flagstone.session import scratch_path
from flagstone.sources.tables import read_table


def _tokenizer(name: str) -> str:
    return read_model(os.path.join(os.environ["TOKENIZER_DIR"], name))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repetition figures and the quality verdict of every document."""
    return repetition.repetition_quality(read_table(spark, data_dir, "documents"))


def document_bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode every document with the segment-tree encoder, decode its ids again, and digest both."""
    model = _tokenizer("byte_bpe_50k.json")
    encoded = segment_bpe.encode_documents(read_table(spark, data_dir, "documents"), model)
    decoded = segment_bpe.decode_documents(encoded, model)
    return decoded.select("doc_id", "n_tokens", F.sha2("ids", 256).alias("ids_sha256"), F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"))


def document_token_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents as token files in key order, read the files back, and digest each document's ids."""
    path = scratch_path(spark, "token-files")
    token_files.write_token_files(read_table(spark, data_dir, "documents"), path, _tokenizer("word_bpe_49k.json"), end_id=2)
    return token_files.read_token_files(spark, path).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def document_packing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack all documents into sequences of 2,048 tokens."""
    return packed_pieces(read_table(spark, data_dir, "documents")).drop("ids")


def packed_pieces(docs: DataFrame) -> DataFrame:
    """The pieces of the packed documents: ``ids`` holds a piece's token ids as little-endian unsigned 32-bit integers."""
    packed = packing.pack_documents(docs, _tokenizer("byte_bpe_50k.json"), end_id=1)
    return packed.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset", "ids")


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign every document to a shard of at most 16 MiB of text."""
    return sharding.extendible_shards(read_table(spark, data_dir, "documents"), max_bytes=1 << 24)


def embedding_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Link all embeddings with a cosine of 0.9 or more and keep one vector of each linked group."""
    return covertree.embedding_links(read_table(spark, data_dir, "embeddings"))


def document_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Link near-duplicate documents and keep one of each linked group."""
    return minhash.near_duplicates(read_table(spark, data_dir, "documents"))


def document_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove every passage of 200 bytes or more that occurs again anywhere, and digest what is left of each document."""
    found = passages.remove_repeated_passages(read_table(spark, data_dir, "documents"))
    return found.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the language of every document, learning from two thirds of them."""
    docs = read_table(spark, data_dir, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    found = language.identify_languages(docs, docs.where(~held_out))
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def document_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document with a recurrent language model learned from six sevenths of them."""
    docs = read_table(spark, data_dir, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 7 == 2
    found = likelihood.document_likelihood(docs, docs.where(~held_out))
    return found.withColumn("held_out", F.crc32(F.col("doc_id").cast("string")) % 7 == 2).select("doc_id", "held_out", "n_tokens", "n_known", "train_tokens", "base_score", "score")


def nearest_by_inner_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """For one embedding in fifty, the five others with the highest integer inner products."""
    return inner_products.top_inner_products(read_table(spark, data_dir, "embeddings"), F.col("vec_id") % 50 == 0)


def embedding_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group all embeddings of 64 components around 16 centroids."""
    return centroids.centroid_clusters(read_table(spark, data_dir, "embeddings"))
