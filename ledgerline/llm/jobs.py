"""Jobs over a data folder: each applies one text operator to a whole table."""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.functions.sizing import broadcast_if_small
from ledgerline.llm.chat import maximal_conversations
from ledgerline.llm.decontamination import find_items
from ledgerline.llm.near_duplicates import near_duplicates
from ledgerline.llm.packing import pack_documents
from ledgerline.llm.pages import extract_pages
from ledgerline.llm.pattern_packing import pack_by_patterns
from ledgerline.llm.quality import resample
from ledgerline.llm.sharding import shard_by_bytes
from ledgerline.llm.tables import read_spread, read_table
from ledgerline.llm.token_files import read_token_files, write_token_files
from ledgerline.llm.topk import scaled, top_k
from ledgerline.llm.toxicity import score_toxicity
from ledgerline.llm.vector_codes import compress
from ledgerline.session import new_run_dir


def tokenizer_file() -> str:
    """The byte-level BPE vocabulary in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The 5 best inner products of every 50th embedding among all others."""
    vectors = read_table(spark, folder, "embeddings", "vec_id", scaled().alias("vector"))
    return top_k(vectors, vectors.where(F.col("vec_id") % 50 == 0), k=5)


def token_file_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Write all documents as packed token files and describe each document as read back."""
    path = f"{new_run_dir(spark, 'token-files')}/ids"
    write_token_files(read_table(spark, folder, "documents", "doc_id", "text"), path, tokenizer_file())
    return read_token_files(spark, path).select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def sharded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents in 16 shards of nearly equal bytes."""
    docs = read_table(spark, folder, "documents", "doc_id", "text")
    return shard_by_bytes(docs, 16).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The pieces of all documents in training sequences of at most 2048 tokens."""
    docs = read_spread(spark, folder, "documents", "doc_id", "text")
    return pack_documents(docs, tokenizer_file()).select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def tightly_packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The pieces of all documents in as few sequences of at most 1024 tokens as possible."""
    docs = read_spread(spark, folder, "documents", "doc_id", "text")
    return pack_by_patterns(docs, tokenizer_file()).select(
        "doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32"), "sequence_id", "offset")


def training_conversations(spark: SparkSession, folder: str) -> DataFrame:
    """Every logged conversation that is no beginning of another, as one text."""
    return maximal_conversations(read_table(spark, folder, "conversations", "conv_id", "turn", "role", "text"))


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """The benchmark items found in all documents."""
    return find_items(read_spread(spark, folder, "documents", "doc_id", "text"),
                      read_table(spark, folder, "benchmark", "item_id", "text"))


def duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """All documents with their group of near-duplicates, at 85 % similarity."""
    return near_duplicates(read_spread(spark, folder, "documents", "doc_id", "text"))


def quality_sample(spark: SparkSession, folder: str) -> DataFrame:
    """All documents with their importance weight and whether they were drawn."""
    return resample(read_spread(spark, folder, "documents", "doc_id", "text"),
                    read_table(spark, folder, "labels", "doc_id", "quality"))


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """The toxicity of all documents; every fifth id, by checksum, is held out of the training."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    labels = read_table(spark, folder, "labels", "doc_id", "toxic").where(~held_out)
    scores = score_toxicity(read_spread(spark, folder, "documents", "doc_id", "text"), labels)
    return scores.select("doc_id", held_out.alias("held_out"), "score",
                         (F.col("score") >= 0.5).cast("int").alias("predicted"))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of all pages."""
    texts = extract_pages(read_table(spark, folder, "pages", "page_id", "url", "html"))
    return texts.withColumn("n_chars", F.length("text").cast("bigint"))


def vector_codes(spark: SparkSession, folder: str) -> DataFrame:
    """All embeddings as codes of 8 parts with 16 entries each, and what the codes lose."""
    vectors = read_table(spark, folder, "embeddings", "vec_id", "label", scaled(scale=4096).alias("vector"))
    codes, codebooks = compress(vectors, parts=8, entries=16, rounds=6)
    digest = hashlib.sha256(",".join(map(str, codebooks.ravel().tolist())).encode()).hexdigest()
    labels = codes.groupBy(F.col("label").alias("of_label")).agg(F.sum("error").alias("label_error"))
    return codes.join(broadcast_if_small(labels), F.col("label").eqNullSafe(F.col("of_label"))).select(
        "vec_id", F.lower(F.hex("code")).alias("code"), "error", "label_error", F.lit(digest).alias("codebooks_sha256"))
