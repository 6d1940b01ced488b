"""Corpus jobs: each takes (spark, folder of input tables) and returns its report."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dockstat.llm import (
    byte_bpe,
    html_text,
    mixing,
    packing,
    quality_classifier,
    quality_rules,
    sharding,
    token_alignment,
    token_files,
    vector_search,
)
from dockstat.llm.near_duplicates import near_duplicate_components
from dockstat.llm.repeats import repeat_report
from dockstat.llm.text import word_count
from dockstat.llm.tokens import tokenizer_path
from dockstat.session import run_folder


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """What a mix of all sources takes from each document.

    Mean weights are 1, 2, 3, repeating over the sources in order of name. Odd
    sources fade out over training and even ones fade in. Rows come in the order
    in which training first meets the documents.
    """
    docs = _table(spark, folder, "documents").select(
        "doc_id", "source", word_count(F.col("text")).alias("size"))
    rank = F.col("source_rank")
    mixed = mixing.mix_sources(docs, F.col("size"), weights=(rank - 1) % 3 + 1,
                               ramps=F.when(rank % 2 == 1, -0.5).otherwise(0.5))
    return mixed.select(
        "doc_id", "size", "source_size", "target",
        F.aggregate("uses", F.lit(0).cast("long"), lambda n, u: n + u["tokens"]).alias("taken"),
        F.array_min(F.transform("uses", lambda u: u["position"])).alias("first_position"),
    ).orderBy(F.col("first_position").asc_nulls_last(), "doc_id")


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 highest inner products of every twentieth vector with all others."""
    return vector_search.top_k(_table(spark, folder, "embeddings"), F.col("id") % 20 == 0, k=20)


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Counts and verdict of the quality rules for every document."""
    return quality_rules.judge_documents(_table(spark, folder, "documents")).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        "base_failed", "kept")


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """All documents shuffled into eight shards whose row counts differ by one at most."""
    docs = _table(spark, folder, "documents").select(
        "doc_id", (F.coalesce(F.octet_length("text"), F.lit(0)) + 1).cast("long").alias("size"),
        F.crc32(F.coalesce("text", F.lit(""))).alias("text_crc32"))
    placed = sharding.shard_rows(docs, ["doc_id", "text_crc32", "size"], shards=8)
    return placed.select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
                         F.lit(None).cast("int").alias("grown_shard"))


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Where each piece of each tokenised document lies in sequences of 2048 tokens."""
    pieces = packing.token_pieces(_table(spark, folder, "documents"), tokenizer_path(), 2048)
    return packing.pack(pieces, 2048)


def token_files_report(spark: SparkSession, folder: str) -> DataFrame:
    """Write all documents as token files, read the files back and report what they hold."""
    docs, out = _table(spark, folder, "documents"), run_folder(spark, "token_files")
    dictionary = token_files.train_dictionary(docs, tokenizer_path())
    token_files.write_token_files(docs, out, tokenizer_path(), dictionary)
    return token_files.read_tokens(spark, out, dictionary).drop("ids")


def main_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every page."""
    return html_text.extract_main_text(_table(spark, folder, "pages"))


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Quality scores of all documents, learned from the labelled ones."""
    scored = quality_classifier.score_documents(
        _table(spark, folder, "documents"), _table(spark, folder, "labels"))
    return scored.select("doc_id", "content_score", "page_score", "score", "kept")


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """The group of near duplicates that each document belongs to."""
    return near_duplicate_components(_table(spark, folder, "documents"))


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """How much of each document is passages of 400 bytes or more that repeat anywhere."""
    return repeat_report(_table(spark, folder, "documents").select("doc_id", "text"))


def tokenizer_alignment(spark: SparkSession, folder: str) -> DataFrame:
    """How a byte-level vocabulary and a model of text pieces align on every document."""
    aligned = token_alignment.align_tokens(
        _table(spark, folder, "documents"), tokenizer_path("byte_bpe_50k.json"), tokenizer_path("piece_bpe_32k.model"))
    digest = F.when(F.col("n_groups") > 0, F.sha2("groups", 256)).otherwise("")
    return aligned.withColumn("groups_sha256", digest).drop("groups")


def encoded_and_decoded(spark: SparkSession, folder: str) -> DataFrame:
    """Number and checksum of every document's token ids, and the checksum of what they decode to."""
    ranks = tokenizer_path("byte_bpe_multi_50k.tiktoken")
    ids = byte_bpe.encode_texts(_table(spark, folder, "documents").select("doc_id", "text"), ranks).drop("text")
    return byte_bpe.decode_ids(ids, ranks).select(
        "doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))
