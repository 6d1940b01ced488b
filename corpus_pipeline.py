"""From raw documents to packed training sequences, one stored table per stage.

Each stage reads what the one before it kept. All but the last return documents
with the columns they came with, so stages can be run, inspected and rerun alone.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dockstat.llm.mixing import mix_sources, training_order
from dockstat.llm.near_duplicates import drop_near_duplicates
from dockstat.llm.packing import pack, token_pieces
from dockstat.llm.quality_rules import clean_documents
from dockstat.llm.repeats import remove_repeats
from dockstat.llm.text import word_count
from dockstat.llm.tokens import tokenizer_path
from dockstat.session import run_folder, shuffles_freed

SEQUENCE_LENGTH = 2048


def stored_position(docs: DataFrame) -> Column:
    """A number that rises with the order in which Spark wrote the rows.

    Files are numbered in order of their partitions. Rows that don't come from
    such files are numbered as they are read.
    """
    try:
        docs.select("_metadata.row_index")
    except AnalysisException:
        return F.monotonically_increasing_id()
    part = F.regexp_extract("_metadata.file_name", r"part-(\d+)", 1)
    return F.shiftleft(F.try_to_number(part, F.lit("9" * 10)).cast("long"), 33) + F.col("_metadata.row_index")


def quality_rules(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Reject short, repetitive and depleted documents; cut frequent lines from the rest."""
    return clean_documents(docs)


def near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return drop_near_duplicates(docs)


def repeated_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Cut passages of 50 words or 400 bytes that repeat across the remaining documents."""
    return remove_repeats(docs, words=True)


def source_mix(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Repeat or leave out documents so that sources meet their weights, in training order.

    A use that needs less than half of a document is left out.
    """
    rank = F.col("source_rank")
    mixed = mix_sources(docs, word_count(F.col("text")), weights=(rank - 1) % 3 + 1,
                        ramps=F.when(rank % 2 == 1, -0.5).otherwise(0.5))
    return training_order(mixed).where(2 * F.col("tokens") >= F.col("size")).select(*docs.columns)


def packed_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Tokenise the documents and place their pieces in training sequences.

    Sequence ids follow the training order in which the documents are stored, and
    repeated uses of a document go to different sequences.
    """
    placed = docs.withColumn("position", stored_position(docs))
    pieces = token_pieces(placed, tokenizer_path(), SEQUENCE_LENGTH, position="position")
    return pack(pieces, SEQUENCE_LENGTH, order="position", apart="doc_id")


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("quality rules", quality_rules),
    ("near duplicates", near_duplicates),
    ("repeated passages", repeated_passages),
    ("source mix", source_mix),
    ("packed sequences", packed_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to ``documents`` in ``folder``; returns the packed pieces."""
    out = run_folder(spark, "corpus")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for number, (_, stage) in enumerate(STAGES):
        with shuffles_freed(spark):
            stage(spark, docs, folder).write.parquet(f"{out}/{number}")
        docs = spark.read.parquet(f"{out}/{number}")
    return docs
