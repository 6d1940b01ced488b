"""Token ids in compressed files that give quick access to single documents.

Most documents are short, and short byte strings compress badly on their own.
One zstandard dictionary, trained on serialised id arrays, is shared by all of
them: each document is a frame of its own, and reading one decompresses only
that frame. A file is a row of a Parquet table, written and read by Spark
wherever the cluster keeps its data:

* ``first_id``, ``last_id``: range of document ids, for pruning
* ``doc_ids``, ``offsets``: the index; frame i is ``data[offsets[i]:offsets[i + 1]]``
* ``n_tokens``: ids in each frame, little-endian unsigned 32-bit
* ``dictionary_hash``: sha256 of the dictionary that the frames need
"""

from __future__ import annotations

import hashlib
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dockstat.llm.tokens import blocks, token_ids

FILE_BYTES = 4 << 20
FILES = ("partition int, file int, first_id long, last_id long, doc_ids array<long>, "
         "offsets array<long>, n_tokens array<long>, data binary, dictionary_hash string")


def train_dictionary(docs: DataFrame, tokenizer: str, doc_id: str = "doc_id", text: str = "text",
                     sample_rows: int = 1000, sample_chars: int = 20_000, size: int = 64 << 10) -> bytes:
    """A dictionary from the ids of ``sample_rows`` documents, the first by hash of their id.

    The sample only tunes compression; ``sample_chars`` bounds what one text
    gives to it. With too little text to train on, the raw ids serve instead.
    """
    chosen = docs.select(doc_id).orderBy(F.xxhash64(doc_id), doc_id).limit(sample_rows).distinct()
    rows = docs.join(F.broadcast(chosen), doc_id, "left_semi").select(
        F.substring(text, 1, sample_chars).alias("text")).limit(sample_rows).toArrow()
    samples = [ids.astype("<u4").tobytes() for ids in token_ids(
        rows.column("text").combine_chunks(), tokenizer)] if rows.num_rows else []
    try:
        return zstandard.train_dictionary(size, [s for s in samples if s]).as_bytes()
    except zstandard.ZstdError:
        return b"".join(samples)[:size]


def _dictionary(raw: bytes) -> zstandard.ZstdCompressionDict:
    return zstandard.ZstdCompressionDict(raw)


def write_token_files(docs: DataFrame, folder: str, tokenizer: str, dictionary: bytes,
                      doc_id: str = "doc_id", text: str = "text", end_id: int = 0) -> None:
    """Encode all documents, each followed by ``end_id``, and write them in order of id.

    ``folder`` must be new. Null and empty texts hold the end id alone. Rows
    without an id come first; repeated ids stay separate documents.
    """
    digest = hashlib.sha256(dictionary).hexdigest()

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        press = zstandard.ZstdCompressor(level=3, dict_data=_dictionary(dictionary), write_content_size=True)
        partition, number, own, held = TaskContext.get().partitionId(), 0, [], 0

        def file() -> pa.RecordBatch:
            ids, sizes, frames = zip(*own)
            known = [i for i in ids if i is not None]
            row = {"partition": partition, "file": number, "first_id": min(known, default=None),
                   "last_id": max(known, default=None), "doc_ids": ids,
                   "offsets": [0, *np.cumsum([len(f) for f in frames]).tolist()], "n_tokens": sizes,
                   "data": b"".join(frames), "dictionary_hash": digest}
            return pa.RecordBatch.from_pylist([row], schema)

        for batch in (b for whole in batches for b in blocks(whole, "text")):
            for i, ids in zip(batch.column("doc_id").to_pylist(), token_ids(batch.column("text"), tokenizer)):
                frame = press.compress(np.append(ids, np.uint32(end_id)).astype("<u4"))
                own.append((i, len(ids) + 1, frame))
                held += len(frame) + 24
                if held >= FILE_BYTES:
                    yield file()
                    number, own, held = number + 1, [], 0
        if own:
            yield file()

    longs = pa.list_(pa.int64())
    schema = pa.schema([
        ("partition", pa.int32()), ("file", pa.int32()), ("first_id", pa.int64()), ("last_id", pa.int64()),
        ("doc_ids", longs), ("offsets", longs), ("n_tokens", longs), ("data", pa.binary()),
        ("dictionary_hash", pa.string())])
    parts = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ordered = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text"))
    ordered = ordered.repartitionByRange(parts, "doc_id").sortWithinPartitions("doc_id", "text")
    ordered.mapInArrow(write, FILES).write.parquet(folder)


def read_tokens(spark: SparkSession, folder: str, dictionary: bytes, first: int | None = None,
                last: int | None = None) -> DataFrame:
    """Documents of the files as doc_id, start, n_tokens, ids_crc32 and ids (binary).

    ``start`` counts the ids of all documents before it. With ``first`` and
    ``last``, only files that may hold such ids are opened and only their
    frames are decompressed. Files of another dictionary are an error.
    """
    digest = hashlib.sha256(dictionary).hexdigest()
    files = spark.read.parquet(folder)
    total = F.aggregate("n_tokens", F.lit(0).cast("long"), lambda a, n: a + n)
    held = files.select("partition", "file", total.alias("n"))
    within = Window.partitionBy("partition").orderBy("file").rowsBetween(Window.unboundedPreceding, -1)
    # One row per partition: their number is a setting, not a share of the data.
    before = Window.orderBy("partition").rowsBetween(Window.unboundedPreceding, -1)
    parts = held.groupBy("partition").agg(F.sum("n").alias("n")).select(
        "partition", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("_part"))
    starts = held.withColumn("_file", F.coalesce(F.sum("n").over(within), F.lit(0))).join(
        parts, "partition").select("partition", "file", (F.col("_part") + F.col("_file")).alias("start"))
    if first is not None:
        files = files.where(F.col("last_id") >= first)
    if last is not None:
        files = files.where(F.col("first_id") <= last)

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        unpress = zstandard.ZstdDecompressor(dict_data=_dictionary(dictionary))
        for batch in batches:
            for row in range(batch.num_rows):
                ids, offsets, sizes, data, own, start = (c[row].as_py() for c in batch.columns)
                if own != digest:
                    raise ValueError(f"file needs dictionary {own}, not {digest}")
                out, at = [], start
                for i, a, b, n in zip(ids, offsets, offsets[1:], sizes):
                    if (first is None or i is not None and i >= first) and (
                            last is None or i is not None and i <= last):
                        raw = unpress.decompress(data[a:b])
                        out.append((i, at, len(raw) // 4, zlib.crc32(raw), raw))
                    at += n
                    if len(out) == 1000:
                        yield pa.RecordBatch.from_arrays(_columns(out), names=names)
                        out = []
                if out:
                    yield pa.RecordBatch.from_arrays(_columns(out), names=names)

    names = ["doc_id", "start", "n_tokens", "ids_crc32", "ids"]
    return files.join(starts, ["partition", "file"]).select(
        "doc_ids", "offsets", "n_tokens", "data", "dictionary_hash", "start",
    ).mapInArrow(decode, "doc_id long, start long, n_tokens long, ids_crc32 long, ids binary")


def _columns(rows: list[tuple]) -> list[pa.Array]:
    kinds = (*[pa.int64()] * 4, pa.binary())
    return [pa.array(c, kind) for c, kind in zip(zip(*rows), kinds)]
