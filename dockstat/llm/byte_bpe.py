r"""Encode texts with a local rank file through tiktoken, and decode ids to the bytes they stand for.

Ids travel as little-endian unsigned 32-bit integers in one binary value per
text, which ``numpy.frombuffer(ids, "<u4")`` reads without a copy.

tiktoken splits a text by a pattern and merges the bytes of each match on their
own. Its pattern search overflows on very long runs of white space. Long texts
are therefore split beforehand where a match ends in any case: after a letter
that no letter follows, after a digit that no digit follows, and before white
space. A long run of white space is one match, less its last character if text
follows, and is merged without searching.
"""

from __future__ import annotations

import base64
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from dockstat.llm.memory import tidy
from dockstat.llm.tokens import blocks

# How this family of vocabularies splits text before merging bytes.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
PART = 1 << 16  # characters encoded at once
SAFE = regex.compile(r"(?<=\p{L})(?=\P{L})|(?<=\p{N})(?=\P{N})|(?<=\P{White_Space})(?=\p{White_Space})")
LONG_BLANK = regex.compile(r"\p{White_Space}{4096,}")


@lru_cache(maxsize=1)
def _encodings(path: str):
    """The encoding, and one that takes a whole text as a single match."""
    import tiktoken

    with open(path, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    return tuple(tiktoken.Encoding(name, pat_str=pattern, mergeable_ranks=ranks, special_tokens={})
                 for name, pattern in (("split", SPLIT), ("whole", r"(?s:.+)")))


def _parts(text: str, size: int) -> Iterator[tuple[str, bool]]:
    """Pieces of a text that encode on their own, and whether a piece is a single match."""
    at = 0
    while len(text) - at > size:
        cut = SAFE.search(text, at + size)
        end = cut.start() if cut else len(text)
        yield from _without_long_blanks(text[at:end])
        at = end
    yield from _without_long_blanks(text[at:])


def _without_long_blanks(part: str) -> Iterator[tuple[str, bool]]:
    at = 0
    for run in LONG_BLANK.finditer(part):
        end = run.end() - (run.end() < len(part))
        yield part[at:run.start()], False
        yield part[run.start():end], True
        at = end
    yield part[at:], False


def encode(text: str, path: str, part: int = PART) -> np.ndarray:
    """Ids (uint32) of a text, with no special tokens."""
    split, whole = _encodings(path)
    ids = [(whole if single else split).encode_ordinary(piece) for piece, single in _parts(text, part)]
    return np.concatenate([np.array(i, "<u4") for i in ids])


def decode(ids: bytes, path: str) -> bytes:
    """The bytes that packed ids stand for, which need not be valid text."""
    return _encodings(path)[0].decode_bytes(np.frombuffer(ids, "<u4").tolist())


def _with_binary(df: DataFrame, source: str, target: str, change) -> DataFrame:
    """``df`` with the binary column ``target`` made from each value of ``source``."""
    kept = [c for c in df.columns if c != target]

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (b for whole in batches for b in blocks(whole, "_from")):
            made = pa.array([change(v) for v in batch.column("_from").to_pylist()], pa.binary())
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in kept), made], names=[*kept, target])

    schema = T.StructType([*(df.schema[c] for c in kept), T.StructField(target, T.BinaryType())])
    return df.select(*kept, F.col(source).alias("_from")).mapInArrow(tidy(add), schema)


def encode_texts(docs: DataFrame, ranks: str, text: str = "text", ids: str = "ids") -> DataFrame:
    """``docs`` with the packed token ids of each whole text in column ``ids``.

    ``ranks`` is the path of a rank file. Null and empty texts have no ids (an
    empty value). Strings that look like special tokens are ordinary text. Rows
    repeat as given; a column named like ``ids`` is replaced.
    """
    return _with_binary(docs, text, ids, lambda value: encode(value or "", ranks).tobytes())


def decode_ids(docs: DataFrame, ranks: str, ids: str = "ids", decoded: str = "decoded") -> DataFrame:
    """``docs`` with the bytes of packed ids in column ``decoded``; null stays null.

    The bytes are not read as text, since cut sequences can end within a character.
    """
    return _with_binary(docs, ids, decoded, lambda value: None if value is None else decode(value, ranks))
