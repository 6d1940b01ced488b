"""Token ids of whole texts, worked out once per distinct word of a block.

Byte-level BPE never merges across a space that precedes a visible character,
so a text's ids are those of its space-separated pieces in a row. Text repeats
its words: a block of texts is cut into pieces, each distinct piece is encoded
once, and the ids are gathered back. The ids equal those of encoding each text
whole.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BLOCK_BYTES = 16 << 20  # text encoded together; bounds a task's memory
CUT = re.compile(r" (?=\S)")
# A space before white space is no place to cut.
GAP = r" [\s\v\x{1c}-\x{1f}\x{85}\p{Z}]| $"


def tokenizer_path(name: str = "byte_bpe_50k.json") -> str:
    """A tokenizer file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@lru_cache(maxsize=2)
def _tokenizer(path: str):
    """The tokenizer and the bytes that each id stands for."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(path)
    tokenizer.encode_special_tokens = True  # their strings in a text are ordinary text
    vocabulary = tokenizer.get_vocab()
    width = np.zeros(max(vocabulary.values()) + 1, np.int64)
    for token, i in vocabulary.items():
        width[i] = len(token)  # one character of the vocabulary is one byte
    return tokenizer, width


def _encode_words(words: list[str], path: str) -> tuple[np.ndarray, np.ndarray]:
    """Ids of `` word`` for each word, end to end, and where each word's ids end."""
    tokenizer, width = _tokenizer(path)
    if not words:
        return np.empty(0, np.uint32), np.empty(0, np.int64)
    lines = [" " + " ".join(words[i:i + 50]) for i in range(0, len(words), 50)]
    ids = np.concatenate([np.array(e.ids, np.uint32)
                          for e in tokenizer.encode_batch_fast(lines, add_special_tokens=False)])
    ends = np.cumsum(pc.binary_length(pa.array(words, pa.large_string())).to_numpy() + 1)
    return ids, np.searchsorted(np.cumsum(width[ids]), ends) + 1


def _gather(first: list[str], rest: pa.Array, counts: np.ndarray, path: str) -> list[np.ndarray]:
    """Ids of texts given as their first piece and ``counts`` further pieces each."""
    tokenizer, _ = _tokenizer(path)
    heads = [np.array(e.ids, np.uint32) for e in tokenizer.encode_batch_fast(first, add_special_tokens=False)]
    coded = rest.dictionary_encode()
    ids, ends = _encode_words(coded.dictionary.to_pylist(), path)
    size = np.diff(ends, prepend=0)
    out, at, which = [], 0, coded.indices.to_numpy()
    for head, n in zip(heads, counts):
        words = which[at:at + n]
        at += n
        own = size[words]
        upto = np.cumsum(own)
        where = np.repeat(ends[words] - upto, own) + np.arange(upto[-1] if n else 0)
        out.append(np.concatenate([head, ids[where]]))
    return out


def _encode_block(texts: pa.Array, path: str) -> list[np.ndarray]:
    gaps = pc.match_substring_regex(texts, GAP)
    if pc.any(gaps).as_py():
        pieces = pa.array([CUT.split(t) for t in texts.to_pylist()], pa.large_list(pa.large_string()))
    else:
        pieces = pc.split_pattern(texts, " ")
    offsets = pieces.offsets.to_numpy()
    flat = pieces.values
    rest = np.ones(len(flat), bool)
    rest[offsets[:-1]] = False
    first = flat.take(pa.array(offsets[:-1])).to_pylist()
    return _gather(first, flat.filter(pa.array(rest)), np.diff(offsets) - 1, path)


def blocks(batch: pa.RecordBatch, text: str, size: int = BLOCK_BYTES) -> Iterator[pa.RecordBatch]:
    """Slices of a batch with about ``size`` bytes of text each, one row at least."""
    upto = np.cumsum(pc.fill_null(pc.binary_length(batch.column(text)), 0).to_numpy())
    at = 0
    while at < batch.num_rows:
        done = upto[at - 1] if at else 0
        end = max(at + 1, int(np.searchsorted(upto, done + size)))
        yield batch.slice(at, end - at)
        at = end


def token_ids(texts: pa.Array, path: str) -> list[np.ndarray]:
    """Token ids (uint32) of each text; a null text is empty."""
    filled = pc.fill_null(texts.cast(pa.large_string()), "")
    return _encode_block(filled, path) if len(filled) else []
