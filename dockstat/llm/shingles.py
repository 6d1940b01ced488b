"""Sets of hashed word shingles, worked out a block of texts at a time."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

MIX = np.uint64(0x9E3779B97F4A7C15)
UPPER = bytes(range(65, 91))
BLANKS = b"\t\n\x0b\x0c\r"
PLAIN = bytes.maketrans(UPPER + BLANKS, UPPER.lower() + b" " * len(BLANKS))


def scramble(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly (the finalising steps of splitmix64)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _fold(words: np.ndarray) -> np.ndarray:
    """One hash for each row of word hashes; order matters."""
    out = np.full(words.shape[0], np.uint64(words.shape[1]))
    for column in words.T:
        out = scramble(out * MIX + column)
    return out


def _plain(texts: pa.Array) -> pa.Array:
    """The texts with A-Z in lower case and every ASCII white space as a space."""
    _, offsets, data = texts.buffers()
    plain = pa.py_buffer((data.to_pybytes() if data else b"").translate(PLAIN))
    return pa.Array.from_buffers(texts.type, len(texts), [None, offsets, plain], offset=texts.offset)


def shingle_sets(texts: pa.Array, width: int) -> Iterator[np.ndarray]:
    """Each text's distinct shingle hashes (int64), ascending.

    Words are runs of characters other than ASCII white space, with A-Z in lower
    case. A text with fewer than ``width`` words has one shingle of all of them;
    a null text or one without words has none.
    """
    words = pc.split_pattern(_plain(pc.fill_null(texts.cast(pa.large_string()), "")), " ")
    coded = words.values.dictionary_encode()
    names = coded.dictionary.to_pylist()
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, names), np.uint64, len(names))
    flat = hashes[coded.indices.to_numpy()] if names else np.empty(0, np.uint64)
    real = np.array([bool(n) for n in names])[coded.indices.to_numpy()] if names else np.empty(0, bool)
    offsets = words.offsets.to_numpy()
    for a, b in zip(offsets, offsets[1:]):
        own = flat[a:b][real[a:b]]
        if len(own):
            rows = np.lib.stride_tricks.sliding_window_view(own, min(width, len(own)))
            yield np.unique(_fold(rows).view(np.int64))
        else:
            yield np.empty(0, np.int64)
