"""How two tokenizers cut the same texts, and which of their tokens go together.

Byte offsets where tokens of both end cut a text into groups. Each token of the
first tokenizer is linked to each token of the second in its group, and a pair
of ids counts in how many documents of the corpus it is linked.

1. Documents are dealt into blocks of bounded size. Each block is encoded and
   aligned once, then kept as ids in place of text. It yields its distinct id pairs
   with their numbers of documents.
2. The distinct pairs of a range of ids get a minimal perfect hash: levels of bit
   arrays in which each pair has a slot of its own, numbered without gaps. Counts
   then are dense vectors indexed by hash. Those of the blocks are summed as a
   tree, and the pair stored at each slot verifies every lookup.
3. Each block gets the counts of its own pairs to look up the links of its
   documents.

What a task holds is bounded by a block or by the vocabularies, never by the
corpus, and nothing is sent to all tasks. Neither tokenizer merges across a
single space between visible characters, so each distinct word of a block is
encoded and aligned once.
"""

from __future__ import annotations

import os
import re
from dataclasses import dataclass
from functools import lru_cache
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dockstat.llm.shingles import scramble
from dockstat.session import checkpoint_root, stored

BLOCK_BYTES = 5 << 20  # text aligned together
ROW_BYTES = 100  # what a document counts for beside its text
SHARE = 8  # bits of a first id that tell the pairs of one range apart
FAN = 512  # vectors summed at once
PAIRS = 4_000_000  # links of documents counted together
CUT = re.compile(r"(?<=[^ ]) (?=\S)")
# Texts without these can be cut at every space.
GAP = r"^ | [\s\v\x{1c}-\x{1f}\x{85}\p{Z}]| $"
LINE = 50  # words encoded as one text
LINES = 256  # texts encoded in one call
COUNTS = ("n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum")


@lru_cache(maxsize=2)
def _byte_level(path: str):
    """Encoder of lines, and the bytes of each id, of a byte-level vocabulary file."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    from tokenizers import Tokenizer, decoders

    tokenizer = Tokenizer.from_file(path)
    tokenizer.encode_special_tokens = True  # their strings in a text are ordinary text
    # Visible bytes stand for themselves, the others for the characters from U+0100 on, in order.
    visible = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in visible]
    byte = {chr(b): b for b in visible} | {chr(256 + i): b for i, b in enumerate(hidden)}
    special = {t.content for t in tokenizer.get_added_tokens_decoder().values()}
    table = {i: t.encode() if t in special else bytes(map(byte.__getitem__, t))
             for t, i in tokenizer.get_vocab().items()}
    return (lambda lines: [e.ids for e in tokenizer.encode_batch_fast([" " + x for x in lines],
                                                                      add_special_tokens=False)]), table


@lru_cache(maxsize=2)
def _pieces(path: str):
    """Encoder of lines, and the bytes of each id, of a model of text pieces that adds a space in front."""
    from sentencepiece import SentencePieceProcessor

    model = SentencePieceProcessor(model_file=path)
    table = {i: bytes([int(model.id_to_piece(i)[3:5], 16)]) if model.is_byte(i)
             else model.id_to_piece(i).replace("▁", " ").encode() for i in range(model.get_piece_size())}
    return lambda lines: model.encode(lines, num_threads=1), table


def _lines(words: list[str]) -> np.ndarray:
    """Edges of the runs of words that are encoded as one text each.

    Words that start and end visibly share a line; each other word has its own.
    """
    alone = np.flatnonzero([not w or w[0].isspace() or w[-1] == " " for w in words])
    return np.unique(np.concatenate([np.arange(0, len(words), LINE), alone, alone + 1, [len(words)]]))


def _encode_words(words: list[str], edges: np.ndarray, encoder) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Ids of `` word`` for each word, their widths in bytes, and the words whose bytes don't come back."""
    encode, table = encoder
    spelled = pa.array([table.get(i, b"") for i in range(max(table) + 1)], pa.binary())
    ids, bad = [np.empty(0, np.int64)], np.zeros(len(words), bool)
    for first in range(0, len(edges) - 1, LINES):
        some = list(pairwise(edges[first:first + LINES + 1].tolist()))
        lines = [" ".join(words[a:b]) for a, b in some]
        coded = encode(lines)
        flat = np.fromiter(chain.from_iterable(coded), np.int64)
        upto = np.cumsum([0, *map(len, coded)])
        back = pc.binary_join(pa.ListArray.from_arrays(pa.array(upto, pa.int32()), spelled.take(pa.array(flat))), b"")
        wrong = pc.not_equal(back, pa.array([f" {x}".encode() for x in lines], pa.binary()))
        done = 0
        for line in np.flatnonzero(wrong.to_numpy(zero_copy_only=False)):
            ids.append(flat[upto[done]:upto[line]])
            done = line + 1
            at, end = some[line]
            for i, alone in zip(range(at, end), encode(words[at:end])):
                bad[i] = b"".join(map(table.__getitem__, alone)) != (" " + words[i]).encode()
                ids.append(np.array([] if bad[i] else alone, np.int64))
        ids.append(flat[upto[done]:])
    flat = np.concatenate(ids)
    return flat, pc.binary_length(spelled).to_numpy()[flat], bad


def _joined(values: pa.Array, starts: np.ndarray, separator: str) -> pa.Array:
    """Values as text, joined within runs that begin at ``starts`` (with the end at last)."""
    runs = pa.ListArray.from_arrays(pa.array(starts, pa.int32()), values.cast(pa.string()))
    return pc.binary_join(runs, separator)


def _spread(first: np.ndarray, size: np.ndarray) -> np.ndarray:
    """The numbers first[i], first[i] + 1, ... (size[i] of them) for each i, end to end."""
    upto = np.cumsum(size)
    return np.repeat(first - upto + size, size) + np.arange(upto[-1] if len(upto) else 0)


def _distinct(values: np.ndarray) -> np.ndarray:
    """Distinct values, ascending; sorting beats numpy's hashing where few repeat."""
    values = np.sort(values)
    return values[np.diff(values, prepend=-1) != 0]


def _edges(sizes: np.ndarray) -> np.ndarray:
    """Where runs of these sizes begin; the end at last."""
    return np.concatenate([[0], np.cumsum(sizes)])


def _sums(values: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Sums of the runs that begin at ``starts`` (with the end at last)."""
    upto = _edges(values)
    return upto[starts[1:]] - upto[starts[:-1]]


@dataclass
class Block:
    """Texts as words, with the ids of each distinct word and how they group."""

    words: np.ndarray  # word of each place of the texts
    texts: np.ndarray  # where each text's places begin; the end at last
    valid: np.ndarray  # texts that both tokenizers give back
    groups: np.ndarray  # number of groups of each word
    a: np.ndarray  # ids of the first tokenizer, all words in a row ...
    b: np.ndarray  # ... and of the second
    size_a: np.ndarray  # how many of them each group has
    size_b: np.ndarray


@dataclass
class Links:
    """Which ids are linked in the words of a block."""

    pairs: np.ndarray  # distinct id pairs of the block, ascending
    pair: np.ndarray  # linked pair (its place in ``pairs``) ...
    times: np.ndarray  # ... and how often it is linked
    words: np.ndarray  # where each word's linked pairs begin; the end at last


def align(texts: pa.Array, first: str, second: str) -> Block:
    """Align a block of texts, cut by the vocabularies at the paths ``first`` and ``second``."""
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    gaps = pc.match_substring_regex(texts, GAP).to_pylist()
    cut = [CUT.split(t) if gap else t.split(" ") for t, gap in zip(texts.to_pylist(), gaps)]
    starts = _edges(np.fromiter(map(len, cut), np.int64))
    coded = pa.array(chain.from_iterable(cut), pa.large_string()).dictionary_encode()
    places, words = coded.indices.to_numpy().astype(np.int64), coded.dictionary.to_pylist()

    edges = _lines(words)
    a, wide_a, bad_a = _encode_words(words, edges, _byte_level(first))
    b, wide_b, bad_b = _encode_words(words, edges, _pieces(second))
    length = pc.binary_length(coded.dictionary).to_numpy().astype(np.int64) + 1
    bad = bad_a | bad_b

    def placed(ids, wide, own_bad):
        """Tokens of good words with the offsets where they end, all words in a row."""
        held = np.where(own_bad, 0, length)
        word = np.searchsorted(np.cumsum(held), np.cumsum(wide), "left")
        ends = np.cumsum(wide) + (np.cumsum(length) - np.cumsum(held))[word]
        good = ~bad[word]
        return ids[good], ends[good]

    a, ends_a = placed(a, wide_a, bad_a)
    b, ends_b = placed(b, wide_b, bad_b)
    common = np.intersect1d(ends_a, ends_b, assume_unique=True)
    valid = (_sums(bad[places].astype(np.int64), starts) == 0) & (pc.binary_length(texts).to_numpy() > 0)
    return Block(places, starts, valid, np.diff(np.searchsorted(common, np.cumsum(length), "right"), prepend=0), a, b,
                 np.diff(np.searchsorted(ends_a, common, "right"), prepend=0),
                 np.diff(np.searchsorted(ends_b, common, "right"), prepend=0))


def pack(block: Block, doc_id: pa.Array) -> bytes:
    """A block and the ids of its documents as compressed bytes."""
    columns = {name: pa.array(values if values.dtype == bool else values.astype(np.int32))
               for name, values in vars(block).items()} | {"doc_id": doc_id}
    table = pa.table({name: pa.LargeListArray.from_arrays([0, len(own)], own) for name, own in columns.items()})
    sink = pa.BufferOutputStream()
    with pa.ipc.new_stream(sink, table.schema, options=pa.ipc.IpcWriteOptions(compression="zstd")) as out:
        out.write_table(table)
    return sink.getvalue().to_pybytes()


def unpack(packed: bytes) -> tuple[Block, pa.Array]:
    """What ``pack`` was given."""
    table = pa.ipc.open_stream(packed).read_all()
    columns = {name: table[name].combine_chunks().flatten() for name in table.column_names}
    doc_id, valid = columns.pop("doc_id"), columns.pop("valid").to_numpy(zero_copy_only=False)
    return Block(valid=valid, **{name: values.to_numpy().astype(np.int64) for name, values in columns.items()}), doc_id


def link(block: Block) -> Links:
    """Link the ids of each group."""
    numbers = np.arange(len(block.size_a))
    # Equal ids within a group are linked alike, so each is paired once with its number of times.
    own_a, times_a = np.unique(np.repeat(numbers, block.size_a) << 32 | block.a, return_counts=True)
    own_b, times_b = np.unique(np.repeat(numbers, block.size_b) << 32 | block.b, return_counts=True)
    held_b = np.bincount(own_b >> 32, minlength=len(numbers))
    left = np.repeat(np.arange(len(own_a)), held_b[own_a >> 32])
    right = _spread((np.cumsum(held_b) - held_b)[own_a >> 32], held_b[own_a >> 32])
    linked = (own_a[left] & 0xFFFFFFFF) << 32 | (own_b[right] & 0xFFFFFFFF)
    pairs, pair = np.unique(linked, return_inverse=True)
    return Links(pairs, pair, times_a[left] * times_b[right],
                 np.searchsorted(own_a[left] >> 32, _edges(block.groups)))


def documents_per_pair(block: Block, links: Links) -> np.ndarray:
    """In how many texts of the block each of its pairs is linked."""
    out = np.zeros(len(links.pairs), np.int64)
    held = np.diff(links.words)
    upto = _edges(held[block.words])[block.texts]
    at = 0
    while at < len(block.valid):
        end = max(at + 1, int(np.searchsorted(upto, upto[at] + PAIRS, "right")) - 1)
        text = np.repeat(np.arange(at, end), np.diff(block.texts[at:end + 1]))
        both = text << 32 | block.words[block.texts[at]:block.texts[end]]
        both = _distinct(both[block.valid[text]])  # each word once per text
        word = both & 0xFFFFFFFF
        pair = links.pair[_spread(links.words[word], held[word])]
        once = _distinct(np.repeat(both >> 32, held[word]) << 32 | pair)
        out += np.bincount(once & 0xFFFFFFFF, minlength=len(out))
        at = end
    return out


def written_groups(block: Block) -> pa.Array:
    """The groups of each word, written out."""
    a = _joined(pa.array(block.a), _edges(block.size_a), ",")
    b = _joined(pa.array(block.b), _edges(block.size_b), ",")
    return _joined(pc.binary_join_element_wise(a, b, "|"), _edges(block.groups), ";")


def minimal_hash(keys: np.ndarray) -> list[np.ndarray]:
    """Bit arrays that give each of the distinct keys a number of its own below their count.

    Keys that are alone in their slot of a level are settled there; the others go on.
    """
    levels = []
    while len(keys):
        slot = _slot(keys, len(levels), 2 * len(keys) + 1)
        bits = np.bincount(slot, minlength=2 * len(keys) + 1) == 1
        levels.append(bits)
        keys = keys[~bits[slot]]
    return levels


def _slot(keys: np.ndarray, level: int, size: int) -> np.ndarray:
    mixed = scramble(keys.astype(np.uint64) + scramble(np.array([level + 1], np.uint64)))
    return (mixed % np.uint64(size)).astype(np.int64)


def hash_index(keys: np.ndarray, levels: list[np.ndarray]) -> np.ndarray:
    """The number of each key, or -1 where no level settles it; other keys may get any number."""
    out, rest, before = np.full(len(keys), -1), np.arange(len(keys)), 0
    for level, bits in enumerate(levels):
        slot = _slot(keys[rest], level, len(bits))
        hit = bits[slot]
        out[rest[hit]] = before + np.cumsum(bits)[slot[hit]] - 1
        before += int(bits.sum())
        rest = rest[~hit]
    return out


def _unpacked(row: dict) -> tuple[np.ndarray, list[np.ndarray]]:
    """Stored keys by number, and the levels of their hash."""
    bits = [np.unpackbits(np.frombuffer(b, np.uint8), count=n).astype(bool)
            for b, n in zip(row["levels"], row["widths"])]
    return np.array(row["keys"], np.int64), bits


def _hash_table(table: pa.Table) -> pa.Table:
    """One row that holds the hash of a range's distinct keys, and the keys by number."""
    keys = table["key"].to_numpy()
    levels = minimal_hash(keys)
    by_number = np.empty_like(keys)
    by_number[hash_index(keys, levels)] = keys
    return pa.Table.from_pylist([{
        "share": table["share"][0].as_py(), "keys": by_number,
        "levels": [np.packbits(b).tobytes() for b in levels], "widths": [len(b) for b in levels]}])


def _verified(keys: np.ndarray, row: dict) -> np.ndarray:
    stored, levels = _unpacked(row)
    index = hash_index(keys, levels)
    if (index < 0).any() or (stored[index] != keys).any():
        raise ValueError("an id pair is missing from the hash table of its range")
    return index


def _flat(column: pa.ChunkedArray) -> np.ndarray:
    """All values of a column of lists."""
    return column.combine_chunks().flatten().to_numpy()


def _dense(key: tuple, tallies: pa.Table, hashes: pa.Table) -> pa.Table:
    """Counts of a range's pairs over some blocks as one dense vector."""
    row = hashes.to_pylist()[0]
    index = _verified(_flat(tallies["pairs"]), row)
    vector = np.bincount(index, weights=_flat(tallies["documents"]), minlength=len(row["keys"]))
    return pa.table({"share": [key[0].as_py()], "part": [key[1].as_py()], "vector": [vector.astype(np.int64)]})


def _add(key: tuple, table: pa.Table) -> pa.Table:
    vectors = table["vector"].combine_chunks()
    total = vectors.flatten().to_numpy().reshape(len(vectors), -1).sum(axis=0)
    return pa.table({"share": [key[0].as_py()], "part": [key[1].as_py()], "vector": [total]})


def _look_up(tallies: pa.Table, counted: pa.Table) -> pa.Table:
    """Corpus counts of some blocks' pairs, and the highest count of each pair's first id."""
    row = counted.to_pylist()[0]
    stored, vector = np.array(row["keys"], np.int64), np.array(row["vector"], np.int64)
    highest = np.zeros(1 << SHARE, np.int64)
    np.maximum.at(highest, stored >> 32 & (1 << SHARE) - 1, vector)
    pairs = _flat(tallies["pairs"])
    counts = vector[_verified(pairs, row)]
    best = highest[pairs >> 32 & (1 << SHARE) - 1]
    offsets = tallies["pairs"].combine_chunks().offsets
    offsets = pc.subtract(offsets, offsets[0])
    return pa.table({"block": tallies["block"], "pairs": tallies["pairs"],
                     "counts": pa.ListArray.from_arrays(offsets, pa.array(counts)),
                     "best": pa.ListArray.from_arrays(offsets, pa.array(best))})


def aligned_blocks(blocks: DataFrame, first: str, second: str) -> tuple[DataFrame, DataFrame]:
    """Align all texts. Returns ``block`` and ``packed``, and the tallies of each block.

    A tally has a block's distinct pairs in one range of first ids (``share``), with
    their numbers of documents.
    """

    def aligned(table: pa.Table) -> pa.Table:
        block = align(table["text"].combine_chunks(), first, second)
        links = link(block)
        documents = documents_per_pair(block, links)
        pairs, documents = links.pairs[documents > 0], documents[documents > 0]
        shares, at = np.unique(pairs >> (32 + SHARE), return_index=True)
        at = pa.array(np.append(at, len(pairs)), pa.int32())
        number = table["block"][0].as_py()
        tallies = pa.table({
            "block": pa.array([number] * len(shares), pa.int64()), "share": shares,
            "pairs": pa.ListArray.from_arrays(at, pa.array(pairs)),
            "documents": pa.ListArray.from_arrays(at, pa.array(documents))})
        packed = pa.table({"block": [number], "packed": [pack(block, table["doc_id"].combine_chunks())]})
        return pa.concat_tables([tallies, packed], promote_options="default")

    both = stored(blocks.groupBy("block").applyInArrow(
        aligned, "block long, share long, pairs array<long>, documents array<long>, packed binary"))
    packed = F.col("packed").isNotNull()
    return both.where(packed).select("block", "packed"), both.where(~packed).drop("packed").checkpoint()


def pair_counts(tallies: DataFrame, fan: int = FAN) -> DataFrame:
    """``block``, ``pairs``, ``counts`` and ``best`` for the pairs of each block and range of first ids."""
    tallies = tallies.withColumn("part", F.floor(F.col("block") / fan))
    hashes = tallies.select("share", F.explode("pairs").alias("key")).distinct().groupBy("share").applyInArrow(
        _hash_table, "share long, keys array<long>, levels array<binary>, widths array<long>").checkpoint()
    parts = tallies.select("share", "part").distinct().toDF("share", "part")  # columns of their own
    vector = "share long, part long, vector array<long>"
    sums = tallies.groupBy("share", "part").cogroup(
        hashes.join(parts, "share").groupBy("share", "part")).applyInArrow(_dense, vector)
    last = tallies.agg(F.max("part")).first()[0] or 0
    while last:
        last //= fan
        sums = sums.withColumn("part", F.floor(F.col("part") / fan)).groupBy("share", "part").applyInArrow(_add, vector)
    counted = hashes.join(sums.drop("part"), "share").checkpoint()
    return tallies.groupBy("share", "part").cogroup(
        counted.join(parts, "share").groupBy("share", "part")).applyInArrow(
        _look_up, "block long, pairs array<long>, counts array<long>, best array<long>")


def align_tokens(docs: DataFrame, first: str, second: str, doc_id: str = "doc_id", text: str = "text",
                 block_bytes: int = BLOCK_BYTES, fan: int = FAN) -> DataFrame:
    """How the tokenizers at the paths ``first`` and ``second`` align on every document.

    ``first`` is a byte-level vocabulary, ``second`` a model of pieces that puts a
    space before a text; the first one gets that space too. Returns doc_id, n_a and n_b
    (tokens), n_groups, n_links, n_best (links whose count is the highest of their
    first id), count_sum (over links) and ``groups``, written as
    ``a1,a2|b1;a3|b2,b3``. Texts that are null, empty or not given back by both
    tokenizers have no tokens: zeros and an empty string. Each row is a document,
    repeated ones too; other columns are ignored.
    """
    checkpoint_root(docs.sparkSession)
    narrow = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))
    total = narrow.agg(F.sum(F.coalesce(F.octet_length("text"), F.lit(0)) + ROW_BYTES)).first()[0] or 0
    number = F.pmod(F.xxhash64("doc_id", "text"), F.lit(total // block_bytes + 1))
    blocks = narrow.withColumn("block", number)

    def report(table: pa.Table, known: pa.Table) -> pa.Table:
        block, doc_ids = unpack(table["packed"][0].as_py())
        links = link(block)
        counts, best = np.zeros(len(links.pairs), np.int64), np.full(len(links.pairs), -1)
        if known.num_rows:
            at = np.searchsorted(links.pairs, _flat(known["pairs"]))
            counts[at], best[at] = _flat(known["counts"]), _flat(known["best"])
        groups = _edges(block.groups)
        by_word = {
            "n_a": _sums(block.size_a, groups), "n_b": _sums(block.size_b, groups), "n_groups": block.groups,
            "n_links": _sums(links.times, links.words),
            "n_best": _sums(links.times * (counts == best)[links.pair], links.words),
            "count_sum": _sums(links.times * counts[links.pair], links.words)}
        columns = {name: _sums(by_word[name][block.words], block.texts) * block.valid for name in COUNTS}
        written = _joined(written_groups(block).take(pa.array(block.words)), block.texts, ";")
        return pa.table({"doc_id": doc_ids, **columns, "groups": pc.if_else(pa.array(block.valid), written, "")})

    kind = narrow.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {kind}, {', '.join(f'{c} long' for c in COUNTS)}, groups string"
    packed, tallies = aligned_blocks(blocks, first, second)
    return packed.groupBy("block").cogroup(pair_counts(tallies, fan).groupBy("block")).applyInArrow(report, schema)
