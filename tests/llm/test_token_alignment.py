"""Alignment of two tokenizers against plain loops over whole texts."""

import os
import random
from collections import Counter

import numpy as np
import pytest

from dockstat.llm import token_alignment as TA
from dockstat.llm.tokens import tokenizer_path


@pytest.fixture(scope="module")
def paths() -> tuple[str, str]:
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR is not set")
    return tokenizer_path("byte_bpe_50k.json"), tokenizer_path("piece_bpe_32k.model")


def by_loops(texts: list, paths) -> list[tuple]:
    """The whole report from whole texts, one token at a time."""
    def tokens(text, encoder):
        encode, table = encoder
        ids = encode([text])[0]
        return ids, [table[i] for i in ids]

    groups = []
    for text in texts:
        own = []
        if text:
            (a, bytes_a), (b, bytes_b) = tokens(text, TA._byte_level(paths[0])), tokens(text, TA._pieces(paths[1]))
            if b"".join(bytes_a) == b"".join(bytes_b) == (" " + text).encode():
                i = j = at_a = at_b = 0
                left, right = [], []
                while i < len(a) or j < len(b):
                    if at_a <= at_b and i < len(a):
                        at_a += len(bytes_a[i])
                        left.append(a[i])
                        i += 1
                    else:
                        at_b += len(bytes_b[j])
                        right.append(b[j])
                        j += 1
                    if at_a == at_b:
                        own.append((left, right))
                        left, right = [], []
        groups.append(own)
    links = [[(a, b) for left, right in own for a in left for b in right] for own in groups]
    counts = Counter(pair for own in links for pair in set(own))
    highest = Counter()
    for (a, _), n in counts.items():
        highest[a] = max(highest[a], n)
    return [(sum(len(g[0]) for g in own), sum(len(g[1]) for g in own), len(own), len(link),
             sum(counts[p] == highest[p[0]] for p in link), sum(counts[p] for p in link),
             ";".join(f"{','.join(map(str, a))}|{','.join(map(str, b))}" for a, b in own))
            for own, link in zip(groups, links)]


ODD = [None, "", " ", "  ", "a", " a", "a ", "a  b", "a\n b", "\n\na  \tb", "x▁y", "a ́b", "<s> hi <|endoftext|>",
       "Zürich 東京 🙂🙂\x00\x1c \x1cz", "a\xa0 b　", "same words same words", "same words same words", "h" * 3000,
       " " * 500 + "x", "\r\n\r\n  \r\n"]


@pytest.mark.parametrize("block_bytes", [1 << 20, 400])
def test_equals_loops_over_whole_texts(spark, paths, block_bytes):
    draw = random.Random(3)
    drawn = ["".join(draw.choice(["the ", "ing", " ", "é", "\n", "Wort ", "x", "12", ", "]) for _ in range(40)) for _ in range(60)]
    texts = ODD + drawn
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, groups string")
    got = {r.doc_id: tuple(r)[1:] for r in TA.align_tokens(docs, *paths, block_bytes=block_bytes, fan=3).collect()}
    for i, want in enumerate(by_loops(texts, paths)):
        assert got[i] == want, repr(texts[i])


def test_empty_tables_and_rows_without_tokens(spark, paths):
    docs = spark.createDataFrame([(None, None), (1, "")], "doc_id long, text string")
    assert [tuple(r)[1:] for r in TA.align_tokens(docs, *paths).collect()] == [(0,) * 6 + ("",)] * 2
    assert TA.align_tokens(docs.limit(0), *paths).count() == 0


def test_report_comes_from_kept_ids_not_from_texts(spark, paths, tmp_path):
    texts = ["the same words", "the other words", None, "the same words"]
    folder = str(tmp_path / "documents")
    spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").write.parquet(folder)
    aligned = TA.align_tokens(spark.read.parquet(folder), *paths)
    assert aligned.inputFiles() == []  # texts were encoded once, before
    assert [tuple(r)[1:] for r in aligned.orderBy("doc_id").collect()] == by_loops(texts, paths)


def test_hash_numbers_keys_without_gaps():
    keys = np.unique(np.random.default_rng(0).integers(0, 1 << 47, 50_000))
    levels = TA.minimal_hash(keys)
    assert sorted(TA.hash_index(keys, levels)) == list(range(len(keys)))
    assert sum(map(len, levels)) < 6 * len(keys)  # bits
