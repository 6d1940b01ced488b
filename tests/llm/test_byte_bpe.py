"""Byte-level BPE: equal to the plain library, and back to the same bytes."""

import base64
import os
import random

import numpy as np
import pytest
import regex

from dockstat.llm.byte_bpe import SPLIT, decode, decode_ids, encode, encode_texts
from dockstat.llm.tokens import tokenizer_path


@pytest.fixture(scope="module")
def ranks() -> str:
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR is not set")
    return tokenizer_path("byte_bpe_multi_50k.tiktoken")


def merged_by_hand(text: str, path: str) -> list[int]:
    """Lowest rank first within every match of the pattern, as the format defines it."""
    with open(path, "rb") as lines:
        table = {base64.b64decode(a): int(b) for a, b in map(bytes.split, lines)}
    out = []
    for match in regex.findall(SPLIT, text):
        parts = [bytes([b]) for b in match.encode()]
        while len(parts) > 1:
            rank, at = min((table.get(a + b, 1 << 30), i) for i, (a, b) in enumerate(zip(parts, parts[1:])))
            if rank == 1 << 30:
                break
            parts[at:at + 2] = [parts[at] + parts[at + 1]]
        out += [table[p] for p in parts]
    return out


TEXTS = ["It's 42 o'clock,  don't wait\n\n  for <|endoftext|>!", "Zürich 東京タワー ١٢٣ 🙂🙂", " ", "\t \n", "a\xa0　b  "]


def test_ids_equal_merging_by_hand(ranks):
    for text in TEXTS:
        assert encode(text, ranks).tolist() == merged_by_hand(text, ranks)


def test_splitting_long_texts_changes_nothing(ranks):
    draw = random.Random(5)
    for _ in range(300):
        text = "".join(draw.choice("ab é1٣'s.-  \n\t　語") for _ in range(80))
        whole = encode(text, ranks).tolist()
        assert all(encode(text, ranks, part).tolist() == whole for part in (1, 7, 30)), repr(text)


def test_very_long_runs(ranks):
    blank = " " * 1_000_000
    for text in (blank, "x" + blank + "y", blank + "\n\ny", "語" * 300_000):
        assert decode(encode(text, ranks).tobytes(), ranks).decode() == text
    short = "x" + " " * 5000 + "\ty"
    assert encode(short, ranks).tolist() == merged_by_hand(short, ranks)


def test_tables_with_odd_rows(spark, ranks):
    rows = [(1, None, "kept"), (2, "", "kept"), (None, "a b", None), (3, "a b", "x"), (3, "a b", "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, ids string")
    coded = decode_ids(encode_texts(docs, ranks), ranks)
    assert coded.columns == ["doc_id", "text", "ids", "decoded"]
    got = {(r.doc_id, r.text): (len(np.frombuffer(r.ids, "<u4")), bytes(r.decoded)) for r in coded.collect()}
    assert got == {(1, None): (0, b""), (2, ""): (0, b""), (None, "a b"): (2, b"a b"), (3, "a b"): (2, b"a b")}
    assert coded.count() == 5
    assert encode_texts(docs.limit(0), ranks).count() == 0


def test_ids_cut_within_a_character(spark, ranks):
    ids = encode("🙂", ranks)[:1].tobytes()
    row = decode_ids(spark.createDataFrame([(ids,), (None,)], "ids binary"), ranks).orderBy("ids").collect()
    assert row[0].decoded is None and "🙂".encode().startswith(bytes(row[1].decoded))
