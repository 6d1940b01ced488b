"""Block-wise ids equal whole-text ids; packing and files keep every token."""

from __future__ import annotations

import os
import random
import zlib
from functools import cache

import numpy as np
import pyarrow as pa
import pytest

from dockstat.llm.packing import best_fit, improve, pack, token_pieces
from dockstat.llm.token_files import read_tokens, train_dictionary, write_token_files
from dockstat.llm.tokens import token_ids, tokenizer_path
from dockstat.session import run_folder

TEXTS = [
    None, "", " ", "  ", "a", " a", "a ", "a  b", "a   b c", "it's  we'll\n\n x \n y", "tab\t \tq   z",
    "é   ü <|endoftext|> 日本語 😀 x\x1c \x1cy", "word " * 300, "x" * 5000, "\n a\n b \u0085 c",
    "plain words, with 12 numbers and (marks)!", "NUL\x00 inside \x00 here",
]


@pytest.fixture(scope="module", autouse=True)
def _needs_tokenizer():
    if not os.environ.get("TOKENIZER_DIR"):
        pytest.skip("TOKENIZER_DIR is not set")


@cache
def _tokenizer():
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(tokenizer_path())
    tokenizer.encode_special_tokens = True
    return tokenizer


def _whole(text: str | None) -> list[int]:
    return _tokenizer().encode(text or "", add_special_tokens=False).ids


def _crc(ids) -> int:
    return zlib.crc32(np.array(ids, "<u4"))


def test_ids_equal_whole_text_encoding():
    rnd = random.Random(1)
    alphabet = ["a", "B", "é", "1", ".", ",", "'s", " ", "  ", "\n", "\t", " ", "ing", "日"]
    texts = TEXTS + ["".join(rnd.choices(alphabet, k=rnd.randrange(60))) for _ in range(300)]
    plain = ["several plain words", "", None, "with no wide gaps"]
    for group in (texts, plain):
        for text, ids in zip(group, token_ids(pa.array(group, pa.string()), tokenizer_path())):
            assert ids.tolist() == _whole(text), repr(text)


def _docs(spark):
    rows = [(i, t, "x") for i, t in enumerate(TEXTS)] + [(3, "word " * 5000, "x"), (3, "a", "x"), (None, "b", "x")]
    return spark.createDataFrame(rows, "doc_id long, text string, offset string"), rows


def test_packed_pieces_fill_sequences_without_gaps(spark):
    df, rows = _docs(spark)
    got = pack(token_pieces(df, tokenizer_path(), 64), 64).collect()
    assert sum(r.length for r in got) == sum(len(_whole(t)) + 1 for _, t, _ in rows)
    ids = _whole("word " * 5000) + [0]
    own = {r.piece: r for r in got if r.doc_id == 3 and r.ids_crc32 == _crc(ids[r.start:r.start + r.length])}
    assert len(own) == -(-len(ids) // 64) and all(r.length == 64 for k, r in own.items() if k)
    sequences = {}
    for r in got:
        sequences.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for places in sequences.values():
        places.sort()
        assert [o for o, _ in places] == [0, *np.cumsum([n for _, n in places])[:-1].tolist()]
        assert sum(n for _, n in places) <= 64
    assert pack(token_pieces(df.limit(0), tokenizer_path(), 64), 64).count() == 0


def test_local_search_empties_bins():
    # Best fit opens three bins here; exchanging pieces leaves two.
    lengths, bins = [6, 4, 4, 3, 3], [[0], [1, 2], [3, 4]]
    assert len(improve(bins, lengths, 10)) == 2
    rnd = random.Random(3)
    lengths = [rnd.randint(1, 100) for _ in range(500)]
    before = best_fit(lengths, 100)
    after = improve([list(b) for b in before], lengths, 100)
    assert sorted(i for b in after for i in b) == list(range(500)) and len(after) <= len(before)
    assert all(sum(lengths[i] for i in b) <= 100 for b in after)


def test_files_round_trip(spark):
    df, rows = _docs(spark)
    dictionary, folder = train_dictionary(df, tokenizer_path()), run_folder(spark, "test_tokens")
    write_token_files(df, folder, tokenizer_path(), dictionary)
    got = read_tokens(spark, folder, dictionary).orderBy("start").collect()
    assert sorted(r.ids_crc32 for r in got) == sorted(_crc(_whole(t) + [0]) for _, t, _ in rows)
    assert [r.doc_id for r in got[1:]] == sorted(i for i, _, _ in rows if i is not None)
    assert [r.start for r in got] == [0, *np.cumsum([r.n_tokens for r in got])[:-1].tolist()]
    some = read_tokens(spark, folder, dictionary, first=5, last=6).collect()
    assert {(r.doc_id, r.start) for r in some} == {(r.doc_id, r.start) for r in got if r.doc_id in (5, 6)}
    with pytest.raises(Exception, match="dictionary"):
        read_tokens(spark, folder, b"another").collect()


def test_empty_table_writes_no_documents(spark):
    df, folder = _docs(spark)[0].limit(0), run_folder(spark, "test_tokens")
    dictionary = train_dictionary(df, tokenizer_path())
    write_token_files(df, folder, tokenizer_path(), dictionary)
    assert read_tokens(spark, folder, dictionary).count() == 0
