"""Packing in fewest sequences, in order, with copies apart."""

import random
from itertools import product

import pytest

import corpus_pipeline
from dockstat.llm.packing import best_fit, improve, keep_apart, pack
from dockstat.session import run_folder


def fewest_bins(lengths: list[int], capacity: int) -> int:
    """By trying every assignment."""
    for n in range(1, len(lengths) + 1):
        for places in product(range(n), repeat=len(lengths)):
            if all(sum(x for x, p in zip(lengths, places) if p == k) <= capacity for k in range(n)):
                return n
    return 0


def test_search_finds_the_fewest_bins_of_small_sets():
    draw, extra = random.Random(1), 0
    for _ in range(60):
        lengths = [draw.randint(1, 10) for _ in range(7)]
        extra += len(improve(best_fit(lengths, 10), lengths, 10)) - fewest_bins(lengths, 10)
    assert extra <= 1  # local search may miss one in a while


def test_search_goes_on_while_exchanges_help():
    draw = random.Random(2)
    lengths = [draw.choice([600, 700, 800]) for _ in range(4000)]
    before = best_fit(lengths, 2048)
    after = improve([list(b) for b in before], lengths, 2048)
    assert sorted(i for b in after for i in b) == list(range(4000))
    assert all(sum(lengths[i] for i in b) <= 2048 for b in after)
    assert len(after) < 0.97 * len(before)


def test_copies_go_to_different_bins():
    draw = random.Random(3)
    lengths = [draw.randint(1, 60) for _ in range(300)]
    owners = [i % 120 for i in range(300)]
    apart = keep_apart(best_fit(lengths, 100), lengths, 100, owners)
    assert sorted(i for b in apart for i in b) == list(range(300))
    for b in apart:
        assert sum(lengths[i] for i in b) <= 100 and len({owners[i] for i in b}) == len(b)
    assert len(keep_apart([[0, 1, 2]], [1, 1, 1], 9, ["x"] * 3)) == 3


def test_sequences_follow_the_order(spark):
    rows = [(i % 700, 0, 30 + i % 40, i) for i in range(2100)]
    pieces = spark.createDataFrame(rows, "doc_id long, piece int, length long, at long")
    got = pack(pieces, 100, group_rows=300, order="at", apart="doc_id").orderBy("sequence_id", "offset").collect()
    assert len(got) == 2100
    assert all(abs(r.at - i) < 300 for i, r in enumerate(got))
    assert len({(r.sequence_id, r.doc_id) for r in got}) == 2100


@pytest.fixture(scope="module")
def odd_documents(spark):
    """Made-up documents: null, empty, repeated, null ids, long texts and near copies."""
    draw = random.Random(4)
    words = ["".join(draw.choice("abcdefghij") for _ in range(6)) for _ in range(3000)]

    def text(n: int) -> str:
        return " ".join(draw.choice(words) for _ in range(n)) + "."

    one, long = text(200), text(30_000)
    rows = [(i, text(80 + i), "en", f"s{i % 4}") for i in range(60)]
    rows += [(100, None, "en", "s1"), (101, "", None, None), (102, "short", "en", "s1"), (103, long, "en", "s2")]
    rows += [(104, one, "en", "s1"), (104, one, "en", "s1"), (105, one + " more", "en", "s3"), (None, one, "en", None)]
    rows += [(None, text(90), None, None)]
    return spark.createDataFrame([(*r, None) for r in rows], "doc_id long, text string, lang string, source string, n_chars long")


def test_all_stages_on_odd_documents(spark, odd_documents):
    folder, docs, kept = run_folder(spark, "test_stages"), odd_documents, {}
    for name, stage in corpus_pipeline.STAGES:
        stage(spark, docs, folder).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
        kept[name] = docs.count()
        if name != "packed sequences":
            assert docs.columns == odd_documents.columns
    ids = [r.doc_id for r in spark.read.parquet(f"{folder}/near duplicates").collect()]
    assert kept["quality rules"] == 66 and kept["near duplicates"] == 63
    assert ids.count(104) == 1 and 105 not in ids and 103 in ids and ids.count(None) == 1
    assert kept["repeated passages"] == 63
    fills = docs.groupBy("sequence_id").agg({"length": "sum", "doc_id": "count"}).collect()
    assert all(r[1] <= 2048 for r in fills)
    short = docs.where("length < 2048 AND doc_id IS NOT NULL")
    assert short.select("sequence_id", "doc_id").distinct().count() == short.count()
    mixed = spark.read.parquet(f"{folder}/source mix")
    assert docs.select("position").distinct().count() == mixed.count()


def test_stored_position_is_the_order_of_writing(spark):
    folder = run_folder(spark, "test_order")
    spark.range(1000).repartitionByRange(7, "id").sortWithinPartitions("id").write.parquet(folder)
    stored = spark.read.parquet(folder)
    got = stored.withColumn("at", corpus_pipeline.stored_position(stored)).orderBy("at").collect()
    assert [r.id for r in got] == list(range(1000))


def test_all_stages_on_an_empty_table(spark, odd_documents):
    docs = odd_documents.limit(0)
    for _, stage in corpus_pipeline.STAGES:
        docs = stage(spark, docs, "")
    assert docs.count() == 0
