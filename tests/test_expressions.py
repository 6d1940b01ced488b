"""Boundary cases of the scalar expressions, evaluated by Spark."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from dockstat.functions import expressions as X
from dockstat.functions import text as TX


def one_col(spark, values, dtype, expr):
    df = spark.createDataFrame([(v,) for v in values], f"v {dtype}")
    return [r[0] for r in df.select(expr(F.col("v"))).collect()]


def test_demand_segment(spark):
    assert one_col(spark, [4, 5, 6, 7], "bigint", X.demand_segment) == [
        "LOW_DEMAND", "MEDIUM_DEMAND", "MEDIUM_DEMAND", "HIGH_DEMAND"]


def test_demand_level(spark):
    assert one_col(spark, [5.0, 5.5, 8.0, 8.5], "double", X.demand_level) == [
        "NORMAL", "HIGH", "HIGH", "CRITICAL"]


@pytest.mark.parametrize("m,text", [
    (None, "0:00"), (0.0, "0:00"), (0.4, "0:00"), (2.5, "0:03"), (60.0, "1:00"), (1500.0, "25:00"),
    (59.4, "0:59"), (59.5, "0:60"), (119.6, "1:60"),
    (-0.4, "-1:60"), (-5.0, "-1:55"), (-60.0, "-1:00"), (-61.0, "-2:59"),
])
def test_format_hmm(spark, m, text):
    assert one_col(spark, [m], "double", X.format_hmm) == [text]


def test_padded_id(spark):
    assert one_col(spark, [1, 10000], "bigint", lambda c: X.padded_id("INV", c, 4)) == [
        "INV0001", "INV10000"]


def test_rate_to_pct_rounds_half_away(spark):
    assert one_col(spark, [2 / 3, 0.12345, None], "double", X.rate_to_pct) == [66.67, 12.35, None]


def test_minutes_between_is_zone_free(spark):
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        df = spark.createDataFrame(
            [(dt.datetime(2024, 3, 10, 2, 30), dt.datetime(2024, 3, 10, 3, 30)),
             (dt.datetime(2024, 1, 20, 9, 0), dt.datetime(2024, 1, 20, 8, 59, 1))],
            "a timestamp_ntz, b timestamp_ntz",
        )
        got = [tuple(r) for r in df.select(X.minutes_between("a", "b"), X.format_timestamp("a")).collect()]
        assert got == [(60, "2024-03-10 02:30:00"), (0, "2024-01-20 09:00:00")]
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_slot_grid_membership(spark):
    ts = [dt.datetime(2024, 1, 15, 8, 0), dt.datetime(2024, 1, 15, 16, 0), dt.datetime(2024, 1, 15, 16, 30),
          dt.datetime(2024, 1, 15, 7, 30), dt.datetime(2024, 1, 15, 9, 15), dt.datetime(2024, 1, 15, 9, 0, 5)]
    assert one_col(spark, ts, "timestamp_ntz", X.is_on_slot_grid) == [True, True, False, False, False, False]


def test_slot_times(spark):
    got = spark.range(1).select(X.slot_times()).first()[0]
    assert got[0] == "08:00" and got[-1] == "16:00" and len(got) == 17


@pytest.mark.parametrize("raw,canon", [
    ("s1", "S001"), (" S1234", "S1234"), ("S0001", "S001"), ("S000", "S000"), ("X12", None), ("S1a", None),
])
def test_canonical_seller_id(spark, raw, canon):
    assert one_col(spark, [raw], "string", TX.canonical_seller_id) == [canon]


def test_comparable_name_ignores_case_accents_space_and_form(spark):
    decomposed = "Sa\u0303o Paulo"
    vals = ["São Paulo", "Sao Paulo", "SÃO PAULO", decomposed, "  são   paulo ", "N/A"]
    got = one_col(spark, vals, "string", TX.comparable_name)
    assert got[:5] == ["sao paulo"] * 5 and got[5] == "n/a"


def test_comparable_name_covers_every_composed_letter(spark):
    assert one_col(spark, ["Sāo Paulo", "Ğőšť", "Việt"], "string", TX.comparable_name) == ["sao paulo", "gost", "viet"]


def test_map_lookup(spark):
    mapping = {"WH01": "São Paulo", "WH05": "Minas Gerais"}
    assert one_col(spark, ["WH01", "WH05", "WH99", None], "string",
                   lambda c: X.map_lookup(c, mapping)) == ["São Paulo", "Minas Gerais", None, None]


def test_project_columns(spark):
    from dockstat.sources.tables import project_columns

    df = spark.createDataFrame([("S1", "Bahia")], "CUS_CUST_ID string, ADD_STATE_NAME_SHP string")
    out = project_columns(df, {"ADD_STATE_NAME_SHP": "seller_state", "CUS_CUST_ID": "seller_id"})
    assert out.columns == ["seller_state", "seller_id"] and out.first() == ("Bahia", "S1")
