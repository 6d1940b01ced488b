"""Stored results follow their inputs: added part files, changed load dates, other files."""

from __future__ import annotations

import datetime as dt

import pytest

from dockstat import jobs, schemas
from dockstat.functions import expressions as X
from dockstat.operators.forecast import calendar_dates
from dockstat.sources.csv_io import load_csv
from dockstat.sources.file_lines import split_fields
from tests.helpers import assert_same_rows, spark_rows

T0 = dt.datetime(2024, 1, 8, 9, 0)


def _operation(i: int, day: int) -> tuple:
    booked = T0 + dt.timedelta(days=day)
    return ("S001", "WH01", f"INV{i:04}", booked, booked + dt.timedelta(minutes=i), "delivered",
            booked + dt.timedelta(hours=i % 5))


@pytest.fixture
def tables(spark, tmp_path):
    """A folder of input tables; calling it adds a part file of operations."""
    spark.createDataFrame([("WH01", "warehouse", "X1")], schemas.FACILITIES).write.parquet(f"{tmp_path}/facilities.parquet")
    spark.createDataFrame([("S001", "Bahia")], schemas.SELLERS).write.parquet(f"{tmp_path}/sellers.parquet")

    def add(rows):
        spark.createDataFrame(rows, schemas.OPERATIONS).coalesce(1).write.mode("append").parquet(
            f"{tmp_path}/inbound_operations.parquet")
        return str(tmp_path)

    return add


@pytest.mark.parametrize("job,batch", [
    (jobs.streaming_slot_kpis, jobs.slot_kpis), (jobs.incremental_slot_kpis, jobs.slot_kpis),
    (jobs.streaming_hourly_demand, jobs.hourly_demand)])
def test_rows_added_later_count_once(spark, tables, job, batch):
    for rows in ([_operation(i, i % 2) for i in range(6)], [_operation(9, 1), _operation(3, 1)]):
        folder = tables(rows)
        assert_same_rows(spark_rows(job(spark, folder)), spark_rows(batch(spark, folder)))


def test_csv_files_bind_by_their_own_header(spark, tmp_path):
    (tmp_path / "a.csv").write_text("id,state\n1,x\n2,\n")
    (tmp_path / "b.csv").write_text("state,id\ny,3\n")
    schema = "id int, state string"
    target = spark.createDataFrame([], schema).schema
    assert sorted(map(tuple, load_csv(spark, str(tmp_path), target).collect())) == [(1, "x"), (2, None), (3, "y")]
    for k, row in enumerate(("4", "4,x,z", "four,x")):
        folder = tmp_path / f"bad{k}"
        folder.mkdir()
        (folder / "c.csv").write_text(f"id,state\n{row}\n")
        with pytest.raises(Exception):
            load_csv(spark, str(folder), target).collect()


def test_small_rules(spark):
    row = spark.sql("SELECT 'a,\"\",\"b\",' AS line, DATE'2024-01-02' AS d, '2024-03-10 02:30:00' AS t").select(
        split_fields(X._col("line")), calendar_dates(X._col("d"), X._col("d") - 1), X.parse_timestamp("t")).first()
    assert tuple(row) == (["a", None, "b", None], [], dt.datetime(2024, 3, 10, 2, 30))
    with pytest.raises(Exception):
        spark.sql("SELECT '2024-02-30 08:00:00' AS t").select(X.parse_timestamp("t")).collect()


def test_csv_values_with_line_breaks(spark, tmp_path):
    (tmp_path / "a.csv").write_text('id,state\n1,"two\nlines, ""quoted"""\n2,x\n')
    (tmp_path / "b.csv").write_text('state,id\n"a ""b""",3\n')
    target = spark.createDataFrame([], "id int, state string").schema
    assert sorted(map(tuple, load_csv(spark, str(tmp_path), target).collect())) == [
        (1, 'two\nlines, "quoted"'), (2, "x"), (3, 'a "b"')]
