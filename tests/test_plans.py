"""Publishing, refresh and restart, incremental batches, streaming restarts and CSV round trips."""

from __future__ import annotations

import datetime as dt
import uuid

import pytest
from pyspark.sql import functions as F

from dockstat import jobs, schemas
from dockstat.operators import kpis as K
from dockstat.plans import incremental as INC
from dockstat.plans import refresh as R
from dockstat.plans.publish import publish_partitions, publish_table
from dockstat.schemas import CELL_KEYS
from dockstat.session import run_folder
from dockstat.sources import csv_io
from dockstat.sources.tables import InputTables
from dockstat.streaming import jobs as STR
from tests.helpers import assert_same_rows, spark_rows


def unique(name: str) -> str:
    return f"{name}_{uuid.uuid4().hex[:8]}"


def test_publish_table_replaces_whole_table(spark):
    name = unique("t_pub")
    publish_table(spark, spark.createDataFrame([(1,), (2,)], "x int"), name)
    out = publish_table(spark, spark.createDataFrame([(3,)], "x int"), name)
    assert spark_rows(out) == [(3,)]


def test_publish_partitions_replaces_only_written_dates(spark):
    name = unique("t_part")
    d1, d2, d3 = dt.date(2024, 1, 1), dt.date(2024, 1, 2), dt.date(2024, 1, 3)
    first = spark.createDataFrame([(1, d1), (2, d2), (3, None)], "v int, d date")
    publish_partitions(spark, first, name, "d")
    second = spark.createDataFrame([(20, d2), (21, d2), (30, None), (40, d3)], "v int, d date")
    report = publish_partitions(spark, second, name, "d")
    assert sorted(spark_rows(report), key=str) == sorted([(d2, 2), (None, 1), (d3, 1)], key=str)
    assert sorted(spark_rows(spark.table(name)), key=str) == sorted(
        [(1, d1), (20, d2), (21, d2), (30, None), (40, d3)], key=str)
    plan = spark.table(name).where(F.col("d") == d1)._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters" in plan


def test_restart_after_stop(spark, sf_small):
    out = spark_rows(R.restart_refresh_after_stop(spark, sf_small, run_folder(spark, "tables")))
    assert {r[0] for r in out} == {"slot_kpis", "slot_forecast"}
    assert all(r[2] is True for r in out)


def test_stopped_refresh_keeps_previous_tables(spark, sf_small, odd_dir):
    root = run_folder(spark, "tables")
    R.refresh_inbound_marts(spark, odd_dir, root)
    before = spark_rows(spark.table("slot_forecast"))
    with pytest.raises(R.RefreshStopped):
        R.refresh_inbound_marts(spark, sf_small, root, stop_after="slot_kpis")
    assert_same_rows(spark_rows(spark.table("slot_forecast")), before)


def _ops_with_load_dates(spark):
    base = dt.datetime(2024, 1, 15, 8, 0)
    rows = []
    for i in range(60):
        appt = base + dt.timedelta(days=i % 5, minutes=30 * (i % 4))
        arrival = appt + dt.timedelta(minutes=(i * 7) % 40 - 10)
        status = ["delivered", "in_progress", "delayed", "cancelled", None][i % 5]
        seller = ["S001", "S002", None][i % 3]
        loaded = dt.datetime(2024, 1, 15 + i % 6, 12, 0)
        rows.append((seller, "WH01" if i % 4 else "WH02", f"INV{i % 50:04d}", appt, arrival, status, loaded))
    return spark.createDataFrame(rows, schemas.OPERATIONS)


def test_streaming_file_ingest_exactly_once(spark, sf_small):
    from dockstat.sources import file_lines as FL

    lines = InputTables(spark, sf_small).file_lines
    files = sorted(r[0] for r in lines.select("file_name").distinct().collect())
    landing = run_folder(spark, "upload_landing")
    half = files[: len(files) // 2]
    lines.where(F.col("file_name").isin(half)).write.parquet(f"{landing}/batch0")
    work = run_folder(spark, "file_stream")

    def run():
        s = STR.read_table_stream(spark, f"{landing}/*/*.parquet", schemas.FILE_LINES, 1)
        return STR.streaming_file_ingest(spark, s, work)

    run()
    # The same files arrive again, plus the rest: each file counts once.
    lines.write.parquet(f"{landing}/batch1")
    final = run()
    expected = FL.valid_operation_lines(lines)
    assert_same_rows(spark_rows(final), spark_rows(expected))


def test_seed_csv_round_trip_keeps_text_nulls_and_times(spark):
    folder = run_folder(spark, "seed")
    # Made-up rows with accents, spaces, commas, quotes and NULLs.
    ops = spark.createDataFrame([
        (" s01", "WH01", "INV0001", dt.datetime(2024, 1, 15, 8, 0, 5), None, 'delivered, "late"'),
        ("S002", None, "INV0002", None, dt.datetime(2024, 1, 15, 9, 1, 2), "Sa\u0303o"),
        ("S003", "wh05", "INV0003", dt.datetime(2024, 1, 16, 10, 0), dt.datetime(2024, 1, 16, 10, 3), None),
    ], schemas.APPOINTMENTS)
    sellers = spark.createDataFrame([("S002", "São Paulo"), ("S003", " SÃO PAULO "), ("S004", None)],
                                    schemas.SELLERS)
    csv_io.export_seed_csv(ops, f"{folder}/ops.csv", "inbound_operations")
    csv_io.export_seed_csv(sellers, f"{folder}/sellers.csv", "sellers")
    assert_same_rows(spark_rows(csv_io.load_seed_csv(spark, f"{folder}/ops.csv", "inbound_operations")),
                     spark_rows(ops))
    assert_same_rows(spark_rows(csv_io.load_seed_csv(spark, f"{folder}/sellers.csv", "sellers")),
                     spark_rows(sellers))


def test_seed_load_binds_by_header_name(spark):
    folder = run_folder(spark, "seed_order")
    df = spark.createDataFrame([("Bahia", "S9")], "ADD_STATE_NAME_SHP string, CUS_CUST_ID string")
    df.write.options(**csv_io.CSV_OPTIONS).csv(f"{folder}/sellers.csv")
    assert spark_rows(csv_io.load_seed_csv(spark, f"{folder}/sellers.csv", "sellers")) == [("S9", "Bahia")]


def test_export_kpis_csv_round_trip_and_replace(spark, sf_small):
    from dockstat.plans.exchange import export_kpis_csv

    kpis = K.slot_kpis(jobs.stage_operations(spark, sf_small))
    root = run_folder(spark, "exports")
    table = unique("kpi_csv")
    back = export_kpis_csv(spark, kpis, root, table)
    assert back.schema.simpleString() == schemas.SLOT_KPIS.simpleString()
    assert_same_rows(spark_rows(back), spark_rows(kpis))
    smaller = kpis.where(F.col("total_appointments") > 1)
    export_kpis_csv(spark, smaller, root, table)
    assert spark.table(table).count() == smaller.count()


def test_command_line_runner_writes_result(spark, sf_small):
    from dockstat.__main__ import available_jobs, main

    assert "slot_kpis" in available_jobs() and "staged_from" not in available_jobs()
    out = f"{run_folder(spark, 'cli')}/operations_by_status"
    assert main(["operations_by_status", sf_small, "--out", out]) == 0
    got = spark_rows(spark.read.parquet(out))
    assert sorted(got) == sorted(spark_rows(jobs.operations_by_status(spark, sf_small)))


@pytest.mark.parametrize("folder", ["sf_small", "odd_dir"])
def test_upsert_matches_brute_force(spark, request, folder):
    from dockstat.operators.versions import table_versions, upsert_file_operations
    from dockstat.sources import file_lines as FL

    path = request.getfixturevalue(folder)
    t = InputTables(spark, path)
    valid = FL.valid_operation_lines(t.file_lines)
    got = spark_rows(upsert_file_operations(table_versions(t.operations), valid))

    def key(v):
        # Greater wins; None ranks lowest.
        return tuple((x is not None, x if x is not None else 0) for x in v)

    best = {}
    for r in t.operations.collect():
        cand = ((r.loaded_at, False, None, None, r.status, r.arrival_ts, r.appointment_ts, r.seller_id,
                 r.facility_id), r, "table", r.loaded_at)
        best.setdefault(r.inventory_id, []).append(cand)
    for r in valid.collect():
        cand = ((r.received_at, True, r.file_name, r.line_no, r.status, r.arrival_ts, r.appointment_ts,
                 r.seller_id, r.facility_id), r, "file", r.received_at)
        best.setdefault(r.inventory_id, []).append(cand)
    expected = []
    for inv, cands in best.items():
        order, row, source, ts = max(cands, key=lambda c: key(c[0]))
        expected.append((inv, row.seller_id, row.facility_id, row.appointment_ts, row.arrival_ts, row.status,
                         ts, source))
    assert_same_rows(got, expected)


def test_refresh_fails_on_mistyped_input(spark, sf_small):
    folder = run_folder(spark, "bad_input")
    t = InputTables(spark, sf_small)
    # Made-up defect for the test: booked times stored as text.
    t.operations.withColumn("appointment_ts", F.col("appointment_ts").cast("string")).write.parquet(
        f"{folder}/inbound_operations.parquet")
    t.facilities.write.parquet(f"{folder}/facilities.parquet")
    t.sellers.write.parquet(f"{folder}/sellers.parquet")
    with pytest.raises(Exception):
        R.refresh_inbound_marts(spark, folder, run_folder(spark, "tables")).collect()


def test_publish_keeps_earlier_versions_readable(spark):
    name = unique("t_keep")
    root = run_folder(spark, "tables")
    publish_table(spark, spark.createDataFrame([(1,)], "x int"), name, root)
    first = spark.sql(f"DESCRIBE TABLE EXTENDED `{name}`").where("col_name = 'Location'").first()[1]
    old_reader = spark.read.parquet(first)
    publish_table(spark, spark.createDataFrame([(2,)], "x int"), name, root)
    assert spark_rows(old_reader) == [(1,)]
    assert spark_rows(spark.table(name)) == [(2,)]


def test_reports_on_empty_tables(spark):
    from dockstat.operators import profiling as PR

    ops = spark.createDataFrame([], schemas.OPERATIONS)
    fac = spark.createDataFrame([], schemas.FACILITIES)
    sel = spark.createDataFrame([], schemas.SELLERS)
    quality = spark_rows(PR.operations_quality_report(ops, fac, sel))
    assert sorted(r[0] for r in quality) == sorted(PR.QUALITY_RULES)
    assert all(r[1] == 0 and r[2] == 0 for r in quality)
    counts = dict(spark_rows(PR.table_row_counts({"inbound_operations": ops, "facilities": fac,
                                                  "sellers": sel})))
    assert counts == {"inbound_operations": 0, "facilities": 0, "sellers": 0}


def test_restatement_reports_only_changed_cells(spark):
    T = dt.datetime
    before, after = T(2024, 3, 30, 12), T(2024, 4, 2, 12)
    ops = spark.createDataFrame([
        ("S1", "WH01", "INV1", T(2024, 3, 25, 8), T(2024, 3, 25, 8, 5), "delivered", before),
        ("S1", "WH01", "INV2", T(2024, 3, 25, 8), T(2024, 3, 25, 9, 0), "delivered", after),
        ("S1", "WH01", "INV3", T(2024, 3, 26, 9), T(2024, 3, 26, 9, 1), "delivered", after),
        ("S1", "WH01", "INV4", T(2024, 3, 27, 10), T(2024, 3, 27, 10, 1), "delivered", before),
    ], schemas.OPERATIONS)
    fac = spark.createDataFrame([("WH01", "warehouse", "A")], schemas.FACILITIES)
    sel = spark.createDataFrame([("S1", "Bahia")], schemas.SELLERS)
    got = {r.appointment_date: (r.total_before, r.total_after, r.rate_before, r.rate_after)
           for r in K.kpi_restatement_after_cutoff(ops, fac, sel).collect()}
    assert got == {dt.date(2024, 3, 25): (1, 2, 1.0, 0.5), dt.date(2024, 3, 26): (0, 1, None, 1.0)}


def test_each_load_date_reads_only_its_own_sums(spark):
    ops = _ops_with_load_dates(spark)
    fac = spark.createDataFrame([("WH01", "warehouse", "A")], schemas.FACILITIES)
    sel = spark.createDataFrame([("S001", "Bahia")], schemas.SELLERS)
    state = run_folder(spark, "incremental")
    INC.run_incremental_slot_kpis(spark, ops, fac, sel, state, unique("inc"))
    sums = spark.read.option("recursiveFileLookup", "true").parquet(f"{state}/pending")
    folders = {f.split("/")[-2] for f in sums.inputFiles()}
    assert folders == {f"_load_date=2024-01-{d}" for d in range(15, 21)}


def test_cells_of_other_dates_are_copied_as_they_are(spark):
    day = dt.date(2024, 1, 15)

    def cell(date, segment):
        return ("A", "Bahia", 8, "2-Mon", date, 1, 5.0, 0.1, 1.0, segment, "0:05", 100.0, 5, 1, 1, 1)

    # A stored text that no calculation gives shows which cells were calculated anew.
    state = spark.createDataFrame([cell(day, "stored"), cell(day + dt.timedelta(days=7), "stored"),
                                   cell(None, "stored")], INC.STATE)
    change = state.where(F.col("appointment_date") == F.lit(day)).select(*CELL_KEYS, *K.PARTIAL_COLUMNS)
    got = {r.appointment_date: (r.total_appointments, r.demand_segment == "stored")
           for r in INC.merge_change(state, change, [day]).collect()}
    assert got == {day: (2, False), day + dt.timedelta(days=7): (1, True), None: (1, False)}


def test_incremental_without_any_arrival(spark):
    ops = _ops_with_load_dates(spark).where("status = 'cancelled'")
    fac = spark.createDataFrame([("WH01", "warehouse", "A")], schemas.FACILITIES)
    sel = spark.createDataFrame([("S001", "Bahia")], schemas.SELLERS)
    assert INC.run_incremental_slot_kpis(spark, ops, fac, sel, run_folder(spark, "incremental"),
                                         unique("inc")).count() == 0


def test_large_lookups_are_hashed_rather_than_sorted(spark, capsys):
    folder = run_folder(spark, "hashed")
    _ops_with_load_dates(spark).write.parquet(f"{folder}/inbound_operations.parquet")
    spark.createDataFrame([("WH01", "warehouse", "A")], schemas.FACILITIES).write.parquet(f"{folder}/facilities.parquet")
    spark.createDataFrame([("S001", "Bahia")], schemas.SELLERS).write.parquet(f"{folder}/sellers.parquet")
    broadcast = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(broadcast)
    spark.conf.set(broadcast, "-1")
    try:
        staged = jobs.stage_operations(spark, folder)
        assert len(staged.collect()) == 60
        staged.explain()
    finally:
        spark.conf.set(broadcast, before)
    final = capsys.readouterr().out.split("Initial Plan")[0]
    assert "ShuffledHashJoin" in final and "SortMergeJoin" not in final
