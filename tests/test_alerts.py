"""Missing deliveries reported by the stream against a replay of all rows."""

from __future__ import annotations

import datetime as dt
import random

from dockstat import schemas
from dockstat.session import run_folder
from dockstat.streaming import jobs as STR
from dockstat.streaming.alerts import missing_arrival_alerts
from tests.helpers import assert_same_rows, spark_rows

START = dt.datetime(2024, 1, 15)
DAY = dt.timedelta(days=1)


def replayed(rows: list[tuple]) -> list[tuple]:
    """The first missing moment of each appointment, looking at each period of each version."""
    clock, out = max(r[6] for r in rows), []
    for inventory in sorted({r[2] for r in rows}):
        own = {}
        for r in sorted((r for r in rows if r[2] == inventory), key=lambda r: (r[6], r[5] or "")):
            own[r[6]] = r  # the greatest of one moment stays
        periods = list(zip(own.values(), [*list(own)[1:], clock + dt.timedelta(microseconds=1)]))
        for (seller, facility, _, booked, arrival, status, loaded), until in periods:
            if booked is None or status == "cancelled" or (arrival is not None and status != "scheduled"):
                continue
            since = max(loaded, booked + DAY)
            if since < until:
                out.append((inventory, seller, facility, booked, status, since))
                break
    return out


def drawn_rows(n: int) -> list[tuple]:
    draw = random.Random(4)
    rows = []
    for i in range(n):
        booked = START + dt.timedelta(hours=draw.randrange(24 * 9)) if i % 15 else None
        status = draw.choice(["scheduled", "delivered", "cancelled", None, "delayed"])
        arrival = booked + dt.timedelta(hours=2) if booked and draw.random() < 0.5 else None
        rows.append(("S1" if i % 9 else None, "F1", f"I{draw.randrange(n // 3)}", booked, arrival, status,
                     START + dt.timedelta(hours=draw.randrange(24 * 10))))
    return rows


def test_alerts_over_several_files_with_restarts(spark):
    rows = sorted(drawn_rows(150), key=lambda r: r[6])
    moments = sorted({r[6] for r in rows})
    cuts = [moments[len(moments) // 3], moments[2 * len(moments) // 3], moments[-1] + DAY]
    landing, work, seen = run_folder(spark, "landing"), run_folder(spark, "alerts"), []
    for k, cut in enumerate(cuts):
        part = [r for r in rows if r[6] < cut and r not in seen]
        seen += part
        spark.createDataFrame(part, schemas.OPERATIONS).coalesce(1).write.parquet(f"{landing}/part{k}")
        stream = STR.read_table_stream(spark, f"{landing}/*/*.parquet", schemas.OPERATIONS, 1)
        got = spark_rows(missing_arrival_alerts(spark, stream, work))
        assert_same_rows(got, replayed(seen))
    again = STR.read_table_stream(spark, f"{landing}/*/*.parquet", schemas.OPERATIONS, 1)
    assert_same_rows(spark_rows(missing_arrival_alerts(spark, again, work)), replayed(rows))


def test_a_delivery_due_at_the_latest_moment_counts(spark):
    rows = [("S1", "F1", "I1", START, None, "delayed", START), ("S1", "F1", "I2", START + DAY, None, None, START + DAY)]
    landing = run_folder(spark, "landing")
    spark.createDataFrame(rows, schemas.OPERATIONS).write.parquet(landing)
    stream = STR.read_table_stream(spark, f"{landing}/*.parquet", schemas.OPERATIONS)
    assert spark_rows(missing_arrival_alerts(spark, stream, run_folder(spark, "alerts"))) == [
        ("I1", "S1", "F1", START, "delayed", START + DAY)]
