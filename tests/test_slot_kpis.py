"""Slot KPIs of the sample tables against going through the appointments one by one."""

from __future__ import annotations

import datetime as dt
import math
import re
import unicodedata
from collections import Counter, defaultdict
from decimal import ROUND_HALF_UP, Decimal

import pytest

from dockstat import jobs
from tests.helpers import assert_same_rows, spark_rows

DAYS = ["Monday", "Tuesday", "Wednesday", "Thursday", "Friday", "Saturday", "Sunday"]
STATUSES = {"delivered", "in_progress", "cancelled", "delayed", "scheduled"}


def rounded(x: float, digits: int) -> float:
    return float(Decimal(repr(x)).quantize(Decimal(1).scaleb(-digits), ROUND_HALF_UP))


def kpis_one_by_one(ops: list[dict], facilities: list[tuple], sellers: list[tuple]) -> list[tuple]:
    """``facilities`` are (id, type, site), ``sellers`` (id, state); repeated ids repeat appointments."""
    sites, states, cells = defaultdict(list), defaultdict(list), defaultdict(list)
    for facility, kind, site in facilities:
        if kind in ("warehouse", "receiving_center"):
            sites[facility].append(site)
    for seller, state in sellers:
        states[seller].append(state)
    for o in ops:
        booked, arrival = o["appointment_ts"], o["arrival_ts"]
        if arrival is None or o["status"] not in ("delivered", "in_progress", "delayed"):
            continue
        delay = None if booked is None else math.trunc((arrival - booked).total_seconds() / 60)
        on_time = None if o["status"] == "delayed" else int(delay is not None and delay <= 15)
        when = (None,) * 3 if booked is None else (
            booked.hour, f"{booked.isoweekday() % 7 + 1}-{DAYS[booked.weekday()]}", booked.date())
        for site in sites.get(o["facility_id"], [None]):
            for state in states.get(o["seller_id"], [None]):
                cells[site, state, *when].append((delay, on_time))
    out = []
    for cell, rows in cells.items():
        delays, flags = ([r[i] for r in rows if r[i] is not None] for i in (0, 1))
        mean = sum(delays) / len(delays) if delays else None
        rate = sum(flags) / len(flags) if flags else None
        hours = math.floor((mean or 0) / 60)
        load = "HIGH_DEMAND" if len(rows) > 6 else "MEDIUM_DEMAND" if len(rows) > 4 else "LOW_DEMAND"
        out.append((*cell, len(rows), mean, None if mean is None else mean / 60, rate, load,
                    f"{hours}:{int(rounded((mean or 0) - hours * 60, 0)):02d}", None if rate is None else rounded(rate * 100, 2)))
    return out


def table(spark, folder: str, name: str, *columns: str) -> list[tuple]:
    return [tuple(r) for r in spark.read.parquet(f"{folder}/{name}.parquet").select(*columns).collect()]


def operations(spark, folder: str) -> list[dict]:
    return [r.asDict() for r in spark.read.parquet(f"{folder}/inbound_operations.parquet").collect()]


@pytest.fixture(scope="module", params=["sf_small", "odd_dir"])
def sample(request, spark):
    folder = request.getfixturevalue(request.param)
    return folder, kpis_one_by_one(
        operations(spark, folder), table(spark, folder, "facilities", "facility_id", "facility_type", "site_id"),
        table(spark, folder, "sellers", "seller_id", "seller_state"))


@pytest.mark.parametrize("job", [jobs.slot_kpis, jobs.export_kpis_csv, jobs.streaming_slot_kpis])
def test_slot_kpis_however_they_are_kept(spark, sample, job):
    folder, expected = sample
    assert_same_rows(spark_rows(job(spark, folder)), expected)


def test_counts_of_stored_cells(spark, sample):
    folder, expected = sample
    per_date = Counter(r[4] for r in expected)
    assert_same_rows(spark_rows(jobs.partitioned_kpi_publish(spark, folder)), list(per_date.items()))
    assert ("slot_kpis", len(expected)) in [tuple(r)[:2] for r in jobs.refresh_inbound_marts(spark, folder).collect()]
    assert ("slot_kpis", len(expected), True) in spark_rows(jobs.restart_refresh_after_stop(spark, folder))


def test_slot_kpis_of_cleaned_tables(spark, sample):
    folder, _ = sample

    def seller_id(raw):
        found = re.fullmatch(r"S0*([0-9]+)", (raw or "").strip().upper())
        return found and "S" + found[1].rjust(3, "0")

    def state_key(raw):
        plain = "".join(c for c in unicodedata.normalize("NFD", raw) if not unicodedata.combining(c))
        return " ".join(plain.casefold().split())

    def rank(o):
        order = ("loaded_at", "status", "arrival_ts", "appointment_ts", "seller_id", "facility_id")
        return [(o[c] is not None, o[c]) if o[c] is not None else (False,) for c in order]

    latest: dict = {}
    for o in operations(spark, folder):
        if o["inventory_id"] not in latest or rank(o) > rank(latest[o["inventory_id"]]):
            latest[o["inventory_id"]] = o
    for o in latest.values():
        status = (o["status"] or "").strip().lower()
        o.update(seller_id=seller_id(o["seller_id"]), status=status if status in STATUSES else None,
                 facility_id=o["facility_id"] and o["facility_id"].strip().upper())
    names = {state_key(c): c for f, c in table(spark, folder, "category_weights", "family", "category") if f == "seller_state"}
    states, sites = defaultdict(set), defaultdict(set)
    for seller, state in table(spark, folder, "sellers", "seller_id", "seller_state"):
        if seller_id(seller):
            states[seller_id(seller)].add(names.get(state_key(state or "")))
    for facility, kind, site in table(spark, folder, "facilities", "facility_id", "facility_type", "site_id"):
        if (kind or "").strip().lower() in ("warehouse", "receiving_center"):
            sites[facility].add(site)
    expected = kpis_one_by_one(
        list(latest.values()), [(f, "warehouse", min(s - {None}, default=None)) for f, s in sites.items()],
        [(s, min(own - {None}, default=None)) for s, own in states.items()])
    assert_same_rows(spark_rows(jobs.slot_kpis_cleaned(spark, folder)), expected)
