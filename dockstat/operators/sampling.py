"""Allocation and sampling: quotas, weighted categories and repeatable samples.

Randomness comes from hashing each row's key (see ``dockstat.functions.draws``),
so every operator gives the same rows however the data is partitioned, and a
sample can be reproduced or checked later.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dockstat import constants as C
from dockstat.functions import expressions as X
from dockstat.functions.draws import uniform_draw
from dockstat.operators.joins import attach
from dockstat.operators.ordering import near_top, rank_within_groups, top_k_per_group


def family_weights(category_weights: DataFrame, family: str) -> DataFrame:
    """Categories of one family with position and weight."""
    return category_weights.where(F.col("family") == family).select("position", "category", "weight")


def _with_band(df: DataFrame, value: Column, bands: DataFrame, label: str, out: str) -> DataFrame:
    """Add ``out``: the ``label`` of the first band whose upper bound ``_hi`` exceeds ``value``.

    The columns of ``bands`` start with ``_hi``. Its few rows become one sorted
    array, so looking up a row's band needs no join.
    """
    sorted_bands = bands.agg(F.array_sort(F.collect_list(F.struct(*bands.columns)))).scalar()
    first = F.get(F.filter("_bands", lambda b: b["_hi"] > F.col("_value")), F.lit(0))
    return df.withColumns({"_value": value, "_bands": sorted_bands}).withColumn(out, first[label]).drop(
        "_value", "_bands")


def cumulative_bands(weights: DataFrame, order: str, share: str, by: tuple[str, ...] = ()) -> DataFrame:
    """Half-open bands [lo, hi) of cumulative shares; the last band reaches +infinity.

    A draw u falls in the band of the first category whose cumulative share
    exceeds it, or in the last band when rounding leaves the shares short of 1.
    The weight tables are small, fixed lookups, so the window is cheap.
    """
    w = Window.partitionBy(*by).orderBy(order) if by else Window.orderBy(order)
    cum = F.sum(share).over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    is_last = F.lead(order).over(w).isNull()
    return weights.select(
        "*",
        F.coalesce(F.sum(share).over(w.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0)).alias("_lo"),
        F.when(is_last, F.lit(float("inf"))).otherwise(cum).alias("_hi"),
    )


def allocate_quota(shares: DataFrame, total, order: str = "position", share: str = "weight",
                   by: tuple[str, ...] = ()) -> DataFrame:
    """Split ``total`` over ordered groups: floor(total x share) each, remainder to the last.

    ``total`` may be a number or a Column (a scalar subquery or a per-row
    column when ``by`` splits the shares into independent families);
    products are computed in double precision.
    """
    t = total if not isinstance(total, (int, float)) else F.lit(total)
    w = Window.partitionBy(*by).orderBy(order) if by else Window.orderBy(order)
    base = F.floor(t.cast("double") * F.col(share)).cast("long")
    rest = F.sum(base).over(w.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))
    is_last = F.lead(order).over(w).isNull()
    return shares.select(
        "*",
        F.when(is_last, t.cast("long") - (rest - base)).otherwise(base).alias("quota"),
    )


def allocate_state_quota(category_weights: DataFrame, sellers: DataFrame) -> DataFrame:
    """Seller-state quotas of the distinct seller count."""
    total = sellers.agg(F.count_distinct("seller_id")).scalar()
    q = allocate_quota(family_weights(category_weights, "seller_state"), total)
    return q.select(F.col("position").cast("int"), "category", F.col("quota").cast("long"))


def expand_quota(quotas: DataFrame, order: str = "position", label: str = "category") -> DataFrame:
    """One row per unit of quota, numbered 1..total consecutively in group order.

    The numbers come from a distributed ``range``; each finds its group in an
    array of cumulative bounds with one entry per group.
    """
    w = Window.orderBy(order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    bounds = quotas.select(
        (F.sum("quota").over(w) + 1).alias("_hi"), label
    ).where(F.col("quota") > 0)
    spark = quotas.sparkSession
    total = bounds.agg(F.coalesce(F.max("_hi"), F.lit(1))).first()[0]
    seq = spark.range(1, int(total)).withColumnRenamed("id", "seq")
    return _with_band(seq, F.col("seq"), bounds, label, label)


def expand_state_quota(category_weights: DataFrame, sellers: DataFrame) -> DataFrame:
    """Seller-state quotas expanded to numbered rows."""
    return expand_quota(allocate_state_quota(category_weights, sellers))


def assign_weighted(keys: DataFrame, key: str, weights: DataFrame, out: str,
                    tag: str, seed: int = C.DEFAULT_SEED) -> DataFrame:
    """Give each key a category drawn with the given weights (position-ordered)."""
    bands = cumulative_bands(weights, "position", "weight").select("_hi", "position", "category")
    return _with_band(keys, uniform_draw(tag, key, seed), bands, "category", out)


def assign_weighted_status(ops: DataFrame, category_weights: DataFrame,
                           seed: int = C.DEFAULT_SEED) -> DataFrame:
    """A repeatable status per distinct appointment, drawn with the status shares."""
    keys = ops.select("inventory_id").where(F.col("inventory_id").isNotNull()).distinct()
    return assign_weighted(
        keys, "inventory_id", family_weights(category_weights, "status"), "status", "status", seed
    ).select("inventory_id", "status")


def pick_within_group(df: DataFrame, key: str, group: str, members: DataFrame,
                      member: str, tag: str, seed: int = C.DEFAULT_SEED) -> DataFrame:
    """Give each row a uniformly drawn member of its group, with replacement.

    Members are numbered within their group in sorted order by a distributed
    ranking, so a group holding a third of all members is not ranked in one
    task; each row then looks up member number floor(u x n) + 1 by equi-join.
    """
    ranked = rank_within_groups(members, [group], [member], "_idx")
    sizes = members.groupBy(group).agg(F.count(F.lit(1)).alias("_n"))
    with_n = attach(df, sizes, group, "left")
    pick = F.floor(uniform_draw(tag, key, seed) * F.col("_n")).cast("long") + F.lit(1)
    with_idx = with_n.withColumn("_idx", F.when(F.col("_n") > 0, pick))
    return with_idx.join(ranked, [group, "_idx"], "left").drop("_idx", "_n")


def pick_seller_in_facility_state(ops: DataFrame, facility_states: DataFrame, sellers: DataFrame,
                                  seed: int = C.DEFAULT_SEED) -> DataFrame:
    """A repeatable seller from the facility's state for each (appointment, facility)."""
    pairs = ops.select("inventory_id", "facility_id").where(F.col("facility_id").isNotNull()).distinct()
    states = facility_states.select("facility_id", F.col("state_name").alias("_state"))
    with_state = attach(pairs, states, "facility_id", "left")
    candidates = sellers.select(
        F.col("seller_state").alias("_state"), "seller_id"
    ).where(F.col("_state").isNotNull() & F.col("seller_id").isNotNull()).distinct()
    picked = pick_within_group(with_state, "inventory_id", "_state", candidates, "seller_id",
                               "seller", seed)
    return picked.select("inventory_id", "facility_id", "seller_id")


def assign_slot(keys: DataFrame, key: str, start: str = C.SIM_CALENDAR_START,
                days: int = C.SIM_CALENDAR_DAYS, slots: int = C.SLOT_COUNT,
                seed: int = C.DEFAULT_SEED) -> DataFrame:
    """A uniform calendar date and an independent uniform half-hour slot per key."""
    day = F.floor(uniform_draw("date", key, seed) * days).cast("int")
    slot = F.floor(uniform_draw("slot", key, seed) * slots).cast("int")
    date = F.date_add(F.to_date(F.lit(start)), day)
    minutes = F.lit(C.SLOT_FIRST_MINUTE) + slot * F.lit(C.SLOT_STEP_MINUTES)
    return keys.withColumn("slot_ts", X.add_minutes(date.cast("timestamp_ntz"), minutes))


def assign_appointment_slot(ops: DataFrame, seed: int = C.DEFAULT_SEED) -> DataFrame:
    """A repeatable booking date and slot for each distinct appointment."""
    keys = ops.select("inventory_id").where(F.col("inventory_id").isNotNull()).distinct()
    return assign_slot(keys, "inventory_id", seed=seed).select("inventory_id", "slot_ts")


def offset_by_class(df: DataFrame, key: str, cls: str, ts: str, rules: DataFrame,
                    seed: int = C.DEFAULT_SEED) -> DataFrame:
    """Shift ``ts`` by whole minutes drawn from the class's mixture of inclusive ranges.

    The band is drawn with one draw and the minute within it with another, so
    both ends of every range are reachable. Classes without rules get NULLs.
    """
    bands = cumulative_bands(
        rules.select(F.col("status").alias("_cls"), "band", "share", "lo_minutes", "hi_minutes"),
        "band", "share", by=("_cls",),
    )
    drawn = df.withColumn("_u", uniform_draw("band", key, seed))
    cond = (F.col(cls) == F.col("_cls")) & (F.col("_u") >= F.col("_lo")) & (F.col("_u") < F.col("_hi"))
    joined = attach(drawn, bands, cond, "left")
    span = F.col("hi_minutes") - F.col("lo_minutes") + F.lit(1)
    offset = (F.col("lo_minutes") + F.floor(uniform_draw("offset", key, seed) * span)).cast("long")
    return joined.withColumn("offset_minutes", offset).withColumn(
        "drawn_arrival", X.add_minutes(F.col(ts), F.col("offset_minutes"))
    ).drop("_u", "_cls", "band", "share", "lo_minutes", "hi_minutes", "_lo", "_hi")


def draw_arrival_offsets(ops: DataFrame, offset_rules: DataFrame,
                         seed: int = C.DEFAULT_SEED) -> DataFrame:
    """A repeatable arrival per operation row from its status's offset mixture."""
    rows = ops.where(F.col("appointment_ts").isNotNull() & F.col("status").isNotNull()).select(
        "inventory_id", "status", "appointment_ts"
    )
    out = offset_by_class(rows, "inventory_id", "status", "appointment_ts", offset_rules, seed)
    return out.select("inventory_id", "status", "appointment_ts", "offset_minutes", "drawn_arrival")


def bernoulli_sample(df: DataFrame, key: str, fraction: float, tag: str = "sample",
                     seed: int = C.DEFAULT_SEED) -> DataFrame:
    """Rows whose key's draw is below ``fraction``; all rows of a key go together.

    The filter is a plain predicate, so Catalyst applies it right after the
    scan, before any join.
    """
    return df.where(uniform_draw(tag, key, seed) < F.lit(fraction))


def bernoulli_sample_operations(ops: DataFrame, fraction: float = 0.01,
                                seed: int = C.DEFAULT_SEED) -> DataFrame:
    """A repeatable sample of appointments keeping every row of each sampled one."""
    return bernoulli_sample(ops, "inventory_id", fraction, seed=seed)


def stratified_sample(df: DataFrame, stratum: str, key: str, per_stratum: int,
                      tag: str = "stratum", seed: int = C.DEFAULT_SEED,
                      salt_buckets: int = 64) -> DataFrame:
    """Up to ``per_stratum`` distinct keys per stratum, those with the smallest draws.

    Rows whose draw is too large for the sample go first, without sorting or
    shuffling them. Only the few keys left per stratum are made distinct and
    ranked, so a task's memory doesn't follow the size of the table. The result
    is the same as ranking the whole stratum at once.
    """
    keys = df.select(stratum, key).where(F.col(stratum).isNotNull() & F.col(key).isNotNull())
    keys = near_top(keys.withColumn("_u", uniform_draw(tag, key, seed)), stratum, "_u", key, per_stratum)
    top = top_k_per_group(keys.distinct(), [stratum], [F.asc("_u"), F.asc(key)], per_stratum, key,
                          "sample_rank", salt_buckets)
    return top.select(stratum, key, "sample_rank")


def stratified_sample_by_facility(ops: DataFrame, per_facility: int = 100,
                                  seed: int = C.DEFAULT_SEED) -> DataFrame:
    """Up to ``per_facility`` repeatable appointments per facility id."""
    return stratified_sample(ops, "facility_id", "inventory_id", per_facility, seed=seed)


# DuckDB statements of the draws, used by the tests. u(tag, key) is the first 8
# hex digits of md5('42|' || tag || '|' || key) as an unsigned integer / 2^32.
def _u(tag: str, key: str) -> str:
    return f"(CAST('0x' || substr(md5('42|{tag}|' || {key}), 1, 8) AS BIGINT) / 4294967296.0)"


BERNOULLI_SAMPLE_OPERATIONS_SQL = f"""
SELECT * FROM inbound_operations WHERE {_u('sample', 'inventory_id')} < 0.01
"""

ASSIGN_WEIGHTED_STATUS_SQL = f"""
WITH w AS (
    SELECT category, position,
           SUM(weight) OVER (ORDER BY position ROWS UNBOUNDED PRECEDING) AS cum,
           MAX(position) OVER () AS last_pos
    FROM category_weights WHERE family = 'status'
), k AS (SELECT DISTINCT inventory_id, {_u('status', 'inventory_id')} AS u
         FROM inbound_operations WHERE inventory_id IS NOT NULL)
SELECT k.inventory_id,
       arg_min(w.category, w.position) AS status
FROM k JOIN w ON w.cum > k.u OR w.position = w.last_pos
GROUP BY k.inventory_id
"""

ASSIGN_APPOINTMENT_SLOT_SQL = f"""
SELECT inventory_id,
       CAST(DATE '2024-01-15' + CAST(floor({_u('date', 'inventory_id')} * 19) AS INTEGER) AS TIMESTAMP)
         + to_minutes(CAST(480 + 30 * floor({_u('slot', 'inventory_id')} * 17) AS BIGINT)) AS slot_ts
FROM (SELECT DISTINCT inventory_id FROM inbound_operations WHERE inventory_id IS NOT NULL)
"""

DRAW_ARRIVAL_OFFSETS_SQL = f"""
WITH r AS (
    SELECT status, band, lo_minutes, hi_minutes,
           SUM(share) OVER (PARTITION BY status ORDER BY band ROWS UNBOUNDED PRECEDING) AS cum,
           MAX(band) OVER (PARTITION BY status) AS last_band
    FROM offset_rules
), o AS (
    SELECT inventory_id, status, appointment_ts, {_u('band', 'inventory_id')} AS ub,
           {_u('offset', 'inventory_id')} AS uo, ROW_NUMBER() OVER () AS rid
    FROM inbound_operations WHERE appointment_ts IS NOT NULL AND status IS NOT NULL
), pick AS (
    SELECT o.rid, arg_min(r.lo_minutes + floor(o.uo * (r.hi_minutes - r.lo_minutes + 1)), r.band) AS off
    FROM o JOIN r ON r.status = o.status AND (r.cum > o.ub OR r.band = r.last_band)
    GROUP BY o.rid
)
SELECT o.inventory_id, o.status, o.appointment_ts, CAST(p.off AS BIGINT) AS offset_minutes,
       o.appointment_ts + to_minutes(CAST(p.off AS BIGINT)) AS drawn_arrival
FROM o LEFT JOIN pick p ON o.rid = p.rid
"""

STRATIFIED_SAMPLE_BY_FACILITY_SQL = f"""
WITH k AS (SELECT DISTINCT facility_id, inventory_id FROM inbound_operations
           WHERE facility_id IS NOT NULL AND inventory_id IS NOT NULL),
r AS (SELECT facility_id, inventory_id,
             ROW_NUMBER() OVER (PARTITION BY facility_id
                                ORDER BY {_u('stratum', 'inventory_id')}, inventory_id) AS sample_rank
      FROM k)
SELECT facility_id, inventory_id, CAST(sample_rank AS BIGINT) AS sample_rank FROM r WHERE sample_rank <= 100
"""

PICK_SELLER_IN_FACILITY_STATE_SQL = f"""
WITH c AS (SELECT DISTINCT seller_state, seller_id FROM sellers
           WHERE seller_state IS NOT NULL AND seller_id IS NOT NULL),
rc AS (SELECT seller_state, seller_id,
              ROW_NUMBER() OVER (PARTITION BY seller_state ORDER BY seller_id) AS idx,
              COUNT(*) OVER (PARTITION BY seller_state) AS n FROM c),
sz AS (SELECT DISTINCT seller_state, n FROM rc),
p AS (SELECT DISTINCT inventory_id, facility_id FROM inbound_operations WHERE facility_id IS NOT NULL),
ps AS (SELECT p.*, fs.state_name, sz.n,
              CAST(floor({_u('seller', 'p.inventory_id')} * sz.n) AS BIGINT) + 1 AS idx
       FROM p LEFT JOIN facility_states fs ON p.facility_id = fs.facility_id
       LEFT JOIN sz ON sz.seller_state = fs.state_name)
SELECT ps.inventory_id, ps.facility_id, rc.seller_id
FROM ps LEFT JOIN rc ON rc.seller_state = ps.state_name AND rc.idx = ps.idx
"""

ALLOCATE_STATE_QUOTA_SQL = """
WITH t AS (SELECT COUNT(DISTINCT seller_id) AS total FROM sellers),
w AS (SELECT position, category, CAST(floor(t.total * weight) AS BIGINT) AS base,
             MAX(position) OVER () AS last_pos, t.total
      FROM category_weights, t WHERE family = 'seller_state')
SELECT position, category,
       CASE WHEN position = last_pos
            THEN total - (SUM(base) OVER () - base) ELSE base END AS quota
FROM w
"""

EXPAND_STATE_QUOTA_SQL = """
WITH q AS (""" + ALLOCATE_STATE_QUOTA_SQL + """),
b AS (SELECT category, CAST(SUM(quota) OVER (ORDER BY position) - quota AS BIGINT) AS s, quota FROM q)
SELECT CAST(b.s + g.i AS BIGINT) AS seq, b.category
FROM b, LATERAL (SELECT * FROM range(1, CAST(b.quota AS BIGINT) + 1) t(i)) g
"""
