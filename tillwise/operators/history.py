"""Incremental loads and type-2 history.

Parquet tables cannot be merged in place, so these operators return the
next state and the caller stores it (see ``tillwise.sources.tables``).
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillwise.functions import surrogate_key
from tillwise.functions.rows import top_by
from tillwise.operators.orders import ADDRESS, PERSON


def rows_after_high_water(source: DataFrame, target: DataFrame,
                          ts_col: str = "order_purchase_timestamp") -> DataFrame:
    """Source rows strictly newer than the target's latest ``ts_col``.

    The mark is a scalar subquery, evaluated once.  An empty target has a
    NULL mark and lets every row through.  Rows at or before the mark are
    skipped even when they are new: late rows need ``merge_upsert`` directly.
    """
    mark = target.agg(F.max(ts_col)).scalar()
    return source.filter(mark.isNull() | (F.col(ts_col) > mark))


def merge_upsert(target: DataFrame, batch: DataFrame, key: str = "order_item_key") -> DataFrame:
    """Upsert ``batch`` into ``target`` by ``key``: batch rows replace target
    rows with the same key, new keys are inserted, nothing is deleted.

    Identical repeated batch rows count once.  A key repeated in the batch
    with different values fails the job when the result is evaluated.  Both
    sides shuffle once on the key (the anti join and the check share it).
    """
    rows = batch.select(*target.columns).distinct()
    per_key = Window.partitionBy(key)
    # The check is a filter, so it runs whichever columns are read.
    repeated = F.raise_error(F.concat(F.lit("batch repeats key "), F.col(key).cast("string"))).cast("boolean")
    checked = (rows.withColumn("_n", F.count(F.lit(1)).over(per_key))
               .filter(F.when(F.col("_n") > 1, repeated).otherwise(True)).drop("_n"))
    kept = target.join(rows.select(key), key, "left_anti")
    return kept.unionByName(checked)


HISTORY_COLUMNS = [PERSON, *ADDRESS, "version_id", "valid_from", "valid_to"]


def version_id(key: str, valid_from: str = "valid_from") -> F.Column:
    """MD5 of the key and the version start as ``yyyy-MM-dd HH:mm:ss``."""
    return surrogate_key(F.col(key), F.date_format(F.col(valid_from), "yyyy-MM-dd HH:mm:ss"))


def empty_history(spark) -> DataFrame:
    return spark.createDataFrame(
        [], f"{PERSON} string, customer_city string, customer_state string, "
            "customer_zip_code_prefix string, version_id string, valid_from timestamp_ntz, "
            "valid_to timestamp_ntz")


def scd2_snapshot(history: DataFrame, current: DataFrame, at: dt.datetime,
                  key: str = PERSON, tracked: Sequence[str] = ("customer_city", "customer_state"),
                  carried: Sequence[str] = ("customer_zip_code_prefix",)) -> DataFrame:
    """Apply one type-2 snapshot at instant ``at``.

    * a key with no open version opens one from ``at``;
    * a key whose open version differs from ``current`` in a tracked column
      (NULL-safe, exact text) has that version closed at ``at`` and a new one
      opened at ``at`` with the current values;
    * anything else, a change in a carried column only, or a key absent
      from ``current``, leaves the history as it is.

    Intervals are ``[valid_from, valid_to)``; ``valid_to`` is NULL while open.
    Only open versions meet the current rows; closed ones pass through.
    Replaying the same snapshot changes nothing.
    """
    at_lit = F.lit(at).cast("timestamp_ntz")
    values = [*tracked, *carried]
    closed = history.filter(F.col("valid_to").isNotNull())
    open_ = history.filter(F.col("valid_to").isNull())
    cur = (current.filter(F.col(key).isNotNull())
           .select(F.col(key).alias("_k"), *[F.col(c).alias(f"_c_{c}") for c in values]))
    j = open_.join(cur, F.col(key) == F.col("_k"), "full_outer")
    has_open = F.col(key).isNotNull()
    has_cur = F.col("_k").isNotNull()
    same = None
    for c in tracked:
        eq = F.col(c).eqNullSafe(F.col(f"_c_{c}"))
        same = eq if same is None else same & eq
    changed = has_open & has_cur & ~same
    j = j.withColumn("_changed", changed).withColumn("_new", has_cur & (~has_open | changed))

    kept_open = j.filter(has_open).select(
        key, *values, "version_id", "valid_from",
        F.when(F.col("_changed"), at_lit).otherwise(F.col("valid_to")).alias("valid_to"))
    opened = j.filter(F.col("_new")).select(
        F.col("_k").alias(key), *[F.col(f"_c_{c}").alias(c) for c in values],
        at_lit.alias("valid_from"), F.lit(None).cast("timestamp_ntz").alias("valid_to"))
    opened = opened.select(key, *values, version_id(key).alias("version_id"), "valid_from", "valid_to")
    return closed.select(*HISTORY_COLUMNS).unionByName(kept_open.select(*HISTORY_COLUMNS)) \
        .unionByName(opened.select(*HISTORY_COLUMNS))


def current_locations_before(customer_orders: DataFrame, at: dt.datetime) -> DataFrame:
    """Each person's address on their latest order purchased before ``at``."""
    from tillwise.operators.orders import customer_location_current
    before = customer_orders.filter(F.col("order_purchase_timestamp") < F.lit(at).cast("timestamp_ntz"))
    return customer_location_current(before)


def month_starts(first: dt.datetime, last: dt.datetime) -> list[dt.datetime]:
    """Month starts from ``first`` to ``last`` inclusive (both month starts)."""
    out, y, m = [], first.year, first.month
    while dt.datetime(y, m, 1) <= last:
        out.append(dt.datetime(y, m, 1))
        y, m = (y + 1, 1) if m == 12 else (y, m + 1)
    return out


def rebuild_location_history(customer_orders: DataFrame, instants: Sequence[dt.datetime]) -> DataFrame:
    """The history that snapshots at every instant in ``instants`` (sorted,
    starting from an empty history) would leave, computed in one pass.

    An order first counts at the earliest instant after its purchase.  Per
    person and instant only the latest such order matters, so the orders
    collapse to at most one row per (person, instant) -- a bound set by the
    number of instants, not by how many orders a person places.  A version
    starts wherever the tracked city and state differ from the previous
    instant that had orders (NULL-safe), keeping the zip of that instant; it
    ends where the next version starts.
    """
    points = sorted(instants)
    if not points:
        return empty_history(customer_orders.sparkSession)
    ts = F.col("order_purchase_timestamp")
    grid = F.array(*[F.lit(p).cast("timestamp_ntz") for p in points])
    counted = (customer_orders.filter(F.col(PERSON).isNotNull())
               .withColumn("_at", F.array_min(F.filter(grid, lambda p: p > ts)))
               .filter(F.col("_at").isNotNull()))
    per_instant = top_by(counted, [PERSON, "_at"], ["order_purchase_timestamp", "order_id", *ADDRESS],
                         ADDRESS)
    w = Window.partitionBy(PERSON).orderBy("_at")
    prev_same = (F.col("customer_city").eqNullSafe(F.lag("customer_city").over(w))
                 & F.col("customer_state").eqNullSafe(F.lag("customer_state").over(w)))
    first = F.lag("_at").over(w).isNull()
    starts = per_instant.withColumn("_start", first | ~prev_same).filter("_start")
    return starts.select(
        PERSON, *ADDRESS,
        F.col("_at").alias("valid_from"),
        F.lead("_at").over(Window.partitionBy(PERSON).orderBy("_at")).alias("valid_to"),
    ).select(PERSON, *ADDRESS, version_id(PERSON).alias("version_id"), "valid_from", "valid_to")


def location_as_of(history: DataFrame, at: dt.datetime) -> DataFrame:
    """The version of each person in force at ``at``."""
    at_lit = F.lit(at).cast("timestamp_ntz")
    return history.filter((F.col("valid_from") <= at_lit)
                          & (F.col("valid_to").isNull() | (at_lit < F.col("valid_to")))) \
        .select(PERSON, *ADDRESS, "version_id")


def skipped_by_high_water(source: DataFrame, target: DataFrame, key: str = "order_item_key",
                          ts_col: str = "order_purchase_timestamp") -> DataFrame:
    """Source rows the strict high-water filter would never load although
    their key is missing from the target: at or before the target's mark.
    One row per key."""
    mark = target.agg(F.max(ts_col)).scalar()
    missing = source.join(target.select(key).distinct(), key, "left_anti")
    late = missing.filter(F.col(ts_col) <= mark)
    return top_by(late, [key], [ts_col, "order_id"], ["order_id", ts_col]).select(key, "order_id", ts_col)
