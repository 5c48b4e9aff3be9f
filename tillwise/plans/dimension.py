"""The customer dimension, kept current from new orders only.

The stored table holds, for each run, the rows that it inserted or changed.  A
person's current row is that of their latest run, so a run reads the new orders
and the stored rows, and writes no row that stays as it is.  Rows are stored in
buckets by person: a run moves the new orders to the stored rows, never these.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwise.functions.rows import top_by
from tillwise.operators.customers import dim_customers, person_facts
from tillwise.operators.orders import ADDRESS, PERSON
from tillwise.sources.tables import create_parted_table, replace_parts, stored_table

RUN = "run"
BUCKETS = (16, PERSON)
COLUMNS = [PERSON, "first_order_date", "last_order_date", "lifetime_order_count", *ADDRESS, "lifetime_spend"]
SCHEMA = (f"{PERSON} string, first_order_date timestamp_ntz, last_order_date timestamp_ntz, lifetime_order_count bigint, "
          f"{', '.join(f'{c} string' for c in ADDRESS)}, lifetime_spend decimal(30,2), is_new boolean, {RUN} string")


def start_dimension(spark: SparkSession, table: str) -> None:
    """Store an empty dimension in place of what the table held."""
    create_parted_table(spark, table, SCHEMA, RUN, BUCKETS)


def current_dimension(changes: DataFrame) -> DataFrame:
    """Each person's row of their latest run."""
    return top_by(changes, [PERSON], [RUN], COLUMNS[1:]).select(COLUMNS)


def _known_before(changes: DataFrame) -> DataFrame:
    """What a run adds to: first order, number of orders and spend of each person."""
    run = F.col(RUN).cast("timestamp_ntz")
    return changes.groupBy(PERSON).agg(F.min("first_order_date").alias("first_order_date"), *(
        F.max_by(c, run).alias(c) for c in ("lifetime_order_count", "lifetime_spend")))


def dimension_run(spark: SparkSession, table: str, customer_orders: DataFrame, payments_summary: DataFrame | None,
                  at: dt.datetime) -> None:
    """Add the orders purchased before ``at`` and since the run before to the stored
    dimension.  Runs go forward in time; replaying one, also after a stop, gives the
    same table.  An order that arrives after the run for its time is not seen.
    Orders that come ``with_payments`` need no summary, which each run would join."""
    label = at.isoformat(sep=" ")
    before = stored_table(spark, table).where(F.col(RUN) < label)
    since = before.agg(F.max(F.col(RUN).cast("timestamp_ntz"))).scalar()
    bought = F.col("order_purchase_timestamp")
    new_orders = customer_orders.where((bought < F.lit(at).cast("timestamp_ntz")) & (since.isNull() | (bought >= since)))
    new = dim_customers(person_facts(new_orders, payments_summary)).repartition(*BUCKETS).alias("new")
    old = _known_before(before).alias("old")
    # The NULL person equals nobody in the join, which a null-safe one would not do in buckets.
    unknown = _known_before(before.where(F.col(PERSON).isNull()))

    def stored(column: str) -> Column:
        return F.coalesce(f"old.{column}", F.when(F.col(f"new.{PERSON}").isNull(), unknown.select(column).scalar()))

    zero = F.lit(0)
    rows = new.join(old.hint("merge"), F.col(f"new.{PERSON}") == F.col(f"old.{PERSON}"), "left").select(
        f"new.{PERSON}", F.coalesce(stored("first_order_date"), "new.first_order_date").alias("first_order_date"), "new.last_order_date",
        (F.coalesce(stored("lifetime_order_count"), zero) + F.col("new.lifetime_order_count")).alias("lifetime_order_count"),
        *(f"new.{c}" for c in ADDRESS),
        (F.coalesce(stored("lifetime_spend"), zero) + F.col("new.lifetime_spend")).cast("decimal(30,2)").alias("lifetime_spend"),
        stored("first_order_date").isNull().alias("is_new"), F.lit(label).alias(RUN))
    replace_parts(rows, table, RUN, [label], BUCKETS)
