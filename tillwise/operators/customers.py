"""Per-person facts and the customer dimension.

Every mart is a per-person rollup of ``customer_orders``.  Instead of one
pass per feature, all of them come from one two-level aggregation:

* level 1, per ``(person, order_id)``: row counts, time range, payments,
  late flags, reviews and the latest-row candidate.  When the input is
  already partitioned by ``order_id`` (it comes out of joins on that key)
  this level needs no shuffle of its own, and it spreads a hot person over
  many tasks;
* level 2, per person: sums, minima and maxima of level 1, where ``count``
  of level-1 groups is the distinct-order count.  Each task combines its
  rows before the shuffle, so a person holding a third of all orders costs
  one row per task.

The dimension, RFM metrics, churn features and lifetime value then read the
facts, which a full build stores once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwise.functions import calendar_days, plus_one_day
from tillwise.operators.orders import ADDRESS, PERSON

# Statuses left out of RFM (a NULL status is left out too).
RFM_EXCLUDED_STATUSES = ("canceled", "unavailable")


def rfm_included(excluded: tuple[str, ...] = RFM_EXCLUDED_STATUSES) -> Column:
    status = F.col("order_status")
    return status.isNotNull() & ~status.isin(*excluded)


def with_payments(customer_orders: DataFrame, payments_summary: DataFrame) -> DataFrame:
    """Each order row with what was paid for the order, NULL if nothing was."""
    return customer_orders.join(payments_summary.select("order_id", "total_payment_value"), "order_id", "left")


def person_facts(customer_orders: DataFrame, payments_summary: DataFrame | None = None,
                 reviews: DataFrame | None = None,
                 excluded: tuple[str, ...] = RFM_EXCLUDED_STATUSES) -> DataFrame:
    """One row per person (NULL forms one group) with every feature the marts
    need.  ``payments_summary`` and ``reviews`` (staged, one per order) are
    optional; their columns are NULL when left out.  Orders that already come
    ``with_payments`` need no summary."""
    rows = customer_orders
    if payments_summary is not None:
        rows = with_payments(rows, payments_summary)
    elif "total_payment_value" not in rows.columns:
        rows = rows.withColumn("total_payment_value", F.lit(None).cast("decimal(20,2)"))
    if reviews is not None:
        rows = rows.join(reviews.select("order_id", "review_score"), "order_id", "left")
    else:
        rows = rows.withColumn("review_score", F.lit(None).cast("int"))

    ts = F.col("order_purchase_timestamp")
    included = rfm_included(excluded)
    per_order = rows.groupBy(PERSON, "order_id").agg(
        F.count(F.lit(1)).alias("rows"),
        F.min(ts).alias("first_ts"),
        F.max(ts).alias("last_ts"),
        F.sum("total_payment_value").alias("spend"),
        F.count_if(F.col("is_delivered_late")).alias("late_rows"),
        F.sum("review_score").alias("review_sum"),
        F.count("review_score").alias("review_rows"),
        F.max(F.struct(ts.alias("ts"), F.col("order_id").alias("order_id"),
                       F.col("order_status").alias("status"),
                       *[F.col(c).alias(c) for c in ADDRESS])).alias("latest"),
        F.count_if(included).alias("included_rows"),
        F.max(F.when(included, ts)).alias("included_last_ts"),
        F.sum(F.when(included, F.col("total_payment_value"))).alias("included_spend"))

    return per_order.groupBy(PERSON).agg(
        F.count("order_id").alias("order_count"),
        F.sum("rows").alias("row_count"),
        F.min("first_ts").alias("first_order_date"),
        F.max("last_ts").alias("last_order_date"),
        F.sum("spend").alias("spend"),
        F.sum("late_rows").alias("late_rows"),
        F.sum("review_sum").alias("review_sum"),
        F.sum("review_rows").alias("review_rows"),
        F.max("latest").alias("latest"),
        F.count(F.when(F.col("included_rows") > 0, F.col("order_id"))).alias("included_orders"),
        F.sum("included_rows").alias("included_rows"),
        F.max("included_last_ts").alias("included_last_ts"),
        F.sum("included_spend").alias("included_spend"))


def as_of_date(customer_orders: DataFrame) -> DataFrame:
    """One row: ``snapshot_date``, the latest purchase of any status plus one
    day.  Never the wall clock, so reruns agree."""
    return customer_orders.agg(plus_one_day(F.max("order_purchase_timestamp")).alias("snapshot_date"))


def snapshot_from_facts(facts: DataFrame) -> Column:
    """The as-of date as a scalar subquery over the person facts."""
    return facts.agg(plus_one_day(F.max("last_order_date"))).scalar()


def lifetime_spend() -> Column:
    """Total paid, 0.00 when nothing was; the NULL person matches no payment."""
    return F.when(F.col(PERSON).isNotNull(), F.coalesce(F.col("spend"), F.lit(0))).otherwise(F.lit(0)).cast("decimal(30,2)")


def dim_customers(facts: DataFrame) -> DataFrame:
    """The customer dimension: first and last purchase, distinct orders,
    current address and total paid (0.00 when nothing was paid).

    The NULL person is kept as a row but, like a join on a NULL key, it
    matches no address and no payment total.
    """
    known = F.col(PERSON).isNotNull()
    return facts.select(
        PERSON, "first_order_date", "last_order_date",
        F.col("order_count").alias("lifetime_order_count"),
        *[F.when(known, F.col(f"latest.{c}")).alias(c) for c in ADDRESS],
        lifetime_spend().alias("lifetime_spend"))


def repeat_buyer_lifespan(dim: DataFrame) -> DataFrame:
    """One row: mean calendar days from first to last order over people with
    more than one order; NULL when there are none."""
    return (dim.filter(F.col("lifetime_order_count") > 1)
            .agg(F.avg(calendar_days("last_order_date", "first_order_date")).cast("double")
                 .alias("avg_customer_lifespan_days")))
