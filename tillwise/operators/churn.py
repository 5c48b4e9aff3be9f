"""Churn-risk features and the rule-based tier (no model is trained).

The single-feature operators follow each feature's definition directly; the
mart ``customer_churn_risk`` reads them all from the person facts in one
pass.  Tests check that both routes agree.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillwise.functions import calendar_days
from tillwise.functions.rows import top_by
from tillwise.operators.customers import PERSON

TIERS = ("High", "Medium", "Low")


def order_gaps(customer_orders: DataFrame) -> DataFrame:
    """For every ``customer_orders`` row, the calendar days since the
    person's previous row in (purchase time, order id) order; NULL on the
    person's first row, 0 for same-day orders and for a repeat of a row.

    Only the first row of each purchase date can have a non-zero gap, and it
    is the distance to the person's previous purchase date.  So the window
    runs over distinct (person, date) pairs, at most one per calendar day
    per person however many orders a hot person places, and the rows get
    their gap back through a join.  Exact copies are counted before that:
    one takes the gap, the others follow it on the same day.
    """
    ts = F.col("order_purchase_timestamp")
    rows = (customer_orders.groupBy(PERSON, "order_id", "order_purchase_timestamp")
            .agg(F.count(F.lit(1)).alias("_copies")).withColumn("_day", ts.cast("date")))
    days = rows.groupBy(PERSON, "_day").agg(
        F.min(F.struct(ts.alias("ts"), F.col("order_id").alias("oid"))).alias("_first"))
    by_day = Window.partitionBy(PERSON).orderBy("_day")
    days = days.select(
        F.col(PERSON).alias("_p"), F.col("_day").alias("_d"), "_first",
        F.datediff(F.col("_day"), F.lag("_day").over(by_day)).alias("_day_gap"))
    joined = rows.join(days, F.col(PERSON).eqNullSafe(F.col("_p")) & F.col("_day").eqNullSafe(F.col("_d")))
    is_first_row = ts.eqNullSafe(F.col("_first.ts")) & F.col("order_id").eqNullSafe(F.col("_first.oid"))
    follows = F.when(F.col("_day").isNotNull(), F.lit(0))
    return (joined.withColumn("_copy", F.explode(F.sequence(F.lit(1).cast("long"), F.col("_copies"))))
            .select(PERSON, "order_id", "order_purchase_timestamp",
                    F.when(is_first_row & (F.col("_copy") == 1), F.col("_day_gap")).otherwise(follows).cast("int")
                    .alias("days_since_previous_order")))


def avg_gap_expr(first_ts: Column, last_ts: Column, rows: Column) -> Column:
    """Mean of consecutive gaps: they add up to the days between the first
    and last purchase, so the mean is that span over ``rows - 1``."""
    return F.when(rows > 1, calendar_days(last_ts, first_ts).cast("double") / (rows - 1))


def avg_order_gap(customer_orders: DataFrame) -> DataFrame:
    """Per person with more than one row: mean days between consecutive
    orders, same-day orders counting as 0."""
    ts = F.col("order_purchase_timestamp")
    per = customer_orders.groupBy(PERSON).agg(
        F.min(ts).alias("f"), F.max(ts).alias("l"), F.count(F.lit(1)).alias("n"))
    return per.filter(F.col("n") > 1).select(
        PERSON, avg_gap_expr(F.col("f"), F.col("l"), F.col("n")).alias("avg_days_between_orders"))


def avg_review_score(customer_orders: DataFrame, reviews: DataFrame) -> DataFrame:
    """Per person: mean staged review score over their reviewed order rows
    (a repeated row counts again); NULL when none is reviewed."""
    joined = customer_orders.select(PERSON, "order_id").join(
        reviews.select("order_id", "review_score"), "order_id", "left")
    return joined.groupBy(PERSON).agg(F.avg("review_score").cast("double").alias("avg_review_score"))


def late_delivery_rate(customer_orders: DataFrame) -> DataFrame:
    """Per person: late rows over all rows; undelivered rows count as not
    late."""
    return customer_orders.groupBy(PERSON).agg(
        (F.count_if(F.col("is_delivered_late")) / F.count(F.lit(1))).cast("double")
        .alias("pct_orders_delivered_late"))


def order_activity(customer_orders: DataFrame, snapshot_date: Column) -> DataFrame:
    """Per person over all statuses: days since the last order, distinct
    orders and whether that is exactly one."""
    per = customer_orders.groupBy(PERSON).agg(
        F.max("order_purchase_timestamp").alias("_last"),
        F.count_distinct("order_id").alias("order_frequency"))
    return per.select(
        PERSON, calendar_days(snapshot_date, F.col("_last")).alias("recency_days"),
        "order_frequency", (F.col("order_frequency") == 1).alias("is_one_time_buyer"))


def last_order_status(customer_orders: DataFrame) -> DataFrame:
    """Status of each person's latest order; the greater order id wins a tie
    on purchase time."""
    return top_by(customer_orders, [PERSON], ["order_purchase_timestamp", "order_id", "order_status"],
                  ["order_status"]).withColumnRenamed("order_status", "last_order_status")


def churn_tier(recency: Column, frequency: Column, high_days: int = 180, medium_days: int = 90) -> Column:
    """High: quiet for over ``high_days`` after a single order.  Medium: quiet
    that long after several orders, or over ``medium_days`` after a single
    one.  Everyone else is Low."""
    return (F.when((recency > high_days) & (frequency == 1), "High")
            .when(recency > high_days, "Medium")
            .when((recency > medium_days) & (frequency == 1), "Medium")
            .otherwise("Low"))


def customer_churn_risk(facts: DataFrame, snapshot_date: Column, high_days: int = 180,
                        medium_days: int = 90) -> DataFrame:
    """Churn features per person, all statuses, and the tier.

    Only recency and order count decide the tier.  The NULL person keeps its
    recency and order count but, as a NULL join key would, gets no gap,
    review, late rate or last status.
    """
    known = F.col(PERSON).isNotNull()
    recency = calendar_days(snapshot_date, F.col("last_order_date"))
    gap = avg_gap_expr(F.col("first_order_date"), F.col("last_order_date"), F.col("row_count"))
    review = F.col("review_sum").cast("double") / F.col("review_rows")
    late = F.col("late_rows").cast("double") / F.col("row_count")
    return facts.select(
        PERSON,
        recency.alias("recency_days"),
        F.col("order_count").alias("order_frequency"),
        F.when(known, gap).alias("avg_days_between_orders"),
        (F.col("order_count") == 1).alias("is_one_time_buyer"),
        F.when(known & (F.col("review_rows") > 0), review).alias("avg_review_score"),
        F.when(known, late).alias("pct_orders_delivered_late"),
        F.when(known, F.col("latest.status")).alias("last_order_status"),
        churn_tier(recency, F.col("order_count"), high_days, medium_days).alias("churn_risk_tier"))
