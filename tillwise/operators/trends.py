"""How people, sellers, prices and reviews develop over calendar months."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillwise.functions.dates import calendar_days, month_start, plus_one_day
from tillwise.operators.churn import churn_tier
from tillwise.operators.orders import PERSON


def monthly_cohort_retention(customer_orders: DataFrame) -> DataFrame:
    """Per month of first purchase and each later month with orders: how many
    people of that cohort ordered again, and their share.

    Months in which nobody of the cohort returned are listed with 0.  The
    NULL person is left out.
    """
    active = (customer_orders.filter(F.col(PERSON).isNotNull())
              .select(PERSON, month_start("order_purchase_timestamp").alias("month")))
    # The calendar bounds the months of a person, however many orders they place.
    people = active.groupBy(PERSON).agg(F.array_sort(F.collect_set("month")).alias("months"))
    people = people.select(F.element_at("months", 1).alias("cohort_month"), "months")
    all_months = active.agg(F.collect_set("month")).scalar()
    sizes = people.groupBy("cohort_month").agg(F.count("*").alias("cohort_people"))
    listed = sizes.select("*", F.explode(all_months).alias("order_month")).filter("order_month > cohort_month")
    returned = (people.select("cohort_month", F.explode("months").alias("order_month"))
                .groupBy("cohort_month", "order_month").agg(F.count("*").alias("returning_people")))
    returning = F.coalesce("returning_people", F.lit(0).cast("long"))
    return listed.join(returned, ["cohort_month", "order_month"], "left").select(
        "cohort_month", "order_month", "cohort_people", returning.alias("returning_people"),
        (returning / F.col("cohort_people")).alias("retention_rate"))


def churn_tier_backtest(customer_orders: DataFrame, cutoffs: Sequence[dt.datetime], days: int = 180) -> DataFrame:
    """The churn tiers as they would have been at each cutoff, and how many
    people of each tier ordered again within ``days``.

    Orders are first reduced to one row per person and span between two
    cutoffs, so all cutoffs are answered in one pass.  The NULL person only
    counts towards the latest order known at a cutoff.
    """
    points = F.array(*[F.lit(c).cast("timestamp_ntz") for c in sorted(cutoffs)])
    bought = F.col("order_purchase_timestamp")
    # An order is known at cutoff number i if its span is i or less.
    spans = (customer_orders.withColumn("span", F.size(F.filter(points, lambda c: c <= bought)))
             .groupBy(PERSON, "span")
             .agg(F.count_distinct("order_id").alias("orders"), F.min(bought).alias("first"), F.max(bought).alias("last")))
    latest = spans.agg(F.array(*[F.max(F.when(F.col("span") <= i, F.col("last"))) for i in range(len(cutoffs))])).scalar()
    people = (spans.filter(F.col(PERSON).isNotNull())
              .groupBy(PERSON).agg(F.collect_list(F.struct("span", "orders", "first", "last")).alias("spans"))
              .select("spans", F.posexplode(points).alias("i", "cutoff")))
    known = F.filter("spans", lambda s: s["span"] <= F.col("i"))
    following = F.array_min(F.filter("spans", lambda s: s["span"] > F.col("i"))["first"])
    snapshot = plus_one_day(F.element_at(latest, F.col("i") + 1))
    frequency = F.aggregate(known["orders"], F.lit(0).cast("long"), lambda total, n: total + n)
    returned = F.coalesce(following < F.col("cutoff") + F.make_dt_interval(F.lit(days)), F.lit(False))
    return (people.filter(F.size(known) > 0)
            .select("cutoff", churn_tier(calendar_days(snapshot, F.array_max(known["last"])), frequency)
                    .alias("churn_risk_tier"), returned.alias("returned"))
            .groupBy("cutoff", "churn_risk_tier")
            .agg(F.count("*").alias("people"), F.count_if("returned").alias("returned_people"))
            .withColumn("return_rate", F.col("returned_people") / F.col("people")))


def seller_delivery_performance(items: DataFrame, orders: DataFrame) -> DataFrame:
    """Per seller: orders, the share delivered late and the mean calendar days
    from purchase to delivery.

    An order counts once for each of its sellers.  Undelivered orders are not
    late and have no delivery days.
    """
    days = calendar_days("order_delivered_customer_date", "order_purchase_timestamp")
    once = orders.dropDuplicates(["order_id"]).select(
        "order_id", F.coalesce("is_delivered_late", F.lit(False)).alias("late"), days.alias("days"))
    return (items.select("seller_id", "order_id").distinct().join(once, "order_id")
            .groupBy("seller_id").agg(
                F.count("*").alias("orders"),
                F.avg(F.col("late").cast("int")).alias("late_delivery_rate"),
                F.avg("days").alias("mean_delivery_days")))


def review_response_time(reviews: DataFrame) -> DataFrame:
    """Per month of creation: staged reviews, those answered and the mean hours
    until the answer (NULL if none was answered).  Reviews without a creation
    time are left out."""
    waited = F.col("review_answer_timestamp") - F.col("review_creation_date")
    hours = waited.cast("interval second").cast("decimal(18,6)").cast("double") / 3600
    return (reviews.filter(F.col("review_creation_date").isNotNull())
            .groupBy(month_start("review_creation_date").alias("creation_month")).agg(
                F.count("*").alias("reviews"),
                F.count("review_answer_timestamp").alias("answered_reviews"),
                F.avg(hours).alias("mean_response_hours")))


def product_price_history(items: DataFrame, orders: DataFrame) -> DataFrame:
    """Per product and month with sales: items sold, lowest, highest and mean
    price, and the change of the mean since the last month with sales.

    Repeated rows of an item or an order count once.  The mean is taken in
    whole cents, so that it is rounded only once, with halves away from zero.
    """
    sold = (items.filter(F.col("product_id").isNotNull()).dropDuplicates(["order_id", "order_item_id"])
            .join(orders.dropDuplicates(["order_id"]).select("order_id", "order_purchase_timestamp"), "order_id"))
    months = sold.groupBy("product_id", month_start("order_purchase_timestamp").alias("sale_month")).agg(
        F.count("*").alias("items"), F.min("price").alias("lowest_price"), F.max("price").alias("highest_price"),
        F.sum((F.col("price") * 100).cast("long")).alias("cents"))
    mean = F.expr("sign(cents) * ((2 * abs(cents) + items) div (2 * items))").cast("decimal(12,0)") / 100
    before = F.lag("mean_price").over(Window.partitionBy("product_id").orderBy("sale_month"))
    return (months.withColumn("mean_price", mean.cast("decimal(10,2)"))
            .select("product_id", "sale_month", "items", "lowest_price", "highest_price", "mean_price",
                    (F.col("mean_price") - before).cast("decimal(11,2)").alias("price_change")))


def products_bought_together(items: DataFrame) -> DataFrame:
    """Pairs of products that share an order: in how many orders, and how many
    times more often than if products were bought independently (``lift``).

    An order's products count once each.  Items without a product are ignored.
    """
    # One shuffle by order serves the removal of repeats and both join sides.
    baskets = (items.filter(F.col("product_id").isNotNull()).select("order_id", "product_id")
               .repartition("order_id").distinct())
    orders = baskets.agg(F.count_distinct("order_id")).scalar().cast("double")
    sold = baskets.groupBy("product_id").agg(F.count("*").cast("double").alias("n"))
    pairs = (baskets.withColumnRenamed("product_id", "product_id_a")
             .join(baskets.withColumnRenamed("product_id", "product_id_b"), "order_id")
             .filter("product_id_a < product_id_b")
             .groupBy("product_id_a", "product_id_b").agg(F.count("*").alias("orders_together")))
    return (pairs.join(sold.select(F.col("product_id").alias("product_id_a"), F.col("n").alias("a")), "product_id_a")
            .join(sold.select(F.col("product_id").alias("product_id_b"), F.col("n").alias("b")), "product_id_b")
            .select("product_id_a", "product_id_b", "orders_together",
                    (F.col("orders_together") * orders / (F.col("a") * F.col("b"))).alias("lift")))
