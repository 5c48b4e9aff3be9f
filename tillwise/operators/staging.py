"""Staging: project, type and clean each raw source.

Staged relations keep every raw row unless a rule below says otherwise, so
repeats and odd values stay visible to the data checks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwise.functions import parse_review_score, parse_timestamp_text, to_cents, valid_review_score
from tillwise.functions.rows import top_by


def stage_customers(raw: DataFrame) -> DataFrame:
    """Order-level customer id, person id and address, unchanged."""
    return raw.select("customer_id", "customer_unique_id", "customer_zip_code_prefix",
                      "customer_city", "customer_state")


def stage_orders(raw: DataFrame) -> DataFrame:
    """Orders with typed timestamps and ``is_delivered_late``: delivered
    strictly after the estimate, compared at full precision; NULL when either
    time is missing."""
    return raw.select(
        "order_id", "customer_id", "order_status",
        F.col("order_purchase_timestamp").cast("timestamp_ntz").alias("order_purchase_timestamp"),
        F.col("order_approved_at").cast("timestamp_ntz").alias("order_approved_at"),
        F.col("order_delivered_carrier_date").cast("timestamp_ntz").alias("order_delivered_carrier_date"),
        F.col("order_delivered_customer_date").cast("timestamp_ntz").alias("order_delivered_customer_date"),
        F.col("order_estimated_delivery_date").cast("timestamp_ntz").alias("order_estimated_delivery_date"),
    ).withColumn("is_delivered_late",
                 F.col("order_delivered_customer_date") > F.col("order_estimated_delivery_date"))


def stage_order_items(raw: DataFrame) -> DataFrame:
    """Items with price and freight in cents; ``item_total`` adds the two
    amounts after each is rounded (1.005 + 1.005 gives 2.02)."""
    price = to_cents("price")
    freight = to_cents("freight_value")
    return raw.select(
        "order_id", "order_item_id", "product_id", "seller_id",
        F.col("shipping_limit_date").cast("timestamp_ntz").alias("shipping_limit_date"),
        price.alias("price"), freight.alias("freight_value"),
        (price + freight).alias("item_total"))


def stage_order_payments(raw: DataFrame) -> DataFrame:
    """Payments with the amount in cents; zero-value rows are kept."""
    return raw.select("order_id", "payment_sequential", "payment_type", "payment_installments",
                      to_cents("payment_value").alias("payment_value"))


def typed_reviews(raw: DataFrame) -> DataFrame:
    """Reviews with an order id, with their two times parsed; no comment text."""
    return raw.filter(F.col("order_id").isNotNull()).select(
        "review_id", "order_id", "review_score",
        parse_timestamp_text("review_creation_date").alias("_created"),
        parse_timestamp_text("review_answer_timestamp").alias("_answered"))


# Ranking of reviews within an order: creation time, answer time, review id,
# all descending with NULLs last; the score only makes ties repeatable.
REVIEW_RANK = ["_created", "_answered", "review_id", "review_score"]


def latest_reviews(raw: DataFrame) -> DataFrame:
    """The first-ranked raw review of each order (NULL order ids dropped),
    before any score validation."""
    return top_by(typed_reviews(raw), ["order_id"], REVIEW_RANK, REVIEW_RANK)


def stage_order_reviews(raw: DataFrame) -> DataFrame:
    """One review per order: the latest by creation time (then answer time,
    then review id), kept only if its score is a whole integer from 1 to 5.

    Ranking comes first: an invalid latest review removes the order even if
    an older valid one exists.  Unreadable times are NULL, never an error.
    """
    top = latest_reviews(raw)
    return top.filter(valid_review_score("review_score")).select(
        "review_id", "order_id",
        parse_review_score("review_score").alias("review_score"),
        F.col("_created").alias("review_creation_date"),
        F.col("_answered").alias("review_answer_timestamp"))


def review_quarantine(raw: DataFrame) -> DataFrame:
    """Raw review rows that staging drops, each with the first reason that
    applies: ``null_order_id``, ``duplicate`` (an extra copy of an identical
    row), ``superseded`` (a better-ranked review of the order exists) or
    ``invalid_score`` (the order's first-ranked review has a bad score).

    Staged rows plus quarantined rows give back every raw row.
    """
    out_cols = ["review_id", "order_id", "review_score", "review_creation_date"]
    nulls = raw.filter(F.col("order_id").isNull()).select(*out_cols, F.lit("null_order_id").alias("reason"))

    # A digest stands for the comments, so their text is not moved between tasks.
    texts = [F.coalesce(F.sha2(c, 256), F.lit("")) for c in ("review_comment_title", "review_comment_message")]
    rows = (raw.filter(F.col("order_id").isNotNull())
            .select(*out_cols, "review_answer_timestamp", F.concat_ws("/", *texts).alias("_comments"),
                    parse_timestamp_text("review_creation_date").alias("_created"),
                    parse_timestamp_text("review_answer_timestamp").alias("_answered")))
    rows = rows.groupBy(*rows.columns).agg(F.count(F.lit(1)).alias("_copies"))
    rank = [*REVIEW_RANK, "review_creation_date", "review_answer_timestamp", "_comments"]
    best = rows.groupBy("order_id").agg(F.max(F.struct(*rank)).alias("_best"))
    reason = (F.when(F.col("_copy") > 1, F.lit("duplicate"))
              .when(~F.struct(*rank).eqNullSafe(F.col("_best")), F.lit("superseded"))
              .when(~valid_review_score("review_score"), F.lit("invalid_score")))
    dropped = (rows.join(best, "order_id")
               .withColumn("_copy", F.explode(F.sequence(F.lit(1).cast("long"), F.col("_copies"))))
               .select(*out_cols, reason.alias("reason")).filter(F.col("reason").isNotNull()))
    return nulls.unionByName(dropped)


def stage_geolocation(raw: DataFrame) -> DataFrame:
    """One row per zip prefix: mean coordinates over every ping (repeats and
    outliers included) and the smallest non-NULL city and state text, each
    chosen on its own.  A hot prefix costs nothing extra: the aggregation
    combines on the map side."""
    return raw.groupBy("geolocation_zip_code_prefix").agg(
        F.avg("geolocation_lat").alias("geolocation_lat"),
        F.avg("geolocation_lng").alias("geolocation_lng"),
        F.min("geolocation_city").alias("geolocation_city"),
        F.min("geolocation_state").alias("geolocation_state"))


def stage_products(raw: DataFrame) -> DataFrame:
    """Products: id, exact category text, weight and three dimensions."""
    return raw.select("product_id", "product_category_name", "product_weight_g",
                      "product_length_cm", "product_height_cm", "product_width_cm")


def stage_sellers(raw: DataFrame) -> DataFrame:
    """Sellers: id, zip prefix, city and state, unchanged."""
    return raw.select("seller_id", "seller_zip_code_prefix", "seller_city", "seller_state")


def stage_category_translation(seed: DataFrame) -> DataFrame:
    """Category lookup exactly as given, misspellings included."""
    return seed.select("product_category_name", "product_category_name_english")
