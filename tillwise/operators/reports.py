"""Reporting rollups over the marts and the item fact."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwise.functions import month_start
from tillwise.operators.customers import PERSON


def rfm_segment_summary(rfm: DataFrame) -> DataFrame:
    """Per RFM segment: people, total monetary and mean recency."""
    return rfm.groupBy("rfm_segment").agg(
        F.count(F.lit(1)).alias("customers"),
        F.sum("monetary").cast("decimal(38,2)").alias("total_monetary"),
        F.avg("recency_days").cast("double").alias("avg_recency_days"))


def churn_tier_summary(churn: DataFrame) -> DataFrame:
    """Per churn tier: people, one-time buyers and mean features."""
    return churn.groupBy("churn_risk_tier").agg(
        F.count(F.lit(1)).alias("customers"),
        F.count_if(F.col("is_one_time_buyer")).alias("one_time_buyers"),
        F.avg("avg_review_score").cast("double").alias("avg_review_score"),
        F.avg("pct_orders_delivered_late").cast("double").alias("avg_pct_late"))


def customer_profile_wide(dim: DataFrame, rfm: DataFrame, churn: DataFrame, ltv: DataFrame) -> DataFrame:
    """One reporting row per person: the dimension, RFM scores and segment,
    churn tier and estimated value.  A NULL person matches nothing."""
    r = rfm.select(F.col(PERSON).alias("_r"), "r_score", "f_score", "m_score", "rfm_segment")
    c = churn.select(F.col(PERSON).alias("_c"), "churn_risk_tier")
    v = ltv.select(F.col(PERSON).alias("_v"), "estimated_ltv")
    return (dim.join(r, F.col(PERSON) == F.col("_r"), "left")
            .join(c, F.col(PERSON) == F.col("_c"), "left")
            .join(v, F.col(PERSON) == F.col("_v"), "left")
            .select(*dim.columns, "r_score", "f_score", "m_score", "rfm_segment",
                    "churn_risk_tier", "estimated_ltv"))


def untranslated_categories(products: DataFrame, translation: DataFrame, enriched: DataFrame) -> DataFrame:
    """Categories with no exact lookup match, with products and item rows
    affected (case and spaces matter)."""
    cats = (products.filter(F.col("product_category_name").isNotNull())
            .join(translation.select("product_category_name"), "product_category_name", "left_anti")
            .groupBy("product_category_name").agg(F.count(F.lit(1)).alias("product_count")))
    items = (enriched.filter(F.col("product_category_name").isNotNull())
             .groupBy("product_category_name").agg(F.count(F.lit(1)).alias("item_count")))
    return (cats.join(items, "product_category_name", "left")
            .select("product_category_name", "product_count",
                    F.coalesce(F.col("item_count"), F.lit(0)).cast("long").alias("item_count")))


def category_monthly_revenue(enriched: DataFrame) -> DataFrame:
    """Per English category (NULL is one group) and purchase month: items,
    revenue and freight as exact decimals."""
    return (enriched.withColumn("purchase_month", month_start("order_purchase_timestamp"))
            .groupBy("product_category_name_english", "purchase_month").agg(
                F.count(F.lit(1)).alias("items"),
                F.sum("price").cast("decimal(20,2)").alias("revenue"),
                F.sum("freight_value").cast("decimal(20,2)").alias("freight")))


def seller_revenue(enriched: DataFrame) -> DataFrame:
    """Per seller: state, items, distinct orders, revenue and freight.  The
    distinct count first groups by (seller, order), which spreads a seller
    holding a large share of rows over many tasks."""
    return enriched.groupBy("seller_id").agg(
        F.max("seller_state").alias("seller_state"),
        F.count(F.lit(1)).alias("items"),
        F.count_distinct("order_id").alias("orders"),
        F.sum("price").cast("decimal(20,2)").alias("revenue"),
        F.sum("freight_value").cast("decimal(20,2)").alias("freight"))


def payment_type_mix(payments: DataFrame) -> DataFrame:
    """Per payment type (exact text): rows, distinct orders, amount paid and
    mean installments."""
    return payments.groupBy("payment_type").agg(
        F.count(F.lit(1)).alias("payments"),
        F.count_distinct("order_id").alias("orders"),
        F.sum("payment_value").cast("decimal(20,2)").alias("total_value"),
        F.avg("payment_installments").cast("double").alias("avg_installments"))


def customer_coordinates(dim: DataFrame, geolocation: DataFrame) -> DataFrame:
    """Mean coordinates of each person's current zip prefix (NULL when the
    prefix has no pings)."""
    g = geolocation.select(F.col("geolocation_zip_code_prefix").alias("_zip"),
                           "geolocation_lat", "geolocation_lng")
    return (dim.join(g, F.col("customer_zip_code_prefix") == F.col("_zip"), "left")
            .select(PERSON, "customer_zip_code_prefix", "customer_state",
                    "geolocation_lat", "geolocation_lng"))


def customer_zip_coverage(customers: DataFrame, geolocation: DataFrame) -> DataFrame:
    """Customer zip prefixes with no map pings, with customer rows holding
    them."""
    # Distinct prefixes first: one prefix can hold a large share of pings.
    pings = geolocation.select(F.col("geolocation_zip_code_prefix").alias("_zip")).distinct()
    return (customers.filter(F.col("customer_zip_code_prefix").isNotNull())
            .join(pings, F.col("customer_zip_code_prefix") == F.col("_zip"), "left_anti")
            .groupBy("customer_zip_code_prefix").agg(F.count(F.lit(1)).alias("customer_rows")))
