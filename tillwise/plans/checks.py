"""The project's 55 data checks over staged, intermediate and mart relations.

Declared checks (not null, unique, accepted values, relationships) are data
in the tables below; three hand-written checks complete the suite.  Only
payment reconciliation is a warning; every other check is an error.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwise.operators import quality
from tillwise.operators.churn import TIERS
from tillwise.operators.rfm import SEGMENTS
from tillwise.plans.pipeline import CustomerAnalytics

# Order statuses a staged order may carry (exact, case-sensitive).
ORDER_STATUSES = ("delivered", "shipped", "canceled", "unavailable", "invoiced", "processing",
                  "created", "approved")
SCORES = (1, 2, 3, 4, 5)

# (relation, column) pairs declared not null, per layer.
STAGING_NOT_NULL = [
    ("stage_customers", "customer_id"), ("stage_customers", "customer_unique_id"),
    ("stage_orders", "order_id"), ("stage_orders", "customer_id"),
    ("stage_order_items", "product_id"), ("stage_order_items", "seller_id"),
    ("stage_order_items", "order_id"), ("stage_order_payments", "order_id"),
    ("stage_order_reviews", "order_id"), ("stage_products", "product_id"),
    ("stage_sellers", "seller_id"), ("stage_geolocation", "geolocation_zip_code_prefix"),
    ("stage_category_translation", "product_category_name"),
]
STAGING_UNIQUE = [
    ("stage_customers", "customer_id"), ("stage_orders", "order_id"),
    ("stage_order_reviews", "order_id"), ("stage_products", "product_id"),
    ("stage_sellers", "seller_id"), ("stage_geolocation", "geolocation_zip_code_prefix"),
    ("stage_category_translation", "product_category_name"),
]
STAGING_ACCEPTED = [
    ("stage_orders", "order_status", ORDER_STATUSES),
    ("stage_order_reviews", "review_score", SCORES),
]
# (child relation, child column, parent relation, parent column)
STAGING_RELATIONSHIPS = [
    ("stage_orders", "customer_id", "stage_customers", "customer_id"),
    ("stage_order_items", "product_id", "stage_products", "product_id"),
    ("stage_order_items", "seller_id", "stage_sellers", "seller_id"),
    ("stage_order_items", "order_id", "stage_orders", "order_id"),
    ("stage_order_payments", "order_id", "stage_orders", "order_id"),
]
INTERMEDIATE_NOT_NULL = [
    ("order_payments_summary", "order_id"), ("customer_orders", "order_id"),
    ("customer_orders", "customer_unique_id"), ("customer_location_current", "customer_unique_id"),
    ("order_items_enriched", "order_item_key"),
]
INTERMEDIATE_UNIQUE = [
    ("order_payments_summary", "order_id"), ("customer_orders", "order_id"),
    ("customer_location_current", "customer_unique_id"), ("order_items_enriched", "order_item_key"),
]
MARTS = ["dim_customers", "customer_rfm", "customer_churn_risk", "customer_ltv"]
MART_ACCEPTED = [
    ("customer_rfm", "r_score", SCORES), ("customer_rfm", "f_score", SCORES),
    ("customer_rfm", "m_score", SCORES), ("customer_rfm", "rfm_segment", SEGMENTS),
    ("customer_churn_risk", "churn_risk_tier", TIERS),
]
MART_RELATIONSHIPS = [
    (m, "customer_unique_id", "dim_customers", "customer_unique_id")
    for m in ("customer_rfm", "customer_churn_risk", "customer_ltv")
]

ALL_NOT_NULL = STAGING_NOT_NULL + INTERMEDIATE_NOT_NULL + [(m, "customer_unique_id") for m in MARTS]
ALL_UNIQUE = STAGING_UNIQUE + INTERMEDIATE_UNIQUE + [(m, "customer_unique_id") for m in MARTS]
ALL_ACCEPTED = STAGING_ACCEPTED + MART_ACCEPTED
ALL_RELATIONSHIPS = STAGING_RELATIONSHIPS + MART_RELATIONSHIPS


def _value(col: str) -> F.Column:
    return F.col(col).cast("string").alias("value")


def not_null_counts(ca: CustomerAnalytics, uses=STAGING_NOT_NULL) -> DataFrame:
    """``(relation, column_name, violations)`` for every use, clean ones
    included.  Uses of one relation share a single scan."""
    parts = []
    for rel in dict.fromkeys(r for r, _ in uses):
        cols = [c for r, c in uses if r == rel]
        counts = getattr(ca, rel).agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in cols])
        parts.append(counts.select(F.explode(F.array(*[
            F.struct(F.lit(rel).alias("relation"), F.lit(c).alias("column_name"),
                     F.col(c).alias("violations")) for c in cols])).alias("_u")).select("_u.*"))
    return reduce(DataFrame.unionByName, parts)


def unique_violations(ca: CustomerAnalytics, uses=STAGING_UNIQUE) -> DataFrame:
    """``(relation, column_name, value, occurrences)`` for repeated values."""
    return reduce(DataFrame.unionByName, [
        quality.check_unique(getattr(ca, rel), col).select(
            F.lit(rel).alias("relation"), F.lit(col).alias("column_name"), _value(col), "occurrences")
        for rel, col in uses])


def accepted_value_violations(ca: CustomerAnalytics, uses=STAGING_ACCEPTED) -> DataFrame:
    """``(relation, column_name, value, occurrences)`` for values off the list."""
    return reduce(DataFrame.unionByName, [
        quality.check_accepted_values(getattr(ca, rel), col, values).select(
            F.lit(rel).alias("relation"), F.lit(col).alias("column_name"), _value(col), "occurrences")
        for rel, col, values in uses])


def relationship_violations(ca: CustomerAnalytics, uses=STAGING_RELATIONSHIPS) -> DataFrame:
    """``(relation, column_name, value, occurrences)`` for orphan child keys."""
    return reduce(DataFrame.unionByName, [
        quality.check_relationship(getattr(ca, child), col, getattr(ca, parent), field)
        .groupBy(col).agg(F.count(F.lit(1)).alias("occurrences")).select(
            F.lit(child).alias("relation"), F.lit(col).alias("column_name"), _value(col), "occurrences")
        for child, col, parent, field in uses])


def custom_checks(ca: CustomerAnalytics) -> list[quality.Check]:
    """The three hand-written checks."""
    return [
        quality.Check("mart_coverage", "error", quality.check_mart_coverage(
            ca.customer_rfm, ca.customer_churn_risk, ca.customer_ltv)),
        quality.Check("no_negative_ltv", "error", quality.check_non_negative_ltv(ca.customer_ltv)),
        quality.Check("payment_reconciliation", "warn", quality.check_payment_reconciliation(
            ca.stage_order_items, ca.order_payments_summary)),
    ]


def column_rules() -> dict[str, list[quality.ColumnRule]]:
    """The 44 checks that look at one column each, by relation."""
    rules = [(rel, quality.ColumnRule(f"not_null_{rel}_{col}", col, "not_null")) for rel, col in ALL_NOT_NULL]
    rules += [(rel, quality.ColumnRule(f"unique_{rel}_{col}", col, "unique")) for rel, col in ALL_UNIQUE]
    rules += [(rel, quality.ColumnRule(f"accepted_values_{rel}_{col}", col, "accepted", tuple(values)))
              for rel, col, values in ALL_ACCEPTED]
    return {rel: [rule for r, rule in rules if r == rel] for rel in dict.fromkeys(r for r, _ in rules)}


def other_checks(ca: CustomerAnalytics) -> list[quality.Check]:
    """The checks between relations; those of relationships count distinct orphan keys."""
    return custom_checks(ca) + [
        quality.Check(f"relationships_{child}_{col}", "error",
                      quality.check_relationship(getattr(ca, child), col, getattr(ca, parent), field).select(col).distinct())
        for child, col, parent, field in ALL_RELATIONSHIPS]


def quality_suite(ca: CustomerAnalytics) -> DataFrame:
    """One row for each of the 55 checks: ``check_name, severity, violations, status``.
    All checks on the columns of one relation share a scan."""
    columns = reduce(DataFrame.unionByName, (
        quality.column_violations(getattr(ca, rel), rules) for rel, rules in column_rules().items()))
    columns = columns.select("check_name", F.lit("error").alias("severity"), "violations")
    return quality.with_status(columns).unionByName(quality.quality_report(other_checks(ca)))
