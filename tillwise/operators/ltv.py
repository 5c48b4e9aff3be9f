"""Lifetime value: what a person has paid and an extrapolated estimate."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwise.operators.churn import avg_gap_expr
from tillwise.operators.customers import PERSON, lifetime_spend


def estimated_ltv(spend: Column, orders: Column, lifespan: Column, gap: Column) -> Column:
    """(spend / orders) x (lifespan / gap) in double, falling back to the
    spend when any part is missing or the gap is 0.  The fallback is not a
    floor: a slow repeat buyer can be estimated below what they paid."""
    spend_d = spend.cast("double")
    est = (spend_d / F.nullif(orders.cast("double"), F.lit(0.0))) * (lifespan / F.nullif(gap, F.lit(0.0)))
    return F.coalesce(est, spend_d)


def customer_ltv(facts: DataFrame, lifespan: DataFrame) -> DataFrame:
    """One row per person: ``historical_ltv`` (lifetime spend) and
    ``estimated_ltv``, from the person's own facts.  The lifespan is a one-row
    table read as a scalar subquery.  The NULL person has no order gap."""
    span = lifespan.select(F.col("avg_customer_lifespan_days")).scalar()
    gap = F.when(F.col(PERSON).isNotNull(), avg_gap_expr(
        F.col("first_order_date"), F.col("last_order_date"), F.col("row_count")))
    return facts.select(
        PERSON, lifetime_spend().alias("historical_ltv"),
        estimated_ltv(lifetime_spend(), F.col("order_count"), span, gap).alias("estimated_ltv"))
