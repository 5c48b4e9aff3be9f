"""Recency, frequency and monetary scoring."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillwise.functions import calendar_days, plus_one_day
from tillwise.operators.customers import PERSON, rfm_included
from tillwise.operators.scoring import quantile_score
from tillwise.session import ensure_checkpoint_dir

SEGMENTS = ("Champions", "Loyal", "New", "At Risk", "Hibernating", "Needs Attention")

METRIC_COLUMNS = [PERSON, "last_order_date", "recency_days", "frequency", "monetary"]


def rfm_metrics(facts: DataFrame, snapshot_date: Column) -> DataFrame:
    """Per person over orders not canceled or unavailable (nor NULL status):
    last purchase, recency in calendar days to ``snapshot_date``, distinct
    orders and total paid (NULL when none of those orders has payments).
    ``snapshot_date`` itself is computed over every status."""
    return facts.filter(F.col("included_rows") > 0).select(
        PERSON,
        F.col("included_last_ts").alias("last_order_date"),
        calendar_days(snapshot_date, F.col("included_last_ts")).alias("recency_days"),
        F.col("included_orders").alias("frequency"),
        F.col("included_spend").cast("decimal(30,2)").alias("monetary"))


def rfm_segment(r: Column, f: Column, m: Column) -> Column:
    """Segment label; the first matching rule wins."""
    return (F.when((r >= 4) & (f >= 4) & (m >= 4), "Champions")
            .when((f >= 4) & (m >= 3), "Loyal")
            .when((r >= 4) & (f <= 2), "New")
            .when((r <= 2) & (f >= 3), "At Risk")
            .when((r <= 2) & (f <= 2), "Hibernating")
            .otherwise("Needs Attention"))


def customer_rfm(metrics: DataFrame, buckets: int = 5, within: Sequence[str] = ()) -> DataFrame:
    """Scores recency (fewer days is better), frequency and monetary into
    equal-count buckets and assigns one of six segments.  With ``within``, each
    group of these columns is scored on its own, all in the same passes.

    The metrics are checkpointed once so the heavy rollup behind them runs a
    single time; each score is then one range shuffle of the per-person rows,
    chained so no join is needed.
    """
    ensure_checkpoint_dir(metrics.sparkSession)
    scored = metrics.select(*within, *METRIC_COLUMNS).checkpoint(eager=True)
    scored = quantile_score(scored, "recency_days", PERSON, "r_score", higher_is_better=False, buckets=buckets, within=within)
    scored = quantile_score(scored, "frequency", PERSON, "f_score", buckets=buckets, within=within)
    scored = quantile_score(scored, "monetary", PERSON, "m_score", buckets=buckets, within=within)
    return scored.select(
        *within, *METRIC_COLUMNS, "r_score", "f_score", "m_score",
        rfm_segment(F.col("r_score"), F.col("f_score"), F.col("m_score")).alias("rfm_segment"))


def rfm_metrics_at(customer_orders: DataFrame, payments_summary: DataFrame, instants: Sequence[dt.datetime]) -> DataFrame:
    """``rfm_metrics`` at each of several instants, from the orders purchased
    before it: one row per ``snapshot`` and person, computed in one pass.

    Orders collapse to one row per person and span between two instants.  A
    person's state after one of these holds until the next one with orders.
    """
    ensure_checkpoint_dir(customer_orders.sparkSession)
    points = F.array(*[F.lit(at).cast("timestamp_ntz") for at in sorted(instants)])
    bought = F.col("order_purchase_timestamp")
    # An order is known at instant number i, from 0, if its span is i or less.
    rows = (customer_orders.join(payments_summary.select("order_id", "total_payment_value"), "order_id", "left")
            .withColumn("span", F.size(F.filter(points, lambda at: at <= bought)))
            .where(F.col("span") < len(instants))
            .groupBy(PERSON, "order_id", "span").agg(
                F.max(bought).alias("any_last"), F.max(F.when(rfm_included(), bought)).alias("last"),
                F.sum(F.when(rfm_included(), F.col("total_payment_value"))).alias("spend"))
            .groupBy(PERSON, "span").agg(
                F.max("any_last").alias("any_last"), F.max("last").alias("last"), F.count("last").alias("orders"),
                F.sum("spend").cast("decimal(30,2)").alias("spend"))).checkpoint()
    latest = rows.agg(F.array(*[F.max(F.when(F.col("span") <= i, F.col("any_last")))
                                for i in range(len(instants))])).scalar()
    person = Window.partitionBy(PERSON).orderBy("span")
    states = rows.where("orders > 0").select(
        PERSON, F.max("last").over(person).alias("last_order_date"), F.sum("orders").over(person).alias("frequency"),
        F.sum("spend").over(person).cast("decimal(30,2)").alias("monetary"),
        "span", F.coalesce(F.lead("span").over(person) - 1, F.lit(len(instants) - 1)).alias("until"))
    states = states.withColumn("i", F.explode(F.sequence("span", "until")))
    snapshot_date = plus_one_day(F.element_at(latest, F.col("i") + 1))
    return states.select(F.element_at(points, F.col("i") + 1).alias("snapshot"), PERSON, "last_order_date",
                         calendar_days(snapshot_date, "last_order_date").alias("recency_days"), "frequency", "monetary")


def segment_migration(scored: DataFrame) -> DataFrame:
    """How many people moved from each segment to each other one, between each
    ``snapshot`` and the one before.  ``from_segment`` is NULL for people who are
    new; those who stay count too, the NULL person does not."""
    before = F.lag("rfm_segment").over(Window.partitionBy(PERSON).orderBy("snapshot"))
    return (scored.where(F.col(PERSON).isNotNull())
            .select("snapshot", before.alias("from_segment"), F.col("rfm_segment").alias("to_segment"))
            .groupBy(F.col("snapshot").alias("snapshot_month"), "from_segment", "to_segment").agg(F.count("*").alias("people")))


def recency_score(metrics: DataFrame, buckets: int = 5) -> DataFrame:
    """Only the recency score: ``customer_unique_id, recency_days, r_score``."""
    scored = quantile_score(metrics.select(PERSON, "recency_days"), "recency_days", PERSON,
                            "r_score", higher_is_better=False, buckets=buckets)
    return scored.select(PERSON, "recency_days", "r_score")
