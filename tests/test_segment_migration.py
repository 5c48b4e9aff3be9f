"""Monthly scorings in one pass against one scoring per month."""

import datetime as dt
from collections import Counter

from pyspark.sql import functions as F

from tests.helpers import rows_of
from tillwise.operators import customers, rfm
from tillwise.plans.jobs import rfm_segment_migration
from tillwise.plans.pipeline import CustomerAnalytics


def scored_at(ca, at):
    """``customer_rfm`` as if only orders before ``at`` were known."""
    known = ca.customer_orders.where(F.col("order_purchase_timestamp") < F.lit(at).cast("timestamp_ntz"))
    facts = customers.person_facts(known, ca.order_payments_summary)
    return rfm.customer_rfm(rfm.rfm_metrics(facts, customers.snapshot_from_facts(facts)))


def test_each_month_equals_its_own_scoring(spark, small_dir, odd_dir):
    months = [dt.datetime(2021, 4, 1), dt.datetime(2022, 7, 1), dt.datetime(2024, 3, 1)]
    for folder in (small_dir, odd_dir):
        ca = CustomerAnalytics.from_folder(spark, folder)
        metrics = rfm.rfm_metrics_at(ca.customer_orders, ca.order_payments_summary, months)
        together = rfm.customer_rfm(metrics, within=["snapshot"])
        for at in months:
            one = together.where(F.col("snapshot") == F.lit(at).cast("timestamp_ntz")).drop("snapshot")
            assert rows_of(one) == rows_of(scored_at(ca, at))


def test_moves_between_two_months(spark, small_dir):
    ca = CustomerAnalytics.from_folder(spark, small_dir)
    before, after = ({r.customer_unique_id: r.rfm_segment for r in scored_at(ca, at).collect() if r.customer_unique_id}
                     for at in (dt.datetime(2023, 1, 1), dt.datetime(2023, 2, 1)))
    found = rfm_segment_migration(spark, small_dir).collect()
    moved = {(r.from_segment, r.to_segment): r.people for r in found if r.snapshot_month == dt.datetime(2023, 2, 1)}
    assert moved == Counter((before.get(person), segment) for person, segment in after.items())
    people = Counter()
    for r in found:
        people[r.snapshot_month] += r.people
    totals = [people[month] for month in sorted(people)]
    assert max(people) == dt.datetime(2024, 3, 1) and totals == sorted(totals)
