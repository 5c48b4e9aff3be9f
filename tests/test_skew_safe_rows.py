"""Results that must not depend on how rows are laid out."""

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from tests.helpers import rows_of
from tillwise.operators.churn import order_gaps
from tillwise.operators.staging import review_quarantine
from tillwise.plans.pipeline import CustomerAnalytics


@pytest.mark.parametrize("partitions, broadcast", [("8", "-1"), ("200", "10m")])
def test_order_gaps_equal_a_plain_lag(spark, large_dir, odd_dir, partitions, broadcast):
    before = {k: spark.conf.get(k) for k in ("spark.sql.shuffle.partitions", "spark.sql.autoBroadcastJoinThreshold")}
    spark.conf.set("spark.sql.shuffle.partitions", partitions)
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", broadcast)
    try:
        for source in (large_dir, odd_dir):
            orders = CustomerAnalytics.from_folder(spark, source).customer_orders
            ts = F.col("order_purchase_timestamp")
            lag = F.lag(ts).over(Window.partitionBy("customer_unique_id").orderBy(ts, "order_id"))
            expected = orders.select("customer_unique_id", "order_id", ts, F.datediff(ts, lag).alias("days"))
            assert rows_of(order_gaps(orders)) == rows_of(expected)
    finally:
        for key, value in before.items():
            spark.conf.set(key, value)


def test_staged_and_quarantined_reviews_are_all_reviews(spark, odd_dir):
    ca = CustomerAnalytics.from_folder(spark, odd_dir)
    raw = ca.raw("order_reviews")
    dropped = review_quarantine(raw)
    assert dropped.count() + ca.stage_order_reviews.count() == raw.count()
    copies = raw.where("order_id is not null")
    extra = copies.count() - copies.distinct().count()
    assert dropped.where("reason = 'duplicate'").count() == extra > 0
    assert dropped.where("reason = 'null_order_id'").count() == raw.where("order_id is null").count()
