"""Single-operator cases on small made-up rows."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tests.builders import analytics, customer, frame, order, ts
from tests.helpers import rows_of
from tillwise.operators import churn, history, orders, staging
from tillwise.operators.customers import person_facts


def test_cents_round_half_up_on_the_written_amount(spark):
    items = frame(spark, "order_items", [("o1", 1, "p", "s", ts("2021-01-01 00:00:00"), 1.005, 1.005),
                                         ("o1", 2, "p", "s", ts("2021-01-01 00:00:00"), 12.345, 0.0)])
    got = {r["order_item_id"]: r for r in staging.stage_order_items(items).collect()}
    assert str(got[1]["item_total"]) == "2.02"
    assert str(got[2]["price"]) == "12.35"


def test_late_flag_and_rate(spark):
    ca = analytics(spark,
                   orders=[order("o1", "c1", "2021-01-01 10:00:00", delivered="2021-01-20 00:00:01",
                                 estimate="2021-01-20 00:00:00"),
                           order("o2", "c2", "2021-01-02 10:00:00", delivered="2021-01-10 00:00:00",
                                 estimate="2021-01-20 00:00:00"),
                           order("o3", "c3", "2021-01-03 10:00:00", status="shipped")],
                   customers=[customer("c1", "P"), customer("c2", "P"), customer("c3", "P")])
    flags = {r["order_id"]: r["is_delivered_late"] for r in ca.stage_orders.collect()}
    assert flags == {"o1": True, "o2": False, "o3": None}
    rate = churn.late_delivery_rate(ca.customer_orders).collect()[0]["pct_orders_delivered_late"]
    assert abs(rate - 1 / 3) < 1e-12


def test_latest_review_is_ranked_before_validation(spark):
    rows = []
    for i, bad in enumerate(["n/a", "9", "4.6", "4.0", ""]):
        oid = f"o{i}"
        rows.append((f"r{i}a", oid, "5", None, None, "2021-01-01 00:00:00", "2021-01-02 00:00:00"))
        rows.append((f"r{i}b", oid, bad, None, None, "2021-02-01 00:00:00", "2021-02-02 00:00:00"))
    rows.append(("r9", "o9", " 5", None, None, "2021-01-01 00:00:00", "not available"))
    rows.append(("r8", None, "5", None, None, "2021-01-01 00:00:00", None))
    staged = staging.stage_order_reviews(frame(spark, "order_reviews", rows)).collect()
    assert [(r["order_id"], r["review_score"], r["review_answer_timestamp"]) for r in staged] == [("o9", 5, None)]


def test_review_quarantine_accounts_for_every_row(spark):
    rows = [("r1", "o1", "5", None, None, "2021-01-01 00:00:00", None),
            ("r1", "o1", "5", None, None, "2021-01-01 00:00:00", None),
            ("r2", "o1", "3", None, None, "2021-01-05 00:00:00", None),
            ("r3", "o2", "x", None, None, "2021-01-05 00:00:00", None),
            ("r4", None, "5", None, None, "2021-01-05 00:00:00", None)]
    raw = frame(spark, "order_reviews", rows)
    reasons = sorted((r["review_id"], r["reason"]) for r in staging.review_quarantine(raw).collect())
    assert reasons == [("r1", "duplicate"), ("r1", "superseded"), ("r3", "invalid_score"),
                       ("r4", "null_order_id")]
    assert staging.stage_order_reviews(raw).count() + len(reasons) == len(rows)


def test_geolocation_means_and_smallest_text(spark):
    geo = frame(spark, "geolocation", [("01037", 0.0, 1.0, None, "SP"), ("01037", 0.0, 1.0, "b", "SP"),
                                       ("01037", 3.0, 1.0, "a", "RJ")])
    row = staging.stage_geolocation(geo).collect()[0]
    assert (row["geolocation_lat"], row["geolocation_city"], row["geolocation_state"]) == (1.0, "a", "RJ")


def test_same_instant_orders_pick_greater_order_id(spark):
    ca = analytics(spark, orders=[order("o1", "c1", "2021-01-01 10:00:00", status="shipped"),
                                  order("o2", "c2", "2021-01-01 10:00:00", status="invoiced")],
                   customers=[customer("c1", "P", city="a"), customer("c2", "P", city="b")])
    assert orders.customer_location_current(ca.customer_orders).collect()[0]["customer_city"] == "b"
    assert churn.last_order_status(ca.customer_orders).collect()[0]["last_order_status"] == "invoiced"


def test_gap_counts_calendar_dates_and_copies(spark):
    ca = analytics(spark, orders=[order("o1", "c1", "2021-01-01 23:59:00"),
                                  order("o2", "c2", "2021-01-02 00:01:00"),
                                  order("o2", "c2", "2021-01-02 00:01:00"),
                                  order("o3", "c3", "2021-01-05 10:00:00")],
                   customers=[customer("c1", "P"), customer("c2", "P"), customer("c3", "P")])
    gaps = sorted((r["order_id"], r["days_since_previous_order"] if r["days_since_previous_order"] is not None
                   else -1) for r in churn.order_gaps(ca.customer_orders).collect())
    assert gaps == [("o1", -1), ("o2", 0), ("o2", 1), ("o3", 3)]
    mean = churn.avg_order_gap(ca.customer_orders).collect()[0]["avg_days_between_orders"]
    assert mean == 4 / 3


def test_fused_churn_features_equal_single_operators(spark, small_dir, odd_dir):
    from tillwise.plans.pipeline import CustomerAnalytics
    for source in (small_dir, odd_dir):
        ca = CustomerAnalytics.from_folder(spark, source)
        co = ca.customer_orders
        fused = ca.customer_churn_risk.filter(F.col("customer_unique_id").isNotNull()).select(
            "customer_unique_id", "avg_days_between_orders", "avg_review_score", "pct_orders_delivered_late",
            "last_order_status")
        gaps = churn.order_gaps(co).groupBy("customer_unique_id").agg(
            F.avg("days_since_previous_order").alias("avg_days_between_orders"))
        single = (churn.late_delivery_rate(co)
                  .join(churn.avg_review_score(co, ca.stage_order_reviews), "customer_unique_id")
                  .join(churn.last_order_status(co), "customer_unique_id")
                  .join(gaps, "customer_unique_id")
                  .filter(F.col("customer_unique_id").isNotNull())
                  .select(*fused.columns))
        assert rows_of(fused) == rows_of(single)


def test_person_facts_survive_repartitioning(spark, small_dir):
    from tillwise.plans.pipeline import CustomerAnalytics
    ca = CustomerAnalytics.from_folder(spark, small_dir)
    a = person_facts(ca.customer_orders, ca.order_payments_summary)
    b = person_facts(ca.customer_orders.repartition(7), ca.order_payments_summary.repartition(3))
    cols = ["customer_unique_id", "order_count", "row_count", "spend", "included_orders", "latest"]
    assert a.select(*cols).exceptAll(b.select(*cols)).count() == 0


def test_high_water_and_merge(spark):
    schema = "k string, order_purchase_timestamp timestamp_ntz, v int"
    target = spark.createDataFrame([("a", ts("2021-01-02 00:00:00"), 1), ("b", ts("2021-01-01 00:00:00"), 1)],
                                   schema)
    source = spark.createDataFrame([("x", ts("2021-01-01 00:00:00"), 2), ("y", ts("2021-01-02 00:00:00"), 2),
                                    ("z", ts("2021-01-03 00:00:00"), 2)], schema)
    assert [r["k"] for r in history.rows_after_high_water(source, target).collect()] == ["z"]
    empty = target.limit(0)
    assert history.rows_after_high_water(source, empty).count() == 3
    batch = spark.createDataFrame([("a", ts("2021-01-05 00:00:00"), 9), ("c", ts("2021-01-05 00:00:00"), 9),
                                   ("c", ts("2021-01-05 00:00:00"), 9)], schema)
    merged = {r["k"]: r["v"] for r in history.merge_upsert(target, batch, "k").collect()}
    assert merged == {"a": 9, "b": 1, "c": 9}
    again = history.merge_upsert(history.merge_upsert(target, batch, "k"), batch, "k")
    assert again.count() == 3


def test_scd2_rules(spark):
    at1, at2 = dt.datetime(2022, 1, 1), dt.datetime(2022, 6, 1)
    cur_schema = "customer_unique_id string, customer_city string, customer_state string, " \
                 "customer_zip_code_prefix string"
    first = spark.createDataFrame([("p1", "a", "SP", "1"), ("p2", None, "SP", "2"), ("p3", "c", "RJ", "3"),
                                   ("p4", "d", "MG", "4")], cur_schema)
    h1 = history.scd2_snapshot(history.empty_history(spark), first, at1)
    second = spark.createDataFrame([("p1", "A", "SP", "1"), ("p2", "b", "SP", "2"), ("p3", "c", "RJ", "9"),
                                    ("p5", "e", "BA", "5"), (None, "x", "XX", "0")], cur_schema)
    h2 = history.scd2_snapshot(h1, second, at2)
    rows = sorted(((r["customer_unique_id"], r["customer_city"], r["customer_zip_code_prefix"],
                    r["valid_from"], r["valid_to"]) for r in h2.collect()), key=lambda t: (t[0], t[3]))
    assert rows == [("p1", "a", "1", at1, at2), ("p1", "A", "1", at2, None),
                    ("p2", None, "2", at1, at2), ("p2", "b", "2", at2, None),
                    ("p3", "c", "3", at1, None), ("p4", "d", "4", at1, None), ("p5", "e", "5", at2, None)]
    assert history.scd2_snapshot(h2, second, at2).exceptAll(h2).count() == 0


def test_rebuild_equals_monthly_replay(spark, small_dir):
    from tillwise.plans.pipeline import CustomerAnalytics
    co = CustomerAnalytics.from_folder(spark, small_dir).customer_orders
    instants = history.month_starts(dt.datetime(2021, 4, 1), dt.datetime(2022, 3, 1))
    replay = history.empty_history(spark)
    for at in instants:
        replay = history.scd2_snapshot(replay, history.current_locations_before(co, at), at).checkpoint()
    rebuilt = history.rebuild_location_history(co, instants)
    assert rebuilt.count() == replay.count()
    assert rebuilt.exceptAll(replay).count() == 0


def test_conflicting_batch_fails_whatever_is_read(spark):
    target = spark.createDataFrame([("a", 1)], "k string, v int")
    merged = history.merge_upsert(target, spark.createDataFrame([("b", 1), ("b", 2)], "k string, v int"), "k")
    with pytest.raises(Exception, match="batch repeats key b"):
        merged.count()
