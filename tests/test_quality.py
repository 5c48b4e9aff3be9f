"""Checks find planted defects and pass clean data."""

from decimal import Decimal

from pyspark.sql import functions as F

from tests.builders import analytics, customer, order, payment, ts
from tillwise.operators import quality
from tillwise.plans import checks


def test_declared_checks_on_planted_values(spark):
    df = spark.createDataFrame([(None,), (None,), ("x",), ("x",), ("ok",)], "c string")
    parent = spark.createDataFrame([("ok",)], "c string")
    assert quality.check_not_null(df, "c").count() == 2
    assert [tuple(r) for r in quality.check_unique(df, "c").collect()] == [("x", 2)]
    assert [tuple(r) for r in quality.check_accepted_values(df, "c", ["ok"]).collect()] == [("x", 2)]
    assert quality.check_relationship(df, "c", parent, "c").count() == 2


def test_non_negative(spark):
    df = spark.createDataFrame([("a", Decimal("-0.01"), 1.0), ("b", Decimal("0"), 0.0), ("c", None, None)],
                               "customer_unique_id string, historical_ltv decimal(30,2), estimated_ltv double")
    assert [r[0] for r in quality.check_non_negative_ltv(df).collect()] == ["a"]


def test_mart_coverage_reports_both_directions(spark):
    def people(*ids):
        return spark.createDataFrame([(i,) for i in ids], "customer_unique_id string")
    got = sorted(tuple(r) for r in quality.check_mart_coverage(people("2", "4"), people("1", "2"),
                                                               people("2", "3")).collect())
    assert got == [("1", "churn_not_in_ltv"), ("3", "ltv_not_in_churn"), ("4", "rfm_not_in_churn")]


def test_reconciliation_allows_one_cent(spark):
    items = spark.createDataFrame([("o1", Decimal("10.00")), ("o2", Decimal("10.00")), ("o3", Decimal("5.00"))],
                                  "order_id string, item_total decimal(11,2)")
    pays = spark.createDataFrame([("o1", Decimal("10.01")), ("o2", Decimal("10.02"))],
                                 "order_id string, total_payment_value decimal(20,2)")
    got = quality.check_payment_reconciliation(items, pays).collect()
    assert [(r["order_id"], str(r["diff"])) for r in got] == [("o2", "0.02")]


def test_report_statuses(spark):
    empty = spark.range(0)
    one = spark.range(1)
    report = quality.quality_report([quality.Check("a", "error", empty), quality.Check("b", "warn", one),
                                     quality.Check("c", "error", one)])
    assert sorted(tuple(r) for r in report.select("check_name", "status").collect()) == [
        ("a", "pass"), ("b", "warn"), ("c", "error")]
    assert report.filter(F.col("violations") > 0).count() == 2


def test_suite_counts_planted_defects(spark):
    """Made-up extract with a known number of defects; all other checks pass."""
    ca = analytics(
        spark,
        customers=[customer("c1", "ana"), customer("c1", "ana"), customer("c2", None), customer("c3", "bia")],
        orders=[order("o1", "c1", "2022-01-01"), order("o2", "c2", "2022-01-02", status="Delivered"),
                order("o3", "c3", "2022-01-03", status="returned"), order("o4", "c3", "2022-01-04", status="returned"),
                order("o5", "unknown", "2022-01-05"), order("o6", "unknown", "2022-01-05", status=None)],
        order_items=[("o1", 1, None, "s1", ts("2022-01-09"), 10.0, 1.0), ("o3", 1, "p1", "s9", ts("2022-01-09"), 10.0, 1.0),
                     ("o9", 1, "p1", "s1", ts("2022-01-09"), 10.0, 1.0), ("o9", 2, "p8", "s1", ts("2022-01-09"), 10.0, 1.0)],
        order_payments=[payment("o3", 1, 11.02)],
        products=[("p1", None, None, None, None, None, None)], sellers=[("s1", "01037", None, "SP")])
    report = {r.check_name: (r.severity, r.violations, r.status) for r in checks.quality_suite(ca).collect()}
    assert len(report) == 55
    assert {name: row for name, row in report.items() if row[2] != "pass"} == {
        "not_null_stage_customers_customer_unique_id": ("error", 1, "error"),
        "not_null_stage_order_items_product_id": ("error", 1, "error"),
        "unique_stage_customers_customer_id": ("error", 1, "error"),
        "accepted_values_stage_orders_order_status": ("error", 2, "error"),
        "relationships_stage_orders_customer_id": ("error", 1, "error"),
        "relationships_stage_order_items_product_id": ("error", 1, "error"),
        "relationships_stage_order_items_seller_id": ("error", 1, "error"),
        "relationships_stage_order_items_order_id": ("error", 1, "error"),
        "not_null_customer_orders_customer_unique_id": ("error", 1, "error"),
        "unique_customer_orders_order_id": ("error", 1, "error"),
        **{f"not_null_{m}_customer_unique_id": ("error", 1, "error") for m in ["customer_location_current", *checks.MARTS]},
        "payment_reconciliation": ("warn", 1, "warn")}
