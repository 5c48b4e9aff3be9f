"""Plan shape and the full build."""

from tillwise.plans.build import daily_build
from tillwise.plans.pipeline import CustomerAnalytics


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_marts_use_no_python_and_no_global_ntile(spark, small_dir):
    ca = CustomerAnalytics.from_folder(spark, small_dir)
    for df in (ca.dim_customers, ca.customer_churn_risk, ca.customer_ltv, ca.customer_rfm,
               ca.order_items_enriched, ca.stage_order_reviews):
        plan = _plan(df)
        assert "PythonUDF" not in plan and "ArrowEvalPython" not in plan and "BatchEvalPython" not in plan
        assert "ntile" not in plan


def test_scans_read_only_needed_columns(spark, small_dir):
    ca = CustomerAnalytics.from_folder(spark, small_dir)
    plan = _plan(ca.order_payments_summary)
    assert "payment_sequential" not in plan


def test_daily_build_writes_tables_and_is_repeatable(spark, small_dir):
    first = daily_build(spark, small_dir, "tw_b_bronze", "tw_b_marts")
    counts = {r["relation"]: r["row_count"] for r in first.tables.collect()}
    assert set(counts) == {"dim_customers", "customer_rfm", "customer_churn_risk", "customer_ltv",
                           "order_items_enriched"}
    assert first.quality.count() == 55
    assert first.status == "failed"  # the extract has repeated and missing keys
    assert spark.table("tw_b_marts.build_status").first()["status"] == "failed"
    again = daily_build(spark, small_dir, "tw_b_bronze", "tw_b_marts")
    assert {r["relation"]: r["row_count"] for r in again.tables.collect()} == counts
    ca = CustomerAnalytics.from_folder(spark, small_dir)
    assert counts["dim_customers"] == ca.dim_customers.count()
    assert counts["customer_rfm"] == ca.customer_rfm.count()
