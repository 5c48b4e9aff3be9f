"""Named jobs over one raw extract folder.

Each function takes ``(spark, source_dir)``, where ``source_dir`` holds the
raw sources as one parquet file each, and returns the job's result as a
DataFrame.  Jobs that publish a table write it first and return the stored
table.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwise.operators import churn, customers, history, orders, places, reports, rfm, staging, trends
from tillwise.plans import checks
from tillwise.plans.build import daily_build as run_daily_build
from tillwise.plans.pipeline import CustomerAnalytics
from tillwise.session import ensure_checkpoint_dir
from tillwise.sources.marketplace import SOURCE_FILES, Marketplace
from tillwise.sources.tables import ensure_namespace, load_bronze as store_bronze, load_seed, overwrite_table, \
    publish, qualified, read_source, store_bronze as store_sources, stored_table

BRONZE_NAMESPACE = "tillwise_bronze"
MART_NAMESPACE = "tillwise_marts"


def _ca(spark: SparkSession, source_dir: str) -> CustomerAnalytics:
    return CustomerAnalytics.from_folder(spark, source_dir)


def _with_facts(spark: SparkSession, source_dir: str) -> CustomerAnalytics:
    """For jobs that read several marts: the facts behind them are stored once."""
    ca = _ca(spark, source_dir)
    ca.store_facts()
    return ca


def _mart(df: DataFrame, name: str) -> DataFrame:
    ensure_namespace(df.sparkSession, MART_NAMESPACE)
    return overwrite_table(df, qualified(MART_NAMESPACE, name))


# -- staging -------------------------------------------------------------
def stage_customers(spark, source_dir): return _ca(spark, source_dir).stage_customers
def stage_orders(spark, source_dir): return _ca(spark, source_dir).stage_orders
def stage_order_items(spark, source_dir): return _ca(spark, source_dir).stage_order_items
def stage_order_payments(spark, source_dir): return _ca(spark, source_dir).stage_order_payments
def stage_order_reviews(spark, source_dir): return _ca(spark, source_dir).stage_order_reviews
def stage_geolocation(spark, source_dir): return _ca(spark, source_dir).stage_geolocation
def stage_products(spark, source_dir): return _ca(spark, source_dir).stage_products
def stage_sellers(spark, source_dir): return _ca(spark, source_dir).stage_sellers
def stage_category_translation(spark, source_dir): return _ca(spark, source_dir).stage_category_translation


def review_quarantine(spark: SparkSession, source_dir: str) -> DataFrame:
    """Raw review rows dropped by staging, with reasons, stored as a table."""
    rows = staging.review_quarantine(Marketplace(spark, source_dir).raw("order_reviews"))
    return _mart(rows, "review_quarantine")


# -- intermediate --------------------------------------------------------
def customer_orders(spark, source_dir): return _ca(spark, source_dir).customer_orders
def order_payments_summary(spark, source_dir): return _ca(spark, source_dir).order_payments_summary
def customer_location_current(spark, source_dir): return _ca(spark, source_dir).customer_location_current
def order_items_enriched(spark, source_dir): return _ca(spark, source_dir).order_items_enriched


def order_item_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    return orders.order_item_keys(_ca(spark, source_dir).stage_order_items)


# -- marts and features --------------------------------------------------
def as_of_date(spark: SparkSession, source_dir: str) -> DataFrame:
    return customers.as_of_date(_ca(spark, source_dir).customer_orders)


def rfm_metrics(spark, source_dir): return _ca(spark, source_dir).rfm_metrics
def dim_customers(spark, source_dir): return _ca(spark, source_dir).dim_customers
def repeat_buyer_lifespan(spark, source_dir): return _ca(spark, source_dir).repeat_buyer_lifespan


def quantile_score(spark: SparkSession, source_dir: str) -> DataFrame:
    """The recency score alone."""
    return rfm.recency_score(_ca(spark, source_dir).rfm_metrics)


def customer_rfm(spark: SparkSession, source_dir: str) -> DataFrame:
    """RFM mart, written over its previous content."""
    return _mart(_ca(spark, source_dir).customer_rfm, "customer_rfm")


def customer_churn_risk(spark: SparkSession, source_dir: str) -> DataFrame:
    """Churn mart, written over its previous content."""
    return _mart(_ca(spark, source_dir).customer_churn_risk, "customer_churn_risk")


def customer_ltv(spark: SparkSession, source_dir: str) -> DataFrame:
    """Lifetime-value mart, written over its previous content."""
    return _mart(_ca(spark, source_dir).customer_ltv, "customer_ltv")


def order_gaps(spark, source_dir): return churn.order_gaps(_ca(spark, source_dir).customer_orders)
def avg_order_gap(spark, source_dir): return churn.avg_order_gap(_ca(spark, source_dir).customer_orders)
def late_delivery_rate(spark, source_dir): return churn.late_delivery_rate(_ca(spark, source_dir).customer_orders)
def last_order_status(spark, source_dir): return churn.last_order_status(_ca(spark, source_dir).customer_orders)


def avg_review_score(spark: SparkSession, source_dir: str) -> DataFrame:
    ca = _ca(spark, source_dir)
    return churn.avg_review_score(ca.customer_orders, ca.stage_order_reviews)


def order_activity(spark: SparkSession, source_dir: str) -> DataFrame:
    ca = _ca(spark, source_dir)
    snapshot = customers.as_of_date(ca.customer_orders).select("snapshot_date").scalar()
    return churn.order_activity(ca.customer_orders, snapshot)


# -- reports -------------------------------------------------------------
def customer_profile_wide(spark: SparkSession, source_dir: str) -> DataFrame:
    ca = _with_facts(spark, source_dir)
    return reports.customer_profile_wide(ca.dim_customers, ca.customer_rfm, ca.customer_churn_risk,
                                         ca.customer_ltv)


def rfm_segment_summary(spark, source_dir): return reports.rfm_segment_summary(_ca(spark, source_dir).customer_rfm)
def churn_tier_summary(spark, source_dir): return reports.churn_tier_summary(
    _ca(spark, source_dir).customer_churn_risk)


def untranslated_categories(spark: SparkSession, source_dir: str) -> DataFrame:
    ca = _ca(spark, source_dir)
    return reports.untranslated_categories(ca.stage_products, ca.stage_category_translation,
                                           ca.order_items_enriched)


def category_monthly_revenue(spark, source_dir): return reports.category_monthly_revenue(
    _ca(spark, source_dir).order_items_enriched)
def seller_revenue(spark, source_dir): return reports.seller_revenue(_ca(spark, source_dir).order_items_enriched)
def payment_type_mix(spark, source_dir): return reports.payment_type_mix(_ca(spark, source_dir).stage_order_payments)


def customer_coordinates(spark: SparkSession, source_dir: str) -> DataFrame:
    ca = _ca(spark, source_dir)
    return reports.customer_coordinates(ca.dim_customers, ca.stage_geolocation)


def customer_zip_coverage(spark: SparkSession, source_dir: str) -> DataFrame:
    ca = _ca(spark, source_dir)
    return reports.customer_zip_coverage(ca.stage_customers, ca.raw("geolocation"))


# -- developments over months --------------------------------------------
BACKTEST_FIRST = dt.datetime(2021, 9, 1)
BACKTEST_LAST = dt.datetime(2023, 9, 1)
MIGRATION_LAST = dt.datetime(2024, 3, 1)


def monthly_cohort_retention(spark, source_dir): return trends.monthly_cohort_retention(
    _ca(spark, source_dir).customer_orders)


def churn_tier_backtest(spark: SparkSession, source_dir: str) -> DataFrame:
    """The churn tiers at every month start, against who ordered again."""
    return trends.churn_tier_backtest(_ca(spark, source_dir).customer_orders,
                                      history.month_starts(BACKTEST_FIRST, BACKTEST_LAST))


def rfm_segment_migration(spark: SparkSession, source_dir: str) -> DataFrame:
    """Moves of people between RFM segments from each month start to the next."""
    ca = _ca(spark, source_dir)
    months = history.month_starts(REBUILD_FIRST, MIGRATION_LAST)
    metrics = rfm.rfm_metrics_at(ca.customer_orders, ca.order_payments_summary, months)
    return rfm.segment_migration(rfm.customer_rfm(metrics, within=["snapshot"]))


def seller_delivery_performance(spark: SparkSession, source_dir: str) -> DataFrame:
    ca = _ca(spark, source_dir)
    return trends.seller_delivery_performance(ca.stage_order_items, ca.stage_orders)


def review_response_time(spark, source_dir): return trends.review_response_time(
    _ca(spark, source_dir).stage_order_reviews)


def product_price_history(spark: SparkSession, source_dir: str) -> DataFrame:
    ca = _ca(spark, source_dir)
    return trends.product_price_history(ca.stage_order_items, ca.stage_orders)


def products_bought_together(spark, source_dir): return trends.products_bought_together(
    _ca(spark, source_dir).stage_order_items)


RETURN_CUTOFF = dt.datetime(2023, 9, 1)


def return_probability(spark: SparkSession, source_dir: str) -> DataFrame:
    """How likely each person known on 2023-09-01 was to order within 180 days."""
    from tillwise.operators.returns import return_probability as learn
    return learn(_ca(spark, source_dir).customer_orders, RETURN_CUTOFF)


def city_name_map(spark: SparkSession, source_dir: str) -> DataFrame:
    """One name per state for every spelling of a city in the raw sources."""
    ca = _ca(spark, source_dir)
    return places.city_name_map(ca.stage_customers.select("customer_state", "customer_city"),
                                ca.stage_sellers.select("seller_state", "seller_city"),
                                ca.raw("geolocation").select("geolocation_state", "geolocation_city"))


def shipping_lanes(spark: SparkSession, source_dir: str) -> DataFrame:
    ca = _ca(spark, source_dir)
    return places.shipping_lanes(ca.stage_order_items, ca.stage_orders, ca.stage_customers, ca.stage_sellers,
                                 ca.stage_geolocation)


# -- checks --------------------------------------------------------------
def check_not_null(spark, source_dir): return checks.not_null_counts(_ca(spark, source_dir))
def check_unique(spark, source_dir): return checks.unique_violations(_ca(spark, source_dir))
def check_accepted_values(spark, source_dir): return checks.accepted_value_violations(_ca(spark, source_dir))
def check_relationship(spark, source_dir): return checks.relationship_violations(_ca(spark, source_dir))


def check_non_negative_ltv(spark: SparkSession, source_dir: str) -> DataFrame:
    from tillwise.operators.quality import check_non_negative_ltv as check
    return check(_ca(spark, source_dir).customer_ltv)


def check_mart_coverage(spark: SparkSession, source_dir: str) -> DataFrame:
    from tillwise.operators.quality import check_mart_coverage as check
    ca = _with_facts(spark, source_dir)
    return check(ca.customer_rfm, ca.customer_churn_risk, ca.customer_ltv)


def check_payment_reconciliation(spark: SparkSession, source_dir: str) -> DataFrame:
    from tillwise.operators.quality import check_payment_reconciliation as check
    ca = _ca(spark, source_dir)
    return check(ca.stage_order_items, ca.order_payments_summary)


def quality_report(spark: SparkSession, source_dir: str) -> DataFrame:
    from tillwise.operators.quality import quality_report as report
    return report(checks.custom_checks(_with_facts(spark, source_dir)))


def quality_suite(spark: SparkSession, source_dir: str) -> DataFrame:
    return checks.quality_suite(_with_facts(spark, source_dir))


# -- loads and tables ----------------------------------------------------
def load_bronze(spark: SparkSession, source_dir: str) -> DataFrame:
    """Store the eight raw sources as bronze tables; report stored counts."""
    return store_bronze(spark, Marketplace(spark, source_dir).bronze_sources(), BRONZE_NAMESPACE)


def load_category_seed(spark: SparkSession, source_dir: str) -> DataFrame:
    """Replace the stored category lookup and return it."""
    seed = staging.stage_category_translation(Marketplace(spark, source_dir).raw("category_translation"))
    return load_seed(seed, "category_translation", BRONZE_NAMESPACE)


def read_bronze_source(spark: SparkSession, source_dir: str) -> DataFrame:
    """Scan bronze ``orders`` by logical name after loading it."""
    store_bronze(spark, {"orders": Marketplace(spark, source_dir).raw("orders")}, BRONZE_NAMESPACE)
    return read_source(spark, "orders", BRONZE_NAMESPACE)


def publish_model(spark: SparkSession, source_dir: str) -> DataFrame:
    """Publish staged orders as the view ``stage_orders`` and read it back."""
    return publish(_ca(spark, source_dir).stage_orders, "stage_orders", "view")


def daily_build(spark: SparkSession, source_dir: str) -> DataFrame:
    """Run the whole build; returns the written tables and their row counts.
    How the run ended is in the stored table ``build_status``."""
    return run_daily_build(spark, source_dir, BRONZE_NAMESPACE, MART_NAMESPACE).tables


# -- location history ----------------------------------------------------
HISTORY_START = dt.datetime(2023, 1, 1)
HISTORY_AT = dt.datetime(2024, 6, 1)
REBUILD_FIRST = dt.datetime(2021, 4, 1)
REBUILD_LAST = dt.datetime(2024, 6, 1)
AS_OF = dt.datetime(2023, 6, 15, 12, 0, 0)


def customer_location_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """History opened at 2023-01-01 from the locations known then, with the
    2024-06-01 snapshot of current locations applied."""
    co = _ca(spark, source_dir).customer_orders
    first = history.scd2_snapshot(history.empty_history(spark),
                                  history.current_locations_before(co, HISTORY_START), HISTORY_START)
    return history.scd2_snapshot(first, orders.customer_location_current(co), HISTORY_AT)


def location_snapshot_run(spark: SparkSession, source_dir: str) -> DataFrame:
    """Two stored snapshot runs, at 2023-01-01 and at 2024-06-01."""
    from tillwise.plans.location import snapshot_run
    co = _ca(spark, source_dir).customer_orders
    ensure_namespace(spark, MART_NAMESPACE)
    table = qualified(MART_NAMESPACE, "customer_location_history")
    snapshot_run(spark, table, history.current_locations_before(co, HISTORY_START), HISTORY_START, fresh=True)
    return snapshot_run(spark, table, orders.customer_location_current(co), HISTORY_AT)


def location_history_rebuild(spark: SparkSession, source_dir: str) -> DataFrame:
    """History as if snapshots had run at every month start."""
    co = _ca(spark, source_dir).customer_orders
    return history.rebuild_location_history(co, history.month_starts(REBUILD_FIRST, REBUILD_LAST))


def location_as_of(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each person's recorded location at 2023-06-15 12:00."""
    return history.location_as_of(location_history_rebuild(spark, source_dir), AS_OF)


# -- customer dimension from new orders -----------------------------------
def customer_dimension_updates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Update the stored dimension at every month start; returns the rows that each
    run inserted or changed."""
    from tillwise.plans.dimension import COLUMNS, RUN, dimension_run, start_dimension
    ca = _ca(spark, source_dir)
    ensure_namespace(spark, MART_NAMESPACE)
    ensure_checkpoint_dir(spark)
    table = qualified(MART_NAMESPACE, "customer_dimension")
    start_dimension(spark, table)
    bought = customers.with_payments(ca.customer_orders, ca.order_payments_summary).checkpoint()
    for at in history.month_starts(REBUILD_FIRST, MIGRATION_LAST):
        dimension_run(spark, table, bought, None, at)
    return stored_table(spark, table).select(F.col(RUN).cast("timestamp_ntz").alias("run_month"), *COLUMNS, "is_new")


# -- retention -----------------------------------------------------------
RETENTION_NAMESPACE = "tillwise_retention"


def purge_inactive_people(spark: SparkSession, source_dir: str) -> DataFrame:
    """Store the extract and its location history, then remove people who have not
    ordered for 730 days from both."""
    from tillwise.plans import retention
    from tillwise.plans.location import snapshot_run
    raw = Marketplace(spark, source_dir)
    ensure_namespace(spark, RETENTION_NAMESPACE)
    # A plan left by a stopped run was made for tables that are now replaced.
    spark.sql(f"DROP TABLE IF EXISTS {qualified(RETENTION_NAMESPACE, retention.PLAN)}")
    store_sources(spark, {name: raw.raw(name) for name in retention.OWNER}, RETENTION_NAMESPACE)
    history_table = qualified(RETENTION_NAMESPACE, "customer_location_history")
    snapshot_run(spark, history_table, _ca(spark, source_dir).customer_location_current, HISTORY_AT, fresh=True)
    tables = {name: qualified(RETENTION_NAMESPACE, f"bronze_{name}") for name in retention.OWNER}
    report = retention.purge_inactive_people(spark, RETENTION_NAMESPACE, tables, history_table)
    return report.replace(SOURCE_FILES, subset=["source"]).withColumnRenamed("source", "table_name")


# -- streams -------------------------------------------------------------
def items_enriched_stream(spark: SparkSession, source_dir: str) -> DataFrame:
    from tillwise.streaming.upserts import run_items_enriched_stream
    return run_items_enriched_stream(spark, source_dir)


def latest_review_stream(spark: SparkSession, source_dir: str) -> DataFrame:
    from tillwise.streaming.upserts import run_latest_review_stream
    return run_latest_review_stream(spark, source_dir)



def order_settlement_stream(spark: SparkSession, source_dir: str) -> DataFrame:
    from tillwise.streaming.settlement import run_settlement_stream
    return run_settlement_stream(spark, source_dir)
