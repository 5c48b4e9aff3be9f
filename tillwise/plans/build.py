"""The scheduled end-to-end build."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwise.plans.checks import quality_suite
from tillwise.plans.pipeline import CustomerAnalytics
from tillwise.sources.marketplace import Marketplace
from tillwise.sources.tables import column_profile, ensure_namespace, load_seed, overwrite_table, qualified, \
    row_counts, store_bronze

BUILT_TABLES = ["dim_customers", "customer_rfm", "customer_churn_risk", "customer_ltv", "order_items_enriched"]


@dataclass
class BuildResult:
    tables: DataFrame       # (relation, row_count) of the written tables
    quality: DataFrame      # the stored quality report
    status: str             # "success", "success_with_warnings" or "failed"

    def raise_for_status(self) -> None:
        if self.status == "failed":
            raise RuntimeError("error-severity data checks failed; see the quality report")


def daily_build(spark: SparkSession, source_dir: str, bronze_namespace: str = "tillwise_bronze",
                mart_namespace: str = "tillwise_marts", file_format: str = "parquet") -> BuildResult:
    """Load bronze and the lookup, build staging, intermediate relations and
    marts from the bronze tables, write the marts and the item fact, then
    evaluate and store the 55 checks.

    Marts are written even when checks fail; the status says how the run
    ended and is stored as the table ``build_status``.  Every write makes a new
    version and the build reads the versions it wrote, so other loads and
    builds cannot disturb it, and a rerun after a stop gives the same tables.
    The per-person facts behind all marts are materialised once.  The extract
    holds parquet or, with ``file_format="csv"``, headered CSV.
    """
    raw = Marketplace(spark, source_dir, file_format)
    bronze = store_bronze(spark, raw.bronze_sources(), bronze_namespace)
    bronze["category_translation"] = load_seed(
        raw.raw("category_translation"), "category_translation", bronze_namespace)

    ca = CustomerAnalytics(spark, bronze.__getitem__)
    ca.store_facts()
    ensure_namespace(spark, mart_namespace)
    stored = {name: overwrite_table(getattr(ca, name), qualified(mart_namespace, name)) for name in BUILT_TABLES}

    ca.__dict__.update(stored)  # checks read the stored marts, not a recomputation
    report = overwrite_table(quality_suite(ca), qualified(mart_namespace, "quality_report"))
    failing = report.filter(F.col("status") != "pass").select("severity").distinct().collect()
    severities = {r["severity"] for r in failing}
    status = ("failed" if "error" in severities
              else "success_with_warnings" if severities else "success")
    overwrite_table(spark.createDataFrame([(source_dir, status)], "source_dir string, status string"),
                    qualified(mart_namespace, "build_status"))
    return BuildResult(row_counts(stored, label="relation"), report, status)


def load_csv_extract(spark: SparkSession, source_dir: str, namespace: str = "tillwise_bronze") -> DataFrame:
    """Store a folder of raw CSV sources, the category lookup included, and
    describe every stored column.  Loading again replaces the tables."""
    raw = Marketplace(spark, source_dir, "csv")
    stored = {f"bronze_{name}": table for name, table in store_bronze(spark, raw.bronze_sources(), namespace).items()}
    lookup = "product_category_name_translation"
    return column_profile(stored | {lookup: load_seed(raw.raw("category_translation"), lookup, namespace)})
