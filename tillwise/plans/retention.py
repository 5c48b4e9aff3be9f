"""Removal of people who have not ordered for a long time from all stored data."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwise.operators import churn, customers, orders, staging
from tillwise.operators.orders import PERSON
from tillwise.session import ensure_checkpoint_dir
from tillwise.sources.tables import overwrite_table, qualified, stored_table

# The column by which each source's rows belong to a person, directly or by their orders.
OWNER = {"customers": PERSON, "orders": "customer_id", "order_items": "order_id", "order_payments": "order_id",
         "order_reviews": "order_id"}
PLAN = "purge_plan"


def inactive_people(customer_orders: DataFrame, days: int) -> DataFrame:
    """People whose last order of any status is more than ``days`` days old.  The
    NULL person and people without orders are not among them."""
    snapshot = customers.as_of_date(customer_orders).select("snapshot_date").scalar()
    activity = churn.order_activity(customer_orders, snapshot)
    return activity.where(F.col(PERSON).isNotNull() & (F.col("recency_days") > days)).select(PERSON)


def _owned(raw: Mapping[str, DataFrame], people: DataFrame) -> DataFrame:
    """(column_name, id) of everything that belongs to ``people``."""
    accounts = raw["customers"].join(people, PERSON, "left_semi").select("customer_id").distinct()
    bought = raw["orders"].join(accounts, "customer_id", "left_semi").select("order_id").distinct()
    return reduce(DataFrame.unionByName, (
        ids.where(F.col(ids.columns[0]).isNotNull()).select(F.lit(ids.columns[0]).alias("column_name"), F.col(ids.columns[0]).alias("id"))
        for ids in (people, accounts, bought)))


def _ids(owned: DataFrame, column: str) -> DataFrame:
    return owned.where(F.col("column_name") == column).select(F.col("id").alias(column))


def purge_inactive_people(spark: SparkSession, namespace: str, tables: Mapping[str, str], history: str,
                          days: int = 730) -> DataFrame:
    """Remove inactive people with all their orders, items, payments and reviews
    from the stored ``tables`` (names by source) and from the location ``history``.

    What goes is written to the table ``purge_plan`` of ``namespace`` before anything
    is removed, as a half-purged extract no longer tells who owned the rest.  A run
    that finds a plan completes it.  Returns each source's kept and removed rows.
    Old versions of the tables still hold the rows until storage retention removes them."""
    ensure_checkpoint_dir(spark)
    plan, report = qualified(namespace, PLAN), qualified(namespace, f"{PLAN}_report")
    if not spark.catalog.tableExists(plan):
        raw = {name: stored_table(spark, tables[name]) for name in OWNER}
        found = orders.customer_orders(staging.stage_orders(raw["orders"]), staging.stage_customers(raw["customers"]))
        owned = _owned(raw, inactive_people(found, days).checkpoint()).checkpoint()
        counts = reduce(DataFrame.unionByName, (
            raw[name].select(column).join(_ids(owned, column).withColumn("goes", F.lit(True)), column, "left")
            .agg(F.count_if(F.col("goes").isNull()).alias("kept_rows"), F.count_if("goes").alias("removed_rows"))
            .select(F.lit(name).alias("source"), "*") for name, column in OWNER.items()))
        overwrite_table(counts, report)
        overwrite_table(owned, plan)
    owned, counts = stored_table(spark, plan), stored_table(spark, report)
    touched = {r["source"] for r in counts.where("removed_rows > 0").collect()}  # one row per source
    for name, column in OWNER.items():
        if name in touched:
            overwrite_table(stored_table(spark, tables[name]).join(_ids(owned, column), column, "left_anti")
                            .select(spark.table(tables[name]).columns), tables[name])
    kept = stored_table(spark, history)
    overwrite_table(kept.join(_ids(owned, PERSON), PERSON, "left_anti").select(kept.columns), history)
    spark.sql(f"DROP TABLE {plan}")
    return counts
