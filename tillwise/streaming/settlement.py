"""Whether orders are paid in full, followed while items and payments arrive."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwise.operators import staging
from tillwise.session import run_dir_for
from tillwise.sources.schemas import ORDER_ITEMS, ORDER_PAYMENTS
from tillwise.streaming.upserts import read_source_stream, read_upsert_log, source_snapshot, write_upsert_log


def order_amounts_stream(items: DataFrame, payments: DataFrame) -> DataFrame:
    """Running totals of each order's items and payments, from two raw streams.

    Both go into one aggregation, whose state holds two amounts per order.  So
    items and payments may arrive in either order and any time apart, which a join
    of the streams would have to limit.  A repeated row counts each time."""
    bought = staging.stage_order_items(items).select("order_id", "item_total", F.lit(None).cast("decimal(10,2)").alias("payment_value"))
    paid = staging.stage_order_payments(payments).select("order_id", F.lit(None).cast("decimal(11,2)").alias("item_total"), "payment_value")
    return bought.unionByName(paid).groupBy("order_id").agg(
        F.sum("item_total").alias("items_total"), F.sum("payment_value").alias("total_payment_value"))


def settlement(items_total: str, paid: str, tolerance: Decimal = Decimal("0.01")) -> Column:
    """``no_payment`` or ``no_items`` if one is missing, else ``settled`` if both
    differ by ``tolerance`` at most, ``underpaid`` or ``overpaid``."""
    owed = F.col(items_total) - F.col(paid)
    return (F.when(F.col(paid).isNull(), "no_payment").when(F.col(items_total).isNull(), "no_items")
            .when(F.abs(owed) <= tolerance, "settled").when(owed > 0, "underpaid").otherwise("overpaid"))


def read_settlements(spark: SparkSession, log_dir: str) -> DataFrame:
    totals = read_upsert_log(spark, log_dir, "order_id", ["order_id", "items_total", "total_payment_value"])
    return totals.withColumn("settlement", settlement("items_total", "total_payment_value"))


def run_settlement_stream(spark: SparkSession, source_dir: str, run_dir: str | None = None) -> DataFrame:
    """Consume items and payments as streams to the end and return one row per order.
    A later run goes on from where the last one ended, or starts anew if files
    it reads have changed since."""
    run_dir = run_dir or run_dir_for(spark, "order_settlement_stream", source_snapshot(
        spark, source_dir, ["order_items", "order_payments"]))
    amounts = order_amounts_stream(read_source_stream(spark, source_dir, "order_items", ORDER_ITEMS),
                                   read_source_stream(spark, source_dir, "order_payments", ORDER_PAYMENTS))
    write_upsert_log(amounts, f"{run_dir}/table", f"{run_dir}/progress").awaitTermination()
    return read_settlements(spark, f"{run_dir}/table")
