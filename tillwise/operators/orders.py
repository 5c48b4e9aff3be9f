"""Order-level joins and rollups shared by every mart."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwise.functions import surrogate_key
from tillwise.functions.rows import top_by

PERSON = "customer_unique_id"
ADDRESS = ["customer_city", "customer_state", "customer_zip_code_prefix"]


def customer_orders(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Each staged order with the person and address of its customer row.

    An inner join on ``customer_id``: orders without a customer row drop out
    and repeats multiply, as in any equi-join.  Hot people do not skew it,
    since the key is the per-order customer id.
    """
    o = orders.select("order_id", "customer_id", "order_status", "order_purchase_timestamp",
                      "order_delivered_customer_date", "order_estimated_delivery_date",
                      "is_delivered_late")
    c = customers.select("customer_id", PERSON, *ADDRESS)
    return o.join(c, "customer_id", "inner").select(
        "order_id", PERSON, "order_status", "order_purchase_timestamp",
        "order_delivered_customer_date", "order_estimated_delivery_date", "is_delivered_late",
        "customer_city", "customer_state", "customer_zip_code_prefix")


def order_payments_summary(payments: DataFrame) -> DataFrame:
    """Per order: total paid (``decimal(20,2)``), distinct payment types and
    the largest installment count.  Pre-aggregating here keeps later joins
    one-to-one on ``order_id``."""
    return payments.groupBy("order_id").agg(
        F.sum("payment_value").cast("decimal(20,2)").alias("total_payment_value"),
        F.count_distinct("payment_type").alias("distinct_payment_types"),
        F.max("payment_installments").alias("max_installments"))


def customer_location_current(customer_orders: DataFrame) -> DataFrame:
    """Each person's address as recorded on their latest order of any
    status; the greater ``order_id`` wins a tie on purchase time."""
    return top_by(customer_orders, [PERSON],
                  ["order_purchase_timestamp", "order_id", *ADDRESS], ADDRESS)


def order_item_key() -> F.Column:
    """Surrogate key of an order item: MD5 of ``order_id-order_item_id``."""
    return surrogate_key("order_id", "order_item_id")


def order_item_keys(items: DataFrame) -> DataFrame:
    """Every staged item with its surrogate key."""
    return items.select("order_id", "order_item_id", order_item_key().alias("order_item_key"))


ENRICHED_COLUMNS = ["order_item_key", "order_id", "order_item_id", "product_id", "seller_id",
                    "price", "freight_value", "item_total", "product_category_name",
                    "product_category_name_english", "seller_state", "order_purchase_timestamp"]


def order_items_enriched(items: DataFrame, orders: DataFrame, products: DataFrame,
                         translation: DataFrame, sellers: DataFrame) -> DataFrame:
    """The item fact: items of known orders with key, purchase time,
    category, English category and seller state.

    The order is required (inner join); the three lookups are optional (left
    joins, NULL when unmatched, exact text for the category).  No broadcast
    is forced: Spark broadcasts a lookup only when its measured size is under
    the threshold and otherwise sort-merges, with AQE splitting the
    partitions of a hot seller or product.
    """
    o = orders.select("order_id", "order_purchase_timestamp")
    p = products.select("product_id", "product_category_name")
    t = translation.select("product_category_name", "product_category_name_english")
    s = sellers.select("seller_id", "seller_state")
    return (items.join(o, "order_id", "inner")
            .join(p, "product_id", "left")
            .join(t, "product_category_name", "left")
            .join(s, "seller_id", "left")
            .select(order_item_key().alias("order_item_key"), *ENRICHED_COLUMNS[1:]))
