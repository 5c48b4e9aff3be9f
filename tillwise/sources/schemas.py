"""Declared schemas of the raw marketplace sources.

Declaring the types keeps zip prefixes as text (``01037`` stays ``01037``),
keeps review columns as text so malformed rows cannot abort a load, and makes
every load produce the same columns whatever the files contain.
"""

from __future__ import annotations

from pyspark.sql import types as T

_S = T.StringType()
_I = T.IntegerType()
_D = T.DoubleType()
_TS = T.TimestampNTZType()


def _struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


CUSTOMERS = _struct(
    ("customer_id", _S), ("customer_unique_id", _S), ("customer_zip_code_prefix", _S),
    ("customer_city", _S), ("customer_state", _S))

ORDERS = _struct(
    ("order_id", _S), ("customer_id", _S), ("order_status", _S),
    ("order_purchase_timestamp", _TS), ("order_approved_at", _TS),
    ("order_delivered_carrier_date", _TS), ("order_delivered_customer_date", _TS),
    ("order_estimated_delivery_date", _TS))

ORDER_ITEMS = _struct(
    ("order_id", _S), ("order_item_id", _I), ("product_id", _S), ("seller_id", _S),
    ("shipping_limit_date", _TS), ("price", _D), ("freight_value", _D))

ORDER_PAYMENTS = _struct(
    ("order_id", _S), ("payment_sequential", _I), ("payment_type", _S),
    ("payment_installments", _I), ("payment_value", _D))

ORDER_REVIEWS = _struct(
    ("review_id", _S), ("order_id", _S), ("review_score", _S),
    ("review_comment_title", _S), ("review_comment_message", _S),
    ("review_creation_date", _S), ("review_answer_timestamp", _S))

PRODUCTS = _struct(
    ("product_id", _S), ("product_category_name", _S), ("product_photos_qty", _I),
    ("product_weight_g", _I), ("product_length_cm", _I), ("product_height_cm", _I),
    ("product_width_cm", _I))

SELLERS = _struct(
    ("seller_id", _S), ("seller_zip_code_prefix", _S), ("seller_city", _S),
    ("seller_state", _S))

GEOLOCATION = _struct(
    ("geolocation_zip_code_prefix", _S), ("geolocation_lat", _D), ("geolocation_lng", _D),
    ("geolocation_city", _S), ("geolocation_state", _S))

CATEGORY_TRANSLATION = _struct(
    ("product_category_name", _S), ("product_category_name_english", _S))

# Logical source name -> declared schema.  The eight sources become bronze
# tables; the category lookup is a seed kept apart from them.
BRONZE_SOURCES: dict[str, T.StructType] = {
    "customers": CUSTOMERS,
    "orders": ORDERS,
    "order_items": ORDER_ITEMS,
    "order_payments": ORDER_PAYMENTS,
    "order_reviews": ORDER_REVIEWS,
    "products": PRODUCTS,
    "sellers": SELLERS,
    "geolocation": GEOLOCATION,
}

SEED_SCHEMA = CATEGORY_TRANSLATION
