"""Cities under one name, and the lanes on which items travel."""

from __future__ import annotations

import unicodedata
from functools import reduce

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from tillwise.functions.dates import calendar_days

# The characters that Unicode counts as white space.
WHITE_SPACE = "\t\n\v\f\r \u0085\u00a0\u1680\u2028\u2029\u202f\u205f\u3000" + "".join(map(chr, range(0x2000, 0x200B)))
EARTH_RADIUS_KM = 6371.0


def plain_name(text: str) -> str:
    """``text`` without accents, case and outer white space; inner characters stay."""
    letters = (c for c in unicodedata.normalize("NFD", text) if unicodedata.category(c) != "Mn")
    return "".join(letters).casefold().strip(WHITE_SPACE)


@F.pandas_udf(StringType())
def _plain_names(texts: pd.Series) -> pd.Series:
    return texts.map(plain_name)


def city_name_map(*places: DataFrame) -> DataFrame:
    """One city name for every spelling, from relations of (state, city).

    Spellings of a state that differ only in accents, case or outer white space
    are one city.  Its name is the most frequent spelling without outer white
    space, the smallest by code point among equals.  Rows without a state or
    city are left out.
    """
    rows = reduce(DataFrame.unionAll, (p.toDF("state", "city_spelling") for p in places)).dropna()
    # Counted first: Python sees each spelling once, however many rows have it.
    spellings = (rows.groupBy("state", "city_spelling").agg(F.count("*").alias("occurrences"))
                 .withColumn("city", _plain_names("city_spelling"))
                 .withColumn("trimmed", F.btrim("city_spelling", F.lit(WHITE_SPACE))))
    city = Window.partitionBy("state", "city")
    return (spellings.withColumn("uses", F.sum("occurrences").over(Window.partitionBy("state", "city", "trimmed")))
            .withColumn("city_name", F.min(F.struct(-F.col("uses"), "trimmed")).over(city)["trimmed"])
            .select("state", "city_spelling", "city_name", "occurrences"))


def great_circle_km(lat: Column, lng: Column, other_lat: Column, other_lng: Column) -> Column:
    """Distance of two points, given in degrees, on a sphere of the earth's size."""
    half_chord = (F.sin(F.radians(other_lat - lat) / 2) ** 2
                  + F.cos(F.radians(lat)) * F.cos(F.radians(other_lat)) * F.sin(F.radians(other_lng - lng) / 2) ** 2)
    return 2 * EARTH_RADIUS_KM * F.asin(F.sqrt(F.when(half_chord > 1, 1.0).otherwise(half_chord)))


def shipping_lanes(items: DataFrame, orders: DataFrame, customers: DataFrame, sellers: DataFrame,
                   geolocation: DataFrame) -> DataFrame:
    """Per seller state and customer state: items, and their mean distance,
    freight and calendar days to delivery.

    Repeated rows count once.  Items of unknown orders, customers or sellers are
    left out.  Items without coordinates at both ends don't enter the distance,
    undelivered ones not the days; a mean over no items is NULL.
    """
    bought = orders.dropDuplicates(["order_id"]).select(
        "order_id", "customer_id", calendar_days("order_delivered_customer_date", "order_purchase_timestamp").alias("days"))
    buyers = customers.dropDuplicates(["customer_id"]).select("customer_id", "customer_state", "customer_zip_code_prefix")
    ends = ["seller_state", "seller_zip_code_prefix", "customer_state", "customer_zip_code_prefix"]
    # Added up per pair of zip prefixes, so that each distance is worked out once.
    routes = (items.dropDuplicates(["order_id", "order_item_id"]).select("order_id", "seller_id", "freight_value")
              .join(bought, "order_id").join(buyers, "customer_id")
              .join(sellers.select("seller_id", "seller_state", "seller_zip_code_prefix"), "seller_id")
              .groupBy(*ends).agg(F.count("*").alias("n"), F.sum("freight_value").alias("freight"),
                                  F.sum("days").alias("days"), F.count("days").alias("delivered")))
    for end in ("seller", "customer"):
        routes = routes.join(geolocation.select(
            F.col("geolocation_zip_code_prefix").alias(f"{end}_zip_code_prefix"), F.col("geolocation_lat").alias(f"{end}_lat"),
            F.col("geolocation_lng").alias(f"{end}_lng")), f"{end}_zip_code_prefix", "left")
    distance = great_circle_km(*map(F.col, ("seller_lat", "seller_lng", "customer_lat", "customer_lng")))
    placed = F.when(F.col("km").isNotNull(), F.col("n"))
    return (routes.withColumn("km", distance).groupBy("seller_state", "customer_state").agg(
        F.sum("n").alias("items"),
        (F.sum(F.col("km") * F.col("n")) / F.sum(placed)).alias("mean_distance_km"),
        (F.sum("freight").cast("double") / F.sum("n")).alias("mean_freight"),
        F.try_divide(F.sum("days"), F.sum("delivered")).alias("mean_delivery_days")))
