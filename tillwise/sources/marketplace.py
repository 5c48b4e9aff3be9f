"""The raw marketplace extract: one parquet or CSV source per table in one
folder.  A source is a file or a folder of part files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillwise.sources import schemas
from tillwise.sources.readers import read_csv, read_parquet

# Logical source name -> file stem in the extract folder.
SOURCE_FILES = {
    "customers": "shop_customers",
    "orders": "shop_orders",
    "order_items": "order_items",
    "order_payments": "order_payments",
    "order_reviews": "order_reviews",
    "products": "products",
    "sellers": "sellers",
    "geolocation": "geolocation",
    "category_translation": "category_translation",
}

SCHEMAS = {**schemas.BRONZE_SOURCES, "category_translation": schemas.SEED_SCHEMA}


# Sources without free text: no field holds a line break, so large CSV files
# of these split across tasks.
ONE_LINE = {"orders", "order_items", "order_payments"}


def source_path(source_dir: str, name: str, file_format: str = "parquet") -> str:
    return f"{source_dir.rstrip('/')}/{SOURCE_FILES[name]}.{file_format}"


def read_raw(spark: SparkSession, source_dir: str, name: str, file_format: str = "parquet") -> DataFrame:
    """One raw source under its declared schema."""
    path, schema = source_path(source_dir, name, file_format), SCHEMAS[name]
    if file_format == "csv":
        return read_csv(spark, path, schema, multi_line=name not in ONE_LINE).select(schema.names)
    return read_parquet(spark, path, schema)


class Marketplace:
    """Lazy access to the nine raw sources of one extract folder, stored as
    ``parquet`` or ``csv``."""

    def __init__(self, spark: SparkSession, source_dir: str, file_format: str = "parquet"):
        self.spark = spark
        self.source_dir = source_dir
        self.file_format = file_format

    def raw(self, name: str) -> DataFrame:
        return read_raw(self.spark, self.source_dir, name, self.file_format)

    def bronze_sources(self) -> dict[str, DataFrame]:
        return {name: self.raw(name) for name in schemas.BRONZE_SOURCES}
