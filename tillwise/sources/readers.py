"""Readers that apply declared schemas by column name."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def conform(df: DataFrame, schema: T.StructType, keep_extra: bool = False) -> DataFrame:
    """Bind columns by name and cast them to the declared types.

    Declared columns come first, in declared order.  Undeclared columns are
    dropped, or kept as they are with ``keep_extra``.  A declared column that
    is missing raises, since a silent NULL column would hide a broken extract.
    """
    present = set(df.columns)
    missing = [f.name for f in schema.fields if f.name not in present]
    if missing:
        raise ValueError(f"source lacks declared columns: {missing}")
    cols = [F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields]
    if keep_extra:
        declared = {f.name for f in schema.fields}
        cols += [F.col(c) for c in df.columns if c not in declared]
    return df.select(*cols)


def read_parquet(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Scan a parquet source and conform it to ``schema``.  Only the declared
    columns reach the scan's read schema."""
    return conform(spark.read.parquet(path), schema)


# Text standing for "no value" while parsing; no real field contains it.
NULL_MARKER = "\u0000"


def read_csv(spark: SparkSession, path: str, schema: T.StructType | None = None,
             multi_line: bool = True, infer: bool = False) -> DataFrame:
    """Read a headered CSV whose quoted fields may hold commas, doubled quotes
    and line breaks.

    Every field is first read as text, named by the header line, and then
    cast by name to ``schema``: Spark binds a reader schema by position, which
    would silently misplace columns of a file whose header is reordered.
    Undeclared columns stay as text.  An unquoted empty field is NULL, a
    quoted empty field is the empty string.  ``infer`` asks Spark to infer
    types instead, which turns zip prefixes into numbers; keep it off for
    production loads.  ``multi_line`` is needed only when quoted fields can
    hold line breaks; without it a file splits across many tasks.
    """
    reader = (spark.read
              .option("header", True)
              .option("multiLine", multi_line)
              .option("quote", '"')
              .option("escape", '"')
              # An unquoted empty field reads as this marker and then as NULL;
              # a quoted empty field stays the empty string.
              .option("nullValue", NULL_MARKER)
              .option("mode", "PERMISSIVE"))
    if infer:
        reader = reader.option("inferSchema", True)
    df = reader.csv(path)
    if schema is None:
        return df
    return conform(df, schema, keep_extra=True)
