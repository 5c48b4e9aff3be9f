"""Later runs of the enriched item table.

The table is stored in parts, one for each month of purchase.  A run replaces
only the parts that it changes.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwise.operators.history import merge_upsert, rows_after_high_water
from tillwise.session import ensure_checkpoint_dir
from tillwise.sources.tables import overwrite_table, replace_parts, stored_table

KEY = "order_item_key"
BOUGHT = "order_purchase_timestamp"
PART = "purchase_month"


def _parted(rows: DataFrame) -> DataFrame:
    return rows.withColumn(PART, F.coalesce(F.date_format(BOUGHT, "yyyy-MM"), F.lit("unknown")))


def store_items(rows: DataFrame, table: str) -> None:
    """Store ``rows`` as the whole item table."""
    overwrite_table(_parted(rows), table, [PART])


def stored_items(spark: SparkSession, table: str) -> DataFrame:
    return stored_table(spark, table).drop(PART)


def upsert_items(spark: SparkSession, table: str, batch: DataFrame) -> None:
    """Upsert ``batch`` into the stored item table by key.

    Touched are the months of the batch and those in which its keys are stored,
    as an item moves if its order's purchase time was corrected.  A rerun after a
    stop gives the same table."""
    state, rows = stored_table(spark, table), _parted(batch)
    moved = state.join(rows.select(KEY), KEY, "left_semi").select(PART)
    touched = sorted(r[0] for r in rows.select(PART).union(moved).distinct().collect())  # bounded by the calendar
    if touched:
        merged = merge_upsert(state.where(F.col(PART).isin(touched)), rows, KEY)
        replace_parts(merged, table, PART, touched)


def incremental_run(spark: SparkSession, table: str, batch: DataFrame) -> DataFrame:
    """One later run: upsert the batch rows strictly newer than the stored table's
    high-water mark, and return the stored table.  Repeated identical batch rows
    count once, and running the same batch again writes nothing."""
    ensure_checkpoint_dir(spark)
    state = stored_items(spark, table)
    upsert_items(spark, table, rows_after_high_water(batch.select(*state.columns).distinct(), state, BOUGHT).checkpoint())
    return stored_items(spark, table)


def _month_digests(rows: DataFrame) -> DataFrame:
    """Per month, the number of rows and sums of their hashes: equal for equal rows."""
    values = [*rows.columns, *(F.col(c).isNull() for c in rows.columns)]  # a hash passes over nulls
    return _parted(rows).groupBy(PART).agg(F.struct(
        F.count("*"), *(F.sum(F.xxhash64(F.lit(seed), *values).cast("decimal(20,0)")) for seed in (1, 2))).alias("digest"))


def correction_run(spark: SparkSession, table: str, source: DataFrame) -> DataFrame:
    """Bring rows of any age that are new or differ from the source into the stored
    item table, and return them with ``change``: inserted or updated.

    Digests tell which months differ, and only those are compared by key.  Nothing
    is deleted.  A second run finds no changes and writes nothing."""
    ensure_checkpoint_dir(spark)
    state = stored_items(spark, table)
    source = source.select(*state.columns).distinct().checkpoint()
    theirs = _month_digests(source).withColumnRenamed("digest", "source_digest")
    differing = [r[0] for r in _month_digests(state).join(theirs, PART, "full")
                 .where(~F.col("digest").eqNullSafe(F.col("source_digest"))).select(PART).collect()]  # bounded by the calendar
    old = stored_table(spark, table).where(F.col(PART).isin(differing)).drop(PART)
    new = _parted(source).where(F.col(PART).isin(differing)).drop(PART)
    same = reduce(lambda a, b: a & b, (F.col(f"new.{c}").eqNullSafe(F.col(f"old.{c}")) for c in state.columns))
    unknown = F.col(f"old.{KEY}").isNull()
    changes = (new.alias("new").join(old.alias("old"), F.col(f"new.{KEY}") == F.col(f"old.{KEY}"), "left")
               .where(unknown | ~same)
               .select("new.*", F.when(unknown, "inserted").otherwise("updated").alias("change")).checkpoint())
    upsert_items(spark, table, changes.drop("change"))
    return changes
