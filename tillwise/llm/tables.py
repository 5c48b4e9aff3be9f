"""Shared table helpers: reading corpora, cutting lineage, numbering rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillwise.session import ensure_checkpoint_dir


def read_table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{source_dir}/{name}.parquet")


def stored(df: DataFrame) -> DataFrame:
    """Write ``df`` to the shared checkpoint folder and read it from there, so
    that later steps neither recompute it nor depend on a single executor."""
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint()


def number_rows(df: DataFrame, group: str, order: list[str], name: str,
                rows_per_cell: int = 50_000) -> DataFrame:
    """Number the rows of each ``group`` from 0 without gaps.

    Rows are spread over cells by a hash of ``order``; each cell is numbered on
    its own and shifted by the rows of the cells before it, so no task ever
    holds a whole group.  ``df`` is read more than once and must be stored.
    Rows equal in all of ``order`` are numbered in any order.
    """
    cells = max(1, -(-df.count() // rows_per_cell))
    celled = df.withColumn("_cell", F.pmod(F.xxhash64(*order), F.lit(cells)))
    before = Window.partitionBy(group).orderBy("_cell").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (celled.groupBy(group, "_cell").agg(F.count("*").alias("_rows"))
               .select(group, "_cell", F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_before")))
    within = Window.partitionBy(group, "_cell").orderBy(*order)
    return (celled.join(offsets, [group, "_cell"])
            .withColumn(name, F.col("_before") + F.row_number().over(within) - 1)
            .drop("_cell", "_before"))


def whole_text(text: str = "text") -> Column:
    """The text column with null read as the empty text."""
    return F.coalesce(F.col(text), F.lit(""))


def row_key() -> Column:
    """128 bits that tell documents apart by doc_id and text, nulls included.
    Never null, which spares joins a filter: rows that one query joins twice are then shuffled once."""
    return F.coalesce(F.unhex(F.md5(F.concat_ws("\n", F.col("doc_id").cast("string"), F.lit("."), whole_text()))), F.lit(b""))
