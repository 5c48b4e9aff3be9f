"""Stored tables and views: overwrite, publish, bronze and seed loads."""

from __future__ import annotations

import uuid
from collections.abc import Mapping, Sequence
from functools import reduce
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def qualified(namespace: str | None, name: str) -> str:
    """``namespace.name`` with each part quoted; no namespace means the
    session's current database."""
    return f"`{namespace}`.`{name}`" if namespace else f"`{name}`"


def ensure_namespace(spark: SparkSession, namespace: str | None) -> None:
    if namespace:
        spark.sql(f"CREATE DATABASE IF NOT EXISTS `{namespace}`")


def _parts(name: str) -> tuple[str | None, str]:
    pieces = [p.strip("`") for p in name.split(".")]
    return (pieces[-2] if len(pieces) > 1 else None), pieces[-1]


def new_version_location(spark: SparkSession, name: str) -> str:
    """A fresh folder for the next version of a table:
    ``<warehouse>/<namespace>.db/<table>/version-<id>``."""
    namespace, table = _parts(name)
    root = spark.conf.get("spark.sql.warehouse.dir").rstrip("/")
    folder = f"{root}/{namespace}.db/{table}" if namespace else f"{root}/{table}"
    return f"{folder}/version-{uuid.uuid4().hex}"


def overwrite_table(df: DataFrame, name: str, partition_by: list[str] | None = None) -> DataFrame:
    """Replace a stored table's rows *and* schema with ``df`` and return the
    version just written.

    The rows go to a new folder first.  If the columns stay the same, the table
    then moves there in one catalog step.  Otherwise the new version gets a name
    of its own, which takes the place of the old one; ``stored_table`` completes
    that if it was stopped midway.  So a stop at any point leaves either the old
    version or the new one, whoever still reads the old version can finish, and
    ``df`` may read ``name`` itself.  The returned DataFrame reads this very
    version, whatever happens to the name later.  Old versions stay until storage
    retention removes them."""
    spark = df.sparkSession
    location = new_version_location(spark, name)
    writer = df.write.partitionBy(*partition_by) if partition_by else df.write
    writer.parquet(location)
    written = spark.read.parquet(location)
    _complete_replacement(spark, name)
    if not partition_by and spark.catalog.tableExists(name) and _same_plain_columns(spark.table(name), written, name):
        spark.sql(f"ALTER TABLE {name} SET LOCATION '{location}'")
        spark.catalog.refreshTable(name)
        return written
    spark.catalog.createTable(_next_name(name), path=location, source="parquet", schema=None)
    if partition_by:
        spark.catalog.recoverPartitions(_next_name(name))
    _complete_replacement(spark, name)
    return written


def _next_name(name: str) -> str:
    namespace, table = _parts(name)
    return qualified(namespace, f"{table}__next")


def _same_plain_columns(old: DataFrame, new: DataFrame, name: str) -> bool:
    """Whether both have the same columns and ``name`` is not split into parts."""
    parted = any(column.isPartition for column in old.sparkSession.catalog.listColumns(name))
    return old.dtypes == new.dtypes and not parted


def _complete_replacement(spark: SparkSession, name: str) -> None:
    """Put the next version of a table, if there is one, in its place."""
    if spark.catalog.tableExists(_next_name(name)):
        spark.sql(f"DROP TABLE IF EXISTS {name}")
        spark.sql(f"ALTER TABLE {_next_name(name)} RENAME TO {name}")


def stored_table(spark: SparkSession, name: str) -> DataFrame:
    """The current version of a stored table, also after a stopped replacement.
    A table that was never stored is an error."""
    _complete_replacement(spark, name)
    return spark.table(name)


def create_parted_table(spark: SparkSession, name: str, schema: str, part: str,
                        buckets: tuple[int, str] | None = None) -> None:
    """An empty table split by the text column ``part``, in place of any old one.
    ``buckets`` (number, column) also deals the rows of each part by a column, so
    that joins on it leave the stored rows where they are."""
    dealt = f"CLUSTERED BY (`{buckets[1]}`) INTO {buckets[0]} BUCKETS " if buckets else ""
    spark.sql(f"DROP TABLE IF EXISTS {_next_name(name)}")
    spark.sql(f"CREATE TABLE {_next_name(name)} ({schema}) USING parquet PARTITIONED BY (`{part}`) {dealt}"
              f"LOCATION '{new_version_location(spark, name)}'")
    _complete_replacement(spark, name)


def _write_buckets(rows: DataFrame, name: str, part: str, buckets: tuple[int, str], location: str) -> None:
    """Write parts in buckets, which Spark does for named tables only; the name is
    dropped again and the files stay."""
    namespace, table = _parts(name)
    written = qualified(namespace, f"{table}__parts")
    rows.sparkSession.sql(f"DROP TABLE IF EXISTS {written}")
    rows.write.partitionBy(part).bucketBy(*buckets).option("path", location).format("parquet").saveAsTable(written)
    rows.sparkSession.sql(f"DROP TABLE {written}")


def replace_parts(rows: DataFrame, name: str, part: str, touched: Sequence[str],
                  buckets: tuple[int, str] | None = None) -> None:
    """Replace the ``touched`` parts of a table split by the text column ``part``;
    ``buckets`` are those that the table was created with.

    ``rows`` holds what these parts shall contain.  It is written to a new folder;
    then each part moves there in one catalog step.  The files of all other parts
    stay as they are.  After a stop midway, some parts are new and some old, each
    of them whole."""
    spark = rows.sparkSession
    location = new_version_location(spark, name)
    if buckets:
        _write_buckets(rows, name, part, buckets, location)
    else:
        rows.write.partitionBy(part).parquet(location)
    files = spark.read.schema(rows.schema).parquet(location).inputFiles()
    folders = {unquote(file).rsplit("/", 1)[0] for file in files}
    filled = {unquote(folder.rsplit("=", 1)[1]): folder for folder in folders}
    for value in touched:
        spec = f"PARTITION (`{part}` = '{value}')"
        if value in filled:
            spark.sql(f"ALTER TABLE {name} ADD IF NOT EXISTS {spec} LOCATION '{filled[value]}'")
            spark.sql(f"ALTER TABLE {name} {spec} SET LOCATION '{filled[value]}'")
        else:
            spark.sql(f"ALTER TABLE {name} DROP IF EXISTS {spec}")
    spark.catalog.refreshTable(name)


def publish(df: DataFrame, name: str, kind: str = "view") -> DataFrame:
    """Expose a result under ``name``: a temporary view (staging and
    intermediate relations, re-evaluated on each read) or a stored table
    (marts, fixed at write time).  Publishing again replaces the name."""
    spark = df.sparkSession
    if kind == "view":
        df.createOrReplaceTempView(name)
        return spark.table(name)
    if kind == "table":
        return overwrite_table(df, name)
    raise ValueError(f"kind must be 'view' or 'table', not {kind!r}")


def row_counts(tables: Mapping[str, DataFrame], label: str = "table_name") -> DataFrame:
    """One row per stored table, ``(label, row_count)``, evaluated as a
    single job over the stored files."""
    return reduce(DataFrame.unionByName, (
        table.agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(shown).alias(label), "row_count")
        for shown, table in tables.items()))


def store_bronze(spark: SparkSession, sources: Mapping[str, DataFrame],
                 namespace: str | None = None) -> dict[str, DataFrame]:
    """Store each source untouched as ``bronze_<name>``; returns the stored
    versions by source name.  A rerun after a stop replaces, never appends."""
    ensure_namespace(spark, namespace)
    return {name: overwrite_table(df, qualified(namespace, f"bronze_{name}")) for name, df in sources.items()}


def load_bronze(spark: SparkSession, sources: Mapping[str, DataFrame],
                namespace: str | None = None) -> DataFrame:
    """``store_bronze``, reporting ``(table_name, row_count)``.  Counts are read
    back from the stored tables, so every source is read once."""
    stored = store_bronze(spark, sources, namespace)
    return row_counts({f"bronze_{name}": table for name, table in stored.items()})


def read_source(spark: SparkSession, name: str, namespace: str | None = None) -> DataFrame:
    """Scan the bronze table of logical source ``name``."""
    return stored_table(spark, qualified(namespace, f"bronze_{name}"))


def load_seed(df: DataFrame, name: str, namespace: str | None = None) -> DataFrame:
    """Fully refresh a small lookup table from ``df`` and return it."""
    ensure_namespace(df.sparkSession, namespace)
    return overwrite_table(df, qualified(namespace, name))


def column_profile(tables: Mapping[str, DataFrame]) -> DataFrame:
    """One row per table and column: type, rows, NULLs and distinct values
    (an empty string is a value), to compare a load with its source."""
    def profile(shown: str, table: DataFrame) -> DataFrame:
        counted = table.agg(F.count("*").alias("rows"), *(F.count(c).alias(f"filled_{c}") for c in table.columns),
                            *(F.count_distinct(c).alias(f"distinct_{c}") for c in table.columns))
        return counted.select(F.inline(F.array(*(F.struct(
            F.lit(shown).alias("table_name"), F.lit(c).alias("column_name"), F.lit(kind).alias("column_type"),
            F.col("rows").alias("row_count"), (F.col("rows") - F.col(f"filled_{c}")).alias("null_count"),
            F.col(f"distinct_{c}").alias("distinct_count")) for c, kind in table.dtypes))))
    return reduce(DataFrame.unionByName, (profile(shown, table) for shown, table in tables.items()))
