"""Exact equal-count scores (``ntile``) without a single-partition window.

``ntile(5) OVER (ORDER BY ...)`` with no partition sends every row to one
task.  Here the global rank is computed in parallel instead:

1. range-partition the rows on the sort order (the key breaks ties, so even
   a value shared by most rows spreads over many partitions), sort within
   each partition and note each row's partition and position;
2. checkpoint that, so the partition bounds, which Spark samples, cannot
   change between the two reads below;
3. count rows per partition (one small row per partition) and turn the
   counts into running offsets;
4. the rank is the partition's offset plus the position within it, and the
   score follows from the rank and the total by the ``ntile`` rule.

Rows must be unique in the sort order (include a key), which makes the
result identical to ``ntile`` over the same order.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillwise.session import ensure_checkpoint_dir


def ntile_from_rank(rank: Column, total: Column, buckets: int) -> Column:
    """Bucket (1..buckets) of the ``rank``-th of ``total`` rows: the first
    ``total mod buckets`` buckets hold one row more than the others."""
    q = F.floor(total / F.lit(buckets)).cast("long")
    r = (total - q * F.lit(buckets)).cast("long")
    big = r * (q + 1)
    first = F.floor((rank - 1) / (q + 1)).cast("long") + 1
    # The second branch only runs when q > 0, so it never divides by zero.
    rest = r + F.floor((rank - 1 - big) / F.when(q > 0, q)).cast("long") + 1
    return F.when(rank <= big, first).otherwise(rest).cast("int")


def global_rank(df: DataFrame, order: Sequence[Column], rank_col: str = "_rank",
                total_col: str = "_total", partitions: int | None = None, within: Sequence[str] = ()) -> DataFrame:
    """Add the 1-based position of each row in ``order`` and the row count.
    ``order`` must be a strict total order (end it with a unique key).

    With ``within``, columns without NULLs, position and count are those in each
    group of equal values.  All groups share one sort, which spreads a large group
    over many tasks."""
    spark = df.sparkSession
    ensure_checkpoint_dir(spark)
    n_parts = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    order = [*map(F.col, within), *order]
    placed = (df.repartitionByRange(n_parts, *order)
              .sortWithinPartitions(*order)
              .withColumn("_part", F.spark_partition_id())
              .withColumn("_pos", F.monotonically_increasing_id())
              .checkpoint(eager=True))
    # One row per partition and group in it: a bounded, small table, safe to broadcast.
    sizes = placed.groupBy("_part", *within).agg(F.count(F.lit(1)).alias("_n"), F.min("_pos").alias("_first"))
    group = Window.partitionBy(*(within or [F.lit(0)]))
    running = group.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select(
        "_part", *within, "_first",
        F.coalesce(F.sum("_n").over(running), F.lit(0)).alias("_before"),
        F.sum("_n").over(group).alias(total_col))
    return (placed.join(F.broadcast(offsets), ["_part", *within])
            .withColumn(rank_col, F.col("_before") + (F.col("_pos") - F.col("_first")) + 1)
            .drop("_part", "_pos", "_first", "_before"))


def score_order(value: str, key: str, higher_is_better: bool) -> list[Column]:
    """Sort order behind a score.  Higher-is-better sorts the value ascending
    with NULLs first, so NULL scores lowest; lower-is-better sorts it
    descending with NULLs last.  The key, ascending with NULL first, breaks
    ties, which makes scores repeatable -- but not more meaningful: people
    with equal values can still land in different buckets."""
    v = F.col(value).asc_nulls_first() if higher_is_better else F.col(value).desc_nulls_last()
    return [v, F.col(key).asc_nulls_first()]


def quantile_score(df: DataFrame, value: str, key: str, score_col: str,
                   higher_is_better: bool = True, buckets: int = 5, within: Sequence[str] = ()) -> DataFrame:
    """Add an equal-count score from 1 to ``buckets``, ``buckets`` best, over all
    rows or in each group of ``within``.

    Lower-is-better reverses the sort; it is not ``buckets + 1`` minus an
    ascending score.  All input columns are kept, so several scores can be
    chained without joins.
    """
    ranked = global_rank(df, score_order(value, key, higher_is_better), within=within)
    return (ranked.withColumn(score_col, ntile_from_rank(F.col("_rank"), F.col("_total"), buckets))
            .drop("_rank", "_total"))
