"""Row-level helpers for grouped data that may be heavily skewed."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def top_by(df: DataFrame, keys: Sequence[str], order: Sequence[Column | str],
           values: Sequence[str]) -> DataFrame:
    """One row per key group: the ``values`` of the row that is greatest by
    ``order`` (then by the values themselves, so ties resolve the same way
    on every run).  NULLs in ``order`` rank below any value, which is
    "descending, NULLs last" when read as a ranking.

    This is an aggregation, not a window: each task keeps one candidate per
    group before the shuffle, so a group holding a third of all rows costs
    no more than a small one.
    """
    order_cols = [F.col(o) if isinstance(o, str) else o for o in order]
    fields = [c.alias(f"_o{i}") for i, c in enumerate(order_cols)]
    fields += [F.col(v).alias(f"_v{i}") for i, v in enumerate(values)]
    best = df.groupBy(*keys).agg(F.max(F.struct(*fields)).alias("_best"))
    return best.select(*keys, *[F.col(f"_best._v{i}").alias(v) for i, v in enumerate(values)])

