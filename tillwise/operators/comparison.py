"""What would change if one build of the marts replaced another."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwise.operators.customers import PERSON

TOLERANCE = 1e-9


def _differs(kind: str, ours: Column, theirs: Column) -> Column:
    """Whether two values differ; doubles may be apart by rounding."""
    same = ours.eqNullSafe(theirs)
    if kind == "double":
        close = F.abs(ours - theirs) <= TOLERANCE * F.greatest(F.abs(ours), F.abs(theirs))
        same = same | F.coalesce(close, F.lit(False))
    return ~same


def compare_mart(name: str, new: DataFrame, current: DataFrame, key: str = PERSON) -> DataFrame:
    """One row per column of a mart other than ``key``: people in both builds,
    only in ``new``, only in ``current``, and those whose value differs.

    Both builds have one row per key, NULL included, and the same columns.
    """
    if set(new.columns) != set(current.columns):
        raise ValueError(f"the builds of {name} differ in columns: {sorted(set(new.columns) ^ set(current.columns))}")
    values = [(column, kind) for column, kind in new.dtypes if column != key]
    side = lambda df, label: df.select(F.col(key).alias(f"{label}_key"), F.struct(*(c for c, _ in values)).alias(label))
    people = side(new, "new").join(side(current, "current"), F.col("new_key").eqNullSafe(F.col("current_key")), "full")
    # The structs are NULL only where a build lacks the person.
    ours, theirs = F.col("new").isNotNull(), F.col("current").isNotNull()
    changed = [F.count_if(ours & theirs & _differs(kind, F.col("new")[column], F.col("current")[column])) for column, kind in values]
    counts = people.agg(
        F.count_if(ours & theirs).alias("matched_people"), F.count_if(ours & ~theirs).alias("added_people"),
        F.count_if(~ours & theirs).alias("removed_people"),
        F.array(*(F.struct(F.lit(column).alias("column_name"), n.alias("changed_people"))
                  for (column, _), n in zip(values, changed))).alias("columns"))
    return (counts.select("*", F.inline("columns"))
            .select(F.lit(name).alias("mart"), "column_name", "matched_people", "added_people", "removed_people", "changed_people"))


def compare_builds(new: Mapping[str, DataFrame], current: Mapping[str, DataFrame]) -> DataFrame:
    """``compare_mart`` for every mart of ``new``, by name."""
    return reduce(DataFrame.unionByName, (compare_mart(name, mart, current[name]) for name, mart in new.items()))
