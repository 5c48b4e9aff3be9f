"""Stored runs of the type-2 location history."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from tillwise.operators.history import empty_history, scd2_snapshot
from tillwise.sources.tables import overwrite_table, stored_table


def snapshot_run(spark: SparkSession, table: str, current: DataFrame, at: dt.datetime,
                 fresh: bool = False) -> DataFrame:
    """Apply one snapshot at ``at`` to the stored history ``table`` and store
    the result in its place.  Only ``fresh`` starts from an empty history; without
    it, a missing table is an error.  Replaying a run changes nothing."""
    history = empty_history(spark) if fresh else stored_table(spark, table)
    return overwrite_table(scd2_snapshot(history, current, at), table)
