"""Money columns."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def to_cents(col: Column | str) -> Column:
    """Raw double amount as ``decimal(10,2)``.

    Spark reads the double through its shortest decimal text and rounds half
    up, so 12.345 becomes 12.35 and 1.005 becomes 1.01 (the binary value of
    1.005 is just below it, yet the amount written was 1.005).
    """
    c = F.col(col) if isinstance(col, str) else col
    return c.cast("decimal(10,2)")
