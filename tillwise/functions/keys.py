"""Stable surrogate keys."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Text that stands for a NULL part of a key.
NULL_PART = "<null>"


def surrogate_key(*parts: Column | str) -> Column:
    """Lower-case hex MD5 of the parts' text joined by ``-``, a NULL part
    written as ``<null>``.  Integers are rendered in plain digits, so equal
    inputs give equal keys on every run and engine.  Callers render
    timestamps to text themselves so the format is explicit."""
    cols = [F.col(p) if isinstance(p, str) else p for p in parts]
    return F.md5(F.concat_ws("-", *[F.coalesce(c.cast("string"), F.lit(NULL_PART)) for c in cols]))
