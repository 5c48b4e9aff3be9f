"""Comparison helpers: order-insensitive row equality."""

import decimal
import math
import os

import duckdb


def normalise(value):
    if isinstance(value, float):
        return None if math.isnan(value) else round(value, 6)
    if isinstance(value, decimal.Decimal):
        return str(value)
    return value


def _key(row):
    return tuple((v is None, str(v)) for v in row)


def rows_of(df):
    return sorted((tuple(normalise(v) for v in r) for r in df.collect()), key=_key)


def duck_rows(source_dir, sql):
    con = duckdb.connect()
    for f in os.listdir(source_dir):
        if f.endswith(".parquet"):
            con.execute(f"create view {f[:-8]} as select * from '{source_dir}/{f}'")
    return sorted((tuple(normalise(v) for v in r) for r in con.sql(sql).fetchall()), key=_key)
