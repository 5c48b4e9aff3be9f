"""Small raw sources built in the tests (all values are made up)."""

import datetime as dt

from tillwise.plans.pipeline import CustomerAnalytics
from tillwise.sources.marketplace import SCHEMAS


def ts(text):
    return dt.datetime.fromisoformat(text)


def frame(spark, name, rows):
    return spark.createDataFrame(rows, SCHEMAS[name])


def analytics(spark, **tables):
    """A pipeline over the given raw rows; missing sources are empty."""
    frames = {name: frame(spark, name, tables.get(name, [])) for name in SCHEMAS}
    return CustomerAnalytics(spark, frames.__getitem__)


def order(oid, cid, purchased, status="delivered", delivered=None, estimate=None):
    purchase = ts(purchased)
    est = ts(estimate) if estimate else purchase + dt.timedelta(days=30)
    done = ts(delivered) if delivered else (purchase + dt.timedelta(days=5) if status == "delivered" else None)
    return (oid, cid, status, purchase, purchase, None, done, est)


def customer(cid, person, zip_="01037", city="sao paulo", state="SP"):
    return (cid, person, zip_, city, state)


def payment(oid, seq, value, kind="credit_card", installments=1):
    return (oid, seq, kind, installments, value)

