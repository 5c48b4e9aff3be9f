"""Column expressions shared by the operators (all native Spark)."""

from tillwise.functions.dates import calendar_days, month_start, parse_timestamp_text, plus_one_day
from tillwise.functions.keys import surrogate_key
from tillwise.functions.money import to_cents
from tillwise.functions.reviews import parse_review_score, valid_review_score

__all__ = [
    "calendar_days", "month_start", "parse_timestamp_text", "plus_one_day",
    "surrogate_key", "to_cents", "parse_review_score", "valid_review_score",
]
