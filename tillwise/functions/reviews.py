"""Review score parsing."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_INTEGER_TEXT = r"^\s*[+-]?[0-9]+\s*$"


def parse_review_score(text: Column | str) -> Column:
    """Score text as an int when it is a whole integer numeral, surrounding
    white space allowed; ``4.0``, ``n/a`` and empty text are NULL."""
    t = F.col(text) if isinstance(text, str) else text
    return F.when(t.rlike(_INTEGER_TEXT), t.try_cast("int"))


def valid_review_score(text: Column | str) -> Column:
    """True when the score text is a whole integer from 1 to 5."""
    score = parse_review_score(text)
    return F.coalesce(score.between(1, 5), F.lit(False))
