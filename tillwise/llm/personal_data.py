"""Personal data found by rules and by boosted trees over looser candidates.

Strict patterns find e-mail addresses, IP addresses, card numbers and phone
numbers; what they find always counts.  High-recall generators then propose
further, overlapping spans, such as a phone number without its plus sign.
Boosted trees judge these by format and context.  They learn from candidates
that the strict rules confirm, from candidates that something refutes (a date, a
failed check digit, a wrong number of digits) and from composed examples of the
looser formats.  Look-alikes that nothing confirms or refutes teach nothing.
Each kind has its own threshold, set on candidates held back from training so
that almost no wrong span passes; refuted candidates never pass.

Everything that touches texts is a Spark expression; the trees are fitted to a
bounded sample of candidate features and become a Spark expression too.
"""

from __future__ import annotations

import math
import random
from collections.abc import Callable

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwise.llm.tables import whole_text

KINDS = ["email", "ip", "card", "phone"]
#: A match starts where a run of its first characters starts, or where the last
#: match ended; no run is given up again once read.  So time stays linear.
STRICT = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?:\G|(?<![0-9]))[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
LOOSE = {
    "email": r"(?<![A-Za-z0-9._%+-])[A-Za-z0-9._%+-]{1,64}+ ?(?:@|[\[(]at[\])]) ?[A-Za-z0-9-]++(?: ?(?:\.|[\[(]dot[\])]) ?[A-Za-z0-9-]++)++",
    "card": r"(?<![0-9])[0-9]{4}[ ./-]?[0-9]{4}[ ./-]?[0-9]{4}[ ./-]?[0-9]{1,7}(?![0-9])",
    "phone": r"(?<![0-9])\(?[0-9]{1,4}\)?[ ./-]{1,2}\(?[0-9]{2,4}\)?[ ./-]{1,2}[0-9]{2,4}(?:[ ./-][0-9]{2,4})*+(?![0-9])",
}
#: Cheap conditions without which a pattern cannot match.
NEEDS = {"email": r"@|[\[(]at[\])]", "ip": r"[0-9]\.[0-9]", "card": r"[0-9][0-9 ./-]{10}", "phone": r"[0-9][ ().0-9/-]{5}"}
CONTEXT = {"asks_call": "tel|phone|call|fax|mobil", "asks_pay": "card|visa|credit|pay|iban", "asks_write": "mail|contact|write",
           "asks_number": "order|item|no[.]|number|id|ref|version|isbn"}
FEATURES = ["kind", "size", "digits", "groups", "brackets", "dots", "dashes", "spaces", "letters", "glued", *CONTEXT]
DOUBLED = [0, 2, 4, 6, 8, 1, 3, 5, 7, 9]  # digit sum of twice each digit


def _matches(text: Column, kind: str, pattern: str) -> Column:
    """Spans of all matches: kind, start, end (code points), value, left context."""
    pairs = F.zip_with(F.split(text, pattern, -1), F.regexp_extract_all(text, F.lit(pattern), F.lit(0)),
                       lambda before, value: F.struct(before.alias("before"), value.alias("value")))
    none = F.array().cast("array<struct<kind:int,start:int,end:int,value:string,left:string>>")

    def add(done: Column, pair: Column) -> Column:
        start = done["at"] + F.length(pair["before"])
        end = start + F.length(pair["value"])
        span = F.struct(F.lit(KINDS.index(kind)).alias("kind"), start.alias("start"), end.alias("end"),
                        pair["value"].alias("value"), F.lower(F.substring(pair["before"], -20, 20)).alias("left"))
        return F.struct(end.alias("at"), F.concat(done["spans"], F.array(span)).alias("spans"))

    spans = F.aggregate(F.filter(pairs, lambda pair: pair["value"].isNotNull()),
                        F.struct(F.lit(0).alias("at"), none.alias("spans")), add, lambda done: done["spans"])
    return F.when(text.rlike(NEEDS[kind]), spans).otherwise(none)


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _check_digit_fits(digits: Column) -> Column:
    """Luhn's rule for up to 19 digits."""
    padded = F.lpad(digits, 19, "0")
    digit = lambda i: F.substring(padded, i, F.lit(1)).cast("int")
    total = F.aggregate(F.sequence(F.lit(1), F.lit(19)), F.lit(0), lambda done, i: done + F.when(
        i % 2 == 0, F.element_at(F.array(*map(F.lit, DOUBLED)), digit(i) + 1)).otherwise(digit(i)))
    return total % 10 == 0


def _validity(kind: str) -> Callable[[Column], Column]:
    """What a strict match must pass besides its pattern."""

    def valid(span: Column) -> Column:
        value, digits = span["value"], F.length(_digits(span["value"]))
        if kind == "ip":
            return value.rlike(r"^(?:0*+(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[0-9]{0,2})(?:\.|$)){4}$")
        if kind == "card":
            return F.when(digits.between(12, 19), _check_digit_fits(_digits(value))).otherwise(False)
        return digits.between(9, 15) if kind == "phone" else F.lit(True)

    return valid


def with_rule_spans(docs: DataFrame) -> DataFrame:
    """``docs`` plus an array column ``<kind>_spans`` of strict, valid matches for each kind."""
    text = whole_text()
    found = docs.withColumns({f"{kind}_spans": _matches(text, kind, STRICT[kind]) for kind in KINDS})
    return found.withColumns({f"{kind}_spans": F.filter(f"{kind}_spans", _validity(kind)) for kind in KINDS})


def _candidate_features(span: Column) -> dict[str, Column]:
    count = lambda characters: (F.length(span["value"]) - F.length(F.translate(span["value"], characters, ""))).cast("double")
    return {"kind": span["kind"].cast("double"), "size": F.length(span["value"]).cast("double"),
            "digits": F.length(_digits(span["value"])).cast("double"),
            "groups": F.size(F.split(span["value"], "[^0-9]+")).cast("double"),
            "brackets": count("()[]"), "dots": count("."), "dashes": count("-/"), "spaces": count(" "),
            "letters": F.length(F.regexp_replace(span["value"], "[^A-Za-z]", "")).cast("double"),
            "glued": span["left"].rlike("[a-z0-9]$").cast("double"),
            **{name: span["left"].rlike(words).cast("double") for name, words in CONTEXT.items()}}


def _overlaps(span: Column, others: Column) -> Column:
    return F.exists(others, lambda other: (other["start"] < span["end"]) & (other["end"] > span["start"]))


def _refuted(span: Column) -> Column:
    """Whether a candidate cannot be what it looks like."""
    value, digits = span["value"], _digits(span["value"])
    date = r"(?<![0-9])(?:(?:19|20)[0-9]{2}[./-][0-9]{1,2}[./-][0-9]{1,2}|[0-9]{1,2}[./-][0-9]{1,2}[./-](?:19|20)[0-9]{2})(?![0-9])"
    return (F.when(span["kind"] == KINDS.index("email"), ~value.rlike("[A-Za-z]{2}$") | value.rlike(r"[^ ]\. "))
            .when(span["kind"] == KINDS.index("card"), ~_check_digit_fits(digits))
            .otherwise(~F.length(digits).between(9, 15) | value.rlike(r"^[0-9]+(?:\.[0-9]+){3}$") | value.rlike(date)))


def composed_examples(count: int = 400) -> list[str]:
    """Invented lines with one candidate each; those at even places are personal data."""
    rng = random.Random(5)
    number = lambda form: "".join(str(rng.randrange(1, 10)) if c == "d" else c for c in form)
    word = lambda: "".join(rng.choice("abcdefghiklmnoprstuvw") for _ in range(rng.randrange(3, 10)))
    lines = []
    for _ in range(count // 2):
        phone = number(rng.choice(["ddd-ddd-dddd", "(ddd) ddd-dddd", "0ddd ddd dddd", "ddd.ddd.dddd", "0dd dddd dddd"]))
        at, dot = rng.choice([(" [at] ", " [dot] "), (" (at) ", " (dot) "), ("[at]", "[dot]"), (" @ ", " . ")])
        lines += [rng.choice(["call ", "phone: ", "tel ", "you reach me under ", ""]) + phone,
                  rng.choice(["order ", "item no. ", "version ", "isbn ", "ref "]) + phone,
                  rng.choice(["mail ", "write to ", "contact: ", "ask ", ""]) + word() + rng.choice(["", "." + word()]) + at + word() + dot + rng.choice(["org", "com", "net", "de"]),
                  f"{word()} (at) {word()}. {word()}"]
    return lines


def _grow(x: np.ndarray, slope: np.ndarray, bend: np.ndarray, depth: int):
    """A regression tree: (feature, limit, below, above), or a leaf's value."""
    worth = lambda g, h: g * g / (h + 1.0)
    best, found = 1e-3, None
    for k in range(x.shape[1] if depth else 0):
        order = np.argsort(x[:, k], kind="stable")
        values, g, h = x[order, k], np.cumsum(slope[order]), np.cumsum(bend[order])
        ends = np.flatnonzero(np.diff(values))
        gain = worth(g[ends], h[ends]) + worth(g[-1] - g[ends], h[-1] - h[ends]) - worth(g[-1], h[-1])
        if len(gain) and gain.max() > best:
            best, at = gain.max(), ends[gain.argmax()]
            found = k, float(values[at] + values[at + 1]) / 2
    if found is None:
        return float(0.3 * slope.sum() / (bend.sum() + 1.0))
    below = x[:, found[0]] <= found[1]
    return (*found, _grow(x[below], slope[below], bend[below], depth - 1),
            _grow(x[~below], slope[~below], bend[~below], depth - 1))


def _tree_values(tree, x: np.ndarray) -> np.ndarray:
    if isinstance(tree, float):
        return np.full(len(x), tree)
    feature, limit, below, above = tree
    return np.where(x[:, feature] <= limit, _tree_values(below, x), _tree_values(above, x))


def _tree_column(tree, features: dict[str, Column]) -> Column:
    if isinstance(tree, float):
        return F.lit(tree)
    feature, limit, below, above = tree
    return F.when(features[FEATURES[feature]] <= limit, _tree_column(below, features)).otherwise(_tree_column(above, features))


def fit_candidate_trees(x: np.ndarray, real: np.ndarray, trees: int = 20, depth: int = 3,
                        precision: float = 0.99, least: int = 20) -> tuple[list, dict[int, float]]:
    """Boost on two thirds of the candidates; on the rest, find for each kind the
    lowest score above which ``precision`` of at least ``least`` candidates are real."""
    held = np.arange(len(x)) % 3 == 0
    score, grown = np.zeros(len(x)), []
    for _ in range(trees if (~held).any() else 0):
        chance = 1 / (1 + np.exp(-score))
        grown.append(_grow(x[~held], (real - chance)[~held], (chance * (1 - chance))[~held], depth))
        score += _tree_values(grown[-1], x)
    limits = {}
    for kind in range(len(KINDS)):
        mine = held & (x[:, 0] == kind)
        for limit in np.unique(score[mine]):
            above = mine & (score >= limit)
            if above.sum() >= least and real[above].mean() >= precision:
                limits[kind] = float(limit)
                break
    return grown, limits


def find_personal_data(docs: DataFrame, sample_texts: int = 20_000) -> DataFrame:
    """``docs`` plus ``rule_spans`` and ``spans``: arrays of (start, kind, end).

    Both are ordered by start, then kind; starts and ends count code points and
    the end is exclusive.  ``spans`` holds the rule spans and the candidates that
    the trees accept.  The trees learn from composed examples and from about
    ``sample_texts`` texts, chosen by hash.  Null and empty texts have no spans; texts are read whole.
    """
    share = min(1.0, sample_texts / max(1, docs.count()))
    text = whole_text()
    composed = (docs.sparkSession.range(1).select(F.posexplode(F.split(F.lit("\n".join(composed_examples())), "\n")).alias("place", "text"))
                .select(F.lit(None).cast(docs.schema["doc_id"].dataType).alias("doc_id"), "text", (F.col("place") % 2 == 0).alias("known")))
    sampled = docs.select("doc_id", "text", F.lit(None).cast("boolean").alias("known")).where(
        F.pmod(F.xxhash64("doc_id", "text"), F.lit(1_000_000)) < math.ceil(share * 1_000_000))
    sampled = sampled.unionByName(composed)
    rows = (_with_candidates(with_rule_spans(sampled)).select("doc_id", "known", F.explode("candidates").alias("span"), *(f"{k}_spans" for k in KINDS))
            .select("doc_id", "span.start", *(c.alias(n) for n, c in _candidate_features(F.col("span")).items()),
                    F.coalesce("known", *(F.when((F.col("span.kind") == i) & _overlaps(F.col("span"), F.col(f"{kind}_spans")), True)
                                          for i, kind in enumerate(KINDS)), F.when(_refuted(F.col("span")), False)).alias("real"))
            .where("real is not null").orderBy("doc_id", "start", *FEATURES, "real").collect())
    x = np.array([[row[name] for name in FEATURES] for row in rows], dtype=float).reshape(len(rows), len(FEATURES))
    trees, limits = fit_candidate_trees(x, np.array([row["real"] for row in rows], dtype=float))

    def accepted(span: Column) -> Column:
        features = _candidate_features(span)
        score = sum((_tree_column(tree, features) for tree in trees), F.lit(0.0))
        limit = F.coalesce(*(F.when(span["kind"] == kind, F.lit(value)) for kind, value in limits.items()), F.lit(math.inf))
        return ~_refuted(span) & (score >= limit)

    short = lambda spans: F.transform(spans, lambda s: F.struct(s["start"], s["kind"], s["end"]))
    found = with_rule_spans(docs).withColumn("rule_spans", short(F.concat(*(f"{kind}_spans" for kind in KINDS))))
    found = _with_candidates(found)
    more = F.filter("candidates", lambda s: F.when(~_overlaps(s, F.col("rule_spans")), accepted(s)).otherwise(False))
    return (found.withColumn("spans", F.array_sort(F.array_union("rule_spans", short(more))) if limits else F.array_sort("rule_spans"))
            .withColumn("rule_spans", F.array_sort("rule_spans"))
            .drop("candidates", *(f"{kind}_spans" for kind in KINDS)))


def _with_candidates(docs: DataFrame) -> DataFrame:
    return docs.withColumn("candidates", F.concat(*(_matches(whole_text(), kind, LOOSE[kind]) for kind in LOOSE)))


def redact(docs: DataFrame) -> DataFrame:
    """``docs`` with every span of its column ``spans`` replaced by its kind, as in [email]."""
    text = F.col("text")

    def add(done: Column, span: Column) -> Column:
        new = span["start"] >= done["at"]
        between = F.substring(text, done["at"] + 1, span["start"] - done["at"])
        name = F.concat(F.lit("["), F.element_at(F.array(*map(F.lit, KINDS)), span["kind"] + 1), F.lit("]"))
        return F.struct(F.greatest(done["at"], span["end"]).alias("at"),
                        F.when(new, F.concat(done["out"], between, name)).otherwise(done["out"]).alias("out"))

    clean = F.aggregate("spans", F.struct(F.lit(0).alias("at"), F.lit("").alias("out")), add,
                        lambda done: F.concat(done["out"], F.substring(text, done["at"] + 1, F.length(text))))
    return docs.withColumn("text", F.when(F.size("spans") > 0, clean).otherwise(text))
