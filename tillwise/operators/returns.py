"""How likely people are to order again, learned from who did so before."""

from __future__ import annotations

import datetime as dt
from functools import reduce
from operator import add

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwise.functions.dates import calendar_days
from tillwise.operators.orders import PERSON
from tillwise.session import ensure_checkpoint_dir

FEATURES = ("orders", "quiet", "known", "pace")


def people_at(customer_orders: DataFrame, cutoffs: list[dt.datetime], days: int) -> DataFrame:
    """(cutoff, person, features, returned) for everyone with an order before a cutoff.

    ``returned`` tells whether the person ordered within ``days`` from the cutoff.
    The features read purchases before the cutoff only: the number of orders, the
    days since the last and the first one, and the last quiet time against the
    person's usual gap, all as logarithms.  Orders are first reduced to one row per
    person and span between two points in time, so a person with very many orders
    is cheap.
    """
    bought = F.col("order_purchase_timestamp")
    points = F.array(*[F.lit(c).cast("timestamp_ntz") for c in sorted(cutoffs)])
    spans = (customer_orders.filter(F.col(PERSON).isNotNull())
             .groupBy(PERSON, F.size(F.filter(points, lambda c: c <= bought)).alias("span"))
             .agg(F.count_distinct("order_id").alias("n"), F.min(bought).alias("first"), F.max(bought).alias("last")))
    people = (spans.groupBy(PERSON).agg(F.collect_list(F.struct("span", "n", "first", "last")).alias("spans"))
              .select(PERSON, "spans", F.posexplode(points).alias("i", "cutoff")))
    before = F.filter("spans", lambda s: s["span"] <= F.col("i"))
    following = F.array_min(F.filter("spans", lambda s: s["span"] > F.col("i"))["first"])
    n = F.aggregate(before["n"], F.lit(0).cast("long"), add)
    quiet = calendar_days("cutoff", F.array_max(before["last"]))
    known = calendar_days("cutoff", F.array_min(before["first"]))
    returned = F.coalesce(following < F.col("cutoff") + F.make_dt_interval(F.lit(days)), F.lit(False))
    return (people.filter(F.size(before) > 0)
            .select("cutoff", PERSON, returned.alias("returned"), n.alias("n"), quiet.alias("q"), known.alias("k"))
            .select("cutoff", PERSON, "returned", F.log("n").alias("orders"), F.log1p("q").alias("quiet"),
                    F.log1p("k").alias("known"), F.log((F.col("q") + 1) * F.col("n") / (F.col("k") + 1)).alias("pace")))


def return_probability(customer_orders: DataFrame, cutoff: dt.datetime, days: int = 180, periods: int = 3) -> DataFrame:
    """Per person with an order before ``cutoff``: the learned probability of an
    order within ``days`` from it, and whether there was one.

    A logistic regression learns from the same question asked ``periods`` times
    before, each time ``days`` earlier, so every answer was known at the cutoff.
    Where nobody or everybody returned then, all get that share, drawn slightly
    towards one half.
    """
    ensure_checkpoint_dir(customer_orders.sparkSession)
    earlier = [cutoff - dt.timedelta(days=days * k) for k in range(1, periods + 1)]
    people = people_at(customer_orders, [*earlier, cutoff], days).checkpoint()
    at_cutoff = F.col("cutoff") == F.lit(cutoff).cast("timestamp_ntz")
    past = people.filter(~at_cutoff).withColumn("label", F.col("returned").cast("double"))
    seen, back = past.agg(F.count("*"), F.count_if("returned")).first()
    if 0 < back < seen:
        model = LogisticRegression(regParam=1e-4).fit(VectorAssembler(inputCols=FEATURES, outputCol="features").transform(past))
        terms = [F.lit(float(weight)) * F.col(name) for weight, name in zip(model.coefficients, FEATURES)]
        probability = 1 / (1 + F.exp(-reduce(add, terms, F.lit(float(model.intercept)))))
    else:
        probability = F.lit((back + 1) / (seen + 2))
    return people.filter(at_cutoff).select(PERSON, probability.alias("return_probability"), "returned")
