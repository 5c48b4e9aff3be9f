"""The learned probability that people order again, on made-up orders."""

import datetime as dt

import numpy as np

from tests.builders import ts
from tillwise.operators.returns import people_at, return_probability

SCHEMA = "order_id string, customer_unique_id string, order_purchase_timestamp timestamp_ntz"
CUTOFF = dt.datetime(2023, 1, 1)


def test_only_earlier_orders_are_known(spark):
    orders = spark.createDataFrame(
        [("o1", "P", ts("2022-12-30 10:00:00")), ("o1", "P", ts("2022-12-30 10:00:00")), ("o2", "P", ts("2023-01-01 00:00:00")),
         ("o3", "Q", ts("2022-12-31 23:59:59")), ("o4", "Q", ts("2023-06-30 00:00:00")), ("o5", "R", ts("2023-01-02 00:00:00")),
         ("o6", None, ts("2022-12-31 00:00:00"))], SCHEMA)
    found = {r.customer_unique_id: r for r in people_at(orders, [CUTOFF], 180).collect()}
    # P returns on the cutoff itself, Q after exactly 180 days, which is too late.
    assert {k: r.returned for k, r in found.items()} == {"P": True, "Q": False}
    assert found["P"].orders == 0.0 and np.isclose(found["P"].quiet, np.log(3))


def _orders(seed=5, people=1500):
    """Regulars order about every 60 days, others about every 1,500."""
    random = np.random.default_rng(seed)
    for person in range(people):
        gap, at = (60 if person % 5 == 0 else 1500), CUTOFF - dt.timedelta(days=int(random.integers(200, 900)))
        while at < CUTOFF + dt.timedelta(days=200):
            yield f"{person}-{at}", str(person), at
            at += dt.timedelta(days=1 + random.exponential(gap))


def test_probability_ranks_and_is_calibrated(spark):
    orders = spark.createDataFrame(list(_orders()), SCHEMA)
    rows = return_probability(orders, CUTOFF).collect()
    chance, returned = np.array([r.return_probability for r in rows]), np.array([r.returned for r in rows])
    assert len(rows) == 1500 and chance.min() >= 0 and chance.max() <= 1
    better = (chance[returned][:, None] > chance[~returned]).mean()
    assert better > 0.75
    assert ((chance - returned) ** 2).mean() < 0.8 * returned.var()


def test_without_a_past_all_get_one_share(spark):
    orders = spark.createDataFrame([("o1", "P", ts("2022-12-30 10:00:00"))], SCHEMA)
    assert [tuple(r) for r in return_probability(orders, CUTOFF).collect()] == [("P", 0.5, False)]
    assert return_probability(orders.where("false"), CUTOFF).count() == 0
