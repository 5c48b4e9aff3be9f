"""City names and shipping lanes, worked out by hand on small made-up rows."""

import pytest

from tests.builders import analytics, customer, order, ts
from tillwise.operators import places


def test_spellings_of_a_city_share_a_name(spark):
    names = lambda rows: spark.createDataFrame(rows, "state string, city string")
    found = places.city_name_map(
        names([("SP", "São Paulo"), ("SP", "São Paulo "), ("SP", "sao paulo"), ("SP", "sao paulo"), ("SP", "SAO PAULO")]),
        names([("SP", "são paulo "), ("SP", "sao-paulo"), ("RJ", "SAO PAULO"), (None, "x"), ("SP", None)]),
        names([("MG", "Strasse"), ("MG", "straße"), ("MG", "")]))
    # "São Paulo" and "sao paulo" are used twice each; the capital comes first.
    assert {tuple(r) for r in found.collect()} == {
        ("SP", "São Paulo", "São Paulo", 1), ("SP", "São Paulo ", "São Paulo", 1), ("SP", "sao paulo", "São Paulo", 2),
        ("SP", "SAO PAULO", "São Paulo", 1), ("SP", "são paulo ", "São Paulo", 1), ("SP", "sao-paulo", "sao-paulo", 1),
        ("RJ", "SAO PAULO", "SAO PAULO", 1), ("MG", "Strasse", "Strasse", 1), ("MG", "straße", "Strasse", 1), ("MG", "", "", 1)}


def test_lanes_between_states(spark):
    item = lambda o, number, seller, freight: (o, number, "p", seller, ts("2021-01-01 00:00:00"), 1.0, freight)
    ca = analytics(
        spark,
        orders=[order("o1", "c1", "2021-01-01 23:59:00", delivered="2021-01-02 00:01:00")] * 2
        + [order("o2", "c2", "2021-01-01 10:00:00", status="shipped"), order("o3", "c3", "2021-01-01 10:00:00"),
           order("o4", "unknown", "2021-01-01 10:00:00")],
        customers=[customer("c1", "P", "90000", state="RS")] * 2 + [customer("c2", "Q", "10000", state="SP"),
                                                                    customer("c3", "R", None, state=None)],
        sellers=[("s", "10000", "sao paulo", "SP")],
        order_items=[item("o1", 1, "s", 1.0), item("o1", 1, "s", 1.0), item("o1", 2, "s", 2.0), item("o2", 1, "s", 5.0),
                     item("o3", 1, "s", 4.0), item("o4", 1, "s", 9.0), item("o1", 3, "unknown", 9.0)],
        geolocation=[("10000", 0.0, 0.0, "a", "SP"), ("90000", 0.0, 90.0, "b", "RS")])
    found = places.shipping_lanes(ca.stage_order_items, ca.stage_orders, ca.stage_customers, ca.stage_sellers, ca.stage_geolocation)
    rows = {r[:2]: r[2:] for r in map(tuple, found.collect())}
    quarter_of_the_equator = 10007.543398
    assert rows == {("SP", "RS"): (2, pytest.approx(quarter_of_the_equator), 1.5, 1.0),
                    ("SP", "SP"): (1, 0.0, 5.0, None), ("SP", None): (1, None, 4.0, 5.0)}
