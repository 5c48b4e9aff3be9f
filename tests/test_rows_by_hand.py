"""Jobs on a made-up extract whose results are worked out by hand."""

import hashlib
from decimal import Decimal

import pytest

from tests.builders import analytics, customer, order, payment, ts
from tests.helpers import rows_of
from tillwise.operators import churn, customers, reports
from tillwise.plans import checks


@pytest.fixture(scope="module")
def shop(spark):
    """ana has two orders, of which the later is late; bia one, canceled; one order has no person."""
    until = ts("2022-01-20")
    return analytics(
        spark,
        customers=[customer("c1", "ana"), customer("c2", "ana", "20000", "rio", "RJ"), customer("c3", "bia", "99999"), customer("c4", None, None)],
        orders=[order("o1", "c1", "2022-01-01"), order("o2", "c2", "2022-03-02", delivered="2022-05-01"),
                order("o3", "c3", "2022-03-31 23:00:00", status="canceled"), order("o4", "c4", "2022-01-10"), order("o5", "gone", "2022-06-01")],
        order_items=[("o1", 1, "p1", "s1", until, 10.005, 1.0), ("o1", 2, "p2", "s9", until, 5.0, 0.0), ("o2", 1, None, "s1", until, 1.0, 1.0),
                     ("o3", 1, "p3", "s2", until, 2.5, 0.5), ("o9", 1, "p1", "s1", until, 9.0, 9.0)],
        order_payments=[payment("o1", 1, 10.0), payment("o1", 2, 3.0, "voucher", 1), payment("o1", 3, 3.0, "voucher", 8),
                        payment("o2", 1, 7.5, "boleto", 0), payment("o9", 1, 1.0, "boleto", 2)],
        products=[("p1", "moveis", 1, 100, 10, 20, 30), ("p2", "Moveis", 1, 0, None, 2, 3), ("p3", "brinquedos", None, 5, 6, 7, 8)],
        sellers=[("s1", "01037", "são paulo", "SP"), ("s2", None, None, None)],
        category_translation=[("moveis", "furnitre"), ("esporte", "sport")],
        geolocation=[("01037", -23.0, -46.0, "sao paulo", "SP"), ("01037", -25.0, -48.0, "são paulo", "SP")])


def money(*amounts):
    return tuple(str(Decimal(a)) for a in amounts)


def test_lookups_keep_their_text(shop):
    assert rows_of(shop.stage_products) == [("p1", "moveis", 100, 10, 20, 30), ("p2", "Moveis", 0, None, 2, 3), ("p3", "brinquedos", 5, 6, 7, 8)]
    assert rows_of(shop.stage_sellers) == [("s1", "01037", "são paulo", "SP"), ("s2", None, None, None)]
    assert rows_of(shop.stage_category_translation) == [("esporte", "sport"), ("moveis", "furnitre")]


def test_items_with_lookups(shop):
    key = lambda text: hashlib.md5(text.encode()).hexdigest()
    found = {r.order_item_key: tuple(r)[1:] for r in shop.order_items_enriched.collect()}
    assert found == {
        key("o1-1"): ("o1", 1, "p1", "s1", Decimal("10.01"), Decimal("1.00"), Decimal("11.01"), "moveis", "furnitre", "SP", ts("2022-01-01")),
        key("o1-2"): ("o1", 2, "p2", "s9", Decimal("5.00"), Decimal("0.00"), Decimal("5.00"), "Moveis", None, None, ts("2022-01-01")),
        key("o2-1"): ("o2", 1, None, "s1", Decimal("1.00"), Decimal("1.00"), Decimal("2.00"), None, None, "SP", ts("2022-03-02")),
        key("o3-1"): ("o3", 1, "p3", "s2", Decimal("2.50"), Decimal("0.50"), Decimal("3.00"), "brinquedos", None, None, ts("2022-03-31 23:00:00"))}


def test_payments_per_order(shop):
    assert rows_of(shop.order_payments_summary) == [("o1", "16.00", 2, 8), ("o2", "7.50", 1, 0), ("o9", "1.00", 1, 2)]


def test_activity_counts_days_to_the_day_after_the_last_order(shop):
    snapshot = customers.as_of_date(shop.customer_orders).select("snapshot_date").scalar()
    assert rows_of(churn.order_activity(shop.customer_orders, snapshot)) == [("ana", 30, 2, False), ("bia", 1, 1, True), (None, 81, 1, True)]


def test_lifetime_value(shop):
    # ana: 23.50 over 2 orders, 60 days between them, which is also the mean lifespan.
    assert rows_of(shop.customer_ltv) == [("ana", "23.50", 11.75), ("bia", "0.00", 0.0), (None, "0.00", 0.0)]


def test_registered_checks(shop):
    nulls = {(r.relation, r.column_name): r.violations for r in checks.not_null_counts(shop).collect()}
    assert len(nulls) == 13 and {k: n for k, n in nulls.items() if n} == {
        ("stage_customers", "customer_unique_id"): 1, ("stage_order_items", "product_id"): 1}
    assert rows_of(checks.unique_violations(shop)) == []
    assert rows_of(checks.accepted_value_violations(shop)) == []
    assert rows_of(checks.relationship_violations(shop)) == [
        ("stage_order_items", "order_id", "o9", 1), ("stage_order_items", "seller_id", "s9", 1),
        ("stage_order_payments", "order_id", "o9", 1), ("stage_orders", "customer_id", "gone", 1)]


def test_checks_count_each_offending_value(spark):
    twice = analytics(spark, customers=[customer("c1", "ana")] * 3 + [customer("c2", "bia")],
                      orders=[order("o1", "c1", "2022-01-01", status="Delivered")] * 2 + [order("o2", "c1", "2022-01-01", status=None)])
    assert rows_of(checks.unique_violations(twice)) == [("stage_customers", "customer_id", "c1", 3), ("stage_orders", "order_id", "o1", 2)]
    assert rows_of(checks.accepted_value_violations(twice)) == [("stage_orders", "order_status", "Delivered", 2)]


def test_reports(shop):
    enriched = shop.order_items_enriched
    assert rows_of(reports.untranslated_categories(shop.stage_products, shop.stage_category_translation, enriched)) == [
        ("Moveis", 1, 1), ("brinquedos", 1, 1)]
    assert rows_of(reports.category_monthly_revenue(enriched)) == [
        ("furnitre", ts("2022-01-01"), 1, *money("10.01", "1.00")), (None, ts("2022-01-01"), 1, *money("5.00", "0.00")),
        (None, ts("2022-03-01"), 2, *money("3.50", "1.50"))]
    tiers = {r.churn_risk_tier: (r.customers, r.one_time_buyers) for r in reports.churn_tier_summary(shop.customer_churn_risk).collect()}
    assert tiers == {"Low": (3, 2)}
    segments = reports.rfm_segment_summary(shop.customer_rfm).collect()
    assert sum(r.customers for r in segments) == 2 and sum(r.total_monetary or 0 for r in segments) == Decimal("23.50")
    coordinates = {r.customer_unique_id: tuple(r)[-2:] for r in reports.customer_coordinates(shop.dim_customers, shop.stage_geolocation).collect()}
    assert coordinates["ana"] == (None, None)
