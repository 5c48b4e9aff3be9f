"""Monthly developments, worked out by hand on small made-up rows."""

from decimal import Decimal

from tests.builders import analytics, customer, frame, order, ts
from tillwise.operators import trends


def _rows(df):
    return {tuple(r) for r in df.collect()}


def test_cohorts_list_months_without_returns(spark):
    ca = analytics(spark,
                   orders=[order("o1", "c1", "2021-01-05 10:00:00"), order("o2", "c2", "2021-01-31 23:59:59"),
                           order("o3", "c3", "2021-03-01 00:00:00"), order("o3", "c3", "2021-03-01 00:00:00"),
                           order("o4", "c4", "2021-02-10 10:00:00"), order("o5", "c5", "2021-04-10 10:00:00")],
                   customers=[customer("c1", "P"), customer("c2", "Q"), customer("c3", "P"), customer("c4", "R"),
                              customer("c5", None)])
    jan, feb, mar = (ts(f"2021-0{m}-01 00:00:00") for m in (1, 2, 3))
    assert _rows(trends.monthly_cohort_retention(ca.customer_orders)) == {
        (jan, feb, 2, 0, 0.0), (jan, mar, 2, 1, 0.5), (feb, mar, 1, 0, 0.0)}


def test_backtest_knows_only_earlier_orders(spark):
    ca = analytics(spark,
                   orders=[order("o1", "c1", "2021-01-01 10:00:00"), order("o2", "c2", "2021-08-01 00:00:00"),
                           order("o3", "c3", "2021-07-31 12:00:00"), order("o4", "c4", "2022-01-28 00:00:00")],
                   customers=[customer("c1", "P"), customer("c2", "P"), customer("c3", "Q"), customer("c4", "Q")])
    cutoffs = [ts("2021-08-01 00:00:00"), ts("2022-02-01 00:00:00")]
    # P is quiet for 212 days and returns on the cutoff itself; Q returns after exactly 180 days, too late.
    # At the second cutoff P has two orders and was quiet for 181 days.
    assert _rows(trends.churn_tier_backtest(ca.customer_orders, cutoffs)) == {
        (cutoffs[0], "High", 1, 1, 1.0), (cutoffs[0], "Low", 1, 0, 0.0),
        (cutoffs[1], "Medium", 1, 0, 0.0), (cutoffs[1], "Low", 1, 0, 0.0)}


def _item(order_id, number, product, price=1.0, seller="s"):
    return (order_id, number, product, seller, ts("2021-01-01 00:00:00"), price, 0.0)


def test_sellers_count_an_order_once(spark):
    ca = analytics(spark,
                   orders=[order("o1", "c1", "2021-01-01 23:59:00", delivered="2021-01-02 00:01:00",
                                 estimate="2021-01-01 00:00:00"),
                           order("o2", "c2", "2021-01-01 10:00:00", status="shipped")] * 2,
                   order_items=[_item("o1", 1, "p"), _item("o1", 2, "q"), _item("o2", 1, "p"), _item("o2", 1, "p"),
                                _item("o2", 2, "p", seller="t"), _item("unknown", 1, "p", seller="u")])
    assert _rows(trends.seller_delivery_performance(ca.stage_order_items, ca.stage_orders)) == {
        ("s", 2, 0.5, 1.0), ("t", 1, 0.0, None)}


def test_response_hours_by_month_of_creation(spark):
    review = lambda i, created, answered: (f"r{i}", f"o{i}", "5", None, None, created, answered)
    ca = analytics(spark, order_reviews=[
        review(1, "2021-01-31 23:00:00", "2021-02-01 00:30:00"), review(2, "2021-01-02 10:00:00", "2021-01-02 09:00:00"),
        review(3, "2021-01-03 10:00:00", None), review(4, "2021-02-03 10:00:00", None), review(5, None, "2021-02-03 10:00:00")])
    assert _rows(trends.review_response_time(ca.stage_order_reviews)) == {
        (ts("2021-01-01 00:00:00"), 3, 2, 0.25), (ts("2021-02-01 00:00:00"), 1, 0, None)}


def test_prices_change_since_the_last_month_with_sales(spark):
    ca = analytics(spark,
                   orders=[order("o1", "c1", "2021-01-05 10:00:00")] * 2 + [order("o2", "c2", "2021-04-01 00:00:00")],
                   order_items=[_item("o1", 1, "p", 1.00), _item("o1", 2, "p", 1.01), _item("o1", 2, "p", 1.01),
                                _item("o2", 1, "p", 0.50), _item("o2", 2, None, 9.0), _item("unknown", 1, "p", 7.0)])
    assert _rows(trends.product_price_history(ca.stage_order_items, ca.stage_orders)) == {
        ("p", ts("2021-01-01 00:00:00"), 2, Decimal("1.00"), Decimal("1.01"), Decimal("1.01"), None),
        ("p", ts("2021-04-01 00:00:00"), 1, Decimal("0.50"), Decimal("0.50"), Decimal("0.50"), Decimal("-0.51"))}


def test_baskets_ignore_quantity(spark):
    items = frame(spark, "order_items", [_item("o1", 1, "a"), _item("o1", 2, "a"), _item("o1", 3, "b"), _item("o2", 1, "b"),
                                         _item("o2", 2, "a"), _item("o3", 1, "c"), _item("o4", 1, "a"), _item("o4", 2, None)])
    assert _rows(trends.products_bought_together(items)) == {("a", "b", 2, 2 * 4 / (3 * 2))}
