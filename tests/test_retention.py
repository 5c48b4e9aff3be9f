"""Removal of inactive people, also through stops."""

import pytest

from tests.builders import customer, frame, order, payment, ts
from tests.helpers import rows_of
from tillwise.operators.history import scd2_snapshot, empty_history
from tillwise.operators.orders import customer_location_current
from tillwise.plans import jobs, retention
from tillwise.plans.pipeline import CustomerAnalytics
from tillwise.sources.marketplace import SCHEMAS
from tillwise.sources.tables import ensure_namespace, overwrite_table, qualified, store_bronze

SPACE = "tw_retention"
TABLES = {name: qualified(SPACE, f"bronze_{name}") for name in retention.OWNER}
HISTORY = qualified(SPACE, "locations")


def item(order_id):
    return (order_id, 1, "p", "s", ts("2020-01-05"), 1.0, 0.5)


def review(review_id, order_id):
    return (review_id, order_id, "5", None, None, None, None)


def store(spark):
    """Made-up extract.  The last order is of 2024-01-01, so the as-of date is
    2024-01-02: ana is at 731 days, bia at exactly 730."""
    rows = {
        "customers": [customer("a1", "ana"), customer("a2", "ana"), customer("a2", "ana"), customer("b1", "bia"), customer("c1", "caio"),
                      customer("c2", "caio"), customer("n1", None), customer("x1", "never ordered")],
        "orders": [order("oa1", "a1", "2021-05-01"), order("oa2", "a2", "2022-01-01"), order("ob", "b1", "2022-01-02"),
                   order("oc1", "c1", "2021-01-01"), order("oc2", "c2", "2024-01-01"), order("on", "n1", "2021-01-01"),
                   order("ou", "unknown", "2021-01-01")],
        "order_items": [item("oa1"), item("oa1"), item("ob"), item("oc1"), item("unknown")],
        "order_payments": [payment("oa2", 1, 5.0), payment("oc2", 1, 5.0), payment(None, 1, 5.0)],
        "order_reviews": [review("r1", "oc1"), review("r2", None)]}
    frames = {name: frame(spark, name, rows.get(name, [])) for name in SCHEMAS}
    ensure_namespace(spark, SPACE)
    store_bronze(spark, {name: frames[name] for name in retention.OWNER}, SPACE)
    found = CustomerAnalytics(spark, frames.__getitem__).customer_orders
    overwrite_table(scd2_snapshot(empty_history(spark), customer_location_current(found), ts("2024-01-02")), HISTORY)


EXPECTED = [("customers", 5, 3), ("order_items", 3, 2), ("order_payments", 2, 1), ("order_reviews", 2, 0), ("orders", 5, 2)]


def contents(spark):
    ids = {name: sorted(str(r[0]) for r in spark.table(table).select(retention.OWNER[name]).collect()) for name, table in TABLES.items()}
    return ids | {"history": sorted(r[0] for r in spark.table(HISTORY).collect())}


KEPT = {"customers": ["None", "bia", "caio", "caio", "never ordered"], "orders": ["b1", "c1", "c2", "n1", "unknown"],
        "order_items": ["ob", "oc1", "unknown"], "order_payments": ["None", "oc2"], "order_reviews": ["None", "oc1"],
        "history": ["bia", "caio"]}


def test_purge_and_rerun(spark):
    store(spark)
    assert rows_of(retention.purge_inactive_people(spark, SPACE, TABLES, HISTORY)) == EXPECTED
    assert contents(spark) == KEPT
    again = retention.purge_inactive_people(spark, SPACE, TABLES, HISTORY)
    assert [r.removed_rows for r in again.collect()] == [0] * 5 and contents(spark) == KEPT


@pytest.mark.parametrize("writes", [2, 4])
def test_stopped_purge_is_completed(spark, monkeypatch, writes):
    store(spark)
    done = []

    def stopping(df, name):
        if len(done) == writes:
            raise InterruptedError
        done.append(name)
        return overwrite_table(df, name)
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(retention, "overwrite_table", stopping)
        retention.purge_inactive_people(spark, SPACE, TABLES, HISTORY)
    assert rows_of(retention.purge_inactive_people(spark, SPACE, TABLES, HISTORY)) == EXPECTED
    assert contents(spark) == KEPT


def test_job_accounts_for_every_row(spark, odd_dir):
    for _ in range(2):
        report = {r.table_name: r for r in jobs.purge_inactive_people(spark, odd_dir).collect()}
        assert len(report) == 5
        for name, row in report.items():
            assert row.kept_rows + row.removed_rows == spark.read.parquet(f"{odd_dir}/{name}.parquet").count()
    assert sum(r.removed_rows for r in report.values()) > 0
