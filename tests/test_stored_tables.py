"""Stored tables through stopped, repeated and partial runs."""

import datetime as dt
import os

import pytest

from tests.builders import analytics, customer, order, ts
from tests.helpers import rows_of
from tillwise.operators.history import current_locations_before
from tillwise.plans.incremental import correction_run, incremental_run, store_items, stored_items
from tillwise.plans.location import snapshot_run
from tillwise.sources import tables


@pytest.fixture(scope="module", autouse=True)
def namespace(spark):
    tables.ensure_namespace(spark, "tw_stored")


class Stopped(Exception):
    pass


def stop_at(monkeypatch, spark, words):
    """Make the catalog command that contains ``words`` fail, as if the run was stopped there."""
    run = type(spark).sql

    def sql(self, text, *args, **kwargs):
        if words in text:
            raise Stopped
        return run(self, text, *args, **kwargs)
    monkeypatch.setattr(type(spark), "sql", sql)


@pytest.mark.parametrize("words", ["DROP TABLE", "RENAME TO", "SET LOCATION"])
def test_stopped_replacement_keeps_a_whole_version(spark, monkeypatch, words):
    name = "tw_stored.replaced"
    tables.overwrite_table(spark.createDataFrame([(1, "a")], "x int, y string"), name)
    new = spark.createDataFrame([(2, "b")], "x int, y string" if words == "SET LOCATION" else "x int, z string")
    with monkeypatch.context() as patch, pytest.raises(Stopped):
        stop_at(patch, spark, words)
        tables.overwrite_table(new, name)
    found = tables.stored_table(spark, name)
    assert rows_of(found) == ([(1, "a")] if words == "SET LOCATION" else [(2, "b")])
    tables.overwrite_table(new, name)
    assert spark.table(name).columns == new.columns and rows_of(spark.table(name)) == [(2, "b")]


def test_stopped_snapshot_loses_no_version(spark, monkeypatch):
    name = "tw_stored.locations"
    people = analytics(spark, orders=[order("o1", "c1", "2022-01-05"), order("o2", "c2", "2023-05-01"), order("o3", "c3", "2022-02-01")],
                       customers=[customer("c1", "ana"), customer("c2", "ana", city="rio", state="RJ"), customer("c3", "bia")])
    first, second = dt.datetime(2023, 1, 1), dt.datetime(2024, 1, 1)
    locations = lambda at: current_locations_before(people.customer_orders, at)
    with pytest.raises(Exception, match="TABLE_OR_VIEW_NOT_FOUND"):
        snapshot_run(spark, name, locations(first), first)
    snapshot_run(spark, name, locations(first), first, fresh=True)
    with monkeypatch.context() as patch, pytest.raises(Stopped):
        stop_at(patch, spark, "ALTER TABLE")
        snapshot_run(spark, name, locations(second), second)
    assert spark.table(name).count() == 2
    for _ in range(2):
        history = rows_of(snapshot_run(spark, name, locations(second), second).select(
            "customer_unique_id", "customer_city", "valid_from", "valid_to"))
        assert history == [("ana", "rio", second, None), ("ana", "sao paulo", first, second), ("bia", "sao paulo", first, None)]


ITEM = "order_item_key string, price decimal(10,2), note string, other string, order_purchase_timestamp timestamp_ntz"


def items(spark, *rows):
    """Made-up items: key, price, month and a note."""
    from decimal import Decimal
    return spark.createDataFrame([(k, Decimal(p), note, other, ts(f"{month}-15 10:00:00")) for k, p, month, note, other in rows], ITEM)


def files(spark, name):
    """Data files of each month."""
    found = {}
    for path in spark.table(name).inputFiles():
        found.setdefault(os.path.basename(os.path.dirname(path)), set()).add(path)
    return found


def test_runs_replace_only_the_months_they_change(spark, monkeypatch):
    name = "tw_stored.items"
    old = [("a", 1, "2022-01", None, "x"), ("b", 2, "2022-02", "n", None), ("c", 3, "2022-03", None, None)]
    store_items(items(spark, *old), name)
    before = files(spark, name)

    newer = items(spark, ("c", 3, "2022-03", None, None), ("d", 4, "2022-04", None, None), ("d", 4, "2022-04", None, None))
    assert incremental_run(spark, name, newer).count() == 4
    after = files(spark, name)
    assert {m: f for m, f in after.items() if m != "purchase_month=2022-04"} == before
    assert incremental_run(spark, name, newer).count() == 4 and files(spark, name) == after

    # A text that changed its column, a late item, one that moved to another month, one missing from the source.
    source = items(spark, ("a", 1, "2022-01", "x", None), ("e", 5, "2021-12", None, None), ("b", 2, "2022-05", "n", None),
                   ("d", 4, "2022-04", None, None))
    with monkeypatch.context() as patch, pytest.raises(Stopped):
        stop_at(patch, spark, "`purchase_month` = '2022-01') SET LOCATION")
        correction_run(spark, name, source)
    changes = correction_run(spark, name, source)
    assert {r.order_item_key for r in changes.collect()} <= {"a", "b", "e"}
    assert rows_of(stored_items(spark, name)) == rows_of(source.union(items(spark, old[2])))
    corrected = files(spark, name)
    assert all(corrected[f"purchase_month={m}"] == after[f"purchase_month={m}"] for m in ("2022-03", "2022-04"))
    assert "purchase_month=2022-02" not in corrected
    assert correction_run(spark, name, source).count() == 0 and files(spark, name) == corrected
