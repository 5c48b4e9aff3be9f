"""Order settlement from streams cut into several batches."""

import tempfile
from decimal import Decimal

from tests.builders import frame, payment, ts
from tests.helpers import rows_of
from tillwise.operators.quality import check_payment_reconciliation
from tillwise.plans.pipeline import CustomerAnalytics
from tillwise.streaming.settlement import run_settlement_stream


def item(order_id, price, number=1):
    return (order_id, number, "p", "s", ts("2022-01-05"), price, 0.0)


def test_states_after_each_arrival(spark):
    folder, run_dir = (tempfile.mkdtemp(prefix="tillwise-settlement-") for _ in range(2))

    def arrive(name, *rows):
        frame(spark, name, list(rows)).coalesce(1).write.mode("append").parquet(f"{folder}/{name}.parquet")

    def states():
        return {r.order_id: (r.items_total, r.total_payment_value, r.settlement)
                for r in run_settlement_stream(spark, folder, run_dir).collect()}

    euros = lambda *amounts: tuple(None if a is None else Decimal(a).quantize(Decimal("0.01")) for a in amounts)
    arrive("order_items", item("late", 10.0), item("cent", 5.0), item("under", 5.0), item("twice", 3.0), item("twice", 3.0))
    arrive("order_payments", payment("cent", 1, 5.01), payment("under", 1, 4.98), payment("no items", 1, 7.0), payment("zero", 1, 0.0))
    assert states() == {
        "late": (*euros(10, None), "no_payment"), "cent": (*euros(5, "5.01"), "settled"), "under": (*euros(5, "4.98"), "underpaid"),
        "twice": (*euros(6, None), "no_payment"), "no items": (*euros(None, 7), "no_items"), "zero": (*euros(None, 0), "no_items")}
    before = states()
    # Later files: the run goes on from its progress.
    arrive("order_payments", payment("late", 1, 6.0), payment("late", 2, 4.5), payment("twice", 1, 6.0))
    assert states() == before | {"late": (*euros(10, "10.5"), "overpaid"), "twice": (*euros(6, 6), "settled")}


def test_equals_batch_reconciliation(spark, odd_dir):
    found = run_settlement_stream(spark, odd_dir, tempfile.mkdtemp(prefix="tillwise-settlement-"))
    ca = CustomerAnalytics.from_folder(spark, odd_dir)
    differing = check_payment_reconciliation(ca.stage_order_items, ca.order_payments_summary).drop("diff")
    assert rows_of(found.where("settlement in ('underpaid', 'overpaid')").drop("settlement")) == rows_of(differing)
    orders = ca.stage_order_items.select("order_id").union(ca.stage_order_payments.select("order_id")).distinct()
    assert rows_of(found.select("order_id")) == rows_of(orders)
