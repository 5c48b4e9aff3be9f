"""The dimension after each run against one built from all orders known then."""

import datetime as dt

from pyspark.sql import functions as F

from tests.helpers import rows_of
from tillwise.operators.customers import dim_customers, person_facts, with_payments
from tillwise.plans.dimension import COLUMNS, RUN, current_dimension, dimension_run, start_dimension
from tillwise.plans.pipeline import CustomerAnalytics
from tillwise.sources.tables import ensure_namespace, stored_table


def test_runs_equal_full_builds(spark, odd_dir):
    ca = CustomerAnalytics.from_folder(spark, odd_dir)
    bought, paid = ca.customer_orders.cache(), ca.order_payments_summary.cache()
    ensure_namespace(spark, "tw_dimension")
    table = "tw_dimension.customers"
    start_dimension(spark, table)
    before = {}
    # Nobody has ordered yet at the first time.
    for at in (dt.datetime(2020, 1, 1), dt.datetime(2022, 1, 1), dt.datetime(2023, 1, 1), dt.datetime(2024, 3, 1)):
        for _ in range(2 if at.year == 2023 else 1):  # one run is replayed
            dimension_run(spark, table, bought, paid, at)
        known = bought.where(F.col("order_purchase_timestamp") < F.lit(at).cast("timestamp_ntz"))
        full = dim_customers(person_facts(known, paid)).select(COLUMNS)
        stored = stored_table(spark, table)
        assert rows_of(current_dimension(stored)) == rows_of(full)
        after = {r[0]: tuple(r) for r in full.collect()}
        changes = stored.where(F.col(RUN) == str(at)).collect()
        assert {r[0]: r.is_new for r in changes} == {p: p not in before for p, row in after.items() if before.get(p) != row}
        assert len(changes) == len({r[0] for r in changes})
        before = after
    dimension_run(spark, table, bought, paid, dt.datetime(2022, 1, 1))  # an earlier run again
    assert rows_of(current_dimension(stored_table(spark, table))) == rows_of(full)


def test_stored_rows_stay_in_their_buckets(spark, small_dir, capsys):
    ca = CustomerAnalytics.from_folder(spark, small_dir)
    bought = with_payments(ca.customer_orders, ca.order_payments_summary)
    ensure_namespace(spark, "tw_dimension")
    table = "tw_dimension.bucketed"
    start_dimension(spark, table)
    for at in (dt.datetime(2022, 1, 1), dt.datetime(2024, 3, 1)):
        dimension_run(spark, table, bought, None, at)
    current_dimension(stored_table(spark, table)).explain()
    plan = capsys.readouterr().out
    assert "Bucketed: true" in plan and "Exchange" not in plan
    known = bought.where(F.col("order_purchase_timestamp") < F.lit(at).cast("timestamp_ntz"))
    assert rows_of(current_dimension(stored_table(spark, table))) == rows_of(dim_customers(person_facts(known)).select(COLUMNS))
