"""Six hand-made customers pin the mart rules at their boundaries."""

import pytest

from tests.builders import analytics, customer, order, payment


@pytest.fixture(scope="module")
def marts(spark):
    orders = [
        order("oA1", "cA1", "2020-01-01 10:00:00"), order("oA2", "cA2", "2020-12-01 10:00:00"),
        order("oB1", "cB1", "2020-07-05 10:00:00"),
        order("oC1", "cC1", "2020-07-04 10:00:00"),
        order("oD1", "cD1", "2020-10-03 10:00:00"),
        order("oE1", "cE1", "2020-12-31 10:00:00", status="canceled"),
        order("oF1", "cF1", "2020-03-01 08:00:00"), order("oF2", "cF2", "2020-03-01 20:00:00"),
    ]
    customers = [customer("cA1", "A"), customer("cA2", "A"), customer("cB1", "B"), customer("cC1", "C"),
                 customer("cD1", "D"), customer("cE1", "E"), customer("cF1", "F"), customer("cF2", "F")]
    payments = [payment("oA1", 1, 100.0), payment("oA2", 1, 60.0), payment("oA2", 2, 40.0, "voucher"),
                payment("oB1", 1, 50.0), payment("oD1", 1, 30.0), payment("oE1", 1, 20.0),
                payment("oF1", 1, 10.0), payment("oF2", 1, 15.0)]
    ca = analytics(spark, orders=orders, customers=customers, order_payments=payments)
    return {
        "rfm": {r["customer_unique_id"]: r for r in ca.customer_rfm.collect()},
        "churn": {r["customer_unique_id"]: r for r in ca.customer_churn_risk.collect()},
        "ltv": {r["customer_unique_id"]: r for r in ca.customer_ltv.collect()},
        "lifespan": ca.repeat_buyer_lifespan.collect()[0][0],
    }


def test_lifespan(marts):
    assert marts["lifespan"] == pytest.approx(167.5)


@pytest.mark.parametrize("person,recency,gap,tier", [
    ("A", 31, 335.0, "Low"), ("B", 180, None, "Medium"), ("C", 181, None, "High"),
    ("D", 90, None, "Low"), ("E", 1, None, "Low"), ("F", 306, 0.0, "Medium")])
def test_churn(marts, person, recency, gap, tier):
    row = marts["churn"][person]
    assert row["recency_days"] == recency
    assert row["avg_days_between_orders"] == gap
    assert row["churn_risk_tier"] == tier


@pytest.mark.parametrize("person,scores,segment", [
    ("A", (5, 4, 5), "Champions"), ("B", (3, 1, 4), "Needs Attention"), ("C", (2, 2, 1), "Hibernating"),
    ("D", (4, 3, 3), "Needs Attention"), ("F", (1, 5, 2), "At Risk")])
def test_rfm(marts, person, scores, segment):
    row = marts["rfm"][person]
    assert (row["r_score"], row["f_score"], row["m_score"]) == scores
    assert row["rfm_segment"] == segment


def test_rfm_leaves_out_canceled_only_people(marts):
    assert "E" not in marts["rfm"]
    assert marts["rfm"]["C"]["monetary"] is None


@pytest.mark.parametrize("person,historical,estimated", [
    ("A", 200, 50.0), ("B", 50, 50.0), ("C", 0, 0.0), ("D", 30, 30.0), ("E", 20, 20.0), ("F", 25, 25.0)])
def test_ltv(marts, person, historical, estimated):
    row = marts["ltv"][person]
    assert float(row["historical_ltv"]) == historical
    assert row["estimated_ltv"] == pytest.approx(estimated)
