"""The relation graph of one build, as lazy DataFrames.

``CustomerAnalytics`` wires staging, intermediate relations and marts
together for one set of raw sources.  Nothing runs until a result is
written or collected, so a single mart pulls in only what it reads and
Catalyst plans the whole chain at once.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from tillwise.operators import churn, customers, ltv, orders, rfm, staging
from tillwise.session import ensure_checkpoint_dir
from tillwise.sources.marketplace import Marketplace


class CustomerAnalytics:
    """All relations of the customer-analytics build over ``raw(name)``,
    a function returning the raw source ``name`` under its declared schema."""

    def __init__(self, spark: SparkSession, raw: Callable[[str], DataFrame]):
        self.spark = spark
        self.raw = raw
        self._facts_override: DataFrame | None = None

    @classmethod
    def from_folder(cls, spark: SparkSession, source_dir: str) -> CustomerAnalytics:
        return cls(spark, Marketplace(spark, source_dir).raw)

    # -- staging ---------------------------------------------------------
    @cached_property
    def stage_customers(self) -> DataFrame:
        return staging.stage_customers(self.raw("customers"))

    @cached_property
    def stage_orders(self) -> DataFrame:
        return staging.stage_orders(self.raw("orders"))

    @cached_property
    def stage_order_items(self) -> DataFrame:
        return staging.stage_order_items(self.raw("order_items"))

    @cached_property
    def stage_order_payments(self) -> DataFrame:
        return staging.stage_order_payments(self.raw("order_payments"))

    @cached_property
    def stage_order_reviews(self) -> DataFrame:
        return staging.stage_order_reviews(self.raw("order_reviews"))

    @cached_property
    def stage_geolocation(self) -> DataFrame:
        return staging.stage_geolocation(self.raw("geolocation"))

    @cached_property
    def stage_products(self) -> DataFrame:
        return staging.stage_products(self.raw("products"))

    @cached_property
    def stage_sellers(self) -> DataFrame:
        return staging.stage_sellers(self.raw("sellers"))

    @cached_property
    def stage_category_translation(self) -> DataFrame:
        return staging.stage_category_translation(self.raw("category_translation"))

    # -- intermediate ----------------------------------------------------
    @cached_property
    def customer_orders(self) -> DataFrame:
        return orders.customer_orders(self.stage_orders, self.stage_customers)

    @cached_property
    def order_payments_summary(self) -> DataFrame:
        return orders.order_payments_summary(self.stage_order_payments)

    @cached_property
    def customer_location_current(self) -> DataFrame:
        return orders.customer_location_current(self.customer_orders)

    @cached_property
    def order_items_enriched(self) -> DataFrame:
        return orders.order_items_enriched(self.stage_order_items, self.stage_orders, self.stage_products,
                                           self.stage_category_translation, self.stage_sellers)

    # -- marts -----------------------------------------------------------
    # Per-person facts.  Left alone, each mart reads the narrowest facts it
    # needs (payments for the dimension, RFM and value; reviews for churn);
    # a full build stores the complete facts once and every mart reads them.
    @cached_property
    def _paid_facts(self) -> DataFrame:
        return customers.person_facts(self.customer_orders, self.order_payments_summary)

    @cached_property
    def _reviewed_facts(self) -> DataFrame:
        return customers.person_facts(self.customer_orders, reviews=self.stage_order_reviews)

    @property
    def paid_facts(self) -> DataFrame:
        return self._facts_override if self._facts_override is not None else self._paid_facts

    @property
    def reviewed_facts(self) -> DataFrame:
        return self._facts_override if self._facts_override is not None else self._reviewed_facts

    @property
    def facts(self) -> DataFrame:
        """Per-person facts with payments and reviews (see ``person_facts``)."""
        if self._facts_override is not None:
            return self._facts_override
        return customers.person_facts(self.customer_orders, self.order_payments_summary,
                                      self.stage_order_reviews)

    def store_facts(self) -> DataFrame:
        """Materialise the full facts once (reliable checkpoint) so every mart
        of a full build reads them instead of recomputing the joins."""
        ensure_checkpoint_dir(self.spark)
        self._facts_override = self.facts.checkpoint(eager=True)
        for name in ("dim_customers", "rfm_metrics", "customer_churn_risk", "repeat_buyer_lifespan",
                     "customer_ltv", "customer_rfm"):
            self.__dict__.pop(name, None)
        return self._facts_override

    @cached_property
    def dim_customers(self) -> DataFrame:
        return customers.dim_customers(self.paid_facts)

    @cached_property
    def rfm_metrics(self) -> DataFrame:
        return rfm.rfm_metrics(self.paid_facts, customers.snapshot_from_facts(self.paid_facts))

    @cached_property
    def customer_rfm(self) -> DataFrame:
        return rfm.customer_rfm(self.rfm_metrics)

    @cached_property
    def customer_churn_risk(self) -> DataFrame:
        facts = self.reviewed_facts
        return churn.customer_churn_risk(facts, customers.snapshot_from_facts(facts))

    @cached_property
    def repeat_buyer_lifespan(self) -> DataFrame:
        return customers.repeat_buyer_lifespan(self.dim_customers)

    @cached_property
    def customer_ltv(self) -> DataFrame:
        return ltv.customer_ltv(self.paid_facts, self.repeat_buyer_lifespan)
