"""Data checks.  Each check returns its violating rows, so an empty result
is a pass; ``quality_report`` turns checks into one row each."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from decimal import Decimal
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwise.operators.customers import PERSON


def check_not_null(df: DataFrame, col: str) -> DataFrame:
    """Rows where ``col`` is NULL (empty text is not NULL)."""
    return df.filter(F.col(col).isNull())


def check_unique(df: DataFrame, col: str) -> DataFrame:
    """Non-NULL values of ``col`` held by more than one row, with counts."""
    return (df.filter(F.col(col).isNotNull()).groupBy(col)
            .agg(F.count(F.lit(1)).alias("occurrences")).filter(F.col("occurrences") > 1))


def check_accepted_values(df: DataFrame, col: str, values: Sequence) -> DataFrame:
    """Non-NULL values of ``col`` outside ``values`` (exact), with counts."""
    return (df.filter(F.col(col).isNotNull() & ~F.col(col).isin(*values)).groupBy(col)
            .agg(F.count(F.lit(1)).alias("occurrences")))


def check_relationship(child: DataFrame, col: str, parent: DataFrame, field: str) -> DataFrame:
    """Child rows whose non-NULL ``col`` has no equal ``field`` in ``parent``."""
    # Distinct parent keys: copies or a hot key on the parent side would
    # otherwise skew the anti join, whose right side cannot be split.
    keys = parent.select(F.col(field).alias("_parent_key")).distinct()
    return (child.filter(F.col(col).isNotNull())
            .join(keys, F.col(col) == F.col("_parent_key"), "left_anti"))


def check_non_negative(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Rows where any of ``cols`` is below zero (NULL does not violate)."""
    cond = reduce(lambda a, b: a | b, [F.coalesce(F.col(c) < 0, F.lit(False)) for c in cols])
    return df.filter(cond)


def check_non_negative_ltv(ltv: DataFrame) -> DataFrame:
    return check_non_negative(ltv, ["historical_ltv", "estimated_ltv"]).select(
        PERSON, "historical_ltv", "estimated_ltv")


def check_mart_coverage(rfm: DataFrame, churn: DataFrame, ltv: DataFrame) -> DataFrame:
    """People breaking coverage: churn and LTV must hold the same people
    (both directions are checked) and every RFM person must be in churn.
    Sets are distinct and NULL people compare equal."""
    r, c, l_ = (d.select(PERSON) for d in (rfm, churn, ltv))
    return (c.subtract(l_).withColumn("violation", F.lit("churn_not_in_ltv"))
            .unionByName(l_.subtract(c).withColumn("violation", F.lit("ltv_not_in_churn")))
            .unionByName(r.subtract(c).withColumn("violation", F.lit("rfm_not_in_churn"))))


def check_payment_reconciliation(items: DataFrame, payments_summary: DataFrame,
                                 tolerance: Decimal = Decimal("0.01")) -> DataFrame:
    """Orders with both items and payments whose item total and payments
    differ by more than ``tolerance``, compared as exact decimals."""
    totals = items.groupBy("order_id").agg(F.sum("item_total").cast("decimal(21,2)").alias("items_total"))
    joined = totals.join(payments_summary.select("order_id", "total_payment_value"), "order_id", "inner")
    diff = F.abs(F.col("items_total") - F.col("total_payment_value")).cast("decimal(22,2)")
    return (joined.select("order_id", "items_total", "total_payment_value", diff.alias("diff"))
            .filter(F.col("diff") > F.lit(tolerance).cast("decimal(22,2)")))


@dataclass(frozen=True)
class ColumnRule:
    """What a check asks of one column: ``not_null``, ``unique`` or ``accepted``
    (one of ``values``)."""
    name: str
    column: str
    kind: str
    values: tuple = ()


def column_violations(df: DataFrame, rules: Sequence[ColumnRule]) -> DataFrame:
    """``(check_name, violations)`` for all rules on one relation, from one scan.

    Not-null rules count NULL rows; the others count distinct offending values.
    Columns that must be unique are grouped by value; of the others, only
    offending values are passed on."""
    def entry(column: str) -> Column:
        accepted = [v for rule in rules if rule.column == column for v in rule.values]
        off_list = F.coalesce(~F.col(column).isin(accepted), F.lit(False)) if accepted else F.lit(False)
        grouped = any(rule.column == column and rule.kind == "unique" for rule in rules)
        counts = F.lit(True) if grouped else F.col(column).isNull() | off_list
        return F.struct(F.when(counts, F.lit(column)).alias("column"), F.col(column).cast("string").alias("value"),
                        off_list.alias("off_list"))

    values = (df.select(F.inline(F.array(*map(entry, dict.fromkeys(rule.column for rule in rules)))))
              .where(F.col("column").isNotNull()).groupBy("column", "value", "off_list").agg(F.count("*").alias("n")))
    null, known = F.col("value").isNull(), F.col("value").isNotNull()
    found = {"not_null": F.when(null, F.col("n")), "unique": F.when(known & (F.col("n") > 1), 1),
             "accepted": F.when(F.col("off_list"), 1)}
    counted = values.agg(*(F.coalesce(F.sum(F.when(F.col("column") == rule.column, found[rule.kind])), F.lit(0))
                           .cast("long").alias(f"v{i}") for i, rule in enumerate(rules)))
    return counted.select(F.inline(F.array(*(F.struct(F.lit(rule.name).alias("check_name"), F.col(f"v{i}").alias("violations"))
                                             for i, rule in enumerate(rules)))))


@dataclass(frozen=True)
class Check:
    """A named check: ``violations`` is a DataFrame whose row count is the
    number of violations."""
    name: str
    severity: str
    violations: DataFrame


def with_status(counts: DataFrame) -> DataFrame:
    """Adds the status of each check: pass, or its severity."""
    return counts.withColumn(
        "status", F.when(F.col("violations") == 0, F.lit("pass")).otherwise(F.col("severity")))


def quality_report(checks: Sequence[Check]) -> DataFrame:
    """One row per check: name, severity, violation count and status.  All counts
    are evaluated in one job."""
    parts = [c.violations.agg(F.count(F.lit(1)).alias("violations"))
             .select(F.lit(c.name).alias("check_name"), F.lit(c.severity).alias("severity"), "violations")
             for c in checks]
    return with_status(reduce(DataFrame.unionByName, parts))
