"""Builds compared person by person, on made-up rows."""

import pytest

from tillwise.operators.comparison import compare_builds

SCHEMA = "customer_unique_id string, orders long, value double, city string"


def test_changes_are_counted_per_column(spark):
    new = spark.createDataFrame([("P", 1, 10.0, "a"), ("Q", 2, 0.3, None), (None, 3, 0.0, "c"), ("new", 1, 1.0, "d")], SCHEMA)
    current = spark.createDataFrame([("P", 1, 10.1, None), ("Q", 2, 0.1 + 0.2, None), (None, 4, -0.0, "c"), ("gone", 1, 1.0, "d"),
                                     ("left", 1, None, "d")], SCHEMA)
    found = compare_builds({"mart": new}, {"mart": current}).collect()
    assert {tuple(r) for r in found} == {("mart", "orders", 3, 1, 2, 1), ("mart", "value", 3, 1, 2, 1), ("mart", "city", 3, 1, 2, 1)}


def test_a_build_equals_itself(spark):
    build = {"mart": spark.createDataFrame([("P", None, None, None), (None, 1, float("nan"), "a")], SCHEMA)}
    assert {tuple(r)[2:] for r in compare_builds(build, build).collect()} == {(2, 0, 0, 0)}
    empty = {"mart": build["mart"].where("false")}
    assert {tuple(r)[2:] for r in compare_builds(empty, empty).collect()} == {(0, 0, 0, 0)}


def test_builds_must_have_the_same_columns(spark):
    build = spark.createDataFrame([("P", 1, 1.0, "a")], SCHEMA)
    with pytest.raises(ValueError, match="city"):
        compare_builds({"mart": build}, {"mart": build.drop("city")})
