"""The distributed equal-count score equals Spark's ``ntile`` window."""

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from tillwise.operators.scoring import quantile_score, score_order


@pytest.mark.parametrize("n", [1, 2, 3, 4, 5, 6, 7, 11, 23, 64])
@pytest.mark.parametrize("higher", [True, False])
def test_matches_ntile(spark, n, higher):
    rows = [(f"k{i:03d}", None if i % 9 == 4 else i % 3) for i in range(n)] + [(None, 1)]
    df = spark.createDataFrame(rows, "k string, v int").repartition(3)
    ours = quantile_score(df, "v", "k", "s", higher_is_better=higher)
    native = df.withColumn("s", F.ntile(5).over(Window.orderBy(*score_order("v", "k", higher))))
    assert ours.exceptAll(native).count() == 0 and native.exceptAll(ours).count() == 0


def test_ties_split_by_key(spark):
    df = spark.createDataFrame([(f"k{i}", 7) for i in range(7)], "k string, v int")
    got = [r["s"] for r in quantile_score(df, "v", "k", "s").orderBy("k").collect()]
    assert got == [1, 1, 2, 2, 3, 4, 5]


def test_large_tie_spreads_over_partitions(spark):
    df = spark.range(5003).select(F.col("id").cast("string").alias("k"),
                                  F.when(F.col("id") % 50 == 0, F.col("id")).otherwise(1).alias("v"))
    ours = quantile_score(df, "v", "k", "s")
    native = df.withColumn("s", F.ntile(5).over(Window.orderBy(*score_order("v", "k", True))))
    assert ours.exceptAll(native).count() == 0
    assert [r["count"] for r in ours.groupBy("s").count().orderBy("s").collect()] == [1001, 1001, 1001, 1000, 1000]
