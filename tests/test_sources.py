"""Readers and table writers."""

import os
import tempfile

from pyspark.sql import functions as F

from tillwise.sources import schemas
from tillwise.sources.marketplace import Marketplace
from tillwise.sources.readers import read_csv
from tillwise.sources.tables import column_profile, load_bronze, overwrite_table, publish, read_source


def _write(text, name="data.csv"):
    folder = tempfile.mkdtemp(prefix="tillwise-csv-")
    with open(os.path.join(folder, name), "w", encoding="utf-8", newline="") as f:
        f.write(text)
    return folder


def test_csv_keeps_quotes_newlines_and_zeros(spark):
    # Made-up customer rows; the header is reordered and starts with a BOM.
    text = ('﻿customer_state,customer_city,customer_zip_code_prefix,customer_unique_id,customer_id\n'
            'SP,"sao ""paulo"", centro\r\nzona",01037,u1,c1\n'
            'RJ,,02000,u2,c2\n'
            'MG,"",03000,u3,c3\n')
    df = read_csv(spark, _write(text), schemas.CUSTOMERS)
    rows = {r["customer_id"]: r for r in df.collect()}
    assert rows["c1"]["customer_city"] == 'sao "paulo", centro\r\nzona'
    assert rows["c1"]["customer_zip_code_prefix"] == "01037"
    assert rows["c2"]["customer_city"] is None
    assert rows["c3"]["customer_city"] == ""
    inferred = read_csv(spark, _write(text), infer=True)
    assert inferred.filter(F.col("customer_id") == "c1").first()["customer_zip_code_prefix"] == 1037


def test_overwrite_replaces_schema(spark):
    name = "tw_test.replaced"
    spark.sql("CREATE DATABASE IF NOT EXISTS tw_test")
    overwrite_table(spark.createDataFrame([(1, "a")], "x int, y string"), name)
    out = overwrite_table(spark.createDataFrame([(2.5,)], "z double"), name)
    assert out.columns == ["z"] and [r[0] for r in out.collect()] == [2.5]


def test_bronze_counts_and_rerun(spark):
    src = {"orders": spark.createDataFrame([("o1",), ("o1",)], "order_id string")}
    first = {r["table_name"]: r["row_count"] for r in load_bronze(spark, src, "tw_bronze").collect()}
    again = {r["table_name"]: r["row_count"] for r in load_bronze(spark, src, "tw_bronze").collect()}
    assert first == again == {"bronze_orders": 2}
    assert read_source(spark, "orders", "tw_bronze").count() == 2


def test_publish_view_reflects_inputs(spark):
    view = publish(spark.range(3), "tw_view")
    assert view.count() == 3
    assert publish(spark.range(5), "tw_view").count() == 5


def test_csv_extract_is_read_by_source_name(spark):
    # Made-up lookup and sellers.
    folder = _write('\ufeff"product_category_name","product_category_name_english"\n"moveis",""\n', "category_translation.csv")
    with open(os.path.join(folder, "sellers.csv"), "w", encoding="utf-8") as f:
        f.write('seller_state,seller_id,seller_city,seller_zip_code_prefix\n"SP","s1",,"01037"\n"SP","s2","x","01037"\n')
    extract = Marketplace(spark, folder, "csv")
    assert [tuple(r) for r in extract.raw("category_translation").collect()] == [("moveis", "")]
    assert {tuple(r)[1:] for r in column_profile({"sellers": extract.raw("sellers")}).collect()} == {
        ("seller_id", "string", 2, 0, 2), ("seller_zip_code_prefix", "string", 2, 0, 1),
        ("seller_city", "string", 2, 1, 1), ("seller_state", "string", 2, 0, 1)}
