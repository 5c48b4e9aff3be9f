"""Stream upserts equal the batch result however the input is split."""

import os
import tempfile

import pyarrow.parquet as pq

from tests.helpers import rows_of
from tillwise.plans.pipeline import CustomerAnalytics
from tillwise.sources.marketplace import SOURCE_FILES
from tillwise.sources.schemas import ORDER_ITEMS, ORDER_REVIEWS
from tillwise.streaming import settlement, upserts


def _split(spark, source, name, parts):
    folder = tempfile.mkdtemp(prefix="tillwise-stream-")
    spark.read.parquet(f"{source}/{name}.parquet").repartition(parts).write.parquet(f"{folder}/in")
    return f"{folder}/in", folder


def _as_parts(spark, source, name, parts):
    """A copy of the extract in which ``name`` is a folder of part files."""
    folder = tempfile.mkdtemp(prefix="tillwise-stream-")
    for file in os.listdir(source):
        if file != f"{name}.parquet":
            os.symlink(f"{source}/{file}", f"{folder}/{file}")
    spark.read.parquet(f"{source}/{name}.parquet").repartition(parts).write.parquet(f"{folder}/{name}.parquet")
    return folder


def test_items_stream_equals_distinct_batch_and_resumes(spark, small_dir):
    for source in (small_dir, _as_parts(spark, small_dir, "order_items", 4)):
        expected = rows_of(CustomerAnalytics.from_folder(spark, source).order_items_enriched.distinct())
        for _ in range(2):  # the second run resumes and finds nothing new
            assert rows_of(upserts.run_items_enriched_stream(spark, source)) == expected


def test_review_job_reads_a_folder_of_parts(spark, odd_dir):
    source = _as_parts(spark, odd_dir, "order_reviews", 3)
    expected = rows_of(CustomerAnalytics.from_folder(spark, source).stage_order_reviews)
    assert rows_of(upserts.run_latest_review_stream(spark, source)) == expected


def test_review_stream_equals_staging_and_restarts(spark, odd_dir):
    src, run = _split(spark, odd_dir, "order_reviews", 5)
    ca = CustomerAnalytics.from_folder(spark, odd_dir)
    for _ in range(2):  # the second start resumes from committed progress and changes nothing
        stream = spark.readStream.schema(ORDER_REVIEWS).option("maxFilesPerTrigger", 2).parquet(src)
        upserts.write_upsert_log(upserts.latest_review_stream(stream), f"{run}/t", f"{run}/p").awaitTermination()
        assert rows_of(upserts.read_latest_reviews(spark, f"{run}/t")) == rows_of(ca.stage_order_reviews)


def test_streams_start_anew_on_rewritten_files(spark, small_dir, tmp_path):
    rewritten = [f"{SOURCE_FILES[name]}.parquet" for name in ("order_items", "orders", "order_reviews")]
    for file in set(os.listdir(small_dir)) - set(rewritten):
        os.symlink(f"{small_dir}/{file}", tmp_path / file)
    for part in (0, 1):  # the second extract lacks some rows of the first and has new ones
        for file in rewritten:
            rows = pq.read_table(f"{small_dir}/{file}")
            pq.write_table(rows.slice(part * len(rows) // 3, len(rows) * 2 // 3), tmp_path / file)
        ca = CustomerAnalytics.from_folder(spark, str(tmp_path))
        assert rows_of(upserts.run_items_enriched_stream(spark, str(tmp_path))) == rows_of(ca.order_items_enriched.distinct())
        assert rows_of(upserts.run_latest_review_stream(spark, str(tmp_path))) == rows_of(ca.stage_order_reviews)


def test_small_files_share_a_batch(spark, small_dir, tmp_path):
    runs = {"order_items": [upserts.run_items_enriched_stream, settlement.run_settlement_stream],
            "order_reviews": [upserts.run_latest_review_stream]}
    for name, jobs in runs.items():
        source = _as_parts(spark, small_dir, name, 6)
        for job in jobs:
            run = tmp_path / job.__name__
            job(spark, source, str(run))
            assert len(list(run.glob("table/batch_id=*"))) == 1


def test_items_stream_in_several_batches(spark, small_dir, tmp_path):
    source = _as_parts(spark, small_dir, "order_items", 4)
    ca = CustomerAnalytics.from_folder(spark, source)
    stream = upserts.read_source_stream(spark, source, "order_items", ORDER_ITEMS, batch_bytes=1)
    upserts.write_upsert_log(upserts.items_enriched_stream(stream, ca), f"{tmp_path}/t", f"{tmp_path}/p").awaitTermination()
    assert len(list(tmp_path.glob("t/batch_id=*"))) == 4
    assert rows_of(upserts.read_items_enriched(spark, f"{tmp_path}/t")) == rows_of(ca.order_items_enriched.distinct())
