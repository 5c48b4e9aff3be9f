"""Keyed upsert tables maintained from a stream.

Without a table format that merges in place, each table is kept as an
upsert log: reviews are grouped by order, with the best one per order in
Spark's state store, while items need no state; every micro-batch writes its rows into its own ``batch_id=N`` folder, replacing that folder when a
batch is replayed after a restart.  Reading the table takes, per key, the
row of its latest batch.

"Best" is a maximum over the row's ranking columns, which does not depend
on arrival order, so how the stream is cut into batches does not change
the table.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillwise.functions import parse_review_score, valid_review_score
from tillwise.functions.rows import top_by
from tillwise.operators import orders, staging
from tillwise.plans.pipeline import CustomerAnalytics
from tillwise.session import run_dir_for
from tillwise.sources.marketplace import SOURCE_FILES
from tillwise.sources.schemas import ORDER_ITEMS, ORDER_REVIEWS

# Every batch visits all parts of the state and reads the lookups again, so small
# files are taken together.
BATCH_BYTES = 1 << 30


def keep_best_per_key(stream: DataFrame, key: str, rank: Sequence[str], values: Sequence[str]) -> DataFrame:
    """Streaming aggregation holding, per key, the row greatest by ``rank``
    (then by the values); emits changed keys in update mode."""
    fields = [F.col(c).alias(f"_r{i}") for i, c in enumerate(rank)]
    fields += [F.col(c).alias(c) for c in values]
    return stream.groupBy(key).agg(F.max(F.struct(*fields)).alias("_best")).select(
        key, *[F.col(f"_best.{c}").alias(c) for c in values])


def write_upsert_log(best: DataFrame, log_dir: str, checkpoint_dir: str):
    """Start the stream; each batch's changed keys go to ``log_dir/batch_id=N``."""
    def write_batch(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{log_dir}/batch_id={batch_id}")

    return (best.writeStream.outputMode("update")
            .option("checkpointLocation", checkpoint_dir)
            .foreachBatch(write_batch)
            .trigger(availableNow=True)
            .start())


def read_upsert_log(spark: SparkSession, log_dir: str, key: str, columns: Sequence[str]) -> DataFrame:
    """The table behind an upsert log: per key, the row of its latest batch."""
    log = spark.read.parquet(log_dir)
    latest = Window.partitionBy(key).orderBy(F.col("batch_id").desc())
    return (log.withColumn("_n", F.row_number().over(latest)).filter("_n = 1")
            .select(*columns))


def items_enriched_stream(items_stream: DataFrame, ca: CustomerAnalytics) -> DataFrame:
    """Enrich arriving raw items against the static orders and lookups.  No
    high-water filter: late items count.  No state is kept: repeats of an item
    are resolved when the log is read."""
    staged = staging.stage_order_items(items_stream)
    return orders.order_items_enriched(staged, ca.stage_orders, ca.stage_products,
                                       ca.stage_category_translation, ca.stage_sellers)


def read_items_enriched(spark: SparkSession, log_dir: str) -> DataFrame:
    """One row per item key of the log, independent of how it was cut into batches."""
    cols = orders.ENRICHED_COLUMNS
    return top_by(spark.read.parquet(log_dir), ["order_item_key"], cols[1:], cols[1:]).select(*cols)


def read_source_stream(spark: SparkSession, source_dir: str, name: str, schema, batch_bytes: int = BATCH_BYTES) -> DataFrame:
    """A raw source as a stream in batches of about ``batch_bytes``, however many
    files that is; it may be stored as a single file or as a folder of part files.
    The bracket makes the path a pattern, which a stream accepts for either."""
    return (spark.readStream.schema(schema).option("maxBytesPerTrigger", batch_bytes)
            .parquet(f"{source_dir.rstrip('/')}/{SOURCE_FILES[name]}.parque[t]"))


REVIEW_OUTPUT = ["review_id", "order_id", "review_score", "review_creation_date", "review_answer_timestamp"]


def latest_review_stream(reviews_stream: DataFrame) -> DataFrame:
    """Keep, per order, the first-ranked review under the staging order
    (creation, answer, review id, descending, NULLs last) with its raw
    score; validity is applied when the table is read, so an invalid latest
    review hides the order even if an older valid one arrived first."""
    return keep_best_per_key(staging.typed_reviews(reviews_stream), "order_id",
                             staging.REVIEW_RANK, staging.REVIEW_RANK)


def source_snapshot(spark: SparkSession, source_dir: str, names: Sequence[str]) -> str:
    """The folder with the paths, times and sizes of the files of some sources.
    A stream knows files by their path only, so replaced ones need a new run."""
    files = (spark.read.format("binaryFile").option("recursiveFileLookup", "true")
             .load([f"{source_dir.rstrip('/')}/{SOURCE_FILES[name]}.parquet" for name in names])
             .select("path", F.unix_micros("modificationTime"), "length").collect())
    return "\n".join([source_dir, *sorted(str(tuple(file)) for file in files)])


def run_items_enriched_stream(spark: SparkSession, source_dir: str, run_dir: str | None = None) -> DataFrame:
    """Consume the item source as a stream to the end and return the table.
    A later run goes on from where the last one ended, or starts anew if files
    it reads have changed since."""
    run_dir = run_dir or run_dir_for(spark, "items_enriched_stream", source_snapshot(
        spark, source_dir, ["order_items", "orders", "products", "category_translation", "sellers"]))
    stream = read_source_stream(spark, source_dir, "order_items", ORDER_ITEMS)
    enriched = items_enriched_stream(stream, CustomerAnalytics.from_folder(spark, source_dir))
    write_upsert_log(enriched, f"{run_dir}/table", f"{run_dir}/progress").awaitTermination()
    return read_items_enriched(spark, f"{run_dir}/table")


def read_latest_reviews(spark: SparkSession, log_dir: str) -> DataFrame:
    kept = read_upsert_log(spark, log_dir, "order_id",
                           ["order_id", "review_id", "review_score", "_created", "_answered"])
    return kept.filter(valid_review_score("review_score")).select(
        "review_id", "order_id", parse_review_score("review_score").alias("review_score"),
        F.col("_created").alias("review_creation_date"), F.col("_answered").alias("review_answer_timestamp"))


def run_latest_review_stream(spark: SparkSession, source_dir: str, run_dir: str | None = None) -> DataFrame:
    """Consume the review source as a stream to the end and return the table.
    A later run goes on from where the last one ended, or starts anew if files
    it reads have changed since."""
    run_dir = run_dir or run_dir_for(spark, "latest_review_stream", source_snapshot(spark, source_dir, ["order_reviews"]))
    stream = read_source_stream(spark, source_dir, "order_reviews", ORDER_REVIEWS)
    write_upsert_log(latest_review_stream(stream), f"{run_dir}/table", f"{run_dir}/progress").awaitTermination()
    return read_latest_reviews(spark, f"{run_dir}/table")
