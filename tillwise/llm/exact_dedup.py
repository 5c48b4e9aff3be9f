"""Exact duplicates by deterministic block naming.

A text is cut into blocks of fixed size.  All blocks of the corpus are sorted,
and equal blocks get one integer name: their rank.  Neighbouring names of a
document are then paired, the pairs sorted and named again, halving the number
of names until each document has one.  Names come from comparing the blocks
themselves, so two documents share a final name only if their texts are equal.

Sorting is by range, with the document as the last sort key: a block that a
third of all documents contain is spread over many tasks.  Each task numbers
what it sees, and one summary row per task turns that into global ranks.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillwise.llm.tables import stored, whole_text

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
CARRIED = {"doc_id": pa.int64(), "digest": pa.binary(), "copies": pa.int64(), "pos": pa.int64(), "n": pa.int64()}
RANKED = pa.schema([*CARRIED.items(), ("rank", pa.int64()), ("part", pa.int64()),
                    ("first", pa.binary()), ("last", pa.binary())])
RANKED_DDL = ("doc_id long, digest binary, copies long, pos long, n long, rank long, part long, "
              "first binary, last binary")


def _rank_within_task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Number the distinct keys of sorted rows; end with a row (pos null) that
    holds their number and the first and last key."""
    part, rank, first, last = TaskContext.get().partitionId(), -1, None, None
    for batch in batches:
        if not batch.num_rows:
            continue
        key = batch.column("key")
        new = np.ones(batch.num_rows, dtype=bool)
        new[0] = key[0].as_py() != last
        if batch.num_rows > 1:
            new[1:] = pc.not_equal(key[1:], key[:-1]).to_numpy(zero_copy_only=False)
        ranks = rank + np.cumsum(new)
        first = key[0].as_py() if first is None else first
        rank, last, size = int(ranks[-1]), key[-1].as_py(), batch.num_rows
        yield pa.RecordBatch.from_arrays(
            [*(batch.column(c).cast(t) for c, t in CARRIED.items()), pa.array(ranks), pa.array(np.full(size, part)),
             pa.nulls(size, pa.binary()), pa.nulls(size, pa.binary())], schema=RANKED)
    if last is not None:
        yield pa.RecordBatch.from_pylist([{"rank": rank + 1, "part": part, "first": first, "last": last}], schema=RANKED)


def _named(rows: DataFrame, base: int) -> tuple[DataFrame, int]:
    """Give equal keys one integer name, from ``base`` on; also the next free name."""
    order = ["key", "doc_id", "digest", "pos"]
    ranked = stored(rows.repartitionByRange(*order).sortWithinPartitions(*order)
                    .mapInArrow(_rank_within_task, RANKED_DDL))
    # One row per task: few enough for one sort.
    in_order = Window.orderBy("part")
    parts = (ranked.where(F.col("pos").isNull())
             .withColumn("joined", F.coalesce(F.col("first") == F.lag("last").over(in_order), F.lit(False)).cast("long"))
             .withColumn("end", F.sum(F.col("rank") - F.col("joined")).over(in_order))
             .select("part", (F.col("end") - F.col("rank")).alias("shift"), "end"))
    names = (ranked.where(F.col("pos").isNotNull()).join(F.broadcast(parts), "part")
             .select(*CARRIED, (F.col("rank") + F.col("shift") + base).alias("name")))
    return names, base + (parts.agg(F.max("end")).first()[0] or 0)


def _packed(name: Column) -> Column:
    return F.unhex(F.lpad(F.hex(name), 16, "0"))


def _folded() -> Column:
    return F.translate(whole_text(), UPPER, LOWER)


def document_names(docs: DataFrame, block_bytes: int = 4096) -> DataFrame:
    """One row per distinct (doc_id, text): doc_id, digest, copies, name.

    ``digest`` is the SHA-256 of the text with A-Z lower-cased and tells apart
    rows that share a doc_id; ``copies`` counts fully repeated rows.
    """
    text = _folded()
    rows = (docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.unhex(F.sha2(text, 256)).alias("digest"),
                        text.cast("binary").alias("bytes"))
            .withColumn("n", F.greatest(F.lit(1), F.ceil(F.octet_length("bytes") / block_bytes))))
    blocks = F.transform(F.sequence(F.lit(0).cast("long"), F.col("n") - 1),
                         lambda i: F.substring(F.col("bytes"), (i * block_bytes + 1).cast("int"), F.lit(block_bytes)))
    rows = rows.select("doc_id", "digest", F.lit(1).cast("long").alias("copies"), "n",
                       F.posexplode(blocks).alias("pos", "key"))
    finished, base = [], 0
    while True:
        names, base = _named(rows, base)
        finished.append(names.where("n = 1").groupBy("doc_id", "digest", "name").agg(F.sum("copies").alias("copies")))
        if not names.where("n > 1").take(1):
            break
        left, right = F.col("pos") % 2 == 0, F.col("pos") % 2 == 1
        rows = stored(names.where("n > 1")
                      .groupBy("doc_id", "digest", F.floor(F.col("pos") / 2).alias("pos"),
                               F.ceil(F.col("n") / 2).alias("n"))
                      .agg(F.sum(F.when(left, F.col("copies"))).alias("copies"),
                           F.concat(_packed(F.max(F.when(left, F.col("name")))),
                                    F.coalesce(_packed(F.max(F.when(right, F.col("name")))), F.lit(b""))).alias("key")))
    result = finished[0]
    for more in finished[1:]:
        result = result.unionByName(more)
    return result


def find_copies(docs: DataFrame, block_bytes: int = 4096) -> DataFrame:
    """One row per document: doc_id, keep_id, group_size, kept, text_sha256.

    Texts are equal when identical after lower-casing A-Z; null is empty text.
    Of equal texts the row with the largest doc_id stays (null is smallest); of
    fully repeated rows exactly one stays.  An empty table gives no rows.
    """
    named = stored(document_names(docs, block_bytes))
    groups = stored(named.groupBy("name").agg(F.max("doc_id").alias("keep_id"), F.sum("copies").alias("group_size"))
                    .where("group_size > 1"))
    return (named.join(groups, "name", "left")
            .withColumn("copy", F.explode(F.sequence(F.lit(1).cast("long"), F.col("copies"))))
            .select("doc_id", F.coalesce("keep_id", "doc_id").alias("keep_id"),
                    F.coalesce("group_size", F.lit(1)).alias("group_size"),
                    (F.col("doc_id").eqNullSafe(F.coalesce("keep_id", "doc_id")) & (F.col("copy") == 1)).alias("kept"),
                    F.lower(F.hex("digest")).alias("text_sha256")))


def drop_copies(docs: DataFrame, block_bytes: int = 4096) -> DataFrame:
    """``docs`` with one row for each distinct text, as ``find_copies`` decides."""
    kept = (find_copies(docs, block_bytes).where("kept")
            .select(F.col("doc_id").alias("_id"), F.col("text_sha256").alias("_sha256")))
    keyed = docs.withColumn("_text_sha256", F.sha2(_folded(), 256))
    return (keyed.join(kept, F.col("doc_id").eqNullSafe(F.col("_id")) & (F.col("_text_sha256") == F.col("_sha256")), "left_semi")
            .dropDuplicates(["doc_id", "_text_sha256"]).drop("_text_sha256"))
