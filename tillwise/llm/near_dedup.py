"""Near duplicates by BagMinHash.

A text is the bag of its five-word shingles, each weighted by how often it
occurs.  Every shingle owns Poisson processes over its weight axis, one for each
of the intervals [0, 1), [1, 2), [2, 4), [4, 8), ...; a point counts for a text
if it lies below the shingle's weight there.  Each point also falls on one of
the signature's registers, which keeps the earliest.  Two signatures then agree
on a register with a probability equal to the bags' weighted Jaccard similarity.

Equal texts count once.  Texts that agree on a whole band of registers are
candidates and are verified on the full bags.  A large bucket is led by one of
its texts, chosen by a hash that is the same in all buckets.  Buckets that hold
much the same texts so have the same leader and are joined to one circle, in
which each text counts once.  Every text is first compared with its leader.
Texts linked to it are in one class already; all others are compared with every
text of the circle, on full bags and in blocks of bounded size, so that no link
is lost and no task holds a circle.  Linked texts form classes.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwise.llm.components import connected
from tillwise.llm.shingles import ODD, mixed, weighted_shingles
from tillwise.llm.tables import row_key, stored, whole_text

BANDS, ROWS = 24, 5
REGISTERS = BANDS * ROWS
SLICE_BYTES = 1_500_000
BLOCK_TEXTS, BLOCK_BYTES = 512, 1_500_000


def signatures(texts: list[bytes], words: int = 5) -> tuple[np.ndarray, np.ndarray]:
    """Registers of each text, and which texts have any word."""
    owner, shingle, weight = weighted_shingles(texts, words)
    earliest = np.full(len(texts) * REGISTERS, np.inf)
    # One process for each weight interval that the shingle reaches into.
    reached = np.ceil(np.log2(weight)).astype(np.int64) + 1
    interval = np.arange(reached.sum()) - np.repeat(np.cumsum(reached) - reached, reached)
    owner, weight = np.repeat(owner, reached), np.repeat(weight, reached)
    low = np.where(interval > 0, 2.0 ** (interval - 1), 0.0)
    rate = np.maximum(low, 1.0)
    state = mixed(np.repeat(shingle, reached) + interval.astype(np.uint64) * np.uint64(0xD1B54A32D192ED03))
    time = np.zeros(len(owner))
    while len(owner):
        state = mixed(state + np.uint64(0x9E3779B97F4A7C15))
        time = time - np.log(((state >> np.uint64(11)) + np.uint64(1)) * 2.0 ** -53) / rate
        spread = mixed(state ^ np.uint64(0xA5A5A5A5A5A5A5A5))
        counts = low + (spread >> np.uint64(32)) * 2.0 ** -32 * rate < weight
        register = ((spread & np.uint64(0xFFFFFFFF)) * np.uint64(REGISTERS)) >> np.uint64(32)
        np.minimum.at(earliest, (owner * REGISTERS + register.astype(np.int64))[counts], time[counts])
        going = time < earliest.reshape(-1, REGISTERS).max(axis=1)[owner]
        owner, weight, low, rate, state, time = (x[going] for x in (owner, weight, low, rate, state, time))
    earliest = earliest.reshape(-1, REGISTERS)
    return mixed(earliest.view(np.uint64)), np.isfinite(earliest[:, 0])


def _slices(texts: list[str | None]) -> Iterator[tuple[int, list[bytes]]]:
    """Runs of texts of a few megabytes, with the number of their first."""
    begin, part, size = 0, [], 0
    for k, text in enumerate(texts):
        part.append((text or "").encode())
        size += len(part[-1])
        if size >= SLICE_BYTES or k == len(texts) - 1:
            yield begin, part
            begin, part, size = k + 1, [], 0


def _sign(words: int):
    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for begin, texts in _slices(batch.column("text").to_pylist()):
                found, worded = signatures(texts, words)
                bands = np.zeros((len(texts), BANDS), np.uint64)
                for row in range(ROWS):
                    bands = mixed(bands * np.uint64(31) + found[:, row::ROWS])
                bands = mixed(bands + np.arange(BANDS, dtype=np.uint64))
                listed = lambda x, kind: pa.ListArray.from_arrays(
                    pa.array(np.arange(len(x) + 1) * x.shape[1], pa.int32()), pa.array(np.ascontiguousarray(x).ravel().view(kind)))
                keep = pa.array(worded)
                yield pa.RecordBatch.from_arrays(
                    [batch.column("node").slice(begin, len(texts)).filter(keep), listed(bands, np.int64).filter(keep),
                     listed(found.astype(np.uint16), np.int16).filter(keep), pa.array([len(t) for t in texts], pa.int64()).filter(keep)],
                    names=["node", "bands", "registers", "size"])
    return sign


def _overlap(words: int):
    @F.pandas_udf("double")
    def overlap(left: pd.Series, right: pd.Series) -> pd.Series:
        """Weighted Jaccard similarity of two texts' shingle bags."""
        results, ones, others = [], left.tolist(), right.tolist()
        for begin in range(0, len(ones), 100):
            a, b = ([t.encode() for t in side[begin:begin + 100]] for side in (ones, others))
            owner, shingle, weight = weighted_shingles(a + b, words)
            total = np.bincount(owner, weight, len(a) * 2)
            pair = owner % len(a)
            order = np.lexsort((shingle, pair))
            pair, shingle, weight = pair[order], shingle[order], weight[order]
            same = np.flatnonzero((pair[1:] == pair[:-1]) & (shingle[1:] == shingle[:-1]))
            shared = np.bincount(pair[same], np.minimum(weight[same], weight[same + 1]), len(a))
            results.append(shared / np.maximum(total[:len(a)] + total[len(a):] - shared, 1))
        return pd.Series(np.concatenate(results) if results else [], dtype="float64")
    return overlap


def similarities(texts: list[bytes], split: int, words: int) -> np.ndarray:
    """Weighted Jaccard similarity of each of the first ``split`` texts to each of the rest."""
    owner, shingle, weight = weighted_shingles(texts, words)
    total = np.bincount(owner, weight, len(texts))
    # As sets: the k-th occurrence of a shingle is an element of its own.
    copy = np.arange(weight.sum()) - np.repeat(np.cumsum(weight) - weight, weight)
    owner = np.repeat(owner, weight)
    element = np.unique(mixed(np.repeat(shingle, weight) + copy.astype(np.uint64) * ODD), return_inverse=True)[1]
    order = np.argsort(element, kind="stable")
    owner, element = owner[order], element[order]
    ones = owner < split
    times, other_times = (np.bincount(element[side], minlength=len(element)) for side in (ones, ~ones))
    meetings = times * other_times
    # Rare elements are counted pair by pair, common ones by matrix products.
    rare = (meetings > 0) & (meetings <= 64)
    left, right = ones & rare[element], ~ones & rare[element]
    count = other_times[element[left]]
    first = np.searchsorted(element[right], element[left]) - (np.cumsum(count) - count)
    met = owner[right][np.repeat(first, count) + np.arange(count.sum())] - split
    width = len(texts) - split
    shared = np.bincount(np.repeat(owner[left], count) * width + met, minlength=split * width).reshape(split, width).astype(float)
    common = (meetings > 64)[element]
    owner, column = owner[common], np.unique(element[common], return_inverse=True)[1]
    for begin in range(0, int(column.max(initial=-1)) + 1, 4096):
        part = slice(*np.searchsorted(column, [begin, begin + 4096]))
        has = np.zeros((len(texts), 4096), np.float32)
        has[owner[part], column[part] - begin] = 1
        shared += has[:split] @ has[split:].T
    return shared / np.maximum(total[:split, None] + total[None, split:] - shared, 1)


def _block_links(similarity: float, words: int):
    def links(block: pd.DataFrame) -> pd.DataFrame:
        """Links between the open texts and the others of a block, without those
        that only join what earlier ones have joined."""
        block = block.sort_values("open", ascending=False, kind="stable")
        nodes, split = block["node"].to_numpy(), int(block["open"].sum())
        alike = similarities([text.encode() for text in block["text"]], split, words) >= similarity
        joined, found = np.arange(len(nodes) - split), []
        for one, row in enumerate(alike):
            others = np.flatnonzero(row)
            groups, first = np.unique(joined[others], return_index=True)
            found += [(nodes[one], nodes[split + other]) for other in others[first]]
            if len(groups) > 1:
                joined[np.isin(joined, groups)] = groups[0]
        return pd.DataFrame(found, columns=["node", "other"])
    return links


def candidate_pairs(signed: DataFrame, similarity: float, small_bucket: int = 8) -> tuple[DataFrame, DataFrame]:
    """Distinct (node, other) whose signatures agree nearly as much as ``similarity``,
    and the circles of large buckets as (node, size, other), ``other`` being the leader.

    In buckets of up to ``small_bucket`` texts all pairs are compared.  In larger
    ones each text is compared with the leader only."""
    margin = 4 * (similarity * (1 - similarity) / REGISTERS) ** 0.5
    agreement = F.size(F.filter(F.zip_with("registers", "others", lambda a, b: a == b), lambda same: same)) / REGISTERS
    members = signed.select("node", "size", F.explode("bands").alias("bucket"))
    buckets = (members.groupBy("bucket").agg(F.min(F.struct(F.xxhash64("node"), "node"))["node"].alias("other"),
                                             F.count("*").alias("n")).where("n > 1"))
    together = stored(members.join(buckets, "bucket"))
    small = together.where(F.col("n") <= small_bucket)
    circles = together.where(F.col("n") > small_bucket).select("node", "size", "other").distinct()
    pairs = (small.select("node", "bucket").join(small.select("bucket", F.col("node").alias("other")), "bucket")
             .where("node > other").select("node", "other")
             .unionByName(circles.where("node <> other").select("node", "other")).distinct())
    near = (pairs.join(signed.select("node", "registers"), "node")
            .join(signed.select(F.col("node").alias("other"), F.col("registers").alias("others")), "other")
            .where(agreement >= similarity - margin).select("node", "other"))
    return near, circles


def links_in_circles(circles: DataFrame, alike: DataFrame, texts: DataFrame, similarity: float, words: int) -> DataFrame:
    """Links of all texts that ``alike`` does not link to the leader of their circle."""
    placed = stored(circles.join(alike.select("node", "other", F.lit(True).alias("linked")), ["node", "other"], "left")
                    .select(F.col("other").alias("circle"), "node", "size",
                            (F.col("linked").isNull() & (F.col("node") != F.col("other"))).alias("open")))
    parts = lambda which: F.ceil(F.greatest(F.count(which) / BLOCK_TEXTS, F.sum(F.when(which, F.col("size"))) / BLOCK_BYTES)).cast("int")
    is_open = F.when(F.col("open"), True)
    cut = placed.join(placed.groupBy("circle").agg(parts(is_open).alias("rows"), parts(F.lit(True)).alias("columns"),
                                                   F.count(is_open).alias("n_open")).where("n_open > 0"), "circle")
    own = lambda count: F.pmod(F.xxhash64("node", "circle"), F.col(count)).cast("int")
    each = lambda count: F.explode(F.sequence(F.lit(0), F.col(count) - 1))
    blocks = (cut.where("open").select("circle", "node", "open", own("rows").alias("row"), each("columns").alias("column"))
              .unionByName(cut.select("circle", "node", F.lit(False).alias("open"), each("rows").alias("row"), own("columns").alias("column"))))
    return (blocks.join(texts, "node").groupBy("circle", "row", "column")
            .applyInPandas(_block_links(similarity, words), "node binary, other binary").where("node <> other"))


def near_duplicates(docs: DataFrame, similarity: float = 0.8, words: int = 5) -> DataFrame:
    """One row per document: doc_id, class_id (the class's smallest), class_size, kept, row.

    Words are parted by white space and compared in lower case.  Texts whose bags
    overlap by ``similarity`` or more are linked, and linked texts form a class,
    of which one row stays.  Null texts and texts without words are alone in their
    class.  Fully repeated rows share a class, and one of them stays.  An empty
    table gives no rows.
    """
    text = F.lower(whole_text())
    # Equal texts share a node; texts without words have one for each row.
    node = F.when(text.rlike(r"[^\x20\x09-\x0D]"), F.unhex(F.md5(text))).otherwise(row_key())
    texts = docs.select(node.alias("node"), text.alias("text"))
    signed = stored(texts.mapInArrow(_sign(words), "node binary, bands array<long>, registers array<short>, size long")
                    .dropDuplicates(["node"]))
    pairs, circles = candidate_pairs(signed, similarity)
    once = texts.dropDuplicates(["node"])
    alike = (stored(pairs).join(once, "node")
             .join(once.select(F.col("node").alias("other"), F.col("text").alias("other_text")), "other")
             .where(_overlap(words)("text", "other_text") >= similarity).select("node", "other"))
    if circles.take(1):
        alike = stored(alike)
        alike = alike.unionByName(links_in_circles(circles, alike, once, similarity, words))
    rows = stored(docs.groupBy("doc_id", row_key().alias("row"), node.alias("node")).agg(F.count("*").alias("copies"))
                  .join(connected(alike), "node", "left").withColumn("root", F.coalesce("root", "node")))
    first = F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "row"))
    classes = stored(rows.groupBy("root").agg(first.alias("first"), F.sum("copies").alias("class_size"))
                     .where("class_size > 1"))
    return (rows.join(classes, "root", "left")
            .withColumn("copy", F.explode(F.sequence(F.lit(1).cast("long"), F.col("copies"))))
            .select("doc_id", F.coalesce("first.doc_id", "doc_id").alias("class_id"),
                    F.coalesce("class_size", F.lit(1)).alias("class_size"),
                    ((F.coalesce("first.row", "row") == F.col("row")) & (F.col("copy") == 1)).alias("kept"), "row"))


def drop_near_duplicates(docs: DataFrame, similarity: float = 0.8, words: int = 5) -> DataFrame:
    """``docs`` with one document of each class; fully repeated rows all stay or go."""
    gone = near_duplicates(docs, similarity, words).groupBy("row").agg(F.max("kept").alias("kept")).where("not kept")
    return docs.withColumn("_row", row_key()).join(gone.select(F.col("row").alias("_row")), "_row", "left_anti").drop("_row")
