"""Shards of nearly equal bytes that never separate equal texts.

Equal texts form one atomic group.  Groups are ordered by size, largest first,
so the whole order is described by how many groups have each size.  On that
histogram the smallest capacity that lets contiguous runs of groups fit the
shards is found by binary search with a greedy check, and the groups are cut
there.  Distinct sizes number at most about the square root of twice the total
bytes, so the histogram stays small while the groups stay on the executors.
"""

from __future__ import annotations

from bisect import bisect_right
from itertools import accumulate

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwise.llm.tables import number_rows, stored, whole_text

ROW_OVERHEAD_BYTES = 16


def smallest_capacity_cuts(histogram: list[tuple[int, int]], shards: int) -> list[tuple[int, int]]:
    """Where shards 1, 2, ... begin, as (group size, rank among groups of that size).

    ``histogram`` lists (size, number of groups) by falling size.  Each shard is
    filled up to the smallest capacity that still fits all remaining groups
    into the remaining shards, so an oversized group does not starve the rest.
    """
    sizes = [size for size, _ in histogram]
    ends = list(accumulate(size * count for size, count in histogram))
    starts = [0, *ends[:-1]]
    total = ends[-1] if ends else 0

    def fill(begin: int, capacity: int) -> int:
        """Bytes placed once one more shard has taken all groups that fit."""
        k = bisect_right(ends, begin + capacity)
        if k == len(ends):
            return total
        return starts[k] + (begin + capacity - starts[k]) // sizes[k] * sizes[k]

    def fits(begin: int, capacity: int, left: int) -> bool:
        for _ in range(left):
            begin = fill(begin, capacity)
        return begin >= total

    cuts, placed = [], 0
    for left in range(shards, 1, -1):
        if placed < total:
            largest = sizes[bisect_right(ends, placed)]
            low, high = max(largest, -(-(total - placed) // left)), total - placed
            while low < high:
                middle = (low + high) // 2
                low, high = (low, middle) if fits(placed, middle, left) else (middle + 1, high)
            placed = fill(placed, low)
        if placed >= total:
            cuts.append((-1, 0))
        else:
            k = bisect_right(ends, placed)
            cuts.append((sizes[k], (placed - starts[k]) // sizes[k]))
    return cuts


def shard_documents(docs: DataFrame, shards: int = 40) -> DataFrame:
    """One row per document: doc_id, size, text_crc32, shard, slot.

    ``size`` is the text's UTF-8 bytes plus a fixed row overhead; null text is
    empty text.  ``slot`` numbers a shard's rows from 0 without gaps.  Repeated
    rows each get a slot; an empty table gives an empty result.
    """
    text = whole_text()
    rows = stored(docs.select(
        "doc_id", (F.octet_length(text) + ROW_OVERHEAD_BYTES).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"), F.unhex(F.sha2(text, 256)).alias("content")))
    groups = stored(rows.groupBy("content").agg(F.sum("size").alias("group_bytes")))
    histogram = [(r["group_bytes"], r["groups"]) for r in
                 groups.groupBy("group_bytes").agg(F.count("*").alias("groups"))
                 .orderBy(F.desc("group_bytes")).collect()]
    cuts = smallest_capacity_cuts(histogram, shards)

    # Only sizes with a cut inside them need their groups numbered.
    divided = F.col("group_bytes").isin(sorted({size for size, rank in cuts if rank > 0}))
    ranked = number_rows(stored(groups.where(divided)), "group_bytes", ["content"], "rank")
    ranked = ranked.unionByName(groups.where(~divided).withColumn("rank", F.lit(0).cast("long")))
    shard = F.lit(0)
    for size, rank in cuts:
        passed = (F.col("group_bytes") < size) | ((F.col("group_bytes") == size) & (F.col("rank") >= rank))
        shard = shard + passed.cast("int")
    placed = stored(ranked.select("content", shard.alias("shard")))
    numbered = number_rows(stored(rows.join(placed, "content")), "shard", ["doc_id", "content"], "slot")
    return numbered.select("doc_id", "size", "text_crc32", "shard", "slot")
