"""Batches of similar-length documents with the least padding.

The lengths of all documents are counted; dynamic programming over that
histogram picks the bucket boundaries for which padding every document to its
bucket's longest length wastes the fewest tokens.  Inside a bucket, documents
are grouped into batches that stay within a token budget.  Distinct lengths
grow at most with the square root of the corpus, so the histogram is small.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwise.llm.tables import number_rows, stored, whole_text


def words_and_end(text: Column) -> Column:
    """Default length of a document: its words plus one end-of-document token."""
    return F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")).cast("long") + 1


def best_boundaries(lengths: np.ndarray, counts: np.ndarray, buckets: int) -> list[int]:
    """Longest length of each bucket, rising, minimising the padded total.

    The best start of the last bucket never moves left as the end moves right,
    so each layer is solved by halving: O(buckets * n * log n).
    """
    n = len(lengths)
    if n == 0:
        return []
    rows = np.concatenate([[0], np.cumsum(counts)]).astype(np.float64)
    cost = lengths * rows[1:]
    starts = [np.zeros(n, dtype=np.int64)]
    for _ in range(min(buckets, n) - 1):
        new, start = np.empty(n), np.zeros(n, dtype=np.int64)
        work = [(0, n - 1, 0, n - 1)]
        while work:
            low, high, first, last = work.pop()
            if low > high:
                continue
            middle = (low + high) // 2
            begin = np.arange(first, min(middle, last) + 1)
            total = np.where(begin > 0, cost[begin - 1], 0) + lengths[middle] * (rows[middle + 1] - rows[begin])
            best = int(np.argmin(total))
            new[middle], start[middle] = total[best], begin[best]
            work += [(low, middle - 1, first, begin[best]), (middle + 1, high, begin[best], last)]
        cost = new
        starts.append(start)
    ends, end = [], n - 1
    for start in reversed(starts):
        ends.append(int(lengths[end]))
        end = int(start[end]) - 1
        if end < 0:
            break
    return ends[::-1]


def pack_documents(docs: DataFrame, buckets: int = 16, token_budget: int = 65_536,
                   length=words_and_end) -> DataFrame:
    """One row per document: doc_id, n_tokens, bucket, padded_to, batch, place.

    ``batch`` numbers a bucket's batches and ``place`` a batch's documents, both
    from 0.  A document longer than the budget is a batch by itself, whole.
    Null text has length 1, its end token.  An empty table gives no rows.
    """
    rows = stored(docs.select("doc_id", length(whole_text()).alias("n_tokens")))
    histogram = rows.groupBy("n_tokens").agg(F.count("*").alias("n")).orderBy("n_tokens").collect()
    ends = best_boundaries(np.array([r["n_tokens"] for r in histogram], dtype=np.int64),
                           np.array([r["n"] for r in histogram], dtype=np.int64), buckets)
    bucket = sum(((F.col("n_tokens") > end).cast("int") for end in ends[:-1]), F.lit(0))
    padded = F.element_at(F.array(*[F.lit(end).cast("long") for end in ends or [1]]), F.col("bucket") + 1)
    numbered = number_rows(stored(rows.withColumn("bucket", bucket)), "bucket", ["doc_id", "n_tokens"], "_rank")
    per_batch = F.greatest(F.lit(1), F.floor(F.lit(token_budget) / F.col("padded_to")))
    return (numbered.withColumn("padded_to", padded).withColumn("_size", per_batch)
            .select("doc_id", "n_tokens", "bucket", "padded_to",
                    F.floor(F.col("_rank") / F.col("_size")).alias("batch"),
                    (F.col("_rank") % F.col("_size")).alias("place")))
