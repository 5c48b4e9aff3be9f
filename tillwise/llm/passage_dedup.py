"""Removal of repeated passages by bucket-pointer refinement.

A byte goes if it lies in a passage of ``length`` bytes that also starts
anywhere else in the corpus.  Sorting the suffixes at every byte would move many
times the corpus, so suffixes are first sampled by content: of the q-grams in
each window of ``length`` bytes the one with the smallest hash is its anchor.
Equal windows have equal anchors, at the same place.  On one side of its anchor
at least, a window holds half of its other bytes.  So windows can only repeat
where the anchor occurs again with the same bytes on that side; all others drop
out before any text is moved.  The rest is put in buckets by q-gram.

* Anchors whose whole surroundings agree settle each other at once.
* The rest is refined inside its bucket: every position starts with the bucket
  number of its first bytes; positions are then sorted on the pair of their own
  number and the number one length further on, which doubles the length that a
  number stands for.  Positions alone in a bucket drop out; what is left at full
  length repeats.
* Very large buckets are not gathered: their windows are counted by hash.

Windows of one anchor start less than ``length`` apart, so the first and last
repeated one say which bytes are covered.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwise.llm.shingles import ODD, mixed, rolling_sums
from tillwise.llm.tables import row_key, stored

GRAM = 50
PIECE_BYTES = 1_000_000   # positions inside a piece fit 24 bits
LARGE_BUCKET = 20_000     # distinct surroundings
PLACE = np.uint64((1 << 24) - 1)
ODD_BIT = np.uint64(1)    # keeps a hash from being 0


def _pieces(texts: list[bytes], length: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """The texts in pieces of about a megabyte: bytes, and text number and offset of
    each part.  Parts of a longer text overlap, so that each window is in one."""
    parts: list[tuple[int, int, bytes]] = []
    size = 0

    def joined():
        data = np.frombuffer(b"".join(part for _, _, part in parts), np.uint8)
        return data, np.array([(k, begin, len(part)) for k, begin, part in parts])

    for k, text in enumerate(texts):
        for begin in range(0, max(len(text) - length + 1, 0), PIECE_BYTES):
            parts.append((k, begin, text[begin:begin + PIECE_BYTES + length - 1]))
            size += len(parts[-1][2])
            if size >= PIECE_BYTES:
                yield joined()
                parts, size = [], 0
    if parts:
        yield joined()


def _smallest(values: np.ndarray, width: int) -> np.ndarray:
    """Minimum of every run of ``width`` values."""
    count = len(values)
    padded = np.full(-(-count // width) * width, np.iinfo(np.uint64).max, np.uint64)
    padded[:count] = values
    blocks = padded.reshape(-1, width)
    ahead = np.minimum.accumulate(blocks, axis=1).ravel()
    behind = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    return np.minimum(behind[:count - width + 1], ahead[width - 1:count])


def _short(hashes: np.ndarray) -> np.ndarray:
    """The lower 32 bits."""
    return hashes.astype(np.uint32).view(np.int32)


def anchors(texts: list[bytes], length: int) -> Iterator[tuple[np.ndarray, ...]]:
    """Text number, first and last window start, q-gram hash and hash of the
    surroundings of every anchor, then hashes of the anchor with half a window on
    its left and on its right; 0 where no window reaches that far.  The q-gram and
    its sides are told apart together, so that 32 bits of each are enough."""
    half = (length - GRAM + 1) // 2
    for data, parts in _pieces(texts, length):
        sums, factors = rolling_sums(data)
        grams = mixed((sums[GRAM:] - sums[:-GRAM]) * factors[:-GRAM])
        best = _smallest(grams & ~PLACE | np.arange(len(grams), dtype=np.uint64), length - GRAM + 1)
        anchor = (best & PLACE).astype(np.int64)
        ends = np.cumsum(parts[:, 2])
        inside = np.zeros(len(anchor) + 1, dtype=np.int64)
        np.add.at(inside, np.concatenate([[0], ends[:-1]]), 1)
        np.add.at(inside, ends - length + 1, -1)
        start = np.flatnonzero(np.cumsum(inside)[:-1] > 0)
        part = np.searchsorted(ends, start, side="right")
        new = np.concatenate([[True], (np.diff(anchor[start]) != 0) | (np.diff(part) != 0)])
        first = start[new]
        last = start[np.append(np.flatnonzero(new)[1:] - 1, len(start) - 1)]
        part, anchor = part[new], anchor[start][new]
        around = mixed((sums[last + length] - sums[first]) * factors[first])
        around = mixed(around + ((anchor - first) * 1024 + last - first).astype(np.uint64))
        before, after = anchor - half, anchor + GRAM + half
        left = np.where(before >= first, mixed((sums[anchor + GRAM] - sums[before]) * factors[before]) | ODD_BIT, 0)
        right_end = np.minimum(after, len(data))
        right = np.where(after <= last + length, mixed((sums[right_end] - sums[anchor]) * factors[anchor] + ODD) | ODD_BIT, 0)
        shift = parts[part, 1] - (ends - parts[:, 2])[part]
        yield parts[part, 0], first + shift, last + shift, _short(grams[anchor]), around.view(np.int64), _short(left), _short(right)


def repeated_windows(surroundings: list[bytes], length: int) -> tuple[np.ndarray, np.ndarray]:
    """(number, place) of all windows of ``length`` bytes that occur at least twice."""
    data = np.frombuffer(b"".join(surroundings), np.uint8)
    ends = np.cumsum([len(x) for x in surroundings])
    sums, factors = rolling_sums(data)
    place = np.arange(len(data) - GRAM + 1)
    owner = np.searchsorted(ends, np.arange(len(data)), side="right")
    room = ends[owner] - np.arange(len(data))
    key = mixed((sums[GRAM:] - sums[:-GRAM]) * factors[:-GRAM])
    place, size = place[room[place] >= GRAM], GRAM
    key = key[place]
    while True:
        _, bucket, times = np.unique(key, return_inverse=True, return_counts=True)
        place, bucket = place[times[bucket] > 1], bucket[times[bucket] > 1]
        if size == length or not len(place):
            return owner[place], place - (ends[owner[place]] - np.array([len(x) for x in surroundings])[owner[place]])
        number = np.full(len(data), -1, np.int64)
        number[place] = bucket
        step = min(size, length - size)  # the last step may overlap
        place = place[room[place] >= size + step]
        place = place[number[place + step] >= 0]
        key = number[place].astype(np.uint64) << np.uint64(32) | number[place + step].astype(np.uint64)
        size += step


def _find_anchors(length: int):
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [(text or "").encode() for text in batch.column("text").to_pylist()]
            for text, first, last, *hashes in anchors(texts, length):
                yield pa.RecordBatch.from_arrays(
                    [batch.column("node").take(pa.array(text)), pa.array(first), pa.array((last - first).astype(np.int32)),
                     *(pa.array(x) for x in hashes)],
                    names=["node", "first", "more", "gram", "around", "left", "right"])
    return find


SURROUNDINGS = "gram int, node binary, first long, bytes binary"


def _cut_surroundings(length: int):
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for node, text, wanted in zip(*(batch.column(c).to_pylist() for c in ("node", "text", "wanted"))):
                data = (text or "").encode()
                rows += [{"gram": w["gram"], "node": node, "first": w["first"],
                          "bytes": data[w["first"]:w["first"] + w["more"] + length]} for w in wanted]
            yield pa.RecordBatch.from_pylist(rows, schema=pa.schema(
                [("gram", pa.int32()), ("node", pa.binary()), ("first", pa.int64()), ("bytes", pa.binary())]))
    return cut


def _refine(length: int):
    def spans(rows: pa.Table) -> pa.RecordBatch:
        owner, place = repeated_windows(rows.column("bytes").to_pylist(), length)
        new = np.flatnonzero(np.concatenate([[True], owner[1:] != owner[:-1]])[:len(owner)])
        last = np.append(new[1:] - 1, len(owner) - 1)[:len(new)]
        first = rows.column("first").to_numpy()[owner[new]]
        return pa.RecordBatch.from_arrays(
            [rows.column("node").take(pa.array(owner[new])).combine_chunks(), pa.array(first + place[new]),
             pa.array(first + place[last] + length)], names=["node", "start", "end"])

    def refine(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Works on whole buckets, about a megabyte at a time."""
        held: list[pa.RecordBatch] = []
        for batch in batches:
            for begin in range(0, batch.num_rows, 2000):
                part = batch.slice(begin, 2000)
                gram = part.column("gram").to_numpy()
                if held and sum(x.nbytes for x in held) > PIECE_BYTES:
                    # A bucket may go on in this part: close up to its last start.
                    starts = np.flatnonzero(np.concatenate([[gram[0] != held[-1].column("gram")[-1].as_py()], gram[1:] != gram[:-1]]))
                    if len(starts):
                        yield spans(pa.Table.from_batches([*held, part.slice(0, starts[-1])]))
                        held, part = [], part.slice(starts[-1])
                held.append(part)
        if held:
            yield spans(pa.Table.from_batches(held))
    return refine


def _hash_windows(length: int):
    def windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k, data in enumerate(batch.column("bytes").to_pylist()):
                sums, factors = rolling_sums(np.frombuffer(data, np.uint8))
                found = mixed((sums[length:] - sums[:-length]) * factors[:len(data) - length + 1])
                size = len(found)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(size, batch.column("gram")[k].as_py(), np.int32)), pa.array(found.view(np.int64)),
                     pa.array([batch.column("node")[k].as_py()] * size, pa.binary()),
                     pa.array(np.full(size, batch.column("first")[k].as_py())), pa.array(np.arange(size))],
                    names=["gram", "window", "node", "first", "place"])
    return windows


def _without(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Take the covered bytes out of each text."""
    for batch in batches:
        rows = []
        for doc_id, text, spans in zip(*(batch.column(c).to_pylist() for c in ("doc_id", "text", "spans"))):
            data, kept, at, runs = (text or "").encode(), [], 0, 0
            reach = -1
            for start, end in sorted((s["start"], s["end"]) for s in spans or ()):
                if start > reach:
                    runs += 1
                    kept.append(data[at:start])
                reach = at = max(reach, end)
            kept = b"".join([*kept, data[at:]])
            rows.append({"doc_id": doc_id, "n_bytes": len(data), "n_removed": len(data) - len(kept), "n_spans": runs,
                         "kept": kept, "kept_sha256": hashlib.sha256(kept).hexdigest(), "kept_text": kept.decode(errors="ignore")})
        yield pa.RecordBatch.from_pylist(rows, schema=pa.schema(
            [("doc_id", pa.int64()), ("n_bytes", pa.int64()), ("n_removed", pa.int64()), ("n_spans", pa.int64()),
             ("kept", pa.binary()), ("kept_sha256", pa.string()), ("kept_text", pa.string())]))


def remove_passages(docs: DataFrame, length: int = 400, large_bucket: int = LARGE_BUCKET) -> DataFrame:
    """One row per document: doc_id, n_bytes, n_removed, n_spans, kept, kept_sha256, kept_text.

    ``kept`` holds the remaining UTF-8 bytes, ``kept_text`` the whole characters
    among them; ``n_spans`` counts the maximal runs taken out.  Passages never cross documents; a fully repeated row counts as
    another place.  Null and short texts lose nothing; an empty table gives no
    rows.  ``length`` must be from ``GRAM`` to 1000.
    """
    node = row_key()
    # Read twice below with the same columns in one query, so Spark shuffles the texts once.
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text", node.alias("node")).repartition("node")
    found = stored(docs.select(node.alias("node"), "text").mapInArrow(
        _find_anchors(length), "node binary, first long, more int, gram int, around long, left int, right int"))

    # One row for all anchors with equal surroundings, so that copies count once from here on.
    alike = found.groupBy("gram", "around").agg(
        F.count("*").alias("times"), F.min(F.struct("node", "first", "more", "left", "right")).alias("one"))
    # Side 0 stands for the whole surroundings where they repeat.  With these among the sides, both
    # readings below need the same columns, so Spark shuffles the anchors once and none are stored.
    whole = F.when(F.col("times") > 1, 0)
    sides = (alike.select("gram", "around", "one.node", "one.first", "one.more", F.explode(F.array(
                 F.expr("nullif(one.left, 0)"), F.expr("nullif(one.right, 0)"), whole)).alias("side"))
             .where("side is not null").withColumn("around", F.expr("if(side = 0, around, null)")))
    again = sides.groupBy("gram", "side").agg(F.count("*").alias("n")).where("n > 1 or side = 0").drop("n")
    repeated = stored(sides.join(again, ["gram", "side"]))
    # A result of its own, so that Spark can split this join where one passage is very common.
    settled = stored(found.join(repeated.where("side = 0").select("gram", "around"), ["gram", "around"])
                     .select("node", F.col("first").alias("start"), (F.col("first") + F.col("more") + length).alias("end")))
    open_anchors = repeated.where("side <> 0").select("gram", "node", "first", "more").distinct()
    buckets = stored(open_anchors.groupBy("gram").agg(F.count("*").alias("kinds")))

    def surroundings(chosen: DataFrame) -> DataFrame:
        wanted = (open_anchors.join(chosen, "gram").groupBy("node")
                  .agg(F.collect_list(F.struct("gram", "first", "more")).alias("wanted")))
        return texts.join(wanted, "node").mapInArrow(_cut_surroundings(length), SURROUNDINGS)

    refined = (surroundings(buckets.where(F.col("kinds") <= large_bucket).select("gram"))
               .repartition("gram").sortWithinPartitions("gram")
               .mapInArrow(_refine(length), "node binary, start long, end long"))
    spans = settled.unionByName(refined)
    large = buckets.where(F.col("kinds") > large_bucket).select("gram")
    if large.take(1):
        windows = stored(surroundings(large).mapInArrow(
            _hash_windows(length), "gram int, window long, node binary, first long, place long"))
        twice = stored(windows.groupBy("gram", "window").agg(F.count("*").alias("n")).where("n > 1").drop("n"))
        spans = spans.unionByName(
            windows.join(twice, ["gram", "window"]).groupBy("node", "first")
            .agg(F.min("place").alias("low"), F.max("place").alias("high"))
            .select("node", (F.col("first") + F.col("low")).alias("start"), (F.col("first") + F.col("high") + length).alias("end")))
    listed = spans.groupBy("node").agg(F.collect_list(F.struct("start", "end")).alias("spans"))
    return texts.join(listed, "node", "left").select("doc_id", "text", "spans").mapInArrow(
        _without, "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary, kept_sha256 string, kept_text string")
