"""Near-duplicate vectors by NN-descent.

Vectors with one label are compared by cosine.  Work goes in four steps:

1. *Gather.*  Vectors within half the linking angle of a common centre are all
   linked with each other, so a dense group is kept as its centre, its size and its
   radius, and its pairs are never listed.
2. *Neighbour lists.*  Centres are sorted by the sides of random planes on which
   they lie.  Those that end up side by side give each centre its first neighbours.
3. *NN-descent.*  At every centre its neighbours, in both directions, meet and tell
   each other of closer ones.  A list that is full of possible links is doubled.
   This goes on until no list is full of them and an audit, which compares some
   centres with all others, finds that the lists hold the possible links.
4. *Links.*  Each vector is compared with the centres next to its own in double
   precision.  The triangle inequality tells whether it is linked with all or none
   of a group; where it can't, the vector is compared with each member.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from tillwise.llm.components import connected
from tillwise.llm.tables import stored
from tillwise.operators.scoring import global_rank

ORDERS = 6            # sort orders by random planes, 62 planes each
BLOCK = 256           # centres compared side by side in a sort order
NEIGHBOURS = 10       # first length of a neighbour list
MEETING = 48          # neighbours that meet at once; more of them meet in parts
AUDITED = 1000        # centres compared with all others to measure recall
ROUNDING = 0.01       # error of angles between half-precision vectors, in radians
CANDIDATES = "node long, other long, gap float"


@cache
def _planes(order: int, size: int) -> np.ndarray:
    return np.random.default_rng([order, size]).standard_normal((size, 62)).astype(np.float32)


def _prepare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Unit vectors, in double and half precision, with their place in each sort order."""
    bits = 1 << np.arange(61, -1, -1, dtype=np.int64)
    for batch in batches:
        chosen, unit, half, places = [], [], [], []
        for k, values in enumerate(batch.column("embedding").to_pylist()):
            vector = np.array(values, np.float64)  # null becomes nan
            size = np.abs(vector).max(initial=0)
            if 0 < size < np.inf:
                vector = vector / size
                vector /= np.sqrt(vector @ vector)
                chosen.append(k), unit.append(vector.tobytes()), half.append(vector.astype(np.float16).tobytes())
                places.append([int(bits[vector.astype(np.float32) @ _planes(o, len(vector)) > 0].sum()) for o in range(ORDERS)])
        rows = pa.array(chosen, pa.int64())
        yield pa.RecordBatch.from_arrays(
            [batch.column("vec_id").take(rows), batch.column("kind").take(rows), pa.array(unit, pa.binary()),
             pa.array(half, pa.binary()), pa.array(places, pa.list_(pa.int64()))], names=["node", "kind", "unit", "half", "places"])


@F.arrow_udf(DoubleType())
def cosine(one: pa.Array, other: pa.Array) -> pa.Array:
    """Dot product of unit vectors; those of a row are of one length."""
    lengths = [len(v) // 8 for v in one.to_pylist()]
    product = np.frombuffer(b"".join(one.to_pylist())) * np.frombuffer(b"".join(other.to_pylist()))
    return pa.array(np.add.reduceat(product, np.cumsum([0, *lengths[:-1]])) if lengths else [], pa.float64())


def _meetings(batch: pa.RecordBatch) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """Ids, angles to each other, radii and limits of those who meet in each row."""
    listed = batch.column("members")
    ends = listed.offsets.to_numpy() - listed.offsets[0].as_py()
    ids, half, radius, limit = listed.flatten().flatten()
    ids, half, radius, limit = ids.to_numpy(), half.to_pylist(), radius.to_numpy(), limit.to_numpy()
    for a, b in zip(ends[:-1], ends[1:]):
        vectors = np.frombuffer(b"".join(half[a:b]), np.float16).reshape(b - a, -1).astype(np.float32)
        yield ids[a:b], np.arccos(np.clip(vectors @ vectors.T, -1, 1)), radius[a:b], limit[a:b]


def _closer(most: int | None):
    """Pairs that are closer than the first one's limit, at most so many for each."""
    def closer(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [(np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0, np.float32))]
            for ids, gap, radius, limit in _meetings(batch):
                gap = gap - radius[:, None] - radius
                np.fill_diagonal(gap, np.inf)
                near = gap < limit[:, None]
                if most and most < len(ids):
                    near &= gap <= np.partition(gap, most - 1, axis=1)[:, most - 1:most]
                one, other = np.nonzero(near)
                found.append((ids[one], ids[other], gap[one, other].astype(np.float32)))
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(c)) for c in zip(*found)], names=["node", "other", "gap"])
    return closer


def _absorb(angle: float):
    """In each row, vectors that lie within ``angle`` of one that comes before them."""
    def absorb(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            moved, to = [], []
            for ids, apart, _, _ in _meetings(batch):
                near = apart <= angle
                free = near.sum(axis=1) > 1
                for k in np.flatnonzero(free):
                    if free[k]:
                        free[k] = False
                        taken = np.flatnonzero(near[k] & free)
                        free[taken] = False
                        moved += ids[taken].tolist()
                        to += [int(ids[k])] * len(taken)
            yield pa.RecordBatch.from_arrays([pa.array(moved, pa.int64()), pa.array(to, pa.int64())], names=["centre", "new"])
    return absorb


def _members() -> Column:
    return F.collect_list(F.struct("node", "half", "radius", "limit")).alias("members")


def _side_by_side(centres: DataFrame, order: int) -> DataFrame:
    """Blocks of centres that follow each other in a sort order."""
    placed = centres.select("node", "kind", "half", "radius", F.lit(np.inf).alias("limit"), F.col("places")[order].alias("place"))
    ranked = global_rank(placed, [F.col("kind"), F.col("place"), F.col("node")])
    return ranked.groupBy("kind", F.expr(f"_rank div {BLOCK}").alias("block")).agg(_members()).select("members")


def gather(vectors: DataFrame, angle: float) -> DataFrame:
    """Give each vector a centre within half the linking ``angle``, itself if it
    has no other: columns ``centre`` and ``nearness``, the cosine to it."""
    narrow = float(np.cos(angle / 2)) + 1e-9
    units = vectors.select("node", "unit")
    placed = units.withColumns({"centre": F.col("node"), "nearness": F.lit(1.0)})
    for turn in range(ORDERS):
        centres = vectors.join(placed.select(F.col("centre").alias("node")).distinct(), "node").withColumn("radius", F.lit(0.0))
        moved = stored(_side_by_side(centres, turn).mapInArrow(_absorb(angle / 2), "centre long, new long"))
        nearness = cosine("unit", "new_unit")
        closer = (placed.join(moved, "centre")
                  .join(units.select(F.col("node").alias("new"), F.col("unit").alias("new_unit")), "new")
                  .select("node", "new", nearness.alias("new_nearness")).where(F.col("new_nearness") >= narrow))
        placed = stored(placed.join(closer, "node", "left").select(
            "node", "unit", F.coalesce("new", "centre").alias("centre"), F.coalesce("new_nearness", "nearness").alias("nearness")))
        # Go on while dense groups still have many centres.
        if not moved.groupBy("new").count().where(F.col("count") >= 8).take(1):
            break
    return placed


def _merged(lists: DataFrame, found: DataFrame) -> DataFrame:
    """Neighbour lists with what was found, cut to the nearest ones."""
    known = lists.select("node", F.inline("near")).select("node", "other", "gap")
    best = (known.unionByName(found).repartition("node").groupBy("node", "other").agg(F.min("gap").alias("gap"))
            .groupBy("node").agg(F.sort_array(F.collect_list(F.struct("gap", "other"))).alias("all")))
    return lists.join(best, "node", "left").select(
        "node", "room", F.coalesce(F.slice("all", F.lit(1), F.col("room")), "near").alias("near"))


def _audit(centres: DataFrame, angle: float) -> DataFrame:
    """Possible links of some centres, found by comparing them with all others."""
    every = max(1, centres.count() // AUDITED)
    chosen = centres.where(F.pmod(F.xxhash64("node"), F.lit(every)) == 0).select("kind", "node", "half", "radius").toPandas()
    groups = {kind: (g["node"].to_numpy(), np.stack([np.frombuffer(h, np.float16) for h in g["half"]]).astype(np.float32),
                     g["radius"].to_numpy()) for kind, g in chosen.groupby("kind")}

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            frame = batch.to_pandas()
            found = [(np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0, np.float32))]
            for kind, rows in frame.groupby("kind"):
                if kind in groups:
                    ids, vectors, radius = groups[kind]
                    others = np.stack([np.frombuffer(h, np.float16) for h in rows["half"]]).astype(np.float32)
                    gap = np.arccos(np.clip(vectors @ others.T, -1, 1)) - radius[:, None] - rows["radius"].to_numpy()
                    one, other = np.nonzero((gap <= angle) & (ids[:, None] != rows["node"].to_numpy()))
                    found.append((ids[one], rows["node"].to_numpy()[other], gap[one, other].astype(np.float32)))
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(c)) for c in zip(*found)], names=["node", "other", "gap"])
    return centres.select("kind", "node", "half", "radius").mapInArrow(compare, CANDIDATES)


def neighbour_lists(centres: DataFrame, angle: float, recall: float = 0.99) -> DataFrame:
    """(node, other) for centres whose groups may hold links, found by NN-descent."""
    angle += ROUNDING
    lists = centres.select("node", F.lit(NEIGHBOURS).alias("room"), F.expr(
        "cast(array() as array<struct<gap: float, other: long>>)").alias("near"))
    for order in range(ORDERS // 2, ORDERS):
        lists = _merged(lists, _side_by_side(centres, order).mapInArrow(_closer(NEIGHBOURS), CANDIDATES))
    lists, truth = stored(lists), stored(_audit(centres, angle))
    expected = truth.count()
    full = (F.size("near") == F.col("room")) & (F.element_at("near", -1)["gap"] <= angle)
    turn = 0
    while True:
        turn += 1
        lists = lists.withColumn("room", F.when(full, F.col("room") * 2).otherwise(F.col("room")))
        limit = F.when(F.size("near") < F.col("room"), np.inf).otherwise(F.element_at("near", -1)["gap"] - 1e-4)
        guests = centres.join(lists.select("node", limit.alias("limit")), "node").select("node", "half", "radius", "limit")
        links = lists.select("node", F.explode("near.other").alias("host"))
        links = (links.unionByName(links.select(F.col("host").alias("node"), F.col("node").alias("host")))
                 .unionByName(lists.select("node", F.col("node").alias("host"))).distinct())
        parts = links.groupBy("host").agg(F.ceil(F.count("*") / MEETING).alias("parts"))
        met = (links.join(parts, "host").join(guests, "node")
               .groupBy("host", F.pmod(F.xxhash64("node", F.lit(turn)), "parts").alias("part")).agg(_members()))
        found = stored(met.select("members").mapInArrow(_closer(None), CANDIDATES))
        lists = stored(_merged(lists, found))
        known = lists.select("node", F.explode("near.other").alias("other"))
        known = known.unionByName(known.select(F.col("other").alias("node"), F.col("node").alias("other")))
        missed = truth.join(known, ["node", "other"], "left_anti").count() if expected else 0
        if not found.take(1) or (turn > 1 and missed <= (1 - recall) * expected and not lists.where(full).take(1)):
            break
    possible = lists.select("node", F.inline("near")).where(F.col("gap") <= angle).select("node", "other")
    possible = possible.unionByName(truth.select("node", "other"))
    return possible.unionByName(possible.select(F.col("other").alias("node"), F.col("node").alias("other"))).distinct()


def linked_vectors(vectors: DataFrame, threshold: float = 0.93) -> DataFrame:
    """How many vectors each vector is linked with, and its component.

    ``vectors`` has vec_id (long), embedding (array of numbers) and label; other
    columns are ignored.  Two vectors are linked if they have the same label and
    length and a cosine of ``threshold`` or more.  A vector without label, or that is
    null, zero or holds a null or a value that is not finite, is linked with none.

    Returns one row per vec_id: vec_id, n_links, component_id (the smallest vec_id
    that links lead to) and kept (whether that is its own).  Of several rows with
    one vec_id the greatest counts; null is a vec_id that is linked with none and
    kept.  An empty table gives no rows.
    """
    angle = float(np.arccos(threshold))
    known = stored(vectors.groupBy("vec_id").agg(F.max(F.struct("label", "embedding")).alias("row"))
                   .select("vec_id", "row.label", "row.embedding"))
    usable = known.where("vec_id is not null and label is not null and embedding is not null").select(
        F.col("vec_id").cast("long").alias("vec_id"), "embedding",
        F.concat_ws(":", F.size("embedding").cast("string"), F.col("label").cast("string")).alias("kind"))
    units = stored(usable.mapInArrow(_prepare, "node long, kind string, unit binary, half binary, places array<long>"))
    placed = gather(units, angle)
    groups = placed.groupBy("centre").agg(F.count("*").alias("size"), F.min("node").alias("first"),
                                          F.acos(F.least(F.min("nearness"), F.lit(1.0))).alias("radius"))
    centres = stored(units.join(groups.withColumnRenamed("centre", "node"), "node"))
    possible = neighbour_lists(centres, angle)

    there = centres.select(F.col("node").alias("other"), F.col("unit").alias("other_unit"), "size", "first", "radius")
    near = (possible.withColumnRenamed("node", "centre").join(placed.drop("nearness"), "centre").join(there, "other")
            .select("centre", "node", "unit", "other", "size", "first", "radius", cosine("unit", "other_unit").alias("cosine")))
    apart, slack = F.acos(F.greatest(F.least("cosine", F.lit(1.0)), F.lit(-1.0))), F.col("radius") + 1e-7
    near = stored(near.withColumn("linked", F.when(F.col("size") == 1, F.col("cosine") >= threshold)
                                  .when(apart + slack <= angle, True).when(apart - slack > angle, False))
                  .where("linked is null or linked"))
    whole = near.where("linked").select("centre", "node", F.col("size").alias("links"), F.col("first").alias("to"))
    member = placed.select(F.col("centre").alias("other"), F.col("unit").alias("other_unit"))
    single = (near.where("linked is null").select("centre", "node", "unit", "other", "first").join(member, "other")
              .where(cosine("unit", "other_unit") >= threshold)
              .groupBy("centre", "node", F.col("first").alias("to")).agg(F.count("*").alias("links")))
    links = stored(whole.unionByName(single.select(whole.columns)))

    firsts = centres.select(F.col("node").alias("centre"), "first", "size")
    roots = connected(links.join(firsts, "centre").select(F.col("first").alias("node"), F.col("to").alias("other")).distinct())
    counted = (placed.join(firsts, "centre").join(links.groupBy("node").agg(F.sum("links").alias("links")), "node", "left")
               .join(roots.withColumnRenamed("node", "first"), "first", "left")
               .select(F.col("node").alias("vec_id"), (F.col("size") - 1 + F.coalesce("links", F.lit(0))).alias("n_links"),
                       F.coalesce("root", "first").alias("component_id")))
    return known.select("vec_id").join(counted, "vec_id", "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0).cast("long")).alias("n_links"),
        F.coalesce("component_id", "vec_id").alias("component_id"),
        F.coalesce(F.coalesce("component_id", "vec_id") == F.col("vec_id"), F.lit(True)).alias("kept"))
