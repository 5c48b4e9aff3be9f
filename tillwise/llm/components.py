"""Connected components of a graph given as links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwise.llm.tables import stored


def connected(links: DataFrame) -> DataFrame:
    """(node, root) for every node that occurs in ``links`` (node, other) and is
    not its component's smallest; ``root`` is that smallest node.

    In turn, every node passes its smallest neighbour to its larger neighbours,
    then to its smaller ones.  Links only ever move towards the smallest node,
    so their number never grows, and few turns are needed.
    """
    links = stored(links.select(F.greatest("node", "other").alias("node"), F.least("node", "other").alias("other"))
                   .where("node <> other").distinct())
    while True:
        both = links.unionByName(links.select(F.col("other").alias("node"), F.col("node").alias("other")))
        smallest = both.groupBy("node").agg(F.least(F.min("other"), F.first("node")).alias("least"))
        larger = stored(both.where("other > node").join(smallest, "node")
                        .select(F.col("other").alias("node"), F.col("least").alias("other")).distinct())
        smallest = larger.groupBy("node").agg(F.min("other").alias("least"))
        moved = (larger.join(smallest, "node").where("other <> least")
                 .select(F.col("other").alias("node"), F.col("least").alias("other")))
        new = stored(smallest.select("node", F.col("least").alias("other")).unionByName(moved).distinct())
        # Done once every node has one link and no root has a link of its own.
        single = new.count() == new.select("node").distinct().count()
        if single and not new.join(new.select(F.col("node").alias("other")), "other").take(1):
            return new.withColumnRenamed("other", "root")
        links = new
