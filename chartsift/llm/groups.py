"""Connected components of a link table, computed by joins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chartsift.session import keep


def components(links: DataFrame) -> DataFrame:
    """``node``, ``component`` (the component's smallest node) for every node of ``links`` (``a``, ``b``).

    Alternates two star operations: every node hands its larger neighbours,
    then its smaller ones, over to its smallest neighbour. The links shrink to
    one star for each component after a number of turns that grows with the
    logarithm of the longest path. Each turn is written to the shared
    checkpoint folder, so lineage stays short and lost executors cost one turn.
    """
    larger = F.greatest("a", "b").alias("a")
    smaller = F.least("a", "b").alias("b")
    links = keep(links.select(larger, smaller).distinct())
    nodes = keep(links.select(F.explode(F.array("a", "b")).alias("node")).distinct())
    links = links.where("a > b")
    before = None
    while True:
        both = links.union(links.select("b", "a"))
        least = both.groupBy("a").agg(F.least(F.min("b"), "a").alias("least"))
        links = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b")).distinct()
        least = links.groupBy("a").agg(F.min("b").alias("least"))
        handed = links.join(least, "a").where("b > least").select(F.col("b").alias("a"), F.col("least").alias("b"))
        links = keep(least.select("a", F.col("least").alias("b")).union(handed).where("a > b").distinct())
        now = links.agg(F.count("a"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before:
            break
        before = now
    return nodes.join(links, nodes.node == links.a, "left").select("node", F.coalesce("b", "node").alias("component"))
