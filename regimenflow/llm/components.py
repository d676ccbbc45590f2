"""Connected components of a graph that is too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from regimenflow.llm.storage import saved


def _to_least(links: DataFrame) -> DataFrame:
    """Per node ``a``, link its neighbours ``b`` and itself to the least of them."""
    least = links.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least"))
    return links.join(least, "a")


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``component`` (the least node reachable) of every linked node.

    ``links`` has the long columns ``a`` and ``b``. Each round first links
    every node's larger neighbours, then its smaller ones, to the least node
    known near it, until every node hangs on its component's least node. A
    component of diameter d takes about log(d) rounds. Each round is saved, so
    lineage stays short. An empty table gives an empty result.
    """
    links = saved(links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                  .distinct(), "links")
    state = None
    while True:
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        large = (_to_least(both).where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b"))
                 .distinct())
        near = _to_least(large)
        small = (near.select(F.inline(F.array(F.struct(F.col("b").alias("a"), F.col("least").alias("b")),
                                              F.struct(F.col("a"), F.col("least").alias("b")))))
                 .where("a <> b").distinct())
        links = saved(small, "links")
        now = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == state:
            return links.select(F.col("a").alias("node"), F.col("b").alias("component"))
        state = now
