"""Connected components of a graph of links, without collecting nodes or links.

Alternates two steps until the links no longer change (Kiveris et al., "Connected Components in
MapReduce and Beyond", 2014).  Every node finds the smallest node among its neighbours and itself;
then all larger neighbours (first step), or all smaller ones and the node itself (second step), are
linked to that smallest node.  What remains are stars around the smallest node of each component.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ticketscope.llm.frames import attach, stored


def _star(links: DataFrame, larger: bool) -> DataFrame:
    """One step over links (a, b) with a > b."""
    turned = links.select(F.col("b").alias("a"), F.col("a").alias("b"))
    around = links.unionByName(turned) if larger else links
    least = stored(around.groupBy("a").agg(F.min("b").alias("least"), F.count(F.lit(1)).alias("n")), "star")
    found = attach(around, least, "a", "n", ["b"]).withColumn("least", F.least("a", "least"))
    moved = found.where("b > a") if larger else found
    moved = moved.select(F.col("b").alias("a"), F.col("least").alias("b"))
    if not larger:
        moved = moved.unionByName(found.select("a", F.col("least").alias("b")))
    return moved.where("a > b").distinct()


def _summary(links: DataFrame) -> tuple:
    return tuple(links.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())


def components(links: DataFrame) -> DataFrame:
    """(a, b) for each node `a` that is linked to a smaller node; `b` is the smallest it can reach.

    `links` has two columns `a` and `b` of one comparable type, in any order and repeated or not.
    """
    links = stored(
        links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a > b").distinct(), "links"
    )
    before, now = None, _summary(links)
    while now != before and now[0]:
        links = stored(_star(stored(_star(links, larger=True), "links"), larger=False), "links")
        before, now = now, _summary(links)
    return links
