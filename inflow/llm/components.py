"""Connected components of links between ids, by alternating star contraction.

Each step sends every neighbour of an id to the smallest one seen around it,
so long chains fold up in a logarithmic number of steps and no component ever
meets in one task. Steps are written to the shared work folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from inflow.llm.frames import staged


def _towards_smallest(links: DataFrame, larger: bool) -> DataFrame:
    """One contraction: of all neighbours (``larger``: link those above the id), or of the smaller ones with the id itself."""
    near = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b"))) if larger else links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    least = near.groupBy("a").agg(F.min("b").alias("least")).select("a", F.least("a", "least").alias("least"))
    joined = near.join(least, "a")
    moved = joined.where("b > a" if larger else "b != least").select(F.col("b").alias("a"), F.col("least").alias("b"))
    if not larger:
        moved = moved.unionByName(least.select("a", F.col("least").alias("b")))
    return moved.where("a != b").distinct()


def connected(links: DataFrame) -> DataFrame:
    """(id, root) for every id in ``links`` (a, b): root is the smallest id of its component. Self-links count as ids without others."""
    given = staged(links.select("a", "b").distinct(), "links")
    ids = given.select(F.explode(F.array("a", "b")).alias("id")).distinct()
    links, before = given.where("a != b"), None
    while True:
        mark = links.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(20,0)"))).first()
        if mark == before or not mark[0]:
            break
        before = mark
        links = staged(_towards_smallest(_towards_smallest(links, True), False), "links")
    return ids.join(links.select(F.col("a").alias("id"), F.col("b").alias("root")), "id", "left").select("id", F.coalesce("root", "id").alias("root"))
