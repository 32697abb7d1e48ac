"""Connected components of a graph given by its edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from broadsheet.llm.storage import stored


def connected_components(edges: DataFrame) -> DataFrame:
    """(``id``, ``component``) for every end of an edge (``a``, ``b``); a component's smallest id names it.

    Alternates two steps until nothing changes: each node links its larger neighbours, then
    its smaller ones and itself, to the smallest node it knows. Paths shorten to stars in a
    number of rounds that grows with the logarithm of the graph. Both are minima and joins,
    so no node's neighbours are gathered in one place.
    """
    now, before = edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).filter("a > b").distinct(), None
    now = stored(now, "edges")
    while True:
        state = now.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before or not state[0]:
            break
        before = state
        both = now.unionByName(now.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        larger = both.join(least, "a").filter("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        least = larger.groupBy("a").agg(F.min("b").alias("m"))
        smaller = larger.join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b"))
        now = stored(smaller.unionByName(least.select("a", F.col("m").alias("b"))).filter("a > b").distinct(), "edges")
    stars = now.groupBy("a").agg(F.min("b").alias("component"))
    return (stars.select(F.col("a").alias("id"), "component")
            .unionByName(stars.select(F.col("component").alias("id"), "component").distinct()))
