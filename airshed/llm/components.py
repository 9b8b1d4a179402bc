"""Connected components of a distributed set of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airshed.llm.text import stored


def connected_components(links: DataFrame) -> DataFrame:
    """Label linked nodes with the smallest node they can reach.

    ``links`` has the columns ``a`` and ``b`` (64-bit ids, any direction,
    repeats and self-links allowed).  Returns ``node`` and ``component`` for
    every linked node but the smallest of each component, which stands for itself.

    Alternates two contractions that keep the components intact: every node
    hands its larger neighbours to its smallest one, then its smaller ones.
    The links shrink to one star per component within a number of steps that
    grows with the logarithm of the largest component.  Nothing is gathered
    but a count and a checksum per step.
    """
    edges = (links.where("a <> b")
             .select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).distinct())
    edges = stored(edges, "links")
    before = None
    while True:
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if state == before or state[0] == 0:
            return edges.select(F.col("u").alias("node"), F.col("v").alias("component"))
        before = state
        both = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        least = both.groupBy("u").agg(F.min("v").alias("m"))
        large = (both.where("v > u").join(least, "u")
                 .select(F.col("v").alias("u"), F.least("m", "u").alias("v")).distinct())
        least = large.groupBy("u").agg(F.min("v").alias("m"))
        small = (large.join(least, "u")
                 .select(F.explode(F.array(F.struct(F.col("u"), F.col("m").alias("v")),
                                           F.struct(F.col("v").alias("u"), F.col("m").alias("v")))).alias("e"))
                 .select("e.u", "e.v").where("u <> v").distinct())
        edges = stored(small, "links")
