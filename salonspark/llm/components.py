"""Connected components of a graph of links, without gathering links or components anywhere."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salonspark.llm.samples import saved


def stars(links: DataFrame) -> DataFrame:
    """`node` and `root` (the smallest node it is linked with, over any number of links) for all but the roots.

    `links` has columns `a` and `b`. Rounds of two steps hang each node's neighbours on the smallest of them,
    until all of a component hang on its root; the number of rounds grows with the logarithm of its size.
    """
    links = links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    state = None
    while True:
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("root"))
        links = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("root").alias("b")).distinct()
        least = links.groupBy("a").agg(F.min("b").alias("root"))
        hung = links.join(least, "a").where("b <> root").select(F.col("b").alias("a"), F.col("root").alias("b"))
        links = saved(least.select("a", F.col("root").alias("b")).unionByName(hung).distinct())
        now = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == state:
            return links.select(F.col("a").alias("node"), F.col("b").alias("root"))
        state = now
