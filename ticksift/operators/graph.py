"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ticksift.session import run_dir


def _written(links: DataFrame) -> DataFrame:
    path = f"{run_dir(links.sparkSession, 'links')}/table"
    links.write.parquet(path)
    return links.sparkSession.read.schema(links.schema).parquet(path)


def _digest(links: DataFrame) -> tuple:
    return tuple(links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())


def components(links: DataFrame) -> DataFrame:
    """The smallest node that each linked node can reach: columns ``a`` and ``b``, b < a.

    ``links`` has long columns ``a`` and ``b``, in either order and perhaps
    repeated. Each pass hangs the neighbours of a node under the smallest of
    them, first the larger ones, then the smaller, until only stars are left;
    that takes a number of passes that grows with the logarithm of the longest
    path. The smallest nodes themselves are not listed.
    """
    links = _written(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                     .filter("a <> b").distinct())
    before = _digest(links)
    while before[0]:
        both = links.union(links.select("b", "a"))
        least = both.groupBy("a").agg(F.least("a", F.min("b")).alias("m"))
        large = both.join(least, "a").filter("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        least = large.groupBy("a").agg(F.min("b").alias("m"))
        small = (large.join(least, "a")
                 .select(F.explode(F.array(F.struct("a", "m"), F.struct(F.col("b").alias("a"), "m"))).alias("x"))
                 .select(F.col("x.a").alias("a"), F.col("x.m").alias("b")).filter("a <> b").distinct())
        links = _written(small)
        after = _digest(links)
        if after == before:
            break
        before = after
    return links
