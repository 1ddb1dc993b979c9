"""Connected components of links between 64-bit keys."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carestar.llm.tables import stored


def _state(links: DataFrame) -> tuple:
    return tuple(links.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())


def components(links: DataFrame) -> DataFrame:
    """The smallest key that each linked key reaches: columns ``key`` and ``root``.

    ``links`` has long columns ``a`` and ``b``.  Two steps alternate until
    nothing changes: every key links its larger neighbours to its smallest one,
    then its smaller neighbours and itself.  Paths shrink by half or more each
    time, rows never outnumber the links, and no component meets in one task.
    Keys without a link to another key are absent.
    """
    links = stored(links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(),
                   "links")
    before = None
    while (now := _state(links)) != before:
        before = now
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        large = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        smallest = large.groupBy("a").agg(F.min("b").alias("m"))
        small = (large.join(smallest, "a").where("b <> m").select(F.col("b").alias("a"), F.col("m").alias("b"))
                 .unionByName(smallest.select("a", F.col("m").alias("b"))))
        links = stored(small.distinct(), "links")
    return links.select(F.col("a").alias("key"), F.col("b").alias("root")).unionByName(
        links.select(F.col("b").alias("key"), F.col("b").alias("root")).distinct())
