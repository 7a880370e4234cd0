"""Connected components of a graph that is too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from monthpanel.plans.common import materialise


def connected_components(edges: DataFrame) -> DataFrame:
    """The smallest id that each node of ``edges`` (columns ``a``, ``b``) can reach, as ``node`` and ``root``.

    Alternates two star contractions: every node first points its larger and
    then its smaller neighbours at the smallest one, until all edges end in a
    root.  The number of passes grows with the logarithm of the longest chain,
    and each pass is written out, so a lost executor repeats one pass at most.
    """
    spark = edges.sparkSession

    def star(pairs: DataFrame, larger: bool) -> DataFrame:
        if larger:
            pairs = pairs.union(pairs.select("b", "a"))
        low = pairs.groupBy("a").agg(F.min("b").alias("low")).withColumn("low", F.least("a", "low"))
        moved = pairs.join(low, "a")
        if larger:
            out = moved.where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b"))
        else:
            out = moved.select(F.col("b").alias("a"), F.col("low").alias("b")).union(low.select("a", "low"))
        return out.where("a <> b").distinct()

    current = materialise(spark, edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                          .distinct(), "component_edges")
    state = None
    while True:
        mark = current.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if mark == state:
            return current.select(F.col("a").alias("node"), F.col("b").alias("root"))
        state = mark
        current = materialise(spark, star(star(current, True), False), "component_edges")
