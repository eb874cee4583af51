"""Connected components of a graph held as an edge table."""
from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from segmenta.llm.staging import staged


def smallest_reachable(edges: DataFrame) -> DataFrame:
    """For each end of an edge (a, b): ``node`` and ``component``, the smallest node reachable.

    Every round links each node's larger neighbours to its smallest one, then
    its smaller neighbours likewise; trees become stars in a logarithmic number
    of rounds, and the edge count never grows.  Each round is written to the
    shared folder, so a lost executor repeats one round at most.
    """
    edges = edges.where("a <> b").select(F.greatest("a", "b").alias("high"), F.least("a", "b").alias("low")).distinct()
    before = None
    while True:
        both = edges.unionByName(edges.select(F.col("low").alias("high"), F.col("high").alias("low")))
        roots = both.groupBy("high").agg(F.min("low").alias("root")).select(
            F.col("high").alias("node"), F.least("high", "root").alias("root"))
        large = (both.where("low > high").select(F.col("high").alias("node"), F.col("low").alias("far"))
                 .join(staged(roots, "component-roots"), "node").select(F.col("far").alias("high"), F.col("root").alias("low")).distinct())
        large = staged(large, "component-large")
        least = staged(large.groupBy("high").agg(F.min("low").alias("root")), "component-least")
        edges = staged(large.join(least, "high")
                       .select(F.explode(F.array(F.struct("high", F.col("root").alias("low")),
                                                 F.struct(F.col("low").alias("high"), F.col("root").alias("low")))).alias("e"))
                       .select("e.high", "e.low").where("high <> low").distinct(), "component-edges")
        now = edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("high", "low").cast("decimal(38,0)"))).first()
        if now == before:
            break
        before = now
    return edges.select(F.col("high").alias("node"), F.col("low").alias("component")).unionByName(
        edges.select(F.col("low").alias("node"), F.col("low").alias("component")).distinct())
