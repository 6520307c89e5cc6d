"""Connected components of a graph held as a DataFrame of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from streamscore.llm.common import staged


def connected_components(links: DataFrame) -> DataFrame:
    """The smallest node reachable from each linked node: ``node, component``.

    ``links`` has columns ``a`` and ``b`` of one type that can be ordered. Alternates two steps until nothing changes: every node hands its larger
    neighbours, then its smaller ones, to its smallest neighbour. Paths shrink by a constant factor each time, so
    rounds grow with the logarithm of the longest path. Each round is written to the shared folder.
    """
    pairs = staged(links.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                   .distinct(), "links")
    state = None
    while True:
        both = pairs.union(pairs.select("b", "a"))
        low = staged(both.groupBy("a").agg(F.min("b").alias("low"))
                     .select(F.col("a").alias("of"), F.least("a", "low").alias("low")), "component-lows")
        large = (both.where("b > a").join(low, F.col("a") == F.col("of"))
                 .select(F.col("b").alias("a"), F.col("low").alias("b")).distinct())
        large = staged(large, "component-links")
        low = staged(large.groupBy("a").agg(F.min("b").alias("low")).select(F.col("a").alias("of"), "low"), "component-lows")
        ends = F.explode(F.array("a", "b")).alias("a")
        pairs = staged(large.join(low, F.col("a") == F.col("of")).select(ends, F.col("low").alias("b"))
                       .where("a != b").distinct(), "components")
        now = pairs.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == state:
            return pairs.select(F.col("a").alias("node"), F.col("b").alias("component"))
        state = now
