"""Connected components of an undirected graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedlens.session import materialize


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``component``, the smallest node reachable, for every linked node.

    ``links`` has two columns of the same type.  Each round hangs the greater
    neighbours of every node under its smallest one, then does the same for the
    smaller ones, until all components are stars; the number of rounds grows
    with the logarithm of the longest path.  Every round is a written table, so
    lineage stays short and nothing is gathered outside the executors.
    """
    a, b = links.columns
    stars = links.select(F.greatest(a, b).alias("node"), F.least(a, b).alias("root")).where("node <> root").distinct()
    before = None
    while True:
        both = stars.select("node", "root").union(stars.select(F.col("root"), F.col("node"))).toDF("center", "near")
        least = both.groupBy(F.col("center").alias("_c")).agg(F.least(F.min("near"), F.first("center")).alias("least"))
        large = (both.where("near > center").join(least, F.col("center") == F.col("_c"))
                 .select(F.col("near").alias("node"), F.col("least").alias("root")))
        large = large.distinct()
        lowest = large.groupBy(F.col("node").alias("_n")).agg(F.min("root").alias("least"))
        small = (large.join(lowest, F.col("node") == F.col("_n"))
                 .select(F.when(F.col("root") == F.col("least"), F.col("node")).otherwise(F.col("root")).alias("node"),
                         F.col("least").alias("root")).distinct())
        stars = materialize(small, "components")
        now = stars.agg(F.count("*"), F.sum(F.hash("node", "root").cast("long"))).first()
        if now == before:
            return stars.select("node", F.col("root").alias("component"))
        before = now
