"""Places of rows in a total order, without sorting the table in one task."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedlens.session import materialize


def numbered(rows: DataFrame, key: str) -> DataFrame:
    """Add ``number``, the 0-based place of each row in the order of its unique ``key``.

    Rows are dealt to ranges of keys and counted inside their range; only the
    sizes of the ranges are added up in one task.
    """
    ranges = materialize(rows.repartitionByRange(key).withColumn("range", F.spark_partition_id()), "ranges")
    earlier = Window.orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    starts = (ranges.groupBy("range").agg(F.count(F.lit(1)).alias("size"))
              .select("range", F.coalesce(F.sum("size").over(earlier), F.lit(0)).alias("start")))
    inside = F.row_number().over(Window.partitionBy("range").orderBy(key)) - 1
    return (ranges.withColumn("inside", inside).join(F.broadcast(starts), "range")
            .withColumn("number", F.col("start") + F.col("inside")).drop("range", "start", "inside"))


def ranked(rows: DataFrame, group: str, order: list[Column], name: str) -> DataFrame:
    """Add ``name``, the 1-based place of each row among those of its ``group``, by a unique ``order``.

    Rows are dealt to ranges of group and order, so a large group spreads over
    several tasks.  A range can only go on with one group of the range before, so
    the places at which ranges start are fewer than the ranges and can be broadcast.
    """
    ranges = materialize(rows.repartitionByRange(group, *order).withColumn("range", F.spark_partition_id()), "ranges")
    earlier = Window.partitionBy(group).orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    starts = (ranges.groupBy(group, "range").agg(F.count(F.lit(1)).alias("size"))
              .select(group, "range", F.sum("size").over(earlier).alias("start")).where("start is not null"))
    inside = F.row_number().over(Window.partitionBy(group, "range").orderBy(*order))
    return (ranges.withColumn("inside", inside).join(F.broadcast(starts), [group, "range"], "left")
            .withColumn(name, (F.col("inside") + F.coalesce("start", F.lit(0))).cast("int")).drop("range", "start", "inside"))
