"""Running totals over tables of any size, without one task seeing a whole key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

BUCKETS = 1024


def running_total(rows: DataFrame, key: str, value: str, order: Sequence[str], name: str,
                  buckets: int = BUCKETS) -> DataFrame:
    """Add ``name``: the sum of ``value`` over the rows before this one in its ``key``.

    The order is a fixed shuffle: rows are dealt by a hash of ``order`` into
    buckets, and sorted by ``order`` inside a bucket, so reruns agree.  Only the
    sums of the buckets are totalled across a key; the rows of a hot key stay
    spread over ``buckets`` groups.  Rows alike in all of ``order`` are taken in
    any sequence, a null key is a key like others, and a null value counts 0.
    """
    value_or_0 = F.coalesce(F.col(value), F.lit(0)).cast("long")
    dealt = rows.withColumn("_bucket", F.pmod(F.xxhash64(*order), F.lit(buckets)).cast("int"))
    before = Window.rowsBetween(Window.unboundedPreceding, -1)
    starts = (dealt.groupBy(F.col(key).alias("_key"), F.col("_bucket").alias("_of"))
              .agg(F.sum(value_or_0).alias("_sum"))
              .select("_key", "_of", F.coalesce(
                  F.sum("_sum").over(before.partitionBy("_key").orderBy("_of")), F.lit(0)).alias("_start")))
    inside = before.partitionBy(key, "_bucket").orderBy(*order)
    return (dealt.withColumn("_inside", F.coalesce(F.sum(value_or_0).over(inside), F.lit(0)))
            .join(starts, F.col(key).eqNullSafe(F.col("_key")) & (F.col("_bucket") == F.col("_of")))
            .withColumn(name, F.col("_start") + F.col("_inside"))
            .drop("_key", "_of", "_start", "_inside", "_bucket"))
