"""Exactly-once ingestion and keyed upserts from streams.

Ingestion keeps no per-key state in the stream: the target table itself is
the record of what was ingested.  Each micro-batch is de-duplicated, anti-
joined with the table's rows of the same span of time (copies are identical
rows, so they share their time; days are pruned as partitions, and the rest by
the statistics of the Parquet files), and written into ``day=<d>/batch_id=<n>`` partitions
with dynamic overwrite.  A retried batch replaces only its own partitions,
and its earlier attempt is excluded from the anti join, so restarts neither
lose nor repeat rows.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from feedlens.functions.columns import parse_duration, utc_day
from feedlens.operators import readings as readings_ops
from feedlens.operators import trends
from feedlens.sources.tables import POSTS
from feedlens.streaming.runner import write_batch

ARRIVED_POSTS = T.StructType([*POSTS.fields, T.StructField("watermark", T.TimestampType())])


def _table_schema(schema: T.StructType) -> T.StructType:
    return T.StructType(list(schema.fields) + [T.StructField("day", T.DateType()),
                                               T.StructField("batch_id", T.LongType())])


def create_table(spark: SparkSession, table: str, schema: T.StructType) -> None:
    """Create an empty day/batch partitioned table so the first batch can read it."""
    spark.createDataFrame([], _table_schema(schema)).write.mode("append") \
        .partitionBy("day", "batch_id").parquet(table)


def read_table(spark: SparkSession, table: str, schema: T.StructType) -> DataFrame:
    """The ingested rows, without the partition columns."""
    return spark.read.schema(_table_schema(schema)).parquet(table).select(*schema.fieldNames())


def dedup_sink(spark: SparkSession, table: str, schema: T.StructType, key: str,
               quarantine: str | None = None, usable=None):
    """``foreachBatch`` callback ingesting each ``key`` once into ``table``.

    ``usable`` (a DataFrame -> Column function) separates rows that go to the
    ``quarantine`` table instead.
    """
    cols = schema.fieldNames()

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        batch = batch.select(*cols).persist()
        if usable is not None:
            ok = usable(batch)
            if quarantine:
                write_batch(batch.filter(~ok).withColumn("reason", F.lit("no values")),
                            quarantine, batch_id)
            batch_ok = batch.filter(ok)
        else:
            batch_ok = batch
        rows = batch_ok.dropDuplicates([key]).withColumn("day", utc_day(F.col("ts")))
        first, last = rows.agg(F.min(F.unix_micros("ts")), F.max(F.unix_micros("ts"))).first()
        start, end = (F.timestamp_micros(F.lit(t).cast("bigint")) for t in (first, last))
        stored = (spark.read.schema(_table_schema(schema)).parquet(table)
                  .filter(F.col("ts").between(start, end) & F.col("day").between(utc_day(start), utc_day(end))
                          & (F.col("batch_id") != batch_id))
                  .select("day", key))
        new = rows.join(stored, ["day", key], "left_anti").withColumn("batch_id", F.lit(batch_id))
        (new.select(*cols, "day", "batch_id").write.mode("overwrite")
         .option("partitionOverwriteMode", "dynamic")
         .partitionBy("day", "batch_id").parquet(table))
        batch.unpersist()
    return on_batch


def late_sink(spark: SparkSession, table: str, newest: str, delay: str = "10 seconds"):
    """``foreachBatch`` callback storing each post once, with the watermark that it missed.

    The watermark trails the newest ``ts`` taken before a post by ``delay``, row by
    row, so it doesn't depend on how the posts are batched.  ``watermark`` is null
    for posts in time.  The stream must have the columns ``f`` and ``r`` of
    :func:`arrivals`.  ``newest`` is a table with each batch's newest ``ts``.
    """
    store = dedup_sink(spark, table, ARRIVED_POSTS, "post_id")
    schema = T.StructType([T.StructField("ts", T.TimestampType()), T.StructField("batch_id", T.LongType())])
    write_batch(spark.createDataFrame([], "ts timestamp"), newest, -1)

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        micros = (spark.read.schema(schema).parquet(newest).filter(F.col("batch_id") < batch_id)
                  .agg(F.unix_micros(F.max("ts"))).first()[0])
        before = None if micros is None else dt.datetime.fromtimestamp(0, dt.timezone.utc) + dt.timedelta(microseconds=micros)
        watermark = F.col("max_seen") - F.expr(f"make_dt_interval(0, 0, 0, {parse_duration(delay) / 1e6})")
        judged = trends.with_newest_seen(batch, before).withColumn(
            "watermark", F.when(trends.is_late(delay), watermark))
        store(trends.first_copies(judged), batch_id)
        write_batch(batch.agg(F.max("ts").alias("ts")), newest, batch_id)
        batch.unpersist()
    return on_batch


def arrivals(posts: DataFrame) -> DataFrame:
    """A post stream with the file ``f`` of each row and its place ``r`` there."""
    return posts.select("*", F.col("_metadata.file_path").alias("f"), F.col("_metadata.row_index").alias("r"))


def usable_readings(df: DataFrame):
    """Readings whose ``values`` array has at least one element."""
    return F.col("values").isNotNull() & (F.size("values") > 0)


def latest_state(readings: DataFrame) -> DataFrame:
    """Per device, the latest selected step and heart-rate events as structs.

    ``max`` of ``struct(ts, reading_id, value)`` is the latest by
    ``(ts, reading_id)``; it works unchanged as streaming state (one row per
    device, updated in place) and for merging update batches.
    """
    chosen = readings_ops.usable(readings.filter(
        F.col("sensor").isin(*readings_ops.SHOWN_SENSORS)))
    event = F.struct("ts", "reading_id", F.get("values", 0).alias("value"))
    aggs = [F.max(F.when(F.col("sensor") == s, event)).alias(name)
            for s, name in readings_ops.SHOWN_SENSORS.items()]
    return chosen.groupBy("device_id").agg(*aggs)


def latest_of(rows: DataFrame) -> DataFrame:
    """One row per device from several rows of :func:`latest_state`."""
    return rows.groupBy("device_id").agg(F.max("steps").alias("steps"),
                                         F.max("heart_rate").alias("heart_rate"))


def current_view(latest: DataFrame) -> DataFrame:
    """The values and times of the rows of :func:`latest_state` as plain columns."""
    return latest.select("device_id", F.col("steps.value").alias("steps"),
                         F.col("steps.ts").alias("steps_ts"),
                         F.col("heart_rate.value").alias("heart_rate"),
                         F.col("heart_rate.ts").alias("heart_rate_ts"))
