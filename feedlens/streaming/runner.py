"""Running streams: idempotent per-batch sinks, triggers and end markers.

Every sink here writes one folder per micro-batch, ``<table>/batch_id=<n>``,
replacing it whole.  A batch that Spark retries after a failure (same
``batch_id``) therefore overwrites its own earlier attempt instead of adding
rows, and a restarted query resumes from its checkpoint without repeating
committed batches.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from feedlens.session import table_path
from feedlens.sources.tables import FILES_PER_BATCH, POSTS, arrival_groups, stream_table

# The end-of-input marker: a post far in the future whose only tag lands in
# windows that never close, so it moves the watermark without adding rows.
MARKER_POST_ID = -1
MARKER_TS = dt.datetime(2100, 1, 1, tzinfo=dt.timezone.utc)


def write_batch(df: DataFrame, table: str, batch_id: int,
                partition_by: tuple[str, ...] = ()) -> None:
    """Replace ``<table>/batch_id=<batch_id>`` with ``df``."""
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(f"{table}/batch_id={batch_id}")


def read_batches(spark: SparkSession, table: str, schema: T.StructType) -> DataFrame:
    """Union of all batch folders of a table written by :func:`write_batch`."""
    fields = list(schema.fields) + [T.StructField("batch_id", T.LongType())]
    return spark.read.schema(T.StructType(fields)).parquet(table).select(*schema.fieldNames())


def start(stream: DataFrame, checkpoint: str, on_batch: Callable[[DataFrame, int], None] | None = None,
          output_mode: str = "append", trigger: dict | None = None,
          name: str | None = None) -> StreamingQuery:
    """Start ``stream`` with a checkpoint and a ``foreachBatch`` callback.

    ``trigger`` defaults to a 2-second micro-batch; pass
    ``{"availableNow": True}`` to drain the available input and stop.
    """
    writer = (stream.writeStream.outputMode(output_mode)
              .option("checkpointLocation", checkpoint)
              .trigger(**(trigger or {"processingTime": "2 seconds"})))
    if name:
        writer = writer.queryName(name)
    if on_batch is not None:
        writer = writer.foreachBatch(on_batch)
    return writer.start()


def drain(stream_factory: Callable[[], StreamingQuery]) -> None:
    """Run a query built by ``stream_factory`` until its input is drained."""
    query = stream_factory()
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def replay(spark: SparkSession, data_dir: str, name: str, start_on: Callable[[DataFrame], StreamingQuery],
           size: int | None = None) -> None:
    """Stream a table's files to the end in the order of their names, whatever their modification times.

    ``start_on`` starts the query on a stream of the table.  It is called again,
    from the same checkpoint, for each group of files that has to wait for the one
    before it.  Files seen in an earlier call are not read again.
    """
    size = size or FILES_PER_BATCH
    for names in arrival_groups(spark, table_path(data_dir, name), size):
        drain(lambda names=names: start_on(stream_table(spark, data_dir, name, size, names)))


def with_end_marker(spark: SparkSession, posts: DataFrame, marker_dir: str) -> DataFrame:
    """Union a post stream with the marker folder's stream (empty until marked)."""
    marker = spark.readStream.schema(POSTS).parquet(marker_dir)
    return posts.unionByName(marker)


def prepare_marker_dir(spark: SparkSession, marker_dir: str) -> None:
    """Create the (empty) marker folder, unless it exists, so its stream can be declared."""
    spark.createDataFrame([], POSTS).write.mode("ignore").parquet(marker_dir)


def mark_end_of_input(spark: SparkSession, marker_dir: str) -> None:
    """Drop the end-of-input marker post into the marker folder."""
    row = [(MARKER_POST_ID, MARKER_POST_ID, MARKER_TS, None, "#")]
    spark.createDataFrame(row, POSTS).write.mode("append").parquet(marker_dir)
