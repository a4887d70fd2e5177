"""Streaming hashtag windows: counts, rankings, digests, snapshots, predictions.

The stateful part is one plan: a 10 s event-time watermark and the tagged posts
of each bucket of one slide, one row of state per bucket, in append mode.  A closed
bucket holds all deliveries of its posts, so :class:`ClosedWindows` counts each
``post_id`` once there, then adds the buckets up to windows.
Each window is passed on exactly once, with the first closed bucket that reaches
its end or when the input ends, so everything that needs a whole window
(ranking, totals, digests, classification) runs on that micro-batch inside
``foreachBatch`` as ordinary batch operators.  State stays bounded: rows
older than the watermark are dropped with their windows.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feedlens.functions.columns import hashtags, parse_duration, utc_day
from feedlens.operators import trends
from feedlens.streaming.runner import write_batch

WATERMARK = "10 seconds"
BUCKETS = "b bigint, tag string, c bigint"
REST = -1  # stands for a batch number where windows close because the input ended
SKETCH_ITEMS = 4096  # tags that a sketch keeps count of


def stream_tags(posts: DataFrame, delay: str = WATERMARK) -> DataFrame:
    """Tags ``ts, tag`` of a post stream, each post once, without posts more than ``delay`` late."""
    unique = posts.withWatermark("ts", delay).dropDuplicatesWithinWatermark(["post_id"])
    return unique.select("ts", F.explode(hashtags(F.col("text"))).alias("tag"))


def stream_tag_counts(posts: DataFrame, length: str = "60 seconds", slide: str = "2 seconds",
                      delay: str = WATERMARK) -> DataFrame:
    """Windowed tag counts of a post stream: ``window_start, window_end, tag, n``.

    Append mode emits a window once the watermark (newest ``ts`` minus
    ``delay``) passes its end; posts older than the watermark are dropped.
    """
    tags = stream_tags(posts, delay)
    # Two chained stateful aggregations: tumbling slide-sized buckets first,
    # then the sliding windows over the buckets' event time, so the sliding
    # fan-out applies to compact bucket counts rather than to every tag.
    buckets = tags.groupBy(F.window("ts", slide).alias("b"), "tag").agg(F.count(F.lit(1)).alias("c"))
    counts = buckets.groupBy(F.window(F.window_time("b"), length, slide).alias("w"), "tag").agg(
        F.sum("c").alias("n"))
    return counts.select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
                         "tag", F.col("n").cast("bigint").alias("n"))


def stream_buckets(posts: DataFrame, slide: str = "2 seconds", delay: str = WATERMARK) -> DataFrame:
    """Tagged posts ``b, posts`` of a stream in buckets of one slide, emitted once the watermark passes their end.

    State has a row for each open bucket, not for each post: reading and writing
    state costs far more per row than per byte.
    """
    tagged = (posts.withWatermark("ts", delay).select("ts", "post_id", hashtags(F.col("text")).alias("tags"))
              .filter(F.size("tags") > 0))
    buckets = tagged.groupBy(F.window("ts", slide).alias("w")).agg(F.collect_list(F.struct("post_id", "tags")).alias("posts"))
    return buckets.select(F.unix_micros("w.start").alias("b"), "posts")


def stream_tag_sets(posts: DataFrame, slide: str = "2 seconds", delay: str = WATERMARK) -> DataFrame:
    """Distinct tags ``b, tags`` of a stream in buckets of one slide, emitted once the watermark passes their end.

    For jobs that need no counts.  A post delivered again adds nothing to a set, so state
    holds a bucket's tags without its posts.
    """
    tags = posts.withWatermark("ts", delay).select("ts", F.explode(hashtags(F.col("text"))).alias("tag"))
    buckets = tags.groupBy(F.window("ts", slide).alias("w")).agg(F.collect_set("tag").alias("tags"))
    return buckets.select(F.unix_micros("w.start").alias("b"), "tags")


def bucket_tags(buckets: DataFrame) -> DataFrame:
    """Tags ``b, tag`` of closed buckets of :func:`stream_tag_sets`."""
    return buckets.select("b", F.explode("tags").alias("tag"))


def bucket_counts(buckets: DataFrame) -> DataFrame:
    """Tag counts ``b, tag, c`` of closed buckets of :func:`stream_buckets`, a post delivered again counted once."""
    posts = buckets.select("b", F.inline("posts")).distinct()
    return posts.select("b", F.explode("tags").alias("tag")).groupBy("b", "tag").agg(F.count(F.lit(1)).alias("c"))


class ClosedWindows:
    """``foreachBatch`` callback that passes on the counts of the windows that closed buckets complete.

    Each batch keeps the buckets that later windows need, so neither the stream's
    state nor the stored buckets hold a row for every window of a tag.

    With ``score``, the stream is one of :func:`stream_tag_sets`, and ``score(buckets,
    length_us, slide_us)`` makes the rows of windows, with their ``window_end``, in place
    of counts.  Stored buckets then have no ``c``.
    """

    def __init__(self, spark: SparkSession, table: str, length: str, slide: str, on_windows: Callable[[DataFrame, int], None],
                 score: Callable[[DataFrame, int, int], DataFrame] | None = None):
        self.spark, self.table, self.on_windows, self.last = spark, table, on_windows, None
        self.rows, self.windows = (bucket_tags, score) if score else (bucket_counts, trends.bucket_windows)
        self.length, self.slide = parse_duration(length), parse_duration(slide)

    def _read(self, name: str, batch_id: int) -> DataFrame:
        return self.spark.read.schema(BUCKETS).parquet(f"{self.table}/{name}/batch_id={batch_id}")

    def _windows(self, buckets: DataFrame, after: int | None, until: int | None) -> DataFrame:
        """Rows of the windows that end after the bucket ``after`` and not after the bucket ``until``."""
        windows = self.windows(buckets, self.length, self.slide)
        end = F.unix_micros("window_end") - self.slide
        return windows.where(F.lit(True) if after is None else end > after).where(F.lit(True) if until is None else end <= until)

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        write_batch(self.rows(batch), f"{self.table}/closed", batch_id)
        buckets, before = self._read("closed", batch_id), None
        if batch_id:
            kept = self._read("kept", batch_id - 1)
            buckets, before = buckets.union(kept), kept.agg(F.max("b")).first()[0]
        newest = buckets.agg(F.max("b")).first()[0]
        if newest != before or not batch_id:
            self.on_windows(self._windows(buckets, before, newest), batch_id)
        write_batch(buckets.where(F.col("b") >= F.lit(newest) + self.slide - self.length), f"{self.table}/kept", batch_id)
        self.last = batch_id

    def finish(self) -> None:
        """Pass on the windows that were still open at the end of the input."""
        if self.last is not None:
            kept = self._read("kept", self.last)
            self.on_windows(self._windows(kept, kept.agg(F.max("b")).first()[0], None), REST)


def sketch_sink(table: str, items: int = SKETCH_ITEMS):
    """``foreachBatch`` callback adding one sketch of the tags for every hour that a batch touches."""
    def on_batch(batch: DataFrame, batch_id: int) -> None:
        hours = batch.groupBy(F.window("ts", "1 hour")["start"].alias("window_start"))
        write_batch(hours.agg(F.expr(f"approx_top_k_accumulate(tag, {items})").alias("sketch"),
                              F.count(F.lit(1)).alias("total")), table, batch_id)
    return on_batch


def frequent_tags(sketches: DataFrame, k: int = 10, items: int = SKETCH_ITEMS) -> DataFrame:
    """``window_start, rnk, tag, n, total``: the ``k`` most frequent tags of each hour by its merged sketches.

    ``n`` is never too low, and too high by at most 3.5 / ``items`` of ``total``, the hour's
    occurrences.  Equal counts are ranked by tag.
    """
    merged = sketches.groupBy("window_start").agg(F.expr("approx_top_k_combine(sketch)").alias("sketch"), F.sum("total").alias("total"))
    found = merged.select("window_start", "total", F.explode(F.expr(f"approx_top_k_estimate(sketch, {items})")).alias("found"))
    rank = F.row_number().over(Window.partitionBy("window_start").orderBy(F.desc("found.count"), "found.item"))
    return (found.withColumn("rnk", rank).filter(F.col("rnk") <= k)
            .select("window_start", "rnk", F.col("found.item").alias("tag"), F.col("found.count").alias("n"), "total"))


def counts_sink(table: str):
    """``foreachBatch`` callback appending closed windows' counts, one folder per batch."""
    def on_batch(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch.select("window_end", "tag", "n"), table, batch_id)
    return on_batch


def trending_sink(ranked_table: str, digest_table: str | None = None, k: int = 10):
    """Rank each closed window's tags and write top-``k`` rows and compact digests."""
    def on_batch(batch: DataFrame, batch_id: int) -> None:
        top = trends.top_tags(batch, k).select(
            "window_start", "window_end", F.col("rnk").cast("int").alias("rnk"), "tag", "n", "total")
        top = top.persist()
        write_batch(top, ranked_table, batch_id)
        if digest_table:
            write_batch(trends.digest_compact(top), digest_table, batch_id)
        top.unpersist()
    return on_batch


def digest_sink(digest_table: str, k: int = 10):
    """Write one compact digest per closed window."""
    def on_batch(batch: DataFrame, batch_id: int) -> None:
        write_batch(trends.digest_compact(trends.top_tags(batch, k)), digest_table, batch_id)
    return on_batch


def snapshot_sink(snapshot_table: str, k: int = 10):
    """Save each closed window's full sorted counts and print its top ``k``.

    Snapshots are rows keyed by ``window_end``, clustered by window and
    rank inside each batch folder and partitioned by UTC day (a folder per
    window would mean tens of thousands of tiny files per day).  The report
    of every closed window is printed, fetched one partition at a time.
    """
    def on_batch(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        ranked = (trends.sort_counts(batch)
                  .select("window_end", F.col("pos").cast("int").alias("pos"), "tag", "n",
                          utc_day(F.col("window_end")).alias("day"))
                  .sortWithinPartitions("window_end", "pos"))
        write_batch(ranked, snapshot_table, batch_id, ("day",))
        report = (trends.digest_report(trends.top_tags(batch, k), 30)
                  .orderBy("window_end"))
        for row in report.toLocalIterator():
            print(f"[{row.window_end}] {row.message}")
        batch.unpersist()
    return on_batch


def predictions_sink(prediction_table: str):
    """``foreachBatch`` callback appending closed windows' predictions, one folder per batch."""
    def on_batch(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch.select("window_end", "label_id", "label"), prediction_table, batch_id)
    return on_batch


def preview_sink(preview_table: str, n: int = 10):
    """Keep the first ``n`` posts of every micro-batch, as a console preview would."""
    def on_batch(batch: DataFrame, batch_id: int) -> None:
        arrived = batch.withColumn("arrival", F.monotonically_increasing_id())
        first = arrived.orderBy("arrival").limit(n).drop("arrival")
        write_batch(first.withColumn("batch", F.lit(batch_id)), preview_table, batch_id)
    return on_batch
