"""Streaming jobs over the post feed and the sensor readings.

Each job streams a table's Parquet files from ``data_dir`` in the order of their
names, drains the available input, and returns the table its sink wrote.  Its
checkpoint and tables lie in the folder ``work``, by default a fresh one of the
shared root; a later call with the same folder goes on with the files that are
new.  Window jobs run once more after the end-of-input marker is dropped into its
folder; it closes the last windows, so posts that arrive after it are too late.
Pass ``more=True`` while more posts are to come.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from feedlens.plans import corpus
from feedlens.session import fresh_dir
from feedlens.sources.tables import POSTS, READINGS, read_table
from feedlens.streaming import classifier, ingest, runner
from feedlens.streaming import trends as st

DRAIN = {"availableNow": True}

COUNTS = T.StructType([T.StructField("window_end", T.TimestampType()),
                       T.StructField("tag", T.StringType()),
                       T.StructField("n", T.LongType())])
RANKED = T.StructType([T.StructField("window_start", T.TimestampType()),
                       T.StructField("window_end", T.TimestampType()),
                       T.StructField("rnk", T.IntegerType()),
                       T.StructField("tag", T.StringType()),
                       T.StructField("n", T.LongType()),
                       T.StructField("total", T.LongType())])
DIGESTS = T.StructType([T.StructField("window_end", T.TimestampType()),
                        T.StructField("message", T.StringType())])
SNAPSHOTS = T.StructType([T.StructField("window_end", T.TimestampType()),
                          T.StructField("pos", T.IntegerType()),
                          T.StructField("tag", T.StringType()),
                          T.StructField("n", T.LongType())])
PREDICTIONS = T.StructType([T.StructField("window_end", T.TimestampType()),
                            T.StructField("label_id", T.IntegerType()),
                            T.StructField("label", T.StringType())])


def run_window_job(spark: SparkSession, data_dir: str, name: str, length: str, make_sink,
                   trigger: dict | None = None, work: str | None = None, more: bool = False, score=None) -> str:
    """Run a windowed post stream to the end of its input; return its work folder.

    ``make_sink(work)`` builds the ``foreachBatch`` callback writing under
    ``work``.  It gets tag counts, or what ``score`` makes of the windows' distinct
    tags (see :class:`~feedlens.streaming.trends.ClosedWindows`).
    """
    work = work or fresh_dir(spark, name)
    marker, checkpoint = f"{work}/marker", f"{work}/checkpoint"
    runner.prepare_marker_dir(spark, marker)
    windows = st.ClosedWindows(spark, f"{work}/buckets", length, "2 seconds", make_sink(work), score)
    in_buckets = st.stream_tag_sets if score else st.stream_buckets

    def start(posts: DataFrame):
        buckets = in_buckets(runner.with_end_marker(spark, posts, marker), "2 seconds")
        return runner.start(buckets, checkpoint, windows, "append", trigger or DRAIN, None)

    runner.replay(spark, data_dir, "posts", start)
    if not more:
        runner.mark_end_of_input(spark, marker)
        runner.replay(spark, data_dir, "posts", start)
        windows.finish()
    return work


def stream_counts_60s(spark: SparkSession, data_dir: str, work: str | None = None, more: bool = False) -> DataFrame:
    """Closed 60 s windows' tag counts, emitted once per window."""
    work = run_window_job(spark, data_dir, "stream-counts-60s", "60 seconds",
                          lambda w: st.counts_sink(f"{w}/counts"), work=work, more=more)
    return runner.read_batches(spark, f"{work}/counts", COUNTS)


def stream_counts_30s(spark: SparkSession, data_dir: str, work: str | None = None, more: bool = False) -> DataFrame:
    """Closed 30 s windows' tag counts, emitted once per window."""
    work = run_window_job(spark, data_dir, "stream-counts-30s", "30 seconds",
                          lambda w: st.counts_sink(f"{w}/counts"), work=work, more=more)
    return runner.read_batches(spark, f"{work}/counts", COUNTS)


def trending_tags_stream(spark: SparkSession, data_dir: str, work: str | None = None, more: bool = False) -> DataFrame:
    """Top ten tags of each closed 60 s window, with a compact digest per window."""
    work = run_window_job(spark, data_dir, "trending-stream", "60 seconds",
                          lambda w: st.trending_sink(f"{w}/ranked", f"{w}/digests"), work=work, more=more)
    return runner.read_batches(spark, f"{work}/ranked", RANKED)


def trend_digest_feed(spark: SparkSession, data_dir: str, work: str | None = None, more: bool = False) -> DataFrame:
    """Append-only feed of compact digests, one per closed 60 s window."""
    work = run_window_job(spark, data_dir, "digest-feed", "60 seconds",
                          lambda w: st.digest_sink(f"{w}/digests"), work=work, more=more)
    return runner.read_batches(spark, f"{work}/digests", DIGESTS)


def tag_snapshot_stream(spark: SparkSession, data_dir: str, work: str | None = None, more: bool = False) -> DataFrame:
    """Full sorted counts of each closed 30 s window, saved per window end."""
    work = run_window_job(spark, data_dir, "tag-snapshots", "30 seconds",
                          lambda w: st.snapshot_sink(f"{w}/snapshots"), work=work, more=more)
    return runner.read_batches(spark, f"{work}/snapshots", SNAPSHOTS)


def classify_trends_stream(spark: SparkSession, data_dir: str, work: str | None = None, more: bool = False) -> DataFrame:
    """Class of each closed 30 s window, by a model trained once before the stream."""
    trained = corpus.train_model(spark, data_dir)

    def classify(buckets: DataFrame, length_us: int, slide_us: int) -> DataFrame:
        return corpus.classify_windows(spark, data_dir, buckets, length_us, slide_us, trained)

    work = run_window_job(spark, data_dir, "classify-stream", "30 seconds",
                          lambda w: st.predictions_sink(f"{w}/predictions"), work=work, more=more, score=classify)
    return runner.read_batches(spark, f"{work}/predictions", PREDICTIONS)


def stream_preview(spark: SparkSession, data_dir: str, work: str | None = None) -> DataFrame:
    """First ten posts of every micro-batch of the post stream."""
    work = work or fresh_dir(spark, "preview")
    sink = st.preview_sink(f"{work}/preview")
    runner.replay(spark, data_dir, "posts",
                  lambda posts: runner.start(posts, f"{work}/checkpoint", sink, "append", DRAIN))
    schema = T.StructType(list(POSTS.fields) + [T.StructField("batch", T.LongType())])
    return runner.read_batches(spark, f"{work}/preview", schema)


def ingest_posts_stream(spark: SparkSession, data_dir: str, work: str | None = None) -> DataFrame:
    """Clean post table: each post once, partitioned by day, restart-safe."""
    work = work or fresh_dir(spark, "posts-ingest")
    table = f"{work}/posts"
    ingest.create_table(spark, table, POSTS)
    sink = ingest.dedup_sink(spark, table, POSTS, "post_id")
    runner.replay(spark, data_dir, "posts",
                  lambda posts: runner.start(posts, f"{work}/checkpoint", sink, "append", DRAIN))
    return ingest.read_table(spark, table, POSTS)


def stream_late_posts(spark: SparkSession, data_dir: str, work: str | None = None) -> DataFrame:
    """Posts more than 10 s behind the newest one taken before them, with the watermark they missed.

    The stream stores all posts, each once; those in time have no watermark.
    """
    work = work or fresh_dir(spark, "late-posts")
    table = f"{work}/posts"
    ingest.create_table(spark, table, ingest.ARRIVED_POSTS)
    sink = ingest.late_sink(spark, table, f"{work}/newest")
    runner.replay(spark, data_dir, "posts",
                  lambda posts: runner.start(ingest.arrivals(posts), f"{work}/checkpoint", sink, "append", DRAIN))
    return ingest.read_table(spark, table, ingest.ARRIVED_POSTS).filter(F.col("watermark").isNotNull())


def naive_bayes_incremental(spark: SparkSession, data_dir: str, work: str | None = None) -> DataFrame:
    """The document classifier kept current while labelled files stream in and copies take their place."""
    work = work or fresh_dir(spark, "classifier-store")
    classifier.create_store(spark, f"{work}/store")
    sink = classifier.documents_sink(spark, f"{work}/store", read_table(spark, data_dir, "stop_words"),
                                     read_table(spark, data_dir, "lemma_forms"))
    runner.replay(spark, data_dir, "train_files",
                  lambda files: runner.start(files, f"{work}/checkpoint", sink, "append", DRAIN))
    return classifier.current_model(spark, f"{work}/store")


def frequent_tags_stream(spark: SparkSession, data_dir: str, work: str | None = None) -> DataFrame:
    """Ten most frequent tags of every hour, from sketches of bounded size that all batches add to."""
    work = work or fresh_dir(spark, "frequent-tags")
    sink = st.sketch_sink(f"{work}/sketches")
    runner.replay(spark, data_dir, "posts", lambda posts: runner.start(
        st.stream_tags(posts, "1 hour"), f"{work}/checkpoint", sink, "append", DRAIN))
    return st.frequent_tags(spark.read.parquet(f"{work}/sketches"))


def ingest_readings_stream(spark: SparkSession, data_dir: str, work: str | None = None) -> DataFrame:
    """Clean readings table: usable events once each; events without values quarantined."""
    work = work or fresh_dir(spark, "readings-ingest")
    table = f"{work}/readings"
    ingest.create_table(spark, table, READINGS)
    sink = ingest.dedup_sink(spark, table, READINGS, "reading_id",
                             quarantine=f"{work}/quarantine", usable=ingest.usable_readings)
    runner.replay(spark, data_dir, "readings",
                  lambda readings: runner.start(readings, f"{work}/checkpoint", sink, "append", DRAIN))
    return ingest.read_table(spark, table, READINGS)


def latest_readings_stream(spark: SparkSession, data_dir: str, work: str | None = None) -> DataFrame:
    """Each device's latest step count and heart rate, kept current from the stream.

    The state store holds one row per device.  A batch adds to the table the new
    state of the devices that it changed, and of a device's states the latest counts.
    """
    work = work or fresh_dir(spark, "latest-readings")
    table = f"{work}/latest"

    def start(readings: DataFrame):
        return runner.start(ingest.latest_state(readings), f"{work}/checkpoint",
                            lambda batch, batch_id: runner.write_batch(batch, table, batch_id), "update", DRAIN)

    runner.replay(spark, data_dir, "readings", start)
    schema = ingest.latest_state(read_table(spark, data_dir, "readings")).schema
    return ingest.current_view(ingest.latest_of(runner.read_batches(spark, table, schema)))
