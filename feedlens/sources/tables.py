"""Explicit schemas and readers for the workload's input tables.

Every table is read with a declared schema rather than an inferred one, so a
job fails fast on a changed layout and the Parquet scan only decodes the
columns a query selects.
"""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from feedlens.session import table_path

POSTS = T.StructType([
    T.StructField("post_id", T.LongType()),
    T.StructField("user_id", T.LongType()),
    T.StructField("ts", T.TimestampType()),
    T.StructField("lang", T.StringType()),
    T.StructField("text", T.StringType()),
])

FRIEND_LISTS = T.StructType([
    T.StructField("user_id", T.LongType()),
    T.StructField("friends", T.ArrayType(T.LongType())),
])

FRIEND_CHANGES = T.StructType([
    T.StructField("change_id", T.LongType()),
    T.StructField("user_id", T.LongType()),
    T.StructField("friend_id", T.LongType()),
    T.StructField("ts", T.TimestampType()),
    T.StructField("added", T.BooleanType()),
])

READINGS = T.StructType([
    T.StructField("reading_id", T.LongType()),
    T.StructField("device_id", T.LongType()),
    T.StructField("ts", T.TimestampType()),
    T.StructField("sensor", T.StringType()),
    T.StructField("values", T.ArrayType(T.DoubleType())),
    T.StructField("accuracy", T.IntegerType()),
])

FILES = T.StructType([
    T.StructField("path", T.StringType()),
    T.StructField("text", T.StringType()),
])

STOP_WORDS = T.StructType([T.StructField("word", T.StringType())])

LEMMA_FORMS = T.StructType([
    T.StructField("form", T.StringType()),
    T.StructField("lemma", T.StringType()),
])

GRID_LINES = T.StructType([
    T.StructField("path", T.StringType()),
    T.StructField("line_no", T.IntegerType()),
    T.StructField("line", T.StringType()),
])

SCHEMAS = {
    "posts": POSTS,
    "friend_lists": FRIEND_LISTS,
    "friend_changes": FRIEND_CHANGES,
    "readings": READINGS,
    "train_files": FILES,
    "score_files": FILES,
    "count_files": FILES,
    "stop_words": STOP_WORDS,
    "lemma_forms": LEMMA_FORMS,
    "grid_lines": GRID_LINES,
}


# Part files taken into one micro-batch of a table's stream.
FILES_PER_BATCH = 64
# Files are never too old to be read, however old they are beside the newest one.
ANY_AGE = "36500d"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def stream_table(spark: SparkSession, data_dir: str, name: str,
                 max_files_per_trigger: int | None = FILES_PER_BATCH,
                 names: Sequence[str] | None = None) -> DataFrame:
    """Open a table's Parquet files as a stream source with its schema.

    The table is one file or a folder of part files; the pattern matches it
    either way.  Files are taken in the order of their modification times, at
    most ``max_files_per_trigger`` in a micro-batch, so a backlog is worked off
    in several batches with bounded state.  ``names`` limits the stream to those
    files; :func:`arrival_groups` gives them in another order.
    """
    reader = spark.readStream.schema(SCHEMAS[name]).option("maxFileAge", ANY_AGE)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    if names:
        escaped = [re.sub(r"([^\w.-])", r"\\\1", n) for n in names]
        reader = reader.option("pathGlobFilter", "{" + ",".join(escaped) + "}")
    return reader.parquet(f"{table_path(data_dir, name).removesuffix('t')}[t]")


def arrival_groups(spark: SparkSession, path: str, size: int = FILES_PER_BATCH) -> list[list[str] | None]:
    """A table's files in the order of their names, as groups for one micro-batch each.

    A stream takes files by modification time.  Where that agrees with the order
    of names, as when files are added one after the other, the answer is one group
    of all files, ``None``.  Files copied or written side by side can have any times.
    """
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    files = folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).listStatus(folder)
    found = sorted((f.getPath().getName(), f.getModificationTime()) for f in files if f.isFile())
    found = [f for f in found if f[0][0] not in "_."]
    groups = [found[i:i + size] for i in range(0, len(found), size)]
    newest = [max(t for _, t in g) for g in groups]
    oldest = [min(t for _, t in g) for g in groups]
    if all(a < b for a, b in zip(newest, oldest[1:], strict=False)):
        return [None]
    return [[n for n, _ in g] for g in groups]


def post_stream(spark: SparkSession, path: str, fmt: str = "parquet",
                max_files_per_trigger: int | None = None) -> DataFrame:
    """Any folder of post files (Parquet or JSON lines) as a stream with the post schema."""
    reader = spark.readStream.schema(POSTS).format(fmt)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.load(path)
