"""File-shaped sources and sinks: whole files, count snapshots, sequence files.

* Whole files: ``read_whole_files`` reads any folder tree as one row per file
  (``wholetext``), with the decoded file path.  ``write_whole_files`` writes
  one file per row in folders like those of the row's path, and a table that
  lists the exact paths.
* Many small files: tasks write them in place.  Spark's own writer moves every
  file once more when the job ends, all of them on the driver, and on a local disk
  starts a process for each.
* Count snapshots: records ``(<count>,<tag>)`` each followed by a newline.
  The format has no escaping; records are cut after ``)\\n`` when the rest
  starts like a new record, and anything else is quarantined.
* Sequence files: the one place an RDD is used, because the key-value
  binary format is only exposed on RDDs.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyarrow.fs import FileSystem, FileType
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

LISTING_KEY = "spark.sql.sources.parallelPartitionDiscovery.parallelism"
# Table in a folder of written files that lists them.
LISTING = "_files"
# Longest name of a folder or file; file systems bound it at 255 bytes.
NAME_LENGTH = 200
# Bytes of text that a task hands on at a time.
BATCH_BYTES = 16 * 2**20
# Cut points between count records: after ")\n" when "(digits,#" follows.
RECORD_BREAK = r"(?<=\)\n)(?=\([0-9]+,#)"
# One record: "(" count "," tag ")"; the tag runs to the last ")".
RECORD = r"(?s)^\(([0-9]+),(.*)\)\z"
# Snapshot folders: a run folder and a window-end folder in epoch ms
# ("tags-<ms>" as saved by the streaming job, "tags=<ms>" as partitioned output).
RUN_SEGMENT = r"(?:^|/)(run-[^/]*)"
WINDOW_SEGMENT = r"(?:^|/)tags[-=]([0-9]+)(?:/|$)"


def read_whole_files(spark: SparkSession, root: str) -> DataFrame:
    """Every file under ``root`` (recursively) as ``path, text``.

    Spark reports file paths percent-encoded; ``+`` is protected before
    decoding so names like ``c++`` survive.  Files whose names start with
    ``_`` or ``.`` are skipped by the file source itself.
    """
    df = (spark.read.option("recursiveFileLookup", "true")
          .text(root, wholetext=True)
          .select(F.col("_metadata.file_path").alias("raw"), F.col("value").alias("text")))
    decoded = F.url_decode(F.replace(F.col("raw"), F.lit("+"), F.lit("%2B")))
    return df.select(F.regexp_replace(decoded, r"^file:", "").alias("path"), "text")


def _small_tasks(spark: SparkSession) -> int:
    """Several tasks per core, since the time that files take is uneven."""
    return spark.sparkContext.defaultParallelism * 4


def _write_files(rows: DataFrame, root: str) -> DataFrame:
    """Write rows ``file, record, ...`` as files below ``root``; the result lists each file with its other columns.

    Rows of a file lie side by side in one partition.  A task that runs again
    replaces its files by the same ones.
    """
    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, base = FileSystem.from_uri(root)
        folders, name, out = set(), None, None
        try:
            for batch in batches:
                first = []
                for i, (file, record) in enumerate(zip(batch["file"].to_pylist(), batch["record"].to_pylist(), strict=True)):
                    if file != name:
                        if out:
                            out.close()
                        folder = f"{base}/{file}".rpartition("/")[0]
                        if folder not in folders:
                            store.create_dir(folder, recursive=True)
                            folders.add(folder)
                        name, out = file, store.open_output_stream(f"{base}/{file}")
                        first.append(i)
                    out.write(record)
                yield batch.take(pa.array(first, pa.int64())).drop_columns(["record"])
        finally:
            if out:
                out.close()

    kept = rows.withColumn("record", F.col("record").cast("binary"))
    return kept.mapInArrow(write, kept.drop("record").schema)


def _read_files(listing: DataFrame, root: str) -> DataFrame:
    """The files that ``listing`` names in its column ``file``, each with its whole text as ``value``."""
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, base = FileSystem.from_uri(root)
        for batch in batches:
            start, size, texts = 0, 0, []
            for end, file in enumerate(batch["file"].to_pylist(), 1):
                with store.open_input_stream(f"{base}/{file}") as data:
                    texts.append(data.read())
                size += len(texts[-1])
                if size >= BATCH_BYTES or end == batch.num_rows:
                    yield batch.slice(start, end - start).append_column("value", pa.array(texts, pa.binary()))
                    start, size, texts = end, 0, []

    schema = T.StructType([*listing.schema.fields, T.StructField("value", T.BinaryType())])
    return listing.mapInArrow(read, schema).withColumn("value", F.col("value").cast("string"))


def write_whole_files(rows: DataFrame, root: str, extra: Sequence[str] = ()) -> int:
    """Write each ``(path, text)`` row as its own file below ``root``.

    Folders and files are named like those of the path, percent-encoded; a long name
    is cut into several folders.  Extra columns are folders above the path.  The
    result is in how many parts :func:`read_written_files` best reads the files.
    Each file ends with one newline more than its text, which reading removes again.
    """
    # Names of folders end in "@", or in "=" where a name goes on: no file has the name of a folder.
    path = F.replace(F.url_encode(F.coalesce("path", F.lit(""))), F.lit("%2F"), F.lit("@/"))
    levels = [F.concat(F.lit(f"{c}="), F.url_encode(F.coalesce(c, F.lit("")))) for c in extra]
    file = F.regexp_replace(F.concat_ws("/", *levels, F.concat(path, F.lit(".txt"))), f"([^/]{{{NAME_LENGTH}}})(?=[^/])", "$1=/")
    parts = _small_tasks(rows.sparkSession)
    texts = rows.select(F.coalesce("path", F.lit("")).alias("path"), *extra, file.alias("file"),
                        F.concat(F.coalesce("text", F.lit("")), F.lit("\n")).alias("record"))
    written = _write_files(texts.repartition(parts, "file").sortWithinPartitions("file"), root)
    written.write.mode("overwrite").parquet(f"{root}/{LISTING}")
    return parts


def read_written_files(spark: SparkSession, root: str, extra: Sequence[str] = (), parts: int | None = None) -> DataFrame:
    """Read back what :func:`write_whole_files` wrote: ``path, <extra>, text``."""
    fields = [T.StructField(c, T.StringType()) for c in ["path", *extra, "file"]]
    listing = spark.read.schema(T.StructType(fields)).parquet(f"{root}/{LISTING}")
    body = F.expr("substring(value, 1, length(value) - 1)")
    return _read_files(listing.repartition(parts or _small_tasks(spark)), root).select("path", *extra, body.alias("text"))


def parse_count_records(files: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Parse ``(path, text)`` snapshot files into records and rejects.

    Returns ``(records, quarantine)``: records are ``path, run, window_end,
    seq, tag, n``; quarantine rows are ``path, seq, piece, reason``.
    """
    pieces = files.select(
        "path",
        F.regexp_extract("path", RUN_SEGMENT, 1).alias("run"),
        F.regexp_extract("path", WINDOW_SEGMENT, 1).alias("ms"),
        F.posexplode(F.split("text", RECORD_BREAK)).alias("seq", "piece"))
    pieces = pieces.filter(F.col("piece") != "")
    body = F.regexp_replace("piece", r"\n\z", "")
    parsed = pieces.select("path", "run", "ms", F.col("seq").cast("int").alias("seq"), "piece",
                           F.regexp_extract(body, RECORD, 1).alias("digits"),
                           F.regexp_extract(body, RECORD, 2).alias("tag"),
                           body.rlike(RECORD).alias("shaped"))
    parsed = parsed.withColumn("ok", F.col("shaped") & F.col("digits").try_cast("bigint").isNotNull())
    good = parsed.filter("ok").select(
        "path", "run",
        F.timestamp_millis(F.col("ms").cast("bigint")).alias("window_end"),
        "seq", "tag", F.col("digits").try_cast("bigint").alias("n"))
    reason = F.when(F.col("shaped"), "count too large").otherwise("not a (count,tag) record")
    bad = parsed.filter(~F.col("ok")).select("path", "seq", "piece", reason.alias("reason"))
    return good, bad


def snapshot_keys(files: DataFrame) -> DataFrame:
    """The distinct ``run, window_end`` of snapshot files."""
    ms = F.regexp_extract("path", WINDOW_SEGMENT, 1).cast("bigint")
    return files.select(F.regexp_extract("path", RUN_SEGMENT, 1).alias("run"),
                        F.timestamp_millis(ms).alias("window_end")).distinct()


def count_record_lines(counts: DataFrame) -> DataFrame:
    """``(n, tag)`` rows as record text ``(<n>,<tag>)``."""
    return counts.withColumn("record", F.format_string("(%d,%s)", F.col("n"), F.col("tag")))


def write_count_snapshots(counts: DataFrame, root: str) -> None:
    """Write each window's counts, in ``pos`` order, under ``tags=<epoch ms>``.

    One task writes each window, so a window is one file holding its records
    in rank order, each followed by a newline.  A folder that exists already is
    refused, since its old windows would stay among the new ones.
    """
    store, base = FileSystem.from_uri(root)
    if store.get_file_info(base).type != FileType.NotFound:
        raise FileExistsError(root)
    rows = count_record_lines(counts).select(
        F.concat(F.lit("tags="), F.unix_millis("window_end"), F.lit("/part-00000.txt")).alias("file"), "pos",
        F.concat("record", F.lit("\n")).alias("record"))
    dealt = rows.repartition(_small_tasks(rows.sparkSession), "file").sortWithinPartitions("file", "pos")
    _write_files(dealt.select("file", "record"), root).write.format("noop").mode("overwrite").save()


def read_count_snapshots(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame]:
    """Read snapshot files under ``root`` and parse them.

    A run has a folder for each window.  They are listed by as many tasks as
    there are cores, since a task for every few folders costs more than the listing.
    """
    before = spark.conf.get(LISTING_KEY)
    spark.conf.set(LISTING_KEY, str(spark.sparkContext.defaultParallelism))
    try:
        files = read_whole_files(spark, root)
    finally:
        spark.conf.set(LISTING_KEY, before)
    return parse_count_records(files)


def save_sequence_file(pairs: DataFrame, path: str) -> None:
    """Save ``(n, tag)`` rows as a Hadoop SequenceFile of (long, text) pairs.

    Key-value sequence files are only exposed on RDDs; the pairs are
    converted in the tasks, nothing is collected.
    """
    pairs.select("n", "tag").rdd.map(lambda r: (int(r[0]), r[1])).saveAsSequenceFile(path)


def load_sequence_file(spark: SparkSession, path: str) -> DataFrame:
    """Read a sequence file of (long, text) pairs back as ``n, tag``."""
    rdd = spark.sparkContext.sequenceFile(path, "org.apache.hadoop.io.LongWritable",
                                          "org.apache.hadoop.io.Text")
    schema = T.StructType([T.StructField("n", T.LongType()), T.StructField("tag", T.StringType())])
    return spark.createDataFrame(rdd, schema)
