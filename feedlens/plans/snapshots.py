"""Tag-count snapshot jobs: parse saved ``(count,tag)`` files, merge runs, export.

Snapshots are text part files under ``run-<start>-<suffix>/tags-<window end
ms>/``; a restarted run can rewrite a window an earlier run already wrote.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feedlens.functions.columns import utc_day
from feedlens.operators import text, trends
from feedlens.session import fresh_dir, materialize
from feedlens.sources import files
from feedlens.sources.tables import read_table

COUNT_TABLE = "window_end timestamp, tag string, n bigint, run string, day date"


def _parsed(spark: SparkSession, snaps: DataFrame) -> DataFrame:
    """The records of snapshot files; rejects are written to a quarantine table."""
    good, bad = files.parse_count_records(snaps)
    bad.write.parquet(fresh_dir(spark, "count-quarantine"))
    return good


def _snapshot_files(spark: SparkSession, data_dir: str) -> DataFrame:
    return text.visible_files(read_table(spark, data_dir, "count_files"))


def count_files_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed ``(path, run, window_end, seq, tag, n)`` records; rejects are quarantined."""
    return _parsed(spark, _snapshot_files(spark, data_dir))


def merge_snapshots(records: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Per window end, keep the snapshot of the greatest run and sum its counts.

    ``snapshots`` lists every ``(run, window_end)`` that has files.  The winner is
    chosen from it, so a snapshot without a valid record still replaces older ones.
    """
    winners = snapshots.groupBy("window_end").agg(F.max("run").alias("run"))
    return (records.join(winners, ["window_end", "run"])
            .groupBy("window_end", "tag").agg(F.sum("n").cast("bigint").alias("n"),
                                              F.first("run").alias("run")))


def create_count_table(spark: SparkSession, table: str) -> None:
    """Create an empty count table for :func:`upsert_snapshots`."""
    spark.createDataFrame([], COUNT_TABLE).write.partitionBy("day").parquet(table)


def read_count_table(spark: SparkSession, table: str) -> DataFrame:
    """The counts ``window_end, tag, n, run`` of a table."""
    return spark.read.schema(COUNT_TABLE).parquet(table).filter("tag is not null").drop("day")


def upsert_snapshots(spark: SparkSession, incoming: DataFrame, snapshots: DataFrame, table: str) -> None:
    """Merge parsed ``incoming`` records of ``snapshots`` into the count table at ``table``.

    Each window end is replaced whole: the side holding the greatest run
    wins, and on an equal run the incoming snapshot replaces the stored one,
    so re-running with the same input changes nothing.  Only the days of the
    incoming windows are read and replaced.  A row without a tag remembers the
    run of each window, also where its snapshot has no records.
    """
    listed = snapshots.groupBy("window_end").agg(F.max("run").alias("run"))
    rows = (merge_snapshots(incoming, snapshots).unionByName(listed, allowMissingColumns=True)
            .withColumn("day", utc_day(F.col("window_end"))))
    days = [r.day for r in listed.select(utc_day(F.col("window_end")).alias("day")).distinct().collect()]
    stored = spark.read.schema(COUNT_TABLE).parquet(table).filter(F.col("day").isin(days))
    both = stored.withColumn("new", F.lit(False)).unionByName(rows.withColumn("new", F.lit(True)))
    last = both.filter("tag is null").groupBy("window_end").agg(F.max(F.struct("run", "new")).alias("last"))
    merged = both.join(last, "window_end").filter("last.run = run and last.new = new").drop("last", "new")
    (materialize(merged, "merged-counts").write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("day").parquet(table))


def snapshot_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge every saved snapshot into one count table, then merge again (idempotent)."""
    snaps = _snapshot_files(spark, data_dir)
    records, listed = _parsed(spark, snaps), files.snapshot_keys(snaps)
    table = fresh_dir(spark, "counts")
    create_count_table(spark, table)
    for _ in range(2):
        upsert_snapshots(spark, records, listed, table)
    return read_count_table(spark, table)


def _window_counts_30s(spark: SparkSession, data_dir: str) -> DataFrame:
    posts = read_table(spark, data_dir, "posts")
    counts = trends.window_counts(trends.tag_occurrences(posts), "30 seconds", "2 seconds", spread=True)
    return trends.sort_counts(counts.drop("window_start"), spread=True)


def window_counts_text_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each 30 s window as ``(count,tag)`` text and read it back parsed."""
    root = fresh_dir(spark, "run-export")
    files.write_count_snapshots(_window_counts_30s(spark, data_dir), root)
    good, _ = files.read_count_snapshots(spark, root)
    return good.select("window_end", "tag", "n")


def window_counts_sequence_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save the busiest 30 s window's sorted pairs as a sequence file and read it back.

    The busiest window has the most distinct tags (earliest on a tie); the
    pairs are written in rank order from one task.
    """
    counts = _window_counts_30s(spark, data_dir)
    busiest = (counts.groupBy("window_end").agg(F.count(F.lit(1)).alias("k"))
               .orderBy(F.desc("k"), "window_end").limit(1))
    chosen = counts.join(busiest.select("window_end"), "window_end")
    pairs = chosen.repartition(1).sortWithinPartitions("pos").select("n", "tag")
    path = fresh_dir(spark, "sequence")
    files.save_sequence_file(pairs, path)
    return _with_window(files.load_sequence_file(spark, path), busiest)


def _with_window(pairs: DataFrame, end: DataFrame) -> DataFrame:
    """Attach the single chosen window end to the read-back pairs, with their rank."""
    rank = Window.orderBy(F.desc("n"), "tag")
    the_end = end.first()["window_end"]
    return pairs.select(F.lit(the_end).alias("window_end"),
                        F.row_number().over(rank).cast("int").alias("pos"), "tag", "n")


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB) for the same results.

_RECORDS_CTE = r"""
f AS (SELECT path, text FROM count_files
      WHERE NOT (starts_with(string_split(path, '/')[-1], '_') OR starts_with(string_split(path, '/')[-1], '.'))),
s AS (SELECT path, string_split(regexp_replace(text, '\)\n(\([0-9]+,#)', ')' || chr(10) || chr(57344) || '\1', 'g'),
                                chr(57344)) AS pieces FROM f),
p AS (SELECT path, unnest(pieces) AS piece, generate_subscripts(pieces, 1) - 1 AS seq FROM s),
b AS (SELECT path, seq, regexp_replace(piece, '\n$', '') AS body FROM p WHERE piece <> ''),
rec AS (SELECT path, regexp_extract(path, '(?:^|/)(run-[^/]*)', 1) AS run,
               regexp_extract(path, '(?:^|/)tags[-=]([0-9]+)(?:/|$)', 1)::BIGINT AS ms,
               seq::INT AS seq,
               regexp_extract(body, '(?s)^\(([0-9]+),(.*)\)$', 2) AS tag,
               regexp_extract(body, '(?s)^\(([0-9]+),(.*)\)$', 1)::BIGINT AS n
        FROM b WHERE regexp_full_match(body, '(?s)\(([0-9]+),(.*)\)'))"""

COUNT_FILES_PARSE_SQL = "WITH " + _RECORDS_CTE + """
SELECT path, run, to_timestamp(ms // 1000) + to_milliseconds(ms % 1000) AS window_end, seq, tag, n FROM rec"""

SNAPSHOT_UPSERT_SQL = "WITH " + _RECORDS_CTE + """,
win AS (SELECT regexp_extract(path, '(?:^|/)tags[-=]([0-9]+)(?:/|$)', 1)::BIGINT AS ms,
               max(regexp_extract(path, '(?:^|/)(run-[^/]*)', 1)) AS run FROM f GROUP BY 1)
SELECT to_timestamp(ms // 1000) + to_milliseconds(ms % 1000) AS window_end, tag, sum(n) AS n, run
FROM rec JOIN win USING (ms, run) GROUP BY ALL"""
