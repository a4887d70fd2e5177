"""Streams over a table stored as a folder of part files, and feeds without tags."""

from __future__ import annotations

import time

from feedlens.plans import grids, streams, trending, wearables
from feedlens.sources.tables import GRID_LINES, POSTS, read_table


def folder_copy(spark, data_dir, name, target, parts=4):
    """The table as part files with ascending modification times."""
    rows = read_table(spark, data_dir, name).coalesce(1).collect()
    schema = read_table(spark, data_dir, name).schema
    size = -(-len(rows) // parts)
    for at in range(0, len(rows), size):
        spark.createDataFrame(rows[at:at + size], schema).coalesce(1).write.mode("append").parquet(f"{target}/{name}.parquet")
        time.sleep(0.05)


def test_streams_read_folder_tables(spark, sf0001, tmp_path):
    for name in ("posts", "readings"):
        folder_copy(spark, sf0001, name, str(tmp_path))
    posts = read_table(spark, sf0001, "posts").distinct()
    assert streams.ingest_posts_stream(spark, str(tmp_path)).exceptAll(posts).count() == 0
    assert streams.ingest_posts_stream(spark, str(tmp_path)).count() == posts.count()
    latest = streams.latest_readings_stream(spark, str(tmp_path))
    expected = wearables.latest_readings(spark, sf0001)
    assert latest.count() == expected.count() and latest.exceptAll(expected).count() == 0


def test_a_feed_without_tags_gives_no_rows(spark, tmp_path):
    spark.createDataFrame([], POSTS).write.parquet(f"{tmp_path}/posts.parquet")
    assert trending.trending_tags(spark, str(tmp_path)).count() == 0
    assert trending.extract_hashtags(spark, str(tmp_path)).count() == 0


def test_padded_cells_are_valid(spark):
    lines = spark.createDataFrame([("f", 1, ",".join(["00000000001"] * 11)), ("f", 2, ",".join(["99999999999"] * 11))], GRID_LINES)
    good, bad = grids.parse_grid(lines)
    assert [r.c0 for r in good.collect()] == [1] and bad.count() == 1
