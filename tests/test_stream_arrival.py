"""Streams over part files whose modification times contradict their names, and going on later."""

from __future__ import annotations

import os

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from feedlens.operators import trends
from feedlens.plans import streams, trending, wearables
from feedlens.session import fresh_dir
from feedlens.sources.tables import arrival_groups, read_table
from feedlens.streaming import runner
from tests.oracle import assert_same


def cut(source, folder, name, parts, only=None):
    """Part files in row order; the first has the latest modification time."""
    table = pq.read_table(os.path.join(source, f"{name}.parquet"))
    step = -(-table.num_rows // parts)
    os.makedirs(f"{folder}/{name}.parquet", exist_ok=True)
    for i in range(parts) if only is None else only:
        path = f"{folder}/{name}.parquet/part-{i:03d}, {{a}}.parquet"
        pq.write_table(table.slice(i * step, step), path)
        os.utime(path, (1_700_000_000 - i * 86_400 * 9,) * 2)


@pytest.fixture
def one_file_a_batch(monkeypatch):
    monkeypatch.setattr(runner, "FILES_PER_BATCH", 1)


def test_groups_follow_names_where_times_do_not(spark, sf0001, tmp_path):
    cut(sf0001, str(tmp_path), "posts", 3)
    path = f"{tmp_path}/posts.parquet"
    names = sorted(os.listdir(path))
    names = [n for n in names if not n.startswith(".")]
    assert arrival_groups(spark, path, 2) == [names[:2], names[2:]]
    assert arrival_groups(spark, path, 3) == [None]
    for i, name in enumerate(names):
        os.utime(f"{path}/{name}", (1_700_000_000 + i,) * 2)
    assert arrival_groups(spark, path, 1) == [None]
    assert arrival_groups(spark, f"{sf0001}/posts.parquet") == [None]


def test_windows_count_every_post_in_time(spark, sf0001, tmp_path, one_file_a_batch):
    cut(sf0001, str(tmp_path), "posts", 4)
    got = streams.stream_counts_60s(spark, str(tmp_path))
    late = trends.late_posts(read_table(spark, str(tmp_path), "posts"))
    on_time = read_table(spark, sf0001, "posts").join(late, "post_id", "left_anti")
    least = trends.window_counts(trends.tag_occurrences(on_time)).select("window_end", "tag", F.col("n").alias("least"))
    assert least.join(got, ["window_end", "tag"], "left").filter("n is null or n < least").count() == 0


def test_late_posts_are_kept_once_across_restarts(spark, sf0001, tmp_path, one_file_a_batch):
    work = fresh_dir(spark, "late-test")
    want = {(r.post_id, r.ts, r.max_seen) for r in trending.late_posts(spark, sf0001).collect()}
    for only in ([0, 1], [2], [3], []):
        cut(sf0001, str(tmp_path), "posts", 4, only)
        rows = streams.stream_late_posts(spark, str(tmp_path), work)
    got = rows.withColumn("seen", F.col("watermark") + F.expr("interval 10 seconds")).collect()
    assert {(r.post_id, r.ts, r.seen) for r in got} == want and len(got) == len(want) > 0
    assert rows.columns == ["post_id", "user_id", "ts", "lang", "text", "watermark"]
    posts = read_table(spark, sf0001, "posts").distinct()
    assert rows.drop("watermark").exceptAll(posts).count() == 0
    # The batches do not matter: one batch of all posts gives the same rows.
    assert streams.stream_late_posts(spark, sf0001).exceptAll(rows).count() == 0


def test_latest_readings_go_on_in_the_same_folder(spark, sf0001, tmp_path, one_file_a_batch):
    work = fresh_dir(spark, "latest-test")
    for only in ([0, 2], [1, 3], []):
        cut(sf0001, str(tmp_path), "readings", 4, only)
        got = streams.latest_readings_stream(spark, str(tmp_path), work)
    want = wearables.latest_readings(spark, sf0001)
    assert got.count() == want.count() and got.exceptAll(want).count() == 0


def test_windows_stay_open_while_more_is_to_come(spark, sf0001, tmp_path, one_file_a_batch):
    work = fresh_dir(spark, "more-test")
    cut(sf0001, str(tmp_path), "posts", 2, [0])
    first = streams.stream_counts_30s(spark, str(tmp_path), work, more=True).count()
    cut(sf0001, str(tmp_path), "posts", 2, [1])
    last = streams.stream_counts_30s(spark, str(tmp_path), work)
    assert last.groupBy("window_end", "tag").count().filter("count > 1").count() == 0
    assert 0 < first < last.count()
