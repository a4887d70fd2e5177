"""Streams over several arrival-ordered files, with a restart in the middle."""

from __future__ import annotations

import os
import shutil

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from feedlens.operators import trends
from feedlens.session import fresh_dir
from feedlens.sources.tables import read_table, stream_table
from feedlens.streaming import runner
from feedlens.streaming import trends as st

PARTS = 4


def split_posts(src_dir: str, dst_dir: str) -> list[str]:
    """Cut the posts file into PARTS files in arrival (row) order."""
    table = pq.read_table(os.path.join(src_dir, "posts.parquet"))
    step = -(-table.num_rows // PARTS)
    paths = []
    for i in range(PARTS):
        path = os.path.join(dst_dir, f"posts-{i:03d}.parquet")
        pq.write_table(table.slice(i * step, step), path)
        paths.append(path)
    return paths


def test_restart_resumes_without_repeats(spark, sf0001, tmp_path):
    staged = tmp_path / "staged"
    live = tmp_path / "live" / "posts.parquet"  # a table stored as a folder of part files
    staged.mkdir()
    live.mkdir(parents=True)
    parts = split_posts(sf0001, str(staged))
    work = fresh_dir(spark, "restart-test")
    marker, checkpoint, out = f"{work}/marker", f"{work}/checkpoint", f"{work}/counts"
    runner.prepare_marker_dir(spark, marker)

    def build():
        posts = runner.with_end_marker(spark, stream_table(spark, str(live.parent), "posts", 1), marker)
        counts = st.stream_tag_counts(posts, "60 seconds", "2 seconds")
        return runner.start(counts, checkpoint, st.counts_sink(out), "append", {"availableNow": True})

    for path in parts[:2]:
        shutil.copy(path, live)
    runner.drain(build)
    for path in parts[2:]:
        shutil.copy(path, live)
    runner.drain(build)
    runner.mark_end_of_input(spark, marker)
    runner.drain(build)

    got = spark.read.parquet(out).select("window_end", "tag", "n")
    # each window is emitted once
    assert got.groupBy("window_end", "tag").count().filter("count > 1").count() == 0
    exact = trends.window_counts(trends.tag_occurrences(read_table(spark, sf0001, "posts")),
                                 "60 seconds", "2 seconds")
    late = trends.late_posts(spark.read.parquet(*parts).select(
        "post_id", "user_id", "ts", "lang", "text"), "10 seconds")
    on_time = read_table(spark, sf0001, "posts").join(late.select("post_id"), "post_id", "left_anti")
    floor = trends.window_counts(trends.tag_occurrences(on_time), "60 seconds", "2 seconds")
    joined = (exact.select("window_end", "tag", F.col("n").alias("hi"))
              .join(floor.select("window_end", "tag", F.col("n").alias("lo")), ["window_end", "tag"], "left")
              .join(got, ["window_end", "tag"], "full"))
    # no window or tag outside the exact result; every count within bounds
    assert joined.filter(F.col("hi").isNull()).count() == 0
    bad = joined.filter(F.coalesce("n", F.lit(0)) > F.col("hi")) \
                .union(joined.filter(F.coalesce("n", F.lit(0)) < F.coalesce("lo", F.lit(0))))
    assert bad.count() == 0
    assert got.count() > 0
