"""Jobs that write a file per document or window take no more tasks, moves or names than the files need."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from feedlens.sources import files


def test_tasks_do_not_grow_with_files(spark, tmp_path):
    root = f"file://{tmp_path}/files"
    rows = spark.range(1500).select(F.format_string("/made up/%d/n.txt", "id").alias("path"),
                                    F.concat(F.lit("é\n"), "id").alias("text"))
    back = files.read_written_files(spark, root, parts=files.write_whole_files(rows, root))
    assert back.rdd.getNumPartitions() <= 4 * spark.sparkContext.defaultParallelism
    assert back.count() == 1500 and back.exceptAll(rows).count() == 0


def test_paths_that_look_alike_stay_apart(spark, tmp_path):
    paths = ["a", "a/b", "a/", "/a", "", "..", "../a", ".", "a@", "a@/b", "a%2Fb", "a+b", "a b", "é" * 150, "x" * 200, "x" * 200 + "/y", "x" * 201]
    rows = spark.createDataFrame([(p, s, f"{s}{i}\n") for i, p in enumerate(paths) for s in ("one", "..")], "path string, split string, text string")
    parts = files.write_whole_files(rows, f"{tmp_path}/files", ["split"])
    back = files.read_written_files(spark, f"{tmp_path}/files", ["split"], parts)
    assert sorted(back.collect()) == sorted(rows.collect())
    assert os.listdir(tmp_path) == ["files"]


def test_a_window_has_one_file_of_a_fixed_name(spark, tmp_path):
    # A task that runs again replaces its files; under new names it would add second ones.
    counts = spark.range(60).selectExpr("timestamp_seconds(id div 3 * 2) window_end", "cast(id % 3 as int) pos", "concat('#', id) tag", "9 - id % 3 n")
    files.write_count_snapshots(counts, f"{tmp_path}/run-1")
    found = {os.path.relpath(f"{d}/{n}", f"{tmp_path}/run-1") for d, _, names in os.walk(f"{tmp_path}/run-1") for n in names}
    assert found == {f"tags={i * 2000}/part-00000.txt" for i in range(20)}
    good, bad = files.read_count_snapshots(spark, f"{tmp_path}/run-1")
    assert bad.count() == 0 and good.select("window_end", F.col("seq").alias("pos"), "tag", "n").exceptAll(counts).count() == 0
    assert good.count() == 60
    with pytest.raises(FileExistsError):
        files.write_count_snapshots(counts, f"{tmp_path}/run-1")
