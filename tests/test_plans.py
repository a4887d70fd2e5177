"""Merges of saved snapshots, and the shape of plans that must stay cheap at scale."""

from __future__ import annotations

from feedlens.operators import readings
from feedlens.plans import snapshots, trending
from feedlens.sources import files
from feedlens.sources.tables import read_table

FILES = "path string, text string"


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_a_later_snapshot_without_records_replaces_an_earlier_one(spark, tmp_path):
    table = str(tmp_path / "counts")
    snapshots.create_count_table(spark, table)

    def merge(*rows):
        snaps = spark.createDataFrame(rows, FILES)
        snapshots.upsert_snapshots(spark, files.parse_count_records(snaps)[0], files.snapshot_keys(snaps), table)
        return sorted((r.tag, r.n, r.run) for r in snapshots.read_count_table(spark, table).collect())

    other_day = ("/s/run-1/tags-90000000/p", "(5,#z)\n")
    assert merge(("/s/run-1/tags-2000/p", "(3,#a)\n(1,#b)\n"), other_day) == [("#a", 3, "run-1"), ("#b", 1, "run-1"), ("#z", 5, "run-1")]
    assert merge(("/s/run-2/tags-2000/p", "")) == [("#z", 5, "run-1")]
    assert merge(("/s/run-1/tags-2000/p", "(3,#a)\n")) == [("#z", 5, "run-1")]
    assert merge(("/s/run-3/tags-2000/p", "(4,#c)\n")) == [("#c", 4, "run-3"), ("#z", 5, "run-1")]


def test_latest_readings_aggregate_by_hash(spark, sf0001):
    assert "SortAggregate" not in plan(readings.latest_readings(read_table(spark, sf0001, "readings")))


def test_top_tags_are_cut_before_they_meet(spark, sf0001):
    assert "WindowGroupLimit" in plan(trending.top_tags_30s(spark, sf0001))


def test_window_folders_read_back_as_written(spark, tmp_path):
    counts = spark.range(60).selectExpr("timestamp_seconds(2 * (id div 3)) as window_end", "cast(id % 3 + 1 as int) as pos",
                                        "concat('#t', id) as tag", "3 - id % 3 as n")
    root = str(tmp_path / "run-1")
    files.write_count_snapshots(counts, root)
    good, bad = files.read_count_snapshots(spark, root)
    assert sorted(good.select("window_end", "tag", "n").collect()) == sorted(counts.select("window_end", "tag", "n").collect())
    assert bad.count() == 0 and not list(tmp_path.rglob("part-*.crc")) and not list(tmp_path.rglob(".part-*"))
