"""Ranks within groups that spread over several tasks."""

from __future__ import annotations

from pyspark.sql import functions as F

from feedlens.operators.ordering import ranked


def test_places_go_on_where_a_group_spans_ranges(spark):
    rows = [("large", i * 7919 % 5000) for i in range(5000)] + [(f"small{i % 40}", i) for i in range(200)] + [(None, 1), (None, 2)]
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        df = spark.createDataFrame(rows, "g string, v int")
        got = {(r.g, r.v): r.place for r in ranked(df, "g", [F.desc("v")], "place").collect()}
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    want = {(g, v): 1 + sum(1 for h, w in rows if h == g and w > v) for g, v in rows if g != "large"}
    assert got == want | {("large", v): 5000 - v for v in range(5000)}
