"""Approximate queries checked against exact counts within their error bounds."""

from __future__ import annotations

from pyspark.sql import functions as F

from feedlens.operators import trends
from feedlens.plans import trending
from feedlens.sources.tables import read_table


def test_distinct_estimate_bounds(spark, sf001):
    est = trending.approx_distinct_tags(spark, sf001)
    exact = trends.window_totals(trends.window_counts(
        trends.tag_occurrences(read_table(spark, sf001, "posts")), "60 seconds", "2 seconds"))
    joined = exact.join(est, "window_end", "full")
    assert joined.filter(F.col("est").isNull() | F.col("total").isNull()).count() == 0
    err = F.abs(F.col("est") - F.col("total")) / F.col("total")
    rows = joined.select(err.alias("e"), "total").collect()
    assert all(r.e <= 0.15 for r in rows)
    assert sum(r.e <= 0.05 for r in rows) >= 0.99 * len(rows)
    assert all(r.e <= 0.02 for r in rows if r.total <= 100)


def test_heavy_hitter_bounds(spark, sf001):
    got = trending.heavy_tags_hourly(spark, sf001)
    counts = trends.tumbling_tag_counts(trends.tag_occurrences(read_table(spark, sf001, "posts")))
    totals = counts.groupBy("window_start").agg(F.sum("n").alias("t"))
    exact = counts.join(totals, "window_start").select("window_start", "tag", F.col("n").alias("c"), "t")
    joined = exact.join(got, ["window_start", "tag"], "left")
    must = joined.filter(F.col("c") >= 0.01 * F.col("t"))
    assert must.filter(F.col("n").isNull()).count() == 0
    assert joined.filter(F.col("n").isNotNull() & (F.col("c") < 0.009 * F.col("t"))).count() == 0
    off = joined.filter(F.col("n").isNotNull() & (F.abs(F.col("n") - F.col("c")) > 0.001 * F.col("t")))
    assert off.count() == 0
    assert got.count() > 0
