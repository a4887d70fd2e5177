"""Sliding windows are counted from buckets that meet once for many windows."""

from __future__ import annotations

import datetime as dt

from feedlens.operators import trends


def test_windows_are_fanned_out_after_the_shuffle(spark):
    seconds = [-3, 0, 1, 2, 541, 598, 599, 600, 601, 655, 1199]  # around the epoch and the ends of spans
    start = dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)
    tags = spark.createDataFrame([(start + dt.timedelta(seconds=s), f"#{s % 2}") for s in seconds], "ts timestamp, tag string")
    rows = lambda spread: sorted(map(tuple, trends.window_counts(tags, "60 seconds", "2 seconds", spread).collect()))
    assert rows(True) == rows(False)
    assert sum(r[3] for r in rows(True)) == 30 * len(seconds)
    plan = trends.window_counts(tags, spread=True)._jdf.queryExecution().executedPlan().toString()
    assert plan.index("[end_us#") < plan.index("Exchange")
