"""The state of window streams grows with open buckets, not with posts; a post delivered again counts once."""

from __future__ import annotations

import datetime as dt

from feedlens.operators import trends
from feedlens.plans import streams


def test_busy_seconds_take_one_row_of_state_per_bucket(spark, tmp_path, monkeypatch):
    start = dt.datetime(2026, 1, 1, tzinfo=dt.timezone.utc)
    schema = "post_id long, user_id long, ts timestamp, lang string, text string"
    def add(ids):
        rows = [(i, 1, start + dt.timedelta(milliseconds=5 * i), "en", f"#a #a #{i % 3} made up") for i in ids]
        spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(f"{tmp_path}/posts.parquet")
    states, begin = [], streams.runner.start
    def watched(*args, **kwargs):
        query = begin(*args, **kwargs)
        query.awaitTermination()
        states.extend(s.numRowsTotal for p in query.recentProgress for s in p.stateOperators)
        return query
    monkeypatch.setattr(streams.runner, "start", watched)
    work = f"{tmp_path}/work"
    add([*range(2000), *range(1990, 2000)])
    streams.stream_counts_60s(spark, str(tmp_path), work, more=True)
    add(range(1900, 2400))  # the first hundred come again
    got = streams.stream_counts_60s(spark, str(tmp_path), work)
    posts = spark.read.parquet(f"{tmp_path}/posts.parquet")
    want = trends.window_counts(trends.tag_occurrences(posts)).select("window_end", "tag", "n")
    assert got.count() == want.count() > 0 and got.exceptAll(want).count() == 0
    assert 0 < max(states) <= 8
