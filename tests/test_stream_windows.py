"""Streams count windows from closed buckets, so their state has no row for every window of a tag."""

from __future__ import annotations

import datetime as dt

from feedlens.plans import streams
from feedlens.sources.tables import POSTS


def test_state_holds_buckets_and_windows_go_on_over_calls(spark, tmp_path, monkeypatch):
    start = dt.datetime(2026, 1, 1, tzinfo=dt.timezone.utc)
    post = lambda s: (s, s % 3, start + dt.timedelta(seconds=s), "en", f"#{s % 2} made up")
    names = {f.name for f in POSTS.fields}
    assert names == {"post_id", "user_id", "ts", "lang", "text"}
    order = ["post_id", "user_id", "ts", "lang", "text"]
    add = lambda seconds: (spark.createDataFrame([post(s) for s in seconds], "post_id long, user_id long, ts timestamp, lang string, text string")
                           .select(*order).coalesce(1).write.mode("append").parquet(f"{tmp_path}/posts.parquet"))
    states = []
    kept = streams.runner.start
    def watched(*args, **kwargs):
        query = kept(*args, **kwargs)
        query.awaitTermination()
        states.extend(s.numRowsTotal for p in query.recentProgress for s in p.stateOperators)
        return query
    monkeypatch.setattr(streams.runner, "start", watched)
    work = f"{tmp_path}/work"
    add(range(0, 40))
    streams.stream_counts_60s(spark, str(tmp_path), work, more=True)
    add([*range(40, 50), 200])
    got = sorted(map(tuple, streams.stream_counts_60s(spark, str(tmp_path), work).collect()))
    want = {}
    for s in [*range(50), 200]:
        for k in range(1, 31):
            key = (start + dt.timedelta(seconds=s // 2 * 2 + 2 * k), f"#{s % 2}")
            want[key] = want.get(key, 0) + 1
    assert [(e.astimezone(dt.timezone.utc), t, n) for e, t, n in got] == sorted((e, t, n) for (e, t), n in want.items())
    assert 0 < max(states) <= 60
