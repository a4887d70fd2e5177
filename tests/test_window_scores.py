"""Windows are scored from sums over buckets, without a row for every tag of every window."""

from __future__ import annotations

import datetime as dt

from feedlens.operators import trends
from feedlens.plans import corpus, streams

SECOND = 1_000_000


def test_each_distinct_tag_of_a_window_adds_its_values_once(spark):
    start = 1_767_225_570 * SECOND  # windows lie on both sides of the end of a span
    found = [(0, "a"), (2, "a"), (2, "b"), (6, "a"), (28, "b"), (30, "a"), (34, "b"), (62, "a"), (64, "new"), (90, "a"), (330, "b")]
    values = {"a": 1.0, "b": 10.0}
    buckets = spark.createDataFrame([(start + s * SECOND, t) for s, t in found], "b long, tag string")
    scores = spark.createDataFrame(list(values.items()), "tag string, s0 double")
    rows = trends.distinct_tag_sums(buckets, scores, 30 * SECOND, 2 * SECOND).selectExpr("unix_micros(window_end) e", "s0").collect()
    tags = {}
    for s, tag in found:
        for end in range(s + 2, s + 31, 2):
            tags.setdefault(start + end * SECOND, set()).add(tag)
    want = {end: sum(values[t] for t in held if t in values) or None for end, held in tags.items()}
    assert {r.e: r.s0 for r in rows} == want and len(rows) == len(want)


def test_no_stored_table_grows_with_the_windows_of_a_tag(spark, tmp_path, monkeypatch):
    start = dt.datetime(2026, 1, 1, tzinfo=dt.timezone.utc)
    posts = [(i, 1, start + dt.timedelta(seconds=i), "en", f"#orbit{i % 5} #comet made up") for i in range(200)]
    files = [(f"train/{label}/{i}", f"{label} {word} made up") for label, word in (("sky", "comet"), ("sea", "whale")) for i in range(3)]
    for name, rows, schema in (("posts", posts, "post_id long, user_id long, ts timestamp, lang string, text string"),
                               ("train_files", files, "path string, text string"), ("stop_words", [("the",)], "word string"),
                               ("lemma_forms", [("comets", "comet")], "form string, lemma string")):
        spark.createDataFrame(rows, schema).coalesce(1).write.parquet(f"{tmp_path}/{name}.parquet")
    sizes, store = [], corpus.materialize
    def watched(df, *name):
        stored = store(df, *name)
        sizes.append(stored.count())
        return stored
    monkeypatch.setattr(corpus, "materialize", watched)
    got = streams.classify_trends_stream(spark, str(tmp_path))
    assert got.count() == 114 and {r.label for r in got.select("label").distinct().collect()} == {"sky"}
    assert 0 < max(sizes) <= 2 * len(posts)
