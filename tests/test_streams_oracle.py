"""Streaming jobs, drained over a whole table, against batch results and SQL."""

from __future__ import annotations

import pytest

from feedlens.plans import corpus, streams, trending, wearables
from tests.oracle import assert_same

# One micro-batch holds the whole table, so no post is late and every
# stream must equal its exact batch statement.
PAIRS = [
    ("stream_counts_60s", trending.WINDOW_COUNTS_60S_SQL),
    ("stream_counts_30s", "WITH c AS (" + trending.WINDOW_COUNTS_30S_SQL + ") SELECT window_end, tag, n FROM c"),
    ("trending_tags_stream", trending.TRENDING_TAGS_SQL),
    ("trend_digest_feed", trending.DIGEST_COMPACT_SQL),
    ("tag_snapshot_stream", trending.WINDOW_COUNTS_30S_SQL),
    ("classify_trends_stream", corpus.CLASSIFY_TRENDS_SQL),
    ("ingest_posts_stream", "SELECT DISTINCT * FROM posts"),
    ("ingest_readings_stream", 'SELECT DISTINCT * FROM readings WHERE len("values") > 0'),
    ("latest_readings_stream", wearables.LATEST_READINGS_SQL),
]


@pytest.mark.parametrize("name,sql", PAIRS, ids=[p[0] for p in PAIRS])
def test_stream_matches_sql(spark, sf0001, name, sql):
    df = getattr(streams, name)(spark, sf0001)
    assert assert_same(df, sql, sf0001) > 0


def test_preview_has_at_most_ten_rows_per_batch(spark, sf0001):
    rows = streams.stream_preview(spark, sf0001).groupBy("batch").count().collect()
    assert rows and all(r["count"] <= 10 for r in rows)
