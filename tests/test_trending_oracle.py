"""Trending jobs against their DuckDB statements on the sf0.01 tables."""

from __future__ import annotations

import pytest

from feedlens.plans import trending
from tests.oracle import assert_same

PAIRS = [
    ("extract_hashtags", trending.EXTRACT_HASHTAGS_SQL),
    ("keyword_filter", trending.KEYWORD_FILTER_SQL),
    ("trending_tags", trending.TRENDING_TAGS_SQL),
    ("trending_tags_keywords", trending.TRENDING_TAGS_KEYWORDS_SQL),
    ("window_counts_60s", trending.WINDOW_COUNTS_60S_SQL),
    ("window_counts_30s", trending.WINDOW_COUNTS_30S_SQL),
    ("sort_counts", trending.SORT_COUNTS_SQL),
    ("top_tags_30s", trending.TOP_TAGS_30S_SQL),
    ("distinct_tag_total", trending.DISTINCT_TAG_TOTAL_SQL),
    ("digest_report", trending.DIGEST_REPORT_SQL),
    ("digest_compact", trending.DIGEST_COMPACT_SQL),
    ("hourly_tag_counts", trending.HOURLY_TAG_COUNTS_SQL),
    ("related_tags", trending.RELATED_TAGS_SQL),
    ("late_posts", trending.LATE_POSTS_SQL),
]


@pytest.mark.parametrize("name,sql", PAIRS, ids=[p[0] for p in PAIRS])
def test_matches_sql(spark, sf001, name, sql):
    df = getattr(trending, name)(spark, sf001)
    assert assert_same(df, sql, sf001) > 0
