"""Snapshot, grid and window-classification jobs against DuckDB on sf0.01."""

from __future__ import annotations

import pytest

from feedlens.plans import corpus, grids, snapshots, trending
from tests.oracle import assert_same

PAIRS = [
    (snapshots.count_files_parse, snapshots.COUNT_FILES_PARSE_SQL),
    (snapshots.snapshot_upsert, snapshots.SNAPSHOT_UPSERT_SQL),
    (grids.grid_scan, grids.GRID_SCAN_SQL),
    (corpus.classify_trends, corpus.CLASSIFY_TRENDS_SQL),
]

TEXT_EXPORT_SQL = "WITH c AS (" + trending.WINDOW_COUNTS_30S_SQL + ") SELECT window_end, tag, n FROM c"


@pytest.mark.parametrize("job,sql", PAIRS, ids=[p[0].__name__ for p in PAIRS])
def test_matches_sql(spark, sf001, job, sql):
    assert assert_same(job(spark, sf001), sql, sf001) > 0


def test_text_export_round_trip(spark, sf0001):
    # one folder per window: the smallest tables keep the file count modest
    got = snapshots.window_counts_text_export(spark, sf0001)
    assert assert_same(got, TEXT_EXPORT_SQL, sf0001) > 0


def test_sequence_export_round_trip(spark, sf001):
    back = snapshots.window_counts_sequence_export(spark, sf001)
    rows = back.orderBy("pos").collect()
    assert rows and len({r.window_end for r in rows}) == 1
    counts = [r.n for r in rows]
    assert counts == sorted(counts, reverse=True)
