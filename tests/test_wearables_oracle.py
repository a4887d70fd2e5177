"""Wearable jobs against their DuckDB statements on the sf0.01 tables."""

from __future__ import annotations

import pytest

from feedlens.plans import wearables
from tests.oracle import assert_same

PAIRS = [
    ("select_readings", wearables.SELECT_READINGS_SQL),
    ("latest_readings", wearables.LATEST_READINGS_SQL),
    ("latest_by_sensor", wearables.LATEST_BY_SENSOR_SQL),
    ("daily_steps", wearables.DAILY_STEPS_SQL),
    ("heart_rate_at_steps", wearables.HEART_RATE_AT_STEPS_SQL),
]


@pytest.mark.parametrize("name,sql", PAIRS, ids=[p[0] for p in PAIRS])
def test_matches_sql(spark, sf001, name, sql):
    df = getattr(wearables, name)(spark, sf001)
    assert assert_same(df, sql, sf001) > 0


@pytest.mark.parametrize("name,sql", PAIRS, ids=[p[0] for p in PAIRS])
def test_matches_sql_on_odd_rows(spark, data_root, name, sql):
    odd = f"{data_root}/odd"
    assert assert_same(getattr(wearables, name)(spark, odd), sql, odd) > 0
