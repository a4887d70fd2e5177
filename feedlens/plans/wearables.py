"""Wearable-sensor jobs over the ``readings`` table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from feedlens.operators import readings as ops
from feedlens.sources.tables import read_table


def select_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Step-count and heart-rate events with their reading value."""
    return ops.select_readings(read_table(spark, data_dir, "readings"))


def latest_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each device's latest step count and heart rate."""
    return ops.latest_readings(read_table(spark, data_dir, "readings"))


def latest_by_sensor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest event of every sensor of every device."""
    return ops.latest_by_sensor(read_table(spark, data_dir, "readings"))


def daily_steps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Steps walked per device and UTC day."""
    return ops.daily_steps(read_table(spark, data_dir, "readings"))


def heart_rate_at_steps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every step reading with the heart rate that its device had last measured."""
    return ops.heart_rate_at_steps(read_table(spark, data_dir, "readings"))


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB) for the same results.

_SELECTED_CTE = """
s AS (SELECT DISTINCT reading_id, device_id, ts, sensor, "values"[1] AS value FROM readings
      WHERE sensor IN ('step_counter', 'heart_rate') AND len("values") > 0)"""

SELECT_READINGS_SQL = "WITH " + _SELECTED_CTE + "\nSELECT * FROM s"

LATEST_READINGS_SQL = "WITH " + _SELECTED_CTE + """,
r AS (SELECT *, row_number() OVER (PARTITION BY device_id, sensor ORDER BY ts DESC, reading_id DESC) AS k
      FROM s)
SELECT device_id,
       max(value) FILTER (WHERE sensor = 'step_counter' AND k = 1) AS steps,
       max(ts) FILTER (WHERE sensor = 'step_counter' AND k = 1) AS steps_ts,
       max(value) FILTER (WHERE sensor = 'heart_rate' AND k = 1) AS heart_rate,
       max(ts) FILTER (WHERE sensor = 'heart_rate' AND k = 1) AS heart_rate_ts
FROM r GROUP BY device_id"""

LATEST_BY_SENSOR_SQL = """
WITH r AS (SELECT DISTINCT reading_id, device_id, ts, sensor, "values" FROM readings WHERE len("values") > 0),
k AS (SELECT *, row_number() OVER (PARTITION BY device_id, sensor ORDER BY ts DESC, reading_id DESC) AS k
      FROM r)
SELECT device_id, sensor, reading_id, ts, "values" FROM k WHERE k = 1"""

DAILY_STEPS_SQL = """
WITH r AS (SELECT DISTINCT reading_id, device_id, ts, "values"[1] AS v FROM readings
           WHERE sensor = 'step_counter' AND isfinite("values"[1]) AND "values"[1] >= 0),
d AS (SELECT *, lag(v) OVER (PARTITION BY device_id ORDER BY ts, reading_id) AS p FROM r)
SELECT device_id, ts::DATE AS day,
       sum(CASE WHEN p IS NULL THEN 0 WHEN v < p THEN v ELSE v - p END)::DOUBLE AS steps
FROM d GROUP BY ALL"""

HEART_RATE_AT_STEPS_SQL = """
WITH r AS (SELECT DISTINCT reading_id, device_id, ts, sensor, "values"[1] AS v FROM readings WHERE isfinite("values"[1])),
h AS (SELECT device_id, ts, arg_max(v, reading_id) AS v FROM r WHERE sensor = 'heart_rate' GROUP BY ALL)
SELECT s.reading_id, s.device_id, s.ts, s.v AS steps, h.v AS heart_rate, h.ts AS heart_rate_ts
FROM r s ASOF LEFT JOIN h ON h.device_id = s.device_id AND h.ts <= s.ts WHERE s.sensor = 'step_counter'"""
