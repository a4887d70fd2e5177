"""Wearable sensor operators: selected readings and latest values per device.

"Latest" is the greatest ``(ts, reading_id)``, so an event that arrives
later but was taken earlier never wins and equal times go to the higher id.
Latest-value aggregates use ``max_by``, which Spark combines on the map side,
so a device sending a tenth of all events is reduced before the shuffle; and
since copies of an event are identical rows, they need no separate
de-duplication for a maximum.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedlens.functions.columns import utc_day

# Sensors the wearable screen shows, with the output column each feeds.
SHOWN_SENSORS = {"step_counter": "steps", "heart_rate": "heart_rate"}


def usable(readings: DataFrame) -> DataFrame:
    """Readings whose ``values`` array holds at least one element."""
    return readings.filter(F.col("values").isNotNull() & (F.size("values") > 0))


def select_readings(readings: DataFrame, sensors=tuple(SHOWN_SENSORS)) -> DataFrame:
    """Step-count and heart-rate events with their first value, one per id."""
    chosen = usable(readings.filter(F.col("sensor").isin(*sensors)))
    return (chosen.select("reading_id", "device_id", "ts", "sensor",
                          F.get("values", 0).alias("value"))
            .distinct())


def moment() -> Column:
    """``(ts, reading_id)`` as one number of the same order, nulls first.

    Aggregates of numbers are hashed, while those of structs sort their input.
    """
    return F.expr("""cast(coalesce(unix_micros(ts), -100000000000000000L) as decimal(18,0)) * 20000000000000000000BD
                     + cast(coalesce(reading_id, -9223372036854775807L) as decimal(19,0))""")


def latest_readings(readings: DataFrame) -> DataFrame:
    """Per device: the latest step count and heart rate, with their times."""
    chosen = usable(readings.filter(F.col("sensor").isin(*SHOWN_SENSORS))).select(
        "device_id", "sensor", "ts", F.get("values", 0).alias("value"), moment().alias("moment"))
    aggs = []
    for sensor, name in SHOWN_SENSORS.items():
        order = F.when(F.col("sensor") == sensor, F.col("moment"))
        aggs += [F.max_by("value", order).alias(name), F.max_by("ts", order).alias(f"{name}_ts")]
    return chosen.groupBy("device_id").agg(*aggs)


def latest_by_sensor(readings: DataFrame) -> DataFrame:
    """Latest usable event of every sensor of every device."""
    latest = F.max_by(F.struct("reading_id", "ts", "values"), F.struct("ts", "reading_id"))
    return (usable(readings).groupBy("device_id", "sensor").agg(latest.alias("r"))
            .select("device_id", "sensor", "r.reading_id", "r.ts", "r.values"))


def daily_steps(readings: DataFrame) -> DataFrame:
    """Steps per device and UTC day from step counters, whose running totals restart at 0.

    A reading adds its rise over the device's reading before it, or its whole
    value after a restart; the device's first adds nothing.  Readings are compared
    within a day, and only the first and last value of each day across days, so
    no task has to order all readings of a busy device.
    """
    value = F.get("values", 0)
    totals = (readings.filter((F.col("sensor") == "step_counter") & (value >= 0) & (value < float("inf")))
              .select("reading_id", "device_id", "ts", value.alias("value")).distinct()
              .withColumn("day", utc_day(F.col("ts"))))
    order = F.struct("ts", "reading_id")

    def added(now: str, before: str):
        rise = F.when(F.col(now) < F.col(before), F.col(now)).otherwise(F.col(now) - F.col(before))
        return F.coalesce(rise, F.lit(0.0))

    within = Window.partitionBy("device_id", "day").orderBy("ts", "reading_id")
    days = (totals.withColumn("before", F.lag("value").over(within))
            .withColumn("added", F.when(F.col("before").isNotNull(), added("value", "before")).otherwise(0.0))
            .groupBy("device_id", "day")
            .agg(F.sum("added").alias("inside"), F.min_by("value", order).alias("first"), F.max_by("value", order).alias("last")))
    days = days.withColumn("carried", F.lag("last").over(Window.partitionBy("device_id").orderBy("day")))
    overnight = F.when(F.col("carried").isNotNull(), added("first", "carried")).otherwise(0.0)
    return days.select("device_id", "day", (F.col("inside") + overnight).alias("steps"))


def heart_rate_at_steps(readings: DataFrame, slice_seconds: int = 3600) -> DataFrame:
    """Every usable step reading with the heart rate that its device had last measured.

    Readings count if their first value is a finite number.  The latest heart rate
    is the one of greatest ``(ts, reading_id)`` not after the step reading; one of
    the same time counts.  Readings are compared within slices of time, and from slice to slice
    only the last heart rate is carried on, so no task holds a busy device's history.
    """
    value = F.get("values", 0)
    chosen = (readings.filter(F.col("sensor").isin(*SHOWN_SENSORS) & (F.abs(value) < float("inf")))
              .select("reading_id", "device_id", "ts", "sensor", value.alias("value")).distinct()
              .withColumn("slice", F.floor(F.unix_micros("ts") / (slice_seconds * 1_000_000))))
    rate = F.when(F.col("sensor") == "heart_rate", F.struct("ts", "reading_id", "value"))
    up_to_now = Window.partitionBy("device_id", "slice").orderBy("ts").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    earlier = Window.partitionBy("device_id").orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    carried = (chosen.groupBy("device_id", "slice").agg(F.max(rate).alias("last"))
               .select("device_id", "slice", F.max("last").over(earlier).alias("carried")))
    return (chosen.withColumn("rate", F.max(rate).over(up_to_now)).filter(F.col("sensor") == "step_counter")
            .join(carried, ["device_id", "slice"]).withColumn("rate", F.coalesce("rate", "carried"))
            .select("reading_id", "device_id", "ts", F.col("value").alias("steps"),
                    F.col("rate.value").alias("heart_rate"), F.col("rate.ts").alias("heart_rate_ts")))
