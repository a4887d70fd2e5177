"""Bursts of tags: the hours in which a tag is used far more than its usual share.

A tag is calm at its share ``p`` of all occurrences or bursts at twice that.  Each
state has a cost for what an hour shows, and every start of a burst has one more; the
cheapest sequence of states tells the bursts.  A burst begins and ends in
hours with the tag, so only those are kept, with the occurrences of all tags before them.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

HOUR = 3_600_000_000
FOUND = "array<struct<first:bigint,last:bigint,n:bigint,weight:double>>"


def burst_runs(hours: list[int], own: list[int], all_tags: list[int], before: list[int], p: float, start: float) -> list[dict]:
    """Bursts of one tag, given its hours in order, its and all occurrences there, and all before each.

    ``start`` is the cost of starting a burst.  Of equally cheap sequences, the one with fewer bursting hours counts.
    """
    if p >= 0.5:
        return []
    more, less = math.log(2), math.log((1 - 2 * p) / (1 - p))
    # (saved against staying calm, -bursting hours, run so far and those before it)
    calm: tuple = (0.0, 0, None)
    burst: tuple | None = None
    seen = 0
    for hour, r, d, b in zip(hours, own, all_tags, before, strict=True):
        gain = r * more + (d - r) * less
        fresh = (calm[0] - start + gain, calm[1] - 1, (hour, hour, r, gain, calm[2]))
        if burst is not None:
            first, last, n, weight, rest = burst[2]
            bridge = (b - seen) * less  # the hours between, without the tag
            longer = (burst[0] + bridge + gain, burst[1] - (hour - last), (first, hour, n + r, weight + bridge + gain, rest))
            fresh = max(fresh, longer, key=lambda s: s[:2])
        burst, seen = fresh, b + d
        calm = max(calm, burst, key=lambda s: s[:2])
    found, run = [], calm[2]
    while run is not None:
        found.append(dict(zip(("first", "last", "n", "weight"), run[:4], strict=True)))
        run = run[4]
    return found


def tag_bursts(tags: DataFrame) -> DataFrame:
    """``tag, burst_start, burst_end, n, weight`` for every burst of every tag, from tag occurrences ``ts, tag``.

    ``weight`` is what a burst saves against staying calm, without the cost of its start.
    """
    counts = tags.groupBy(F.floor(F.unix_micros("ts") / HOUR).alias("hour"), "tag").agg(F.count(F.lit(1)).alias("r"))
    # One row per hour: their number is that of the hours which the feed spans.
    hours = {r.hour: r.d for r in counts.groupBy("hour").agg(F.sum("r").alias("d")).collect()}
    if not hours:
        return tags.sparkSession.createDataFrame([], "tag string, burst_start timestamp, burst_end timestamp, n long, weight double")
    before, total = {}, 0
    for hour in sorted(hours):
        before[hour], total = total, total + hours[hour]
    start = math.log(max(hours) - min(hours) + 1)

    def runs(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        kind = pa.list_(pa.struct([("first", pa.int64()), ("last", pa.int64()), ("n", pa.int64()), ("weight", pa.float64())]))
        for rows in batches:
            out = []
            for row in rows.to_pylist():
                at, own = [x["hour"] for x in row], [x["r"] for x in row]
                out.append(burst_runs(at, own, [hours[h] for h in at], [before[h] for h in at], sum(own) / total, start))
            yield pa.array(out, kind)

    found = (counts.groupBy("tag").agg(F.array_sort(F.collect_list(F.struct("hour", "r"))).alias("hours"))
             .select("tag", F.inline(F.arrow_udf(runs, FOUND)("hours"))))
    return found.select("tag", F.timestamp_micros(F.col("first") * HOUR).alias("burst_start"),
                        F.timestamp_micros((F.col("last") + 1) * HOUR).alias("burst_end"), "n", "weight")
