"""Hashtags of friends travel as one list per author and day."""

from __future__ import annotations

import datetime as dt

from feedlens.operators import trends


def test_tags_of_friends_meet_in_one_shuffle(spark):
    day = dt.datetime(2026, 1, 1, 12, tzinfo=dt.timezone.utc)
    used = [(1, "#a"), (1, "#a"), (1, "#b"), (2, "#b"), (2, "#b"), (3, "#c")]
    tags = spark.createDataFrame([(user, day, tag) for user, tag in used], "user_id long, ts timestamp, tag string")
    friends = spark.createDataFrame([(9, 1), (9, 2), (1, 9)], "user_id long, friend long")
    found = trends.friend_tags(tags, friends, k=2)
    assert [tuple(r)[1:] for r in found.orderBy("rnk").collect()] == [(9, 1, "#b", 3, 2), (9, 2, "#a", 2, 1)]
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert plan.index("Join") > plan.index("Exchange") and plan[:plan.index("Join")].count("Exchange") == 1
