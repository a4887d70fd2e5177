"""Mutual friends kept from changes, and friend suggestions, on small graphs made up for the tests."""

from __future__ import annotations

import datetime as dt
import random
from collections import Counter, defaultdict

from feedlens.operators.suggest import friend_suggestions
from feedlens.session import fresh_dir
from feedlens.sources.tables import FRIEND_CHANGES, FRIEND_LISTS
from feedlens.streaming import friends

NOON = dt.datetime(2026, 3, 14, 12)


def graph(draw, users, degree, hubs=()):
    lists = defaultdict(set)
    for u in range(users):
        for v in draw.sample(range(users), degree) + [h for h in hubs if draw.random() < 0.6]:
            if u != v:
                lists[u].add(v)
                if draw.random() < 0.8:
                    lists[v].add(u)
    return lists


def mutual(lists):
    return {(a, b): sorted(lists[a] & lists[b]) for a in lists for b in lists[a] if a < b and a in lists[b]}


def test_every_batch_leaves_what_a_fresh_run_gives(spark):
    draw = random.Random(11)
    lists = graph(draw, 25, 3, hubs=[0])
    store = fresh_dir(spark, "upkeep-test")
    adjacency = spark.createDataFrame([(u, sorted(f)) for u, f in lists.items()], FRIEND_LISTS)
    friends.create_store(spark, store, adjacency)
    last: dict[tuple[int, int], tuple] = {}
    sent = []
    for batch in range(4):
        rows = []
        for i in range(25):
            u, v = draw.sample(range(28), 2) if i else (3, 3)
            ts = NOON + dt.timedelta(seconds=draw.randrange(60))  # many equal and late times
            rows.append((batch * 100 + i, u, v, ts, draw.random() < 0.5))
        rows += draw.sample(sent, min(5, len(sent))) + rows[:2]  # copies, also of earlier batches
        sent += rows
        for change_id, u, v, ts, added in rows:
            pair = (min(u, v), max(u, v))
            if u != v and (pair not in last or (ts, change_id) > last[pair][0]):
                last[pair] = ((ts, change_id), added)
        now = defaultdict(set, {u: set(f) for u, f in lists.items()})
        for (a, b), (_, added) in last.items():
            for u, v in ((a, b), (b, a)):
                (now[u].add if added else now[u].discard)(v)
        sink = friends.changes_sink(spark, store)  # a new one, as after a restart
        table = spark.createDataFrame(rows, FRIEND_CHANGES)
        if batch == 2:  # a batch that failed half-way is run again
            sink(table.limit(9), batch)
        sink(table, batch)
        got = friends.current_mutual_friends(spark, store).collect()
        assert {(r.user_a, r.user_b): r.mutual for r in got} == mutual(now)
        assert all(r.n_mutual == len(r.mutual) for r in got)
    friends.create_store(spark, store, adjacency.limit(0))  # an existing store is kept
    assert friends.current_mutual_friends(spark, store).count() == len(got)


def test_suggestions_with_popular_accounts(spark):
    """Many users share nothing but popular accounts, which they also list in long lists of their own."""
    draw = random.Random(5)
    lists = graph(draw, 60, 2, hubs=range(15))
    for u in range(60, 90):
        lists[u] = {draw.randrange(3)}
    lists[90] = set(range(88))
    rows = [(u, sorted(f)) for u, f in lists.items()] + [(91, None), (92, [92, None]), (5, [5, None, 6])]
    lists[5].add(6)
    want = set()
    for u in lists:
        shared = Counter(v for f in lists[u] for v in lists if f in lists[v] and v != u and v not in lists[u])
        want |= {(u, i, v, -n) for i, (n, v) in enumerate(sorted((-n, v) for v, n in shared.items())[:10], 1)}
    got = friend_suggestions(spark.createDataFrame(rows, FRIEND_LISTS)).collect()
    assert set(map(tuple, got)) == want and len(got) == len(want)
    assert friend_suggestions(spark.createDataFrame([], FRIEND_LISTS)).count() == 0
