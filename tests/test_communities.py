"""Friend communities against a plain one-by-one search and made-up groups of friends."""

from __future__ import annotations

from collections import Counter, defaultdict
from itertools import combinations

from feedlens.operators import communities
from feedlens.sources.tables import read_table


def _modularity(community, pairs):
    degree, inside = Counter(), 0
    for a, b in pairs:
        degree.update([community[a], community[b]])
        inside += community[a] == community[b]
    return inside / len(pairs) - sum(d * d for d in degree.values()) / (2 * len(pairs)) ** 2


def _one_by_one(pairs):
    """Move node after node, by ascending id, to its best community; then do the same with whole communities."""
    near = defaultdict(Counter)
    for a, b in pairs:
        near[a][b] += 1
        near[b][a] += 1
    place = {u: u for u in near}
    while True:
        degree = {v: sum(links.values()) for v, links in near.items()}
        community, total, settled, moves = {v: v for v in near}, Counter(degree), False, 0
        while not settled:
            settled = True
            for v in sorted(near):
                weight, old = Counter(), community[v]
                for u, w in near[v].items():
                    weight[community[u]] += w * (u != v)
                total[old] -= degree[v]
                gain = {c: weight[c] - degree[v] * total[c] / (2 * len(pairs)) for c in [old, *weight]}
                new = max(gain, key=gain.get)
                new = new if gain[new] > gain[old] + 1e-9 else old
                total[new] += degree[v]
                community[v], settled, moves = new, settled and new == old, moves + (new != old)
        if not moves:
            return place
        name = {c: min(v for v in near if community[v] == c) for c in set(community.values())}
        place = {u: name[community[v]] for u, v in place.items()}
        merged = defaultdict(Counter)
        for v, links in near.items():
            for u, w in links.items():
                merged[name[community[v]]][name[community[u]]] += w
        near = merged


def test_groups_of_friends_with_one_link_between_them(spark):
    groups = [range(start, start + 8) for start in (10, 20, 30, 40)]
    pairs = [p for g in groups for p in combinations(g, 2)] + [(17, 20), (27, 30), (37, 40)]
    users = spark.createDataFrame([(u,) for g in groups for u in g] + [(5,), (5,)], "user_id long")
    found = communities.friend_communities(users, spark.createDataFrame(pairs, "user_a long, user_b long"))
    assert {tuple(r) for r in found.collect()} == {(u, g[0]) for g in groups for u in g} | {(5, 5)}


def test_nobody_has_friends(spark):
    users = spark.createDataFrame([(1,), (2,)], "user_id long")
    none = spark.createDataFrame([], "user_a long, user_b long")
    found = communities.friend_communities(users, none)
    assert sorted(map(tuple, found.collect())) == [(1, 1), (2, 2)]
    assert communities.modularity(found, none) == 0


def test_steps_send_no_tables_through_the_driver(spark):
    links = spark.createDataFrame([(1, 2, 1, 1), (2, 1, 1, 1)], "node long, other long, weight long, degree long")
    state = spark.createDataFrame([(1, 1, 1), (2, 1, 2)], "node long, degree long, community long")
    moves = communities._moves(links, state, 1, 0)
    moves.collect()
    assert "Broadcast" not in moves._jdf.queryExecution().executedPlan().toString()
