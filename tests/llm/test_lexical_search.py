"""Ranked search by best positions against a plain count over all documents.  All texts are made up."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from feedlens.llm import lexical_search
from feedlens.llm.lexical_search import ranked_search

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
UPPER = {c: c + 32 for c in range(65, 91)}
ITEMS = "item_id long, text string, score string"


def terms(text):
    return Counter(t.translate(UPPER) for t in TERM.findall(text or ""))


def best(bags, query, k):
    """The ``k`` best of (id, terms) rows by the formula, from all documents at once."""
    bags = [(i, b) for i, b in bags if b]
    n, total = len(bags), sum(sum(b.values()) for _, b in bags)
    holding = Counter(t for _, b in bags for t in b)
    found = []
    for i, b in bags:
        m = 75 + 25 * sum(b.values()) * n // total
        score = sum(times * math.floor(1000 * math.log((2 * n + 2) / (2 * holding[t] + 1))) * (10**9 * b[t] // (1000 * b[t] + 12 * m))
                    for t, times in terms(query).items() if t in b)
        found += [(-score, i)] * (score > 0)
    return [(rank, i, -s) for rank, (s, i) in enumerate(sorted(found)[:k], 1)]


@pytest.fixture(scope="module")
def rows():
    draw = random.Random(7)
    words = [f"w{i}" for i in range(400)] + ["Ünder", "ÜNDER", "日本", "it's", "a_b", "X1"]
    weights = [1 / (i + 1) for i in range(len(words))]
    docs = [(i, " ".join(draw.choices(words, weights, k=draw.choice([1, 8, 40, 300])))) for i in range(1500)]
    docs += [(1500 + i, docs[3][1]) for i in range(40)]  # ties
    docs += [(1600, None), (1601, ""), (1602, " .,-"), (1603, "w1 " * 30_000), (1604, "W1"), (1604, "W1")]
    queries = [(i, " ".join(draw.choices(words, weights, k=draw.choice([1, 3, 30])))) for i in range(30)]
    queries += [(40, docs[3][1]), (41, None), (42, ""), (43, "absent"), (44, "w1 w1 W1"), (44, "w1 w1 W1"), (None, "w5 w7")]
    return docs, queries


def results(frame):
    found = {}
    for r in frame.orderBy("rank").collect():
        found.setdefault(r.item_id, []).append((r["rank"], r.doc_id, r.score))
    return found


@pytest.mark.parametrize("cells,query_terms", [(1 << 25, 1 << 15), (100_000, 100)])
def test_search_equals_scoring_every_document(spark, rows, monkeypatch, cells, query_terms):
    """With few cells and query terms, the search takes many shards and several passes."""
    monkeypatch.setattr(lexical_search, "CELLS", cells)
    monkeypatch.setattr(lexical_search, "QUERY_TERMS", query_terms)
    docs, queries = rows
    table = spark.createDataFrame([(i, t, "extra") for i, t in docs], "doc_id long, text string, item string")
    asked = spark.createDataFrame([(i, t, "extra") for i, t in queries], ITEMS)
    got = results(ranked_search(table.union(spark.createDataFrame([(None, "w1 w2", "")], table.schema)).repartition(3), asked, k=7))
    bags = [(i, terms(t)) for i, t in docs]
    want = {i: found for i, t in queries if (found := best(bags, t, 7))}
    assert got == want


def test_empty_tables_find_nothing(spark, rows):
    docs = spark.createDataFrame(rows[0], "doc_id long, text string")
    asked = spark.createDataFrame([(1, "w1", "")], ITEMS)
    for d, q in ((docs.where("false"), asked), (docs, asked.where("false")), (docs, asked.select("item_id", F.lit(None).cast("string").alias("text")))):
        assert ranked_search(d, q).count() == 0


def test_a_shard_stops_before_it_has_read_all_documents():
    """One document far above the rest: the others are bounded by the places after the best position."""
    import numpy as np
    n = 10_000
    impacts = np.concatenate([[900_000], np.full(n - 1, 10)])
    looked = []

    class Watched(np.ndarray):
        def __getitem__(self, at):
            looked.append(np.size(at[-1]))
            return np.asarray(self)[at]
    index = lexical_search.ImpactLists(np.arange(n), np.arange(n), np.zeros(n, np.int64), impacts, 1)
    index.places = index.places.view(Watched)
    ids, scores = index.search(np.array([0]), np.array([5]), 1, (np.empty(0, np.int64), np.empty(0, np.int64)))
    assert (ids.tolist(), scores.tolist()) == ([0], [4_500_000])
    assert sum(looked) < n / 10
