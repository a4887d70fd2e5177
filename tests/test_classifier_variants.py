"""Cross-validation and hashed features against a plain Python classifier, and a corpus without terms."""

from __future__ import annotations

import math
from collections import Counter, defaultdict

import pytest

from feedlens.operators.ordering import numbered
from feedlens.plans import corpus

WIDTH = 1 << 20


def murmur3(data: bytes, seed: int = 42) -> int:
    """MurmurHash3, x86, 32 bits, signed."""
    mask = 0xFFFFFFFF

    def mixed(k):
        k = k * 0xCC9E2D51 & mask
        return ((k << 15 | k >> 17) & mask) * 0x1B873593 & mask

    h, whole = seed, len(data) // 4 * 4
    for i in range(0, whole, 4):
        h ^= mixed(int.from_bytes(data[i:i + 4], "little"))
        h = ((h << 13 | h >> 19) & mask) * 5 + 0xE6546B64 & mask
    h ^= mixed(int.from_bytes(data[whole:], "little")) if data[whole:] else 0
    h ^= len(data)
    h = (h ^ h >> 16) * 0x85EBCA6B & mask
    h = (h ^ h >> 13) * 0xC2B2AE35 & mask
    h ^= h >> 16
    return h - (1 << 32) if h >> 31 else h


def classify(train, score):
    """Best score and label for each of ``score`` (key -> features), from ``train`` (features, label) pairs.

    ``max`` keeps the first of equal scores, so ties go to the first label.
    """
    n, size = len(train), Counter(label for _, label in train)
    df = Counter(t for features, _ in train for t in set(features))
    idf = defaultdict(lambda: math.log(n + 1), {t: math.log((n + 1) / (d + 1)) for t, d in df.items()})
    mass = defaultdict(Counter)
    for features, label in train:
        for t in features:
            mass[label][t] += idf[t]
    total = {c: sum(mass[c].values()) + WIDTH for c in size}

    def judged(features, c):
        return (math.log((size[c] + 1) / (n + len(size)))
                + sum(idf[t] * math.log((mass[c][t] + 1) / total[c]) for t in features))

    return {key: max(((judged(features, c), c) for c in sorted(size)), key=lambda found: found[0])
            for key, features in score.items()}


@pytest.fixture(scope="module")
def terms(spark, sf0001):
    return {r.path: r.terms for r in corpus.normalize_documents(spark, sf0001).collect()}


def test_cross_validation_matches_plain_python(spark, sf0001, terms):
    docs = corpus._train(spark, sf0001).collect()
    fold = {t: i % 5 for i, t in enumerate(sorted({d.text for d in docs}))}
    want = Counter()
    for i in range(5):
        held = {d.path: d.label for d in docs if fold[d.text] == i}
        found = classify([(terms[d.path], d.label) for d in docs if fold[d.text] != i], {p: terms[p] for p in held})
        want.update((held[p], label) for p, (_, label) in found.items())
    assert {(r.label, r.predicted): r.n for r in corpus.classifier_evaluation(spark, sf0001).collect()} == want


def test_hashed_features_match_plain_python(spark, sf0001, terms):
    buckets = {p: [murmur3(t.encode()) % WIDTH for t in own] for p, own in terms.items()}
    train = [(buckets[d.path], d.label) for d in corpus._train(spark, sf0001).collect()]
    want = classify(train, {d.path: buckets[d.path] for d in corpus._score(spark, sf0001).collect()})
    got = {r.path: (r.score, r.label) for r in corpus.hashed_features(spark, sf0001).collect()}
    assert got.keys() == want.keys()
    for path, (score, label) in want.items():
        assert got[path][0] == pytest.approx(score) and got[path][1] == label


def test_a_corpus_without_terms_leaves_the_priors(spark, tmp_path):
    tables = {"train_files": ([("/c/a/1", "12"), ("/c/b/1", "12 34"), ("/c/b/2", "5")], "path string, text string"),
              "score_files": ([("/s/1", "orbit"), ("/s/2", "7")], "path string, text string"),
              "stop_words": ([("the",)], "word string"), "lemma_forms": ([("mice", "mouse")], "form string, lemma string")}
    for name, (rows, schema) in tables.items():
        spark.createDataFrame(rows, schema).write.parquet(str(tmp_path / f"{name}.parquet"))
    got = {r.path: r.label for r in corpus.classify_documents(spark, str(tmp_path)).collect()}
    assert got == {"/s/1": "b", "/s/2": "b"}


def test_numbers_follow_the_order_of_keys(spark):
    keys = [f"k{i * 7919 % 1000:03}" for i in range(1000)]
    rows = numbered(spark.createDataFrame([(k,) for k in keys], "k string"), "k").collect()
    assert {r.k: r.number for r in rows} == {k: i for i, k in enumerate(sorted(keys))}
