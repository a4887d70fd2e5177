"""The training-data operators against brute force, exact round trips and known answers.

All texts, insults, vectors and URLs here are made up for the tests.
"""

from __future__ import annotations

import os
import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from feedlens.llm import bm25_search, byte_bpe, sharding
from feedlens.llm.bm25_search import search
from feedlens.llm.language_model import OUTPUTS, Listed, Model, score_texts
from feedlens.llm.near_dedup import near_duplicates
from feedlens.llm.quality import fit_quality
from feedlens.llm.source_mix import mix_sources, training_order
from feedlens.llm.toxicity import fit_toxicity
from feedlens.llm.url_filter import judge_urls
from feedlens.llm.vector_dedup import near_vectors

DOCS = "doc_id long, text string, source string, size string, rep string, component string"


def words(n, seed):
    draw = random.Random(seed)
    return [draw.choice("river stone cloud maple ember quiet harbor lantern".split()) + str(draw.randrange(60)) for _ in range(n)]


def texts():
    """Copies, near copies, short, empty, blank, null and very long texts."""
    base = words(120, 1)
    near = [" ".join(base[:i] + ["changed"] + base[i + 1:]) for i in range(3, 30)]
    return [" ".join(base), " ".join(base).upper(), *near, *[" ".join(words(60, s)) for s in range(2, 22)],
            "one two", "one  two", "One", "", "   \n", None, None, " ".join(words(30_000, 99)), "x" * 200_000]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, None if i % 7 == 0 else f"s{i % 3}", "a", "b", "c") for i, t in enumerate(texts())]
    return spark.createDataFrame(rows, DOCS)


@pytest.fixture(scope="module")
def none(spark):
    return spark.createDataFrame([], DOCS)


def shingles(text):
    w = (text or "").encode().lower().split()
    return {tuple(w[i:i + 5]) for i in range(len(w) - 4)} if len(w) >= 5 else {tuple(w)} - {()}


def components(pairs, nodes):
    root = {n: n for n in nodes}
    changed = True
    while changed:
        changed = False
        for a, b in pairs:
            low = min(root[a], root[b])
            if root[a] != low or root[b] != low:
                root[a] = root[b] = low
                changed = True
    return root


def test_near_duplicates_match_brute_force(docs, none):
    sets = {i: shingles(t) for i, t in enumerate(texts())}
    pairs = [(a, b) for a in sets for b in sets if a < b and sets[a]
             and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b])]
    root = components(pairs, sets)
    got = {r.doc_id: r for r in near_duplicates(docs, 85).collect()}
    assert {i: (r.n_shingles, r.component_id, r.kept) for i, r in got.items()} == {
        i: (len(s), root[i], root[i] == i) for i, s in sets.items()}
    assert near_duplicates(none).count() == 0


def test_vectors_match_brute_force(spark):
    draw = np.random.default_rng(1)
    base = draw.normal(size=(20, 16))
    rows = [(i, (base[i % 20] + draw.normal(scale=0.25, size=16)).tolist()) for i in range(300)]
    rows += [(300 + i, rows[i % 3][1]) for i in range(9)]
    odd = [(400, None), (401, []), (402, [0.0] * 16), (403, [float("nan")] + [1.0] * 15), (404, [None] + [1.0] * 15)]
    unit = {i: np.array(v) / np.linalg.norm(v) for i, v in rows}
    pairs = [(a, b) for a in unit for b in unit if a < b and unit[a] @ unit[b] >= 0.9]
    links = Counter(x for p in pairs for x in p)
    root = components(pairs, [i for i, _ in rows + odd])
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>")
    got = {r.vec_id: (r.n_links, r.component_id, r.kept) for r in near_vectors(table).collect()}
    assert got == {i: (links[i], root[i], root[i] == i) for i in root}
    assert near_vectors(table.where("vec_id >= 400")).where("kept").count() == len(odd)


def test_encoding_equals_the_library_and_decodes(spark, docs):
    tiktoken = pytest.importorskip("tiktoken")
    tokens = byte_bpe.read_ranks(spark, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
    known = tiktoken.Encoding("own", pat_str=byte_bpe.SPLIT, special_tokens={},
                              mergeable_ranks={t: i for i, t in enumerate(tokens)})
    draw = random.Random(4)
    parts = ["ab", "  \n\t", " ", "éñ中😀", "0123", "!?.-_", "I'll they're", "  \x1c", "<|endoftext|>"]
    odd = spark.createDataFrame([(1000 + i, "".join(draw.choice(parts) for _ in range(30))) for i in range(200)],
                                "doc_id long, text string")
    ids = docs.where("length(text) < 150000 or text is null").select("doc_id", "text").union(odd)
    ids = ids.withColumn("ids", byte_bpe.encoder(spark, tokens)(F.col("text")))
    for row in ids.withColumn("back", byte_bpe.decoder(spark, tokens)(F.col("ids"))).collect():
        assert row.ids == known.encode_ordinary(row.text or "")
        assert bytes(row.back) == (row.text or "").encode()


def test_shards_fill_without_gaps_and_grow_into_the_new_one(docs, none):
    tree = sharding.even_tree(4)
    many = docs.withColumn("copy", F.explode(F.sequence(F.lit(0), F.lit(30)))).withColumn("doc_id", F.col("doc_id") * 31 + F.col("copy"))
    rows = sharding.shard_documents(many, tree, sharding.with_region(tree, 4)).collect()
    slots = defaultdict(list)
    for r in rows:
        slots[r.shard].append(r.slot)
        assert r.grown_shard in (r.shard, 4)
    assert sorted(slots) == [0, 1, 2, 3]
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert max(map(len, slots.values())) < 1.4 * min(map(len, slots.values()))
    assert sharding.shard_documents(none, tree).count() == 0


def test_a_mix_meets_its_targets(docs, none):
    rows = mix_sources(docs.drop("size")).collect()
    total = sum(r["size"] for r in rows)
    by = defaultdict(list)
    for r in rows:
        by[r.source].append(r)
        assert 0 <= r.taken <= 2 * r["size"]
    assert abs(sum(r[0].target for r in by.values()) - 1.5 * total) < 1
    for own in by.values():
        assert abs(sum(r.taken for r in own) - own[0].target) <= 1
    times = [r.time for r in training_order(mix_sources(docs.drop("size"))).collect()]
    assert times == sorted(times) and 0 <= times[0] and times[-1] < 1
    assert mix_sources(none.drop("size")).count() == 0


def test_classifiers_tell_held_out_texts_apart(spark):
    draw = random.Random(2)
    rows = []
    for i in range(600):
        own = words(draw.randrange(20, 60), i)
        junk, toxic = i % 5 == 0, i % 3 == 0
        if toxic:
            own[7] = own[15] = draw.choice(["grobnik", "grobnikly", "zumfuddle"] if i < 400 else ["grob.nik", "zumfudd-le"])
        rows.append((i, " ".join(w + "%%%" if junk else w for w in own), int(not junk), int(toxic)))
    rows += [(600, None, None, None), (601, "", 1, 0)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, quality int, toxic int")
    labels, rest = docs.where("doc_id < 400").drop("text"), docs.where("doc_id >= 400")
    quality, toxicity = fit_quality(docs, labels), fit_toxicity(docs, labels)
    got = rest.select("quality", "toxic", quality.score(F.col("text")).alias("q"), toxicity.score(F.col("text")).alias("t")).collect()
    assert all(0 <= r.q <= 1 and 0 <= r.t <= 1 for r in got)
    known = [r for r in got if r.quality is not None]
    assert np.mean([(r.q >= 0.3) == (r.quality == 1) for r in known]) > 0.95
    assert np.mean([(r.t >= 0.3) == (r.toxic == 1) for r in known]) > 0.9
    empty = labels.where("false")
    assert docs.where(fit_quality(docs, empty).score(F.col("text")) != 0.5).count() == 0
    assert docs.where(fit_toxicity(docs, empty).score(F.col("text")) != 0).count() == 0


def test_rare_insults_among_many_toxic_texts_are_learnt(spark):
    draw = random.Random(5)
    insults = ["".join(draw.choice("bdfgkmpvz") + draw.choice("aiou") for _ in range(4)) for _ in range(80)]
    rows = [(i, " ".join([*words(12, i), *([insults[i // 2 % 80]] if i % 2 else []), *words(12, -i - 1)]), i % 2) for i in range(2600)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    model = fit_toxicity(docs, docs.where("doc_id < 2400").drop("text"))
    got = docs.where("doc_id >= 2400").select("toxic", model.score(F.col("text")).alias("t")).collect()
    assert np.mean([(r.t >= 0.3) == (r.toxic == 1) for r in got]) > 0.95


def test_insults_with_a_character_after_every_letter_are_found(spark):
    rows = [(i, " ".join(words(12, i) + ["grobnik"] * (i % 2)), i % 2) for i in range(200)]
    spread = [c.join("grobnik") for c in (".", "x", " ", "*", " . ")] + ["g.r-o_b*n.i-k", "g. r. o. b. n. i. k.", "x" * 30 + "g.r.o.b.n.i.k"]
    rows += [(200 + i, " ".join([*words(12, 200 + i), w]), 1) for i, w in enumerate(spread)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    model = fit_toxicity(docs, docs.where("doc_id < 200").drop("text"))
    got = docs.select("text", "toxic", model.score(F.col("text")).alias("t")).collect()
    assert [r.text for r in got if (r.t >= 0.3) != (r.toxic == 1)] == []
    assert model.features([b"garbocbdneifk"])[0, :len(model.landmarks)].max() > 0.3


def test_language_model_counts_and_normalises(docs, none):
    training = docs.where("doc_id % 5 <> 1")
    tokens = lambda t: [*(t or "").encode().lower().split(), b""]
    counts = Counter(w for i, t in enumerate(texts()) if i % 5 != 1 for w in tokens(t))
    total = sum(counts.values())
    rows = {r.doc_id: r for r in score_texts(docs, training).collect()}
    for i, t in enumerate(texts()):
        own = tokens(t)
        base = sum(np.log10((counts[w] + 0.5) / (total + 0.5 * (len(counts) + 1))) for w in own)
        assert (rows[i].n_tokens, rows[i].n_known, rows[i].train_tokens) == (len(own), sum(counts[w] > 0 for w in own), total)
        assert rows[i].base_score == pytest.approx(base)
        assert rows[i].score < 0
    assert score_texts(none, training).count() == 0
    assert score_texts(docs, none).count() == len(rows)


def test_probabilities_of_all_words_add_up_to_one():
    words = [(b"", 50), *[(f"{'abcdefgh'[i % 8]}{i}".encode(), 1 + 9000 // (i + 1)) for i in range(3000)]]
    listed = Listed(words)
    own = listed.symbol[:-1][listed.own[:-1]]
    shared = np.setdiff1d(np.arange(OUTPUTS), own)
    mass = np.zeros(OUTPUTS)
    np.add.at(mass, listed.symbol[:-1], listed.count[:-1] + 0.5)
    mass[shared] += 2.5  # words that aren't listed
    model = Model(listed, mass)
    model.flat[:] = np.random.default_rng(1).normal(0, 0.4, len(model.flat))
    model.vectors[-1] = 0
    sums, word_sums = model.log_sums(), model.word_sums()
    places = np.concatenate([np.arange(len(words)), np.full(len(shared), -1)])
    symbols = np.concatenate([listed.symbol[:-1], shared])
    times = np.where(places < 0, 2.5, 1)
    for one, two in [(0, 0), (3, 500), (511, 20)]:
        logs = model.log_probabilities(places, symbols, np.full(len(places), one), np.full(len(places), two), sums, word_sums)
        assert (times * 10 ** logs).sum() == pytest.approx(1)


def test_words_outside_the_most_frequent_are_learnt(spark):
    """Each of 1,600 rare words follows one of eight frequent ones only; their first letters are the same."""
    draw = random.Random(4)

    def text(shift=0):
        picks = [draw.randrange(1600) for _ in range(60)]
        return " ".join(f"lead{(j + shift) % 8} tail{j}" for j in picks)
    filler = " ".join(f"common{i}" for i in range(450))
    training = spark.createDataFrame([(i, text()) for i in range(1500)] + [(-i, filler) for i in range(1, 120)], "doc_id long, text string")
    docs = spark.createDataFrame([(i, text(i % 2)) for i in range(100)], "doc_id long, text string")
    rows = score_texts(docs, training).collect()
    fitting = [r for r in rows if r.doc_id % 2 == 0]
    assert all(r.score > r.base_score for r in fitting)
    per_token = lambda rs: sum(r.score for r in rs) / sum(r.n_tokens for r in rs)
    assert per_token(fitting) > per_token([r for r in rows if r.doc_id % 2]) + 0.1


def test_search_matches_brute_force(docs, none):
    bags = {i: Counter((t or "").encode().lower().split()) for i, t in enumerate(texts())}
    frequency = Counter(w for b in bags.values() for w in b)
    mean = sum(sum(b.values()) for b in bags.values()) / len(bags)
    idf = {w: np.log1p((len(bags) - n + 0.5) / (n + 0.5)) for w, n in frequency.items()}
    got = defaultdict(list)
    for r in search(docs, docs.where("doc_id % 10 = 0"), k=5).orderBy("query_id", "rank").collect():
        got[r.query_id].append(r.score)
    for q in range(0, len(bags), 10):
        scores = sorted((sum(idf[w] * b[w] * 2.2 / (b[w] + 1.2 * (0.25 + 0.75 * sum(b.values()) / mean)) for w in bags[q] if w in b)
                         for b in bags.values()), reverse=True)
        assert got[q] == pytest.approx([s for s in scores[:5] if s > 0], rel=1e-4)
    assert search(none, none).count() == 0


def test_queries_and_indexes_are_stored_once_however_many_meet(spark, docs, monkeypatch):
    rows = lambda: sorted(map(tuple, search(docs, docs, k=5).collect()))
    whole = rows()
    monkeypatch.setattr(bm25_search, "SHARD_DOCS", 40)
    monkeypatch.setattr(bm25_search, "GROUP", 30)
    monkeypatch.setattr(bm25_search, "PARTS", 3)
    assert rows() == whole
    found = search(docs, docs, k=5)
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert "CartesianProduct" in plan and "Generate explode" not in plan


def test_urls_follow_listed_rules_then_mined_ones(spark):
    rows = [(i, f"http://{h}.shop.test/{p}/{i}") for i, (h, p) in enumerate([("ads", "win"), ("news", "read")] * 40)]
    rows += [(100, None), (101, "no scheme"), (102, "HTTP://A.News.SHOP.test"), (103, "http://ads.other.test/win/1?x=/"),
             (104, "http://news.shop.test/read/#a"), (104, "http://news.shop.test/read/#a")]
    pages = spark.createDataFrame(rows, "page_id long, url string")
    got = [tuple(r) for r in judge_urls(pages, ["news.shop.test/"], ["ads.shop.test/", "shop.test/win/"]).where("page_id >= 100").orderBy("page_id").collect()]
    assert got == [(100, "", "", None, "allow"), (101, "", "", None, "allow"), (102, "a.news.shop.test", "", None, "allow"),
                   (103, "ads.other.test", "/win/1", None, "block"),
                   *[(104, "news.shop.test", "/read/", "news.shop.test/", "allow")] * 2]
    assert judge_urls(pages.where("false"), ["a/"], ["b/"]).count() == 0


def test_many_fixed_path_words_do_not_slow_the_mining(spark):
    fixed = "/".join(f"{a}{b}" for a in "bcdfghjk" for b in "aeiou")  # 40 words that every path has
    rows = [(i, f"http://{h}.shop.test/{p}/{fixed}/{i}") for i, (h, p) in enumerate([("ads", "win"), ("news", "read")] * 100)]
    rows += [(300, f"http://other.test/win/{fixed}"), (301, "http://other.test/win"), (302, "http://other.test/read/ba")]
    pages = spark.createDataFrame(rows, "page_id long, url string")
    got = {r.page_id: r.verdict for r in judge_urls(pages, ["news.shop.test/"], ["ads.shop.test/"]).where("page_id >= 300").collect()}
    assert got == {300: "block", 301: "block", 302: "allow"}


def test_three_letter_insults_are_found(spark):
    rows = [(i, " ".join(words(12, i) + ["gzk"] * (i % 2) + words(9, -i - 1)), i % 2) for i in range(300)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    model = fit_toxicity(docs, docs.where("doc_id < 200").drop("text"))
    got = docs.where("doc_id >= 200").select("toxic", model.score(F.col("text")).alias("t")).collect()
    assert [r for r in got if (r.t >= 0.3) != (r.toxic == 1)] == []


def test_a_mix_replaces_columns_of_its_own_names(spark, docs):
    mixed = mix_sources(docs.withColumn("target", F.lit("x")).withColumn("taken", F.lit("x")))
    assert dict(mixed.dtypes)["target"] == "double" and len(set(mixed.columns)) == len(mixed.columns)


def test_tasks_of_one_worker_share_an_encoder(spark):
    shared = spark.sparkContext.broadcast([bytes([b]) for b in range(256)])

    def used(_):
        yield os.getpid(), id(byte_bpe._worker_encoder(shared, byte_bpe.SPLIT))
    found = set(spark.sparkContext.parallelize(range(32), 32).mapPartitions(used).collect())
    assert len(found) == len({pid for pid, _ in found})
