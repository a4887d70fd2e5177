"""The whole-table queries over a small folder of tables, against plain Python.

All texts, insults, URLs and vectors are made up for the tests.
"""

from __future__ import annotations

import math
import os
import random
import zlib
from collections import Counter, defaultdict
from hashlib import sha256

import numpy as np
import pytest

from feedlens.llm import queries
from tests.llm.test_lexical_search import best
from tests.llm.test_lexical_search import terms as search_terms
from tests.llm.test_manifest import digest, record, tree
from tests.llm.test_operators import components, shingles, words


def fold(doc_id, folds):
    return zlib.crc32(str(doc_id).encode()) % folds


@pytest.fixture(scope="module")
def rows():
    draw = random.Random(8)
    found = []
    for i in range(240):
        own = words(draw.choice([3, 20, 60]), i % 200)  # some texts repeat
        if i % 4 == 0:
            own[1] = "grobnik"
        if i % 5 == 0:
            own = [w + "%%%" for w in own]
        found.append((i, "\n".join([" ".join(own[:9]), " ".join(own[9:])]), "en", draw.choice(["a", "b", "B", None]), draw.choice([None, i])))
    return [*found, (900, None, None, "a", None), (901, "", "", "", 0), (902, " \n", "x", "é", 2), (-3, "Éa\tB\x0bc 12,5!", "x", "a", 1)]


@pytest.fixture(scope="module")
def folder(spark, rows, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("corpus"))
    save = lambda name, data, schema: spark.createDataFrame(data, schema).write.parquet(f"{path}/{name}.parquet")
    save("documents", rows, "doc_id long, text string, lang string, source string, n_chars long")
    save("labels", [(i, int(i % 5 != 0), int(i % 4 == 0)) for i in range(0, 240)], "doc_id long, quality int, toxic int")
    save("benchmark", [(1, rows[1][1]), (2, "absent"), (3, None), (4, "Éa 12")], "item_id long, text string")
    hosts = ["a.ORG", "example.org", "x.example.org", "notexample.org", "shop.com", "com"]
    urls = [f"http://{h}{p}" for h in hosts for p in ("", "/es/1", "/en/1x", "/en/2", "/fr/?a", "/de/#b", "/es?x://y/")]
    save("pages", list(enumerate([*urls, None, "", "no scheme", "://", "x://org/"])), "page_id long, url string")
    base = np.random.default_rng(1).normal(size=(10, 8))
    vectors = [(i, (base[i % 10] + np.random.default_rng(i).normal(scale=0.2, size=8)).tolist(), i % 3) for i in range(60)]
    save("embeddings", [*vectors, (70, None, 0), (71, [0.0] * 8, 0)], "vec_id long, embedding array<double>, label int")
    return path


def by_id(frame, *columns):
    assert frame.columns[:len(columns)] == list(columns)
    found = {r[0]: r for r in frame.collect()}
    return found


def test_pages(spark, folder):
    rules = {r: "allow" for r in ("org/", "com/fr/")} | {r: "block" for r in ("example.org/es/", "example.org/en/1", "com/de/")}
    for r in queries.page_verdicts(spark, folder).join(spark.read.parquet(f"{folder}/pages.parquet"), "page_id").collect():
        rest = (r.url or "").partition("://")[2]
        end = min([rest.find(c) for c in "/?#" if c in rest], default=len(rest))
        host, path = rest[:end].lower(), rest[end:].partition("?")[0].partition("#")[0]
        fits = [x for x in rules for site, _, start in [x.partition("/")]
                if (host == site or host.endswith("." + site)) and path.startswith("/" + start)]
        rule = max(fits, key=len, default=None)
        assert (r.host, r.path, r.rule) == (host, path, rule), r.url
        assert r.verdict == rules[rule] if rule else r.verdict in ("allow", "block")


def test_groups_of_documents(spark, folder, rows):
    sets = {r[0]: shingles(r[1]) for r in rows}
    pairs = [(a, b) for a in sets for b in sets if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b])]
    root = components(pairs, sets)
    got = by_id(queries.document_groups(spark, folder), "doc_id", "n_shingles", "component_id", "kept")
    assert {i: tuple(r)[1:4] for i, r in got.items()} == {i: (len(s), root[i], root[i] == i) for i, s in sets.items()}


def test_shards(spark, folder, rows):
    got = by_id(queries.document_shards(spark, folder), "doc_id", "size", "text_crc32", "law", "shard", "slot", "grown_shard")
    slots = defaultdict(list)
    for i, text, *_ in rows:
        r, raw = got[i], (text or "").encode()
        assert (r["size"], r.text_crc32, r.law) == (len(raw) + 1, zlib.crc32(raw), "key")
        assert 0 <= r.shard < 8 and r.grown_shard in (r.shard, 8)
        slots[r.shard].append(r.slot)
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())


def test_tokens(spark, folder, rows):
    tiktoken = pytest.importorskip("tiktoken")
    from feedlens.llm import byte_bpe
    tokens = byte_bpe.read_ranks(spark, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
    known = tiktoken.Encoding("own", pat_str=byte_bpe.SPLIT, special_tokens={}, mergeable_ranks={t: i for i, t in enumerate(tokens)})
    got = by_id(queries.document_tokens(spark, folder), "doc_id", "n_tokens", "ids_sha256", "decoded_sha256")
    for i, text, *_ in rows:
        ids = known.encode_ordinary(text or "")
        assert tuple(got[i])[1:] == (len(ids), digest(" ".join(map(str, ids))), digest(text or ""))


def test_groups_of_vectors(spark, folder):
    unit = {r.vec_id: np.array(r.embedding) / np.linalg.norm(r.embedding)
            for r in spark.read.parquet(f"{folder}/embeddings.parquet").where("vec_id < 70").collect()}
    pairs = [(a, b) for a in unit for b in unit if a < b and unit[a] @ unit[b] >= 0.9]
    links, root = Counter(x for p in pairs for x in p), components(pairs, [*unit, 70, 71])
    got = by_id(queries.vector_groups(spark, folder), "vec_id", "n_links", "component_id", "kept")
    assert {i: tuple(r)[1:4] for i, r in got.items()} == {i: (links[i], root[i], root[i] == i) for i in root} and len(pairs) > 9


def test_mix(spark, folder, rows):
    sizes = {r[0]: len((r[1] or "").encode().split()) for r in rows}
    of = defaultdict(int)
    for r in rows:
        of[r[3]] += sizes[r[0]]
    weight = {s: (5, 2, 1)[i % 3] for i, s in enumerate(sorted(of, key=lambda s: (s is None, (s or "").encode())))}
    target, rest, free = {}, 1.5 * sum(of.values()), set(of)
    while over := {s for s in free if rest * weight[s] / sum(weight[x] for x in free) > 2 * of[s]}:
        target |= {s: 2.0 * of[s] for s in over}
        free -= over
        rest -= sum(target[s] for s in over)
    target |= {s: rest * weight[s] / sum(weight[x] for x in free) for s in free}
    got = by_id(queries.training_mix(spark, folder), "doc_id", "size", "source_size", "target", "taken")
    taken = defaultdict(int)
    for i, _, _, source, _ in rows:
        r = got[i]
        assert (r["size"], r.source_size, r.target) == (sizes[i], of[source], pytest.approx(target[source]))
        assert 0 <= r.taken <= 2 * r["size"]
        taken[source] += r.taken
    assert all(abs(taken[s] - target[s]) <= 1 for s in of)


@pytest.mark.parametrize("query,folds,held", [(queries.quality_scores, 5, 0), (queries.toxicity_scores, 4, 2)])
def test_classifiers(spark, folder, rows, query, folds, held):
    got = by_id(query(spark, folder), "doc_id", "held_out", "score", "predicted")
    assert set(got) == {r[0] for r in rows}
    for i, r in got.items():
        assert r.held_out == (fold(i, folds) == held) and 0 <= r.score <= 1 and r.predicted == (r.score >= 0.3)
    want = {i: i % 5 != 0 if folds == 5 else i % 4 == 0 for i in range(240)}
    assert np.mean([got[i].predicted == want[i] for i in want if got[i].held_out]) > 0.9


def test_likelihoods(spark, folder, rows):
    tokens = lambda t: [*(t or "").encode().lower().split(), b""]
    counts = Counter(w for r in rows if fold(r[0], 5) != 1 for w in tokens(r[1]))
    total = sum(counts.values())
    got = by_id(queries.text_likelihoods(spark, folder), "doc_id", "held_out", "n_tokens", "n_known", "train_tokens", "base_score", "score")
    for i, text, *_ in rows:
        own = tokens(text)
        base = sum(math.log10((counts[w] + 0.5) / (total + 0.5 * (len(counts) + 1))) for w in own)
        assert tuple(got[i])[1:5] == (fold(i, 5) == 1, len(own), sum(w in counts for w in own), total)
        assert got[i].base_score == pytest.approx(base)


def test_benchmark_matches(spark, folder, rows):
    bags = [(r[0], search_terms(r[1])) for r in rows]
    asked = {r.item_id: r.text for r in spark.read.parquet(f"{folder}/benchmark.parquet").collect()}
    got = queries.benchmark_matches(spark, folder)
    assert got.columns == ["item_id", "rank", "doc_id", "score"]
    assert {tuple(r) for r in got.collect()} == {(i, *x) for i, t in asked.items() for x in best(bags, t, 20)}


def test_lengths(spark, folder, rows):
    from tokenizers import Tokenizer
    whole = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    got = by_id(queries.document_lengths(spark, folder), "doc_id", "n_bytes", "n_tokens", "over_limit")
    for i, text, *_ in rows:
        n = len(whole.encode(text or "", add_special_tokens=False))
        assert tuple(got[i])[1:] == (len((text or "").encode()), n, n > 2048)


def test_proofs(spark, folder, rows):
    leaf = lambda r, text: record(r[0], r[3], r[2], r[4], text)
    order = sorted({r[3] for r in rows}, key=lambda s: (s is not None, (s or "").encode()))
    groups = [sorted(r for r in rows if r[3] == s) for s in order]
    trees = [tree([leaf(r, r[1]) for r in g]) for g in groups]
    root, upper = tree([t[0] for t in trees])
    got = by_id(queries.document_proofs(spark, folder), "doc_id", "leaf", "subroot", "root", "proof_sha256", "folded_root", "verified")
    for group, (subroot, paths), rest in zip(groups, trees, upper, strict=True):
        for r, path in zip(group, paths, strict=True):
            read = r[1].replace("\n", "") if r[1] and fold(r[0], 2) == 0 else r[1]
            folded = leaf(r, read)
            for left, right in path + rest:
                folded = sha256((left + folded + right).encode()).hexdigest()
            proof = digest(*[a + b for a, b in path + rest])
            assert tuple(got[r[0]])[1:] == (leaf(r, r[1]), subroot, root, proof, folded, folded == root)
    assert 0 < sum(r.verified for r in got.values()) < len(got) == len(rows)
