"""Hand-built inputs with known answers, one group per behaviour."""

from __future__ import annotations

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from feedlens.operators import classify as nb
from feedlens.operators import readings, text, trends
from feedlens.plans.grids import parse_grid
from feedlens.sources import files
from feedlens.sources.tables import FRIEND_LISTS, POSTS, READINGS

UTC = dt.timezone.utc


def ts(seconds: float) -> dt.datetime:
    return dt.datetime(1970, 1, 1, tzinfo=UTC) + dt.timedelta(seconds=seconds)


# -- posts ---------------------------------------------------------------------

POST_ROWS = [
    (1, 10, 1, "launch #a #a #b"),
    (2, 10, 3, "launch #A #a, #"),
    (3, 11, 4, "x#no  #b"),
    (4, 11, 5, "#c\n#d"),
    (5, 12, 6, "no tags"),
    (6, 12, 7, None),
    (7, 13, 100, "launch #a"),
    (7, 13, 100, "launch #a"),  # a re-delivered copy counts once
]


@pytest.fixture(scope="module")
def posts(spark):
    rows = [(pid, uid, ts(s), "en", txt) for pid, uid, s, txt in POST_ROWS]
    return spark.createDataFrame(rows, POSTS)


def ranked_by_end(top):
    out = {}
    for r in top.orderBy("window_end", "rnk").collect():
        out.setdefault(int(r.window_end.timestamp()), []).append((r.tag, r.n))
    return out


def test_tag_rules(posts):
    rows = trends.tag_occurrences(posts).orderBy("post_id", "pos").collect()
    assert [(r.post_id, r.pos, r.tag) for r in rows] == [
        (1, 0, "#a"), (1, 1, "#a"), (1, 2, "#b"), (2, 0, "#A"), (2, 1, "#a,"), (2, 2, "#"),
        (3, 0, "#b"), (4, 0, "#c\n#d"), (7, 0, "#a")]


def test_sliding_window_ranking(posts):
    counts = trends.window_counts(trends.tag_occurrences(posts), "60 seconds", "2 seconds")
    got = ranked_by_end(trends.top_tags(counts, 10))
    assert got[2] == [("#a", 2), ("#b", 1)]
    assert got[4] == [("#a", 2), ("#", 1), ("#A", 1), ("#a,", 1), ("#b", 1)]
    assert got[6] == got[60] == [("#a", 2), ("#b", 2), ("#", 1), ("#A", 1), ("#a,", 1), ("#c\n#d", 1)]
    assert got[62] == [("#", 1), ("#A", 1), ("#a,", 1), ("#b", 1), ("#c\n#d", 1)]
    assert got[64] == [("#b", 1), ("#c\n#d", 1)]
    assert 66 not in got and 100 not in got
    assert got[102] == got[160] == [("#a", 1)]
    assert counts.count() == 212
    assert trends.window_counts(trends.tag_occurrences(posts), "30 seconds", "2 seconds").count() == 107


def test_window_count_law(posts):
    tags = trends.tag_occurrences(posts)
    total = trends.window_counts(tags, "60 seconds", "2 seconds").agg(F.sum("n")).first()[0]
    assert total == 30 * tags.count()


def test_keyword_filter_counts(posts):
    kept = trends.keyword_filter(posts, ["LAUNCH"])
    counts = trends.window_counts(trends.tag_occurrences(kept), "60 seconds", "2 seconds")
    assert counts.count() == 180
    assert trends.keyword_filter(posts, []).count() == posts.count()


def test_keyword_whole_words(spark):
    rows = [(1, 1, ts(0), None, "LAUNCH!"), (2, 1, ts(0), None, "#launch now"),
            (3, 1, ts(0), None, "launched"), (4, 1, ts(0), None, None), (5, 1, ts(0), None, "Orbit,")]
    kept = trends.keyword_filter(spark.createDataFrame(rows, POSTS), ["launch", "orbit"])
    assert sorted(r.post_id for r in kept.collect()) == [1, 2, 5]


def test_digests(posts):
    counts = trends.window_counts(trends.tag_occurrences(posts), "60 seconds", "2 seconds")
    top = trends.top_tags(counts, 10)
    report = {int(r.window_end.timestamp()): r.message for r in trends.digest_report(top, 60).collect()}
    assert report[2] == "Popular topics in last 60 seconds (2 total):\n#a (2 tweets)\n#b (1 tweets)"
    compact = {int(r.window_end.timestamp()): r.message for r in trends.digest_compact(top).collect()}
    assert compact[64] == "tags \n1 : #b\n1 : #c\n#d\n"


# -- friends -------------------------------------------------------------------

LETTERS = {c: i + 1 for i, c in enumerate("ABCDEF")}


def adjacency(spark, lines):
    rows = []
    for line in lines:
        ids = [LETTERS[x] for x in line.split()]
        if ids:
            rows.append((ids[0], ids[1:]))
    return spark.createDataFrame(rows, FRIEND_LISTS)


def named(rows):
    back = {v: k for k, v in LETTERS.items()}
    return sorted((back[r.user_a], back[r.user_b], [back[m] for m in r.mutual]) for r in rows)


EXPECTED_MUTUAL = [("A", "B", ["C"]), ("A", "C", ["B", "D"]), ("A", "D", ["C"]),
                   ("B", "C", ["A"]), ("C", "D", ["A"]), ("D", "E", [])]


def brute_mutual(adj):
    lists = {}
    for user, friends in adj:
        lists.setdefault(user, set())
        lists[user] |= {f for f in (friends or []) if f is not None and f != user}
    out = {}
    for a in lists:
        for b in lists[a]:
            if a < b and a in lists.get(b, set()):
                out[(a, b)] = sorted(lists[a] & lists[b])
    return lists, out


# -- classifier ----------------------------------------------------------------

def test_naive_bayes_scores(spark):
    train = spark.createDataFrame(
        [("d1", "deep space", "rocket orbit rocket"), ("d2", "deep space", "orbit team"),
         ("d3", "sport", "goal team goal")], "path string, label string, text string")
    terms = text.token_table(train)
    terms = terms.withColumnRenamed("token", "term")
    tf = nb.term_counts(terms)
    idf = nb.idf_table(tf, 3)
    got_idf = {r.term: r.idf for r in idf.collect()}
    assert got_idf["rocket"] == pytest.approx(math.log(2))
    assert got_idf["team"] == pytest.approx(math.log(4 / 3))
    weights = nb.weigh(tf, idf, 3)
    dictionary = nb.label_dictionary(train)
    labels = nb.encode_labels(train, dictionary).select("path", "label_id")
    model = nb.fit_naive_bayes(weights, labels, dictionary, 3, vocab_size=4)
    score = spark.createDataFrame([("t1", "rocket orbit"), ("t2", "goal team"), ("t3", ""),
                                   ("t4", "goal zebra")], "path string, text string")
    s_terms = text.token_table(score).withColumnRenamed("token", "term")
    s_w = nb.weigh(nb.term_counts(s_terms), idf, 3)
    got = {r.path: (r.label_id, r.score) for r in nb.score_documents(s_w, score, model).collect()}
    assert got["t1"][0] == 0 and got["t1"][1] == pytest.approx(-1.574565, abs=1e-6)
    assert got["t2"][0] == 1 and got["t2"][1] == pytest.approx(-1.943305, abs=1e-6)
    assert got["t3"][0] == 0 and got["t3"][1] == pytest.approx(-0.510826, abs=1e-6)
    # an unseen term still weighs ln(N + 1) and takes the class's absent-term theta
    assert got["t4"][0] == 1 and got["t4"][1] == pytest.approx(-3.923114, abs=1e-6)


def test_l2_normalize(spark):
    w = spark.createDataFrame([("d1", "orbit", 0.2877), ("d1", "rocket", 1.3863), ("d2", "x", 0.0)],
                              "path string, term string, weight double")
    got = {(r.path, r.term): r.weight for r in nb.l2_normalize(w).collect()}
    assert got[("d1", "orbit")] == pytest.approx(0.2032, abs=1e-4)
    assert got[("d2", "x")] == 0.0


def test_unknown_label_fails(spark):
    docs = spark.createDataFrame([("a", "x")], "path string, label string")
    dictionary = spark.createDataFrame([("y", 0, 1)], "label string, label_id int, n_docs long")
    with pytest.raises(Exception):
        nb.encode_labels(docs, dictionary).collect()


def test_normalisation(spark):
    docs = spark.createDataFrame(
        [("p1", "The rockets were in orbit; #BBB16 the état of 45g mice"), ("p2", "the of"), ("p3", "")],
        "path string, text string")
    lex = spark.createDataFrame([("rockets", "rocket"), ("were", "be"), ("mice", "mouse")],
                                "form string, lemma string")
    stops = spark.createDataFrame([("The",), ("of",), ("in  be",)], "word string")
    terms = text.normalized_terms(docs, stops, lex)
    got = {r.path: list(r.terms) for r in text.term_lists(docs, terms).collect()}
    assert got == {"p1": ["rocket", "orbit", "état", "mouse"], "p2": [], "p3": []}


def test_stop_set_splits_white_space(spark):
    # U+3000 is an ideographic space; U+00A0 a no-break space
    stops = spark.createDataFrame([("The",), ("the",), ("so than",), ("",), ("  and　x y ",)],
                                  "word string")
    assert sorted(r.word for r in text.stop_set(stops).collect()) == ["and", "so", "than", "the", "x", "y"]


def test_letters_outside_basic_plane(spark):
    docs = spark.createDataFrame([("p", "𐐷𐐸𐐹 x86 e-mail")], "path string, text string")
    toks = [r.token for r in text.token_table(docs).orderBy("pos").collect()]
    assert toks == ["𐐷𐐸𐐹", "x86", "e", "mail"]
    kept = text.keep_words(text.token_table(docs).withColumnRenamed("token", "term"))
    assert [r.term for r in kept.orderBy("pos").collect()] == ["𐐷𐐸𐐹", "mail"]


# -- files ---------------------------------------------------------------------

def test_count_records(spark):
    body = "(3,#a)\n(1,#b,)\n(1,#c))\n(1,#d\n\nmore)\n(1,#e\n\n)\n"
    df = spark.createDataFrame([("/s/run-1-x/tags-4000/part-00000", body), ("/s/run-1-x/tags-4000/part-1", "junk")],
                               "path string, text string")
    good, bad = files.parse_count_records(df)
    assert [r.tag for r in good.orderBy("seq").collect()] == ["#a", "#b,", "#c)", "#d\n\nmore", "#e\n\n"]
    assert {r.ms for r in good.select(F.unix_millis("window_end").alias("ms")).collect()} == {4000}
    assert bad.count() == 1


def test_whole_file_round_trip(spark, tmp_path):
    rows = [("/c/deep space/a b.txt", "line one\nline two\n"), ("/c/c++/a b.txt", "x  y\r\n"),
            ("/c/é&x/z", "")]
    df = spark.createDataFrame(rows, "path string, text string")
    root = str(tmp_path / "files")
    files.write_whole_files(df, root)
    back = files.read_written_files(spark, root)
    assert sorted(back.collect()) == sorted(rows)


def test_read_whole_files_keeps_names(spark, tmp_path):
    for folder in ("deep space", "c++"):
        (tmp_path / folder).mkdir()
        (tmp_path / folder / "a b.txt").write_text("one\ntwo\n")
        (tmp_path / folder / "_h.txt").write_text("hidden")
    got = files.read_whole_files(spark, str(tmp_path)).collect()
    labels = sorted(r.path.split("/")[-2] for r in got)
    assert labels == ["c++", "deep space"] and all(r.text == "one\ntwo\n" for r in got)


def test_grid_lines(spark):
    rows = [("g", 1, "1,2,3,4,5,6,7,1,2,3,4\r"), ("g", 2, "1,2,3\r"), ("g", 3, "\r"),
            ("g", 4, "1,2,3,4,5,6,7,1,2,3,x\r"), ("g", 5, "1,,3,4,5,6,7,1,2,3,4\r"),
            ("g", 6, "1,2,3,4,5,6,7,1,2,3,99999999999\r")]
    good, bad = parse_grid(spark.createDataFrame(rows, "path string, line_no int, line string"))
    assert [r.line_no for r in good.collect()] == [1]
    assert sorted(r.line_no for r in bad.collect()) == [2, 4, 5, 6]


# -- readings ------------------------------------------------------------------

READING_ROWS = [
    (1, 1, 10, "step_counter", [100.0]),
    (2, 1, 20, "step_counter", [130.0]),
    (3, 1, 20, "heart_rate", [70.0, 3.0]),
    (4, 1, 20, "heart_rate", [72.0]),
    (5, 1, 15, "step_counter", [110.0]),
    (6, 2, 10, "heart_rate", [64.0]),
    (7, 2, 30, "other", [1.0]),
    (8, 3, 40, "heart_rate", []),
    (9, 3, 41, "heart_rate", None),
]


def test_latest_readings(spark):
    rows = [(i, d, ts(s), sensor, vals, 1) for i, d, s, sensor, vals in READING_ROWS]
    df = spark.createDataFrame(rows, READINGS)
    got = sorted((r.device_id, r.steps, r.heart_rate) for r in readings.latest_readings(df).collect())
    assert got == [(1, 130.0, 72.0), (2, None, 64.0)]
    by_sensor = {(r.device_id, r.sensor): r.reading_id for r in readings.latest_by_sensor(df).collect()}
    assert by_sensor == {(1, "step_counter"): 2, (1, "heart_rate"): 4, (2, "heart_rate"): 6, (2, "other"): 7}


def test_schema_is_explicit():
    assert POSTS["ts"].dataType == T.TimestampType()
