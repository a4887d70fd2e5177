"""Spelling variants, bursts, guessed lemmas and heart rates against plain Python, on rows made up for the tests."""

from __future__ import annotations

import datetime as dt
import itertools
import math
import random
from collections import Counter, defaultdict

import pytest

from feedlens.operators.bursts import tag_bursts
from feedlens.operators.lemmas import guess_lemmas
from feedlens.operators.readings import heart_rate_at_steps
from feedlens.operators.spelling import spelling_variants
from feedlens.sources.tables import READINGS

START = dt.datetime(2026, 3, 14, tzinfo=dt.timezone.utc)


def one_apart(a, b):
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b, strict=True)) == 1
    a, b = sorted((a, b), key=len)
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1:] == a for i in range(len(b)))


def test_variants_equal_comparing_all_pairs(spark):
    draw = random.Random(1)
    tags = {"#" + "".join(draw.choices("aAé́😀,\n", k=draw.randrange(7))) for _ in range(300)}
    long = "#" + "ab" * 900
    tags |= {"#", "", "x", long, long + "b", long[:700] + "?" + long[701:], "#ab", "#ba"}
    rows = [(t, i) for i, t in enumerate(sorted(tags))]
    counts = dict(rows)
    want = {(a, b, counts[a], counts[b]) for a, b in itertools.combinations(sorted(tags), 2) if one_apart(a, b)}
    got = spelling_variants(spark.createDataFrame(rows, "tag string, n long")).collect()
    assert set(map(tuple, got)) == want and len(got) == len(want)
    assert spelling_variants(spark.createDataFrame([], "tag string, n long")).count() == 0


def cheapest(counts, totals, p):
    """The bursting hours of the cheapest of all sequences, by trying each one."""
    best = None
    for states in itertools.product((0, 1), repeat=len(totals)):
        cost = sum(-r * math.log(p * (1 + s)) - (d - r) * math.log(1 - p * (1 + s)) for s, r, d in zip(states, counts, totals, strict=True))
        cost += sum(math.log(len(totals)) for a, b in zip((0, *states), states, strict=False) if b > a)
        if best is None or (round(cost, 9), sum(states)) < best[:2]:
            best = (round(cost, 9), sum(states), states)
    return best[2]


def test_bursts_are_the_cheapest_sequence(spark):
    draw = random.Random(2)
    hours = 10
    rows = defaultdict(lambda: [0] * hours)
    for tag in "abcdefgh":
        for h in range(hours):
            rows[tag][h] = draw.choice([0, 0, 1, 2, 9, 30])
    rows["hot"] = [150] * 4 + [0, 0] + [160] * 4
    rows["planted"][6] = 40
    totals = [sum(r[h] for r in rows.values()) for h in range(hours)]
    want = {}
    for tag, own in rows.items():
        p = sum(own) / sum(totals)
        states = cheapest(own, totals, p) if p < 0.5 else (0,) * hours
        for h in range(hours):
            if states[h] and not (h and states[h - 1]):
                end = next((e for e in range(h, hours) if not states[e]), hours)
                weight = sum(own[i] * math.log(2) + (totals[i] - own[i]) * math.log((1 - 2 * p) / (1 - p)) for i in range(h, end))
                want[tag, START + dt.timedelta(hours=h)] = (START + dt.timedelta(hours=end), sum(own[h:end]), pytest.approx(weight))
    uses = [(START + dt.timedelta(hours=h, seconds=i), tag) for tag, own in rows.items() for h, n in enumerate(own) for i in range(n)]
    tags = spark.createDataFrame(uses, "ts timestamp, tag string")
    utc = lambda t: t.astimezone(dt.timezone.utc)
    got = {(r.tag, utc(r.burst_start)): (utc(r.burst_end), r.n, r.weight) for r in tag_bursts(tags).collect()}
    assert got == want and ("planted", START + dt.timedelta(hours=6)) in got
    assert tag_bursts(tags.where("false")).count() == 0


def test_guesses_follow_the_longest_ending_that_two_pairs_teach(spark):
    forms = {"walked": "walk", "jumped": "jump", "tried": "try", "cried": "cry", "mice": "mouse", "lice": "louse", "dice": "die",
             "went": "go", "bigger": "big", "éés": "éé", "cats": "cat", "dogs": "dog", "ran": "run"}
    pairs = forms | {x: x for x in forms.values() if x not in forms}
    words = [*pairs, "kicked", "fried", "ed", "s", "boxes", "rice", "unknown", "ñs", "x" * 5000 + "ed"]

    def guess(word):
        rules = defaultdict(Counter)
        for form, lemma in pairs.items():
            for i in range(len(form)):
                if form != word and lemma.startswith(form[:i]):
                    rules[form[i:]][lemma[i:]] += 1
        for i in range(1, len(word)):
            best = sorted((-n, r) for r, n in rules[word[i:]].items() if n > 1)
            if best:
                return word[:i] + best[0][1]
        return word
    table = spark.createDataFrame([(w, 1) for w in words], "term string, n long")
    got = guess_lemmas(table, spark.createDataFrame(list(forms.items()), "form string, lemma string"))
    assert got.columns == ["term", "n", "known", "guess"]
    found = {r.term: (r.known, r.guess) for r in got.collect()}
    assert found == {w: (pairs.get(w), guess(w)) for w in words}
    assert found["kicked"][1] == "kick" and found["fried"][1] == "fry"
    none = spark.createDataFrame([], "form string, lemma string")
    assert guess_lemmas(table, none).where("guess <> term or known is not null").count() == 0


def test_heart_rates_are_the_last_measured(spark):
    draw = random.Random(3)
    nan = float("nan")
    rows = [(i, draw.randrange(3), START + dt.timedelta(minutes=draw.randrange(600)), draw.choice(["step_counter", "heart_rate", "light"]),
             draw.choice([[float(i)], [float(i), 1.0], [0.0], [], None, [nan], [None], [float("inf")]]), 1) for i in range(600)]
    usable = [r for r in rows if r[4] and r[4][0] is not None and math.isfinite(r[4][0])]
    want = set()
    for i, device, ts, sensor, values, _ in usable:
        if sensor == "step_counter":
            last = max(((r[2], r[0], r[4][0]) for r in usable if r[1] == device and r[3] == "heart_rate" and r[2] <= ts), default=(None,) * 3)
            want.add((i, device, ts, values[0], last[2], last[0]))
    utc = lambda t: t and t.astimezone(dt.timezone.utc)
    got = heart_rate_at_steps(spark.createDataFrame(rows + rows[:50], READINGS)).collect()
    assert {(r[0], r[1], utc(r[2]), r[3], r[4], utc(r[5])) for r in got} == want and len(got) == len(want)
