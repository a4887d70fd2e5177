"""Toxic documents by a subsequence string kernel and a support vector machine.

Insults are found by their letters in order, not as fixed words.  The
gap-weighted subsequence kernel counts the letter triples that two words share,
less for each letter in between, so inserted characters (``id.iot``) and new
endings still give a high value.  Words are also read without punctuation, single
letters in a row as one word, and words with the same character after every
letter without it.  A few landmark strings, chosen from the
labelled texts, span the kernel's feature space (the Nystroem method).  A
document's feature for a landmark is the greatest kernel value among its words,
and a linear support vector machine over these features separates the labels.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass
from string import punctuation

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedlens.llm.calibration import calibrated, isotonic
from feedlens.session import materialize

DECAY, WINDOW = 0.7, 24
NEAR = 0.2  # a landmark with any character between all its letters has 0.35 or more
LANDMARKS, SHORTEST, LONGEST = 256, 4, 8
LEAST_RATIO = 5  # of a landmark's share of the toxic texts to its share of the others
CHANCE = 1e-4  # that a landmark is as often in toxic texts without being a sign of them
HELD_WORDS, HELD_VALUES = 500_000, 50_000_000

#: Kernel values of the words that a worker has seen, None for far ones, by the landmarks.
_seen: dict[tuple[bytes, ...], dict[bytes, np.ndarray | None]] = {}

_LETTER = rb"(?:[!-~]|[\xc2-\xf4][\x80-\xbf]{1,3})"
_SPACED = re.compile(rb"(?<!\S)" + _LETTER + rb"(?:\s+" + _LETTER + rb"){2,}(?!\S)")


def _masks(letters: np.ndarray) -> np.ndarray:
    """For each row of bytes the set of its letters, folded to 64 bits."""
    bits = np.where(letters > 0, np.uint64(1) << (letters & 63).astype(np.uint64), np.uint64(0))
    return np.bitwise_or.reduce(bits, axis=1)


def kernel(letters: np.ndarray, landmark: bytes) -> np.ndarray:
    """Gap-weighted count of shared letter triples of each row of bytes (0: no letter) and a landmark."""
    match = letters[:, :, None] == np.frombuffer(landmark, np.uint8)
    ends = match * np.float32(DECAY * DECAY)
    for _ in range(2):  # from single letters to pairs, and on to triples
        before = np.zeros((len(letters), ends.shape[1] + 1, ends.shape[2] + 1), np.float32)
        before[:, 1:, 1:] = ends
        for i in range(1, before.shape[1]):
            before[:, i] += np.float32(DECAY) * before[:, i - 1]
        for j in range(1, before.shape[2]):
            before[:, :, j] += np.float32(DECAY) * before[:, :, j - 1]
        ends = match * np.float32(DECAY * DECAY) * before[:, :-1, :-1]
    return ends.sum((1, 2))


def pad(words: list[bytes]) -> np.ndarray:
    """Words as rows of WINDOW bytes."""
    return np.array(words, f"S{WINDOW}").view(np.uint8).reshape(-1, WINDOW)


def _windows(word: bytes) -> list[bytes]:
    """Parts of a word that is longer than a window; they overlap by a landmark with a character after every letter."""
    return [word[i:i + WINDOW] for i in range(0, len(word) - 2 * LONGEST, WINDOW - 2 * LONGEST)]


def words_of(text: bytes) -> set[bytes]:
    """The lower-cased words of a text as they stand and without punctuation, single letters in a row joined."""
    text = text.lower()
    bare = _SPACED.sub(lambda run: b"".join(run[0].split()), text.translate(None, punctuation.encode()))
    words = {*text.split(), *bare.split()}
    long = [w for w in words if len(w) > WINDOW]
    return words.difference(long).union(*map(_windows, long))


@dataclass
class ToxicityModel:
    """Scores texts between 0 and 1; the higher, the likelier a text has the label 1."""

    landmarks: list[bytes]
    weights: np.ndarray | None = None
    knots: tuple[np.ndarray, np.ndarray] | None = None

    def near_words(self, words: list[bytes]) -> dict[bytes, np.ndarray]:
        """Kernel values of the words that come near a landmark; far ones count as 0.

        A word that lacks more than a third of a landmark's letters can't be near it.
        """
        letters = pad(words)
        masks = _masks(letters)
        values: dict[int, np.ndarray] = {}
        for k, landmark in enumerate(self.landmarks):
            own = pad([landmark])
            mask = _masks(own)[0]
            some = np.flatnonzero(np.bitwise_count(masks & mask) * 3 >= np.bitwise_count(mask) * 2.0)
            if not len(some):
                continue
            found = np.minimum(1, kernel(letters[some], landmark) / kernel(own, landmark)[0])
            for i in np.flatnonzero(found >= NEAR):
                values.setdefault(int(some[i]), np.zeros(len(self.landmarks), np.float32))[k] = found[i]
        return {words[i]: v for i, v in values.items()}

    def features(self, texts: list[bytes]) -> np.ndarray:
        """For each text the greatest kernel value of its words with each landmark, and a steep power of it."""
        found = np.zeros((len(texts), len(self.landmarks)))
        key = tuple(self.landmarks)
        if key not in _seen:
            _seen.clear()
        seen = _seen.setdefault(key, {})
        for first in range(0, len(texts), 256):
            sets = [words_of(t) for t in texts[first:first + 256]]
            if len(seen) > min(HELD_WORDS, HELD_VALUES // max(1, len(key))):
                seen.clear()
            if new := set().union(*sets).difference(seen):
                thinned = {w: w[::2] for w in new if len(w) >= 5 and len(set(w[1::2])) == 1}
                near = self.near_words([*new.union(thinned.values())])
                seen.update(dict.fromkeys(new))
                seen.update(near)
                for word, letters in thinned.items():
                    if letters in near:
                        seen[word] = np.maximum(near.get(word, 0), near[letters])
            for i, own in enumerate(sets, first):
                if hits := [v for v in map(seen.get, own) if v is not None]:
                    found[i] = np.max(hits, axis=0)
        return np.hstack([found, found ** 8, np.ones((len(texts), 1))])

    def values(self, texts: list[bytes]) -> np.ndarray:
        if self.weights is None or self.knots is None:
            return np.zeros(len(texts))
        return calibrated(self.features(texts) @ self.weights, self.knots)

    def score(self, text: Column) -> Column:
        """The score of a text column, a double; null texts score like empty ones."""
        def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            for texts in batches:
                yield pa.array(self.values([x or b"" for x in texts.to_pylist()]), pa.float64())
        return F.arrow_udf(run, "double")(text.cast("binary"))


def _starts(signs: set[bytes]):
    """The distinct word beginnings of each text with its label, without the toxic texts that have one of the signs."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            starts, labels = [], []
            for text, label in zip(batch.column("text").to_pylist(), batch.column("label").to_pylist(), strict=True):
                words = {w.strip(b".,;:!?\"'()") for w in set((text or b"").lower().split())}
                own = {w[:n] for w in words for n in range(SHORTEST, min(len(w), LONGEST) + 1)}
                own |= {w for w in words if len(w) == 3}  # the least that has a letter triple, so only as a whole word
                if not label or own.isdisjoint(signs):
                    starts += own
                    labels += [label] * len(own)
            yield pa.RecordBatch.from_arrays([pa.array(starts, pa.binary()), pa.array(labels, pa.int32())], ["start", "label"])
    return run


def evidence(toxic: int, clean: int) -> Column:
    """How surely a beginning is a sign of toxic texts, by the columns ``toxic`` and ``clean`` that count its texts.

    The negative logarithm of a bound on the chance that so many of its texts are
    toxic, if each were so with the share of toxic texts among all.  So a rare
    insult needs a few texts, however many toxic texts there are.
    """
    t, c, share = F.col("toxic"), F.col("clean"), toxic / (toxic + clean)
    part = lambda n, p: F.when(n > 0, n * F.log(n / ((t + c) * p))).otherwise(0.0)
    return F.when(t > (t + c) * share, part(t, share) + part(c, 1 - share)).otherwise(0.0)


def choose_landmarks(starts: list[tuple[bytes, int, int]], toxic: int, clean: int) -> list[bytes]:
    """The most telling word beginnings, none of which begins with another.

    ``starts`` has for each beginning the number of toxic and of clean texts with it.
    """
    def telling(x: tuple[bytes, int, int]) -> tuple[float, int, bytes]:
        t, c = x[1] / toxic, x[2] / clean
        share = (x[1] + x[2] + 1) / (toxic + clean)
        return (t - c) / np.sqrt(share * (1 / toxic + 1 / clean)), len(x[0]), x[0]

    chosen: list[bytes] = []
    for start, *_ in sorted(starts, key=telling, reverse=True):
        if len(chosen) < LANDMARKS and not any(start.startswith(x) or x.startswith(start) for x in chosen):
            chosen.append(start)
    return chosen


def fit_machine(x: np.ndarray, y: np.ndarray, cost: float = 10.0) -> np.ndarray:
    """Weights of a linear support vector machine with squared hinge loss, by Newton steps.

    ``y`` is 1 or -1; both labels weigh the same in total.
    """
    weight = np.where(y > 0, len(y) / (2 * max(1, (y > 0).sum())), len(y) / (2 * max(1, (y < 0).sum()))) * cost
    w = np.zeros(x.shape[1])
    for _ in range(50):
        inside = y * (x @ w) < 1
        near = x[inside] * weight[inside, None]
        new = np.linalg.solve(near.T @ x[inside] + np.eye(x.shape[1]), near.T @ y[inside])
        if np.allclose(new, w, atol=1e-8):
            break
        w = (w + new) / 2 if _ > 20 else new
    return w


def fit_toxicity(docs: DataFrame, labels: DataFrame, sample: int = 20_000, id_col: str = "doc_id",
                 text_col: str = "text", label_col: str = "toxic") -> ToxicityModel:
    """Learn from at most ``sample`` of the ``labels`` (``id_col``, ``label_col`` 0 or 1), in hash order.

    The bound keeps the fit's size fixed; scoring reads every text.  Null ids and
    labels are passed over.  Unless both labels occur, every text scores 0.
    """
    spark = docs.sparkSession
    known = (labels.select(F.col(id_col).alias("_id"), F.col(label_col).cast("int").alias("label")).dropna()
             .dropDuplicates(["_id"]).orderBy(F.xxhash64("_id"), "_id").limit(sample))
    known = spark.createDataFrame(known.collect(), known.schema)
    texts = materialize(docs.select(F.col(id_col).alias("_id"), F.col(text_col).cast("binary").alias("text"))
                        .join(F.broadcast(known), "_id").select("text", "label"), "labelled")
    seen = {r[0]: r[1] for r in known.groupBy("label").count().collect()}
    toxic, clean = seen.get(1, 0), seen.get(0, 0)
    if not toxic or not clean:
        return ToxicityModel([])
    # The clearest signs come first; rarer ones must then tell toxic texts without those.
    # So the other words of a toxic text with many copies don't count as signs.
    landmarks: list[bytes] = []
    while len(landmarks) < LANDMARKS:
        counts = (texts.mapInArrow(_starts(set(landmarks)), "start binary, label int").groupBy("start")
                  .agg(F.sum("label").alias("toxic"), F.sum(1 - F.col("label")).alias("clean"))
                  .where((F.col("toxic") > 1) & (F.col("toxic") * clean > LEAST_RATIO * F.col("clean") * toxic))
                  .withColumn("evidence", evidence(toxic, clean)).where(F.col("evidence") > -np.log(CHANCE))
                  .orderBy(F.desc("evidence"), "start").limit(50 * LANDMARKS).collect())
        clear = [(bytes(r[0]), r[1], r[2]) for r in counts if r[3] > counts[0][3] / 10]
        new = [x for x in choose_landmarks(clear, toxic, clean) if not any(x.startswith(y) or y.startswith(x) for y in landmarks)]
        if not new:
            break
        landmarks += new[:LANDMARKS - len(landmarks)]
    model = ToxicityModel(landmarks)
    if not model.landmarks:
        return model

    def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = model.features([x or b"" for x in batch.column("text").to_pylist()])
            yield pa.RecordBatch.from_arrays([pa.array([x.tobytes() for x in found], pa.binary()), batch.column("label")],
                                             ["x", "label"])

    rows = texts.mapInArrow(features, "x binary, label int").groupBy("x", "label").count().orderBy("x", "label").collect()
    x = np.array([np.frombuffer(r[0]) for r in rows]).repeat([r[2] for r in rows], axis=0)
    y = np.array([r[1] for r in rows]).repeat([r[2] for r in rows])
    model.weights = fit_machine(x, np.where(y > 0, 1.0, -1.0))
    raw = x @ model.weights
    order = np.argsort(raw, kind="stable")
    scores, where = np.unique(raw[order].round(6), return_inverse=True)
    model.knots = isotonic(scores, np.bincount(where, y[order]), np.bincount(where).astype(float))
    return model
