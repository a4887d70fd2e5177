"""Scoring texts by a log-bilinear neural language model over counted words.

The tokens are lower-cased words and one end per text.  The model predicts one
of ``OUTPUTS`` symbols from the two symbols before: the most frequent words have
symbols of their own, all others share symbols by their first letters.
Within a shared symbol the model predicts the word itself: each of the ``LISTED``
most frequent words has a vector, which raises or lowers the share that its count
gives it by the symbol before.  Rarer words keep the share of their counts.  So
the learnt words grow with the corpus up to that list, every token has a
normalised probability, and the counts of all words are used.

A symbol's score is a product of its vector with the sum of the two context
vectors, plus a bias.  Each partition trains its own copy by noise-contrastive
estimation over all its texts, and the copies are averaged by their tokens.  For
scoring, the normalising sums of all context symbols are worked out once by
matrix products.

Counts of the ``LISTED`` most frequent words are broadcast; the counts of all
others are joined in by word.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedlens.session import materialize

OUTPUTS, SHARED, LISTED = 512, 64, 100_000
SIZE, NOISE, BATCH, RATE = 16, 64, 4096, 0.08
WORD_NOISE, WORD_BATCH, WORD_RATE = 8, 1 << 14, 0.3
SYMBOL_CELLS = 3 * OUTPUTS * SIZE + OUTPUTS  # of the model of symbols; those of the words come after them
HELD_WORDS = 300_000
END = b""  # no word is empty, so this stands for the end of a text


def words_of(text: bytes | None) -> list[bytes]:
    """The lower-cased words of a text and its end."""
    return [*(text or b"").lower().split(), END]


def shared_symbol(word: bytes) -> int:
    """The symbol of a word without one of its own."""
    return OUTPUTS - SHARED + (word[0] * 7 + sum(word[1:2]) * 3) % SHARED if word else 0


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts: Counter[bytes] = Counter()

    def out() -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(list(counts), pa.binary()), pa.array(list(counts.values()), pa.int64())],
                                          ["word", "n"])
    for batch in batches:
        for text in batch.column("text"):
            counts.update(words_of(text.as_py()))
            if len(counts) >= HELD_WORDS:
                yield out()
                counts.clear()
    yield out()


class Listed:
    """The broadcast words: their symbols and counts."""

    def __init__(self, words: list[tuple[bytes, int]]):
        self.place = {word: i for i, (word, _) in enumerate(words)}
        own = [w for w, _ in words if w != END][:OUTPUTS - SHARED - 1]
        symbol = {END: 0} | {w: i for i, w in enumerate(own, 1)}
        self.symbol = np.array([symbol.get(w, -1) for w, _ in words] + [-1], np.int64)
        self.own = self.symbol >= 0
        self.symbol[:-1] = [s if s >= 0 else shared_symbol(w) for s, (w, _) in zip(self.symbol, words, strict=False)]
        self.count = np.array([n for _, n in words] + [0], np.float64)
        # The words that share symbols, by symbol, and where each symbol's words start.
        shared = np.flatnonzero(~self.own[:-1])
        self.sharing = shared[np.argsort(self.symbol[shared], kind="stable")]
        self.weight = self.count[self.sharing] + 0.5
        self.filled, self.starts = np.unique(self.symbol[self.sharing], return_index=True)

    def places(self, words: list[bytes]) -> np.ndarray:
        """The place of each word in the list, -1 for others."""
        get = self.place.get
        return np.array([get(w, -1) for w in words], np.int64)

    def symbols(self, words: list[bytes], places: np.ndarray) -> np.ndarray:
        found = self.symbol[places]
        for i in np.flatnonzero(places < 0):
            found[i] = shared_symbol(words[i])
        return found


def contexts(symbols: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The symbols one and two before each token; before a text's first word stand ends."""
    one = np.concatenate([[0], symbols[:-1]]) if len(symbols) else symbols
    two = np.concatenate([[0], one[:-1]]) if len(symbols) else symbols
    two[ends[:-1] + 1] = 0
    return one, two


def _chance(scores: np.ndarray) -> np.ndarray:
    """The logistic function of the scores, in place: new arrays of this size cost more than the sums."""
    scores *= 0.5
    np.tanh(scores, out=scores)
    scores += 1
    scores *= 0.5
    return scores


def _climb(values: np.ndarray, state: np.ndarray, rows: np.ndarray, slopes: np.ndarray) -> None:
    """One Adagrad step for the rows of a matrix; slopes of the same row add up."""
    order = np.argsort(rows, kind="stable")
    rows = rows[order]
    first = np.flatnonzero(np.diff(rows, prepend=-1))
    slopes, rows = np.add.reduceat(slopes[order], first), rows[first]
    state[rows] += (slopes * slopes).mean(1)
    values[rows] += WORD_RATE * slopes / np.sqrt(state[rows])[:, None]


class Model:
    """Parameters of the log-bilinear model, as one flat array.

    ``mass`` holds the smoothed count of each symbol.  A new model is trained in
    single precision; one made from given parameters computes in double precision.
    """

    def __init__(self, listed: Listed, mass: np.ndarray, flat: np.ndarray | None = None):
        self.listed, self.mass, self.unigram = listed, mass, mass / mass.sum()
        if flat is None:
            random = np.random.default_rng(3)
            flat = np.concatenate([random.normal(0, 0.1, 3 * OUTPUTS * SIZE), np.log(self.unigram),
                                   random.normal(0, 0.5, OUTPUTS * SIZE), np.zeros(len(listed.count) * SIZE)]).astype(np.float32)
        else:
            flat = flat.astype(np.float64)
        self.flat = flat
        self.near, self.far, self.word = self.flat[:3 * OUTPUTS * SIZE].reshape(3, OUTPUTS, SIZE)
        self.bias = self.flat[3 * OUTPUTS * SIZE:SYMBOL_CELLS]
        rows = self.flat[SYMBOL_CELLS:].reshape(-1, SIZE)
        self.before, self.vectors = rows[:OUTPUTS], rows[OUTPUTS:]

    def train(self, word: np.ndarray, one: np.ndarray, two: np.ndarray, state: np.ndarray, random: np.random.Generator) -> None:
        """One pass over the tokens; each batch shares its noise symbols.  ``state`` holds Adagrad's sums."""
        log_noise = np.log(self.unigram * NOISE).astype(np.float32)
        steps = state[:3 * OUTPUTS * SIZE].reshape(3, OUTPUTS, SIZE)
        scores = np.empty((BATCH, NOISE), np.float32)
        for at in range(0, len(word), BATCH):
            w, a, b = word[at:at + BATCH], one[at:at + BATCH], two[at:at + BATCH]
            noise = random.choice(OUTPUTS, NOISE, p=self.unigram)
            context = self.near[a] + self.far[b]
            true = _chance(log_noise[w] - self.bias[w] - np.einsum("ns,ns->n", context, self.word[w]))
            false = np.matmul(context, self.word[noise].T, out=scores[:len(w)])
            false += self.bias[noise] - log_noise[noise]
            np.negative(_chance(false), out=false)
            pull = true[:, None] * self.word[w] + false @ self.word[noise]
            push = true[:, None] * context
            gradient = np.zeros((3, OUTPUTS, SIZE), np.float32)
            for k in range(SIZE):
                gradient[0, :, k] = np.bincount(a, pull[:, k], OUTPUTS)
                gradient[1, :, k] = np.bincount(b, pull[:, k], OUTPUTS)
                gradient[2, :, k] = np.bincount(w, push[:, k], OUTPUTS)
            np.add.at(gradient[2], noise, false.T @ context)
            bias = np.bincount(w, true, OUTPUTS) + np.bincount(noise, false.sum(0), OUTPUTS)
            for value, step, slope in zip((self.near, self.far, self.word, self.bias), (*steps, state[3 * OUTPUTS * SIZE:]),
                                          (*gradient, bias), strict=True):
                step += slope * slope
                value += RATE * slope / np.sqrt(step + 1e-8)

    def train_words(self, places: np.ndarray, one: np.ndarray, state: np.ndarray, random: np.random.Generator) -> None:
        """One pass over listed words that share symbols.

        In each batch the words of a symbol share noise words, drawn from that symbol by their counts.
        """
        listed = self.listed
        upto = np.concatenate([[0.0], np.cumsum(listed.weight)])
        bounds, log_noise = np.append(listed.starts, len(listed.sharing)), float(np.log(WORD_NOISE))
        for at in range(0, len(places), WORD_BATCH):
            w, a = places[at:at + WORD_BATCH], one[at:at + WORD_BATCH]
            order = np.argsort(listed.symbol[w].astype(np.int16), kind="stable")
            w, a = w[order], a[order]
            cuts = np.searchsorted(listed.symbol[w], np.append(listed.filled, OUTPUTS))
            context, vectors = self.before[a], self.vectors[w]
            true = _chance(log_noise - np.einsum("ns,ns->n", context, vectors))
            push, pull = true[:, None] * context, true[:, None] * vectors
            noise, repelled = [], []
            for k in np.flatnonzero(np.diff(cuts)):
                own = slice(cuts[k], cuts[k + 1])
                low, high = bounds[k], bounds[k + 1]
                drawn = np.searchsorted(upto, upto[low] + random.random(WORD_NOISE) * (upto[high] - upto[low]), "right") - 1
                noise.append(listed.sharing[np.minimum(drawn, high - 1)])
                others = self.vectors[noise[-1]]
                false = -_chance(context[own] @ others.T - log_noise)
                pull[own] += false @ others
                repelled.append(false.T @ context[own])
            _climb(self.vectors, state[OUTPUTS:], np.concatenate([w, *noise]), np.concatenate([push, *repelled]))
            _climb(self.before, state[:OUTPUTS], a, pull)

    def word_sums(self) -> np.ndarray:
        """For each symbol before and each symbol the log10 of the sum that normalises the words sharing it."""
        found = np.tile(self.mass, (OUTPUTS, 1))
        listed = self.listed
        for i in range(0, OUTPUTS if len(listed.sharing) else 0, 16):
            change = np.expm1(self.before[i:i + 16] @ self.vectors[listed.sharing].T) * listed.weight
            found[i:i + 16, listed.filled] += np.add.reduceat(change, listed.starts, axis=1)
        return np.log10(found)

    def log_probabilities(self, places: np.ndarray, symbols: np.ndarray, one: np.ndarray, two: np.ndarray,
                          sums: np.ndarray, word_sums: np.ndarray) -> np.ndarray:
        """Log10 probabilities of tokens after two symbols; for words not listed (place -1) without the factor of their count."""
        found = np.empty(len(symbols))
        log_count = np.log10(self.listed.count + 0.5)
        log_count[-1] = 0
        product = lambda x, y: np.einsum("ns,ns->n", x, y)
        for at in range(0, len(symbols), 1 << 12):
            w, s, a, b = (x[at:at + (1 << 12)] for x in (places, symbols, one, two))
            symbol = product(self.near[a] + self.far[b], self.word[s]) + self.bias[s] - sums[a, b]
            inside = log_count[w] + product(self.before[a], self.vectors[w]) / np.log(10) - word_sums[a, s]
            found[at:at + (1 << 12)] = symbol / np.log(10) + np.where(self.listed.own[w], 0.0, inside)
        return found

    def log_sums(self) -> np.ndarray:
        """For each pair of context symbols the logarithm of the sum that normalises its scores."""
        found = np.empty((OUTPUTS, OUTPUTS))
        far = np.exp(self.far @ self.word.T)
        for i in range(OUTPUTS):
            scores = self.near[i] @ self.word.T + self.bias
            top = scores.max()
            found[i] = np.log(far @ np.exp(scores - top)) + top
        return found


def _tokens(batch: pa.RecordBatch, listed: Listed) -> Iterator[tuple[int, int, list[bytes], np.ndarray, np.ndarray, np.ndarray]]:
    """Texts in runs of about a million tokens: first and last text, words, places, symbols and the texts' ends."""
    words: list[bytes] = []
    ends: list[int] = []
    first = 0
    for i, text in enumerate(batch.column("text")):
        words += words_of(text.as_py())
        ends.append(len(words) - 1)
        if len(words) > 500_000 or i + 1 == batch.num_rows:
            places = listed.places(words)
            yield first, i + 1, words, places, listed.symbols(words, places), np.array(ends)
            words, ends, first = [], [], i + 1


def score_texts(docs: DataFrame, training: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Log10 probabilities of the texts of ``docs`` under models of the texts of ``training``.

    Returns ``row`` (a number for each row of ``docs``), ``doc_id``, ``n_tokens``,
    ``n_known`` (tokens that occur in training), ``train_tokens``, ``base_score``
    (words drawn by their smoothed counts) and ``score`` (the neural model).  A
    null or empty text is the end token alone.  Repeated rows are scored each.
    Without any training text all words are unknown and equally likely.
    """
    spark = docs.sparkSession
    texts = lambda t: t.select(F.col(text_col).cast("binary").alias("text"))
    counts = materialize(texts(training).mapInArrow(_count_words, "word binary, n long").groupBy("word").agg(F.sum("n").alias("n")), "words")
    total, distinct = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    # The most frequent words, found by levels of frequency so that only they reach the driver.
    level, room, least = F.floor(F.log(F.col("n")) * 50), LISTED, float("inf")
    for height, size in counts.groupBy(level.alias("level")).count().orderBy(F.desc("level")).collect():
        if size > room:
            break
        room, least = room - size, height
    top = sorted(((bytes(r[0]), r[1]) for r in counts.where(level >= least).collect()), key=lambda r: (-r[1], r[0]))
    if not total:
        top = [(END, 0)]
    own = [w for w, _ in top if w != END][:OUTPUTS - SHARED - 1]
    listed = spark.sparkContext.broadcast(Listed(top))

    # Counts of the symbols; each shared one also stands for one word never seen.

    starts = (counts.groupBy(F.substring("word", 1, 2).alias("start")).agg(F.sum(F.col("n") + 0.5).alias("mass")).collect())
    mass = np.zeros(OUTPUTS)
    mass[OUTPUTS - SHARED:] = 0.5
    for start, n in starts:
        mass[shared_symbol(bytes(start))] += n
    for i, (word, n) in enumerate([(w, n) for w, n in top if w != END][:len(own)], 1):
        mass[i] = n + 0.5
        mass[shared_symbol(word)] -= n + 0.5
    mass = np.maximum(mass, 0.5)

    def trained(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = listed.value
        model, random = Model(known, mass), np.random.default_rng(5)
        state, word_state = np.ones(SYMBOL_CELLS, np.float32), np.ones(OUTPUTS + len(known.count), np.float32)
        seen, uses = 0, np.zeros(len(known.count))
        for batch in batches:
            for _, _, _, places, symbols, ends in _tokens(batch, known):
                one, two = contexts(symbols, ends)
                model.train(symbols, one, two, state, random)
                sharing = np.flatnonzero(~known.own[places] & (places >= 0))
                model.train_words(places[sharing], one[sharing], word_state, random)
                uses += np.bincount(places[sharing], minlength=len(uses))
                seen += len(symbols)
        if seen:
            rows = model.flat.reshape(-1, SIZE)
            weight = np.concatenate([np.full(len(rows) - len(uses), float(seen)), uses])
            held = np.flatnonzero(weight)
            yield pa.RecordBatch.from_arrays([pa.array(held), pa.array(weight[held]), *map(pa.array, rows[held].T)],
                                             ["row", "seen", *cells])

    # Every row of parameters is averaged by how often the copies trained it.
    cells = [f"v{k}" for k in range(SIZE)]
    rows = (texts(training).mapInArrow(trained, "row long, seen double, " + ", ".join(f"{c} float" for c in cells)).groupBy("row")
            .agg(*[(F.sum(F.col(c) * F.col("seen")) / F.sum("seen")).cast("float").alias(c) for c in cells]).toArrow())
    flat = Model(listed.value, mass).flat.astype(np.float32)
    flat.reshape(-1, SIZE)[rows.column("row").to_numpy()] = np.column_stack([rows.column(c).to_numpy() for c in cells])
    model = Model(listed.value, mass, flat)
    shared = spark.sparkContext.broadcast((flat, model.log_sums(), model.word_sums()))
    log_all = np.log10(total + 0.5 * (distinct + 1))

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, (flat, *sums) = listed.value, shared.value
        model = Model(known, mass, flat)
        log_count = np.log10(known.count + 0.5)
        log_count[-1] = 0  # joined in later
        for batch in batches:
            columns = [[] for _ in range(5)]
            for first, last, words, places, symbols, ends in _tokens(batch, known):
                one, two = contexts(symbols, ends)
                neural = model.log_probabilities(places, symbols, one, two, *sums)
                starts = np.concatenate([[0], ends[:-1] + 1])
                columns[0] += (ends + 1 - starts).tolist()
                columns[1] += np.add.reduceat((known.count[places] > 0).astype(np.int64), starts).tolist()
                columns[2] += np.add.reduceat(log_count[places] - log_all, starts).tolist()
                columns[3] += np.add.reduceat(neural, starts).tolist()
                rare = np.flatnonzero(places < 0)
                cuts = np.searchsorted(rare, np.append(starts, len(words)))
                columns[4] += [[words[i] for i in rare[cuts[k]:cuts[k + 1]]] for k in range(last - first)]
            kinds = (pa.int64(), pa.int64(), pa.float64(), pa.float64(), pa.list_(pa.binary()))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *map(pa.array, columns, kinds)],
                                             ["doc_id", "n_tokens", "n_known", "base", "neural", "rare"])

    kind = docs.schema[id_col].dataType.simpleString()
    rows = materialize(docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).cast("binary").alias("text"))
                       .mapInArrow(scored, f"doc_id {kind}, n_tokens long, n_known long, base double, neural double, rare array<binary>")
                       .withColumn("row", F.monotonically_increasing_id()), "scored")
    others = (rows.select("row", F.explode("rare").alias("word")).groupBy("word", "row").count()
              .join(counts, "word", "left").groupBy("row")
              .agg(F.sum(F.when(F.col("n") > 0, F.col("count"))).alias("more"),
                   F.sum(F.col("count") * F.log10(F.coalesce("n", F.lit(0)) + 0.5)).alias("log")))
    log = F.coalesce("log", F.lit(0.0))
    return rows.join(others, "row", "left").select(
        "row", "doc_id", "n_tokens", (F.col("n_known") + F.coalesce("more", F.lit(0))).alias("n_known"),
        F.lit(total).cast("long").alias("train_tokens"), (F.col("base") + log).alias("base_score"),
        (F.col("neural") + log).alias("score"))
