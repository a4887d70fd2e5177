"""Document quality from text statistics: ridge regression in a Gaussian kernel's feature space.

A text is summed up in a few statistics of its characters and words.  Random
Fourier features of these approximate a Gaussian kernel, so a linear fit in them
is a kernel regression.  Every partition adds up its part of the normal
equations; only their cells, whose number is fixed, reach the driver, however
many labels there are.  The ridge scores are then calibrated by isotonic
regression.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedlens.llm.calibration import calibrated, isotonic
from feedlens.llm.word_hashes import word_hashes
from feedlens.session import materialize

FEATURES, RIDGE, BINS = 128, 1e-3, 1000
LEAST_SCALE = 0.05  # for statistics that hardly vary among the labelled texts
CHUNK = 1 << 21
KINDS = ("letter", "capital", "digit", "stop", "symbol", "line")


def _kinds() -> np.ndarray:
    """For each byte the number of its kind in KINDS, or their count."""
    kinds = np.full(256, len(KINDS), np.uint8)
    kinds[128:] = kinds[97:123] = 0
    kinds[65:91] = 1
    kinds[48:58] = 2
    for byte in range(33, 127):
        if not chr(byte).isalnum():
            kinds[byte] = 3 if chr(byte) in ".,;:'\"()-?" else 4
    kinds[10] = 5
    return kinds


def statistics(texts: list[bytes]) -> np.ndarray:
    """A row of statistics for each text; a text without words has zeros."""
    kinds, rows, first = _kinds(), [], 0
    while first < len(texts):
        last, size = first + 1, len(texts[first])
        while last < len(texts) and size + len(texts[last]) <= CHUNK:
            size += len(texts[last])
            last += 1
        part = texts[first:last]
        hashes, words = word_hashes(part)
        at, word_at = 0, 0
        found = kinds[np.frombuffer(b"".join(part), np.uint8)]
        for text, n in zip(part, words, strict=True):
            count = np.bincount(found[at:at + len(text)], minlength=len(KINDS) + 1)
            own = hashes[word_at:word_at + n]
            black = max(1, int(count[:5].sum()))
            rows.append([np.log1p(n), np.log1p(black / n), *np.sqrt(count[:5] / black), np.sqrt(count[5] / n),
                         np.sqrt((own[1:] == own[:-1]).sum() / n), np.log1p(len(np.unique(own))) - np.log1p(n)]
                        if n else [0.0] * 10)
            at += len(text)
            word_at += n
        first = last
    return np.array(rows, np.float64).reshape(-1, 10)


def statistics_column() -> Callable[[Column], Column]:
    """A function of a text column that gives its statistics, an array of double."""
    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            found = statistics([x or b"" for x in texts.to_pylist()])
            yield pa.array(list(found), pa.list_(pa.float64()))
    udf = F.arrow_udf(run, "array<double>")
    return lambda text: udf(text.cast("binary"))


@dataclass
class QualityModel:
    """Scores texts between 0 and 1; the higher, the likelier a text has the label 1."""

    mean: np.ndarray
    scale: np.ndarray
    weights: np.ndarray
    knots: tuple[np.ndarray, np.ndarray] | None = None

    def features(self, found: np.ndarray) -> np.ndarray:
        random = np.random.default_rng(7)
        turn = random.normal(0, 0.5, (found.shape[1], FEATURES))
        shift = random.uniform(0, 2 * np.pi, FEATURES)
        z = np.sqrt(2 / FEATURES) * np.cos((found - self.mean) / self.scale @ turn + shift)
        return np.hstack([z, np.ones((len(found), 1))])

    def raw(self, found: np.ndarray) -> np.ndarray:
        return self.features(found) @ self.weights

    def score(self, text: Column) -> Column:
        """The score of a text column, a double; null texts score like empty ones."""
        def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            for texts in batches:
                found = statistics([x or b"" for x in texts.to_pylist()])
                yield pa.array(calibrated(self.raw(found), self.knots) if self.knots else np.full(len(found), 0.5))
        return F.arrow_udf(run, "double")(text.cast("binary"))


def fit_quality(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                label_col: str = "quality") -> QualityModel:
    """Learn from all ``labels`` (``id_col``, ``label_col`` 0 or 1) whose document is in ``docs``.

    Null ids and labels are passed over and repeated labels count as often as
    they occur.  Without a usable label, every text scores 0.5.
    """
    known = labels.select(F.col(id_col).alias("_id"), F.col(label_col).cast("double").alias("label")).dropna()
    found = materialize(docs.select(F.col(id_col).alias("_id"), statistics_column()(F.col(text_col)).alias("x"))
                        .join(known, "_id").select("x", "label"), "statistics")
    width = range(statistics([b""]).shape[1])
    moments = found.agg(F.count("*"), *[f(F.col("x")[i]) for f in (F.avg, F.stddev_pop) for i in width]).first()
    if not moments[0]:
        return QualityModel(np.zeros(len(width)), np.ones(len(width)), np.zeros(FEATURES + 1))
    model = QualityModel(np.array(moments[1:len(width) + 1]), np.maximum(moments[len(width) + 1:], LEAST_SCALE),
                         np.zeros(FEATURES + 1))
    size = FEATURES + 2

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((size, size))
        for batch in batches:
            rows = np.array(batch.column("x").to_pylist()).reshape(-1, len(width))
            z = np.hstack([model.features(rows), batch.column("label").to_numpy()[:, None]])
            total += z.T @ z
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(size * size)), pa.array(total.ravel())], ["cell", "value"])

    cells = found.mapInArrow(sums, "cell long, value double").groupBy("cell").agg(F.sum("value")).collect()
    total = np.zeros(size * size)
    total[[c[0] for c in cells]] = [c[1] for c in cells]
    total = total.reshape(size, size)
    gram = total[:-1, :-1]
    model.weights = np.linalg.solve(gram + RIDGE * moments[0] / FEATURES * np.eye(size - 1), total[:-1, -1])

    raw = F.arrow_udf(lambda x: pa.array(model.raw(np.array(x.to_pylist()).reshape(-1, len(width)))), "double")
    bins = (found.select(F.floor(raw("x") * BINS).alias("bin"), "label").groupBy("bin")
            .agg(F.sum("label"), F.count("*")).orderBy("bin").collect())
    table = np.array([[*b] for b in bins], float)
    model.knots = isotonic((table[:, 0] + 0.5) / BINS, table[:, 1], table[:, 2])
    return model
