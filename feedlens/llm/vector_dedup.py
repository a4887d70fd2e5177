"""Near-duplicate vectors by a join in epsilon grid order.

Unit vectors with a cosine of at least ``c`` lie within ``eps = sqrt(2 - 2c)`` of
each other.  The vectors are turned to their principal axes, which changes no
distance, and sorted by the cells of a grid of width ``eps`` on the leading axes.
The sorted sequence is cut into intervals, and intervals are joined recursively:
two of them whose bounding boxes are more than ``eps`` apart are skipped whole,
others are halved until they are small and then compared by matrix products.
The recursion starts on the driver over the boxes of at most ``INTERVALS``
intervals and goes on inside the tasks.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedlens.llm.components import connected_components
from feedlens.llm.grouped import forest, groups_of
from feedlens.session import materialize

AXES, INTERVALS, INTERVAL_ROWS, BLOCK = 8, 1024, 8192, 1024
SLACK = 1e-5


def apart(low_a: np.ndarray, high_a: np.ndarray, low_b: np.ndarray, high_b: np.ndarray) -> float:
    """Distance of two boxes: no two points in them are nearer."""
    return float(np.linalg.norm(np.maximum(0, np.maximum(low_a - high_b, low_b - high_a))))


def near_intervals(boxes: list[tuple[np.ndarray, np.ndarray]], eps: float) -> list[tuple[int, int]]:
    """Pairs of intervals (first <= second) that may hold points within eps of each other."""
    lows, highs = np.array([b[0] for b in boxes]), np.array([b[1] for b in boxes])
    found, open_pairs = [], [(0, len(boxes), 0, len(boxes))]
    while open_pairs:
        a, b, c, d = open_pairs.pop()
        if a >= b or c >= d or c + (d - c) <= a:
            continue
        if apart(lows[a:b].min(0), highs[a:b].max(0), lows[c:d].min(0), highs[c:d].max(0)) > eps:
            continue
        if b - a == 1 and d - c == 1:
            found.append((a, c))
            continue
        m, n = (a + b + 1) // 2, (c + d + 1) // 2
        if (a, b) == (c, d):
            open_pairs += [(a, m, a, m), (a, m, m, b), (m, b, m, b)]
        else:
            open_pairs += [(x, y, z, w) for x, y in ((a, m), (m, b)) for z, w in ((c, n), (n, d))]
    return found


class _Join:
    """Joins the rows of one or two intervals, given as unit vectors with class sizes."""

    def __init__(self, points: np.ndarray, weights: np.ndarray, cosine: float):
        self.points, self.weights, self.cosine = points, weights, cosine
        self.single = points.astype(np.float32)
        self.eps = np.sqrt(max(0.0, 2 - 2 * cosine)) + SLACK
        self.links = np.zeros(len(points), np.int64)
        self.edges: list[tuple[np.ndarray, np.ndarray]] = []

    def run(self, a: int, b: int, c: int, d: int) -> None:
        """Join the rows a to b with the rows c to d; both ranges are the same or apart."""
        if a >= b or c >= d:
            return
        x, y = self.points[a:b, :AXES], self.points[c:d, :AXES]
        if (a, b) != (c, d) and apart(x.min(0), x.max(0), y.min(0), y.max(0)) > self.eps:
            return
        if max(b - a, d - c) <= BLOCK:
            self.compare(a, b, c, d)
            return
        m, n = (a + b) // 2, (c + d) // 2
        if (a, b) == (c, d):
            self.run(a, m, a, m)
            self.run(a, m, m, b)
            self.run(m, b, m, b)
        else:
            for p, q in ((a, m), (m, b)):
                self.run(p, q, c, n)
                self.run(p, q, n, d)

    def compare(self, a: int, b: int, c: int, d: int) -> None:
        near = self.single[a:b] @ self.single[c:d].T
        linked = near >= self.cosine - SLACK
        if (a, b) == (c, d):
            np.fill_diagonal(linked, False)
        if not linked.any():
            return
        i, j = np.nonzero(linked & (near < self.cosine + SLACK))  # too close to call in single precision
        linked[i, j] = np.einsum("ij,ij->i", self.points[a + i], self.points[c + j]) >= self.cosine
        self.links[a:b] += linked @ self.weights[c:d]
        if (a, b) == (c, d):
            p, q = forest(linked)
            self.edges.append((a + p, a + q))
            return
        self.links[c:d] += self.weights[a:b] @ linked
        rows, columns = np.flatnonzero(linked.any(1)), np.flatnonzero(linked.any(0))
        both = np.zeros((len(rows) + len(columns),) * 2, bool)
        both[:len(rows), len(rows):] = linked[np.ix_(rows, columns)]
        p, q = forest(both | both.T)
        where = np.concatenate([a + rows, c + columns])
        self.edges.append((where[p], where[q]))


def _vectors(column: pa.ChunkedArray | pa.Array, width: int) -> np.ndarray:
    rows = column.to_pylist()
    out = np.zeros((len(rows), width))
    for i, row in enumerate(rows):
        out[i, :len(row)] = row
    return out / np.linalg.norm(out / np.abs(out).max(1, keepdims=True), axis=1, keepdims=True) / np.abs(out).max(1, keepdims=True)


def near_vectors(vectors: DataFrame, cosine: float = 0.9, id_col: str = "vec_id",
                 vector_col: str = "embedding") -> DataFrame:
    """``vec_id``, ``n_links``, ``component_id`` and ``kept`` for each row of ``vectors``.

    Vectors are linked when their cosine, in double precision, is ``cosine`` or
    more.  ``n_links`` counts the other rows linked directly, ``component_id`` is
    the smallest id reachable over links and ``kept`` marks the row that has it.
    Null, empty and zero vectors and those with null or non-finite components
    link with nothing.  Shorter vectors count as filled up with zeros.  Equal
    vectors are compared once; ids are integers, and a null id is never linked.
    """
    rows = vectors.select(F.col(id_col).cast("long").alias("vec_id"),
                          F.col(vector_col).cast("array<double>").alias("vector"))
    finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable = finite & F.exists("vector", lambda x: x != 0) & F.col("vec_id").isNotNull()
    classes = materialize(rows.where(usable).groupBy("vector")
                          .agg(F.min("vec_id").alias("rep"), F.count("*").alias("n")), "vectors")
    total, width = classes.agg(F.count("*"), F.max(F.size("vector"))).first()
    if not total:
        return rows.select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"),
                           F.lit(True).alias("kept"))

    def products(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = np.zeros((width, width))
        for batch in batches:
            if batch.num_rows:
                x = _vectors(batch.column("vector"), width)
                found += x.T @ x
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(width * width)), pa.array(found.ravel())], ["cell", "value"])

    cells = classes.select("vector").mapInArrow(products, "cell long, value double").groupBy("cell").agg(F.sum("value")).collect()
    gram = np.zeros(width * width)
    gram[[c[0] for c in cells]] = [c[1] for c in cells]
    axes = np.linalg.eigh(gram.reshape(width, width))[1][:, ::-1]
    eps = float(np.sqrt(max(0.0, 2 - 2 * cosine)) + SLACK)

    def turned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                x = _vectors(batch.column("vector"), width) @ axes
                cells = np.floor(x[:, :AXES] / eps).astype(np.int32)
                yield pa.RecordBatch.from_arrays(
                    [batch.column("rep"), batch.column("n"), pa.array(list(cells), pa.list_(pa.int32())),
                     pa.array(list(x), pa.list_(pa.float64()))], ["rep", "n", "grid", "point"])

    intervals = int(min(INTERVALS, -(-total // INTERVAL_ROWS)))
    ordered = materialize(
        classes.select("rep", "n", "vector").mapInArrow(turned, "rep long, n long, grid array<int>, point array<double>")
        .repartitionByRange(intervals, "grid", "rep").sortWithinPartitions("grid", "rep")
        .select("rep", "n", "point", F.spark_partition_id().alias("interval")), "ordered")
    leading = range(min(AXES, width))
    boxes = ordered.groupBy("interval").agg(*[f(F.col("point")[i]) for f in (F.min, F.max) for i in leading]).orderBy("interval").collect()
    names = [b[0] for b in boxes]
    pairs = [(names[i], names[j]) for i, j in near_intervals(
        [(np.array(b[1:len(leading) + 1]), np.array(b[len(leading) + 1:])) for b in boxes], eps)]
    goes = classes.sparkSession.createDataFrame(
        [(x, i, j) for i, j in pairs for x in {i, j}], "interval int, first int, second int")

    def joined(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in groups_of(batches, ["first", "second"]):
            ids, interval = group.column("rep").to_numpy(), group.column("interval").to_numpy()
            points = np.array(group.column("point").to_pylist())
            join = _Join(points, group.column("n").to_numpy(), cosine)
            cut = int(np.searchsorted(interval, interval[0], "right"))
            if group.column("first")[0] == group.column("second")[0]:
                join.run(0, len(ids), 0, len(ids))
            else:
                join.run(0, cut, cut, len(ids))
            some = np.flatnonzero(join.links)
            a = np.concatenate([ids[some], *[ids[p] for p, _ in join.edges]])
            b = np.concatenate([ids[some], *[ids[q] for _, q in join.edges]])
            n = np.concatenate([join.links[some], np.zeros(len(a) - len(some), np.int64)])
            yield pa.RecordBatch.from_arrays([pa.array(a), pa.array(b), pa.array(n)], ["a", "b", "links"])

    found = materialize(ordered.join(F.broadcast(goes), "interval").repartition("first", "second")
                        .sortWithinPartitions("first", "second", "interval", "rep")
                        .select("first", "second", "interval", "rep", "n", "point")
                        .mapInArrow(joined, "a long, b long, links long"), "links")
    counts = found.where("links > 0").groupBy(F.col("a").alias("_a")).agg(F.sum("links").alias("links"))
    parts = connected_components(found.where("a <> b").select("a", "b"))
    known = (classes.join(counts, F.col("rep") == F.col("_a"), "left").join(parts, F.col("rep") == F.col("node"), "left")
             .select(F.col("vector").alias("_vector"), (F.coalesce("links", F.lit(0)) + F.col("n") - 1).alias("n_links"),
                     F.coalesce("component", "rep").alias("component_id")))
    return (rows.join(known, F.when(usable, F.col("vector")) == F.col("_vector"), "left")
            .select("vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
                    F.coalesce("component_id", "vec_id").alias("component_id"))
            .withColumn("kept", F.coalesce(F.col("vec_id") == F.col("component_id"), F.lit(True))))
