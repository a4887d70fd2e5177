"""Near-duplicate documents by an inverted join on MinHash signature coordinates.

Two sets of shingles agree in a signature coordinate with a probability equal to
their Jaccard similarity.  So similar documents collide in many of the postings
(coordinate, value).  The join counts collisions and keeps pairs with at least
``matches`` of them, but reads few postings:

* prefix: of a signature of ``k`` postings, two documents with ``matches``
  collisions share at least one among the ``k - matches + 1`` rarest of each;
* skip: a posting that only one document has is never joined, and common ones
  (boilerplate that many documents share) fall outside the prefix unless most of
  a document is common.

Documents meeting in a posting join the family of its smallest id.  Large
families are cut into blocks and every pair of blocks is one group of rows, so
no task holds a family.  Inside a group, pairs with enough collisions are
confirmed on their full shingle sets, and only links that span the group's
components leave it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feedlens.llm.components import connected_components
from feedlens.llm.grouped import forest, groups_of
from feedlens.llm.word_hashes import U64, mixed, shingle_sets
from feedlens.session import materialize

#: A pair at the lowest similarity of interest (0.8) or more is missed in fewer than one case in 1,000
#: at 0.8 and in fewer than one in 200,000 at 0.85.
COORDINATES, MATCHES = 32, 17
BLOCK_ROWS, BLOCK_SHINGLES = 768, 1_000_000
COLUMNS = 4096


def _signatures(words: int):
    odd = mixed(np.arange(1, COORDINATES + 1, dtype=U64)) | U64(1)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [x or b"" for x in batch.column(1).to_pylist()]
            count, low, high, signature = [], [], [], []
            for grams in shingle_sets(texts, words):
                count.append(len(grams))
                low.append(int(grams.sum(dtype=U64).view(np.int64)))
                high.append(int(mixed(grams ^ U64(0xA5A5A5A5)).sum(dtype=U64).view(np.int64)))
                least = [int((grams * m).min() >> U64(33)) for m in odd] if len(grams) else []
                signature.append(np.array(least, np.int32).tobytes())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(count, pa.int64()), pa.array(low, pa.int64()), pa.array(high, pa.int64()),
                 pa.array(signature, pa.binary())], ["doc_id", "n_shingles", "low", "high", "signature"])
    return run


def _postings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """A hash of each coordinate's number and value."""
    for batch in batches:
        values = np.frombuffer(b"".join(batch.column(1).to_pylist()), np.int32).reshape(-1, COORDINATES)
        keys = mixed(values.astype(U64) * U64(COORDINATES) + np.arange(COORDINATES, dtype=U64)).view(np.int64)
        yield pa.RecordBatch.from_arrays([pa.array(np.repeat(batch.column(0).to_numpy(), COORDINATES)),
                                          pa.array(keys.ravel())], ["rep", "posting"])


def _sets(words: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [x or b"" for x in batch.column("text").to_pylist()]
            sets = pa.array([x.tobytes() for x in shingle_sets(texts, words)], pa.binary())
            yield pa.RecordBatch.from_arrays([batch.column("rep"), batch.column("signature"), batch.column("groups"), sets],
                                             ["rep", "signature", "groups", "shingles"])
    return run


def shared_counts(sets: list[np.ndarray]) -> np.ndarray:
    """Sizes of the intersections of all pairs of sets, by products of incidence matrices."""
    values = np.concatenate(sets)
    owner = np.repeat(np.arange(len(sets)), [len(x) for x in sets])
    order = np.argsort(values, kind="stable")
    values, owner = values[order], owner[order]
    new = np.ones(len(values), bool)
    new[1:] = values[1:] != values[:-1]
    run = np.cumsum(new) - 1
    often = np.bincount(run)[run] > 1  # a shingle of one set is in no intersection
    owner, run = owner[often], run[often]
    shared = np.zeros((len(sets), len(sets)), np.float32)
    if len(run):
        column = np.cumsum(np.diff(run, prepend=run[0]) > 0)
        for at in range(0, int(column[-1]) + 1, COLUMNS):
            lo, hi = np.searchsorted(column, [at, at + COLUMNS])
            matrix = np.zeros((len(sets), min(COLUMNS, int(column[-1]) + 1 - at)), np.float32)
            matrix[owner[lo:hi], column[lo:hi] - at] = 1
            shared += matrix @ matrix.T
    return shared


def _links(percent: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in groups_of(batches, ["family", "low", "high"]):
            if group.num_rows < 2:
                continue
            ids = group.column("rep").to_numpy()
            signature = np.frombuffer(b"".join(group.column("signature").to_pylist()), np.int32).reshape(-1, COORDINATES)
            collisions = np.zeros((len(ids), len(ids)), np.uint8)
            for column in signature.T:
                collisions += column[:, None] == column
            close = collisions >= MATCHES
            np.fill_diagonal(close, False)
            some = np.flatnonzero(close.any(1))
            if not len(some):
                continue
            raw = group.column("shingles")
            sets = [np.frombuffer(raw[int(i)].as_py(), U64) for i in some]
            size = np.array([len(x) for x in sets], np.float64)
            both = shared_counts(sets).astype(np.float64)
            linked = 100 * both >= percent * (size[:, None] + size - both)
            np.fill_diagonal(linked, False)
            a, b = forest(linked)
            if len(a):
                yield pa.RecordBatch.from_arrays([pa.array(ids[some[a]]), pa.array(ids[some[b]])], ["a", "b"])
    return run


def near_duplicates(docs: DataFrame, percent: int = 80, words: int = 5,
                    id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for each document row.

    Documents are linked when ``100 * shared shingles >= percent * all shingles``
    of the two, for a ``percent`` of 80 or more.  ``component_id`` is the smallest
    id reachable over links and ``kept`` marks the document that has it.  Null,
    empty and blank texts have no shingles, link with nothing and are kept.  Ids
    are integers; a row with a null id is kept and has no component.  Rows that
    repeat an id are each judged by their own text.
    """
    if percent < 80:
        raise ValueError("the signatures find pairs with a similarity of 80 percent or more")
    texts = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("binary").alias("text"))
    signed = materialize(texts.mapInArrow(
        _signatures(words), "doc_id long, n_shingles long, low long, high long, signature binary"), "signatures")

    usable = signed.where("n_shingles > 0 and doc_id is not null")
    same = ["n_shingles", "low", "high"]
    sets = materialize(usable.groupBy(*same).agg(F.min("doc_id").alias("rep"), F.first("signature").alias("signature")), "sets")
    postings = sets.select("rep", "signature").mapInArrow(_postings, "rep long, posting long")
    common = (postings.groupBy("posting").agg(F.count("*").alias("often"), F.min("rep").alias("family"))
              .where("often > 1"))
    mine = Window.partitionBy("rep")
    shared = (postings.join(common, "posting")
              .withColumn("rank", F.row_number().over(mine.orderBy("often", "posting")))
              .withColumn("alone", COORDINATES - F.count("*").over(mine))
              .where(F.col("rank") + F.col("alone") <= COORDINATES - MATCHES + 1))
    members = materialize(shared.select("family", "rep").distinct()
                          .join(sets.select("rep", "n_shingles"), "rep"), "families")
    blocks = (members.groupBy("family").agg(F.count("*").alias("n"), F.sum("n_shingles").alias("all"))
              .where("n > 1")
              .select("family", F.greatest(F.ceil(F.col("n") / BLOCK_ROWS), F.ceil(F.col("all") / BLOCK_SHINGLES))
                      .cast("int").alias("blocks")))
    block = F.pmod(F.xxhash64("rep"), F.col("blocks")).cast("int")
    groups = (members.join(blocks, "family").withColumn("block", block)
              .select("rep", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("other"), "family", "block")
              .select("rep", F.struct("family", F.least("block", "other").alias("low"),
                                      F.greatest("block", "other").alias("high")).alias("group"))
              .groupBy("rep").agg(F.collect_list("group").alias("groups"))
              .join(sets.select("rep", "signature"), "rep"))
    rows = (texts.join(groups, F.col("doc_id") == F.col("rep")).select("rep", "text", "signature", "groups")
            .mapInArrow(_sets(words), "rep long, signature binary, groups array<struct<family:long,low:int,high:int>>, shingles binary")
            .select("rep", "signature", "shingles", F.inline("groups")))
    links = (rows.repartition("family", "low", "high").sortWithinPartitions("family", "low", "high")
             .mapInArrow(_links(percent), "a long, b long"))
    found = connected_components(materialize(links, "links"))

    # Documents with equal sets share a class; a class takes its representative's component.
    classes = sets.join(found, F.col("rep") == F.col("node"), "left").select(
        *[F.col(c).alias(f"_{c}") for c in same], F.coalesce("component", "rep").alias("component_id"))
    class_of = [F.col(c) == F.col(f"_{c}") for c in same]
    own = F.coalesce("component_id", "doc_id")
    return (signed.join(classes, class_of, "left")
            .select("doc_id", "n_shingles", F.when(F.col("n_shingles") > 0, own).otherwise(F.col("doc_id")).alias("component_id"))
            .withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True))))
