"""Exact ranked search by integer impacts, with the Best Position Algorithm.

Documents are reduced to the terms that the queries ask for.  A task takes such
documents shard by shard and lists, for each term, those that hold it by falling
impact.  A query reads its lists from the top; every document met is looked up in
all lists at once, which also tells its place in each.  In each list the places
seen without a gap from the top reach to the best position, and documents not met
yet stand behind it.  So what the lists hold there bounds the score of the rest,
and a query stops as soon as that bound is below its k-th best score.  The scores
use counts over all documents, so the best of the shards merge exactly.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feedlens.llm.word_hashes import PIECE_BYTES, U64, word_hashes
from feedlens.session import materialize

#: ASCII letters in lower case, digits and bytes over 0x7F; all others part terms.
FOLD = bytes(b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b > 127 else 32 for b in range(256))
QUERY_TERMS = 1 << 15  # about so many terms of queries are searched for in one pass over the documents
CELLS = 1 << 25        # places that a shard's table holds: terms times documents
FIRST_STEP, PARTS = 64, 64


def _hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    """Pieces of the batches, the term hashes of their texts end to end, and how many each text has."""
    for batch in batches:
        sizes = pc.fill_null(pc.binary_length(batch.column("text")), 0).to_numpy()
        piece = (np.cumsum(sizes, dtype=np.int64) - sizes) // PIECE_BYTES
        cuts = np.flatnonzero(np.diff(piece, prepend=-1, append=-1))
        for start, end in zip(cuts, cuts[1:], strict=False):
            part = batch.slice(start, end - start)
            yield part, *word_hashes([(t or b"").translate(FOLD) for t in part.column("text").to_pylist()])


def _query_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for part, terms, counts in _hashed(batches):
        rows = np.repeat(np.arange(part.num_rows), counts)
        yield pa.RecordBatch.from_arrays([part.column("item").take(pa.array(rows)), pa.array(terms.view(np.int64))], ["item", "term"])


class ImpactLists:
    """The documents of a shard by term and falling impact, and their places in those lists."""

    def __init__(self, ids: np.ndarray, docs: np.ndarray, terms: np.ndarray, impacts: np.ndarray, n_terms: int):
        order = np.lexsort((-impacts, terms))
        terms, self.docs, self.impacts, self.ids = terms[order], docs[order], np.append(impacts[order], 0), ids
        self.starts = np.searchsorted(terms, np.arange(n_terms + 1))
        self.places = np.full((n_terms, len(ids)), -1, np.int32)
        self.places[terms, self.docs] = np.arange(len(terms)) - self.starts[terms]

    def search(self, terms: np.ndarray, weights: np.ndarray, k: int, best: tuple[np.ndarray, np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
        """Merge the shard's documents into the ids and scores of the best ``k`` so far."""
        starts, sizes = self.starts[terms], self.starts[terms + 1] - self.starts[terms]
        held = np.flatnonzero(sizes * weights)
        terms, weights, starts, sizes = terms[held], weights[held], starts[held], sizes[held]
        if not len(terms):
            return best
        seen = np.zeros((len(terms), sizes.max() + 1), bool)
        met = np.zeros(len(self.ids), bool)
        depth, step = 0, FIRST_STEP
        while True:
            read = np.concatenate([self.docs[s + depth:s + min(depth + step, n)] for s, n in zip(starts, sizes, strict=True)])
            new = np.zeros(len(met), bool)
            new[read] = True
            new = np.flatnonzero(new & ~met)
            met[new] = True
            places = self.places[terms[:, None], new]
            there = places >= 0
            scores = weights @ np.where(there, self.impacts[starts[:, None] + places], 0)
            seen[np.nonzero(there)[0], places[there]] = True
            good = np.flatnonzero(scores >= (best[1][-1] if len(best[1]) == k else 1))
            if len(good):
                ids, scores = np.append(best[0], self.ids[new[good]]), np.append(best[1], scores[good])
                top = np.lexsort((ids, -scores))[:k]
                best = ids[top], scores[top]
            best_position = seen.argmin(1)  # how many places from the top are seen without a gap
            rest = weights @ np.where(best_position < sizes, self.impacts[starts + best_position], 0)
            if rest == 0 or len(best[1]) == k and rest < best[1][-1]:
                return best
            depth, step = depth + step, 2 * step


def _postings(vocabulary: np.ndarray):
    """Reduce documents to their number of terms and how often each term of the vocabulary occurs."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, terms, counts in _hashed(batches):
            at = np.searchsorted(vocabulary, terms)
            known = vocabulary[np.minimum(at, len(vocabulary) - 1)] == terms
            rows = np.repeat(np.arange(part.num_rows), counts)[known]
            found, times = np.unique(rows * len(vocabulary) + at[known], return_counts=True)
            ends = np.searchsorted(found, np.arange(part.num_rows + 1) * len(vocabulary)).astype(np.int32)
            lists = [pa.ListArray.from_arrays(pa.array(ends), pa.array(x.astype(np.int32))) for x in (found % len(vocabulary), times)]
            yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array(counts), *lists], ["doc_id", "size", "terms", "times"])
    return run


def _cut(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[list[pa.RecordBatch]]:
    """The rows of all batches in runs of ``size``, the last one shorter."""
    held, room = [], size
    for batch in batches:
        while batch.num_rows:
            held.append(batch.slice(0, room))
            batch, room = batch.slice(room), room - held[-1].num_rows
            if not room:
                yield held
                held, room = [], size
    if held:
        yield held


def _searched(items: list[tuple[np.ndarray, np.ndarray]], n_terms: int, k: int, documents: int, all_terms: int):
    """The best ``k`` documents of each partition for every item."""
    most = max(1, CELLS // n_terms)

    def lists(parts: list[pa.RecordBatch]) -> ImpactLists:
        shard = pa.Table.from_batches(parts).combine_chunks().to_batches()[0]
        docs = np.repeat(np.arange(shard.num_rows), shard.column("terms").value_lengths().to_numpy())
        terms, times = (shard.column(c).flatten().to_numpy().astype(np.int64) for c in ("terms", "times"))
        lengths = np.array([100 - 25 + 25 * n * documents // all_terms for n in shard.column("size").to_pylist()], np.int64)
        impacts = 1_000_000_000 * times // (1000 * times + 12 * lengths[docs])
        return ImpactLists(shard.column("doc_id").to_numpy(), docs, terms, impacts, n_terms)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = [(np.empty(0, np.int64), np.empty(0, np.int64)) for _ in items]
        for parts in _cut(batches, max(1, CELLS // n_terms)):
            shard = lists(parts)
            best = [shard.search(terms, weights, k, b) for (terms, weights), b in zip(items, best, strict=True)]
        sizes = [len(ids) for ids, _ in best]
        yield pa.RecordBatch.from_arrays([pa.array(np.repeat(np.arange(len(items), dtype=np.int32), sizes)),
                                          *[pa.array(np.concatenate([b[i] for b in best])) for i in (0, 1)]], ["number", "doc_id", "score"])
    return run


def ranked_search(docs: DataFrame, queries: DataFrame, k: int = 20, query_id: str = "item_id", query_text: str = "text",
                  doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """The best ``k`` documents for every query: ``query_id``, ``rank``, ``doc_id``, ``score``.

    Terms are runs of ASCII letters, digits and all other characters outside ASCII,
    with A-Z lower-cased; they are compared by 64-bit hashes.  A term weighs
    floor(1000 ln((2N + 2) / (2 df + 1))), and its impact in a document grows with its
    occurrences and falls with the document's length; the rest is whole numbers.
    Scores above 0 are ranked, equal ones by document id.  Texts of the same query id
    form one query, repeated rows count once there; a document row given twice is two
    documents.  Null and empty texts find nothing and aren't found.  Rows with a null
    document id take no part.  Queries are searched for in blocks of bounded size.
    """
    plain = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).cast("binary").alias("text")).where("doc_id is not null")
    asked = queries.select(F.col(query_id).alias("item"), F.col(query_text).cast("binary").alias("text")).distinct()
    kind = asked.schema["item"].dataType.simpleString()
    asked = materialize(asked.mapInArrow(_query_terms, f"item {kind}, term long").groupBy("item", "term").agg(F.count("*").alias("times")), "query-terms")
    blocks = -(-asked.count() // QUERY_TERMS)
    best = None
    for block in range(blocks):
        rows = asked.where(F.pmod(F.xxhash64("item"), F.lit(blocks)) == block).collect()
        if rows:
            found = _search_block(plain, rows, k, kind)
            best = found if best is None else best.unionByName(found)
    if best is None:
        best = docs.sparkSession.createDataFrame([], f"item {kind}, rank int, doc_id long, score long")
    return best.select(F.col("item").alias(query_id), "rank", F.col("doc_id").alias(doc_id), "score")


def _search_block(docs: DataFrame, rows: list, k: int, kind: str) -> DataFrame:
    spark = docs.sparkSession
    vocabulary = np.unique(np.array([r.term for r in rows], np.int64).view(U64))
    posted = materialize(docs.mapInArrow(_postings(vocabulary), "doc_id long, size long, terms array<int>, times array<int>")
                         .where("size > 0"), "postings")
    documents, all_terms = posted.agg(F.count("*"), F.sum("size")).first()
    holding = np.zeros(len(vocabulary), np.int64)
    for term, n in posted.select(F.explode("terms").alias("term")).groupBy("term").count().collect():
        holding[term] = n
    weights = np.array([math.floor(1000 * math.log((2 * documents + 2) / (2 * n + 1))) for n in holding.tolist()], np.int64)
    numbers = {item: i for i, item in enumerate(dict.fromkeys(r.item for r in rows))}
    own: list[tuple[list[int], list[int]]] = [([], []) for _ in numbers]
    for r, at in zip(rows, np.searchsorted(vocabulary, np.array([r.term for r in rows], np.int64).view(U64)).tolist(), strict=True):
        own[numbers[r.item]][0].append(at)
        own[numbers[r.item]][1].append(r.times)
    items = [(np.array(terms), np.array(times) * weights[terms]) for terms, times in own]
    found = posted.mapInArrow(_searched(items, len(vocabulary), k, documents, all_terms or 1), "number int, doc_id long, score long")
    order = [F.desc("score"), F.col("doc_id")]
    few = (found.withColumn("part", F.spark_partition_id() % PARTS)
           .withColumn("rank", F.row_number().over(Window.partitionBy("number", "part").orderBy(*order))).where(F.col("rank") <= k))
    names = spark.createDataFrame([(i, item) for item, i in numbers.items()], f"number int, item {kind}")
    return (few.withColumn("rank", F.row_number().over(Window.partitionBy("number").orderBy(*order))).where(F.col("rank") <= k)
            .join(F.broadcast(names), "number").select("item", "rank", "doc_id", "score"))
