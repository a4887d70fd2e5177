"""Exact top-k search by BM25 with block-max pruning, per shard.

The documents are dealt to shards.  A task builds one shard's inverted index,
with documents of like length in one block.  Queries are packed into groups, and
every group meets every index once, without a copy of either on disk.

Words that many documents hold lie in a matrix, from which each block's greatest
weights give an upper bound for all documents of the block.  Rarer words are added
up from their postings.  Only blocks whose bound reaches a query's k-th best score
so far are scored.  Word statistics are those of the whole table, so scores of
different shards compare and their best k merge exactly.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feedlens.llm.word_hashes import U64, word_hashes
from feedlens.session import materialize

# Most documents and usual number of words of a shard; most queries of a group, and those searched at once.
SHARD_DOCS, SHARD_WORDS, GROUP, AT_ONCE = 4096, 2_000_000, 2048, 64
# Partitions of indexes: a query's best k are merged from so many lists.
PARTS = 32
BLOCK = 64
# Words that a larger share of a shard's documents hold lie in its matrix.
COMMON = 0.05
# Sums in single precision are off by a smaller share than this.
SLACK = 1e-3


def _terms(texts: list[bytes]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Distinct word hashes of each text and how often each occurs."""
    for text in texts:
        yield np.unique(word_hashes([text])[0], return_counts=True)


def _frequencies(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Partial document frequencies of terms."""
    held: list[np.ndarray] = []

    def out() -> pa.RecordBatch:
        terms, n = np.unique(np.concatenate([np.empty(0, U64), *held]), return_counts=True)
        return pa.RecordBatch.from_arrays([pa.array(terms.view(np.int64)), pa.array(n)], ["term", "n"])
    for batch in batches:
        for text in batch.column("text"):
            held.append(np.unique(word_hashes([text.as_py() or b""])[0]))
            if sum(map(len, held[-1:])) and len(held) % 1024 == 0:
                yield out()
                held.clear()
    yield out()


def _query_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        found = [terms for terms, _ in _terms([t or b"" for t in batch.column("text").to_pylist()])]
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.repeat(batch.column("doc_id").to_numpy(), [len(t) for t in found])),
             pa.array(np.concatenate([np.empty(0, U64), *found]).view(np.int64))], ["query_id", "term"])


def _packed(name: str, number: int, arrays: dict[str, np.ndarray]) -> pa.RecordBatch:
    """One row that holds a number and whole arrays as binary values."""
    values = [pa.array([np.ascontiguousarray(a).tobytes()], pa.binary()) for a in arrays.values()]
    return pa.RecordBatch.from_arrays([pa.array([number], pa.int32()), *values], [name, *arrays])


def _pack_queries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """All queries of a partition: their distinct terms with weights, and each query's places among those."""
    ids, sizes, terms, idf = [np.empty(0, np.int64)], [np.empty(0, np.int64)], [np.empty(0, U64)], [np.empty(0, np.float32)]
    group = 0
    for batch in batches:
        group = batch.column("group")[0].as_py() if batch.num_rows else group
        ids.append(batch.column("query_id").to_numpy())
        sizes.append(batch.column("terms").value_lengths().to_numpy())
        terms.append(batch.column("terms").flatten().to_numpy().view(U64))
        idf.append(batch.column("idf").flatten().to_numpy())
    known, first, places = np.unique(np.concatenate(terms), return_index=True, return_inverse=True)
    if len(known):
        yield _packed("group", group, {"queries": np.concatenate(ids), "sizes": np.concatenate(sizes), "known": known,
                       "idf": np.concatenate(idf)[first], "places": places.astype(np.int32)})


class Shard:
    """The inverted index of one shard."""

    def __init__(self, ids: np.ndarray, terms: np.ndarray, starts: np.ndarray, docs: np.ndarray, weights: np.ndarray):
        self.ids, self.terms, self.starts, self.docs, self.weights = ids, terms, starts, docs, weights
        sizes = np.diff(starts)
        common = np.flatnonzero(sizes > COMMON * len(ids))
        self.column = np.full(len(terms), -1)
        self.column[common] = np.arange(len(common))
        postings = _ranges(starts[common], starts[common + 1])
        self.matrix = np.zeros((len(ids), len(common)), np.float32)
        self.matrix[docs[postings], np.repeat(np.arange(len(common)), sizes[common])] = weights[postings]
        self.blocks = np.arange(0, len(ids), BLOCK)
        self.most = np.maximum.reduceat(self.matrix, self.blocks)

    def search(self, owner: np.ndarray, at: np.ndarray, idf: np.ndarray, best_ids: np.ndarray, best: np.ndarray) -> None:
        """Improve the best documents of some queries, a row each, of which ``owner`` has the terms ``at``."""
        (n, k), docs = best.shape, len(self.ids)
        rare = self.column[at] < 0
        start, end = self.starts[at[rare]], self.starts[at[rare] + 1]
        postings = _ranges(start, end)
        score = np.bincount(np.repeat(owner[rare] * docs, end - start) + self.docs[postings],
                            np.repeat(idf[rare], end - start) * self.weights[postings], n * docs).reshape(n, docs)
        asked = np.zeros((n, self.matrix.shape[1]), np.float32)
        asked[owner[~rare], self.column[at[~rare]]] = idf[~rare]
        bound = np.maximum.reduceat(score, self.blocks, axis=1) + asked @ self.most.T
        least = best[:, -1].copy()
        few = np.flatnonzero(np.isinf(least)) if docs >= k else []
        if len(few):
            least[few] = np.partition(score[few], -k)[:, -k]
        live = (bound > 0) & (bound * (1 + SLACK) >= least[:, None])
        total = np.zeros((n, docs), np.float32)
        for block in np.flatnonzero(live.any(0)):
            rows, own = np.flatnonzero(live[:, block]), slice(block * BLOCK, (block + 1) * BLOCK)
            total[rows, own] = score[rows, own] + asked[rows] @ self.matrix[own].T
        if len(few):
            least[few] = np.partition(total[few], -k)[:, -k]
        row, doc = np.nonzero((total > 0) & (total >= least[:, None] * (1 - SLACK)))
        exact = score[row, doc]
        for i in range(0, len(row), SHARD_DOCS):
            part = slice(i, i + SHARD_DOCS)
            exact[part] += np.einsum("ij,ij->i", asked[row[part]], self.matrix[doc[part]], dtype=np.float64)
        old = np.nonzero(np.isfinite(best))
        row, found, exact = np.append(old[0], row), np.append(best_ids[old], self.ids[doc]), np.append(best[old], exact.round(6))
        order = np.lexsort((found, -exact, row))
        row = row[order]
        rank = np.arange(len(row)) - np.searchsorted(row, row)
        top = rank < k
        best_ids[row[top], rank[top]], best[row[top], rank[top]] = found[order][top], exact[order][top]


def _ranges(starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """The integers of all ranges, end to end."""
    sizes = ends - starts
    return np.repeat(starts - np.concatenate([[0], np.cumsum(sizes)[:-1]]), sizes) + np.arange(sizes.sum()) if len(sizes) else starts


def search(docs: DataFrame, queries: DataFrame, k: int = 10, k1: float = 1.2, b: float = 0.75,
           id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The best ``k`` documents for every query: ``query_id``, ``rank``, ``doc_id``, ``score``.

    A query is the set of distinct words of a whole text.  Scores are rounded to
    six digits and equal ones ranked by id.  Documents that share no word with a
    query are not ranked, so null and empty texts find nothing and aren't found.
    A document that is also a query finds itself.  Rows with a null id take no part.
    """
    plain = lambda t: t.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("binary").alias("text")).where("doc_id is not null")
    docs, queries = plain(docs), plain(queries)
    total, words = docs.agg(F.count("*"), F.sum(F.coalesce(F.regexp_count(F.col("text").cast("string"), F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)))).first()
    mean_length = max(1.0, (words or 0) / max(1, total))
    shards = max(1, -(-total // SHARD_DOCS), -(-(words or 0) // SHARD_WORDS))
    terms = queries.mapInArrow(_query_terms, "query_id long, term long").distinct()
    known = docs.select("text").mapInArrow(_frequencies, "term long, n long").groupBy("term").agg(F.sum("n").alias("n"))
    idf = F.log1p((F.lit(total) - F.col("n") + 0.5) / (F.col("n") + 0.5)).cast("float")
    asked = materialize(terms.join(known, "term").groupBy("query_id")
                        .agg(F.sort_array(F.collect_list(F.struct("term", idf.alias("idf")))).alias("terms"))
                        .select("query_id", F.col("terms.term").alias("terms"), F.col("terms.idf").alias("idf")), "queries")
    groups, parts = max(1, -(-asked.count() // GROUP)), min(shards, PARTS)

    def indexed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard, ids, terms, weights = 0, [], [], []
        for batch in batches:
            shard = batch.column("shard")[0].as_py() if batch.num_rows else shard
            for key, text in zip(batch.column("doc_id").to_pylist(), batch.column("text"), strict=True):
                own, n = np.unique(word_hashes([text.as_py() or b""])[0], return_counts=True)
                if len(own):
                    ids.append(key)
                    terms.append(own)
                    weights.append((n * (k1 + 1) / (n + k1 * (1 - b + b * n.sum() / mean_length))).astype(np.float32))
        if ids:
            sizes = np.array([len(t) for t in terms])
            order = np.argsort(sizes, kind="stable")
            every = np.concatenate([terms[i] for i in order])
            by_term = np.argsort(every, kind="stable")
            known, starts = np.unique(every[by_term], return_index=True)
            yield _packed("shard", shard, {"ids": np.array(ids, np.int64)[order], "terms": known, "starts": np.append(starts, len(every)),
                           "docs": np.repeat(np.arange(len(ids), dtype=np.int32), sizes[order])[by_term],
                           "weights": np.concatenate([weights[i] for i in order])[by_term]})

    def searched(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best: dict[int, tuple[np.ndarray, np.ndarray, np.ndarray]] = {}
        for batch in batches:
            for i in range(batch.num_rows):
                array = lambda name, kind, batch=batch, i=i: np.frombuffer(batch.column(name)[i].as_buffer(), kind)
                index = Shard(array("ids", np.int64), array("terms", U64), array("starts", np.int64), array("docs", np.int32), array("weights", np.float32))
                ids, sizes, known, idf, places = (array("queries", np.int64), array("sizes", np.int64), array("known", U64),
                                                  array("idf", np.float32), array("places", np.int32))
                _, best_ids, scores = best.setdefault(batch.column("group")[i].as_py(), (ids.copy(), np.zeros((len(ids), k), np.int64), np.full((len(ids), k), -np.inf)))
                at = np.minimum(np.searchsorted(index.terms, known), len(index.terms) - 1)
                at[index.terms[at] != known] = -1
                starts = np.append(0, np.cumsum(sizes))
                for first in range(0, len(ids), AT_ONCE):
                    some = slice(first, first + AT_ONCE)
                    own = places[starts[first]:starts[min(first + AT_ONCE, len(ids))]]
                    here = at[own] >= 0
                    index.search(np.repeat(np.arange(len(ids[some])), sizes[some])[here], at[own][here], idf[own][here].astype(np.float64), best_ids[some], scores[some])
        for ids, best_ids, scores in best.values():
            row, place = np.nonzero(np.isfinite(scores))
            yield pa.RecordBatch.from_arrays([pa.array(ids[row]), pa.array(best_ids[row, place]), pa.array(scores[row, place])], ["query_id", "doc_id", "score"])

    dealt = lambda n, *keys: F.pmod(F.xxhash64(*keys), F.lit(n)).cast("int")
    indexes = (docs.withColumn("shard", dealt(shards, "doc_id", "text")).repartitionById(shards, "shard")
               .mapInArrow(indexed, "shard int, ids binary, terms binary, starts binary, docs binary, weights binary")
               .repartitionById(parts, F.pmod("shard", F.lit(parts))))
    packed = (asked.withColumn("group", dealt(groups, "query_id")).repartitionById(groups, "group")
              .mapInArrow(_pack_queries, "group int, queries binary, sizes binary, known binary, idf binary, places binary")
              .repartitionById(groups, "group"))
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "doc_id")
    return (indexes.hint("shuffle_replicate_nl").crossJoin(packed)
            .mapInArrow(searched, "query_id long, doc_id long, score double")
            .withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
            .select("query_id", "rank", "doc_id", "score"))
