"""The operators applied to whole tables: each function takes (spark, data_dir).

``data_dir`` is a folder with the Parquet tables ``documents`` (doc_id, text,
lang, source, n_chars), ``labels`` (doc_id, quality, toxic), ``pages`` (page_id,
url, html), ``embeddings`` (vec_id, embedding, label) and ``benchmark`` (item_id, text).
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedlens.llm import byte_bpe, sharding
from feedlens.llm.bm25_search import search
from feedlens.llm.language_model import score_texts
from feedlens.llm.lexical_search import ranked_search
from feedlens.llm.manifest import folded, merkle_proofs, path_hash, record_hash
from feedlens.llm.near_dedup import near_duplicates
from feedlens.llm.quality import fit_quality
from feedlens.llm.source_mix import mix_sources, word_count
from feedlens.llm.token_counts import frequent_words, read_definition, token_counter
from feedlens.llm.toxicity import fit_toxicity
from feedlens.llm.url_filter import judge_urls
from feedlens.llm.vector_dedup import near_vectors
from feedlens.session import materialize, table_path

ALLOWED = ["org/", "com/fr/"]
BLOCKED = ["example.org/es/", "example.org/en/1", "com/de/"]
MAX_TOKENS = 2048  # of a training example
THRESHOLD = 0.3  # documents with this score or more count as having the label


def _read(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def fold(key: Column, folds: int) -> Column:
    """The fold of a document, from its id alone."""
    return F.crc32(F.coalesce(key.cast("string"), F.lit("")).cast("binary")) % folds


def page_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block every page by its URL."""
    return judge_urls(_read(spark, data_dir, "pages"), ALLOWED, BLOCKED)


def document_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents that share at least 85 % of their five-word shingles."""
    return near_duplicates(_read(spark, data_dir, "documents"), percent=85)


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Eight shards for all documents, and their places once a ninth is added."""
    tree = sharding.even_tree(8)
    return (sharding.shard_documents(_read(spark, data_dir, "documents"), tree, sharding.with_region(tree, 8))
            .withColumn("law", F.lit("key")).select("doc_id", "size", "text_crc32", "law", "shard", "slot", "grown_shard"))


def document_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token counts and digests of the encoded and decoded texts."""
    tokens = byte_bpe.read_ranks(spark, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
    encode, decode = byte_bpe.encoder(spark, tokens), byte_bpe.decoder(spark, tokens)
    ids = _read(spark, data_dir, "documents").select("doc_id", encode(F.col("text")).alias("ids"))
    return ids.select("doc_id", F.size("ids").cast("long").alias("n_tokens"),
                      F.sha2(F.array_join("ids", " ").cast("binary"), 256).alias("ids_sha256"),
                      F.sha2(decode(F.col("ids")), 256).alias("decoded_sha256"))


def vector_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of vectors with a cosine of 0.9 or more."""
    return near_vectors(_read(spark, data_dir, "embeddings"), cosine=0.9)


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten documents most like each document whose id is divisible by 50."""
    docs = _read(spark, data_dir, "documents")
    return search(docs, docs.where(F.col("doc_id") % 50 == 0), k=10)


def training_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words that the training mix takes from every document."""
    sizes = materialize(_read(spark, data_dir, "documents")
                        .select("doc_id", "source", word_count(F.col("text")).alias("words")), "sizes")
    return mix_sources(sizes, size_col="words").select("doc_id", "size", "source_size", "target", "taken", "times")


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality of every document, learnt from four of five folds of the labels."""
    docs, labels = _read(spark, data_dir, "documents"), _read(spark, data_dir, "labels")
    model = fit_quality(docs, labels.where(fold(F.col("doc_id"), 5) != 0))
    return (docs.select("doc_id", (fold(F.col("doc_id"), 5) == 0).alias("held_out"), model.score(F.col("text")).alias("score"))
            .withColumn("predicted", (F.col("score") >= THRESHOLD).cast("int")))


def text_likelihoods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log probabilities of all documents, learnt from four of five folds."""
    docs = _read(spark, data_dir, "documents")
    held_out = fold(F.col("doc_id"), 5) == 1
    return (score_texts(docs, docs.where(~held_out))
            .select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score"))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document, learnt from three of four folds of the labels."""
    docs, labels = _read(spark, data_dir, "documents"), _read(spark, data_dir, "labels")
    model = fit_toxicity(docs, labels.where(fold(F.col("doc_id"), 4) != 2))
    return (docs.select("doc_id", (fold(F.col("doc_id"), 4) == 2).alias("held_out"), model.score(F.col("text")).alias("score"))
            .withColumn("predicted", (F.col("score") >= THRESHOLD).cast("int")))


def benchmark_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 documents that match each benchmark item best, to find leaked test texts."""
    return ranked_search(_read(spark, data_dir, "documents"), _read(spark, data_dir, "benchmark"), k=20)


def document_lengths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it is too long for one training example."""
    docs = _read(spark, data_dir, "documents")
    definition = read_definition(spark, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    count = token_counter(spark, definition, frequent_words(docs.select("text")))
    return (docs.select("doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"),
                        count(F.col("text")).alias("n_tokens"))
            .withColumn("over_limit", F.col("n_tokens") > MAX_TOKENS))


def document_proofs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hashes and proofs of all documents, and which of them still lead to the root once line breaks are lost.

    A document whose id has an even checksum is read as if its line breaks had been
    deleted; its original siblings then give another root if it had any.
    """
    docs = _read(spark, data_dir, "documents")
    record = lambda text: record_hash("doc_id", "source", "lang", "n_chars", text)
    lost = F.when(fold(F.col("doc_id"), 2) == 0, F.translate("text", "\n", "")).otherwise(F.col("text"))
    leaves = docs.select("doc_id", "source", record(F.col("text")).alias("leaf"), record(lost).alias("read"))
    return (merkle_proofs(leaves, "source", "doc_id", "leaf")
            .select("doc_id", "leaf", "subroot", "root", path_hash(F.col("path")).alias("proof_sha256"),
                    folded(F.col("read"), F.col("path")).alias("folded_root"))
            .withColumn("verified", F.col("folded_root") == F.col("root")))
