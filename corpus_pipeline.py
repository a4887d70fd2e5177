"""From raw documents to token ids: the stages of a training corpus.

Each stage is a function of (spark, docs, data_dir), where ``docs`` is the table
that the stage before kept and ``data_dir`` the folder with the tables
``documents`` and ``labels``.  ``docs`` is read from Parquet files.  All stages but
the last return the columns of ``documents``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedlens.llm import byte_bpe
from feedlens.llm.near_dedup import near_duplicates
from feedlens.llm.quality import fit_quality
from feedlens.llm.queries import THRESHOLD
from feedlens.llm.source_mix import mix_sources, training_order, word_count
from feedlens.llm.toxicity import fit_toxicity
from feedlens.session import materialize, table_path


def good_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop the documents that the quality classifier rejects."""
    model = fit_quality(docs, spark.read.parquet(table_path(data_dir, "labels")))
    return docs.where(model.score(F.col("text")) >= THRESHOLD)


def not_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop the documents that the toxicity classifier finds toxic."""
    model = fit_toxicity(docs, spark.read.parquet(table_path(data_dir, "labels")))
    return docs.where(model.score(F.col("text")) < THRESHOLD)


def one_of_each(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of every group of near duplicates.

    Rows get numbers of their own, so texts that share an id are judged one by one.
    """
    row = "_" + max(docs.columns, key=len)  # longer than all names there are
    rows = materialize(docs.withColumn(row, F.monotonically_increasing_id()), "rows")
    dropped = near_duplicates(rows, id_col=row).where("not kept").select(F.col("doc_id").alias(row))
    return rows.join(dropped, row, "left_anti").select(docs.columns)


def mixed(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Repeat or leave out documents so that the sources meet their weights, in training order."""
    rows = docs.select("doc_id", "source", word_count(F.col("text")).alias("words"), F.struct(*docs.columns).alias("row"))
    return training_order(mix_sources(rows, size_col="words")).select("row.*")


def tokenized(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token ids of every document; ``part`` and ``row`` give the order that the mix wrote them in."""
    tokens = byte_bpe.read_ranks(spark, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
    return docs.select(F.col("_metadata.file_name").alias("part"), F.col("_metadata.row_index").alias("row"),
                       "doc_id", "source", byte_bpe.encoder(spark, tokens)(F.col("text")).alias("ids"))


STAGES = [("quality", good_quality), ("toxicity", not_toxic), ("near duplicates", one_of_each),
          ("source mix", mixed), ("tokens", tokenized)]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents; every result is written before the next stage reads it."""
    docs = spark.read.parquet(table_path(data_dir, "documents"))
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
