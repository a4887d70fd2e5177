"""The corpus pipeline on small tables, with texts made up for the tests."""

from __future__ import annotations

import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from feedlens.llm.source_mix import mix_sources
from feedlens.session import materialize
from tests.llm.test_operators import words

DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars long"


@pytest.fixture(scope="module")
def docs(spark):
    draw = random.Random(9)
    rows = [(i, " ".join(words(draw.randrange(10, 90), i)), "en", f"s{i % 5}", 1) for i in range(300)]
    return spark.createDataFrame(rows, DOCUMENTS)


def test_stages_keep_the_columns_and_drop_what_they_reject(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    columns, ids = docs.columns, {r[0] for r in docs.select("doc_id").collect()}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, sf001)
        assert docs.columns == columns, name
        kept = {r[0] for r in docs.select("doc_id").collect()}
        assert kept <= ids and len(kept) > len(ids) / 3, name
        ids = kept


def test_texts_that_share_an_id_are_judged_one_by_one(spark, docs):
    copy, other = docs.where("doc_id = 3").first().text, " ".join(words(50, 1000))
    more = spark.createDataFrame([(7, copy, "en", "x", 1), (7, other, "en", "x", 1), (7, other, "en", "x", 1)], DOCUMENTS)
    kept = [r.text for r in corpus_pipeline.one_of_each(spark, materialize(docs.union(more)), "").collect()]
    assert sorted(kept) == sorted({r.text for r in docs.union(more).collect()})


def test_tokens_keep_the_training_order(spark, docs):
    times = defaultdict(list)
    for r in mix_sources(docs).collect():
        times[r.doc_id] += sorted(r.times)
    mixed = materialize(corpus_pipeline.mixed(spark, docs, ""))
    order = corpus_pipeline.tokenized(spark, mixed, "").orderBy("part", "row").collect()
    got = [times[r.doc_id].pop(0) for r in order]
    assert got == sorted(got) and not any(times.values())
    assert all(r.ids for r in order)


def test_a_run_over_tables_and_over_empty_ones(spark, docs, tmp_path):
    labels = docs.select("doc_id", (F.col("doc_id") % 10 != 0).cast("int").alias("quality"), F.lit(0).alias("toxic"))
    for name, some in (("full", "true"), ("empty", "false")):
        docs.where(some).write.parquet(f"{tmp_path}/{name}/documents.parquet")
        labels.where(some).write.parquet(f"{tmp_path}/{name}/labels.parquet")
    found = corpus_pipeline.run(spark, f"{tmp_path}/full")
    assert found.columns == ["part", "row", "doc_id", "source", "ids"] and found.count() > 100
    assert corpus_pipeline.run(spark, f"{tmp_path}/empty").count() == 0
