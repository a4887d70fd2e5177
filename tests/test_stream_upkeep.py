"""The classifier kept from a stream against a full fit, and tag sketches against exact counts."""

from __future__ import annotations

import os
import shutil

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import functions as F

from feedlens.operators import trends
from feedlens.plans import corpus, streams
from feedlens.session import fresh_dir
from feedlens.sources.tables import read_table
from feedlens.streaming import runner
from feedlens.streaming import trends as st


def test_the_kept_model_equals_a_full_fit(spark, sf0001, tmp_path, monkeypatch):
    """Files come in three calls; later ones bring copies that win, lose, stay in a class and empty one."""
    monkeypatch.setattr(runner, "FILES_PER_BATCH", 1)
    rows = pq.read_table(f"{sf0001}/train_files.parquet").to_pylist()
    texts = [r["text"] for r in rows if r["text"].strip()]
    copies = [("/corpus/train/zzz/last", texts[0]), ("/corpus/train/AAA/first", texts[1]), ("/corpus/train/AAA/_hidden", texts[2]),
              ("/corpus/train/only copies/a", texts[3]), ("/corpus/train/zzzz/a", texts[3]), ("/corpus/train/zzz/b", texts[0])]
    rows += [{"path": p, "text": t} for p, t in copies]
    rows = [rows[i::3] for i in (2, 0, 1)]
    live, whole = tmp_path / "live", tmp_path / "whole"
    for folder in (live, whole):
        (folder / "train_files.parquet").mkdir(parents=True)
        for name in ("stop_words", "lemma_forms"):
            shutil.copy(f"{sf0001}/{name}.parquet", folder)
    work = fresh_dir(spark, "model-test")
    for i, part in enumerate([*rows, []]):
        if part:
            pq.write_table(pa.Table.from_pylist(part), live / "train_files.parquet" / f"{i}.parquet")
        model = streams.naive_bayes_incremental(spark, str(live), work)
    counting = {}
    for r in sorted((r for part in rows for r in part), key=lambda r: r["path"]):
        if r["text"] and os.path.basename(r["path"])[0] not in "_.":
            counting[r["text"]] = r["path"]
    pq.write_table(pa.Table.from_pylist([{"path": p, "text": t} for t, p in counting.items()]), whole / "train_files.parquet" / "0.parquet")
    near = lambda t: t.select("label_id", "label", "term", F.round("prior", 9), F.round("theta", 9))
    full = near(corpus.naive_bayes_model(spark, str(whole)))
    assert near(model).exceptAll(full).count() == 0 and model.count() == full.count() > 100


def test_sketches_keep_to_their_error(spark, sf0001):
    tags = trends.tag_occurrences(read_table(spark, sf0001, "posts")).select("ts", "tag")
    exact = trends.tumbling_tag_counts(tags.withColumns({"post_id": F.lit(0), "user_id": F.lit(0)}))
    for items in (32, st.SKETCH_ITEMS):
        table = fresh_dir(spark, "sketches")
        sink = st.sketch_sink(table, items)
        for i, part in enumerate(tags.randomSplit([0.5, 0.3, 0.2], 1)):
            sink(part, i)
        got = st.frequent_tags(spark.read.parquet(table), items=items)
        both = got.join(exact.select("window_start", "tag", F.col("n").alias("true")), ["window_start", "tag"], "left")
        assert both.filter((F.col("n") < F.coalesce("true", F.lit(0))) | (F.col("n") > F.col("true") + 3.5 / items * F.col("total"))).count() == 0
        assert got.groupBy("window_start").count().filter("count > 10").count() == 0
    totals = got.select("window_start", "total").distinct().agg(F.sum("total")).first()[0]
    assert totals == tags.count()
    assert streams.frequent_tags_stream(spark, sf0001).exceptAll(got).count() == 0
