"""A Naive Bayes model kept current while labelled files arrive and copies are withdrawn.

Only sums are stored: how often each term occurs in each class, in how many
documents, and how many documents a class has.  A document adds its own terms, and
when a copy of its text takes its place, moves them to the copy's class.  Weights and
likelihoods come from those sums alone, so no document is read twice.

Every batch adds its changes under its number, and a batch that is run again
replaces them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feedlens.operators import classify as nb
from feedlens.operators import text
from feedlens.session import materialize
from feedlens.streaming.runner import write_batch

START = -1
TEXTS = "digest string, path string, label string"
COUNTS = "label string, term string, tf long, docs long"


def _stored(spark: SparkSession, store: str, name: str, schema: str) -> DataFrame:
    return spark.read.schema(f"{schema}, batch_id long").parquet(f"{store}/{name}")


def create_store(spark: SparkSession, store: str) -> None:
    """Begin a store without documents; what is there already stays."""
    for name, schema in (("texts", TEXTS), ("counts", COUNTS)):
        spark.createDataFrame([], schema).write.mode("ignore").parquet(f"{store}/{name}/batch_id={START}")


def documents_sink(spark: SparkSession, store: str, stop_words: DataFrame, lemma_forms: DataFrame):
    """``foreachBatch`` callback that adds files ``path, text``.

    Of documents with equal text only the one with the greatest path counts,
    whichever comes first.
    """
    def on_batch(batch: DataFrame, batch_id: int) -> None:
        docs = text.with_label(text.corpus_documents(batch)).withColumn("digest", F.sha2("text", 256))
        last = docs.groupBy("digest").agg(F.max_by(F.struct("path", "label", "text"), "path").alias("d")).select("digest", "d.*")
        stored = _stored(spark, store, "texts", TEXTS).filter(F.col("batch_id") < batch_id)
        old = (stored.join(last.select("digest"), "digest", "left_semi").groupBy("digest")
               .agg(F.max(F.struct("path", "label")).alias("old")))
        won = materialize(last.join(old, "digest", "left").filter(F.col("old").isNull() | (F.col("path") > F.col("old.path")))
                          .select("digest", "path", "label", F.col("old.label").alias("old_label"), "text"), "documents")
        write_batch(won.select("digest", "path", "label"), f"{store}/texts", batch_id)

        moved = won.filter(~F.col("label").eqNullSafe(F.col("old_label")))
        terms = nb.term_counts(text.normalized_terms(moved.select("digest", "text"), stop_words, lemma_forms, "digest"), "digest")
        counted = (terms.join(moved.select("digest", "label", "old_label"), "digest")
                   .unionByName(moved.select("digest", F.lit(None).cast("string").alias("term"), F.lit(0).cast("long").alias("tf"),
                                             "label", "old_label")))
        one = F.lit(1).cast("long")
        change = F.array_compact(F.array(
            F.struct("label", "term", "tf", one.alias("docs")),
            F.when(F.col("old_label").isNotNull(), F.struct(F.col("old_label").alias("label"), "term", (-F.col("tf")).alias("tf"), (-one).alias("docs")))))
        changes = (counted.select(F.inline(change)).groupBy("label", "term")
                   .agg(F.sum("tf").alias("tf"), F.sum("docs").alias("docs")))
        write_batch(changes, f"{store}/counts", batch_id)
    return on_batch


def current_model(spark: SparkSession, store: str) -> DataFrame:
    """The model ``label_id, label, term, prior, theta`` of the documents that count now."""
    sums = materialize(_stored(spark, store, "counts", COUNTS).groupBy("label", "term")
                       .agg(F.sum("tf").alias("tf"), F.sum("docs").alias("docs")).filter("docs > 0"), "sums")
    classes = sums.filter("term is null")
    n_docs = classes.agg(F.sum("docs")).first()[0] or 0
    dictionary = classes.select("label", (F.row_number().over(Window.orderBy("label")) - 1).cast("int").alias("label_id"),
                                F.col("docs").alias("n_docs"))
    terms = sums.filter("term is not null")
    idf = terms.groupBy("term").agg(F.log(F.lit(n_docs + 1.0) / (F.sum("docs") + 1)).alias("idf"))
    # A class stands for its documents: their weights add up to those of its sums.
    weights = terms.join(idf, "term").select(F.col("label").alias("path"), "term", (F.col("tf") * F.col("idf")).alias("weight"))
    return nb.fit_naive_bayes(weights, dictionary.select(F.col("label").alias("path"), "label_id"), dictionary, n_docs)
