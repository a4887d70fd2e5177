"""The hashed pyspark.ml pipeline agrees with the exact-term model."""

from __future__ import annotations

from feedlens.operators import classify_ml, text
from feedlens.operators import classify as nb
from feedlens.plans import corpus
from feedlens.sources.tables import read_table


def test_hashed_pipeline_agrees(spark, sf001):
    stops = read_table(spark, sf001, "stop_words")
    lemmas = read_table(spark, sf001, "lemma_forms")
    train = corpus._train(spark, sf001)
    dictionary = nb.label_dictionary(train)
    train_terms = text.term_lists(train, text.normalized_terms(train, stops, lemmas))
    labelled = train_terms.join(nb.encode_labels(train, dictionary).select("path", "label_id"), "path")
    model = classify_ml.fit_hashed(labelled)
    score = corpus._score(spark, sf001)
    score_terms = text.term_lists(score, text.normalized_terms(score, stops, lemmas))
    hashed = classify_ml.predict_hashed(model, score_terms)
    exact = corpus.classify_documents(spark, sf001).select("path", "label_id")
    both = hashed.join(exact.withColumnRenamed("label_id", "exact"), "path")
    n = both.count()
    agree = both.filter("label_id = exact").count()
    assert n == score.count() and agree >= 0.995 * n
