"""Corpus jobs against their DuckDB statements on the sf0.01 tables."""

from __future__ import annotations

import pytest

from feedlens.plans import corpus
from tests.oracle import assert_same

PAIRS = [
    ("label_from_path", corpus.LABEL_FROM_PATH_SQL),
    ("whole_file_scan", corpus.WHOLE_FILE_SCAN_SQL),
    ("corpus_listing", corpus.CORPUS_LISTING_SQL),
    ("tokenize_documents", corpus.TOKENIZE_DOCUMENTS_SQL),
    ("lemmatize_tokens", corpus.LEMMATIZE_TOKENS_SQL),
    ("filter_tokens", corpus.FILTER_TOKENS_SQL),
    ("remove_stopwords", corpus.REMOVE_STOPWORDS_SQL),
    ("stopword_set", corpus.STOPWORD_SET_SQL),
    ("normalize_documents", corpus.NORMALIZE_DOCUMENTS_SQL),
    ("label_dictionary", corpus.LABEL_DICTIONARY_SQL),
    ("encode_labels", corpus.ENCODE_LABELS_SQL),
    ("decode_labels", corpus.DECODE_LABELS_SQL),
    ("term_frequency", corpus.TERM_FREQUENCY_SQL),
    ("idf_weights", corpus.IDF_WEIGHTS_SQL),
    ("tfidf_features", corpus.TFIDF_FEATURES_SQL),
    ("l2_normalize", corpus.L2_NORMALIZE_SQL),
    ("tfidf_refit", corpus.TFIDF_REFIT_SQL),
    ("naive_bayes_model", corpus.NAIVE_BAYES_MODEL_SQL),
    ("classify_documents", corpus.CLASSIFY_DOCUMENTS_SQL),
    ("classify_documents_refit", corpus.CLASSIFY_DOCUMENTS_REFIT_SQL),
    ("classify_snapshots", corpus.CLASSIFY_SNAPSHOTS_SQL),
]


@pytest.mark.parametrize("name,sql", PAIRS, ids=[p[0] for p in PAIRS])
def test_matches_sql(spark, sf001, name, sql):
    df = getattr(corpus, name)(spark, sf001)
    assert assert_same(df, sql, sf001, digits=5) > 0
