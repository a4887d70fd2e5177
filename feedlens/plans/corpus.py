"""Corpus jobs: text normalisation, TF-IDF and Naive Bayes classification.

Training documents are ``train_files`` rows (the parent folder of the path is
the class label); scoring documents are ``score_files`` rows.  Marker and
checksum files (names starting with ``_`` or ``.``) and empty files are not
documents.  Each job takes ``(spark, data_dir)``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedlens.functions.columns import LETTERS_ONLY, parent_name, parse_duration
from feedlens.operators import classify as nb
from feedlens.operators import classify_ml, lemmas, text, trends
from feedlens.operators.ordering import numbered
from feedlens.session import fresh_dir, materialize
from feedlens.sources import files
from feedlens.sources.tables import read_table


def _train(spark, data_dir) -> DataFrame:
    return text.with_label(text.corpus_documents(read_table(spark, data_dir, "train_files")))


def _score(spark, data_dir) -> DataFrame:
    return text.corpus_documents(read_table(spark, data_dir, "score_files"))


def _both(spark, data_dir) -> DataFrame:
    return (_train(spark, data_dir).select("path", "text")
            .unionByName(_score(spark, data_dir).select("path", "text")))


def _dims(spark, data_dir):
    return read_table(spark, data_dir, "stop_words"), read_table(spark, data_dir, "lemma_forms")


def _terms(spark, data_dir, docs: DataFrame, key: str = "path") -> DataFrame:
    stops, lemmas = _dims(spark, data_dir)
    return text.normalized_terms(docs, stops, lemmas, key, "text" if "text" in docs.columns else key)


# -- scans -------------------------------------------------------------------

def whole_file_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write every corpus document as its own file and read the folder back whole."""
    rows = (_train(spark, data_dir).select("path", F.lit("train").alias("split"), "text")
            .unionByName(_score(spark, data_dir).select("path", F.lit("score").alias("split"), "text")))
    root = fresh_dir(spark, "corpus-files")
    parts = files.write_whole_files(rows, root, extra=["split"])
    return files.read_written_files(spark, root, extra=["split"], parts=parts).select("path", "split", "text")


def label_from_path(spark: SparkSession, data_dir: str) -> DataFrame:
    """Class label (parent folder) and document id (file name) of each training file."""
    return _train(spark, data_dir).select("path", "label", "doc_id")


def corpus_listing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Files, UTF-8 bytes and empty files per training class folder."""
    visible = text.visible_files(read_table(spark, data_dir, "train_files"))
    return (visible.groupBy(parent_name(F.col("path")).alias("parent"))
            .agg(F.count(F.lit(1)).alias("n_files"),
                 F.sum(F.octet_length("text")).cast("bigint").alias("n_bytes"),
                 F.count(F.when(F.col("text") == "", 1)).alias("n_empty")))


# -- normalisation -------------------------------------------------------------

def tokenize_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every token of every document with its 0-based position."""
    return text.token_table(_both(spark, data_dir)).select(
        "path", F.col("pos").cast("int").alias("pos"), "token")


def lemmatize_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lower-cased tokens replaced by their lemma where known."""
    _, lemmas = _dims(spark, data_dir)
    return text.lemmatize(text.token_table(_both(spark, data_dir)), lemmas).select(
        "path", F.col("pos").cast("int").alias("pos"), "term")


def filter_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lemmatised terms of three or more letters."""
    _, lemmas = _dims(spark, data_dir)
    terms = text.keep_words(text.lemmatize(text.token_table(_both(spark, data_dir)), lemmas))
    return terms.select("path", F.col("pos").cast("int").alias("pos"), "term")


def remove_stopwords(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filtered terms without stop words."""
    return _terms(spark, data_dir, _both(spark, data_dir)).select(
        "path", F.col("pos").cast("int").alias("pos"), "term")


def guess_lemmas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every word of the corpus with its known lemma and the one guessed from its ending.

    The share of known words whose guess is right is printed.
    """
    forms = read_table(spark, data_dir, "lemma_forms")
    words = (text.token_table(_both(spark, data_dir)).select(F.lower("token").alias("term"))
             .filter(F.col("term").rlike(LETTERS_ONLY)).groupBy("term").agg(F.count(F.lit(1)).alias("n")))
    found = materialize(lemmas.guess_lemmas(words, forms), "lemmas")
    known = found.join(forms.select(F.col("form").alias("term")), "term", "left_semi")
    right, n = known.agg(F.count(F.when(F.col("guess") == F.col("known"), 1)), F.count(F.lit(1))).first()
    print(f"lemmas guessed right: {right} of {n} dictionary forms")
    return found


def stopword_set(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stop set built from the raw stop-word lines."""
    stops, _ = _dims(spark, data_dir)
    return text.stop_set(stops)


def normalize_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ordered list of normalised terms per document."""
    docs = _both(spark, data_dir)
    return text.term_lists(docs, _terms(spark, data_dir, docs))


# -- labels ------------------------------------------------------------------

def label_dictionary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training labels numbered in code-point order, with their document counts."""
    return nb.label_dictionary(_train(spark, data_dir))


def encode_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Class id of every training document; an unknown label fails the job."""
    train = _train(spark, data_dir)
    return nb.encode_labels(train, nb.label_dictionary(train)).select("path", "label", "label_id")


def decode_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label names of stand-in predictions (text length modulo the class count)."""
    dictionary = nb.label_dictionary(_train(spark, data_dir))
    n_classes = dictionary.count()
    predictions = _score(spark, data_dir).select(
        "path", (F.length("text") % n_classes).cast("int").alias("label_id"))
    return nb.decode_labels(predictions, dictionary).select("path", "label_id", "label")


# -- features ------------------------------------------------------------------

def _train_tf(spark, data_dir):
    train = _train(spark, data_dir)
    return train, nb.term_counts(_terms(spark, data_dir, train))


def term_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw term counts per training document."""
    _, tf = _train_tf(spark, data_dir)
    return tf.select("path", "term", "tf")


def idf_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Document frequency and inverse document frequency of every training term."""
    train, tf = _train_tf(spark, data_dir)
    return nb.idf_table(tf, train.count()).select("term", "df", "idf")


def _train_weights(spark, data_dir):
    train, tf = _train_tf(spark, data_dir)
    n = train.count()
    return train, nb.weigh(tf, nb.idf_table(tf, n), n), n


def tfidf_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unnormalised TF-IDF weights of every training document."""
    train, weights, _ = _train_weights(spark, data_dir)
    return weights.join(train.select("path", "label"), "path").select("path", "label", "term", "weight")


def l2_normalize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training TF-IDF weights scaled to unit length per document."""
    _, weights, _ = _train_weights(spark, data_dir)
    return nb.l2_normalize(weights).select("path", "term", "weight")


def tfidf_refit(spark: SparkSession, data_dir: str) -> DataFrame:
    """TF-IDF of the scoring documents with an IDF fitted on themselves."""
    score = _score(spark, data_dir)
    tf = nb.term_counts(_terms(spark, data_dir, score))
    m = score.count()
    return nb.weigh(tf, nb.idf_table(tf, m), m).select("path", "term", "tf", "weight")


# -- model -------------------------------------------------------------------

def train_model(spark: SparkSession, data_dir: str, model_dir: str | None = None, dense: bool = False):
    """Fit on the training corpus, save the model, and return it reloaded.

    Returns ``(model, idf, n_docs)``; the model and IDF tables are written
    under ``model_dir`` (a fresh shared folder by default).  A ``dense`` model
    has a row for every pair of class and term.  The training
    term counts feed several aggregates, so they are persisted while the
    model is fitted and released once it is written.
    """
    train = _train(spark, data_dir)
    n = train.count()
    tf = nb.term_counts(_terms(spark, data_dir, train)).persist()
    try:
        model_dir = model_dir or fresh_dir(spark, "naive-bayes")
        nb.idf_table(tf, n).write.mode("overwrite").parquet(f"{model_dir}/idf")
        weights = nb.weigh(tf, spark.read.parquet(f"{model_dir}/idf"), n)
        dictionary = nb.label_dictionary(train).persist()
        labels = nb.encode_labels(train, dictionary).select("path", "label_id")
        model = nb.fit_naive_bayes(weights, labels, dictionary, n, dense=dense)
        model.write.mode("overwrite").parquet(f"{model_dir}/model")
        spark.range(1).select(F.lit(n).alias("n_docs")).write.mode("overwrite").parquet(f"{model_dir}/size")
    finally:
        tf.unpersist()
    dictionary.unpersist()
    return load_model(spark, model_dir)


def load_model(spark: SparkSession, model_dir: str):
    """Reload ``(model, idf, n_docs)`` written by :func:`train_model`."""
    model = spark.read.parquet(f"{model_dir}/model")
    idf = spark.read.parquet(f"{model_dir}/idf")
    return model, idf, spark.read.parquet(f"{model_dir}/size").first().n_docs


def naive_bayes_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """The fitted model as a table of priors and per-term log likelihoods."""
    model, _, _ = train_model(spark, data_dir, dense=True)
    return model.select("label_id", "label", "term", "prior", "theta")


def score_texts(spark: SparkSession, data_dir: str, docs: DataFrame, key: str,
                refit: bool = False, trained=None) -> DataFrame:
    """Classify documents ``(key, text)`` with the corpus-trained model."""
    model, idf, n = trained or train_model(spark, data_dir)
    tf = nb.term_counts(_terms(spark, data_dir, docs, key), key)
    if refit:
        m = docs.count()
        weights = nb.weigh(tf, nb.idf_table(tf, m, key), m)
    else:
        weights = nb.weigh(tf, idf, n)
    return nb.score_documents(weights, docs, model, key)


def classify_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted class of every scoring document, with the training IDF."""
    preds = score_texts(spark, data_dir, _score(spark, data_dir), "path")
    return _written(spark, preds.select("path", "label_id", "label", "score"), "predictions")


def classify_documents_refit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted class of every scoring document, with an IDF refitted on them."""
    preds = score_texts(spark, data_dir, _score(spark, data_dir), "path", refit=True)
    return preds.select("path", "label_id", "label", "score")


def _fitted(train: DataFrame, tf: DataFrame):
    """``(model, idf, n_docs)`` of labelled documents and their term counts."""
    n = train.count()
    idf = materialize(nb.idf_table(tf, n), "idf")
    dictionary = nb.label_dictionary(train)
    labels = nb.encode_labels(train, dictionary).select("path", "label_id")
    model = nb.fit_naive_bayes(nb.weigh(tf, idf, n), labels, dictionary, n, dense=False)
    return materialize(model, "naive-bayes"), idf, n


def hashed_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted class of every scoring document, with terms hashed into 2^20 buckets."""
    def counts(docs: DataFrame) -> DataFrame:
        return classify_ml.bucket_counts(text.term_lists(docs, _terms(spark, data_dir, docs)))

    train, score = _train(spark, data_dir), _score(spark, data_dir)
    model, idf, n = _fitted(train, materialize(counts(train), "buckets"))
    return nb.score_documents(nb.weigh(counts(score), idf, n), score, model)


def classifier_evaluation(spark: SparkSession, data_dir: str, folds: int = 5) -> DataFrame:
    """Confusion matrix ``label, predicted, n`` of the classifier by cross-validation.

    Copies of a text share a fold, so no document is judged by a model that has
    seen it.  The share of right predictions is printed.  Where all documents
    share one fold nothing can be learnt, and ``predicted`` is null.
    """
    train = _train(spark, data_dir)
    fold = numbered(train.select("text").distinct(), "text").select("text", (F.col("number") % folds).alias("fold"))
    docs = materialize(train.join(fold, "text").select("path", "label", "text", "fold"), "folds")
    tf = materialize(nb.term_counts(_terms(spark, data_dir, docs)).join(docs.select("path", "fold"), "path"), "term-counts")
    found = spark.createDataFrame([], "path string, predicted string")
    for i in range(folds):
        rest = docs.filter(F.col("fold") != i)
        if rest.isEmpty():
            continue
        model, idf, n = _fitted(rest, tf.filter(F.col("fold") != i))
        weights = nb.weigh(tf.filter(F.col("fold") == i), idf, n)
        best = nb.score_documents(weights, docs.filter(F.col("fold") == i), model)
        found = found.unionByName(best.select("path", F.col("label").alias("predicted")))
    matrix = materialize(docs.join(found, "path", "left").groupBy("label", "predicted")
                         .agg(F.count(F.lit(1)).alias("n")), "confusion")
    right, n = matrix.agg(F.sum(F.when(F.col("label") == F.col("predicted"), F.col("n"))), F.sum("n")).first()
    print(f"accuracy: {right or 0} of {n or 0} documents")
    return matrix


def classify_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted class of every saved tag-count snapshot file."""
    snaps = text.visible_files(read_table(spark, data_dir, "count_files"))
    return score_texts(spark, data_dir, snaps, "path").select("path", "label_id", "label")


def classify_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted class of every 30 s hashtag window (its distinct tags as one document)."""
    posts = read_table(spark, data_dir, "posts")
    buckets = materialize(trends.tag_buckets(posts, "2 seconds"), "buckets")
    return classify_windows(spark, data_dir, buckets, parse_duration("30 seconds"), parse_duration("2 seconds"))


def classify_windows(spark: SparkSession, data_dir: str, buckets: DataFrame, length_us: int, slide_us: int,
                     trained=None) -> DataFrame:
    """Score sliding windows given the distinct tags ``b, tag`` of their buckets of one slide.

    Each window's document is its distinct tags.  A score is a sum over terms, so
    every distinct tag is normalised and scored once per class, and a window only
    adds up its tags' scores.  ``buckets`` is read twice, so it should be a stored table.
    """
    tags = buckets.select("tag").distinct()
    model, idf, n = trained or train_model(spark, data_dir)
    classes = nb.class_constants(model)
    tf = nb.term_counts(_terms(spark, data_dir, tags, key="tag"), "tag")
    scores = materialize(nb.class_sums(nb.weigh(tf, idf, n), model, classes, "tag"), "tag-scores")
    sums = trends.distinct_tag_sums(buckets, text.sized_broadcast(scores), length_us, slide_us)
    return nb.best_class(sums, classes, "window_end").select("window_end", "label_id", "label")


def _written(spark, df: DataFrame, name: str) -> DataFrame:
    path = fresh_dir(spark, name)
    df.write.parquet(path)
    return spark.read.parquet(path)


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB) for the same results.

_DOCS_CTE = r"""
tr AS (SELECT path, text, string_split(path, '/')[-2] AS label, string_split(path, '/')[-1] AS doc_id
       FROM train_files
       WHERE NOT (starts_with(string_split(path, '/')[-1], '_') OR starts_with(string_split(path, '/')[-1], '.'))
         AND text <> ''),
sc AS (SELECT path, text FROM score_files
       WHERE NOT (starts_with(string_split(path, '/')[-1], '_') OR starts_with(string_split(path, '/')[-1], '.'))
         AND text <> ''),
docs AS (SELECT path, text FROM tr UNION ALL SELECT path, text FROM sc)"""

# Full Unicode lower-case mapping as Spark applies it: dotted capital I
# becomes "i" plus a combining dot, and a word-final capital sigma becomes
# the final form.  DuckDB's lower uses the simple mapping, so it is adjusted.
def _full_lower(x: str) -> str:
    return (f"lower(regexp_replace(replace({x}, 'İ', 'i' || chr(775)), "
            f"'(\\p{{L}})Σ(\\P{{L}}|$)', '\\1ς\\2', 'g'))")


_TERMS_CTE = _DOCS_CTE + r""",
tk AS (SELECT path, unnest(toks) AS token, generate_subscripts(toks, 1) - 1 AS pos
       FROM (SELECT path, regexp_extract_all(text, '[\p{L}\p{N}]+') AS toks FROM docs)),
lm AS (SELECT tk.path, tk.pos, coalesce(lf.lemma, """ + _full_lower("tk.token") + r""") AS term
       FROM tk LEFT JOIN lemma_forms lf ON lf.form = """ + _full_lower("tk.token") + r"""),
ft AS (SELECT * FROM lm WHERE length(term) >= 3 AND regexp_full_match(term, '\p{L}+')),
sw AS (SELECT DISTINCT w AS word FROM (
         SELECT unnest(regexp_extract_all(lower(word), '[^\t\n\x0B\f\r\x85\p{Z}]+')) AS w FROM stop_words)
       WHERE w <> ''),
nt AS (SELECT * FROM ft WHERE term NOT IN (SELECT word FROM sw))"""

_MODEL_CTE = _TERMS_CTE + r""",
n AS (SELECT count(*) AS n FROM tr),
dict AS (SELECT label, (row_number() OVER (ORDER BY label) - 1)::INT AS label_id, count(*) AS n_docs
         FROM tr GROUP BY label),
tf AS (SELECT path, term, count(*) AS tf FROM nt WHERE path IN (SELECT path FROM tr) GROUP BY ALL),
idf AS (SELECT term, count(*) AS df, ln(((SELECT n FROM n) + 1) / (count(*) + 1)) AS idf FROM tf GROUP BY term),
w AS (SELECT tf.path, tf.term, tf.tf * idf.idf AS weight FROM tf JOIN idf USING (term)),
s AS (SELECT d.label_id, w.term, sum(w.weight) AS s
      FROM w JOIN tr USING (path) JOIN dict d ON d.label = tr.label GROUP BY ALL),
cls AS (SELECT d.label_id, d.label,
               ln((d.n_docs + 1.0) / ((SELECT n FROM n) + (SELECT count(*) FROM dict))) AS prior,
               coalesce((SELECT sum(s) FROM s WHERE s.label_id = d.label_id), 0) + 1048576.0 AS denom
        FROM dict d),
model AS (SELECT c.label_id, c.label, v.term, c.prior, ln((coalesce(s.s, 0) + 1) / c.denom) AS theta
          FROM cls c CROSS JOIN (SELECT DISTINCT term FROM tf) v
          LEFT JOIN s ON s.label_id = c.label_id AND s.term = v.term
          UNION ALL
          SELECT label_id, label, NULL, prior, ln(1 / denom) FROM cls)"""


def _scored(docs_sql: str, refit: bool = False) -> str:
    """Scores of documents ``sd(path, text)`` against the trained model."""
    weight = ("stf.tf * ln(((SELECT count(*) FROM sd) + 1) / (sdf.df + 1))" if refit
              else "stf.tf * coalesce(idf.idf, ln((SELECT n FROM n) + 1))")
    return _MODEL_CTE + r""",
sd AS (""" + docs_sql + r"""),
stk AS (SELECT path, unnest(regexp_extract_all(text, '[\p{L}\p{N}]+')) AS token FROM sd),
slm AS (SELECT stk.path, coalesce(lf.lemma, """ + _full_lower("stk.token") + r""") AS term
        FROM stk LEFT JOIN lemma_forms lf ON lf.form = """ + _full_lower("stk.token") + r"""),
snt AS (SELECT * FROM slm WHERE length(term) >= 3 AND regexp_full_match(term, '\p{L}+')
          AND term NOT IN (SELECT word FROM sw)),
stf AS (SELECT path, term, count(*) AS tf FROM snt GROUP BY ALL),
sdf AS (SELECT term, count(*) AS df FROM stf GROUP BY term),
sw2 AS (SELECT stf.path, stf.term, """ + weight + r""" AS weight
        FROM stf LEFT JOIN idf USING (term) LEFT JOIN sdf USING (term)),
th0 AS (SELECT label_id, theta AS theta0 FROM model WHERE term IS NULL),
sc2 AS (SELECT sd.path, c.label_id, c.label,
               c.prior + coalesce(sum(sw2.weight * coalesce(m.theta, th0.theta0)), 0) AS score
        FROM sd CROSS JOIN cls c JOIN th0 ON th0.label_id = c.label_id
        LEFT JOIN sw2 ON sw2.path = sd.path
        LEFT JOIN model m ON m.label_id = c.label_id AND m.term = sw2.term
        GROUP BY sd.path, c.label_id, c.label, c.prior),
best AS (SELECT *, row_number() OVER (PARTITION BY path ORDER BY score DESC, label_id) AS k FROM sc2)"""


LABEL_FROM_PATH_SQL = "WITH " + _DOCS_CTE + "\nSELECT path, label, doc_id FROM tr"

WHOLE_FILE_SCAN_SQL = "WITH " + _DOCS_CTE + """
SELECT path, 'train' AS split, text FROM tr UNION ALL SELECT path, 'score', text FROM sc"""

CORPUS_LISTING_SQL = """
SELECT string_split(path, '/')[-2] AS parent, count(*) AS n_files, sum(strlen(text)) AS n_bytes,
       count(*) FILTER (WHERE text = '') AS n_empty
FROM train_files
WHERE NOT (starts_with(string_split(path, '/')[-1], '_') OR starts_with(string_split(path, '/')[-1], '.'))
GROUP BY 1"""

TOKENIZE_DOCUMENTS_SQL = "WITH " + _TERMS_CTE + "\nSELECT path, pos::INT AS pos, token FROM tk"

LEMMATIZE_TOKENS_SQL = "WITH " + _TERMS_CTE + "\nSELECT path, pos::INT AS pos, term FROM lm"

FILTER_TOKENS_SQL = "WITH " + _TERMS_CTE + "\nSELECT path, pos::INT AS pos, term FROM ft"

REMOVE_STOPWORDS_SQL = "WITH " + _TERMS_CTE + "\nSELECT path, pos::INT AS pos, term FROM nt"

STOPWORD_SET_SQL = "WITH " + _TERMS_CTE + "\nSELECT word FROM sw"

NORMALIZE_DOCUMENTS_SQL = "WITH " + _TERMS_CTE + """
SELECT docs.path, coalesce(list(nt.term ORDER BY nt.pos) FILTER (WHERE nt.term IS NOT NULL), []::VARCHAR[]) AS terms
FROM docs LEFT JOIN nt USING (path) GROUP BY docs.path"""

LABEL_DICTIONARY_SQL = "WITH " + _MODEL_CTE + "\nSELECT label, label_id, n_docs FROM dict"

ENCODE_LABELS_SQL = "WITH " + _MODEL_CTE + "\nSELECT tr.path, tr.label, d.label_id FROM tr JOIN dict d USING (label)"

DECODE_LABELS_SQL = "WITH " + _MODEL_CTE + """
SELECT sc.path, d.label_id, d.label FROM sc
JOIN dict d ON d.label_id = length(sc.text) % (SELECT count(*) FROM dict)"""

TERM_FREQUENCY_SQL = "WITH " + _MODEL_CTE + "\nSELECT path, term, tf FROM tf"

IDF_WEIGHTS_SQL = "WITH " + _MODEL_CTE + "\nSELECT term, df, idf FROM idf"

TFIDF_FEATURES_SQL = "WITH " + _MODEL_CTE + "\nSELECT w.path, tr.label, w.term, w.weight FROM w JOIN tr USING (path)"

L2_NORMALIZE_SQL = "WITH " + _MODEL_CTE + """,
nrm AS (SELECT path, sqrt(sum(weight * weight)) AS norm FROM w GROUP BY path)
SELECT w.path, w.term, CASE WHEN nrm.norm > 0 THEN w.weight / nrm.norm ELSE 0.0 END AS weight
FROM w JOIN nrm USING (path)"""

TFIDF_REFIT_SQL = "WITH " + _TERMS_CTE + """,
m AS (SELECT count(*) AS m FROM sc),
stf AS (SELECT path, term, count(*) AS tf FROM nt WHERE path IN (SELECT path FROM sc) GROUP BY ALL),
sdf AS (SELECT term, count(*) AS df FROM stf GROUP BY term)
SELECT path, term, tf, tf * ln(((SELECT m FROM m) + 1) / (df + 1)) AS weight FROM stf JOIN sdf USING (term)"""

NAIVE_BAYES_MODEL_SQL = "WITH " + _MODEL_CTE + "\nSELECT label_id, label, term, prior, theta FROM model"

CLASSIFY_DOCUMENTS_SQL = "WITH " + _scored("SELECT path, text FROM sc") + """
SELECT path, label_id, label, score FROM best WHERE k = 1"""

CLASSIFY_DOCUMENTS_REFIT_SQL = "WITH " + _scored("SELECT path, text FROM sc", refit=True) + """
SELECT path, label_id, label, score FROM best WHERE k = 1"""

CLASSIFY_SNAPSHOTS_SQL = "WITH " + _scored(
    "SELECT path, text FROM count_files WHERE NOT (starts_with(string_split(path, '/')[-1], '_')"
    " OR starts_with(string_split(path, '/')[-1], '.'))") + """
SELECT path, label_id, label FROM best WHERE k = 1"""

CLASSIFY_TRENDS_SQL = "WITH " + _scored(r"""
    WITH p AS (SELECT DISTINCT post_id, ts, text FROM posts),
    t AS (SELECT ts, unnest(list_filter(string_split(text, ' '), lambda x: starts_with(x, '#'))) AS tag FROM p),
    w AS (SELECT DISTINCT to_timestamp((epoch_us(ts) // 2000000) * 2 + 2 * k) AS window_end, tag
          FROM t, range(1, 16) r(k))
    SELECT window_end AS path, string_agg(tag, ' ') AS text FROM w GROUP BY window_end""") + """
SELECT path AS window_end, label_id, label FROM best WHERE k = 1"""
