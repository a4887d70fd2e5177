"""TF-IDF features and multinomial Naive Bayes as DataFrame aggregations.

With ``N`` training documents (``N_c`` in class ``c``), ``C`` classes, feature
width ``V`` and smoothing ``λ``:

    idf(t)     = ln((N + 1) / (df(t) + 1))          w(d,t) = tf(d,t) · idf(t)
    prior(c)   = ln((N_c + λ) / (N + C·λ))
    θ(c,t)     = ln((S(c,t) + λ) / (Σ_t S(c,t) + V·λ)),   S(c,t) = Σ_{d∈c} w(d,t)
    score(d,c) = prior(c) + Σ_t w(d,t) · θ(c,t)

Terms are kept exact (a vocabulary of strings) while ``V`` defaults to the
2^20 feature width of hashed term frequencies, so the smoothing mass equals
that of a hashed model.  Fitting is a handful of grouped sums; the model is a
table ``(label_id, label, term, prior, theta)`` with one extra row per class
whose null term carries θ of a term the class never saw.

Scoring turns the terms that any class has seen into one row each, with θ of
every class as columns, so a document's scores for all classes come from one
join and one grouped sum.  A term no class has seen takes the class's θ of absent
terms.  Classes are columns, so their number is expected to stay in the hundreds.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Row, Window
from pyspark.sql import functions as F

from feedlens.operators.text import sized_broadcast
from feedlens.session import materialize

FEATURE_WIDTH = 1 << 20
SMOOTHING = 1.0


def label_dictionary(train_docs: DataFrame) -> DataFrame:
    """``label, label_id, n_docs``: ids 0..C-1 in code-point order of the label."""
    counts = train_docs.groupBy("label").agg(F.count(F.lit(1)).alias("n_docs"))
    # One row per class: the ordering window sees only C rows.
    return counts.select("label", (F.row_number().over(Window.orderBy("label")) - 1)
                         .cast("int").alias("label_id"), "n_docs")


def encode_labels(docs: DataFrame, dictionary: DataFrame) -> DataFrame:
    """Attach ``label_id`` by label; a label missing from the dictionary fails the job."""
    ids = sized_broadcast(dictionary.select("label", "label_id"))
    joined = docs.join(ids, "label", "left")
    checked = F.when(F.col("label_id").isNull(),
                     F.raise_error(F.concat(F.lit("unknown label: "), F.col("label"))).cast("int")
                     ).otherwise(F.col("label_id"))
    return joined.withColumn("label_id", checked)


def decode_labels(predictions: DataFrame, dictionary: DataFrame) -> DataFrame:
    """Attach the label name of each predicted ``label_id``."""
    names = sized_broadcast(dictionary.select("label_id", "label"))
    return predictions.join(names, "label_id")


def term_counts(terms: DataFrame, key: str = "path") -> DataFrame:
    """``key, term, tf``: occurrences of each distinct term per document."""
    return terms.groupBy(key, "term").agg(F.count(F.lit(1)).alias("tf"))


def idf_table(tf: DataFrame, n_docs: int, key: str = "path") -> DataFrame:
    """``term, df, idf`` with ``idf = ln((N + 1) / (df + 1))``."""
    df = tf.groupBy("term").agg(F.count(F.lit(1)).alias("df"))
    return df.withColumn("idf", F.log(F.lit(float(n_docs + 1)) / (F.col("df") + 1)))


def weigh(tf: DataFrame, idf: DataFrame, n_docs: int) -> DataFrame:
    """Add ``weight = tf · idf``; a term without document frequency gets ``ln(N + 1)``."""
    unseen = math.log(n_docs + 1)
    return (tf.join(idf.select("term", "idf"), "term", "left")
            .withColumn("weight", F.col("tf") * F.coalesce("idf", F.lit(unseen)))
            .drop("idf"))


def l2_normalize(weights: DataFrame, key: str = "path") -> DataFrame:
    """Scale each document's weights to unit length; an all-zero document stays zero."""
    norm = F.sqrt(F.sum(F.col("weight") * F.col("weight")).over(Window.partitionBy(key)))
    return weights.withColumn("weight", F.when(norm > 0, F.col("weight") / norm).otherwise(0.0))


def fit_naive_bayes(weights: DataFrame, labels: DataFrame, dictionary: DataFrame,
                    n_docs: int, vocab_size: int = FEATURE_WIDTH,
                    smoothing: float = SMOOTHING, dense: bool = True) -> DataFrame:
    """Fit the model table from ``weights (path, term, weight)``.

    ``labels`` maps ``path`` to ``label_id``; ``dictionary`` holds every
    class with its document count (documents without terms included).  Unless
    ``dense``, a class has rows only for the terms it has seen, which is all
    that scoring needs.
    """
    classes = dictionary.select("label_id", "label", "n_docs")
    n_classes = classes.count()
    # Stored, as the size check below and the model would each add up all documents again.
    s = materialize(weights.join(labels.select("path", "label_id"), "path")
                    .groupBy("label_id", "term").agg(F.sum("weight").alias("s")), "class-sums")
    class_mass = s.groupBy("label_id").agg(F.sum("s").alias("mass"))
    per_class = (classes.join(class_mass, "label_id", "left")
                 .select("label_id", "label",
                         F.log((F.col("n_docs") + smoothing) /
                               F.lit(n_docs + n_classes * smoothing)).alias("prior"),
                         (F.coalesce("mass", F.lit(0.0)) + vocab_size * smoothing).alias("denom")))
    seen = s
    if dense:
        ids = [r.label_id for r in classes.select("label_id").collect()]
        vocab = weights.select("term").distinct()
        grid = vocab.select("term", F.explode(F.array(*[F.lit(i) for i in ids])).alias("label_id"))
        seen = grid.join(s, ["label_id", "term"], "left")
    rows = (seen.join(sized_broadcast(per_class), "label_id")
            .select("label_id", "label", "term", "prior",
                    F.log((F.coalesce("s", F.lit(0.0)) + smoothing) / F.col("denom")).alias("theta")))
    absent = per_class.select("label_id", "label", F.lit(None).cast("string").alias("term"), "prior",
                              F.log(F.lit(smoothing) / F.col("denom")).alias("theta"))
    return rows.unionByName(absent)


def class_constants(model: DataFrame) -> list[Row]:
    """Each class's ``label_id, label, prior`` and ``theta`` of absent terms, by id."""
    return (model.filter(F.col("term").isNull()).select("label_id", "label", "prior", "theta")
            .orderBy("label_id").collect())


def class_sums(weights: DataFrame, model: DataFrame, classes: list[Row], key: str = "path") -> DataFrame:
    """``key, s0, s1, ...``: for each class of ``classes`` the sum of ``weight · θ``."""
    thetas = (model.filter(F.col("term").isNotNull()).groupBy("term")
              .agg(*[F.max(F.when(F.col("label_id") == c.label_id, F.col("theta"))).alias(f"t{i}")
                     for i, c in enumerate(classes)]))
    return (weights.join(thetas, "term", "left").groupBy(key)
            .agg(*[F.sum(F.col("weight") * F.coalesce(f"t{i}", F.lit(c.theta))).alias(f"s{i}")
                   for i, c in enumerate(classes)]))


def best_class(sums: DataFrame, classes: list[Row], key: str = "path") -> DataFrame:
    """``key, label_id, label, score`` from :func:`class_sums`; ties go to the lowest id.

    Null sums (no terms) leave the prior alone.
    """
    scores = [F.struct((F.lit(c.prior) + F.coalesce(f"s{i}", F.lit(0.0))).alias("score"),
                       F.lit(-c.label_id).alias("neg_id"), F.lit(c.label_id).alias("label_id"),
                       F.lit(c.label).alias("label")) for i, c in enumerate(classes)]
    best = sums.select(key, F.array_max(F.array(*scores)).alias("b"))
    return best.select(key, "b.label_id", "b.label", "b.score")


def score_documents(weights: DataFrame, docs: DataFrame, model: DataFrame, key: str = "path") -> DataFrame:
    """Best class per document: ``key, label_id, label, score``.

    ``weights`` holds ``(key, term, weight)``; ``docs`` every document key,
    so documents without terms are scored by their prior alone.
    """
    classes = class_constants(model)
    return best_class(docs.select(key).join(class_sums(weights, model, classes, key), key, "left"), classes, key)
