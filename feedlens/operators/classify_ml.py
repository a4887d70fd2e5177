"""The classifier as a ``pyspark.ml`` pipeline over hashed term features.

Terms (already normalised, as arrays) are hashed into ``2^20`` buckets by
``HashingTF``, weighted by ``IDF`` and fed to multinomial ``NaiveBayes`` with
smoothing 1, which is the same model as :mod:`feedlens.operators.classify`
except that colliding terms share a bucket.  It avoids the exact-term
vocabulary joins and keeps vectors sparse end to end; the fitted model is a
dense ``classes × 2^20`` matrix held by the driver and broadcast to tasks.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import IDF, HashingTF
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedlens.operators.classify import FEATURE_WIDTH, SMOOTHING


def hashed_pipeline(width: int = FEATURE_WIDTH, smoothing: float = SMOOTHING) -> Pipeline:
    """``terms -> tf -> features -> prediction`` with multinomial Naive Bayes."""
    return Pipeline(stages=[
        HashingTF(inputCol="terms", outputCol="tf", numFeatures=width),
        IDF(inputCol="tf", outputCol="features"),
        NaiveBayes(featuresCol="features", labelCol="label_id", smoothing=smoothing,
                   modelType="multinomial"),
    ])


def bucket_counts(docs: DataFrame, key: str = "path", width: int = FEATURE_WIDTH) -> DataFrame:
    """``key, term, tf`` of documents with a ``terms`` column, where a term is a bucket's number.

    The rows fit :mod:`feedlens.operators.classify`, whose model needs no matrix on the driver.
    """
    hashed = HashingTF(inputCol="terms", outputCol="tf", numFeatures=width).transform(docs.select(key, "terms"))
    vector = hashed.select(key, F.unwrap_udt("tf").alias("v"))
    cells = vector.select(key, F.inline(F.arrays_zip(F.col("v.indices").alias("i"), F.col("v.values").alias("n"))))
    return cells.toDF(key, "term", "tf").withColumn("term", F.col("term").cast("string"))


def fit_hashed(train: DataFrame, width: int = FEATURE_WIDTH) -> PipelineModel:
    """Fit on ``(terms array<string>, label_id int)`` rows."""
    return hashed_pipeline(width).fit(train.select("terms", F.col("label_id").cast("double")))


def predict_hashed(model: PipelineModel, docs: DataFrame, key: str = "path") -> DataFrame:
    """``key, label_id`` for documents with a ``terms`` column."""
    scored = model.transform(docs.select(key, "terms"))
    return scored.select(key, F.col("prediction").cast("int").alias("label_id"))
