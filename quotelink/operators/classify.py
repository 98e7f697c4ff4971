"""Sentence sentiment classifier learned from the labelled sentences.

A Spark ML pipeline: lower-cased word tokens, binary word-presence vectors (hashed,
so that no vocabulary is gathered or cut short), and a multinomial logistic regression over
the five classes 0..4. Training and scoring are distributed; the fitted pipeline
is saved so later runs score without retraining.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF, RegexTokenizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Word separators for the classifier's tokens (white space and sentence punctuation).
TOKEN_SEPARATORS = r"[\s,.;:!?]+"

HASHED_WORDS = 1 << 18


def sentence_pipeline(reg_param: float = 0.1) -> Pipeline:
    return Pipeline(
        stages=[
            RegexTokenizer(inputCol="text", outputCol="words", pattern=TOKEN_SEPARATORS, toLowercase=True),
            HashingTF(inputCol="words", outputCol="features", numFeatures=HASHED_WORDS, binary=True),
            LogisticRegression(
                featuresCol="features", labelCol="label_d", maxIter=200, regParam=reg_param, family="multinomial"
            ),
        ]
    )


def train_sentence_model(train: DataFrame, model_path: str | None = None) -> PipelineModel:
    """Fit on rows with text and label; save to ``model_path`` when given."""
    rows = train.where(F.col("text").isNotNull() & F.col("label").isNotNull()).withColumn(
        "label_d", F.col("label").cast("double")
    )
    model = sentence_pipeline().fit(rows)
    if model_path:
        model.write().save(model_path)
    return model


def predict_sentences(model: PipelineModel, rows: DataFrame, keys: list[str]) -> DataFrame:
    """``keys`` and ``predicted`` (0..4) for every row with non-NULL text."""
    scored = model.transform(rows.where(F.col("text").isNotNull()))
    return scored.select(*keys, F.col("prediction").cast("int").alias("predicted"))


def evaluate(predicted: DataFrame, labelled: DataFrame, train: DataFrame, keys: list[str]) -> DataFrame:
    """Held-out accuracy and mean absolute error, beside those of the majority label."""
    majority = (
        train.where(F.col("label").isNotNull() & F.col("text").isNotNull())
        .groupBy("label")
        .agg(F.count("*").alias("n"))
        .orderBy(F.desc("n"), "label")
        .limit(1)
        .select(F.col("label").alias("majority"))
    )
    joined = predicted.join(labelled.where(F.col("label").isNotNull()).select(*keys, "label"), keys)
    return joined.join(F.broadcast(majority), how="left").agg(
        F.count("*").alias("rows"),
        F.avg((F.col("predicted") == F.col("label")).cast("double")).alias("accuracy"),
        F.avg(F.abs(F.col("predicted") - F.col("label"))).alias("mae"),
        F.avg((F.col("majority") == F.col("label")).cast("double")).alias("majority_accuracy"),
        F.avg(F.abs(F.col("majority") - F.col("label"))).alias("majority_mae"),
    )
