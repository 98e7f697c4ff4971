"""Learned sentiment: a sentence classifier, post roll-ups and word-list proposals."""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quotelink.operators import classify
from quotelink.operators.sentiment import longest_sentence_sentiment
from quotelink.plans import inputs
from quotelink.plans.sentiment import word_polarity_from_labels
from quotelink.session import fresh_dir

KEYS = ["post_id", "idx"]


def held_out(sentences: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Training rows (post_id % 5 != 0) and held-out rows (post_id % 5 == 0)."""
    return sentences.where(F.col("post_id") % 5 != 0), sentences.where(F.col("post_id") % 5 == 0)


def fit_sentence_model(spark: SparkSession, data_dir: str, model_path: str) -> tuple[PipelineModel, DataFrame]:
    """Train on the training split, save the model and its held-out report below ``model_path``."""
    sentences = inputs.sentences(spark, data_dir)
    train, test = held_out(sentences)
    model = classify.train_sentence_model(train, f"{model_path}/model")
    predicted = classify.predict_sentences(model, test, KEYS)
    classify.evaluate(predicted, test, train, KEYS).write.json(f"{model_path}/report")
    return model, predicted


def sentence_sentiment_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted labels of the held-out sentences (the report lies beside the model)."""
    _, predicted = fit_sentence_model(spark, data_dir, fresh_dir(spark, "sentence_model"))
    return predicted


def predicted_post_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label every sentence with the trained classifier, then roll posts up by their
    longest sentence: ``post_id``, ``sentiment`` (label / 4)."""
    path = fresh_dir(spark, "sentence_model")
    fit_sentence_model(spark, data_dir, path)
    model = PipelineModel.load(f"{path}/model")
    sentences = inputs.sentences(spark, data_dir)
    predicted = classify.predict_sentences(model, sentences, KEYS)
    labelled = sentences.select(*KEYS, "text").join(predicted, KEYS).withColumnRenamed("predicted", "label")
    return longest_sentence_sentiment(labelled)


def lexicon_expansion(spark: SparkSession, data_dir: str, min_polarity: float = 0.5) -> DataFrame:
    """Words the labelled sentences mark as clearly positive or negative that neither
    word list holds yet: ``word``, proposed ``list``, ``polarity`` and ``occurrences``."""
    polarity = word_polarity_from_labels(spark, data_dir)
    known = inputs.lexicon(spark, data_dir).select(F.lower("word").alias("word")).distinct()
    strong = polarity.where(F.abs("polarity") >= min_polarity).join(known, "word", "left_anti")
    return strong.select(
        "word",
        F.when(F.col("polarity") > 0, "positive").otherwise("negative").alias("list"),
        "polarity",
        (F.col("pos_count") + F.col("neg_count")).alias("occurrences"),
    )
