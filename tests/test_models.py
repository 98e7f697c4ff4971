"""The sentence classifier beats the majority label on held-out sentences."""

from __future__ import annotations

from quotelink.plans import models
from quotelink.session import fresh_dir


def test_classifier_beats_majority(spark, sf001):
    path = fresh_dir(spark, "model-test")
    _, predicted = models.fit_sentence_model(spark, sf001, path)
    report = spark.read.json(f"{path}/report").first()
    assert report.accuracy >= report.majority_accuracy + 0.05
    assert report.mae < report.majority_mae
    assert predicted.where("predicted < 0 OR predicted > 4").count() == 0
