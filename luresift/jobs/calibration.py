"""Calibration jobs: train a model with calibrated probabilities and score messages with it."""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from luresift.functions.verdict import risk_band
from luresift.jobs.reporting import log_table
from luresift.model.calibration import (
    CALIBRATED,
    RAW,
    compute_brier_scores,
    fit_calibration,
    reliability,
)
from luresift.model.stages import (
    ScamModel,
    TextCleaner,
    load_pipeline,
    publish_pipeline,
)
from luresift.model.training import DEFAULT_C, fit_models
from luresift.model.validation import folded_documents, held_out_scores, leaving_one_out
from luresift.operators.messages import transform_distinct_messages
from luresift.operators.reviews import get_latest_decisions
from luresift.runtime import materialize
from luresift.sources.corpus_csv import read_corpus
from luresift.sources.tables import INBOX, REVIEWS
from luresift.sources.versions import publish


def calibrate(
    spark: SparkSession, corpus: str, model: str, output: str, c: float = DEFAULT_C
) -> DataFrame:
    """Fit the classifier on all labelled rows and calibrate it on their out-of-fold scores.

    Saves a single Spark ML pipeline that scores raw text to ``model``. Writes ``out_of_fold`` under ``output``
    and returns it: each labelled row's out-of-fold score, before and after calibration.
    """
    documents = folded_documents(
        read_corpus(spark, corpus).select("msg_id", "text", "label")
    )
    classifier, *fold_models = fit_models(documents, [lit(True), *leaving_one_out()], c)
    oof_scores = materialize(
        held_out_scores(documents, fold_models).select(
            "msg_id", "label", col("scam_prob").alias(RAW)
        )
    )
    calibrator = fit_calibration(oof_scores)
    stages = [TextCleaner(), ScamModel(classifier, c=c, probabilityCol=RAW), calibrator]
    publish_pipeline(spark, PipelineModel(stages), model)
    return publish(
        _with_risk_band(calibrator.transform(oof_scores)), f"{output}/out_of_fold"
    )


def score(
    spark: SparkSession, inbox: str, reviews: str, model: str, output: str
) -> DataFrame:
    """Assign each readable message a calibrated probability and risk band, and evaluate against the reviews.

    Writes under ``output``: ``scores`` (returned), with the review label where available; ``brier``, the Brier
    score before and after calibration; and ``reliability``. Reviews do not affect the probabilities.
    """
    scored = transform_distinct_messages(
        INBOX.read(spark, inbox).select("sms_id", "text"),
        load_pipeline(spark, model).transform,
    )
    with_reviews = scored.join(
        get_latest_decisions(REVIEWS.read(spark, reviews)), "sms_id", "left"
    )
    scores = publish(
        _with_risk_band(with_reviews.select("sms_id", "review.label", RAW, CALIBRATED)),
        f"{output}/scores",
    )
    log_table(
        "Brier score on reviewed messages",
        publish(compute_brier_scores(scores), f"{output}/brier"),
    )
    publish(reliability(scores), f"{output}/reliability")
    return scores


def _with_risk_band(scored: DataFrame) -> DataFrame:
    return scored.withColumn("risk_band", risk_band(col(CALIBRATED)))
