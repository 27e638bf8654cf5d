"""Queries that evaluate the deployed model against the labelled messages."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from luresift.functions.metrics import CONFUSION_CELLS
from luresift.jobs import dashboard
from luresift.model.inspection import get_top_features
from luresift.operators import evaluation
from luresift.plans.inputs import load_scored_labelled
from luresift.runtime import new_work_dir
from luresift.sources.tables import LABELLED, MODEL_TERMS


def corpus_model_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the dashboard job: report corpus sizes, model metrics and top features."""
    output_dir = new_work_dir(spark, "dashboard")
    return dashboard.build(
        spark, LABELLED.under(data_dir), MODEL_TERMS.under(data_dir), output_dir
    )


def top_model_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the model's top twelve features for each of the scam and legitimate classes."""
    return get_top_features(MODEL_TERMS.load(spark, data_dir))


def classification_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute precision, recall, F1 and support per class, with averages and accuracy."""
    return evaluation.class_report(load_scored_labelled(spark, data_dir))


def metrics_by_language(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the confusion matrix and metrics per language to reveal performance gaps between languages."""
    metrics_df = evaluation.measure(
        load_scored_labelled(spark, data_dir).fillna({"language": "unknown"}),
        "language",
    )
    return metrics_df.select(
        "language", *CONFUSION_CELLS, "accuracy", "scam_precision", "scam_recall", "f1"
    )


def misclassified_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every false positive and false negative, with the red flags it triggers."""
    misclassified_df = evaluation.get_misclassified_rows(
        load_scored_labelled(spark, data_dir)
    )
    return misclassified_df.select(
        "msg_id", "error_kind", "scam_prob", "language", "text", "flags"
    )


def threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare false positives and false negatives at every decision threshold from 0% to 100%."""
    sweep_df = evaluation.sweep_thresholds(load_scored_labelled(spark, data_dir))
    return sweep_df.select(
        "threshold_pct", *CONFUSION_CELLS, "scam_precision", "scam_recall", "f1"
    )


def rules_versus_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the false negatives each red flag rule would catch and the false positives it would add."""
    return evaluation.compare_flags_to_model(load_scored_labelled(spark, data_dir))
