"""Jobs to train a model and to check that a saved model reproduces its reported metrics."""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from luresift.jobs.reporting import log_table
from luresift.model.scoring import Model, load_model
from luresift.model.training import DEFAULT_C, fit_models
from luresift.model.validation import fold_measures, held_out_scores, leaving_one_out
from luresift.model.vocabulary import prepare_documents
from luresift.operators.evaluation import class_report, measure
from luresift.operators.splits import (
    FOLDS,
    SEED,
    TEST,
    TRAIN,
    class_sizes,
    require_min_class_size,
    with_fold,
    with_holdout_split,
)
from luresift.runtime import run_concurrently, repartition_if_small
from luresift.sources.corpus_csv import read_corpus
from luresift.sources.versions import publish

_log = logging.getLogger(__name__)


@dataclass(frozen=True)
class Training:
    """Training results: the saved model, predictions for all labelled rows, test metrics and the input corpus."""

    model: Model
    predictions: DataFrame
    test_measures: DataFrame
    corpus: DataFrame


def train(
    spark: SparkSession,
    corpus: str,
    model: str,
    reports: str | None = None,
    c: float = DEFAULT_C,
    seed: int = SEED,
    cross_validation: bool = True,
) -> Training:
    """Train, save and evaluate a model using a stratified 80/20 train/test split.

    Writes ``predictions``, ``test_measures``, ``class_report`` and ``cross_validation`` under
    ``reports``, which defaults to ``<model>_reports``. Cross-validation uses all rows and does not
    affect the saved model.
    """
    reports = reports or f"{model.rstrip('/')}_reports"
    corpus_df = read_corpus(spark, corpus)
    labelled_df = corpus_df.select("msg_id", "text", "label")
    class_counts = class_sizes(labelled_df)
    require_min_class_size(class_counts, at_least=1)
    _log.info(
        "Loaded %d rows: %d scam, %d legitimate.",
        sum(class_counts.values()),
        class_counts[1],
        class_counts[0],
    )

    split_df = with_fold(with_holdout_split(labelled_df, seed=seed))
    train_filters = [col("split") == TRAIN]
    if cross_validation and min(class_counts.values()) >= FOLDS:
        train_filters += leaving_one_out()
    elif cross_validation:
        _log.warning("Cross-validation skipped: it needs %d rows of each class.", FOLDS)
    documents_df = prepare_documents(split_df)
    fitted_model, *fold_models = fit_models(documents_df, train_filters, c)

    def save_and_evaluate() -> Training:
        fitted_model.save(model)
        scored_df = fitted_model.score(documents_df).select(
            "msg_id", "label", "split", "fold", "scam_prob", "pred"
        )
        predictions_df = publish(scored_df, f"{reports}/predictions")
        test_df = predictions_df.filter(col("split") == TEST)
        test_metrics_df = publish(measure(test_df), f"{reports}/test_measures")
        log_table("Confusion matrix and accuracy on the test rows", test_metrics_df)
        log_table(
            "Report per class",
            publish(class_report(test_df), f"{reports}/class_report"),
        )
        return Training(fitted_model, predictions_df, test_metrics_df, corpus_df)

    def evaluate_folds() -> None:
        metrics_df = publish(
            fold_measures(held_out_scores(documents_df, fold_models)),
            f"{reports}/cross_validation",
        )
        log_table(
            "Cross-validated F1",
            metrics_df.select("fold", "f1", "mean_f1", "std_f1").orderBy("fold"),
        )

    return run_concurrently(
        spark,
        [save_and_evaluate, evaluate_folds] if fold_models else [save_and_evaluate],
    )[0]


def recheck(
    spark: SparkSession, corpus: str, model: str, seed: int = SEED
) -> DataFrame:
    """Evaluate a saved model on its test split, recreated from ``corpus`` and ``seed``."""
    saved_model = load_model(spark, model)
    test_df = with_holdout_split(read_corpus(spark, corpus), seed=seed).filter(
        col("split") == TEST
    )
    return measure(saved_model.score(repartition_if_small(test_df, "msg_id")))
