"""Queries that fit models. With too few rows of a class they log why and return no rows."""

from __future__ import annotations

import logging
from collections.abc import Callable
from functools import wraps

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from luresift.errors import TooFewExamplesError
from luresift.jobs import (
    calibration,
    chain,
    families,
    promotion,
    reviews,
    risk,
    selection,
    training,
)
from luresift.model import alternatives, stacking, validation
from luresift.model.training import fit_model
from luresift.model.vocabulary import prepare_documents
from luresift.operators.corpus import merge_sources
from luresift.operators.feeds import feed_records
from luresift.plans.inputs import load_deployed_model
from luresift.runtime import new_work_dir, create_local_df
from luresift.sources.corpus_csv import write_csv
from luresift.sources.tables import (
    FEED_FILES,
    FEED_SOURCES,
    INBOX,
    LABELLED,
    MODEL_TERMS,
    REGISTRY,
    REVIEWS,
)

_log = logging.getLogger(__name__)

_Query = Callable[[SparkSession, str], DataFrame]

_CELLS = "tn BIGINT, fp BIGINT, fn BIGINT, tp BIGINT"
_TEST_COUNTS = f"n_test BIGINT, n_scam BIGINT, {_CELLS}"


def _with_output_schema(schema: str) -> Callable[[_Query], _Query]:
    """Give a query exactly these columns, also when there is too little to train on."""

    def decorate(query: _Query) -> _Query:
        @wraps(query)
        def run(spark: SparkSession, data_dir: str) -> DataFrame:
            try:
                return query(spark, data_dir).select(StructType.fromDDL(schema).names)
            except TooFewExamplesError as shortage:
                _log.warning("%s has no result. %s", query.__name__, shortage)
                return create_local_df(spark, [], schema)

        return run

    return decorate


def _load_documents_with_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    return validation.folded_documents(LABELLED.load(spark, data_dir))


@_with_output_schema(
    "msg_id BIGINT, label INT, split STRING, scam_prob DOUBLE, pred INT"
)
def train_scam_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the training job: every labelled message's side of the split and its score by the new model."""
    return training.train(
        spark, LABELLED.under(data_dir), new_work_dir(spark, "model")
    ).predictions


@_with_output_schema(
    "row_index BIGINT, text STRING, label INT, language STRING, split STRING, fold INT, scam_prob DOUBLE, pred INT"
)
def train_from_corpus_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the labelled messages as CSV without ids, and run the training job on those files alone."""
    output = new_work_dir(spark, "exchange")
    write_csv(
        LABELLED.load(spark, data_dir).orderBy("msg_id").drop("msg_id"), f"{output}/csv"
    )
    trained = training.train(spark, f"{output}/csv", f"{output}/model")
    # Both sides have a row per record, so neither may be broadcast, however well the scores compress.
    scored = trained.corpus.drop("label").join(
        trained.predictions.hint("merge"), "msg_id"
    )
    return scored.withColumnRenamed("msg_id", "row_index")


@_with_output_schema(f"model_name STRING, {_TEST_COUNTS}, f1 DOUBLE, is_chosen BOOLEAN")
def validate_and_promote_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the promotion job: a new model and the deployed one on reviewed messages, and which is published."""
    inputs = (
        table.under(data_dir) for table in (LABELLED, INBOX, REVIEWS, MODEL_TERMS)
    )
    return promotion.promote(spark, *inputs, new_work_dir(spark, "promotion"))


@_with_output_schema("block STRING, term STRING, idf DOUBLE, coef DOUBLE")
def fit_logistic_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """The terms and coefficients of a model fitted on all labelled messages, as saved."""
    return fit_model(prepare_documents(LABELLED.load(spark, data_dir))).save(
        new_work_dir(spark, "model")
    )


@_with_output_schema(
    f"stage STRING, n_total BIGINT, n_test BIGINT, {_CELLS}, accuracy DOUBLE, scam_precision DOUBLE, "
    "scam_recall DOUBLE"
)
def holdout_recheck(spark: SparkSession, data_dir: str) -> DataFrame:
    """The test measures reported at training, next to those that a later run gets from the saved model."""
    corpus = LABELLED.under(data_dir)
    model = new_work_dir(spark, "model")
    trained = training.train(spark, corpus, model, cross_validation=False)
    reported = trained.test_measures.withColumn("stage", lit("training"))
    repeated = training.recheck(spark, corpus, model).withColumn(
        "stage", lit("recheck")
    )
    return reported.unionByName(repeated).withColumn(
        "n_total", lit(trained.predictions.count()).cast("long")
    )


@_with_output_schema(
    "sms_id BIGINT, scam_prob DOUBLE, pred INT, sender_verdict STRING, verdict STRING"
)
def build_train_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the whole chain: build the corpus, train on it, and judge the inbox with the new model."""
    inputs = (
        table.under(data_dir) for table in (LABELLED, FEED_FILES, FEED_SOURCES, INBOX)
    )
    return chain.run(
        spark, *inputs, new_work_dir(spark, "chain"), REGISTRY.under(data_dir)
    )


@_with_output_schema("sms_id BIGINT, old_prob DOUBLE, new_prob DOUBLE, shift STRING")
def retrain_with_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each message's score before and after retraining on the corpus grown by human reviews."""
    output = new_work_dir(spark, "retraining")
    inbox = INBOX.under(data_dir)
    reviews.merge(
        spark, LABELLED.under(data_dir), REVIEWS.under(data_dir), inbox, output
    )
    return reviews.retrain(
        spark, f"{output}/corpus", inbox, MODEL_TERMS.under(data_dir), f"{output}/model"
    )


@_with_output_schema(
    f"fold INT, {_TEST_COUNTS}, f1 DOUBLE, mean_f1 DOUBLE, std_f1 DOUBLE"
)
def cross_validate_f1(spark: SparkSession, data_dir: str) -> DataFrame:
    """Five-fold cross-validation of the logistic model."""
    return validation.cross_validate(_load_documents_with_folds(spark, data_dir))


@_with_output_schema(
    "trial INT, c_value DOUBLE, n_rows BIGINT, mean_f1 DOUBLE, std_f1 DOUBLE, is_best BOOLEAN"
)
def tune_regularization(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-validated F1 for three strengths of regularisation, with the best one marked."""
    return validation.tune(_load_documents_with_folds(spark, data_dir))


@_with_output_schema(
    f"feature_set STRING, language STRING, n_test BIGINT, {_CELLS}, f1 DOUBLE"
)
def feature_block_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """What word features, character features and both together achieve in each language."""
    return validation.compare_blocks(_load_documents_with_folds(spark, data_dir))


@_with_output_schema(f"classifier STRING, fold INT, {_TEST_COUNTS}, f1 DOUBLE")
def compare_classifiers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Logistic regression, naive Bayes, a linear SVM, a random forest and a neural network, fold by fold."""
    return alternatives.compare_classifiers(_load_documents_with_folds(spark, data_dir))


@_with_output_schema(
    "msg_id BIGINT, label INT, base_prob DOUBLE, stacked_prob DOUBLE, pred INT"
)
def stacked_boosted_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """The last fold scored by the logistic model alone and by boosted trees that also see the red flags."""
    return stacking.stack(LABELLED.load(spark, data_dir))


@_with_output_schema(f"source STRING, {_TEST_COUNTS}, accuracy DOUBLE, f1 DOUBLE")
def cross_source_evaluation(spark: SparkSession, data_dir: str) -> DataFrame:
    """How well a model fitted on the hand-labelled texts does on each outside source."""
    records = feed_records(
        FEED_FILES.load(spark, data_dir), FEED_SOURCES.load(spark, data_dir)
    )
    return validation.transfer_to_sources(
        merge_sources(LABELLED.load(spark, data_dir), records)
    )


@_with_output_schema(
    "origin STRING, row_id BIGINT, label INT, raw_prob DOUBLE, calibrated_prob DOUBLE, risk_band STRING"
)
def calibrate_and_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the calibration jobs: the raw and the calibrated probability of every labelled row and inbox message."""
    output = new_work_dir(spark, "calibration")
    labelled = calibration.calibrate(
        spark, LABELLED.under(data_dir), f"{output}/model", output
    )
    inbox = calibration.score(
        spark, INBOX.under(data_dir), REVIEWS.under(data_dir), f"{output}/model", output
    )
    both = labelled.withColumn("origin", lit("labelled")).union(
        inbox.withColumn("origin", lit("inbox"))
    )
    return both.withColumnRenamed("msg_id", "row_id")


@_with_output_schema(
    "language STRING, model_name STRING, metric STRING, n_rows BIGINT, cells ARRAY<BIGINT>, estimate DOUBLE, "
    "ci_low DOUBLE, ci_high DOUBLE"
)
def metric_confidence_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """95% intervals for each language's measures under the deployed model and a new one, and for their gap."""
    return validation.intervals_against(
        _load_documents_with_folds(spark, data_dir),
        load_deployed_model(spark, data_dir),
    )


@_with_output_schema(selection.TRIALS_SCHEMA)
def tune_vocabulary_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the selection job: the cross-validated F1 of a small and a full vocabulary, by a Spark ML pipeline."""
    output = new_work_dir(spark, "selection")
    return selection.select_model(
        spark, LABELLED.under(data_dir), f"{output}/model", output
    )


@_with_output_schema(f"split_kind STRING, test_rows STRING, {_TEST_COUNTS}, f1 DOUBLE")
def family_split_evaluation(spark: SparkSession, data_dir: str) -> DataFrame:
    """The test measures with and without relatives in training, and under a split that keeps families whole."""
    return families.measure_leakage(
        spark, LABELLED.under(data_dir), new_work_dir(spark, "families")
    )


@_with_output_schema(
    "arrival_day DATE, n_messages BIGINT, mean_prob DOUBLE, scam_share DOUBLE, std_error DOUBLE"
)
def daily_scam_prevalence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the prevalence job: each day's share of scams, freed of the corpus's own mix of classes."""
    inputs = (table.under(data_dir) for table in (INBOX, LABELLED, MODEL_TERMS))
    return risk.estimate_prevalence(spark, *inputs, new_work_dir(spark, "prevalence"))
