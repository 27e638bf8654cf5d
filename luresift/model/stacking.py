"""Gradient-boosted trees stacked on the logistic regression score and the red flags."""

from __future__ import annotations

import logging

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, array_prepend, col

from luresift.functions.red_flags import RED_FLAGS
from luresift.functions.verdict import prediction
from luresift.model.training import fit_models
from luresift.model.validation import folded_documents, held_out_scores, leaving_one_out
from luresift.operators.evaluation import measure
from luresift.operators.splits import FOLDS, SEED
from luresift.runtime import materialize

_log = logging.getLogger(__name__)


def _with_tree_features(scored: DataFrame) -> DataFrame:
    return scored.withColumn(
        "features", array_to_vector(array_prepend("flag_values", col("scam_prob")))
    )


def stack(labelled: DataFrame) -> DataFrame:
    """Train on all folds but the last, and return that fold with ``base_prob``, ``stacked_prob`` and ``pred``.

    The trees are trained on out-of-fold probabilities. In-sample scores are overly optimistic
    and would cause the trees to ignore the flags.
    """
    flag_values = array(
        *(flag.raised(col("text")).cast("double") for flag in RED_FLAGS)
    )
    documents = folded_documents(labelled, flag_values=flag_values)
    held_out = documents.filter(col("fold") == FOLDS)
    base_model, *fold_models = fit_models(
        documents, [col("fold") < FOLDS, *leaving_one_out(FOLDS - 1)]
    )
    oof_scores = held_out_scores(documents, fold_models)
    # Split candidates are sampled by row position, so a fixed row order makes training reproducible.
    meta_features = _with_tree_features(oof_scores).select(
        "msg_id", "label", "features"
    )
    training_data = materialize(
        meta_features.repartition("msg_id").sortWithinPartitions("msg_id")
    )
    gbt = GBTClassifier(
        maxIter=10,
        stepSize=0.3,
        maxDepth=3,
        maxBins=256,
        minInstancesPerNode=5,
        seed=SEED,
    )
    stacked_prob = vector_to_array(col("probability"))[1]
    predictions = materialize(
        gbt.fit(training_data)
        .transform(_with_tree_features(base_model.score(held_out)))
        .select(
            "msg_id",
            "label",
            col("scam_prob").alias("base_prob"),
            stacked_prob.alias("stacked_prob"),
            prediction(stacked_prob).alias("pred"),
        )
    )
    _log_metrics(predictions)
    return predictions


def _log_metrics(predictions: DataFrame) -> None:
    unpivoted = predictions.unpivot(
        "label", ["base_prob", "stacked_prob"], "model", "scam_prob"
    )
    for row in sorted(
        measure(
            unpivoted.withColumn("pred", prediction(col("scam_prob"))), "model"
        ).collect()
    ):
        model_name = row.model.removesuffix("_prob")
        _log.info(
            "The %s model misses %d scams and raises %d false alarms.",
            model_name,
            row.fn,
            row.fp,
        )
