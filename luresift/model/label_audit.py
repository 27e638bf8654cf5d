"""Detect mislabelled messages.

Each label is checked against two signals that are independent of it: the labels of the other members of its
template family, and an out-of-fold prediction. Using the model alone would feed its errors back into the corpus, so
a row is relabelled only if both disagree with its label, and flagged for manual review if just one strongly does.

The confidence threshold for a class is its mean predicted probability over the rows with that label (Northcutt,
Jiang and Chuang, "Confident learning", 2021), which needs no calibration and adapts to the level of label noise.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, avg, coalesce, col, count, count_if, get, when

from luresift.functions.common import lookup_by_key
from luresift.functions.metrics import is_significant_lead
from luresift.functions.verdict import CLASS_NAMES
from luresift.model.training import DEFAULT_C, fit_models
from luresift.model.validation import folded_documents, held_out_scores, leaving_one_out
from luresift.operators.families import with_family_id
from luresift.operators.joins import lookup_join
from luresift.runtime import run_concurrently, materialize

KEEP = "keep"
REVIEW = "review"
RELABEL = "relabel"


def build_label_evidence(labelled: DataFrame, c: float = DEFAULT_C) -> DataFrame:
    """Return the rows labelled 0 or 1, replacing their text with ``family`` and the out-of-fold ``scam_prob``."""
    documents = folded_documents(labelled)

    def score_out_of_fold() -> DataFrame:
        scored = held_out_scores(documents, fit_models(documents, leaving_one_out(), c))
        return materialize(scored.select("msg_id", "scam_prob"))

    members, scores = run_concurrently(
        labelled.sparkSession,
        [lambda: with_family_id(documents.drop("fold")), score_out_of_fold],
    )
    return members.join(scores, "msg_id")


def judge_labels(evidence: DataFrame) -> DataFrame:
    """Assign each row from ``build_label_evidence`` an ``action``: ``keep``, ``review`` or ``relabel``.

    ``n_for`` and ``n_against`` count the other family members with the same and the opposite label, and ``doubt`` is
    the predicted probability of the opposite label. A row is relabelled if a significant majority of its family has
    the opposite label and the model agrees with them. It is flagged for review if that majority alone disagrees, or
    if the model confidently predicts the opposite label and no significant majority supports the current one.
    ``family_id`` is the lowest ``msg_id`` in the family.
    """
    rows = materialize(evidence)
    label = col("label")
    scam_prob = col("scam_prob")
    opposite_prob = when(label == 1, 1 - scam_prob).otherwise(scam_prob)
    class_thresholds = dict(rows.groupBy(label).agg(avg(1 - opposite_prob)).collect())
    family_votes = rows.groupBy("family").agg(
        F.min("msg_id").alias("family_id"),
        array(count_if(label == 0), count_if(label == 1)).alias("votes"),
    )
    n_for = get("votes", label) - 1
    n_against = get("votes", 1 - label)
    model_disagrees = opposite_prob > 0.5
    is_confident = model_disagrees & (
        opposite_prob
        >= lookup_by_key(
            1 - label,
            {class_id: class_thresholds.get(class_id, 1.0) for class_id in CLASS_NAMES},
        )
    )
    is_outvoted = is_significant_lead(n_against, n_for)
    is_supported = is_significant_lead(n_for, n_against)
    action = (
        when(is_outvoted & model_disagrees, RELABEL)
        .when(is_outvoted | (is_confident & ~is_supported), REVIEW)
        .otherwise(KEEP)
    )
    audit_cols = {
        "n_for": n_for,
        "n_against": n_against,
        "doubt": opposite_prob,
        "action": action,
    }
    joined = lookup_join(rows, family_votes, ["family"], row_id=["msg_id"])
    return joined.withColumns(audit_cols).drop("family", "votes", "scam_prob")


def apply_label_corrections(labelled: DataFrame, audit_results: DataFrame) -> DataFrame:
    """Return all rows of ``labelled``, flipping the labels that ``judge_labels`` marked ``relabel``."""
    corrections = audit_results.filter(col("action") == RELABEL).select(
        "msg_id", (1 - col("label")).alias("new_label")
    )
    joined = labelled.join(corrections, "msg_id", "left")
    return joined.withColumn("label", coalesce("new_label", "label")).drop("new_label")


def summarize_noise_by_language(audit_results: DataFrame) -> DataFrame:
    """Return the total, relabel and review counts and the noise rate per language and original label."""
    counts = (
        count_if(col("action") == action).alias(f"n_{action}")
        for action in (RELABEL, REVIEW)
    )
    groups = audit_results.fillna({"language": "unknown"}).groupBy("language", "label")
    return groups.agg(count("*").alias("n_rows"), *counts).withColumn(
        "noise", col("n_relabel") / col("n_rows")
    )
