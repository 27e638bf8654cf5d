"""Evaluation reports for rows with a ground-truth ``label`` and a model's ``pred`` or ``scam_prob``."""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count_if,
    inline,
    lit,
    rint,
    struct,
    when,
)

from luresift.functions.metrics import (
    CONFUSION_CELLS,
    Confusion,
    confusion_counts,
    safe_divide,
)
from luresift.functions.red_flags import RED_FLAGS, detect_red_flags
from luresift.functions.verdict import CLASS_NAMES

_SCORE_COLUMNS = ("precision_score", "recall_score", "f1_score")


def _with_metrics(counts: DataFrame) -> DataFrame:
    confusion = Confusion()
    return counts.withColumns(
        {
            "n_test": confusion.total,
            "n_scam": confusion.support,
            "accuracy": confusion.accuracy,
            "scam_precision": confusion.precision,
            "scam_recall": confusion.recall,
            "f1": confusion.f1,
        }
    )


def measure(predictions: DataFrame, *group_cols: str) -> DataFrame:
    """Compute the confusion matrix, row counts, accuracy, precision, recall and F1 for each group."""
    return _with_metrics(predictions.groupBy(*group_cols).agg(*confusion_counts()))


def class_report(predictions: DataFrame) -> DataFrame:
    """Report per-class precision, recall, F1 and support, plus accuracy and macro and weighted averages."""

    def build_row(item: str, scores: list[Column], support: Column) -> Column:
        score_cols = (
            score.alias(name)
            for score, name in zip(scores, _SCORE_COLUMNS, strict=True)
        )
        return struct(lit(item).alias("item"), *score_cols, support.alias("support"))

    legit = Confusion(positive=0)
    scam = Confusion(positive=1)
    score_pairs = [
        (legit.precision, scam.precision),
        (legit.recall, scam.recall),
        (legit.f1, scam.f1),
    ]
    report_rows = array(
        build_row(
            CLASS_NAMES[0],
            [legit_score for legit_score, _ in score_pairs],
            legit.support,
        ),
        build_row(
            CLASS_NAMES[1], [scam_score for _, scam_score in score_pairs], scam.support
        ),
        build_row("accuracy", [scam.accuracy] * len(_SCORE_COLUMNS), scam.total),
        build_row("macro avg", [(a + b) / 2 for a, b in score_pairs], scam.total),
        build_row(
            "weighted avg",
            [
                safe_divide(a * legit.support + b * scam.support, scam.total)
                for a, b in score_pairs
            ],
            scam.total,
        ),
    )
    return predictions.agg(*confusion_counts()).select(inline(report_rows))


def get_misclassified_rows(predictions: DataFrame) -> DataFrame:
    """Return the misclassified rows with their ``error_kind`` and the red ``flags`` they raise."""
    error_kind = when(col("label") == 0, "false_positive").otherwise("false_negative")
    misclassified = predictions.filter(col("pred") != col("label"))
    return misclassified.withColumns(
        {"error_kind": error_kind, "flags": detect_red_flags(col("text"))}
    )


def sweep_thresholds(scored: DataFrame) -> DataFrame:
    """Compute the ``measure`` metrics at each whole-percent threshold, classifying rows above it as scam.

    Each row is counted once, in the bucket of the lowest threshold it does not exceed. Cumulative sums
    over those 101 buckets give the confusion matrix at every threshold.
    """
    scam_prob = col("scam_prob")
    nearest_pct = rint(100 * scam_prob).cast("int")
    bucket = (nearest_pct + (scam_prob > nearest_pct / 100).cast("int")).alias(
        "threshold_pct"
    )
    all_thresholds = scored.sparkSession.range(0, 101, numPartitions=1).select(
        col("id").cast("int"), lit(None)
    )
    cumulative_window = Window.orderBy("threshold_pct")
    following_window = cumulative_window.rowsBetween(1, Window.unboundedFollowing)
    confusion_cols = (
        coalesce(
            F.sum(f"n_{label}").over(following_window if pred else cumulative_window),
            lit(0),
        ).alias(cell)
        for cell, (label, pred) in CONFUSION_CELLS.items()
    )
    histogram = (
        scored.select(bucket, "label")
        .union(all_thresholds)
        .groupBy("threshold_pct")
        .agg(
            *(
                count_if(col("label") == label).alias(f"n_{label}")
                for label in CLASS_NAMES
            )
        )
    )
    return _with_metrics(histogram.select("threshold_pct", *confusion_cols))


def compare_flags_to_model(predictions: DataFrame) -> DataFrame:
    """Count the detections and false alarms that each red flag would add to, or share with, the model."""
    rules = {flag.name: col(flag.name) for flag in RED_FLAGS}
    rules["any_high"] = reduce(
        or_, (rules[flag.name] for flag in RED_FLAGS if flag.severity == "high")
    )
    rules["any"] = reduce(or_, (rules[flag.name] for flag in RED_FLAGS))
    outcomes = {
        "n_both": "tp",
        "n_rescued": "fn",
        "n_new_alarms": "tn",
        "n_shared_alarms": "fp",
    }

    def build_row(name: str, condition: Column) -> Column:
        counts = {
            "n_flagged": Confusion().total,
            **{outcome: col(cell) for outcome, cell in outcomes.items()},
        }
        sums = (
            coalesce(F.sum(when(condition, n)), lit(0)).alias(column)
            for column, n in counts.items()
        )
        return struct(lit(name).alias("flag"), *sums)

    return (
        predictions.groupBy(
            *(flag.raised(col("text")).alias(flag.name) for flag in RED_FLAGS)
        )
        .agg(*confusion_counts())
        .agg(
            array(
                *(build_row(name, condition) for name, condition in rules.items())
            ).alias("lines")
        )
        .select(inline("lines"))
    )
