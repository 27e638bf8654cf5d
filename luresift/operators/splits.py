"""Train/test splits, cross-validation folds and class weights for labelled data.

Each operator computes a few statistics per class and then applies them row by row, so the full rows are
never sorted or shuffled, and the result is independent of partitioning and row order.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit, try_divide, when, xxhash64

from luresift.errors import JobError, TooFewExamplesError
from luresift.functions.common import lookup_by_key
from luresift.functions.verdict import CLASS_NAMES, is_valid_label
from luresift.operators.ordering import values_at_ranks
from luresift.runtime import run_concurrently

SEED = 42
TEST_SHARE = 0.2
FOLDS = 5

TRAIN = "train"
TEST = "test"


def lot(row_id: Column, seed: int) -> Column:
    """Return a deterministic, seeded 64-bit hash of the row id. Distinct 64-bit ids never collide."""
    return xxhash64(lit(seed), row_id)


def filter_valid_labels(labelled: DataFrame) -> DataFrame:
    """Return the rows labelled 0 or 1."""
    return labelled.filter(is_valid_label(col("label")))


def class_sizes(labelled: DataFrame) -> dict[int, int]:
    """Return the row count of each class present."""
    return dict(filter_valid_labels(labelled).groupBy("label").count().collect())


def require_min_class_size(class_counts: Mapping[int, int], at_least: int) -> None:
    """Raise ``TooFewExamplesError`` if either class has fewer than ``at_least`` rows."""
    for label, name in CLASS_NAMES.items():
        if class_counts.get(label, 0) < at_least:
            raise TooFewExamplesError(
                f"Class {name} has {class_counts.get(label, 0)} rows but needs {at_least}."
            )


def balanced_weight(class_counts: Mapping[int, int]) -> Column:
    """Return a row weight that gives every class the same total weight and averages 1 over all rows."""
    return try_divide(
        lit(sum(class_counts.values())), len(class_counts) * _class_size(class_counts)
    )


def _class_size(class_counts: Mapping[int, int]) -> Column:
    return lookup_by_key(
        col("label"), {label: class_counts.get(label, 0) for label in CLASS_NAMES}
    ).cast("long")


def with_class_weight(labelled: DataFrame) -> DataFrame:
    """Filter to valid labels and add ``class_rows`` and the balanced class ``weight``."""
    class_counts = class_sizes(labelled)
    return filter_valid_labels(labelled).withColumns(
        {
            "class_rows": _class_size(class_counts),
            "weight": balanced_weight(class_counts),
        }
    )


def _find_class_cutoffs(
    df: DataFrame, sort_key: Column, get_ranks: Callable[[int], list[int]]
) -> dict[int, list[int]]:
    """Run ``values_at_ranks`` per class on cached ids and labels. Raise ``JobError`` on duplicate ids."""
    ids_df = df.select("msg_id", "label").persist()
    duplicates_df = ids_df.groupBy("msg_id").count().filter(col("count") > 1)
    find_cutoffs = partial(values_at_ranks, ids_df, col("label"), sort_key, get_ranks)
    try:
        cutoffs, duplicate = run_concurrently(
            ids_df.sparkSession, [find_cutoffs, duplicates_df.first]
        )
    finally:
        ids_df.unpersist()
    if duplicate:
        raise JobError(
            f"Rows are divided by their ids, but the id {duplicate.msg_id} is not unique."
        )
    return cutoffs


def _with_split(df: DataFrame, is_test: Column) -> DataFrame:
    return df.withColumn("split", when(is_test, TEST).otherwise(TRAIN))


def with_holdout_split(
    labelled: DataFrame, test_share: float = TEST_SHARE, seed: int = SEED
) -> DataFrame:
    """Filter to valid labels and add ``split``, sampling exactly ``test_share`` of each class for the test set."""
    valid_df = filter_valid_labels(labelled)
    label = col("label")
    id_hash = lot(col("msg_id"), seed)

    def get_last_test_rank(class_size: int) -> list[int]:
        n_test = round(class_size * test_share)
        return [n_test] if n_test else []

    is_test = lit(False)
    for class_label, (cutoff,) in _find_class_cutoffs(
        valid_df, id_hash, get_last_test_rank
    ).items():
        is_test |= (label == class_label) & (id_hash <= cutoff)
    return _with_split(valid_df, is_test)


def with_stable_split(
    labelled: DataFrame,
    test_share: float = TEST_SHARE,
    seed: int = SEED,
    by: str = "msg_id",
) -> DataFrame:
    """Like ``with_holdout_split``, but ``test_share`` is approximate so assignments stay stable as the data changes.

    Rows with the same value in the ``by`` column are assigned to the same split.
    """
    normalized_hash = lot(col(by), seed) / 2.0**64 + 0.5
    return _with_split(filter_valid_labels(labelled), normalized_hash < test_share)


def with_fold(labelled: DataFrame, folds: int = FOLDS) -> DataFrame:
    """Filter to valid labels and add a 1-based ``fold``, splitting each class evenly in id order, larger folds first."""
    valid_df = filter_valid_labels(labelled)
    label = col("label")
    msg_id = col("msg_id")

    def get_fold_end_ranks(class_size: int) -> list[int]:
        return [
            fold * (class_size // folds) + min(fold, class_size % folds)
            for fold in range(1, folds)
        ]

    fold_cases = [
        when((label == class_label) & (msg_id <= cutoff_id), fold)
        for class_label, cutoff_ids in _find_class_cutoffs(
            valid_df, msg_id, get_fold_end_ranks
        ).items()
        for fold, cutoff_id in enumerate(cutoff_ids, start=1)
    ]
    return valid_df.withColumn("fold", coalesce(*fold_cases, lit(folds)))
