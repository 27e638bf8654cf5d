"""Binary classification metrics, with scam as the positive class."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, count_if, lit, sqrt, try_divide

# The (label, pred) pair for each cell of the confusion matrix.
CONFUSION_CELLS = {"tn": (0, 0), "fp": (0, 1), "fn": (1, 0), "tp": (1, 1)}

# Z-score for a two-sided 95% confidence interval.
_Z_95 = 1.96


def confusion_counts() -> list[Column]:
    """Return the ``tn``, ``fp``, ``fn`` and ``tp`` aggregates over the ``label`` and ``pred`` columns."""
    return [
        count_if((col("label") == label) & (col("pred") == pred)).alias(cell)
        for cell, (label, pred) in CONFUSION_CELLS.items()
    ]


def safe_divide(numerator: Column, denominator: Column) -> Column:
    """Return ``numerator / denominator``, or 0 if the denominator is 0 or either input is null."""
    return coalesce(try_divide(numerator, denominator), lit(0.0))


def wilson_interval(successes: Column, trials: Column) -> tuple[Column, Column]:
    """Return the 95% Wilson score interval of a proportion. Valid for small samples; zero trials give [0, 1]."""
    margin = _Z_95 * sqrt(
        safe_divide(successes, trials) * (trials - successes) + _Z_95**2 / 4
    )
    centre = successes + _Z_95**2 / 2
    denominator = trials + _Z_95**2
    return (centre - margin) / denominator, (centre + margin) / denominator


def is_significant_lead(votes: Column, other_votes: Column) -> Column:
    """Return whether ``votes`` leads by at least two standard deviations in a sign test; 4 to 0 just passes."""
    return (votes > 0) & (votes - other_votes >= 2 * sqrt(votes + other_votes))


class Confusion:
    """Metrics over the confusion matrix columns; ``Confusion(positive=0)`` treats class 0 as positive."""

    def __init__(self, positive: int = 1) -> None:
        cells = (
            list(CONFUSION_CELLS) if positive == 1 else list(reversed(CONFUSION_CELLS))
        )
        self.tn, self.fp, self.fn, self.tp = map(col, cells)

    @property
    def total(self) -> Column:
        """The total row count."""
        return self.tn + self.fp + self.fn + self.tp

    @property
    def support(self) -> Column:
        """The number of rows in the positive class."""
        return self.tp + self.fn

    @property
    def accuracy(self) -> Column:
        """The fraction of predictions that are correct."""
        return safe_divide(self.tn + self.tp, self.total)

    @property
    def precision(self) -> Column:
        """The fraction of positive predictions that are correct."""
        return safe_divide(self.tp, self.tp + self.fp)

    @property
    def recall(self) -> Column:
        """The fraction of actual positives that are predicted positive."""
        return safe_divide(self.tp, self.support)

    @property
    def f1(self) -> Column:
        """The harmonic mean of precision and recall."""
        return safe_divide(2 * self.tp, 2 * self.tp + self.fp + self.fn)
