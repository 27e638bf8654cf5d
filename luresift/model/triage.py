"""Triage messages into block, pass or review at target error rates.

Fixed risk bands give no error guarantees and perform unevenly across languages. Instead, a cutoff for each
language and class is calibrated on labelled scores using class-conditional conformal prediction (Vovk,
"Conditional validity of inductive conformal predictors", 2012). A class is ruled out when a message's
nonconformity score exceeds its cutoff. If messages come from the same distribution as the calibration rows, and
those rows were held out from training, the true class is ruled out at no more than its target rate on average,
regardless of model quality.
"""

from __future__ import annotations

import math
from collections.abc import Mapping
from dataclasses import dataclass
from fractions import Fraction
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, coalesce, col, count, count_if, floor, lit, when

from luresift.errors import JobError
from luresift.functions.common import lookup_by_key
from luresift.operators.ordering import values_at_ranks
from luresift.runtime import run_concurrently, materialize, create_local_df

FALSE_ALARM_RATE, MISS_RATE = 0.01, 0.05
BLOCK, PASS, REVIEW = "block", "pass", "review"

# Scores are quantized to integer steps so that floating-point summation order cannot break a tie.
SCORE_STEPS = 10**9

_LEGITIMATE, _SCAM = 0, 1


@dataclass(frozen=True)
class Triage:
    """Conformal triage using quantized nonconformity thresholds, stored as ``cutoffs[label][language]``.

    A class with too few calibration rows has no cutoff and is never ruled out.
    """

    cutoffs: Mapping[int, Mapping[str, int]]

    @classmethod
    def fit(
        cls,
        scored: DataFrame,
        false_alarm_rate: float = FALSE_ALARM_RATE,
        miss_rate: float = MISS_RATE,
    ) -> Triage:
        """Compute exact cutoffs from ``(language, label, scam_prob)`` rows without a sort. Assumes few languages."""
        error_rates = {_LEGITIMATE: false_alarm_rate, _SCAM: miss_rate}
        if not all(0 < rate < 1 for rate in error_rates.values()):
            raise JobError("Error rates must lie between 0 and 1.")
        calibration_df = materialize(
            scored.select("language", "label", "scam_prob").dropna()
        )

        def compute_cutoffs(label: int) -> dict[str, int]:
            def get_cutoff_ranks(n_rows: int) -> list[int]:
                rank = math.ceil((n_rows + 1) * (1 - Fraction(str(error_rates[label]))))
                return [rank] if rank <= n_rows else []

            quantiles = values_at_ranks(
                calibration_df.filter(col("label") == label),
                col("language"),
                _nonconformity_score(label),
                get_cutoff_ranks,
            )
            return {language: cutoff for language, (cutoff,) in quantiles.items()}

        class_cutoffs = run_concurrently(
            calibration_df.sparkSession,
            [partial(compute_cutoffs, label) for label in error_rates],
        )
        return cls(dict(zip(error_rates, class_cutoffs, strict=True)))

    def action(self) -> Column:
        """Return the triage action for each row's ``language`` and ``scam_prob``.

        The action is ``block`` or ``pass`` if exactly one class is ruled out, and ``review`` otherwise.
        """
        legitimate_ruled_out = self._rules_out(_LEGITIMATE)
        scam_ruled_out = self._rules_out(_SCAM)
        return (
            when(legitimate_ruled_out == scam_ruled_out, REVIEW)
            .when(legitimate_ruled_out, BLOCK)
            .otherwise(PASS)
        )

    def as_table(self, spark: SparkSession) -> DataFrame:
        """Return the maximum score accepted as legitimate and the minimum accepted as scam, per language."""
        legitimate_max = {
            language: cutoff / SCORE_STEPS
            for language, cutoff in self.cutoffs[_LEGITIMATE].items()
        }
        scam_min = {
            language: 1 - cutoff / SCORE_STEPS
            for language, cutoff in self.cutoffs[_SCAM].items()
        }
        rows = (
            (language, legitimate_max.get(language), scam_min.get(language))
            for language in sorted(legitimate_max | scam_min)
        )
        return create_local_df(
            spark, rows, "language STRING, legitimate_up_to DOUBLE, scam_from DOUBLE"
        )

    def _rules_out(self, label: int) -> Column:
        if not self.cutoffs[label]:
            return lit(False)
        return coalesce(
            _nonconformity_score(label)
            > lookup_by_key(col("language"), self.cutoffs[label]),
            lit(False),
        )


def summarize_triage(triaged: DataFrame) -> DataFrame:
    """Return per-language action counts, and error rates over the rows that have a ``label``."""
    action, label = col("action"), col("label")
    return triaged.groupBy("language").agg(
        count("*").alias("n_messages"),
        *(
            count_if(action == name).alias(f"n_{name}")
            for name in (BLOCK, PASS, REVIEW)
        ),
        avg(when(label == _LEGITIMATE, (action == BLOCK).cast("int"))).alias(
            "false_alarm_rate"
        ),
        avg(when(label == _SCAM, (action == PASS).cast("int"))).alias("miss_rate"),
    )


def _nonconformity_score(label: int) -> Column:
    """Return the absolute difference between ``scam_prob`` and ``label``, in quantized steps."""
    return F.abs(floor(col("scam_prob") * SCORE_STEPS + 0.5) - label * SCORE_STEPS)
