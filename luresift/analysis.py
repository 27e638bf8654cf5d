"""Classify messages and explain each verdict with the model score, sender rating, red flags and language."""

from __future__ import annotations

from dataclasses import dataclass
from functools import cache

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col

from luresift.functions import advice
from luresift.functions.common import digest
from luresift.functions.contacts import contacts
from luresift.functions.language import detect_message_language
from luresift.functions.red_flags import has_red_flag, detect_red_flags
from luresift.functions.verdict import (
    confidence,
    content_label,
    final_verdict,
    is_doubtful,
    risk_band,
)
from luresift.model.scoring import Model, load_model
from luresift.operators.messages import transform_distinct_messages
from luresift.operators.senders import SenderRater
from luresift.runtime import run_concurrently
from luresift.sources.literals import read_registry


@cache
def _content_signal_columns() -> dict[str, Column]:
    # Cached because building expressions takes many JVM calls, which a stream would repeat for every micro-batch.
    text = col("text")
    scam_prob = col("scam_prob")
    return {
        "content_label": content_label(col("pred")),
        "confidence": confidence(scam_prob),
        "risk_band": risk_band(scam_prob),
        "language": detect_message_language(text),
        "flags": detect_red_flags(text),
        "flagged": has_red_flag(text),
        "contacts": contacts(text),
        "text_digest": digest(text),
    }


def analyze_content(messages_df: DataFrame, model: Model) -> DataFrame:
    """Add the columns derived from ``text`` alone, including score, risk band, language, flags and contacts."""
    return model.score(messages_df).withColumns(_content_signal_columns())


def get_uncertain_messages(inbox_df: DataFrame, model: Model) -> DataFrame:
    """Return the distinct readable messages with low-confidence predictions, along with their scores."""
    return transform_distinct_messages(
        inbox_df, lambda df: model.score(df).filter(is_doubtful(col("scam_prob")))
    )


@dataclass(frozen=True)
class MessageAnalyzer:
    """A model and a sender rater, loaded once and reused across DataFrames.

    With ``strict``, a message without a sender is classified by its content instead of defaulting to legitimate.
    """

    model: Model
    senders: SenderRater
    strict: bool = False

    @classmethod
    def load(
        cls,
        spark: SparkSession,
        model_path: str,
        registry_path: str | None = None,
        strict: bool = False,
    ) -> MessageAnalyzer:
        """Load the model and registry, using the built-in brand codes if no registry path is given."""
        loaders = [
            lambda: load_model(spark, model_path),
            lambda: SenderRater(read_registry(spark, registry_path)),
        ]
        return cls(*run_concurrently(spark, loaders), strict)

    def judge(self, messages_df: DataFrame) -> DataFrame:
        """Add all signal columns and ``verdict`` to a DataFrame with ``sender`` and ``text``.

        Messages are not shuffled, and signal columns that the caller does not select are pruned.
        """
        verdict = final_verdict(col("pred"), col("sender_verdict"), self.strict)
        return analyze_content(self.senders.rate(messages_df), self.model).withColumn(
            "verdict", verdict
        )


def with_advice(verdicts_df: DataFrame) -> DataFrame:
    """Add recipient-facing columns: advice case, headline, reasons, formatted probability and tips."""
    verdict = col("verdict")
    case = col("advice_case")
    return verdicts_df.withColumn(
        "advice_case", advice.advice_case(verdict, col("sender_verdict"))
    ).withColumns(
        {
            "scam_percent": advice.as_percent(col("scam_prob")),
            "tip_topics": advice.tip_topics(verdict),
            "headline": advice.headline(case),
            "reasons": advice.reasons(case),
            "tips": advice.tips(verdict),
        }
    )
