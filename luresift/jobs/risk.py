"""Jobs that quantify a deployed model's risk using held-out labelled data."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, desc

from luresift.functions.common import utc_day
from luresift.functions.language import detect_message_language
from luresift.jobs.reporting import log_table
from luresift.model import prevalence
from luresift.model.calibration import RAW, fit_calibration
from luresift.model.scoring import load_model
from luresift.model.triage import FALSE_ALARM_RATE, MISS_RATE, Triage, summarize_triage
from luresift.operators.messages import transform_distinct_messages
from luresift.operators.reviews import get_latest_decisions
from luresift.operators.splits import (
    class_sizes,
    filter_valid_labels,
    require_min_class_size,
)
from luresift.runtime import materialize, repartition_if_small
from luresift.sources.corpus_csv import read_corpus
from luresift.sources.tables import INBOX, REVIEWS
from luresift.sources.versions import publish


def triage(
    spark: SparkSession,
    inbox: str,
    corpus: str,
    reviews: str,
    model: str,
    output: str,
    false_alarm_rate: float = FALSE_ALARM_RATE,
    miss_rate: float = MISS_RATE,
) -> DataFrame:
    """Block, pass or queue each readable message, subject to the target error rates in each language.

    The model must not have been trained on ``corpus``. Writes three tables under ``output``: ``cutoffs``,
    ``actions`` and ``outcomes`` (workload, and errors among reviewed messages). Returns ``actions``.
    Reviews are used only for evaluation and do not affect the actions.
    """
    language = detect_message_language(col("text"))
    labelled_df, messages_df = (
        df.withColumn("language", language)
        for df in _load_scored_datasets(spark, inbox, corpus, model)
    )
    policy = Triage.fit(labelled_df, false_alarm_rate, miss_rate)
    publish(policy.as_table(spark), f"{output}/cutoffs")
    triaged_df = messages_df.select(
        "sms_id", "language", "scam_prob", policy.action().alias("action")
    )
    actions_df = publish(triaged_df, f"{output}/actions")
    labels_df = get_latest_decisions(REVIEWS.read(spark, reviews)).select(
        "sms_id", "review.label"
    )
    log_table(
        "Triage by language",
        publish(
            summarize_triage(actions_df.join(labels_df, "sms_id", "left")),
            f"{output}/outcomes",
        ),
    )
    return actions_df


def estimate_prevalence(
    spark: SparkSession, inbox: str, corpus: str, model: str, output: str
) -> DataFrame:
    """Estimate daily scam prevalence and adjust each message's probability accordingly.

    The model is calibrated on ``corpus`` and must not have been trained on it. Writes ``shares`` and ``scores``
    (each message's raw, calibrated and adjusted probability) under ``output``. Returns ``shares``.
    """
    raw_prob = col("scam_prob").alias(RAW)
    arrival_day = utc_day(col("arrived_at")).alias("arrival_day")
    labelled_df, messages_df = _load_scored_datasets(spark, inbox, corpus, model)
    labelled_df = materialize(labelled_df.select("label", raw_prob))
    class_counts = class_sizes(labelled_df)
    require_min_class_size(class_counts, at_least=1)
    corpus_share = class_counts[1] / sum(class_counts.values())
    calibrated_df = materialize(
        fit_calibration(labelled_df).transform(
            messages_df.select("sms_id", arrival_day, raw_prob)
        )
    )
    shares_df = publish(
        prevalence.estimate(calibrated_df, corpus_share, "arrival_day"),
        f"{output}/shares",
    )
    publish(
        prevalence.with_adjusted_prob(
            calibrated_df, shares_df, corpus_share, "arrival_day"
        ),
        f"{output}/scores",
    )
    log_table(
        f"Share of scams, against {corpus_share:.3f} in the corpus",
        shares_df.orderBy(desc("arrival_day")),
    )
    return shares_df


def _load_scored_datasets(
    spark: SparkSession, inbox: str, corpus: str, model: str
) -> tuple[DataFrame, DataFrame]:
    """Load and score the corpus rows labelled 0 or 1 and the deduplicated readable messages."""
    deployed_model = load_model(spark, model)
    labelled_df = filter_valid_labels(
        repartition_if_small(read_corpus(spark, corpus), "msg_id")
    )
    return deployed_model.score(labelled_df), transform_distinct_messages(
        INBOX.read(spark, inbox), deployed_model.score
    )
