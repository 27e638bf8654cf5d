"""Review jobs: merge human reviews into the corpus and retrain the model on it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when, xxhash64

from luresift.errors import JobError
from luresift.jobs.reporting import log_table
from luresift.model.scoring import Model, load_model
from luresift.model.training import fit_model
from luresift.model.vocabulary import prepare_documents
from luresift.operators import reviews as loop
from luresift.operators.messages import get_readable_messages
from luresift.runtime import run_concurrently, materialize
from luresift.sources.corpus_csv import read_corpus
from luresift.sources.merge_table import MergeTable
from luresift.sources.tables import INBOX, REVIEWS
from luresift.sources.versions import publish


def quarantine_table(spark: SparkSession, output: str) -> MergeTable:
    """Return the table of reviews rejected at ingestion, each with its rejection ``reason``."""
    return MergeTable(
        spark,
        f"{output}/quarantine",
        f"{REVIEWS.schema}, reason STRING",
        DataFrame.distinct,
    )


def merge(
    spark: SparkSession, labelled: str, reviews: str, inbox: str, output: str
) -> DataFrame:
    """Merge a batch of reviews, write the corrected corpus to ``<output>/corpus``, and return it.

    ``labelled`` seeds the first run. Batches may overlap or arrive out of order, because ``<output>/evidence``
    stores the review that determines each text's label. ``msg_id`` is a hash of the text, so it is stable.
    """
    evidence = MergeTable(
        spark, f"{output}/evidence", loop.EVIDENCE_SCHEMA, loop.deciding_evidence
    )
    reviewed_df, _ = run_concurrently(
        spark,
        [
            lambda: materialize(
                loop.with_reviewed_text(
                    REVIEWS.read(spark, reviews), INBOX.read(spark, inbox)
                )
            ),
            lambda: evidence.merge(
                loop.build_curated_evidence(read_corpus(spark, labelled)), load="seed"
            ),
        ],
    )
    quarantine = quarantine_table(spark, output)
    quarantine.merge(reviewed_df.dropna(subset="reason"))
    log_table("Reviews in quarantine", quarantine.read().groupBy("reason").count())
    evidence.merge(loop.build_review_evidence(reviewed_df))
    return publish(
        loop.build_reviewed_corpus(evidence.read()).withColumn(
            "msg_id", xxhash64("text")
        ),
        f"{output}/corpus",
    )


def retrain(
    spark: SparkSession,
    corpus: str,
    inbox: str,
    model: str,
    new_model: str,
    output: str | None = None,
) -> DataFrame:
    """Train on the full corpus, save to ``new_model``, and return each message's old and new scores.

    The score shifts are also written to ``output`` if it is given.
    """
    if new_model.rstrip("/") == model.rstrip("/"):
        raise JobError(
            "Give the new model a location of its own, so that the deployed one stays as it is."
        )
    deployed_model = load_model(spark, model)
    candidate_model = fit_model(prepare_documents(read_corpus(spark, corpus)))
    candidate_model.save(new_model)
    shifts_df = _compute_score_shifts(
        get_readable_messages(INBOX.read(spark, inbox)), deployed_model, candidate_model
    )
    return publish(shifts_df, output) if output else shifts_df


def _compute_score_shifts(
    messages_df: DataFrame, old_model: Model, new_model: Model
) -> DataFrame:
    baseline_df = old_model.score(messages_df).withColumnsRenamed(
        {"scam_prob": "old_prob", "pred": "old_pred"}
    )
    pred_delta = col("pred") - col("old_pred")
    shift = (
        when(pred_delta > 0, "to_scam")
        .when(pred_delta < 0, "to_legitimate")
        .otherwise("same")
    )
    return new_model.score(baseline_df).select(
        "sms_id", "old_prob", col("scam_prob").alias("new_prob"), shift.alias("shift")
    )
