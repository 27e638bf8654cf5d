"""Promotion job: promote a newly trained model only if it outperforms the deployed one on reviewed production traffic."""

from __future__ import annotations

import logging
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from luresift.errors import JobError, TooFewExamplesError
from luresift.functions.common import digest
from luresift.jobs.reporting import log_table
from luresift.model.scoring import load_model
from luresift.model.training import fit_model
from luresift.model.vocabulary import prepare_documents
from luresift.operators.evaluation import measure
from luresift.operators.joins import salted_join
from luresift.operators.messages import with_processed, drop_blank_messages
from luresift.operators.reviews import get_latest_decisions
from luresift.runtime import materialize
from luresift.sources.corpus_csv import read_corpus
from luresift.sources.tables import INBOX, REVIEWS
from luresift.sources.versions import publish

_log = logging.getLogger(__name__)

DEPLOYED = "deployed"
CANDIDATE = "candidate"


def promote(
    spark: SparkSession, corpus: str, inbox: str, reviews: str, model: str, output: str
) -> DataFrame:
    """Train a candidate, evaluate it against the deployed model, and publish the one with the higher F1.

    Writes under ``output``: ``candidate``; ``chosen``, the model for the scoring jobs; and ``comparison``
    (returned). Ties go to the deployed model, which is never modified.
    """
    if model.rstrip("/") == f"{output}/{CANDIDATE}":
        raise JobError("The deployed model lies where the candidate would be saved.")
    documents = prepare_documents(read_corpus(spark, corpus))
    models = {DEPLOYED: load_model(spark, model)}
    try:
        fit_model(documents).save(f"{output}/{CANDIDATE}")
        models[CANDIDATE] = load_model(spark, f"{output}/{CANDIDATE}")
    except TooFewExamplesError as exc:
        _log.warning("There is no candidate. %s", exc)

    eval_df = materialize(
        get_unseen_reviewed_messages(
            INBOX.read(spark, inbox), REVIEWS.read(spark, reviews), documents
        )
    )
    per_model_metrics = (
        measure(models[name].score(eval_df)).select(lit(name).alias("model_name"), "*")
        for name in models
    )
    metrics = materialize(reduce(DataFrame.union, per_model_metrics))
    best_model_name = max(
        metrics.collect(), key=lambda row: (row.f1, row.model_name == DEPLOYED)
    ).model_name
    models[best_model_name].save(f"{output}/chosen")
    comparison = publish(
        metrics.withColumn("is_chosen", col("model_name") == best_model_name),
        f"{output}/comparison",
    )
    log_table("Models on reviewed messages", comparison)
    return comparison


def get_unseen_reviewed_messages(
    inbox: DataFrame, reviews: DataFrame, documents: DataFrame
) -> DataFrame:
    """Return ``(processed, label)`` for distinct reviewed messages whose cleaned text is not in the training documents."""
    text_id = digest(col("processed")).alias("text_id")
    reviewed = drop_blank_messages(inbox.select("sms_id", "text")).join(
        get_latest_decisions(reviews), "sms_id"
    )
    keyed = with_processed(reviewed.dropDuplicates(["sms_id"])).select(
        "sms_id", "processed", "review.label", text_id
    )
    unseen = salted_join(
        materialize(keyed),
        documents.select(text_id).distinct(),
        ["text_id"],
        "left_anti",
        ["sms_id"],
    )
    return unseen.select("processed", "label")
