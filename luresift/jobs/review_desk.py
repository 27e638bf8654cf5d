"""Manual review jobs: select messages for review and aggregate the reviewers' votes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, col, count

from luresift.analysis import get_uncertain_messages
from luresift.jobs.reporting import log_table
from luresift.model.medoids import with_nearest_medoid
from luresift.model.scoring import load_model
from luresift.operators import consensus
from luresift.operators.reviews import build_review_queue
from luresift.runtime import repartition_if_small
from luresift.sources.tables import INBOX, REVIEWS
from luresift.sources.versions import publish


def pick_batch(
    spark: SparkSession,
    inbox: str,
    reviews: str,
    model: str,
    output: str,
    size: int = 50,
) -> DataFrame:
    """Select a small batch of uncertain messages (medoids) that represent the whole review queue.

    Writes under ``output``: ``batch``, the selected messages with their text and cluster size,
    and ``proxies`` (returned), each queued message with its nearest medoid.
    """
    scorer = load_model(spark, model)
    review_queue = build_review_queue(
        get_uncertain_messages(INBOX.read(spark, inbox), scorer),
        REVIEWS.read(spark, reviews),
    )
    assignments = publish(
        with_nearest_medoid(
            scorer.with_vector(repartition_if_small(review_queue, "sms_id")), size
        ),
        f"{output}/proxies",
    )
    # One row per medoid, so this is small enough to broadcast.
    cluster_sizes = assignments.groupBy(col("proxy_sms_id").alias("sms_id")).agg(
        count("*").alias("n_represented")
    )
    publish(
        review_queue.join(broadcast(cluster_sizes), "sms_id").repartition(1),
        f"{output}/batch",
    )
    return assignments


def settle(spark: SparkSession, inbox: str, reviews: str, output: str) -> DataFrame:
    """Aggregate reviews into one consensus per message, weighting reviewers by their agreement with others.

    Writes under ``output``: ``consensus`` (returned) and ``reviewers``, with each reviewer's vote count
    and reliability.
    """
    estimate = consensus.estimate_consensus(
        consensus.get_latest_votes(
            REVIEWS.read(spark, reviews), INBOX.read(spark, inbox)
        )
    )
    reviewers = publish(estimate.reviewers, f"{output}/reviewers")
    log_table(
        "The least reliable reviewers", reviewers.orderBy("reliability").limit(10)
    )
    return publish(estimate.messages, f"{output}/consensus")
