"""Classify incoming messages against a changing sender registry.

One query reads both the message stream and the registry change stream. Senders are scored against the registry
as of each message's arrival time, and changes may arrive arbitrarily late. A stream-stream join would have to
buffer or drop rows at its watermark, so verdicts are written immediately and revised if a late change affects them.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, max_by, struct
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from luresift.functions.common import SECONDS_PER_DAY, time_bucket
from luresift.functions.verdict import final_verdict
from luresift.model.scoring import load_model
from luresift.operators.joins import lookup_join
from luresift.operators.messages import get_rejected_messages, drop_blank_messages
from luresift.operators.registry import (
    ENTRY_SCHEMA,
    changes_to_entries,
    get_invalid_changes,
    registry_to_entries,
)
from luresift.operators.senders import join_contained_codes, rate_as_of
from luresift.runtime import run_concurrently, materialize
from luresift.sources.literals import read_registry
from luresift.sources.merge_table import MergeTable
from luresift.sources.tables import INBOX, REGISTRY_CHANGES
from luresift.streaming.runner import first_deliveries, run_batches
from luresift.streaming.verdicts import rejects_table

VERDICT_COLUMNS = [
    "sms_id",
    "sender_key",
    "score",
    "sender_verdict",
    "scam_prob",
    "pred",
    "verdict",
]

_SCHEMA = (
    "sms_id BIGINT, sender_key STRING, score INT, sender_verdict STRING, scam_prob DOUBLE, pred INT, verdict STRING, "
    "sender STRING, brand_part STRING, arrived_at TIMESTAMP, revision INT"
)


def _day_bucket(instant: str = "arrived_at") -> Column:
    return time_bucket(col(instant), SECONDS_PER_DAY)


def _get_latest_revisions(verdicts: DataFrame) -> DataFrame:
    return (
        verdicts.groupBy("sms_id")
        .agg(max_by(struct("*"), "revision").alias("last"))
        .select("last.*")
    )


def verdicts_table(spark: SparkSession, output: str) -> MergeTable:
    """Return the table of each message's current verdict; ``revision`` counts score updates caused by late changes."""
    return MergeTable(
        spark, f"{output}/verdicts", _SCHEMA, _get_latest_revisions, _day_bucket
    )


def history_table(spark: SparkSession, output: str) -> MergeTable:
    """Return the table holding the initial registry snapshot and every valid change ingested so far."""
    return MergeTable(
        spark, f"{output}/registry_history", ENTRY_SCHEMA, DataFrame.distinct
    )


def quarantine_table(spark: SparkSession, output: str) -> MergeTable:
    """Return the table of invalid registry changes, each with its ``reason``."""
    return MergeTable(
        spark,
        f"{output}/quarantine",
        f"{REGISTRY_CHANGES.schema}, reason STRING",
        DataFrame.distinct,
    )


def start(
    spark: SparkSession,
    inbox: str,
    changes: str,
    model: str,
    output: str,
    registry: str | None = None,
    strict: bool = False,
    interval: str | None = None,
    forget_after: str | None = None,
) -> StreamingQuery:
    """Keep verdicts consistent with the registry as of each message's arrival, however the two streams interleave.

    ``registry`` is the initial snapshot, and is ingested only on the first run.
    """
    scorer = load_model(spark, model)
    verdicts = verdicts_table(spark, output)
    history = history_table(spark, output)
    history.merge(registry_to_entries(read_registry(spark, registry)), "starting-list")

    def build_verdict_records(scored_df: DataFrame) -> DataFrame:
        verdict = final_verdict(col("pred"), col("sender_verdict"), strict)
        return scored_df.withColumn("verdict", verdict).select(
            StructType.fromDDL(_SCHEMA).names
        )

    def process_batch(batch_df: DataFrame, load_id: str) -> None:
        messages_df, changes_df = (
            batch_df.dropna(subset=struct_col).select(f"{struct_col}.*")
            for struct_col in ("message", "change")
        )
        side_outputs = {
            history: changes_to_entries(changes_df),
            quarantine_table(spark, output): get_invalid_changes(changes_df),
            rejects_table(spark, output): get_rejected_messages(messages_df),
        }
        run_concurrently(
            spark,
            [partial(table.merge, df, load_id) for table, df in side_outputs.items()],
        )

        entries_df = history.read_uncombined()
        upserts_df = build_verdict_records(
            scorer.score(
                rate_as_of(drop_blank_messages(messages_df), entries_df)
            ).withColumn("revision", lit(0))
        )
        if (
            affected_df := _find_affected_verdicts(
                verdicts, changes_to_entries(changes_df)
            )
        ) is not None:
            rescored_df = rate_as_of(
                affected_df.withColumnRenamed("score", "old_score"), entries_df
            )
            revised_df = rescored_df.filter(
                col("score") != col("old_score")
            ).withColumn("revision", col("revision") + 1)
            upserts_df = upserts_df.union(build_verdict_records(revised_df))
        # Commit new verdicts and revisions in one load so that a retried batch never applies a revision twice.
        verdicts.merge(upserts_df, load_id)

    message_stream = first_deliveries(INBOX.stream(spark, inbox), forget_after).select(
        struct("*").alias("message")
    )
    change_stream = REGISTRY_CHANGES.stream(spark, changes).select(
        struct("*").alias("change")
    )
    return run_batches(
        message_stream.unionByName(change_stream, allowMissingColumns=True),
        process_batch,
        output,
        interval,
    )


def _find_affected_verdicts(
    verdicts: MergeTable, new_entries_df: DataFrame
) -> DataFrame | None:
    """Return stored verdicts for messages that arrived at or after a change to a code in their sender.

    Reads only partitions from the earliest change onward (one day for an on-time change); returns None if none exist.
    """
    changed_codes_df = new_entries_df.groupBy("code").agg(
        F.min("changed_at").alias("since")
    )
    first_day = changed_codes_df.select(F.min(_day_bucket("since"))).first()[0]
    partitions = (
        []
        if first_day is None
        else [day for day in verdicts.partitions() if int(day) >= first_day]
    )
    if not partitions:
        return None
    existing_df = verdicts.read_uncombined(partitions)
    code_matches_df = join_contained_codes(
        existing_df.select("brand_part").distinct(), changed_codes_df
    )
    changed_brands_df = code_matches_df.groupBy("brand_part").agg(
        F.min("since").alias("since")
    )
    affected_df = lookup_join(
        existing_df, changed_brands_df, ["brand_part"], row_id=["sms_id"]
    ).filter(col("arrived_at") >= col("since"))
    return materialize(_get_latest_revisions(affected_df.drop("since")))
