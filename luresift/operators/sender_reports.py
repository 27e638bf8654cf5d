"""Per-sender and per-brand reports on classified messages."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_distinct,
    count_if,
    least,
    length,
    lit,
    struct,
    try_divide,
    when,
)

from luresift.functions.language import MESSAGE_LANGUAGES
from luresift.functions.sender import GENUINE_SENDER
from luresift.functions.verdict import SCAM, final_verdict
from luresift.operators.senders import join_contained_codes


def build_risk_profiles(classified: DataFrame) -> DataFrame:
    """Aggregate volume, reach, verdict counts, mean scam probability and most frequent language per sender."""
    # One counter per language keeps the aggregation buffer at a fixed size.
    language_sort_keys = (
        struct(
            (-count_if(col("language") == language)).alias("rarity"),
            lit(language).alias("name"),
        )
        for language in MESSAGE_LANGUAGES
    )
    return (
        classified.dropna(subset="sender_key")
        .groupBy("sender_key", "sender_verdict")
        .agg(
            count("*").alias("n_messages"),
            count_distinct("text_digest").alias("n_texts"),
            count_distinct("recipient_id").alias("n_recipients"),
            count_if(col("verdict") == SCAM).alias("n_scam"),
            count_if("flagged").alias("n_flagged"),
            avg("scam_prob").alias("mean_scam_prob"),
            F.min("arrived_at").alias("first_seen"),
            F.max("arrived_at").alias("last_seen"),
            least(*language_sort_keys)["name"].alias("main_language"),
        )
    )


def summarize_brand_spoofing(classified: DataFrame, registry: DataFrame) -> DataFrame:
    """Summarize, per registry code, the predicted scams from matching senders that were rated genuine.

    A sender that contains several codes is attributed to the longest, with ties broken lexicographically.
    """
    is_spoofed = col("pred") == 1
    message_count = col("count")
    group_keys = ["brand_part", "pred", "target", "count"]
    codes = registry.select("code", "brand")
    genuine_sender_counts = (
        classified.filter(col("sender_verdict") == GENUINE_SENDER)
        .groupBy(
            "brand_part", "pred", when(is_spoofed, col("recipient_id")).alias("target")
        )
        .count()
    )
    counts_by_code = (
        join_contained_codes(genuine_sender_counts, codes.select("code"))
        .groupBy(*group_keys)
        .agg(F.min(struct(-length("code"), "code"))["code"].alias("code"))
        .groupBy("code")
        .agg(
            F.sum(message_count).alias("n_messages"),
            F.sum(when(is_spoofed, message_count)).alias("n_spoofed"),
            F.sum(
                when(is_spoofed & (col("code") != col("brand_part")), message_count)
            ).alias("n_lookalike"),
            count_distinct("target").alias("n_targets"),
        )
    )
    report = codes.join(counts_by_code, "code", "left").fillna(0)
    return report.withColumn("spoofed_share", try_divide("n_spoofed", "n_messages"))


def count_revised_verdicts(
    classified: DataFrame, changed_ratings: DataFrame
) -> DataFrame:
    """Count total messages and revised verdicts for each sender returned by ``find_changed_ratings``."""
    is_revised = final_verdict(col("pred"), col("new_sender_verdict")) != col("verdict")
    return (
        classified.groupBy("sender_key", "pred", "verdict")
        .count()
        .join(changed_ratings, "sender_key")
        .groupBy(*changed_ratings.columns)
        .agg(
            F.sum("count").alias("n_messages"),
            F.sum(col("count") * is_revised.cast("int")).alias("n_revised"),
        )
    )
