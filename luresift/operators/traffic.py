"""Dashboard metrics for messages and their verdicts."""

from __future__ import annotations

from datetime import date
from itertools import product

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    explode,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    map_from_arrays,
    percentile_approx,
    when,
)

from luresift.functions.common import utc_day
from luresift.functions.language import ENGLISH, detect_script_language, uses_script
from luresift.functions.sender import (
    FAKE_SENDER,
    GENUINE_SENDER,
    NO_SENDER,
    UNVERIFIED_SENDER,
)
from luresift.functions.verdict import LEGITIMATE, SCAM, SUSPICIOUS, final_verdict
from luresift.operators.messages import extract_message_attributes
from luresift.runtime import new_work_dir, create_local_df
from luresift.sources import files

# 2 ** 14 HyperLogLog registers give distinct counts a standard error of about 0.8%.
_SKETCH_BITS = 14

# The rank error of a percentile is at most the group size divided by this value.
_PERCENTILE_ACCURACY = 1_000


def arrival_day() -> Column:
    """Return the UTC date on which a message arrived."""
    return utc_day(col("arrived_at")).alias("arrival_day")


def partition_by_day(messages_df: DataFrame) -> dict[date, str]:
    """Write messages to Parquet partitioned by UTC arrival day, in one pass. Return each day's path, oldest first."""
    spark = messages_df.sparkSession
    staging_dir = new_work_dir(spark, "days")
    messages_df.select("*", arrival_day()).write.partitionBy("arrival_day").parquet(
        staging_dir
    )
    partition_paths = files.matching(spark, f"{staging_dir}/arrival_day=*")
    return {
        date.fromisoformat(path.rpartition("=")[2]): path for path in partition_paths
    }


def count_messages_by_script(inbox_df: DataFrame) -> DataFrame:
    """Count messages by language, covering all six Indic scripts, and by whether English is mixed in."""
    text = col("text")
    scripts_df = extract_message_attributes(
        inbox_df,
        language=detect_script_language(text),
        latin=uses_script(text, ENGLISH),
    )
    is_mixed = (col("language") != ENGLISH) & col("latin")
    return scripts_df.groupBy("language", is_mixed.alias("mixed")).agg(
        count("*").alias("n_messages")
    )


def build_decision_matrix(verdicts_df: DataFrame) -> DataFrame:
    """Return default and strict verdicts and traffic for all eight combinations of prediction and sender verdict."""
    sender_verdicts = (GENUINE_SENDER, UNVERIFIED_SENDER, FAKE_SENDER, NO_SENDER)
    combinations_df = create_local_df(
        verdicts_df.sparkSession,
        product((0, 1), sender_verdicts),
        "pred INT, sender_verdict STRING",
    )
    group_cols = col("pred"), col("sender_verdict")
    return (
        verdicts_df.select(*group_cols, "scam_prob")
        .unionByName(combinations_df, allowMissingColumns=True)
        .groupBy(*group_cols)
        .agg(
            final_verdict(*group_cols).alias("verdict"),
            final_verdict(*group_cols, strict=True).alias("strict_verdict"),
            count("scam_prob").alias("n_messages"),
            avg("scam_prob").alias("mean_scam_prob"),
        )
    )


def build_verdict_rollup(verdicts_df: DataFrame) -> DataFrame:
    """Count verdicts per day and language, per day, and in total, in one pass."""
    verdict = col("verdict")
    count_conditions = {
        "n_messages": verdict.isNotNull(),
        "n_scam": verdict == SCAM,
        "n_suspicious": verdict == SUSPICIOUS,
        "n_legitimate": verdict == LEGITIMATE,
        "n_high_risk": col("risk_band") == "High",
    }
    scam_recipient = when(verdict == SCAM, col("recipient_id")).alias("target")
    base_counts_df = verdicts_df.groupBy(arrival_day(), "language", scam_recipient).agg(
        *(
            count_if(condition).alias(name)
            for name, condition in count_conditions.items()
        )
    )
    # Unlike ROLLUP, explicit grains allow a grand total row even when the input is empty.
    grains = expr(
        "stack(3, 'day_language', arrival_day, language, 'day', arrival_day, NULL, 'total', NULL, NULL)"
    )
    group_cols = ("grain", "arrival_day", "language")
    default_total_df = create_local_df(
        verdicts_df.sparkSession, [("total",)], "grain STRING"
    )
    return (
        base_counts_df.select(grains.alias(*group_cols), "target", *count_conditions)
        .unionByName(default_total_df, allowMissingColumns=True)
        .groupBy(*group_cols)
        .agg(
            *(coalesce(F.sum(name), lit(0)).alias(name) for name in count_conditions),
            count_distinct("target").alias("n_targets"),
        )
    )


def count_scams_by_kind(scams_df: DataFrame) -> DataFrame:
    """Count scams per language and kind. The input must have ``kind`` and ``mentions`` columns.

    ``n_scams`` counts scams by primary kind, so it sums to the total number of scams, and ``share`` is its
    fraction of the language's total. ``n_mentions`` also includes scams that mention it as a secondary kind.
    """
    is_primary_kind = col("kind") == col("main")
    return (
        scams_df.select(
            "language",
            "sender_key",
            col("kind").alias("main"),
            explode("mentions").alias("kind"),
        )
        .groupBy("language", "kind")
        .agg(
            count_if(is_primary_kind).alias("n_scams"),
            count("*").alias("n_mentions"),
            count_distinct(when(is_primary_kind, col("sender_key"))).alias("n_senders"),
        )
        .withColumn(
            "share",
            col("n_scams") / F.sum("n_scams").over(Window.partitionBy("language")),
        )
    )


def estimate_reach(verdicts_df: DataFrame) -> DataFrame:
    """Estimate distinct senders, recipients and texts per verdict, for each day and for ``all`` days.

    The daily HyperLogLog sketches are merged for the overall estimates, so the messages are read only once.
    """
    sketch_cols = {
        "est_senders": "sender_key",
        "est_recipients": "recipient_id",
        "est_texts": "text_digest",
    }
    daily_df = verdicts_df.groupBy(arrival_day(), "verdict").agg(
        count("*").alias("n_messages"),
        *(
            hll_sketch_agg(column, _SKETCH_BITS).alias(name)
            for name, column in sketch_cols.items()
        ),
    )
    return (
        daily_df.withColumn(
            "period", explode(array(col("arrival_day").cast("string"), lit("all")))
        )
        .groupBy("period", "verdict")
        .agg(
            F.sum("n_messages").alias("n_messages"),
            *(
                hll_sketch_estimate(hll_union_agg(name)).alias(name)
                for name in sketch_cols
            ),
        )
    )


def estimate_score_percentiles(
    scored_df: DataFrame, percentiles: tuple[int, ...] = (10, 50, 75, 90, 99)
) -> DataFrame:
    """Estimate percentiles of ``scam_prob`` per day and language using mergeable sketches."""
    estimates = percentile_approx(
        "scam_prob", [pct / 100 for pct in percentiles], _PERCENTILE_ACCURACY
    )
    return (
        scored_df.groupBy(arrival_day(), "language")
        .agg(
            count("*").alias("n_messages"),
            map_from_arrays(lit(list(percentiles)), estimates).alias("by_pct"),
        )
        .select("*", explode("by_pct").alias("pct", "score_estimate"))
        .select("arrival_day", "language", "pct", "n_messages", "score_estimate")
    )
