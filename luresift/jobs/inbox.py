"""Analysis job: produce a verdict and an explanation for each inbox message."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    collect_list,
    concat_ws,
    format_string,
    sort_array,
    struct,
)

from luresift.analysis import MessageAnalyzer, with_advice
from luresift.errors import JobError
from luresift.model.word_removal import explain
from luresift.operators.flags import explode_raised_flags
from luresift.operators.messages import (
    get_readable_messages,
    get_rejected_messages,
    drop_blank_messages,
)
from luresift.runtime import run_concurrently, create_local_df
from luresift.sources.tables import INBOX
from luresift.sources.versions import publish

VERDICT_COLUMNS = [
    *(
        "sms_id",
        "language",
        "processed",
        "scam_prob",
        "pred",
        "risk_band",
        "flags",
        "sender_verdict",
        "verdict",
    ),
    *("sender_reasons", "sender_warnings"),
    *("advice_case", "scam_percent", "headline", "reasons", "tip_topics", "tips"),
]

_MAX_DISPLAY_WORDS = 10


def analyze(
    spark: SparkSession,
    inbox: str,
    model: str,
    output: str,
    registry: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Produce one verdict with an explanation for each inbox message.

    Writes ``verdicts`` (returned) and ``rejects`` (null or blank text) under ``output``.
    """
    messages = INBOX.read(spark, inbox)
    classified = MessageAnalyzer.load(spark, model, registry, strict).judge(
        get_readable_messages(messages)
    )
    verdicts, _ = run_concurrently(
        spark,
        [
            lambda: publish(
                with_advice(classified).select(VERDICT_COLUMNS), f"{output}/verdicts"
            ),
            lambda: publish(get_rejected_messages(messages), f"{output}/rejects"),
        ],
    )
    return verdicts


def check_message(
    spark: SparkSession,
    text: str,
    model: str,
    sender: str | None = None,
    registry: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Classify a single message and include its red flag details and the words that most affect its score."""
    message = drop_blank_messages(
        create_local_df(
            spark, [(0, sender, text)], "sms_id BIGINT, sender STRING, text STRING"
        )
    )
    if message.isEmpty():
        raise JobError("The message is blank; there is nothing to judge.")
    analyzer = MessageAnalyzer.load(spark, model, registry, strict)
    top_words = explain(message, analyzer.model).filter(
        col("word_rank") <= _MAX_DISPLAY_WORDS
    )
    flag_details = _collect_lines_per_message(
        explode_raised_flags(message),
        "flag_no",
        concat_ws(": ", "severity", "detail"),
        "flag_details",
    )
    word_weights = _collect_lines_per_message(
        top_words,
        "word_rank",
        format_string("%s %+.3f", "word", "weight"),
        "word_weights",
    )
    verdict = with_advice(analyzer.judge(message)).select(
        *VERDICT_COLUMNS, "content_label", "confidence"
    )
    return (
        verdict.join(flag_details, "sms_id", "left")
        .join(word_weights, "sms_id", "left")
        .drop("sms_id")
    )


def _collect_lines_per_message(
    df: DataFrame, order_col: str, line: Column, output_col: str
) -> DataFrame:
    lines = sort_array(collect_list(struct(order_col, line.alias("line"))))["line"]
    return df.groupBy("sms_id").agg(lines.alias(output_col))
