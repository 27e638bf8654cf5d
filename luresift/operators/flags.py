"""Red flag reports: the flags raised by each message, and the prevalence of each flag."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    concat,
    concat_ws,
    count,
    count_if,
    element_at,
    lit,
    posexplode,
    when,
)

from luresift.functions.red_flags import RED_FLAGS
from luresift.operators.messages import explode_message_items


def _get_flag_field(field: str) -> Column:
    """Look up ``field`` for the flag at the 1-based index ``flag_no``."""
    return element_at(lit([getattr(flag, field) for flag in RED_FLAGS]), col("flag_no"))


def explode_raised_flags(inbox: DataFrame) -> DataFrame:
    """Return one row per distinct message and raised flag, with severity, evidence and an explanation."""
    matches = array(*(flag.match(col("text")) for flag in RED_FLAGS))
    evidence = when(_get_flag_field("quotable"), col("match"))
    quotation = concat(lit('The message says "'), evidence, lit('".'))
    return explode_message_items(inbox, matches, "flag_no", "match").select(
        "sms_id",
        "flag_no",
        _get_flag_field("name").alias("flag"),
        _get_flag_field("severity").alias("severity"),
        evidence.alias("evidence"),
        concat_ws(" ", quotation, _get_flag_field("why")).alias("detail"),
    )


def prevalence(messages: DataFrame, group_cols: list[str]) -> DataFrame:
    """Compute the count and share of messages raising each flag per group, including flags with zero matches."""
    counts = array(*(count_if(flag.raised(col("text"))) for flag in RED_FLAGS))
    return (
        messages.groupBy(*group_cols)
        .agg(count("*").alias("n_messages"), counts.alias("counts"))
        .select("*", posexplode("counts").alias("position", "n_flagged"))
        .withColumn("flag_no", col("position") + 1)
        .select(
            *group_cols,
            _get_flag_field("name").alias("flag"),
            _get_flag_field("severity").alias("severity"),
            "n_messages",
            "n_flagged",
            (col("n_flagged") / col("n_messages")).alias("flagged_share"),
        )
    )
