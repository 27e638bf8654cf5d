"""Prepare the raw inbox for classification by deduplicating redelivered messages and dropping blank ones."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, posexplode, when

from luresift.functions.text import clean, has_content
from luresift.runtime import MEGABYTE, fills_cluster, repartition_if_small


def repartition_if_tiny(inbox: DataFrame) -> DataFrame:
    """Repartition a tiny inbox, which Spark would coalesce; the deduplication shuffle distributes larger ones."""
    return repartition_if_small(inbox, "sms_id", bytes_per_core=2 * MEGABYTE)


def deduplicate_messages(inbox: DataFrame) -> DataFrame:
    """Return one row per ``sms_id``. Duplicates are dropped within each task first, then across tasks."""
    return repartition_if_tiny(inbox).dropDuplicates(["sms_id"])


def drop_blank_messages(messages: DataFrame) -> DataFrame:
    """Drop rows whose text is null or blank."""
    return messages.filter(has_content(col("text")))


def get_readable_messages(inbox: DataFrame) -> DataFrame:
    """Return the distinct messages whose text is neither null nor blank."""
    return deduplicate_messages(drop_blank_messages(inbox))


def transform_distinct_messages(
    inbox: DataFrame, transform: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Apply ``transform``, which adds columns or filters row by row, to the rows of ``get_readable_messages``.

    A large inbox is transformed before deduplication, so only the rows and columns that the caller keeps
    are shuffled. A small one is shuffled first, to use all cores.
    """
    if fills_cluster(inbox):
        return transform(drop_blank_messages(inbox)).dropDuplicates(["sms_id"])
    return transform(get_readable_messages(inbox))


def get_rejected_messages(inbox: DataFrame) -> DataFrame:
    """Return the distinct messages with null or blank text, along with the rejection ``reason``."""
    text = col("text")
    rejected = inbox.filter(~has_content(text)).dropDuplicates(["sms_id"])
    return rejected.withColumn(
        "reason", when(text.isNull(), "null_text").otherwise("blank_text")
    )


def extract_message_attributes(inbox: DataFrame, **attributes: Column) -> DataFrame:
    """Return ``sms_id`` and the given ``attributes`` for each distinct readable message.

    Deduplication runs after the attributes are computed, so a large inbox never shuffles its text column.
    """
    readable = drop_blank_messages(repartition_if_tiny(inbox))
    return (
        readable.withColumns(attributes)
        .select("sms_id", *attributes)
        .dropDuplicates(["sms_id"])
    )


def explode_message_items(
    inbox: DataFrame, items: Column, number: str, name: str
) -> DataFrame:
    """Return one row per distinct message and non-null element of ``items``, with its 1-based position.

    As in ``extract_message_attributes``, only the extracted values are shuffled.
    """
    exploded = repartition_if_tiny(inbox).select(
        "sms_id", posexplode(items).alias(number, name)
    )
    return exploded.dropna(subset=name).withColumn(number, col(number) + 1).distinct()


def with_processed(messages: DataFrame) -> DataFrame:
    """Add the cleaned ``text`` as ``processed``, unless that column already exists."""
    if "processed" in messages.columns:
        return messages
    return messages.withColumn("processed", clean(col("text")))
