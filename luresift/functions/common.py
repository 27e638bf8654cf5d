"""General-purpose column expressions."""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_remove,
    date_from_unix_date,
    explode,
    floor,
    lit,
    sha2,
    timestamp_seconds,
    unhex,
    unix_seconds,
    when,
)

SECONDS_PER_HOUR = 3600
SECONDS_PER_DAY = 24 * SECONDS_PER_HOUR


def time_bucket(timestamp: Column, bucket_seconds: int) -> Column:
    """Return the index of the fixed-width bucket containing ``timestamp``, counted from the Unix epoch."""
    return floor(unix_seconds(timestamp) / bucket_seconds)


def utc_day(timestamp: Column) -> Column:
    """Return the UTC date of ``timestamp``, regardless of the session time zone."""
    return date_from_unix_date(time_bucket(timestamp, SECONDS_PER_DAY).cast("int"))


def utc_hour(timestamp: Column) -> Column:
    """Truncate ``timestamp`` to the UTC hour, regardless of the session time zone."""
    return timestamp_seconds(
        time_bucket(timestamp, SECONDS_PER_HOUR) * SECONDS_PER_HOUR
    )


def digest(text: Column) -> Column:
    """Return the 32-byte SHA-256 hash of ``text``, for use as a grouping or join key."""
    return unhex(sha2(text, 256))


def lookup_by_key(key: Column, mapping: Mapping) -> Column:
    """Look up ``key`` in ``mapping``, whose values are literals or columns; return null if it is missing."""
    (first_key, first_value), *other_items = mapping.items()
    case_expr = when(key == first_key, lit(first_value))
    for other_key, value in other_items:
        case_expr = case_expr.when(key == other_key, lit(value))
    return case_expr


def filter_strings(cases: Iterable[tuple[Column, str | Column]]) -> Column:
    """Return an array of the non-empty strings whose condition is true, preserving input order."""
    return array_remove(
        array(*(when(condition, text).otherwise("") for condition, text in cases)), ""
    )


def with_pushdown_barrier(value: Column) -> Column:
    """Block predicate pushdown so that downstream filters do not recompute ``value``.

    The result must be used as a top-level column. Catalyst pushes a filter through a projection by
    inlining the projected expression, but cannot do so through a generator.
    """
    return explode(array(value))
