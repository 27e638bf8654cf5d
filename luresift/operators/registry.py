"""Build snapshots and version history of the brand code registry from its change feed."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, coalesce, col, lit, struct, upper, when

from luresift.functions.common import lookup_by_key
from luresift.functions.sender import is_brand_code
from luresift.functions.text import strip
from luresift.operators.timelines import (
    first_after,
    last_before,
    get_max_rows_per_key,
    sum_before,
    with_window_scans,
)

# A changelog entry records a code's state as of changed_at, which is null for original listings.
ENTRY_SCHEMA = (
    "code STRING, original BOOLEAN, changed_at TIMESTAMP, change_id BIGINT, listed BOOLEAN, "
    "brand STRING, sector STRING"
)

_UPSERT = "upsert"
_DELETE = "delete"


def _validate_changes(changes: DataFrame) -> DataFrame:
    code = upper(strip(col("code")))
    rejection_reason = (
        when(code.isNull() | ~is_brand_code(code), "bad_code")
        .when(
            col("change_kind").isNull() | ~col("change_kind").isin(_UPSERT, _DELETE),
            "unknown_kind",
        )
        .when(col("changed_at").isNull(), "no_time")
    )
    return changes.withColumns({"clean_code": code, "reason": rejection_reason})


def get_invalid_changes(changes: DataFrame) -> DataFrame:
    """Return the invalid changes as received, deduplicated by ``change_id``, with a rejection ``reason``."""
    return (
        _validate_changes(changes)
        .dropna(subset="reason")
        .drop("clean_code")
        .dropDuplicates(["change_id"])
    )


def changes_to_entries(changes: DataFrame) -> DataFrame:
    """Convert the valid changes to changelog entries."""
    valid_changes = _validate_changes(changes).filter(col("reason").isNull())
    return valid_changes.select(
        col("clean_code").alias("code"),
        lit(False).alias("original"),
        "changed_at",
        "change_id",
        (col("change_kind") == _UPSERT).alias("listed"),
        "brand",
        "sector",
    )


def registry_to_entries(registry: DataFrame) -> DataFrame:
    """Convert the initial registry rows to changelog entries."""
    return registry.select(
        "code",
        lit(True).alias("original"),
        lit(None).cast("timestamp").alias("changed_at"),
        lit(None).cast("long").alias("change_id"),
        lit(True).alias("listed"),
        "brand",
        "sector",
    )


def build_changelog(registry: DataFrame, changes: DataFrame) -> DataFrame:
    """Union the initial registry and its valid changes into a full changelog."""
    return registry_to_entries(registry).unionByName(changes_to_entries(changes))


def latest_entries(entries: DataFrame) -> DataFrame:
    """Return the latest entry per code. Deletes are kept as tombstones so a stale upsert cannot restore a code."""
    entry = struct("changed_at", "change_id", "listed", "brand", "sector")
    latest = entries.groupBy("code").agg(
        bool_or("original").alias("original"), F.max(entry).alias("entry")
    )
    return latest.select("code", "original", "entry.*")


def _find_state_transitions(
    entries: DataFrame, max_rows_per_key: int, *tracked_columns: str
) -> DataFrame:
    """Find when a code is listed, withdrawn or updated in ``tracked_columns``. ``was_listed`` is its prior status."""
    is_listed = col("listed")
    was_listed = coalesce("before.listed", lit(False))
    state = struct(
        is_listed, *(when(is_listed, col(name)).alias(name) for name in tracked_columns)
    ).alias("state")
    states = entries.groupBy("code", "changed_at").agg(
        F.max(struct("change_id", state))["state"].alias("state")
    )
    return (
        with_window_scans(
            states,
            ["code"],
            ["changed_at"],
            max_rows_per_key,
            before=last_before(col("state")),
        )
        .filter(
            when(was_listed, col("state") != col("before")).otherwise(
                col("state.listed")
            )
        )
        .select("code", "changed_at", "state.*", was_listed.alias("was_listed"))
    )


def compute_listing_deltas(entries: DataFrame) -> DataFrame:
    """Return ``(code, changed_at, step)``, where ``step`` is 1 when a code is listed and -1 when it is withdrawn."""
    delta = when(col("listed"), 1).otherwise(-1)
    return _find_state_transitions(
        entries, get_max_rows_per_key(entries, ["code"])
    ).select("code", "changed_at", delta.alias("step"))


def build_listing_history(entries: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history with one row per listing ``version``, valid over ``[valid_from, valid_to)``.

    A null bound is unbounded. Timestamp ties are resolved by the highest change id, and no-op changes create no
    version. ``opened_as`` is original, added, updated or relisted; ``closed_as`` is updated or withdrawn.
    """
    max_rows_per_key = get_max_rows_per_key(entries, ["code"])
    is_listed = col("listed")
    scans = {
        "n_earlier": sum_before(is_listed.cast("int")),
        "next": first_after(struct("changed_at", is_listed)),
    }
    versions = with_window_scans(
        _find_state_transitions(entries, max_rows_per_key, "brand", "sector"),
        ["code"],
        ["changed_at"],
        max_rows_per_key,
        **scans,
    )
    opened_as = (
        when(col("changed_at").isNull(), "original")
        .when(col("n_earlier") == 0, "added")
        .when(col("was_listed"), "updated")
        .otherwise("relisted")
    )
    return versions.filter(is_listed).select(
        "code",
        (col("n_earlier") + 1).alias("version"),
        "brand",
        "sector",
        col("changed_at").alias("valid_from"),
        col("next.changed_at").alias("valid_to"),
        opened_as.alias("opened_as"),
        lookup_by_key(col("next.listed"), {True: "updated", False: "withdrawn"}).alias(
            "closed_as"
        ),
    )


def build_registry_snapshot(latest: DataFrame) -> DataFrame:
    """Build the current registry from the output of ``latest_entries``, with each code's ``outcome``."""
    outcome = (
        when(col("changed_at").isNull(), "kept")
        .when(col("original"), "updated")
        .otherwise("added")
    )
    return latest.filter("listed").select(
        "code", "brand", "sector", "changed_at", outcome.alias("outcome")
    )
