"""Skew-tolerant window scans: running totals and nearest non-null values per key.

A window sends all rows of a key to one task. If any key is too large for that, the rows are range-partitioned
by key and sort order. Each partition is scanned independently, then corrected using aggregates of the key's other
partitions. Only a partition's first and last keys can cross its boundaries, so it needs at most two corrections.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    broadcast,
    coalesce,
    col,
    desc,
    last,
    max_by,
    min_by,
    spark_partition_id,
    struct,
    when,
    zeroifnull,
)

from luresift.runtime import materialize

# Keys with more rows than this are split across multiple tasks.
ROWS_PER_WINDOW = 1_000_000


@dataclass(frozen=True)
class WindowScan:
    """An aggregate over the preceding or following rows: the sum of ``value``, or its nearest non-null value."""

    value: Column
    adds_up: bool = False
    looks_ahead: bool = False

    def over(self, value: Column, key: list[str], order: list[str]) -> Column:
        """Build the window expression that applies this scan to ``value``."""
        # Look ahead by reversing the sort order; an unbounded following frame would take quadratic time.
        window = Window.partitionBy(key).orderBy(
            *map(desc if self.looks_ahead else asc, order)
        )
        preceding_frame = window.rowsBetween(Window.unboundedPreceding, -1)
        return (F.sum(value) if self.adds_up else last(value, ignorenulls=True)).over(
            preceding_frame
        )

    def summary(self, order: list[str]) -> Column:
        """Return the partial aggregate that a range of rows contributes to the key's other ranges."""
        if self.adds_up:
            return F.sum(self.value)
        boundary_agg = min_by if self.looks_ahead else max_by
        return boundary_agg(self.value, when(self.value.isNotNull(), struct(*order)))

    def combined(self, *partial_results: Column) -> Column:
        """Merge the partial results of adjacent ranges, which must be ordered nearest first."""
        return (
            sum(map(zeroifnull, partial_results))
            if self.adds_up
            else coalesce(*partial_results)
        )


def sum_before(value: Column) -> WindowScan:
    """Return a scan that sums ``value`` over the preceding rows, defaulting to 0."""
    return WindowScan(value, adds_up=True)


def last_before(value: Column) -> WindowScan:
    """Return a scan for the last non-null ``value`` in the preceding rows."""
    return WindowScan(value)


def first_after(value: Column) -> WindowScan:
    """Return a scan for the first non-null ``value`` in the following rows."""
    return WindowScan(value, looks_ahead=True)


def get_max_rows_per_key(df: DataFrame, key: list[str]) -> int:
    """Return the largest row count of any key."""
    return df.groupBy(key).count().select(F.max("count")).first()[0] or 0


def with_window_scans(
    df: DataFrame, key: list[str], order: list[str], longest: int, **scans: WindowScan
) -> DataFrame:
    """Add a column for each of ``scans``. ``order`` must be unique within each ``key``; nulls sort first.

    ``longest`` is an upper bound on the rows per key. It selects the execution plan and never affects the result.
    """
    if longest <= ROWS_PER_WINDOW:
        window_cols = {
            name: scan.combined(scan.over(scan.value, key, order))
            for name, scan in scans.items()
        }
        return df.withColumns(window_cols)

    partition_cols = {"_key": struct(*key), "_range": spark_partition_id()}
    # Checkpoint so that both sides of the join see the same sampled range boundaries.
    partitioned_df = materialize(
        df.repartitionByRange(*key, *order).withColumns(partition_cols)
    )
    summaries_df = partitioned_df.groupBy(*partition_cols).agg(
        *(scan.summary(order).alias(name) for name, scan in scans.items())
    )
    correction_cols = {
        f"_{name}": scan.over(col(name), ["_key"], ["_range"])
        for name, scan in scans.items()
    }
    corrections_df = (
        summaries_df.withColumns(correction_cols)
        .drop(*scans)
        .dropna("all", subset=list(correction_cols))
    )
    local_cols = {
        name: scan.over(scan.value, list(partition_cols), order)
        for name, scan in scans.items()
    }
    result_cols = {
        name: scan.combined(local_cols[name], col(f"_{name}"))
        for name, scan in scans.items()
    }
    return (
        partitioned_df.join(broadcast(corrections_df), list(partition_cols), "left")
        .withColumns(result_cols)
        .drop(*partition_cols, *correction_cols)
    )
