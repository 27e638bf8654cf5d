"""Distributed ranks and row numbers for data too large for a single window partition."""

from __future__ import annotations

from collections.abc import Callable, Iterable
from itertools import accumulate
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    count,
    lit,
    monotonically_increasing_id,
    shiftright,
    when,
)

from luresift.runtime import materialize, create_local_df

# monotonically_increasing_id() stores the row number in this many low bits, and the partition id above them.
_ROW_BITS = 33

# Each search pass splits a value range into at most 2 ** _CELL_BITS + 1 buckets.
_CELL_BITS = 11


def _partition_by_range(rows: DataFrame, order_by: list[Column | str]) -> DataFrame:
    """Range-partition and sort the rows, adding the partition id ``_range`` and the row index ``_place`` within it."""
    row_id = col("_slot")
    ordered = rows.repartitionByRange(*order_by).sortWithinPartitions(*order_by)
    # Checkpoint so that all downstream reads see the same sampled range bounds and row ids.
    numbered = materialize(ordered.withColumn("_slot", monotonically_increasing_id()))
    position_cols = {
        "_range": shiftright(row_id, _ROW_BITS),
        "_place": row_id % (1 << _ROW_BITS),
    }
    return numbered.withColumns(position_cols).drop("_slot")


def with_row_number(
    rows: DataFrame, order_by: list[Column | str], output_col: str, start: int = 0
) -> DataFrame:
    """Add consecutive global row numbers from ``start``; ``order_by`` must uniquely identify each row.

    ``rows`` is evaluated twice, first to sample range bounds; materialize it if that is costly.
    """
    partitioned = _partition_by_range(rows, order_by)
    # One row per partition is collected here and broadcast below.
    sizes = sorted(partitioned.groupBy("_range").count().collect())
    starts = accumulate((size for _, size in sizes), initial=start)
    offsets = [
        (partition_id, offset)
        for (partition_id, _), offset in zip(sizes, starts, strict=False)
    ]
    offsets_df = broadcast(
        create_local_df(rows.sparkSession, offsets, "_range BIGINT, _first BIGINT")
    )
    numbered = partitioned.join(offsets_df, "_range").withColumn(
        output_col, col("_first") + col("_place")
    )
    return numbered.drop("_range", "_place", "_first")


class _ValueRange(NamedTuple):
    """A group's values in ``[low, high]``, covering the ranks in ``(below, top]``."""

    group: int
    low: int
    high: int
    below: int
    top: int


def values_at_ranks(
    rows: DataFrame, group: Column, value: Column, ranks: Callable[[int], Iterable[int]]
) -> dict[int, list[int]]:
    """Return the integer values at the 1-based ranks ``ranks(size)`` for each of a small number of groups.

    The input rows are never sorted or shuffled. Each pass builds a fixed-size histogram around every
    target rank and keeps the bucket that contains it, so 64-bit values are resolved exactly in at most
    six passes.
    """
    group_values = rows.select(group.alias("group"), value.alias("value"))
    targets = [
        (rank, _ValueRange(group_id, low, high, 0, size))
        for group_id, low, high, size in _collect_group_bounds(group_values, "group")
        for rank in ranks(size)
    ]
    while unresolved := {
        span for rank, span in targets if rank < span.top and span.low < span.high
    }:
        buckets = _cut(group_values, list(unresolved))
        targets = [
            (rank, next(b for b in buckets.get(span, [span]) if rank <= b.top))
            for rank, span in targets
        ]
    result: dict[int, list[int]] = {}
    for _, span in targets:
        result.setdefault(span.group, []).append(span.high)
    return result


def _collect_group_bounds(group_values: DataFrame, key: str) -> list:
    return sorted(
        group_values.groupBy(key)
        .agg(F.min("value"), F.max("value"), count("*"))
        .collect()
    )


def _cut(
    group_values: DataFrame, spans: list[_ValueRange]
) -> dict[_ValueRange, list[_ValueRange]]:
    """Split each of the disjoint ``spans`` into its non-empty buckets, in ascending order."""

    def assign_bucket(span_index: int, span: _ValueRange) -> Column:
        in_span = (col("group") == span.group) & col("value").between(
            span.low, span.high
        )
        shift = max(0, (span.high - span.low).bit_length() - _CELL_BITS)
        return when(in_span, array(lit(span_index), shiftright("value", shift)))

    bucketed = group_values.withColumn(
        "cell", coalesce(*(assign_bucket(*entry) for entry in enumerate(spans)))
    )
    buckets: dict[_ValueRange, list[_ValueRange]] = {span: [] for span in spans}
    for (span_index, _), low, high, size in _collect_group_bounds(
        bucketed.dropna(subset="cell"), "cell"
    ):
        span = spans[span_index]
        rank_offset = buckets[span][-1].top if buckets[span] else span.below
        buckets[span].append(
            _ValueRange(span.group, low, high, rank_offset, rank_offset + size)
        )
    return buckets
