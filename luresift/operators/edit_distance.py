"""Exact similarity join for names within edit distance 2, using only equi-joins.

This is a segment filter (Li, Deng, Wang and Feng, "Pass-Join", 2011) with more segments than strictly required.
Two edits leave four of a name's six segments unchanged, so each name is indexed under every combination of four,
and probed at the few offsets that two edits can produce. A single segment would be a poor blocking key for
hosts, most of which share a suffix.

Names under the same long parent domain still share a key. Oversized blocks are refined by splitting the key's
two wildcard segments into six again, so a name is never compared with a large block of dissimilar names.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from itertools import combinations, product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    expr,
    floor,
    inline,
    levenshtein,
    lit,
    substr,
    xxhash64,
)

from luresift.operators.joins import lookup_join
from luresift.runtime import materialize

MAX_EDITS = 2

# Block size above which splitting the names again is cheaper than comparing them.
CROWD = 256

_SEGMENTS = 6


def find_pairs_within_two_edits(names: DataFrame, others: DataFrame) -> DataFrame:
    """Return ``(name, other, distance)`` for all pairs with a Levenshtein distance of 0 to 2 code points.

    Both inputs must have a single column of distinct, non-null strings, and both are read several times.
    """
    sought, filed = (
        df.toDF(column).select(
            column, lit(0).cast("long").alias("key"), col(column).alias("rest")
        )
        for df, column in [(names, "name"), (others, "other")]
    )
    candidates = reduce(DataFrame.union, _candidates(sought, filed))
    with_distance = candidates.withColumn(
        "distance", levenshtein("name", "other", MAX_EDITS)
    )
    return with_distance.filter(col("distance") >= 0).distinct()


def _candidates(sought: DataFrame, filed: DataFrame) -> Iterator[DataFrame]:
    while True:
        sought, filed = _cut(
            sought, "name", _iter_wildcard_layouts(shifted=True)
        ), _cut(filed, "other", _iter_wildcard_layouts(shifted=False))
        # Names that differ in at most two positions are all true matches, so splitting cannot shrink their block.
        block_sizes = filed.filter(F.length("rest") > MAX_EDITS).groupBy("key").count()
        hot_keys = materialize(block_sizes.filter(col("count") > CROWD).select("key"))
        is_last_pass = hot_keys.isEmpty()
        small_blocks = (
            filed
            if is_last_pass
            else lookup_join(filed, hot_keys, ["key"], "left_anti")
        )
        yield lookup_join(
            sought.drop("rest"), small_blocks.drop("rest"), ["key"], row_id=["name"]
        ).select("name", "other")
        if is_last_pass:
            return
        sought, filed = (
            materialize(lookup_join(df, hot_keys, ["key"]).distinct())
            for df in (sought, filed)
        )


def _iter_wildcard_layouts(shifted: bool) -> Iterator[tuple[int, ...]]:
    """Yield the segment boundaries of two wildcard spans, followed by a possible length change for each."""
    for first, second in combinations(range(_SEGMENTS), 2):
        if second == first + 1:
            bounds, deltas = (first, *[second + 1] * 3), product(
                range(-MAX_EDITS, MAX_EDITS + 1), [0]
            )
        else:
            bounds, deltas = (first, first + 1, second, second + 1), product(
                (-1, 0, 1), repeat=2
            )
        yield from ((*bounds, *delta) for delta in (deltas if shifted else [(0, 0)]))


def _cut(df: DataFrame, name: str, layouts: Iterator[tuple[int, ...]]) -> DataFrame:
    """Emit one row per layout, hashing the fixed parts of ``rest`` into ``key`` and leaving only its wildcard spans."""
    *bounds, first_delta, second_delta = fields = [
        "a",
        "b",
        "c",
        "d",
        "first_growth",
        "second_growth",
    ]
    total_delta = col(first_delta) + col(second_delta)
    length = F.length("rest") - total_delta
    shifts = [0, col(first_delta), col(first_delta), total_delta]
    a, b, c, d = (
        floor(length * col(bound) / _SEGMENTS) + shift
        for bound, shift in zip(bounds, shifts, strict=True)
    )

    def slice_rest(start: Column, end: Column) -> Column:
        return substr("rest", start + 1, end - start)

    key = xxhash64(
        "key",
        length,
        *bounds,
        slice_rest(lit(0), a),
        slice_rest(b, c),
        slice_rest(d, F.length("rest")),
    )
    layout_array = expr(f"array({', '.join(f'struct{layout}' for layout in layouts)})")
    return (
        df.select("*", inline(layout_array).alias(*fields))
        .filter((length >= 0) & (a <= b) & (c <= d))
        .select(
            name,
            key.alias("key"),
            concat(slice_rest(a, b), slice_rest(c, d)).alias("rest"),
        )
    )
