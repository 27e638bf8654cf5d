"""Broadcast and salted joins for data with skewed keys."""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    explode,
    lit,
    octet_length,
    pmod,
    sequence,
    spark_partition_id,
    struct,
    to_json,
    xxhash64,
)

from luresift.runtime import MEGABYTE, materialize

BROADCAST_BYTES = 32 * MEGABYTE
_NUMERIC_ROW_BYTES = 64

# Skewed keys are split into salt buckets sized as a fraction of an average task, subject to a minimum size.
_PIECES_PER_TASK = 8
_SMALLEST_PIECE = 32


def lookup_join(
    df: DataFrame,
    lookup_df: DataFrame,
    on: list[str],
    how: str = "inner",
    row_id: Sequence[str] = (),
) -> DataFrame:
    """Join ``df`` to ``lookup_df``, broadcasting it if its measured size is small and using ``salted_join`` if not."""
    lookup_df = materialize(lookup_df)
    size_bytes = (
        lookup_df.select(F.sum(octet_length(to_json(struct("*"))))).first()[0] or 0
    )
    if size_bytes <= BROADCAST_BYTES:
        return df.join(broadcast(lookup_df), on, how)
    return salted_join(df, lookup_df, on, how, row_id)


def salted_join(
    df: DataFrame,
    lookup_df: DataFrame,
    on: list[str],
    how: str = "inner",
    row_id: Sequence[str] = (),
    keys: DataFrame | None = None,
) -> DataFrame:
    """Join ``df``, whose keys may be skewed, to a ``lookup_df`` with few rows per key.

    ``how`` is ``inner``, ``left``, ``left_semi`` or ``left_anti``. Join keys are counted first, from
    ``keys`` if provided as a cheaper source than ``df``. Only skewed keys are salted: their rows are
    bucketed by a hash of ``row_id`` (by default the whole row) and the source partition id, which spreads
    even duplicate rows and does not depend on row order. The matching lookup rows are replicated for
    each salt. Spark's built-in skew handling is not enough: it skips joins adjacent to an aggregation
    on the same key, as most of these are.
    """
    return _salt_and_join(
        df,
        lookup_df,
        on,
        how,
        row_id,
        find_skewed_keys(df if keys is None else keys, on),
    )


def plan_repeated_lookup(
    df: DataFrame, on: str, n_keys: int, row_id: Sequence[str]
) -> Callable[[DataFrame], DataFrame]:
    """Plan a ``lookup_join`` once, for repeatedly joining ``df`` to tables with one number per numeric key."""
    if n_keys * _NUMERIC_ROW_BYTES <= BROADCAST_BYTES:
        return lambda lookup_df: df.join(broadcast(lookup_df), on)
    skewed_keys = find_skewed_keys(df, [on])
    return lambda lookup_df: _salt_and_join(
        df, lookup_df, [on], "inner", row_id, skewed_keys
    )


def _salt_and_join(
    df: DataFrame,
    lookup_df: DataFrame,
    on: list[str],
    how: str,
    row_id: Sequence[str],
    skewed_keys: list[tuple[int, int]],
) -> DataFrame:
    if not skewed_keys:
        return df.join(lookup_df, on, how)
    values_sql = ", ".join(
        f"({key_hash}L, {count}L)" for key_hash, count in skewed_keys
    )
    salt_counts = broadcast(
        df.sparkSession.sql(f"VALUES {values_sql} AS busy(_key, _pieces)")
    )
    key = xxhash64(*(col(name).cast(df.schema[name].dataType) for name in on))
    n_salts = coalesce("_pieces", lit(1))
    row_hash = xxhash64(spark_partition_id(), *(row_id or [to_json(struct("*"))]))
    salted, replicated = (
        side.withColumn("_key", key)
        .join(salt_counts, "_key", "left")
        .withColumn("_salt", salt)
        .drop("_key", "_pieces")
        for side, salt in [
            (df, pmod(row_hash, n_salts)),
            (lookup_df, explode(sequence(lit(0), n_salts - 1))),
        ]
    )
    return salted.join(replicated, [*on, "_salt"], how).drop("_salt")


def find_skewed_keys(df: DataFrame, on: list[str]) -> list[tuple[int, int]]:
    """Return the hash and salt bucket count of each skewed key; at most a few keys per shuffle partition."""
    target_buckets = _PIECES_PER_TASK * int(
        df.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    counts = df.groupBy(xxhash64(*on)).count().persist()
    try:
        bucket_size = max(
            (counts.select(F.sum("count")).first()[0] or 0) / target_buckets,
            _SMALLEST_PIECE,
        )
        return [
            (key, math.ceil(size / bucket_size))
            for key, size in counts.filter(col("count") > bucket_size).collect()
        ]
    finally:
        counts.unpersist()
