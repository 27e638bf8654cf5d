"""Remove boilerplate by deduplicating lines across documents."""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    array_join,
    btrim,
    col,
    collect_set,
    count,
    length,
    lit,
    posexplode,
    sequence,
    sha2,
    size,
    split,
    substring,
    transform,
    unhex,
    when,
)

from luresift.functions.common import with_pushdown_barrier
from luresift.llm.frames import (
    document_key,
    lowercase_ascii,
    join_documents,
    apply_with_passthrough,
    sanitized_text,
)
from luresift.operators.joins import salted_join
from luresift.runtime import materialize

_HASH_BYTES = 16


def drop_repeated_lines(
    docs: DataFrame, min_documents: int = 3, min_length: int = 20
) -> DataFrame:
    """Remove boilerplate lines from ``text``, and add ``n_lines`` (the original count) and ``n_dropped``.

    Text is split on line feeds, and lines are normalized by trimming ASCII whitespace and lowercasing A-Z.
    A normalized line of at least ``min_length`` code points found in at least ``min_documents`` documents
    is kept only in the document with the largest id, which retains every occurrence.

    Rows with the same id count as one document, as do all rows with a null id, which sorts lowest.
    Null or empty text counts as one empty line and is returned unchanged. Text with all its lines dropped
    becomes empty. Runtime is linear in text length, and empty input gives empty output.

    Lines are counted by hash. Text is shuffled once, to join it with the line positions to drop.
    """
    drop_positions = _find_boilerplate_positions(docs, min_documents, min_length)
    return apply_with_passthrough(docs, lambda df: _rebuild_text(df, drop_positions))


def _split_lines() -> Column:
    return split(sanitized_text(), "\n")


def _find_boilerplate_positions(
    docs: DataFrame, min_documents: int, min_length: int
) -> DataFrame:
    """Return ``(document, lost)`` for each affected document, where ``lost`` holds the line positions to drop."""
    line = btrim("line", lit(string.whitespace))
    line_hash = substring(unhex(sha2(lowercase_ascii(line), 256)), 1, _HASH_BYTES)
    occurrences = materialize(
        docs.select("text", with_pushdown_barrier(document_key()).alias("document"))
        .select("document", posexplode(_split_lines()).alias("position", "line"))
        .filter(length(line) >= min_length)
        .select("document", "position", line_hash.alias("line_hash"))
    )
    repeated_lines = (
        occurrences.select("line_hash", "document.doc_id")
        .distinct()
        .groupBy("line_hash")
        .agg(count("*").alias("n_documents"), F.max("doc_id").alias("keeper"))
        .filter(col("n_documents") >= min_documents)
    )
    return (
        salted_join(
            occurrences, repeated_lines, ["line_hash"], row_id=["document", "position"]
        )
        .filter(~col("document.doc_id").eqNullSafe(col("keeper")))
        .groupBy("document")
        .agg(collect_set("position").alias("lost"))
    )


def _rebuild_text(df: DataFrame, drop_positions: DataFrame) -> DataFrame:
    lines = col("lines")
    is_unchanged = col("lost").isNull()
    keep_positions = array_except(sequence(lit(0), size(lines) - 1), "lost")
    cleaned_text = array_join(
        transform(keep_positions, lambda position: lines[position]), "\n"
    )
    return (
        join_documents(
            df.withColumn("document", document_key()), drop_positions, "left"
        )
        .withColumn("lines", _split_lines())
        .select(
            "doc_id",
            when(is_unchanged, col("text")).otherwise(cleaned_text).alias("text"),
            "others",
            size(lines).cast("long").alias("n_lines"),
            when(is_unchanged, 0)
            .otherwise(size("lost"))
            .cast("long")
            .alias("n_dropped"),
        )
    )
