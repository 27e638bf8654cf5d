"""Data skew tests: a heavily duplicated row is spread across partitions and still processed correctly."""

from __future__ import annotations

from collections import Counter

import pytest
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    lit,
    sequence,
    spark_partition_id,
    when,
)

from luresift.llm import line_dedup, packing, secret_scan, simhash
from tests.llm.corpora import BOILERPLATE, SECRET

N_OTHERS, N_COPIES = 200, 1800

# The credential is a fake test value.
DUPLICATE_TEXT = f"{BOILERPLATE}\n{SECRET}"


@pytest.fixture(params=[-1, None])
def docs(request, cluster_like) -> DataFrame:
    row_id = col("id")
    is_duplicate = row_id % 10 > 0
    unique_text = concat_ws(
        "\n",
        lit(BOILERPLATE),
        array_join(sequence(row_id * 100, row_id * 100 + 60), " "),
    )
    return cluster_like.range(N_OTHERS + N_COPIES, numPartitions=16).select(
        when(is_duplicate, lit(request.param).cast("long"))
        .otherwise(row_id)
        .alias("doc_id"),
        when(is_duplicate, DUPLICATE_TEXT).otherwise(unique_text).alias("text"),
    )


def assert_balanced_partitions(df: DataFrame) -> list:
    rows = df.withColumn("task", spark_partition_id()).collect()
    assert max(Counter(row.task for row in rows).values()) < 0.7 * len(rows)
    return rows


def test_line_dedup_removes_boilerplate_from_all_duplicates(docs):
    rows = assert_balanced_partitions(line_dedup.drop_repeated_lines(docs))
    assert Counter(row.n_dropped for row in rows) == {0: 1, 1: N_OTHERS + N_COPIES - 1}
    assert sum(row.text == SECRET for row in rows) == N_COPIES


def test_secret_scan_detects_secret_in_all_duplicates(docs):
    rows = assert_balanced_partitions(secret_scan.find_secrets(docs))
    assert Counter(bool(row.secrets) for row in rows) == {
        False: N_OTHERS,
        True: N_COPIES,
    }


def test_simhash_dedup_keeps_one_copy(docs):
    text_counts = Counter(
        row.text for row in simhash.drop_near_duplicates(docs).collect()
    )
    assert (text_counts[DUPLICATE_TEXT], text_counts.total()) == (1, N_OTHERS + 1)


def test_packing_includes_all_duplicates(docs, codec):
    pieces = assert_balanced_partitions(packing.pack(docs, codec, pool_bytes=20_000))
    token_counts = [piece.doc_tokens for piece in pieces if piece.start == 0]
    assert (len(token_counts), sum(token_counts)) == (
        N_OTHERS + N_COPIES,
        sum(piece.length for piece in pieces),
    )
    assert len({(piece.sequence_id, piece.offset) for piece in pieces}) == len(pieces)
