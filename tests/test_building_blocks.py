"""Tests for joins, ordering and connected components against reference results on skewed data."""

from __future__ import annotations

import random
from pathlib import Path

import pytest
from pyspark.sql.functions import col, expr, lit, spark_partition_id

from luresift.operators import components, joins, ordering
from luresift.runtime import create_local_df
from tests.support import assert_same_rows

pytestmark = pytest.mark.usefixtures("uncoalesced")


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
@pytest.mark.parametrize("broadcast_bytes", [joins.BROADCAST_BYTES, 0])
def test_lookup_join_matches_standard_join(spark, monkeypatch, how, broadcast_bytes):
    monkeypatch.setattr(joins, "BROADCAST_BYTES", broadcast_bytes)
    df = create_local_df(
        spark,
        [(key, 1) for key in [*[0] * 50, *range(20), None]],
        "key INT, payload INT",
    )
    lookup_df = create_local_df(
        spark,
        [(0, "a"), (0, "b"), (3, None), (99, "c"), (None, "d")],
        "key INT, value STRING",
    )
    assert_same_rows(
        joins.lookup_join(df, lookup_df, ["key"], how), df.join(lookup_df, ["key"], how)
    )


@pytest.mark.parametrize("n_distinct_rows", [6400, 1])
def test_lookup_join_distributes_skewed_key_when_broadcast_is_disabled(
    spark, monkeypatch, n_distinct_rows
):
    monkeypatch.setattr(joins, "BROADCAST_BYTES", 0)
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    session.conf.set("spark.sql.adaptive.enabled", False)
    df = session.range(6400, numPartitions=64).withColumns(
        {"id": col("id") % n_distinct_rows, "key": lit(0)}
    )
    joined_df = joins.lookup_join(df, session.range(5).toDF("key"), ["key"])
    assert (
        max(n for _, n in joined_df.groupBy(spark_partition_id()).count().collect())
        < 3200
    )


def test_salted_join_salts_only_skewed_keys_without_checkpointing(spark):
    df = spark.range(9000).withColumn("key", expr("if(id % 3 = 0, -1, id)"))
    ((_, n_salts),) = joins.find_skewed_keys(df, ["key"])
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    existing_checkpoints = set(checkpoint_dir.glob("*/rdd-*"))
    assert (
        joins.salted_join(
            df, spark.range(-1, 3).toDF("key"), ["key"], row_id=["id"]
        ).count()
        == 3002
    )
    assert n_salts > 4
    assert set(checkpoint_dir.glob("*/rdd-*")) <= existing_checkpoints


def test_row_numbers_follow_global_sort_order(spark):
    rng = random.Random(0)
    rows = [
        (rng.choice([0.5, 0.5, rng.random()]), row_id)
        for row_id in rng.sample(range(10**6), 3000)
    ]
    numbered_df = ordering.with_row_number(
        create_local_df(spark, rows, "a DOUBLE, b INT"), ["a", "b"], "n", start=1
    )
    assert sorted(numbered_df.collect()) == [
        (*row, n) for n, row in enumerate(sorted(rows), start=1)
    ]


def test_values_at_ranks_are_exact_regardless_of_distribution(spark):
    rng = random.Random(0)
    groups = {
        0: [-(2**63), 2**63 - 1, *range(5000), *(2**40 + 2**bit for bit in range(30))],
        1: [*[7] * 2000, *(rng.getrandbits(62) for _ in range(3000))],
        2: [42],
    }

    def get_ranks(size):
        return [1, (size + 2) // 3, (size + 1) // 2, max(size - 20, 1), size]

    df = create_local_df(
        spark,
        ((key, value) for key in groups for value in groups[key]),
        "g INT, v BIGINT",
    )
    assert ordering.values_at_ranks(df, col("g"), col("v"), get_ranks) == {
        key: [sorted(values)[rank - 1] for rank in get_ranks(len(values))]
        for key, values in groups.items()
    }


@pytest.mark.parametrize("edges_in_memory", [20, 100_000])
def test_connected_components_of_long_chain_star_pairs_and_self_loop(
    spark, monkeypatch, edges_in_memory
):
    monkeypatch.setattr(components, "EDGES_AT_ONCE", edges_in_memory)
    session = spark.newSession()
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", edges_in_memory)
    edges = [
        *((f"chain-{i:04}", f"chain-{i + 1:04}") for i in range(1000)),
        *(("star-hub", f"star-{i}") for i in range(600)),
        *((f"pair{i}-a", f"pair{i}-b") for i in range(50)),
        ("loop-a", "loop-a"),
    ]
    random.Random(0).shuffle(edges)
    actual = components.connected_components(
        create_local_df(session, edges, "node STRING, other STRING")
    ).collect()

    assert sorted(row.node for row in actual) == sorted(
        {node for edge in edges for node in edge}
    )
    assert all(row.node.split("-")[0] == row.component.split("-")[0] for row in actual)
    assert len({row.component for row in actual}) == 53
