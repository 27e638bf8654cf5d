"""Test conversation repair against a brute-force search over all edits. All chat turns are synthetic."""

from __future__ import annotations

import random
import re
from collections import Counter
from itertools import product

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import spark_partition_id

from luresift.llm import re_pair
from luresift.llm.arrays import lengths_to_offsets
from luresift.llm.conversation_repair import repair_conversations, summarize_repairs
from luresift.runtime import create_local_df
from tests.llm import brute_force
from tests.llm.corpora import EDGE_CASE_TEXTS, with_conflicting_columns

ROLES = [
    "user",
    "assistant",
    "user",
    "assistant",
    "system",
    "tool",
    "User",
    "uncle",
    "",
    None,
]


def table(spark, conversations: dict):
    rows = [
        (conv_id, *turn) for conv_id, turns in conversations.items() for turn in turns
    ]
    random.Random(0).shuffle(rows)
    return create_local_df(
        spark, rows, "conv_id BIGINT, turn BIGINT, role STRING, text STRING"
    )


def assert_matches_brute_force(spark, conversations: dict, **options) -> None:
    turns_df = with_conflicting_columns(
        table(spark, conversations), "part", "turns", "fault", "conversation", "cost"
    )
    actual = summarize_repairs(repair_conversations(turns_df, **options)).collect()
    assert len(actual) == len(conversations)
    for conv_id, *report in actual:
        assert tuple(report) == brute_force.conversation_report(
            conversations[conv_id]
        ), conversations[conv_id]


def generate_messy_conversations(n_conversations: int, longest: int) -> dict:
    rng = random.Random(longest)
    texts = [
        *EDGE_CASE_TEXTS,
        "Yes.",
        "Really?! \t\n",
        "No!\N{NO-BREAK SPACE}",
        *(f"Point {i}." for i in range(30)),
    ]

    def generate_turn() -> tuple:
        return (
            rng.choice([None, *range(-2, longest)]),
            rng.choice(ROLES),
            rng.choice(texts),
        )

    return {
        conv_id: [generate_turn() for _ in range(rng.randint(1, longest))]
        for conv_id in [None, *range(n_conversations)]
    }


def test_all_short_role_and_fault_sequences_match_brute_force(spark):
    templates = [
        *product(["system", "user", "assistant", "tool"], ["Turn {}.", "Turn {}"]),
        ("user", ""),
    ]
    sequences = (
        sequence
        for length in range(1, 5)
        for sequence in product(templates, repeat=length)
    )
    conversations = {
        conv_id: [(i, role, text.format(i)) for i, (role, text) in enumerate(sequence)]
        for conv_id, sequence in enumerate(sequences)
    }
    assert_matches_brute_force(spark, conversations)


@pytest.mark.parametrize("part_rows", [1, 5, 4096])
def test_handles_nulls_ties_and_duplicates_across_part_sizes(cluster_like, part_rows):
    assert_matches_brute_force(
        cluster_like, generate_messy_conversations(150, longest=14), part_rows=part_rows
    )


def test_repaired_turns_include_edit_codes(spark):
    turns = [
        (0, "system", "Be brief."),
        (2, "assistant", "Hi."),
        (3, "tool", "And?"),
        (3, "tool", "And?"),
    ]
    (repaired,) = repair_conversations(
        table(spark, {7: [*turns, (4, "assistant", "x" * 2_000_000 + ".")]})
    ).collect()
    assert (repaired.audit, repaired.cost, repaired.gaps, repaired.is_whole) == (
        "KIKRDK",
        7,
        1,
        True,
    )
    assert [
        (turn.turn, turn.role, len(turn.text), turn.edit) for turn in repaired.turns
    ] == [
        (0, "system", 9, "K"),
        (None, "user", 0, "I"),
        (2, "assistant", 3, "K"),
        (3, "user", 4, "R"),
        (4, "assistant", 2_000_001, "K"),
    ]


def test_large_conversation_is_split_across_partitions_with_same_result(cluster_like):
    rng = random.Random(1)
    long_conversation = [
        (i, rng.choice(ROLES[:6]), f"Turn {i}{rng.choice('..?,')}") for i in range(6000)
    ]
    turns_df = table(
        cluster_like,
        {
            0: long_conversation + [(None, "user", "Hello?")] * 3000,
            1: long_conversation[:9],
        },
    )
    parts_df = repair_conversations(turns_df, part_rows=200)
    sizes = parts_df.select(spark_partition_id(), F.length("audit")).collect()
    assert (
        max(
            Counter(
                partition_id for partition_id, size in sizes for _ in range(size)
            ).values()
        )
        < 5000
    )
    assert sorted(summarize_repairs(parts_df).collect()) == sorted(
        summarize_repairs(repair_conversations(turns_df, part_rows=10_000)).collect()
    )
    sorted_parts = parts_df.filter("conv_id = 0").orderBy("part").collect()
    assert re.fullmatch(
        "s?(ua)+", "".join(turn.role[0] for part in sorted_parts for turn in part.turns)
    )


def test_empty_input_returns_no_rows_and_extreme_turn_numbers_do_not_overflow(spark):
    assert summarize_repairs(repair_conversations(table(spark, {}))).isEmpty()
    extremes_df = table(
        spark, {0: [(-(2**63), "user", "Hi."), (2**63 - 1, "assistant", "Hi.")]}
    )
    assert repair_conversations(extremes_df).select("gaps", "audit").first() == (
        None,
        "KK",
    )


def test_re_pair_grammar_expands_to_input_and_shares_rules():
    rng = random.Random(2)
    sequences = [
        [0] * rng.randrange(4) + [1, 2] * rng.randint(1, 300) + [rng.randrange(4)]
        for _ in range(200)
    ]
    grammar = re_pair.compress(
        np.concatenate(sequences),
        lengths_to_offsets(list(map(len, sequences))),
        n_terminals=4,
    )
    expansions = [[terminal] for terminal in range(4)]
    for left, right in np.concatenate(grammar.levels):
        expansions.append(expansions[left] + expansions[right])
    assert [expansions[root] for root in grammar.roots] == sequences
    assert expansions[4] == [1, 2]
    assert len(expansions) < sum(map(len, sequences)) / 50
