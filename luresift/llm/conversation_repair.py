"""Repair the structure of chat transcripts with minimum-cost edits and record an audit trail.

The input has one row per turn, with ``conv_id``, ``turn``, ``role`` and ``text``. Each turn's role and fault
are encoded as one symbol, ``repair_plans`` computes edits for the symbol strings, and Spark applies them.
"""

from __future__ import annotations

import hashlib
import string
from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_distinct,
    array_join,
    array_max,
    array_min,
    array_prepend,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    element_at,
    flatten,
    floor,
    lag,
    lead,
    lit,
    lower,
    monotonically_increasing_id,
    regexp_extract_all,
    right,
    rtrim,
    sha2,
    size,
    sort_array,
    struct,
    substring,
    to_json,
    transform,
    translate,
    try_sum,
    upper,
    when,
    zeroifnull,
    zip_with,
)

from luresift.functions.common import digest
from luresift.llm import repair_plans as plans
from luresift.llm.frames import sanitized_text, with_computed_columns
from luresift.operators.joins import lookup_join, salted_join
from luresift.operators.ordering import with_row_number
from luresift.runtime import materialize

FAULTS = ("blank", "duplicate", "truncated")
COUNT_COLUMNS = ("gaps", *FAULTS, "illegal", "cost")

_SENTENCE_TERMINATORS = ".!?"
_VALID_ROLE_TRANSITIONS = ("su", "ua", "au")
_TURN_FIELDS = ["turn", "role", "text"]


def repair_conversations(turns: DataFrame, part_rows: int = 4096) -> DataFrame:
    """Repair conversations, returning one row each, or one per ``part`` for those over ``part_rows`` turns.

    Each row has the repaired ``turns`` (``turn``, ``role``, ``text``, ``edit``), an ``is_whole`` flag, and:

    ``gaps``       turn numbers missing between the minimum and the maximum
    ``blank``      turns containing only ASCII whitespace; always deleted
    ``duplicate``  remaining turns that repeat an earlier role and text; always deleted
    ``truncated``  remaining turns without a final sentence terminator; keeping one costs 1
    ``illegal``    invalid role transitions between adjacent turns; roles are compared by first letter
    ``audit``      the edit sequence: Keep (free), Rerole (2), Insert an empty turn (2), Delete (3)
    ``cost``       the minimum total edit cost; ties go to the audit that sorts first in ASCII order

    Turns are sorted by number, nulls first, then by role and text. Null text is blank, a null role is
    unknown, and a repeated row is a duplicate. Rows with a null id form one conversation. ``gaps`` is null on
    64-bit overflow. Text is never truncated, other columns are ignored, and empty input gives empty output.

    Text is shuffled once and never sent to Python. Longer conversations are sorted and repaired across many
    tasks, and only the parts' transfer matrices are combined; ``part_rows`` does not affect the edits.
    """
    role = coalesce(col("role").cast("string"), lit("")).alias("role")
    df = turns.select(
        "conv_id",
        col("turn").cast("long"),
        role,
        sanitized_text().alias("text"),
        _conversation_key(),
    )
    turn_counts = df.groupBy("conv_id").count()
    long_keys = materialize(
        turn_counts.filter(col("count") > part_rows).select(_conversation_key())
    )
    if long_keys.isEmpty():
        return _repair_unsplit(df)
    short_df, long_df = (
        lookup_join(df, long_keys, ["conversation"], how, _TURN_FIELDS)
        for how in ("left_anti", "left_semi")
    )
    return _repair_unsplit(short_df).union(_repair_in_parts(long_df, part_rows))


def summarize_repairs(repaired: DataFrame) -> DataFrame:
    """Return each conversation's ``COUNT_COLUMNS``, ``audit``, and ``repaired_sha256`` of its ``role:text`` lines.

    Partial checksums cannot be merged, so the parts of a long conversation are streamed through one task.
    """
    lines = transform("turns", lambda turn: concat_ws(":", turn["role"], turn["text"]))
    rendered = repaired.withColumn("lines", array_join(lines, "\n"))
    unsplit = rendered.filter("is_whole").select(
        "conv_id", *COUNT_COLUMNS, "audit", sha2("lines", 256).alias("repaired_sha256")
    )
    parts = rendered.filter("NOT is_whole").withColumn(
        "conversation", _conversation_key()
    )
    sorted_parts = (
        parts.select("conversation", "part", "audit", "lines")
        .repartition("conversation")
        .sortWithinPartitions("conversation", "part")
    )
    merged = sorted_parts.groupBy("conversation").applyInArrow(
        _merge_parts, sorted_parts.drop("part").schema
    )
    counts = parts.groupBy("conversation").agg(
        *(try_sum(name).alias(name) for name in COUNT_COLUMNS)
    )
    return unsplit.union(
        counts.join(merged, "conversation").select(
            "conversation.conv_id", *COUNT_COLUMNS, "audit", "lines"
        )
    )


def _conversation_key() -> Column:
    """Return a null-safe join key for ``conv_id``."""
    return struct("conv_id").alias("conversation")


def _repair_unsplit(df: DataFrame) -> DataFrame:
    is_repeat = (
        F.row_number().over(
            Window.partitionBy("conv_id", "role", "text").orderBy("turn")
        )
        > 1
    )
    parts = _collect_turns(
        df.repartition("conv_id").withColumns(
            {"is_repeat": is_repeat, "part": lit(0).cast("long")}
        )
    )
    boundary_cols = {
        "source": lit(plans.START),
        "target": lit(plans.START),
        "before": lit(None).cast("STRUCT<turn: BIGINT, initial: STRING>"),
        "is_last": lit(True),
    }
    return _apply_repairs(parts.withColumns(boundary_cols)).withColumn(
        "is_whole", lit(True)
    )


def _repair_in_parts(df: DataFrame, part_rows: int) -> DataFrame:
    row_number = col("place")
    with_ids = materialize(df.withColumn("copy", monotonically_increasing_id()))
    ordered = with_row_number(with_ids, ["conv_id", *_TURN_FIELDS, "copy"], "place")
    ordered = ordered.withColumn(
        "content", digest(to_json(struct("conv_id", "role", "text")))
    )
    first_occurrences = ordered.groupBy("content").agg(F.min(row_number).alias("first"))
    derived_cols = {
        "is_repeat": row_number > col("first"),
        "part": floor(row_number / part_rows),
    }
    parts = _collect_turns(
        salted_join(
            ordered, first_occurrences, ["content"], row_id=["place"]
        ).withColumns(derived_cols)
    )
    parts = materialize(parts.withColumn("conversation", _conversation_key()))
    repaired = _apply_repairs(
        parts.join(_compute_part_boundaries(parts), ["conversation", "part"])
    )
    return materialize(repaired).withColumn("is_whole", lit(False))


def _collect_turns(df: DataFrame) -> DataFrame:
    """Aggregate to ``(conv_id, part, turns, symbols)``, adding each turn's role ``initial`` and first ``fault``."""
    last_char = right(rtrim("text", lit(string.whitespace)), lit(1))
    initial = substring("role", 1, 1)
    fault = (
        when(last_char == "", "blank")
        .when(col("is_repeat"), "duplicate")
        .when(~last_char.isin(*_SENTENCE_TERMINATORS), "truncated")
    )
    role_symbol = when(initial.isin(*plans.ROLE_SYMBOLS), initial).otherwise(
        plans.OTHER_ROLE
    )
    usable_symbol = when(col("fault").isNull(), role_symbol).when(
        col("fault") == "truncated", upper(role_symbol)
    )
    symbol = usable_symbol.otherwise(plans.UNUSABLE).alias("symbol")
    turn = struct(*_TURN_FIELDS, "is_repeat", "fault", initial.alias("initial"), symbol)
    return (
        df.withColumn("fault", fault)
        .groupBy("conv_id", "part")
        .agg(sort_array(collect_list(turn)).alias("turns"))
        .withColumn("symbols", array_join("turns.symbol", ""))
    )


def _compute_part_boundaries(parts: DataFrame) -> DataFrame:
    """Compute each part's ``source`` and ``target`` states, preceding turn (``before``) and ``is_last`` flag."""

    def compute_transfers(symbols: pa.Array) -> dict[str, pa.Array]:
        matrices = plans.RepairPlanner(symbols).transfers()._asdict()
        return {
            name: pa.FixedSizeListArray.from_arrays(values.ravel(), plans.N_STATES**2)
            for name, values in matrices.items()
        }

    def resolve_states(group: pa.Table) -> pa.Table:
        sorted_parts = group.sort_by("part")
        shape = (-1, plans.N_STATES, plans.N_STATES)
        matrices = (
            pc.list_flatten(sorted_parts[name]).to_numpy().reshape(shape)
            for name in plans.TransferMatrices._fields
        )
        states = pa.array(
            plans.find_boundary_states(plans.TransferMatrices(*matrices)), pa.int32()
        )
        return (
            sorted_parts.select(passthrough_cols)
            .append_column("source", states[:-1])
            .append_column("target", states[1:])
        )

    passthrough_cols = ["conversation", "part", "last"]
    last_turn = element_at("turns", -1)
    df = parts.withColumn(
        "last",
        struct(last_turn["turn"].alias("turn"), last_turn["initial"].alias("initial")),
    )
    matrices = with_computed_columns(
        df.drop("turns"),
        col("symbols"),
        compute_transfers,
        "cost ARRAY<BIGINT>, rank ARRAY<BIGINT>",
    )
    schema = (
        df.select(passthrough_cols)
        .schema.add("source", "integer")
        .add("target", "integer")
    )
    window = Window.partitionBy("conversation").orderBy("part")
    boundary_cols = {
        "before": lag("last").over(window),
        "is_last": lead("part").over(window).isNull(),
    }
    return (
        matrices.drop("symbols")
        .groupBy("conversation")
        .applyInArrow(resolve_states, schema)
        .withColumns(boundary_cols)
    )


def _apply_repairs(parts: DataFrame) -> DataFrame:
    def plan_edits(inputs: pa.Array) -> dict[str, pa.Array]:
        source, target = (
            pc.utf8_slice_codeunits(inputs, i, i + 1).cast(pa.int64()).to_numpy()
            for i in (0, 1)
        )
        cost, script = plans.RepairPlanner(pc.utf8_slice_codeunits(inputs, 2)).cheapest(
            source, target
        )
        return {"cost": cost, "script": script}

    def count_faults(fault: str) -> Column:
        return (
            size(F.filter("turns.fault", lambda x: x == fault))
            .cast("long")
            .alias(fault)
        )

    planner_input = concat_ws(
        "", "source", "target", "symbols", when(col("is_last"), plans.END)
    )
    return with_computed_columns(
        parts, planner_input, plan_edits, "cost BIGINT, script STRING"
    ).select(
        "conv_id",
        "part",
        _count_gaps().alias("gaps"),
        *map(count_faults, FAULTS),
        _count_illegal_transitions().alias("illegal"),
        "cost",
        translate("script", plans.SCRIPT_LETTERS, plans.AUDIT_LETTERS).alias("audit"),
        _build_repaired_turns().alias("turns"),
    )


def _count_gaps() -> Column:
    turn_numbers = array_distinct(
        array_compact(array_prepend("turns.turn", col("before.turn")))
    )
    span = array_max(turn_numbers).cast("decimal(20)") - array_min(turn_numbers) + 1
    return zeroifnull(span - size(turn_numbers)).try_cast("long")


def _count_illegal_transitions() -> Column:
    previous = array_prepend("turns.initial", col("before.initial"))
    transitions = zip_with(
        previous, "turns.initial", lambda prev, curr: concat(prev, curr)
    )
    return size(
        F.filter(
            transitions, lambda transition: ~transition.isin(*_VALID_ROLE_TRANSITIONS)
        )
    ).cast("long")


def _build_repaired_turns() -> Column:
    def apply_edit(opcode: Column, turn: Column) -> Column:
        edit = translate(opcode, plans.SCRIPT_LETTERS, plans.AUDIT_LETTERS)
        role = (
            when(edit == "K", turn["role"])
            .when(lower(opcode) == "u", "user")
            .otherwise("assistant")
        )
        turn_number = when(edit != "I", turn["turn"])
        text = when(edit != "I", turn["text"]).otherwise("")
        return struct(
            turn_number.alias("turn"),
            role.alias("role"),
            text.alias("text"),
            edit.alias("edit"),
        )

    def apply_step(step: Column, turn: Column) -> Column:
        return transform(
            regexp_extract_all(step, lit("[^D]"), 0),
            lambda opcode: apply_edit(opcode, turn),
        )

    # One step per turn, including its preceding inserts, plus an optional step for trailing inserts.
    steps = regexp_extract_all("script", lit("[a-z]*[A-Z]|[a-z]+"), 0)
    return flatten(zip_with(steps, "turns", apply_step))


def _merge_parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    checksum = hashlib.sha256()
    separator = b""
    audits = []
    for batch in batches:
        conversation = batch["conversation"][:1]
        audits += batch["audit"].to_pylist()
        for lines in filter(None, batch["lines"].cast(pa.large_binary()).to_pylist()):
            checksum.update(separator + lines)
            separator = b"\n"
    yield pa.record_batch(
        {
            "conversation": conversation,
            "audit": ["".join(audits)],
            "lines": [checksum.hexdigest()],
        }
    )
