"""Audit what each filter in a cleaning pipeline removes, for every permutation of the filters.

Documents are scanned once and reduced to a bitmask of the filters they fail. A mask is removed at a given
step by exactly those permutations whose prefix is filters it passes followed by one it fails. Permutations
with a common prefix are contiguous in lexicographic order, starting at the prefix's Lehmer rank. A mask's
counts are therefore added at the start of each interval and subtracted at its end (a difference array), and
cumulative sums over the ranks give each permutation's totals without cross joining documents to permutations.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Mapping, Sequence
from functools import reduce
from itertools import permutations
from operator import add

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    bool_or,
    broadcast,
    coalesce,
    col,
    count_if,
    explode,
    getbit,
    length,
    lit,
    regexp_count,
    regexp_extract_all,
    sequence,
    size,
    when,
    zeroifnull,
)

from luresift.functions.common import digest
from luresift.llm.frames import sanitized_text
from luresift.operators.joins import salted_join
from luresift.runtime import materialize, create_local_df

# The broadcast tables grow factorially with the number of filters; at seven they have 170,000 rows.
MAX_FILTERS = 7

# Sentinel for a filter that rejects any document with the same text as one with a smaller id.
DUPLICATE_FILTER = "later copy"

MIN_WORDS = 50
MIN_DISTINCT_PERCENT = 65
MAX_CAPITALS_PERCENT = 5

# Maps each loss metric to the label column it counts.
_LOSS_LABELS = {"good_lost": "quality", "toxic_lost": "toxic"}
_COUNT_COLUMNS = ("removed", *_LOSS_LABELS)


def standard_filters() -> dict[str, Column | str]:
    """Return the default failure conditions: A too short, B too repetitive, C too many capitals, D markup, E duplicate."""
    text = sanitized_text()
    words = regexp_extract_all(text, lit(r"[^\x20\x09-\x0D]+"), 0)
    counts = (
        size(words),
        size(array_distinct(words)),
        regexp_count(text, lit("[A-Z]")),
        length(text),
    )
    n_words, n_distinct, n_capitals, n_characters = (
        count.cast("long") for count in counts
    )
    return {
        "A": n_words < MIN_WORDS,
        "B": 100 * n_distinct < MIN_DISTINCT_PERCENT * n_words,
        "C": 100 * n_capitals > MAX_CAPITALS_PERCENT * n_characters,
        "D": text.rlike("[#$%&*|]"),
        "E": DUPLICATE_FILTER,
    }


def audit_filters(
    docs: DataFrame,
    labels: DataFrame,
    filters: Mapping[str, Column | str] | None = None,
    part: str = "source",
) -> DataFrame:
    """Return one row per value of the ``part`` column, ``filter_order`` and ``step``, including zero counts.

    ``filters`` maps single-letter names to a failure condition or to ``DUPLICATE_FILTER``.
    Each metric counts documents within the part:

    ``kept``          remaining after this step
    ``removed``       removed at this step
    ``redundant``     failing this step's filter, but removed earlier
    ``unique_fails``  failing only this step's filter
    ``good_lost``     removed at this step, with ``quality`` 1 in ``labels``; likewise for ``toxic_lost``
    ``shapley``       removed by this step's filter, summed over all permutations

    Null text and null parts are treated as empty strings, and a null condition passes. Duplicates are detected
    across parts, regardless of other filters. Repeated rows are counted individually and are not duplicates of
    each other; rows with a null id are excluded from duplicate detection. An id has a label if any of its rows
    does. Text is measured in full, other columns are ignored, and empty input gives empty output.
    """
    filters = dict(sorted((standard_filters() if filters is None else filters).items()))
    if not 1 <= len(filters) <= MAX_FILTERS or any(len(name) != 1 for name in filters):
        raise ValueError(
            f"An audit takes one to {MAX_FILTERS} filters, each named by one letter."
        )
    return _sweep_permutations(
        _count_masks(docs, labels, list(filters.values()), part), list(filters)
    )


def lehmer_rank(prefix: Sequence[int], n_filters: int) -> int:
    """Return the zero-based lexicographic rank of the first full permutation that starts with ``prefix``."""
    digits = (
        item - sum(earlier < item for earlier in prefix[:i])
        for i, item in enumerate(prefix)
    )
    return sum(
        digit * math.factorial(n_filters - 1 - i) for i, digit in enumerate(digits)
    )


def iter_interval_endpoints(n_filters: int) -> Iterator[tuple[int, int, int, int]]:
    """Yield ``(mask, step, rank, sign)`` for each interval of permutations that remove a mask at a step.

    ``sign`` is 1 at the start of the interval and -1 at its exclusive end.
    """
    for step in range(1, n_filters + 1):
        for prefix in permutations(range(n_filters), step):
            start_rank = lehmer_rank(prefix, n_filters)
            prefix_mask = sum(1 << item for item in prefix)
            for mask in range(1 << n_filters):
                if mask & prefix_mask == 1 << prefix[-1]:
                    yield mask, step, start_rank, 1
                    yield mask, step, start_rank + math.factorial(n_filters - step), -1


def _count_masks(
    docs: DataFrame, labels: DataFrame, filters: list[Column | str], part: str
) -> DataFrame:
    """Return each ``(part, mask)`` with the ``_COUNT_COLUMNS`` that removing its documents would contribute."""
    predicates = {
        1 << bit: predicate
        for bit, predicate in enumerate(filters)
        if predicate is not DUPLICATE_FILTER
    }
    duplicate_bits = (1 << len(filters)) - 1 - sum(predicates)
    doc_masks = materialize(
        docs.select(
            "doc_id",
            coalesce(col(part).cast("string"), lit("")).alias("part"),
            reduce(
                add,
                (
                    when(predicate, bit).otherwise(0)
                    for bit, predicate in predicates.items()
                ),
                lit(0),
            ).alias("mask"),
            digest(sanitized_text()).alias("content"),
        )
    )
    id_ranges = doc_masks.groupBy("content").agg(
        F.min("doc_id").alias("original"), F.max("doc_id").alias("last")
    )
    duplicate_groups = id_ranges.filter(col("original") < col("last")).drop("last")
    doc_labels = labels.groupBy("doc_id").agg(
        *(bool_or(col(name) == 1).alias(name) for name in _LOSS_LABELS.values())
    )
    with_originals = salted_join(
        doc_masks, duplicate_groups, ["content"], "left", ["doc_id"]
    ).drop("content")
    mask = col("mask") + when(
        col("doc_id") > col("original"), duplicate_bits
    ).otherwise(0)
    return materialize(
        salted_join(
            with_originals,
            doc_labels,
            ["doc_id"],
            "left",
            ["part", "mask"],
            keys=doc_masks,
        )
        .groupBy("part", mask.alias("mask"))
        .agg(
            F.count("*").alias("removed"),
            *(count_if(label).alias(loss) for loss, label in _LOSS_LABELS.items()),
        )
    )


def _sweep_permutations(mask_counts: DataFrame, names: list[str]) -> DataFrame:
    spark = mask_counts.sparkSession
    bits = range(len(names))
    endpoints = broadcast(
        create_local_df(
            spark,
            iter_interval_endpoints(len(names)),
            "mask INT, step INT, rank INT, sign INT",
        )
    )
    steps = [
        (rank, step, "".join(names[bit] for bit in order), order[step - 1])
        for rank, order in enumerate(permutations(bits))
        for step in range(1, len(names) + 1)
    ]
    filter_orders = broadcast(
        create_local_df(
            spark, steps, "rank INT, step INT, filter_order STRING, filter INT"
        )
    )

    def count_docs_where(condition: Column) -> Column:
        return F.sum(when(condition, col("removed")).otherwise(0))

    part_totals = mask_counts.groupBy("part").agg(
        F.sum("removed").alias("n_documents"),
        array(*(count_docs_where(getbit("mask", lit(bit)) == 1) for bit in bits)).alias(
            "fails"
        ),
        array(*(count_docs_where(col("mask") == 1 << bit) for bit in bits)).alias(
            "fails_alone"
        ),
    )
    deltas = (
        mask_counts.join(endpoints, "mask")
        .groupBy("part", "step", "rank")
        .agg(
            *(
                F.sum(col("sign") * col(metric)).alias(metric)
                for metric in _COUNT_COLUMNS
            )
        )
    )
    rank_window = Window.partitionBy("part", "step").orderBy("rank")
    step_window = Window.partitionBy("part", "rank").orderBy("step")
    filter_index = col("filter")
    return (
        part_totals.withColumn(
            "rank", explode(sequence(lit(0), lit(math.factorial(len(names)) - 1)))
        )
        .join(filter_orders, "rank")
        .join(deltas, ["part", "step", "rank"], "left")
        .repartition("part")
        .withColumns(
            {
                metric: F.sum(zeroifnull(metric)).over(rank_window)
                for metric in _COUNT_COLUMNS
            }
        )
        .select(
            "part",
            "filter_order",
            "step",
            (col("n_documents") - F.sum("removed").over(step_window)).alias("kept"),
            "removed",
            (col("fails")[filter_index] - col("removed")).alias("redundant"),
            col("fails_alone")[filter_index].alias("unique_fails"),
            *_LOSS_LABELS,
            F.sum("removed")
            .over(Window.partitionBy("part", filter_index))
            .alias("shapley"),
        )
    )
