"""Remove duplicate passages from a corpus using sharded Aho-Corasick automata.

A single automaton of all duplicate passages would not fit on one machine, and scanning every document
with every shard would be quadratic. Instead, documents are partitioned into blocks, each with its own shard:

1. Generate candidates. Count a few anchors per text across the corpus. Only the distinct passages around
   repeated anchors can contain duplicates.
2. Verify. Count the word windows of those passages across the corpus. A subset of the repeated windows
   that covers the rest becomes the phrase list for the block's shard.
3. Match. Compile the phrases into an automaton and scan every document in the block with it.

Counts are aggregated through ``count_exchange``, so very frequent passages do not cause task skew.
"""

from __future__ import annotations

import math
import string
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    lit,
    make_valid_utf8,
    monotonically_increasing_id,
    octet_length,
    pmod,
    xxhash64,
    zeroifnull,
)
from pyspark.sql.types import StructType

from luresift.llm.arrays import (
    ROW_BYTES,
    to_binary_array,
    as_bytes,
    count_per_row,
    lengths_to_offsets,
    positions_within_rows,
    rebatch_by_bytes,
    offsets_to_row_indices,
)
from luresift.llm.count_exchange import (
    REQUEST_SCHEMA,
    CountExchange,
    resolve_key_totals,
)
from luresift.llm.frames import apply_with_passthrough
from luresift.llm.word_windows import KeyCounts, WordWindows, find_consecutive_runs
from luresift.operators.joins import find_skewed_keys
from luresift.runtime import MEGABYTE, materialize

_PASSAGES = "block INT, passage STRING, copies BIGINT"
_PHRASES = "block INT, phrase STRING"
_ADDED = "n_words BIGINT, n_removed BIGINT, removed ARRAY<STRUCT<start: BIGINT, end: BIGINT>>"

# Bytes of phrase text compiled per automaton. An automaton uses about 70 bytes of memory per input byte.
_AUTOMATON_BYTES = 2 * MEGABYTE

_SMALLEST_BLOCK = MEGABYTE // 8
_MAX_FAN_OUT = 4096


def drop_repeated_passages(
    docs: DataFrame, window: int = 35, block_bytes: int = 4 * MEGABYTE
) -> DataFrame:
    """Remove from ``text`` every sequence of ``window`` words that occurs more than once in the corpus.

    Duplicates are detected on the original input, and all occurrences are removed, including repeats within
    one text. Words are compared exactly, ignoring the whitespace between them, and are removed along with
    their trailing whitespace. Adds ``n_words`` (before removal), ``n_removed``, and ``removed`` (the removed
    spans as word offsets, end exclusive).

    Null texts stay null and have zero words. A row is kept even if all its words are removed. Every row
    counts as an occurrence, including duplicates and rows with no ID. Texts of any length are scanned in
    full, and empty input produces empty output. Windows are counted by 128-bit hash, then matched byte for
    byte. ``block_bytes`` is the approximate amount of text a task holds at once and does not affect the result.
    """
    if window < 1:
        raise ValueError("A window needs at least one word.")

    def deduplicate(df: DataFrame) -> DataFrame:
        df = df.withColumn("text", make_valid_utf8(col("text").cast("string")))
        n_bytes = (
            df.select(F.sum(zeroifnull(octet_length("text")) + ROW_BYTES)).first()[0]
            or 0
        )
        n_tasks = min(
            int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")),
            1 + n_bytes // _SMALLEST_BLOCK,
        )
        return _PassageSearch(
            window, max(math.ceil(n_bytes / block_bytes), n_tasks)
        ).run(df)

    return apply_with_passthrough(docs, deduplicate)


@dataclass(frozen=True)
class _PassageSearch:
    window: int
    n_blocks: int

    def run(self, df: DataFrame) -> DataFrame:
        """Run all three steps as a single query that shuffles the texts once and reads them three times."""
        blocks = self._by("block", self._dealt(df))
        candidates = self._count(blocks, self._anchors, self._passages, _PASSAGES)
        passages = self._by("block", candidates)
        shards = self._by(
            "block", self._count(passages, self._fingerprints, self._phrases, _PHRASES)
        )
        schema = StructType([*df.schema, *StructType.fromDDL(_ADDED)])
        return blocks.cogroup(shards).applyInArrow(
            lambda block, shard: self._cut(block, shard), schema
        )

    def _dealt(self, df: DataFrame) -> DataFrame:
        if not find_skewed_keys(df, ["doc_id"]):
            return df.withColumn("block", pmod(xxhash64("doc_id"), lit(self.n_blocks)))
        # Heavily duplicated rows differ only by position, so hash that and checkpoint to keep it stable.
        position_hash = xxhash64(monotonically_increasing_id())
        return materialize(
            df.withColumn("block", pmod(position_hash, lit(self.n_blocks)))
        )

    def _by(self, block: str, df: DataFrame) -> GroupedData:
        """Group by the given block ID column, with exactly one block per task.

        Hash partitioning would leave a third of the tasks idle and overload a few others.
        """
        return (
            df.withColumn(block, col(block).cast("int"))
            .repartitionById(self.n_blocks, block)
            .groupBy(block)
        )

    def _count(
        self,
        blocks: GroupedData,
        count_keys: Callable[[pa.Table], tuple[WordWindows, KeyCounts]],
        build_columns: Callable[[WordWindows, np.ndarray], dict[str, pa.Array]],
        schema: str,
    ) -> DataFrame:
        """Apply ``build_columns`` to the start offsets of each block's windows whose keys repeat in the corpus."""
        exchange = CountExchange.with_hubs(self.n_blocks, _MAX_FAN_OUT)

        def build_requests(block: pa.Table) -> pa.Table:
            _, (keys, counts, _) = count_keys(block)
            return pa.table(
                exchange.request(block["block"][0].as_py(), keys, counts)
                if len(keys)
                else {}
            )

        def extract_duplicates(block: pa.Table, responses: pa.Table) -> pa.Table:
            if not responses.num_rows:
                return pa.table({})
            windows, key_counts = count_keys(block)
            duplicates = pa.table(
                build_columns(
                    windows,
                    windows.starts[
                        key_counts.recurring(
                            resolve_key_totals(key_counts.keys, responses)
                        )
                    ],
                )
            )
            return duplicates.add_column(
                0, "block", pa.repeat(block["block"][0], duplicates.num_rows)
            )

        responses = exchange.answer(blocks.applyInArrow(build_requests, REQUEST_SCHEMA))
        return blocks.cogroup(self._by("sender", responses)).applyInArrow(
            extract_duplicates, schema
        )

    def _windows(self, texts: pa.ChunkedArray) -> WordWindows:
        return WordWindows(texts.combine_chunks().fill_null(""), self.window)

    def _anchors(self, block: pa.Table) -> tuple[WordWindows, KeyCounts]:
        windows = self._windows(block["text"])
        return windows, windows.anchors()

    def _passages(
        self, windows: WordWindows, starts: np.ndarray
    ) -> dict[str, pa.Array]:
        run_starts, run_lengths = find_consecutive_runs(starts)
        passages, counts = pc.value_counts(
            windows.wording(run_starts, run_lengths + self.window - 1)
        ).flatten()
        return {"passage": passages, "copies": counts}

    def _fingerprints(self, block: pa.Table) -> tuple[WordWindows, KeyCounts]:
        windows = self._windows(block["passage"])
        return windows, windows.fingerprints(block["copies"].to_numpy())

    def _phrases(self, windows: WordWindows, starts: np.ndarray) -> dict[str, pa.Array]:
        """Return phrases covering each run of repeated windows: non-overlapping windows plus the run's last one."""
        _, run_lengths = find_consecutive_runs(starts)
        positions = positions_within_rows(run_lengths)
        phrase_starts = starts[
            (positions % self.window == 0)
            | (positions == np.repeat(run_lengths, run_lengths) - 1)
        ]
        return {
            "phrase": pc.unique(
                windows.wording(phrase_starts, np.full(len(phrase_starts), self.window))
            )
        }

    def _cut(self, block: pa.Table, shard: pa.Table) -> pa.Table:
        texts = block["text"].combine_chunks()
        windows = self._windows(block["text"])
        removed = windows.covered(
            np.fromiter(_find_phrase_starts(shard, windows), np.int64)
        )
        output_columns = {
            "text": pc.if_else(
                texts.is_valid(),
                _remove_words(texts.fill_null(""), removed).cast(texts.type),
                texts,
            ),
            "n_words": np.diff(windows.offsets),
            "n_removed": count_per_row(removed, windows.offsets),
            "removed": _stretches(removed, windows.offsets),
        }
        return pa.table(
            {"doc_id": block["doc_id"], "others": block["others"], **output_columns}
        )


def _find_phrase_starts(shard: pa.Table, windows: WordWindows) -> Iterator[int]:
    """Yield the starting word index of every phrase match. The automaton treats each byte as one character."""
    if not shard.num_rows:
        return
    search_text = _pad_with_spaces(
        windows.wording(np.array([0]), np.array([len(windows.words)]))[0]
    )
    word_ends = np.cumsum(pc.binary_length(windows.words).to_numpy() + 1)
    for batch in rebatch_by_bytes(shard.to_batches(), "phrase", _AUTOMATON_BYTES):
        automaton = ahocorasick.Automaton(ahocorasick.STORE_LENGTH)
        for phrase in batch["phrase"]:
            automaton.add_word(_pad_with_spaces(phrase))
        automaton.make_automaton()
        yield from np.searchsorted(
            word_ends, [end for end, _ in automaton.iter(search_text)]
        ) - windows.size + 1


def _pad_with_spaces(words: pa.Scalar) -> str:
    return f" {str(words.as_buffer(), 'latin-1')} "


def _remove_words(texts: pa.Array, removed: np.ndarray) -> pa.Array:
    data, offsets = as_bytes(texts)
    in_word = ~np.isin(np.arange(256), list(string.whitespace.encode()))[data]
    after_boundary = np.append(True, ~in_word)
    after_boundary[offsets] = True
    starts = np.flatnonzero(in_word & after_boundary[:-1])
    next_word_starts = np.append(starts[1:], len(data))
    text_ends = offsets[np.searchsorted(offsets, starts, "right")]
    mask_deltas = np.zeros(len(data) + 1, np.int8)
    mask_deltas[starts[removed]] += 1
    mask_deltas[np.minimum(next_word_starts[: len(starts)], text_ends)[removed]] -= 1
    drop_mask = np.cumsum(mask_deltas[:-1], dtype=np.int8).view(bool)
    return to_binary_array(
        data[~drop_mask],
        offsets - lengths_to_offsets(count_per_row(drop_mask, offsets)),
    )


def _stretches(removed: np.ndarray, offsets: np.ndarray) -> pa.Array:
    # Insert a gap after each text so runs cannot cross text boundaries.
    padded_offsets = offsets + np.arange(len(offsets))
    run_starts, run_lengths = find_consecutive_runs(
        np.flatnonzero(removed) + offsets_to_row_indices(offsets)[removed]
    )
    span_offsets = np.searchsorted(run_starts, padded_offsets)
    starts = run_starts - padded_offsets[offsets_to_row_indices(span_offsets)]
    return pa.ListArray.from_arrays(
        span_offsets,
        pa.StructArray.from_arrays([starts, starts + run_lengths], ["start", "end"]),
    )
