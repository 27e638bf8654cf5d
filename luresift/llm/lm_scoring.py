"""Score documents with an unpruned n-gram language model trained on the whole corpus.

The model is too large for a single machine, so it is never built in full:

1. Texts are tokenized once, in blocks of bounded size.
2. Each block sends its distinct n-grams and local counts through a ``count_exchange`` and receives
   their corpus-wide counts.
3. Each block builds only the part of the automaton reachable from its texts and scores them with it.

N-grams are keyed by 63-bit hashes. Even with a trillion n-grams, only one in ten million has a hash collision.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    monotonically_increasing_id,
    zeroifnull,
)

from luresift.llm.arrays import (
    count_per_row,
    hash_strings,
    lengths_to_offsets,
    rebatch_by_bytes,
    offsets_to_row_indices,
    split_words,
)
from luresift.llm.backoff_automaton import (
    END,
    START,
    BackoffAutomaton,
    NGrams,
    CorpusTotals,
    extract_ngrams,
)
from luresift.llm.count_exchange import (
    REQUEST_SCHEMA,
    CountExchange,
    pack_integers,
    resolve_key_totals,
    unpack_integers,
)
from luresift.llm.frames import sanitized_text
from luresift.runtime import MEGABYTE, materialize

_BLOCK_SCHEMA = "doc_ids ARRAY<BIGINT>, held_out ARRAY<BOOLEAN>, tokens BINARY, token_keys BINARY, n_grams BIGINT"
_SCORE_SCHEMA = (
    "doc_id BIGINT, held_out BOOLEAN, n_tokens BIGINT, n_known BIGINT, train_tokens BIGINT, "
    "base_score DOUBLE, score DOUBLE"
)

# Each hub (reducer) aggregates at most block_bytes / _BYTES_PER_NGRAM n-grams.
_BYTES_PER_NGRAM = 4


def score_documents(
    docs: DataFrame,
    held_out: Column,
    order: int = 2,
    block_bytes: int = 8 * MEGABYTE,
    max_fan_out: int = 4096,
) -> DataFrame:
    """Score every row with a model trained on the rows that are not ``held_out``.

    Each text is tokenized into ASCII-lowercased words plus an end token. The output columns are ``doc_id``,
    ``held_out``, ``n_tokens``, ``n_known`` (tokens seen in training), ``train_tokens`` (training corpus
    size), ``base_score`` (log10 probability under the unigram model) and ``score`` (log10 probability
    under the model of the given ``order``).

    Null or empty text yields only the end token, and long text is not truncated. Duplicate rows and rows
    with a null id are all counted. A null ``held_out`` is treated as true. Without training data, all
    scores are 0. Other columns are ignored, and empty input returns no rows. ``block_bytes`` limits how
    much text a task processes at a time, and ``max_fan_out`` limits how many hubs (reducers) a block sends
    to; neither affects the result.
    """
    held_out = coalesce(held_out, lit(True)).alias("held_out")
    texts = docs.select(
        col("doc_id").cast("long"), held_out, sanitized_text().alias("text")
    )

    def tokenize_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            _tokenize(batch, order)
            for batch in rebatch_by_bytes(batches, "text", block_bytes)
        )

    # Checkpoint to keep block ids and contents stable, since the count responses depend on both.
    blocks_with_ids = texts.mapInArrow(tokenize_batches, _BLOCK_SCHEMA).withColumn(
        "block", monotonically_increasing_id()
    )
    blocks = materialize(blocks_with_ids)
    ngram_count = blocks.select(F.sum("n_grams")).first()[0] or 0
    n_hubs = math.ceil(ngram_count * _BYTES_PER_NGRAM / block_bytes)
    exchange = CountExchange.with_hubs(
        max(n_hubs, docs.sparkSession.sparkContext.defaultParallelism), max_fan_out
    )

    def build_requests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in (
            batch.slice(i, 1) for batch in batches for i in range(batch.num_rows)
        ):
            decoded = _DecodedBlock.of(block, order)
            counts = np.concatenate([ngrams.count for ngrams in decoded.orders])
            yield exchange.request(block["block"][0].as_py(), decoded.keys(), counts)

    answers = materialize(
        exchange.answer(blocks.mapInArrow(build_requests, REQUEST_SCHEMA))
    )
    totals = CorpusTotals(
        *answers.select(
            zeroifnull(F.sum("odd_total")), zeroifnull(F.sum("odd_keys"))
        ).first()
    )

    def score_block(block: pa.Table, block_answers: pa.Table) -> pa.Table:
        return _score_block(block, block_answers, order, totals)

    return (
        blocks.groupBy("block")
        .cogroup(answers.groupBy("sender"))
        .applyInArrow(score_block, _SCORE_SCHEMA)
    )


def _tokenize(texts: pa.RecordBatch, order: int) -> pa.RecordBatch:
    words, offsets = split_words(pc.ascii_lower(texts["text"]))
    words = words.dictionary_encode()
    boundary_tokens = np.tile([START, END], texts.num_rows)
    tokens = np.insert(
        words.indices.to_numpy() + END + 1, np.repeat(offsets, 2)[1:-1], boundary_tokens
    )
    token_keys = np.concatenate(
        [np.array([START, END], np.uint64), hash_strings(words.dictionary) | 1]
    )
    return pa.record_batch(
        {
            "doc_ids": pa.ListArray.from_arrays([0, texts.num_rows], texts["doc_id"]),
            "held_out": pa.ListArray.from_arrays(
                [0, texts.num_rows], texts["held_out"]
            ),
            "tokens": [pack_integers(tokens)],
            "token_keys": [pack_integers(token_keys)],
            "n_grams": [_ngram_count_upper_bound(tokens, len(token_keys), order)],
        }
    )


def _ngram_count_upper_bound(tokens: np.ndarray, vocab_size: int, order: int) -> int:
    """Return an upper bound on a block's key count. N-grams beyond bigrams rarely repeat, so assume they are unique."""
    bigram_keys = np.sort(tokens[:-1].astype(np.int64) * vocab_size + tokens[1:])
    counts_by_order = [
        vocab_size,
        1 + np.count_nonzero(np.diff(bigram_keys)),
        *[len(tokens)] * (order - 2),
    ]
    return sum(counts_by_order[:order])


class _DecodedBlock(NamedTuple):
    """A block's tokens, as a ragged array with one row per text, and its n-grams."""

    tokens: np.ndarray
    offsets: np.ndarray
    orders: list[NGrams]

    @classmethod
    def of(cls, block: pa.RecordBatch | pa.Table, order: int) -> _DecodedBlock:
        tokens = unpack_integers(block["tokens"][0]).astype(np.int32)
        offsets = np.append(np.flatnonzero(tokens == START), len(tokens))
        is_training = np.repeat(
            ~block["held_out"][0].values.to_numpy(False), np.diff(offsets)
        )
        return cls(
            tokens,
            offsets,
            extract_ngrams(
                tokens, unpack_integers(block["token_keys"][0]), is_training, order
            ),
        )

    def keys(self) -> np.ndarray:
        return np.concatenate([ngrams.key for ngrams in self.orders])


def _score_block(
    block: pa.Table, answers: pa.Table, order: int, totals: CorpusTotals
) -> pa.Table:
    tokens, offsets, ngrams_by_order = decoded = _DecodedBlock.of(block, order)
    global_counts = resolve_key_totals(decoded.keys(), answers)
    for ngrams, start in zip(
        ngrams_by_order,
        lengths_to_offsets([len(ngrams.key) for ngrams in ngrams_by_order]),
        strict=False,
    ):
        ngrams.count[:] = global_counts[start : start + len(ngrams.key)]
    is_scored = tokens != START
    token_counts = ngrams_by_order[0].count
    unigram_log_probs = np.log10(totals.unigram(token_counts))[tokens]
    return pa.table(
        {
            "doc_id": block["doc_ids"][0].values,
            "held_out": block["held_out"][0].values,
            "n_tokens": np.diff(offsets) - 1,
            "n_known": count_per_row((token_counts > 0)[tokens] & is_scored, offsets),
            "train_tokens": np.full(len(offsets) - 1, totals.n_tokens),
            "base_score": np.bincount(
                offsets_to_row_indices(offsets), unigram_log_probs * is_scored
            ),
            "score": BackoffAutomaton(ngrams_by_order, totals).score(tokens, offsets),
        }
    )
