"""Select the vocabulary terms used as features and compute their inverse document frequencies."""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence
from functools import reduce
from operator import or_

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    desc,
    greatest,
    inline,
    least,
    lit,
    posexplode,
)

from luresift.functions.common import lookup_by_key
from luresift.model.features import FeatureExpressions
from luresift.operators.messages import with_processed
from luresift.operators.splits import filter_valid_labels
from luresift.operators.terms import CHAR, WORD, sum_term_occurrences
from luresift.runtime import materialize, repartition_if_small

# Number of most frequent terms to keep per feature block. This bounds the size of every broadcast.
TERM_LIMITS = {WORD: 15_000, CHAR: 20_000}

# Word terms come before character terms, each in code point order.
_TERM_KEY = ["block", "term"]
_TERM_ORDER = [("block", "descending"), ("term", "ascending")]


def prepare_documents(
    labelled: DataFrame, key: str = "msg_id", **derived_cols: Column
) -> DataFrame:
    """Preprocess the rows with valid labels and materialize them for reuse across training passes.

    ``text`` is replaced by ``processed`` and any ``derived_cols`` computed from it.
    """
    return materialize(
        with_processed(repartition_if_small(filter_valid_labels(labelled), key))
        .withColumns(derived_cols)
        .drop("text")
    )


def fit_vocabulary(
    documents: DataFrame, limits: Mapping[str, int] = TERM_LIMITS
) -> pa.Table:
    """Return ``(feature_id, block, term, corpus_freq, doc_freq, idf)`` for the most frequent terms."""
    return fit_vocabularies(documents, [lit(True)], [documents.count()], limits)[0]


def fit_vocabularies(
    documents: DataFrame,
    subsets: Sequence[Column],
    sizes: Sequence[int],
    limits: Mapping[str, int] = TERM_LIMITS,
) -> list[pa.Table]:
    """Fit one vocabulary per subset of the documents, such as cross-validation training sets.

    Each subset is counted separately, so rows outside it cannot leak into its vocabulary. The
    documents are still scanned only twice in total: to find the most frequent terms, then to count
    their document frequencies. ``sizes`` are the subsets' row counts.
    """
    subset_flags = {
        f"in_{i}": predicate.cast("int") for i, predicate in enumerate(subsets)
    }
    flagged_df = documents.filter(reduce(or_, subsets)).withColumns(subset_flags)
    top_terms = _select_top_terms(flagged_df, list(subset_flags), limits)
    doc_freqs = _count_document_frequencies(
        flagged_df, list(subset_flags), top_terms.group_by(_TERM_KEY).aggregate([])
    )

    def build_vocabulary(subset_col: str, n_documents: int) -> pa.Table:
        terms = (
            top_terms.filter(pc.field("member") == subset_col)
            .join(doc_freqs, _TERM_KEY)
            .sort_by(_TERM_ORDER)
        )
        doc_freq = terms[subset_col].to_numpy()
        columns = {name: terms[name] for name in (*_TERM_KEY, "corpus_freq")}
        idf = np.log((1 + n_documents) / (1 + doc_freq)) + 1
        return pa.table(
            {
                "feature_id": np.arange(len(terms)),
                **columns,
                "doc_freq": doc_freq,
                "idf": idf,
            }
        )

    return list(map(build_vocabulary, subset_flags, sizes))


def truncate_vocabulary(vocabulary: pa.Table, limits: Mapping[str, int]) -> pa.Table:
    """Truncate a vocabulary as if it were refitted with ``limits``, which must not exceed the original limits."""
    ranked = vocabulary.sort_by([("corpus_freq", "descending"), ("term", "ascending")])
    top_per_block = (
        ranked.filter(pc.equal(ranked["block"], block)).slice(0, limit)
        for block, limit in limits.items()
    )
    truncated = pa.concat_tables(top_per_block).sort_by(_TERM_ORDER)
    return truncated.set_column(0, "feature_id", pa.array(np.arange(len(truncated))))


def merge_vocabularies(
    vocabularies: Sequence[pa.Table],
) -> tuple[pa.Table, list[np.ndarray]]:
    """Return the union of the vocabularies' ``(block, term)`` pairs, and each vocabulary's indices into it."""
    terms = (
        pa.concat_tables(vocabularies)
        .group_by(_TERM_KEY)
        .aggregate([])
        .sort_by(_TERM_ORDER)
    )
    indexed_terms = terms.append_column("at", pa.array(np.arange(len(terms))))
    return terms, [
        np.sort(indexed_terms.join(vocabulary, _TERM_KEY, join_type="left semi")["at"])
        for vocabulary in vocabularies
    ]


def _select_top_terms(
    flagged_df: DataFrame, subset_cols: list[str], limits: Mapping[str, int]
) -> pa.Table:
    """Return the top ``(member, block, term, corpus_freq)`` rows per subset and block, breaking ties by term."""
    block_counts = [
        sum_term_occurrences(flagged_df, block, subset_cols).withColumn(
            "block", lit(block)
        )
        for block in limits
    ]
    frequencies = reduce(DataFrame.union, block_counts)
    if len(subset_cols) > 1:
        frequencies = materialize(
            prune_rare_terms(materialize(frequencies), subset_cols, limits)
        )
    top_term_dfs = (
        frequencies.select(
            lit(subset_col).alias("member"),
            *_TERM_KEY,
            col(subset_col).alias("corpus_freq"),
        )
        .filter((col("block") == block) & (col("corpus_freq") > 0))
        .orderBy(desc("corpus_freq"), "term")
        .limit(limit)
        for subset_col in subset_cols
        for block, limit in limits.items()
    )
    return reduce(DataFrame.union, top_term_dfs).toArrow()


def prune_rare_terms(
    frequencies: DataFrame, subset_cols: list[str], limits: Mapping[str, int]
) -> DataFrame:
    """Filter out terms too rare to be in any subset's vocabulary. Requires at least two ``subset_cols``.

    If enough terms to fill a block's limit reach some frequency in every subset, no subset selects a rarer term.
    """
    # This collects one row per distinct frequency: at most sqrt(2 * n) rows for n term occurrences.
    histogram = frequencies.groupBy("block", least(*subset_cols)).count().collect()
    remaining_slots = dict(limits)
    min_freqs = dict.fromkeys(limits, 0)
    for block, frequency, n_terms in sorted(histogram, reverse=True):
        if 0 < remaining_slots[block] <= n_terms:
            min_freqs[block] = frequency
        remaining_slots[block] -= n_terms
    return frequencies.filter(
        greatest(*subset_cols) >= lookup_by_key(col("block"), min_freqs)
    )


def _count_document_frequencies(
    flagged_df: DataFrame, subset_cols: list[str], terms: pa.Table
) -> pa.Table:
    """Return ``terms`` with a document frequency column appended for each subset."""
    counts = count_frequencies_per_partition(
        flagged_df, subset_cols, FeatureExpressions(flagged_df.sparkSession, terms)
    )
    counts = counts.groupBy("at").sum(*subset_cols).toArrow()
    for subset_col, subset_counts in zip(subset_cols, counts.columns[1:], strict=True):
        doc_freq = np.bincount(counts["at"], subset_counts, len(terms)).astype(np.int64)
        terms = terms.append_column(subset_col, pa.array(doc_freq))
    return terms


def count_frequencies_per_partition(
    documents: DataFrame, weight_cols: list[str], features: FeatureExpressions
) -> DataFrame:
    """Sum each of ``weight_cols`` over the documents containing a term, per partition and term index ``at``.

    A document has hundreds of terms, so they are aggregated within the partition instead of exploded into rows.
    """
    load_index = features.index_loader()
    dimensions = features.dimensions

    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        index = load_index()
        sums = np.zeros((len(weight_cols), dimensions))
        for batch in batches:
            batch_weights = [
                batch[name].fill_null(0).to_numpy().astype(float)
                for name in weight_cols
            ]
            for row_offset, matches in index.pieces(batch["processed"].fill_null("")):
                for term_sums, doc_weights in zip(sums, batch_weights, strict=True):
                    term_sums += np.bincount(
                        matches.term, doc_weights[row_offset:][matches.row], dimensions
                    )
        term_indices = np.flatnonzero(sums.any(axis=0))
        yield pa.record_batch(
            [term_indices, *sums[:, term_indices].astype(np.int64)],
            ["at", *weight_cols],
        )

    schema = ", ".join(f"`{name}` BIGINT" for name in ["at", *weight_cols])
    return documents.select("processed", *weight_cols).mapInArrow(
        aggregate_partition, schema
    )


def compute_term_weights(
    documents: DataFrame, vocabulary: pa.Table, key: str = "msg_id"
) -> DataFrame:
    """Return the feature table in long format: ``(key, block, term, weight)``.

    The vocabulary's size is capped, so it is safe to broadcast.
    """
    spark = documents.sparkSession
    term_lookup = broadcast(
        spark.createDataFrame(vocabulary.select(["feature_id", *_TERM_KEY]))
    )
    return (
        documents.select(
            key, inline(array(FeatureExpressions(spark, vocabulary).sparse_lists()))
        )
        .select(key, "weights", posexplode("feature_ids").alias("at", "feature_id"))
        .join(term_lookup, "feature_id")
        .select(key, *_TERM_KEY, col("weights")[col("at")].alias("weight"))
    )
