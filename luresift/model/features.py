"""Column expressions over a broadcast vocabulary. They require no shuffle and also work in streaming queries."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import cache
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf, regexp_replace
from pyspark.sql.types import DataType

from luresift.functions.text import INDIC_RANGES, WORD_CHARACTERS
from luresift.model.term_index import TermMatches, TermIndex
from luresift.runtime import create_local_df

# Maximum number of terms to broadcast, about 50 MB per Python worker.
BROADCAST_TERMS = 500_000

# Contributions that are equal when rounded to this many decimals are ranked as ties.
RANKING_DECIMALS = 9


@cache
def token_separators(spark: SparkSession) -> str:
    """Return the characters that remain after cleaning but are never part of a token, per Spark's Unicode version."""
    indic_chars = create_local_df(
        spark, [["".join(map(chr, chain(*INDIC_RANGES)))]], "text STRING"
    )
    return indic_chars.select(
        regexp_replace("text", f"[{WORD_CHARACTERS}]", "")
    ).first()[0]


class FeatureExpressions:
    """Feature expressions over the ``processed`` column, for a table of terms sorted by ``feature_id``."""

    def __init__(self, spark: SparkSession, terms: pa.Table) -> None:
        if terms.num_rows > BROADCAST_TERMS:
            raise ValueError(
                f"{terms.num_rows} terms are too many to broadcast; the limit is {BROADCAST_TERMS}."
            )
        # Spark ML needs at least one dimension, even if the vocabulary is empty.
        self.dimensions = max(terms.num_rows, 1)
        index = TermIndex(terms.combine_chunks(), token_separators(spark))
        self._index = spark.sparkContext.broadcast(cloudpickle.dumps(index))

    def index_loader(self) -> Callable[[], TermIndex]:
        """Return a function that deserializes the broadcast index inside a task."""
        broadcast_index = self._index
        return lambda: cloudpickle.loads(broadcast_index.value)

    def column(
        self,
        aggregate: Callable[[TermIndex, TermMatches], pa.Array],
        return_type: DataType | str,
    ) -> Column:
        """Build a column by applying ``aggregate`` to each text's vocabulary matches."""
        load_index = self.index_loader()

        def aggregate_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            index = load_index()
            for texts in batches:
                yield index.apply(aggregate, texts)

        return arrow_udf(aggregate_batches, return_type)("processed")

    def positions(self) -> Column:
        """Return the vocabulary row positions of the terms in each text."""
        return self.column(
            lambda index, matches: matches.as_lists(matches.term.astype(np.int32)),
            "ARRAY<INT>",
        )

    def known_counts(self) -> Column:
        """Count the occurrences of in-vocabulary terms in each feature block."""

        def count_by_block(index: TermIndex, matches: TermMatches) -> pa.Array:
            counts = np.bincount(
                2 * matches.row + index.is_char[matches.term],
                matches.tf,
                2 * matches.n_rows,
            )
            return pa.StructArray.from_arrays(
                list(counts.astype(np.int64).reshape(-1, 2).T), ["word", "char"]
            )

        return self.column(count_by_block, "STRUCT<word: BIGINT, char: BIGINT>")

    def sparse_lists(self) -> Column:
        """Return the TF-IDF vector as parallel arrays of ascending feature ids and their weights."""

        def build_sparse_lists(index: TermIndex, matches: TermMatches) -> pa.Array:
            lists = [
                matches.as_lists(index.column("feature_id")[matches.term]),
                matches.as_lists(index.weights(matches)),
            ]
            return pa.StructArray.from_arrays(lists, ["feature_ids", "weights"])

        return self.column(
            build_sparse_lists,
            "STRUCT<feature_ids: ARRAY<BIGINT>, weights: ARRAY<DOUBLE>>",
        )

    def ml_vector(self) -> Column:
        """Return the TF-IDF vector as a sparse Spark ML vector, indexed by vocabulary row position."""
        dimensions = self.dimensions

        def build_vectors(index: TermIndex, matches: TermMatches) -> pa.Array:
            fields = {
                "type": pa.array(np.zeros(matches.n_rows, np.int8)),
                "size": pa.array(np.full(matches.n_rows, dimensions, np.int32)),
                "indices": matches.as_lists(matches.term.astype(np.int32)),
                "values": matches.as_lists(index.weights(matches)),
            }
            return pa.StructArray.from_arrays(list(fields.values()), list(fields))

        return self.column(build_vectors, VectorUDT())

    def dot_product(self) -> Column:
        """Return the sum of TF-IDF weight times ``coef`` over each text's in-vocabulary terms."""
        return self.column(
            lambda index, matches: pa.array(index.dot_products(matches), pa.float64()),
            "DOUBLE",
        )

    def strongest_contributions(self, top_k: int) -> Column:
        """Return the ``top_k`` contributions to ``dot_product`` by absolute value, breaking ties by ``feature_id``."""

        def select_top_contributions(
            index: TermIndex, matches: TermMatches
        ) -> pa.Array:
            contributions = index.weights(matches) * index.column("coef")[matches.term]
            top_indices = matches.strongest(
                np.abs(contributions).round(RANKING_DECIMALS), top_k
            )
            top_terms = index.table.select(["block", "term"]).take(
                matches.term[top_indices]
            )
            fields = [
                *(column.combine_chunks() for column in top_terms.columns),
                pa.array(contributions[top_indices]),
            ]
            structs = pa.StructArray.from_arrays(
                fields, ["block", "term", "contribution"]
            )
            return matches._replace(row=matches.row[top_indices]).as_lists(structs)

        return self.column(
            select_top_contributions,
            "ARRAY<STRUCT<block: STRING, term: STRING, contribution: DOUBLE>>",
        )
