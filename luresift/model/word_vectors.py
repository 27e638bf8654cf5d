"""Learn word embeddings from unlabelled messages to handle out-of-vocabulary tokens.

Each token is represented by its positive pointwise mutual information (PPMI) with its context tokens,
which is what skip-gram vectors approximate (Levy, Goldberg and Dagan, 2015). Signed feature hashing reduces
this sparse vector to a few dimensions while roughly preserving cosine similarity. Training uses only
aggregations and joins, so the vocabulary is never collected and need not fit on a single machine.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    arrow_udf,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    explode,
    get,
    inline,
    lit,
    log,
    pmod,
    posexplode,
    posexplode_outer,
    regexp_extract_all,
    signum,
    size,
    sort_array,
    struct,
    xxhash64,
)

from luresift.functions.text import WORD_CHARACTERS, tokens
from luresift.operators.joins import lookup_join
from luresift.runtime import materialize

MIN_MESSAGES = 5
DIMENSIONS = 256
NEIGHBOURS = 5

# Number of known-token embeddings per broadcast (about 32 MB).
KNOWN_TOKENS_PER_BATCH = 16_000

# Co-occurrence weight for each offset in the context window.
_CONTEXT_WEIGHTS = {-2: 1, -1: 4, 1: 4, 2: 1}

# Context distribution smoothing reduces PMI's bias towards rare contexts.
_SMOOTHING = 0.75

_N_HASHES = 2
_ROWS_PER_BATCH = 256
_RANKING_SCHEMA = "ARRAY<STRUCT<remoteness: DOUBLE, token: STRING>>"


def fit_word_vectors(
    messages: DataFrame, min_messages: int = MIN_MESSAGES
) -> DataFrame:
    """Return ``(token, n_messages, embedding)`` for tokens found in at least ``min_messages`` ``processed`` texts.

    Embeddings are L2-normalised, or all zero if the token has no positive PMI with any vocabulary token.
    ``messages`` is scanned twice.
    """
    tokenized = messages.select(tokens(col("processed")).alias("tokens"))
    message_tokens = tokenized.select(explode(array_distinct("tokens")).alias("token"))
    doc_freqs = message_tokens.groupBy("token").agg(count("*").alias("n_messages"))
    vocabulary = materialize(doc_freqs.filter(col("n_messages") >= min_messages))

    context_hash = explode(
        array(*(xxhash64(lit(seed), "near") for seed in range(_N_HASHES)))
    )
    coordinates = (
        _compute_positive_pmi(tokenized, vocabulary.select("token"))
        .withColumn("hash", context_hash)
        .groupBy("token", pmod("hash", lit(DIMENSIONS)).alias("axis"))
        .agg(F.sum(signum("hash") * col("strength")).alias("value"))
        .groupBy("token")
        .agg(collect_list(struct("axis", "value")).alias("coordinates"))
    )

    @arrow_udf("ARRAY<DOUBLE>")
    def to_unit_vectors(sparse: pa.Array) -> pa.Array:
        dense, (axis, value) = (
            np.zeros((len(sparse), DIMENSIONS)),
            sparse.flatten().flatten(),
        )
        dense[pc.list_parent_indices(sparse).to_numpy(), axis.to_numpy()] = (
            value.to_numpy()
        )
        dense /= np.maximum(
            np.linalg.norm(dense, axis=1, keepdims=True), np.finfo(float).tiny
        )
        return pa.ListArray.from_arrays(
            np.arange(len(sparse) + 1) * DIMENSIONS, dense.ravel()
        )

    sparse_vectors = vocabulary.join(coordinates, "token", "left")
    return sparse_vectors.select(
        "token", "n_messages", to_unit_vectors("coordinates").alias("embedding")
    )


def _compute_positive_pmi(tokenized: DataFrame, vocabulary: DataFrame) -> DataFrame:
    """Return ``(token, near, strength)`` for token-context pairs with positive pointwise mutual information."""
    contexts = (
        struct(
            get("tokens", col("place") + offset).alias("near"),
            lit(weight).alias("weight"),
        )
        for offset, weight in _CONTEXT_WEIGHTS.items()
    )
    # Aggregate across messages first, so a frequent token has only one row per distinct context token.
    cooccurrences = materialize(
        tokenized.select("tokens", posexplode("tokens").alias("place", "token"))
        .select("token", inline(array(*contexts)))
        .dropna(subset="near")
        .groupBy("token", "near")
        .agg(F.sum("weight").alias("together"))
    )
    # Co-occurrence is symmetric, so the same marginal totals apply to both sides of a pair.
    totals = (
        cooccurrences.groupBy("token")
        .agg(F.sum("together").alias("total"))
        .join(vocabulary, "token", "left_semi")
    )
    totals = materialize(totals)
    smoothed_count = F.pow("total", _SMOOTHING)
    smoothed_total = totals.select(F.sum(smoothed_count)).first()[0] or 1.0
    context_probs = totals.select(
        col("token").alias("near"), (smoothed_count / smoothed_total).alias("chance")
    )
    pairs = lookup_join(
        lookup_join(cooccurrences, totals, ["token"], row_id=["near"]),
        context_probs,
        ["near"],
        row_id=["token"],
    )
    pmi = log(col("together") / col("total") / col("chance")).alias("strength")
    return pairs.select("token", "near", pmi).filter(col("strength") > 0)


def with_neighbours(
    vectors: DataFrame, known_tokens: DataFrame, n_neighbours: int = NEIGHBOURS
) -> DataFrame:
    """Add ``is_known`` and ``neighbours``, each unknown token's nearest known tokens by descending cosine similarity.

    The search is exact. Known tokens are broadcast in bounded batches, with one pass per batch. Their
    count depends on the model's vocabulary size and does not grow with the number of messages.
    """
    known_tokens = known_tokens.select("token", lit(True).alias("is_known"))
    flagged = materialize(
        lookup_join(vectors, known_tokens, ["token"], "left", ["token"]).fillna(
            {"is_known": False}
        )
    )
    known = flagged.filter("is_known")
    unknown = flagged.filter("NOT is_known").withColumn(
        "ranking", array().cast(_RANKING_SCHEMA)
    )
    n_batches = math.ceil(known.count() / KNOWN_TOKENS_PER_BATCH)
    for batch_id in range(n_batches):
        batch = (
            known.filter(pmod(xxhash64("token"), lit(n_batches)) == batch_id)
            .toArrow()
            .sort_by("token")
        )
        merged = sort_array(
            concat("ranking", _find_nearest_neighbours(unknown, batch, n_neighbours))
        )
        unknown = materialize(
            unknown.withColumn("ranking", F.slice(merged, 1, n_neighbours))
        )
    all_tokens = unknown.union(
        known.withColumn("ranking", array().cast(_RANKING_SCHEMA))
    )
    return all_tokens.select(
        "token",
        "n_messages",
        "is_known",
        "embedding",
        col("ranking.token").alias("neighbours"),
    )


def _find_nearest_neighbours(
    queries: DataFrame, known: pa.Table, n_neighbours: int
) -> Column:
    matrix = pc.list_flatten(known["embedding"]).to_numpy().reshape(-1, DIMENSIONS)
    known_broadcast = queries.sparkSession.sparkContext.broadcast(
        (known["token"].combine_chunks(), matrix)
    )
    top_k = min(n_neighbours, len(matrix))

    @arrow_udf(_RANKING_SCHEMA)
    def find_nearest(embeddings: pa.Array) -> pa.Array:
        (known_tokens, known_vectors), results = known_broadcast.value, []
        for start in range(0, len(embeddings), _ROWS_PER_BATCH):
            batch = (
                embeddings[start : start + _ROWS_PER_BATCH]
                .flatten()
                .to_numpy()
                .reshape(-1, DIMENSIONS)
            )
            distances = 1 - batch @ known_vectors.T
            top_indices = np.argpartition(distances, top_k - 1, axis=1)[:, :top_k]
            fields = np.take_along_axis(
                distances, top_indices, 1
            ).ravel(), known_tokens.take(top_indices.ravel())
            results.append(pa.StructArray.from_arrays(fields, ["remoteness", "token"]))
        return pa.ListArray.from_arrays(
            np.arange(len(embeddings) + 1) * top_k, pa.concat_arrays(results)
        )

    return find_nearest(queries["embedding"])


def reworded(messages: DataFrame, word_vectors: DataFrame) -> DataFrame:
    """Replace each unknown token in ``processed`` with its nearest known neighbour. Expects unique ``sms_id`` values."""
    replacements = word_vectors.filter(size("neighbours") > 0).select(
        "token", col("neighbours")[0].alias("stand_in")
    )
    segments = regexp_extract_all(
        "processed", lit(f"[{WORD_CHARACTERS}]+|[^{WORD_CHARACTERS}]+"), 0
    )
    exploded = messages.select(
        "sms_id", posexplode_outer(segments).alias("place", "token")
    )
    sorted_segments = sort_array(
        collect_list(struct("place", coalesce("stand_in", "token").alias("piece")))
    )
    texts = (
        lookup_join(exploded, replacements, ["token"], "left", ["sms_id", "place"])
        .groupBy("sms_id")
        .agg(array_join(sorted_segments["piece"], "").alias("processed"))
    )
    return messages.drop("processed").join(texts, "sms_id")
