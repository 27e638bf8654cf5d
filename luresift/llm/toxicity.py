"""Toxicity scores from two class-conditional Kneser-Ney bigram models.

A text's margin is its log-likelihood under the toxic model minus that under the non-toxic model, per word.

Two independently trained models would differ mostly by sampling noise: the rare words, languages and
duplicate texts that each class happens to contain. The models therefore share their counts. An n-gram's
pooled count is split between the classes by its own labels only if those labels, or the labels of a word's
stem, are significantly skewed. Otherwise a bigram backs off to the class split of its last word, and a word
to the sample prior. An interpolated Kneser-Ney model (Chen and Goodman, 1999) is then fitted to each class's
share of the counts. It backs off from bigrams to words to stems, so unseen forms of an insult still count.
"""

from __future__ import annotations

import math
import string
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_intersect,
    array_prepend,
    array_union,
    arrays_zip,
    arrow_udf,
    broadcast,
    coalesce,
    col,
    explode,
    greatest,
    inline,
    least,
    lit,
    log,
    monotonically_increasing_id,
    sequence,
    shiftrightunsigned,
    struct,
    transform,
    when,
    xxhash64,
    zeroifnull,
)

from luresift.llm.arrays import (
    to_binary_array,
    as_bytes,
    hash_strings,
    offsets_to_row_indices,
    splitmix64,
    split_words,
)
from luresift.llm.frames import bounded_sample, sanitized_text, with_computed_columns
from luresift.operators.joins import lookup_join, salted_join
from luresift.runtime import materialize, new_work_dir
from luresift.sources.versions import publish

DISCOUNT = 0.75

# A word's stem is its first few letters. The upper 32 bits of a word's hash are the hash of its stem.
STEM_LETTERS = 4
_STEM_SHIFT = 32

_TEXT_START = 0
_SEPARATORS = bytes.maketrans(
    string.punctuation.encode(), b" " * len(string.punctuation)
)
_UNICODE_PUNCTUATION = "¡¿«»‘’‚“”„…–—"

# Shingle size in words, and the minimum Jaccard similarity for two examples to be near-duplicates.
_SHINGLE_WORDS, _COPY_SIMILARITY = 5, 0.8
_NUM_MINHASHES = 3

# Labels count as skewed if the deviation is significant and changes the toxic odds by at least this factor.
_MIN_ODDS_RATIO = 6

# Difference in score log-odds between the median examples of the two classes.
_CONTRAST = 12.0

# Upper bound on the log-odds of a text that is equally likely under both models.
_NEUTRAL_LOG_ODDS = -0.5


@dataclass(frozen=True)
class LikelihoodRatios:
    """Log-ratios of toxic to non-toxic probability, structured as a backoff model and keyed by hash."""

    pairs: pd.Series
    backoffs: pd.Series
    words: pd.Series
    stems: pd.Series

    def margins(self, words: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return the mean log-ratio for each row of word hashes. Words with an unknown stem contribute 0."""
        prev_words = _lag_words(words, offsets)
        unigram_ratios = _look_up(
            self.words, words, _look_up(self.stems, words >> _STEM_SHIFT, np.nan)
        )
        backoff_ratios = _look_up(self.backoffs, prev_words, 0.0) + unigram_ratios
        ratios = np.nan_to_num(
            _look_up(self.pairs, _hash_bigrams(prev_words, words), backoff_ratios)
        )
        return np.bincount(
            offsets_to_row_indices(offsets), ratios, len(offsets) - 1
        ) / np.maximum(np.diff(offsets), 1)


@dataclass(frozen=True)
class ToxicityModel:
    """Likelihood ratios and the logistic calibration that maps a margin to a score."""

    ratios: LikelihoodRatios
    threshold: float
    slope: float

    def score(self, docs: DataFrame) -> DataFrame:
        """Add ``margin`` and a ``score`` in [0, 1], computed only from the full text and without a shuffle.

        Null texts and texts with no words score 0. Rows are scored independently, regardless of ids or
        duplicates, and empty input gives empty output.
        """

        def compute_scores(texts: pa.Array) -> dict[str, np.ndarray]:
            words, offsets = hash_words(texts)
            margin = self.ratios.margins(words, offsets)
            score = (1 + np.tanh(self.slope * (margin - self.threshold) / 2)) / 2
            return {
                "margin": margin,
                "score": np.where(np.diff(offsets) > 0, score, 0.0),
            }

        return with_computed_columns(
            docs, sanitized_text(), compute_scores, "margin DOUBLE, score DOUBLE"
        )


def fit(
    docs: DataFrame, labels: DataFrame, max_examples: int = 10_000
) -> ToxicityModel:
    """Train a model on the documents whose ``toxic`` value in ``labels`` is 1 or 0.

    At most ``max_examples`` per class are sampled by id hash. This is the only size limit: the model sent
    to tasks takes 16 bytes per distinct word and per bigram that occurs in at least two examples.

    Labels with a null id or any other value are ignored, and an id with both labels is treated as toxic.
    Null texts, texts with no words, and detected duplicates or near-duplicates within a class are dropped.
    Long texts are not truncated and, like any other text, count once per distinct n-gram. If either class
    has no examples, every text scores 0.
    """
    examples = _drop_near_duplicates(_sample_examples(docs, labels, max_examples))
    ratios = _fit_ratios(examples)

    @arrow_udf("DOUBLE")
    def compute_margin(words: pa.Array) -> pa.Array:
        offsets = words.offsets.to_numpy()
        return pa.array(
            ratios.margins(
                words.flatten().to_numpy().view(np.uint64), offsets - offsets[0]
            )
        )

    scored = examples.select(compute_margin("words").alias("margin"), "toxic").toArrow()
    return ToxicityModel(
        ratios,
        *_calibrate(scored["margin"].to_numpy(), scored["toxic"].to_numpy() == 1),
    )


def hash_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Tokenize on whitespace and punctuation, and return hashes of the lowercased words as a ragged array."""
    data, offsets = as_bytes(texts)
    normalized = to_binary_array(
        np.frombuffer(data.tobytes().translate(_SEPARATORS), np.uint8), offsets
    )
    words, offsets = split_words(normalized.view(pa.large_string()))
    words = words.dictionary_encode()
    vocab = pc.utf8_trim(pc.utf8_lower(words.dictionary), _UNICODE_PUNCTUATION)
    stems = pc.utf8_slice_codeunits(vocab, 0, STEM_LETTERS).dictionary_encode()
    hashes = (
        hash_strings(stems.dictionary)[stems.indices.to_numpy()] << _STEM_SHIFT
        | hash_strings(vocab) >> _STEM_SHIFT
    )
    return hashes[words.indices.to_numpy()], offsets


def _lag_words(words: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    shifted = np.concatenate([np.zeros(1, np.uint64), words])
    shifted[offsets] = _TEXT_START
    return shifted[:-1]


def _hash_bigrams(prev_words: np.ndarray, words: np.ndarray) -> np.ndarray:
    return splitmix64(prev_words) + words


def _look_up(
    table: pd.Series, keys: np.ndarray, default: float | np.ndarray
) -> np.ndarray:
    indices = table.index.get_indexer(keys)
    values = np.full(len(keys), default)
    values[indices >= 0] = table.to_numpy()[indices[indices >= 0]]
    return values


def _sample_examples(
    docs: DataFrame, labels: DataFrame, max_examples: int
) -> DataFrame:
    """Sample labeled documents with non-empty ``words``; ``is_new`` flags a bigram's first occurrence in each."""
    valid_labels = labels.where(col("doc_id").isNotNull() & col("toxic").isin(0, 1))
    doc_labels = valid_labels.groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    samples = (
        bounded_sample(doc_labels.where(col("toxic") == label), max_examples, "doc_id")
        for label in (0, 1)
    )
    sampled_docs = docs.select("doc_id", "text").join(
        broadcast(reduce(DataFrame.union, samples)), "doc_id"
    )

    def compute_features(texts: pa.Array) -> dict[str, pa.Array]:
        words, offsets = hash_words(texts)
        bigram_keys = _hash_bigrams(
            offsets_to_row_indices(offsets),
            splitmix64(_hash_bigrams(_lag_words(words, offsets), words)),
        )
        flat_columns = {
            "words": words.view(np.int64),
            "is_new": ~pd.Index(bigram_keys).duplicated(),
        }
        list_columns = {
            name: pa.LargeListArray.from_arrays(offsets, values)
            for name, values in flat_columns.items()
        }
        return list_columns | {"sketch": _compute_minhashes(words, offsets)}

    schema = "words ARRAY<BIGINT>, is_new ARRAY<BOOLEAN>, sketch ARRAY<BIGINT>"
    examples = with_computed_columns(
        sampled_docs, sanitized_text(), compute_features, schema
    )
    example_id = monotonically_increasing_id().alias("example")
    return materialize(
        examples.select(example_id, "toxic", "words", "is_new", "sketch").where(
            F.size("words") > 0
        )
    )


def _build_bigrams() -> Column:
    prev_words = F.slice(
        array_prepend("words", lit(_TEXT_START).cast("long")), 1, F.size("words")
    )
    return arrays_zip(
        prev_words.alias("previous"), col("words").alias("word"), "is_new"
    )


def _drop_near_duplicates(examples: DataFrame) -> DataFrame:
    """Drop near-duplicates by comparing each example with the longest same-class example in its MinHash buckets."""

    def hash_shingles(words_col: str) -> Column:
        starts = sequence(
            lit(1), greatest(F.size(words_col) - _SHINGLE_WORDS + 1, lit(1))
        )
        return transform(
            starts, lambda start: xxhash64(F.slice(words_col, start, _SHINGLE_WORDS))
        )

    rank = struct(F.size("words"), xxhash64("words"), "example").alias("rank")
    buckets = materialize(
        examples.select("example", "toxic", rank, explode("sketch").alias("bucket"))
    )
    longest = buckets.groupBy("toxic", "bucket").agg(
        F.max("rank")["example"].alias("original")
    )
    candidates = buckets.join(broadcast(longest), ["toxic", "bucket"]).where(
        col("example") != col("original")
    )
    candidates = broadcast(
        materialize(candidates.select("example", "original").distinct())
    )
    originals = (
        examples.select("example", "words")
        .toDF("original", "its_words")
        .join(candidates, "original", "semi")
    )
    pairs = salted_join(
        examples.join(candidates, "example"),
        originals,
        ["original"],
        row_id=["example"],
        keys=candidates,
    )
    shingles = pairs.select(
        "example",
        hash_shingles("words").alias("own"),
        hash_shingles("its_words").alias("other"),
    )
    jaccard = F.size(array_intersect("own", "other")) / F.size(
        array_union("own", "other")
    )
    duplicates = materialize(shingles.select("example", jaccard.alias("alike"))).where(
        col("alike") >= _COPY_SIMILARITY
    )
    return examples.join(broadcast(duplicates), "example", "left_anti")


def _compute_minhashes(words: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Compute each text's MinHash signature over the shingles ending at each of its words."""
    shingles = reduce(
        lambda acc, _: _hash_bigrams(_lag_words(acc, offsets), words),
        range(_SHINGLE_WORDS - 1),
        words,
    )
    signatures = np.full((_NUM_MINHASHES, len(offsets) - 1), np.iinfo(np.int64).max)
    for seed, minhashes in enumerate(signatures):
        np.minimum.at(
            minhashes,
            offsets_to_row_indices(offsets),
            splitmix64(shingles + seed).view(np.int64),
        )
    return pa.FixedSizeListArray.from_arrays(signatures.T.ravel(), _NUM_MINHASHES)


def _deviates_significantly(rate: Column, n_examples: int) -> Column:
    """Check whether ``n_toxic / n`` deviates from ``rate``, by a likelihood-ratio test and a minimum odds ratio."""
    n, n_toxic = col("n"), col("n_toxic")
    class_stats = [
        (n_toxic, n_toxic / n / rate),
        (n - n_toxic, (n - n_toxic) / n / (1 - rate)),
    ]
    log_ratio = sum(
        when(observed > 0, observed * log(lift)).otherwise(0.0)
        for observed, lift in class_stats
    )
    lifts = [lift for _, lift in class_stats]
    return (log_ratio >= 1 + math.log(n_examples + 1)) & (
        greatest(*lifts) >= _MIN_ODDS_RATIO * least(*lifts)
    )


def _count_bigrams(examples: DataFrame) -> DataFrame:
    """Return ``(previous, word, n, share)``: each bigram's document frequency and the toxic share of that count."""
    n_examples, n_toxic, n_words, n_toxic_words = examples.select(
        *(
            zeroifnull(F.sum(size * weight))
            for size in (lit(1), F.size("words"))
            for weight in (1, col("toxic"))
        )
    ).first()
    base_rate = coalesce("share", lit((n_toxic + 0.5) / (n_examples + 1)))
    prior_share = coalesce("share", lit((n_toxic_words + 0.5) / (n_words + 1)))
    is_significant = _deviates_significantly(base_rate, n_examples)
    smoothed_share = (col("n_toxic") + prior_share) / (col("n") + 1)
    count_aggs = F.count("*").alias("n"), F.sum("toxic").alias("n_toxic")

    def extract_stem(word: Column) -> Column:
        return shiftrightunsigned(word, _STEM_SHIFT)

    def count_docs(terms: Column, name: str) -> DataFrame:
        doc_terms = examples.select("toxic", explode(array_distinct(terms)).alias(name))
        # A null share falls back to the sample prior.
        return doc_terms.groupBy(name).agg(
            *count_aggs, lit(None).cast("double").alias("share")
        )

    stems = (
        count_docs(transform("words", extract_stem), "stem")
        .where(is_significant)
        .select("stem", lit(True).alias("stem_leans"))
    )
    words = lookup_join(
        count_docs(col("words"), "word").withColumn("stem", extract_stem(col("word"))),
        stems,
        ["stem"],
        "left",
    )
    word_shares = words.where(is_significant | col("stem_leans")).select(
        "word", smoothed_share.alias("share")
    )
    bigrams = (
        examples.select("toxic", inline(_build_bigrams()))
        .where("is_new")
        .groupBy("previous", "word")
        .agg(*count_aggs)
    )
    toxic_share = (
        when(is_significant, smoothed_share).otherwise(prior_share).alias("share")
    )
    return lookup_join(bigrams, word_shares, ["word"], "left", ["previous"]).select(
        "previous", "word", "n", toxic_share
    )


def _fit_ratios(examples: DataFrame) -> LikelihoodRatios:
    # Parquet stores these many narrow rows in a fraction of the space of a checkpoint.
    bigrams = publish(
        _count_bigrams(examples), new_work_dir(examples.sparkSession, "bigrams")
    )
    n, share = col("n"), col("share")
    # Singleton bigrams are pruned, so their entire count goes to the backoff mass.
    discount = when(n > 1, DISCOUNT).otherwise(1.0)

    def sum_by_class(count: Column | int, name: str) -> Column:
        return array(F.sum(count * share), F.sum(count * (1 - share))).alias(name)

    def collect_arrays(df: DataFrame, *keys: str) -> dict[str, np.ndarray]:
        table = df.toArrow()
        count_cols = table.column_names[len(keys) :]
        counts = {
            name: pc.list_flatten(table[name]).to_numpy().reshape(-1, 2)
            for name in count_cols
        }
        return counts | {key: table[key].to_numpy().view(np.uint64) for key in keys}

    contexts = bigrams.groupBy("previous").agg(
        sum_by_class(n, "total"), sum_by_class(discount, "reserved")
    )
    repeated_bigrams = bigrams.where(n > 1).select(
        "previous", "word", array(n * share, n * (1 - share)).alias("count")
    )
    words = bigrams.groupBy("word").agg(sum_by_class(1, "continuations"))
    return _kneser_ney(
        collect_arrays(repeated_bigrams, "previous", "word"),
        collect_arrays(contexts, "previous"),
        collect_arrays(words, "word"),
    )


def _kneser_ney(bigrams: dict, contexts: dict, words: dict) -> LikelihoodRatios:
    """Fit both Kneser-Ney models at once. Each count array has a toxic column and a non-toxic column."""

    def apply_discount(counts: np.ndarray) -> np.ndarray:
        return counts * (1 - DISCOUNT / counts.sum(axis=1, keepdims=True))

    def log_ratio(probabilities: np.ndarray) -> np.ndarray:
        return np.log(probabilities[:, 0] / probabilities[:, 1])

    stem_idx, stems = pd.factorize(words["word"] >> _STEM_SHIFT)
    form_counts = np.zeros((len(stems), 2))
    np.add.at(
        form_counts,
        stem_idx,
        words["continuations"] / words["continuations"].sum(axis=1, keepdims=True),
    )
    stem_prob = apply_discount(form_counts) / form_counts.sum(axis=0)
    uniform_prob = (1 - stem_prob.sum(axis=0)) / (len(stems) + 1)

    continuation_prob = apply_discount(words["continuations"]) / words[
        "continuations"
    ].sum(axis=0)
    backoff_mass = 1 - continuation_prob.sum(axis=0)
    form_prob = (
        backoff_mass
        * (stem_prob + uniform_prob)
        / (form_counts.sum(axis=1, keepdims=True) + 1)
    )
    unigram_prob = continuation_prob + form_prob[stem_idx]

    backoff_weight = contexts["reserved"] / contexts["total"]
    context_idx = pd.Index(contexts["previous"]).get_indexer(bigrams["previous"])
    word_idx = pd.Index(words["word"]).get_indexer(bigrams["word"])
    bigram_prob = (
        apply_discount(bigrams["count"]) / contexts["total"][context_idx]
        + backoff_weight[context_idx] * unigram_prob[word_idx]
    )
    return LikelihoodRatios(
        pd.Series(
            log_ratio(bigram_prob), _hash_bigrams(bigrams["previous"], bigrams["word"])
        ),
        pd.Series(log_ratio(backoff_weight), contexts["previous"]),
        pd.Series(log_ratio(unigram_prob), words["word"]),
        pd.Series(log_ratio(form_prob), stems),
    )


def _calibrate(margins: np.ndarray, is_toxic: np.ndarray) -> tuple[float, float]:
    """Return the threshold that minimizes training errors, breaking ties by the widest gap, and the logistic slope."""
    if is_toxic.all() or not is_toxic.any() or np.ptp(margins) < 1e-9:
        return math.inf, 1.0
    unique_margins, margin_idx = np.unique(margins, return_inverse=True)
    error_deltas = np.cumsum(np.bincount(margin_idx, np.where(is_toxic, 1, -1)))[:-1]
    split_idx = np.lexsort([-np.diff(unique_margins), error_deltas])[0]
    median_gap = np.median(margins[is_toxic]) - np.median(margins[~is_toxic])
    slope = _CONTRAST / (median_gap if median_gap > 1e-9 else np.ptp(margins))
    return (
        max(
            unique_margins[split_idx : split_idx + 2].mean(), -_NEUTRAL_LOG_ODDS / slope
        ),
        slope,
    )
