"""Detect and mask credentials using only built-in Spark functions.

Each rule's regex is converted to a Boolean trigram query. Posting lists from an inverted index are
intersected to find candidate documents, and the regex runs only on those candidates. A rule with no
required trigrams falls back to a full scan.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Collection, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_compact,
    array_contains,
    array_join,
    array_prepend,
    arrays_zip,
    broadcast,
    ceil,
    col,
    collect_set,
    concat,
    decode,
    encode,
    explode,
    flatten,
    from_json,
    inline,
    lit,
    regexp_extract,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    split,
    sqrt,
    struct,
    substring,
    transform,
    when,
    xxhash64,
    zip_with,
)

from luresift.functions.common import with_pushdown_barrier
from luresift.llm import trigram_query
from luresift.llm.frames import (
    lowercase_ascii,
    join_documents,
    apply_with_passthrough,
    sanitized_text,
)

_SPANS = "ARRAY<STRUCT<start: INT, rule: INT, end: INT, kind: STRING>>"
_TERMS = "ARRAY<STRUCT<trigram: STRING, rule: INT, alternative: INT, n_trigrams: INT>>"


@dataclass(frozen=True)
class SecretRule:
    """Detection rule for one ``kind`` of secret.

    ``pattern`` is a Java regex that must never produce an empty match. Matching is leftmost and
    non-overlapping. A match is dropped if its capture ``group`` is shorter than ``min_length``.
    """

    kind: str
    pattern: str
    group: int = 0
    min_length: int = 0

    @property
    def query(self) -> trigram_query.TrigramQuery:
        """The trigram query a text must satisfy for the pattern to match."""
        return trigram_query.derive_query(self.pattern)


# Assignments to credential-like names, cloud access keys, and long hexadecimal strings.
BASE_RULES = (
    SecretRule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([a-z0-9+/_.=-]+)""",
        2,
        6,
    ),
    SecretRule("access", r"AKIA[A-Z0-9]{16,}"),
    SecretRule("hex", r"[0-9a-f]{24,}"),
)

# The base rules plus the published formats of common keys and tokens.
RULES = (
    *BASE_RULES,
    SecretRule(
        "private_key",
        r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----(?:[A-Za-z0-9+/=\s]*-----END [A-Z ]+-----)?",
    ),
    SecretRule("github_token", r"\bgh[pousr]_[A-Za-z0-9]{36,}"),
    SecretRule("slack_token", r"\bxox[abprs]-[A-Za-z0-9-]{10,}"),
    SecretRule("stripe_key", r"\b[rs]k_live_[A-Za-z0-9]{24,}"),
    SecretRule("web_token", r"(?<![\w-])eyJ[\w-]{8,}\.eyJ[\w-]{8,}\.[\w-]{16,}"),
    SecretRule("url_password", r"://[^\s:/@]{1,64}:[^\s/@]{3,128}@"),
)


def find_secrets(
    docs: DataFrame, rules: Sequence[SecretRule] = RULES, index: DataFrame | None = None
) -> DataFrame:
    """Add a ``secrets`` array with each match's ``start``, ``end`` and ``kind``, sorted by start and ``rule`` number.

    Offsets are zero-based code point positions with an exclusive end. Spans from different rules may overlap.
    ``index`` is a precomputed ``build_trigram_index`` result for the same documents. If omitted, an index
    is built with only the trigrams these rules need.

    Texts are scanned in full, and null text is treated as empty. Each row is scanned independently,
    regardless of its ID or any duplicates. Empty input produces empty output.
    """
    if index is None:
        index = build_trigram_index(
            docs,
            {trigram for rule in rules for clause in rule.query for trigram in clause},
        )
    spans_by_rule = []
    for number, rule in enumerate(rules):
        is_candidate = (
            lit(True)
            if rule.query == trigram_query.FULL_SCAN
            else array_contains("rules", number)
        )
        spans_by_rule.append(
            when(is_candidate, _find_match_spans(rule, number)).otherwise(
                array().cast(_SPANS)
            )
        )
    secrets = sort_array(concat(*spans_by_rule)).alias("secrets")

    def scan_candidates(df: DataFrame) -> DataFrame:
        joined = join_documents(
            df.withColumn("document", _document_hash()),
            find_candidates(index, rules),
            "left",
        )
        return joined.select(*df.columns, secrets)

    return apply_with_passthrough(docs, scan_candidates)


def build_trigram_index(
    docs: DataFrame, trigrams: Collection[str] | None = None
) -> DataFrame:
    """Build ``(trigram, document)`` postings for the given trigrams, or for all ASCII trigrams by default."""
    lowercased = col("folded")
    trigram = col("trigram")
    # Binary values can be sliced at any offset in constant time, unlike UTF-8 strings.
    positions = when(
        F.length(lowercased) >= 3, sequence(lit(1), F.length(lowercased) - 2)
    )
    should_index = (
        trigram.rlike(r"^\p{ASCII}{3}\z")
        if trigrams is None
        else trigram.isin(sorted(trigrams))
    )
    return (
        docs.select("text", with_pushdown_barrier(_document_hash()).alias("document"))
        .select(
            "document", lowercase_ascii(sanitized_text()).cast("binary").alias("folded")
        )
        .select("document", "folded", explode(positions).alias("place"))
        .select(
            substring(lowercased, col("place"), 3).cast("string").alias("trigram"),
            "document",
        )
        .filter(should_index)
        .distinct()
    )


def find_candidates(index: DataFrame, rules: Sequence[SecretRule]) -> DataFrame:
    """Return ``(document, rules)`` rows listing the numbers of the rules each document could match.

    A document is a candidate if it contains every trigram in at least one clause of the rule's query.
    """
    terms = [
        {
            "trigram": trigram,
            "rule": number,
            "alternative": clause_index,
            "n_trigrams": len(clause),
        }
        for number, rule in enumerate(rules)
        for clause_index, clause in enumerate(rule.query)
        for trigram in clause
    ]
    terms_array = from_json(lit(json.dumps(terms)), _TERMS)
    query_terms = index.sparkSession.range(1, numPartitions=1).select(
        inline(terms_array)
    )
    return (
        index.filter(col("trigram").isin(sorted({term["trigram"] for term in terms})))
        .join(broadcast(query_terms), "trigram")
        .groupBy("document", "rule", "alternative", "n_trigrams")
        .count()
        .filter(col("count") == col("n_trigrams"))
        .groupBy("document")
        .agg(collect_set("rule").alias("rules"))
    )


def mask_secrets(scanned_docs: DataFrame, mask: str = "[SECRET]") -> DataFrame:
    """Replace the ``find_secrets`` spans in ``text`` with ``mask``, merging adjacent or overlapping spans.

    Texts without secrets, including nulls, are left unchanged.
    """
    secrets = col("secrets")
    # With starts and ends sorted independently, unmasked text lies exactly between an end and the next start.
    gaps = arrays_zip(
        array_prepend(sort_array(secrets["end"]), 0).alias("start"),
        array_append(secrets["start"], F.length(sanitized_text())).alias("end"),
    )
    boundary_indices = array(lit(0), size(secrets))
    unmasked = F.filter(
        gaps,
        lambda gap, i: (gap["start"] < gap["end"])
        | array_contains(boundary_indices, i),
    )

    def extract_span(utf32: Column, span: Column) -> Column:
        code_points = substring(
            utf32, 4 * span["start"] + 1, 4 * (span["end"] - span["start"])
        )
        return decode(concat(lit("\ufeff".encode("utf-32-be")), code_points), "UTF-32")

    parts = _let(
        encode(sanitized_text(), "UTF-32"),
        lambda utf32: transform(unmasked, lambda span: extract_span(utf32, span)),
    )
    return scanned_docs.withColumn(
        "text", when(size(secrets) > 0, array_join(parts, mask)).otherwise(col("text"))
    )


def _document_hash() -> Column:
    """Return the document's index key. A hash collision only adds a false positive, which the regex rejects."""
    return xxhash64("doc_id", "text")


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once no matter how often ``body`` references it."""
    return transform(array(value), body)[0]


def _find_match_spans(rule: SecretRule, number: int) -> Column:
    """Return the spans that match ``rule``.

    Spark does not report match offsets, so they are derived from a cumulative sum of gap and match lengths.
    """
    pattern = lit(rule.pattern)

    def compute_spans(matches: Column) -> Column:
        gaps = F.slice(split(sanitized_text(), pattern), 1, size(matches))
        steps = zip_with(
            gaps, matches, lambda gap, match: F.length(gap) + F.length(match)
        )
        return array_compact(
            zip_with(matches, _let(steps, _cumulative_sum), build_span)
        )

    def build_span(match: Column, end: Column) -> Column:
        captured = (
            regexp_extract(match, rule.pattern, rule.group) if rule.group else match
        )
        fields = end - F.length(match), lit(number), end, lit(rule.kind)
        return when(F.length(captured) >= rule.min_length, struct(*fields))

    def compute_spans_or_empty(matches: Column) -> Column:
        return when(size(matches) > 0, compute_spans(matches).cast(_SPANS)).otherwise(
            array().cast(_SPANS)
        )

    return _let(
        regexp_extract_all(sanitized_text(), pattern, 0), compute_spans_or_empty
    )


def _cumulative_sum(steps: Column) -> Column:
    """Return the cumulative sums of a non-empty array, using blocks of size sqrt(n) to avoid quadratic cost."""
    block_size = ceil(sqrt(size(steps))).cast("int")

    def sum_prefix(values: Column, length: Column) -> Column:
        return aggregate(F.slice(values, 1, length), lit(0), lambda acc, x: acc + x)

    def accumulate_blocks(blocks: Column) -> Column:
        block_sums = transform(blocks, lambda block: sum_prefix(block, block_size))
        block_offsets = _let(
            block_sums, lambda sums: transform(sums, lambda _, i: sum_prefix(sums, i))
        )
        return zip_with(blocks, block_offsets, accumulate_from_offset)

    def accumulate_from_offset(block: Column, offset: Column) -> Column:
        return transform(block, lambda _, i: offset + sum_prefix(block, i + 1))

    blocks = transform(
        sequence(lit(1), size(steps), block_size),
        lambda i: F.slice(steps, i, block_size),
    )
    return flatten(_let(blocks, accumulate_blocks))
