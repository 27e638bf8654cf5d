"""Rate senders against the registry of brand codes.

A sender is known if its brand part contains any listed code. Spark would run that substring match as a
nested loop join, so this module uses a single regex or an equi-join instead.
"""

from __future__ import annotations

from functools import cache, partial
from itertools import groupby
from operator import itemgetter

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    exists,
    explode,
    flatten,
    greatest,
    inline,
    least,
    lit,
    sequence,
    struct,
    substr,
    transform,
    when,
)

from luresift.functions import sender as rules
from luresift.functions.common import (
    SECONDS_PER_DAY,
    with_pushdown_barrier,
    time_bucket,
)
from luresift.operators.joins import lookup_join
from luresift.operators.messages import repartition_if_tiny
from luresift.operators.registry import compute_listing_deltas
from luresift.operators.timelines import first_after, sum_before, with_window_scans
from luresift.runtime import run_concurrently, materialize

# Registries up to this size are matched with an inline regex to avoid a shuffle.
INLINE_CODES = 5_000


def with_sender_parts(messages: DataFrame) -> DataFrame:
    """Add ``sender_key``, ``sender_format`` and ``brand_part``, all derived from ``sender``."""
    sender_key = col("sender_key")
    sender_format = col("sender_format")
    return (
        messages.withColumn("sender_key", rules.sender_key(col("sender")))
        .withColumn(
            "sender_format", with_pushdown_barrier(rules.sender_format(sender_key))
        )
        .withColumn("brand_part", rules.brand_part(sender_key, sender_format))
    )


@cache
def _build_rating_columns() -> dict[str, Column]:
    sender_key = col("sender_key")
    findings = rules.build_sender_findings(
        sender_key, col("sender_format"), col("brand_known")
    )
    return {
        "score": with_pushdown_barrier(
            when(sender_key.isNotNull(), rules.score(findings))
        ),
        "sender_reasons": when(sender_key.isNotNull(), rules.reasons(findings)),
        "sender_warnings": when(sender_key.isNotNull(), rules.warnings(findings)),
    }


def _with_rating(parsed: DataFrame, known: Column) -> DataFrame:
    rated = parsed.withColumn("brand_known", coalesce(known, lit(False))).withColumns(
        _build_rating_columns()
    )
    return rated.withColumn("sender_verdict", rules.sender_verdict(col("score")))


def join_contained_codes(brands: DataFrame, codes: DataFrame) -> DataFrame:
    """Join each row to the rows of ``codes`` whose ``code`` is a substring of its ``brand_part``.

    Join keys are generated only for the distinct code lengths, of which there are few.
    """
    code_lengths = lit(codes.select(collect_set(F.length("code"))).first()[0]).cast(
        "array<int>"
    )
    brand = col("brand_part")

    def extract_substrings(length: Column) -> Column:
        starts = sequence(lit(1), greatest(F.length(brand) - length + 1, lit(1)))
        return transform(starts, lambda start: substr(brand, start, length))

    substrings = explode(
        array_distinct(flatten(transform(code_lengths, extract_substrings)))
    )
    return lookup_join(
        brands.dropna(subset="brand_part").withColumn("code", substrings),
        codes,
        ["code"],
        row_id=["brand_part"],
    )


def _build_codes_regex(codes: list[str]) -> str:
    """Build a regex matching any of ``codes``, grouped by first character to limit the alternatives tried."""
    groups = groupby(sorted(codes), key=itemgetter(0))
    return (
        "|".join(
            f"{first_char}(?:{'|'.join(code[1:] for code in group)})"
            for first_char, group in groups
        )
        or "(?!)"
    )


class SenderRater:
    """Rates senders against a fixed registry of any size."""

    def __init__(self, registry: DataFrame) -> None:
        self._codes = registry.select("code").filter(rules.is_brand_code(col("code")))
        codes = [code for (code,) in self._codes.take(INLINE_CODES + 1)]
        self._pattern = (
            _build_codes_regex(codes) if len(codes) <= INLINE_CODES else None
        )

    def rate(self, messages: DataFrame) -> DataFrame:
        """Add the parsed sender columns, ``score``, ``sender_verdict``, reasons and warnings."""
        parsed = with_sender_parts(messages)
        if self._pattern:
            return _with_rating(parsed, col("brand_part").rlike(self._pattern))
        matches = join_contained_codes(
            parsed.select("brand_part").distinct(), self._codes
        )
        known_brands = matches.select("brand_part", lit(True).alias("known")).distinct()
        return _with_rating(
            lookup_join(parsed, known_brands, ["brand_part"], "left"), col("known")
        )


def rate_as_of(messages: DataFrame, entries: DataFrame) -> DataFrame:
    """Rate each message's sender against the registry as of ``arrived_at``.

    Listing periods are computed per brand part and bucketed by day, so the messages need only one join,
    on brand part and arrival day.
    """
    arrived_at = col("arrived_at")
    day = time_bucket(arrived_at, SECONDS_PER_DAY)
    senders = messages.groupBy("sender").agg(
        F.min(day).alias("first_day"), F.max(day).alias("last_day")
    )
    day_bounds = F.min("first_day").alias("first_day"), F.max("last_day").alias(
        "last_day"
    )
    brands = with_sender_parts(senders).groupBy("brand_part").agg(*day_bounds)
    materialize_tasks = [
        partial(materialize, df) for df in (brands, compute_listing_deltas(entries))
    ]
    periods = _compute_listed_periods(
        *run_concurrently(messages.sparkSession, materialize_tasks)
    )
    parsed = with_sender_parts(repartition_if_tiny(messages)).withColumn("day", day)
    joined = lookup_join(parsed, periods, ["brand_part", "day"], "left", ["sms_id"])

    def contains_arrival_time(period: Column) -> Column:
        return ~coalesce(
            (arrived_at < period["start"]) | (arrived_at >= period["end"]), lit(False)
        )

    return _with_rating(joined, exists("periods", contains_arrival_time)).drop(
        "day", "periods"
    )


def _compute_listed_periods(brands: DataFrame, deltas: DataFrame) -> DataFrame:
    """Return ``(brand_part, day, periods)``, the intervals when any contained code was listed. Null is unbounded."""
    brand_keys = ["brand_part", "first_day", "last_day"]
    first_day = greatest("first_day", time_bucket(col("start"), SECONDS_PER_DAY))
    last_day = least("last_day", time_bucket(col("end"), SECONDS_PER_DAY))
    is_known = col("n_before") + col("step") > 0
    n_deltas = deltas.count()
    grouped_deltas = join_contained_codes(brands, deltas).groupBy(
        *brand_keys, col("changed_at").alias("start")
    )
    net_deltas = grouped_deltas.agg(F.sum("step").alias("step"))
    running_counts = with_window_scans(
        net_deltas, brand_keys, ["start"], n_deltas, n_before=sum_before(col("step"))
    )
    transitions = running_counts.filter(is_known != (col("n_before") > 0))
    return (
        with_window_scans(
            transitions, brand_keys, ["start"], n_deltas, end=first_after(col("start"))
        )
        .filter(is_known & (first_day <= last_day))
        .withColumn("day", explode(sequence(first_day, last_day)))
        .groupBy("brand_part", "day")
        .agg(collect_list(struct("start", "end")).alias("periods"))
    )


def explode_sender_findings(messages: DataFrame, check: SenderRater) -> DataFrame:
    """Return one row per sender and finding. A sender's ``points`` sum to its score."""
    senders = messages.groupBy(rules.sender_key(col("sender")).alias("sender")).agg(
        count("*").alias("n_messages")
    )
    findings = rules.build_sender_findings(
        col("sender_key"), col("sender_format"), col("brand_known")
    )
    finding_structs = (
        struct(
            finding.holds.alias("holds"),
            lit(finding.check).alias("finding"),
            finding.subject.alias("subject"),
            lit(finding.points).alias("points"),
            finding.wording.alias("detail"),
        )
        for finding in findings
    )
    exploded = check.rate(senders).select(
        "sender_key", inline(array(*finding_structs)), "sender_verdict", "n_messages"
    )
    return exploded.filter("holds").drop("holds")


def find_registry_matches(messages: DataFrame, registry: DataFrame) -> DataFrame:
    """Return one row per sender and contained registry code, flagging exact matches on the brand part."""
    raw_sender_counts = with_sender_parts(messages.groupBy("sender").count())
    senders = raw_sender_counts.groupBy("sender_key", "brand_part").agg(
        F.sum("count").alias("n_messages")
    )
    is_exact = (col("code") == col("brand_part")).alias("is_exact")
    matches = join_contained_codes(senders, registry.select("code", "brand"))
    return matches.select("sender_key", "code", "brand", is_exact, "n_messages")


def find_changed_ratings(
    messages: DataFrame, old: SenderRater, new: SenderRater
) -> DataFrame:
    """Return ``(sender_key, old_sender_verdict, new_sender_verdict)`` where two registries give different verdicts."""
    senders = messages.select(
        rules.sender_key(col("sender")).alias("sender")
    ).distinct()
    old_ratings = old.rate(senders).select(
        "sender", col("sender_verdict").alias("old_sender_verdict")
    )
    return (
        new.rate(old_ratings)
        .select(
            "sender_key",
            "old_sender_verdict",
            col("sender_verdict").alias("new_sender_verdict"),
        )
        .filter(col("old_sender_verdict") != col("new_sender_verdict"))
    )
