"""Quality rules, applied as a short-circuit cascade.

A document leaves the cascade at the first rule that rejects it, so later rules see fewer documents.
The order is planned on a sample, greedily by rejections per second (Babu et al., "Adaptive ordering of
pipelined stream filters", 2004). It decides the cost and which rule gets the blame, but not the verdict.
"""

from __future__ import annotations

import math
import time
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import rand

from luresift.llm import text_measures as measures
from luresift.llm.frames import sanitized_text, with_computed_columns

Measure = Callable[[pa.Array], np.ndarray]

# What a rule costs, in seconds per document, once its measures are known.
_COMPARISON_SECONDS = 1e-9

# Enough sampled texts in one task that a measure's time is not mostly that of calling it.
_TEXTS_PER_TASK = 250


@dataclass(frozen=True)
class Rule:
    """``rejects`` gets one array for each of ``measures`` and tells which texts fail."""

    name: str
    measures: tuple[Measure, ...]
    rejects: Callable[..., np.ndarray]


def max_percent_rule(name: str, percent: int, part: Measure, whole: Measure) -> Rule:
    """A rule that rejects a text if ``part`` is more than ``percent`` of ``whole``."""
    return Rule(
        name, (part, whole), lambda parts, wholes: 100 * parts > percent * wholes
    )


MIN_WORDS = 20
MAX_REPEATED_PERCENT = 30

RULES = (
    Rule("too_short", (measures.n_words,), lambda n_words: n_words < MIN_WORDS),
    max_percent_rule(
        "repeated_passages",
        MAX_REPEATED_PERCENT,
        measures.n_repeat_words,
        measures.n_words,
    ),
    max_percent_rule("repeated_lines", 50, measures.n_dup_lines, measures.n_lines),
    max_percent_rule("stuttering", 30, measures.n_stutters, measures.n_words),
    max_percent_rule("symbols", 25, measures.n_symbols, measures.n_words),
    max_percent_rule("shouting", 50, measures.n_capitals, measures.word_chars),
    Rule(
        "word_length",
        (measures.word_chars, measures.n_words),
        lambda chars, n: (chars < 2 * n) | (chars > 20 * n),
    ),
)


@dataclass(frozen=True)
class Profile:
    """What a sample showed: the documents that each rule rejects, and each measure's seconds per document."""

    rejected: Mapping[Rule, np.ndarray]
    seconds: Mapping[Measure, float]

    def best_order(self, known: Sequence[Measure] = ()) -> list[Rule]:
        """The rules by rejections per cost, each judged on what the rules before it let through.

        Measures that are ``known`` anyway, or that an earlier rule needed, are free.
        """
        order, free, alive = [], set(known), np.True_

        def merit(rule: Rule) -> tuple[float, float]:
            cost = _COMPARISON_SECONDS + sum(
                self.seconds[measure] for measure in set(rule.measures) - free
            )
            return np.count_nonzero(self.rejected[rule] & alive) / cost, -cost

        while waiting := [rule for rule in self.rejected if rule not in order]:
            order.append(best := max(waiting, key=merit))
            free.update(best.measures)
            alive = alive & ~self.rejected[best]
        return order


def judge(
    docs: DataFrame,
    rules: Sequence[Rule] = RULES,
    report: Sequence[Measure] = (),
    sample_size: int = 2000,
) -> DataFrame:
    """Add ``kept`` and ``rejected_by``, the rule that stopped the document, from a cascade planned on a sample.

    The measures in ``report`` are taken of every document, rejected or not, and added under their names.
    A null text is judged as the empty one, which is too short, and long texts are judged whole. Rows are
    judged one by one, whatever their ids and however often they repeat. An empty table stays empty.
    """
    return apply_rules_in_order(
        docs, profile_rules(docs, rules, sample_size).best_order(report), report
    )


def profile_rules(docs: DataFrame, rules: Sequence[Rule], sample_size: int) -> Profile:
    """Run every rule on a sample of documents, time the measures, and keep at most ``sample_size`` results.

    Several tasks share the texts and stream through them, so that long ones need not fit into memory together.
    """
    needed = list(dict.fromkeys(measure for rule in rules for measure in rule.measures))

    def try_all(texts: pa.Array) -> dict[str, list]:
        values, seconds = {}, []
        for measure in needed:
            started = time.thread_time()
            values[measure] = measure(texts)
            seconds.append((time.thread_time() - started) / len(texts))
        verdicts = np.array(
            [rule.rejects(*map(values.get, rule.measures)) for rule in rules]
        )
        return {"rejected": verdicts.T.tolist(), "seconds": [seconds] * len(texts)}

    # Four standard deviations to spare keep the draw from falling short.
    share = min((sample_size + 4 * math.sqrt(sample_size)) / max(docs.count(), 1), 1.0)
    sample = (
        docs.select("text")
        .sample(share, seed=0)
        .repartition(max(sample_size // _TEXTS_PER_TASK, 1))
    )
    tried = with_computed_columns(
        sample,
        sanitized_text(),
        try_all,
        "rejected ARRAY<BOOLEAN>, seconds ARRAY<DOUBLE>",
    )
    trials = (
        tried.select("rejected", "seconds", rand(0).alias("lot"))
        .orderBy("lot")
        .take(sample_size)
    )
    rejected = np.array([trial.rejected for trial in trials], bool).reshape(
        len(trials), len(rules)
    )
    seconds = np.mean(
        [trial.seconds for trial in trials] or [[0.0] * len(needed)], axis=0
    )
    return Profile(
        dict(zip(rules, rejected.T, strict=True)),
        dict(zip(needed, seconds, strict=True)),
    )


def apply_rules_in_order(
    docs: DataFrame, rules: Sequence[Rule], report: Sequence[Measure] = ()
) -> DataFrame:
    """``judge`` with the rules in the order given. It needs no shuffle, and also runs in a stream."""

    def cascade(texts: pa.Array) -> dict[str, np.ndarray]:
        values = {measure: measure(texts) for measure in report}
        reported = {measure.__name__: values[measure] for measure in report}
        rejected_by = np.full(len(texts), None)
        alive = np.arange(len(texts))
        for rule in rules:
            if missing := [
                measure for measure in rule.measures if measure not in values
            ]:
                survivors = texts.take(alive)
                values |= {measure: measure(survivors) for measure in missing}
            fails = rule.rejects(*map(values.get, rule.measures))
            rejected_by[alive[fails]] = rule.name
            alive, values = alive[~fails], {
                measure: value[~fails] for measure, value in values.items()
            }
            if not len(alive):
                break
        return {
            **reported,
            "kept": np.equal(rejected_by, None),
            "rejected_by": rejected_by,
        }

    fields = [
        *(f"{measure.__name__} BIGINT" for measure in report),
        "kept BOOLEAN",
        "rejected_by STRING",
    ]
    return with_computed_columns(docs, sanitized_text(), cascade, ", ".join(fields))
