"""Brute-force reference implementation of the text model in plain Python and NumPy, without Spark."""

from __future__ import annotations

import math
import unicodedata
from collections import Counter
from dataclasses import dataclass
from itertools import groupby, pairwise

import numpy as np

LIMITS = {"word": 15_000, "char": 20_000}


def is_space(character: str) -> bool:
    return character in "\t\n\x0b\x0c\r\x85" or unicodedata.category(
        character
    ).startswith("Z")


def is_word_character(character: str) -> bool:
    return character == "_" or unicodedata.category(character)[0] in "LN"


def extract_runs(text: str, predicate) -> list[str]:
    return ["".join(run) for matches, run in groupby(text, predicate) if matches]


def _mask_url(chunk: str) -> str:
    starts = [
        pos
        for prefix in ("http", "www.", "bit.ly/")
        if (pos := chunk[:-1].find(prefix)) >= 0
    ]
    return f"{chunk[: min(starts)]} urltoken" if starts else chunk


def clean(text: str | None) -> str:
    def is_allowed(character: str) -> bool:
        return (
            is_word_character(character)
            or 0x900 <= ord(character) <= 0xAFF
            or 0xB80 <= ord(character) <= 0xD7F
        )

    chunks = extract_runs(
        ("nan" if text is None else text).lower(),
        lambda character: not is_space(character),
    )
    return " ".join(extract_runs(" ".join(map(_mask_url, chunks)), is_allowed))


def terms(text: str | None) -> Counter:
    """Return term counts keyed by ``(block, term)``."""
    cleaned = clean(text)
    tokens = [run for run in extract_runs(cleaned, is_word_character) if len(run) > 1]
    counts = Counter(
        ("word", term) for term in [*tokens, *map(" ".join, pairwise(tokens))]
    )
    for padded in (f" {word} " for word in cleaned.split()):
        counts.update(
            ("char", padded[i : i + n])
            for n in (2, 3, 4)
            for i in range(len(padded) - n + 1)
        )
    return counts


def fit_idf(
    texts: list[str | None], limits: dict[str, int] = LIMITS
) -> dict[tuple[str, str], float]:
    term_freq, doc_freq = Counter(), Counter()
    for counts in map(terms, texts):
        term_freq.update(counts)
        doc_freq.update(counts.keys())
    ranked = sorted(term_freq, key=lambda key: (-term_freq[key], key))
    vocabulary = [
        key
        for block, limit in limits.items()
        for key in [key for key in ranked if key[0] == block][:limit]
    ]
    return {
        key: math.log((1 + len(texts)) / (1 + doc_freq[key])) + 1 for key in vocabulary
    }


def weights(text: str | None, idf: dict) -> dict[tuple[str, str], float]:
    tfidf = {
        key: (1 + math.log(tf)) * idf[key]
        for key, tf in terms(text).items()
        if key in idf
    }
    norms = {
        block: math.hypot(*(value for key, value in tfidf.items() if key[0] == block))
        for block in LIMITS
    }
    return {key: value / norms[key[0]] for key, value in tfidf.items()}


def _balanced_weights(labels: np.ndarray) -> np.ndarray:
    return len(labels) / (2 * np.bincount(labels)[labels])


@dataclass
class LogisticModel:
    idf: dict[tuple[str, str], float]
    coef: dict[tuple[str, str], float]
    intercept: float

    @classmethod
    def from_rows(cls, rows) -> LogisticModel:
        """Build a model from rows that end in ``(block, term, idf, coef)``."""
        params = {(block, term): (idf, coef) for *_, block, term, idf, coef in rows}
        _, intercept = params.pop(("intercept", ""))
        return cls(
            *({key: pair[i] for key, pair in params.items()} for i in (0, 1)), intercept
        )

    def margin(self, text: str | None) -> float:
        return self.intercept + sum(
            weight * self.coef[key] for key, weight in weights(text, self.idf).items()
        )

    def probability(self, text: str | None) -> float:
        return 1 / (1 + math.exp(-self.margin(text)))

    def objective(
        self, examples: list[tuple[str | None, int]], c: float = 2.0
    ) -> float:
        margins = np.array([self.margin(text) for text, _ in examples])
        labels = np.array([y for _, y in examples])
        loss = _balanced_weights(labels) @ (np.logaddexp(0, margins) - labels * margins)
        return sum(coef**2 for coef in self.coef.values()) / 2 + c * loss


def fit(
    examples: list[tuple[str | None, int]],
    c: float = 2.0,
    limits: dict[str, int] = LIMITS,
) -> LogisticModel:
    """Find the exact optimum by Newton's method, with the coefficients as a linear combination of the feature rows."""
    texts = [text for text, _ in examples]
    labels = np.array([label for _, label in examples])
    idf = fit_idf(texts, limits)
    feature_index = {key: i for i, key in enumerate(idf)}
    features = np.zeros((len(texts), len(idf)))
    for row, text in enumerate(texts):
        for key, weight in weights(text, idf).items():
            features[row, feature_index[key]] = weight
    kernel = features @ features.T
    sample_weights = c * _balanced_weights(labels)
    n = len(texts)
    dual_coef, intercept = np.zeros(n), 0.0
    for _ in range(50):
        p = 1 / (1 + np.exp(-(kernel @ dual_coef + intercept)))
        residual = np.append(dual_coef + sample_weights * (p - labels), dual_coef.sum())
        if np.abs(residual).max() < 1e-10:
            return LogisticModel(
                idf, dict(zip(idf, features.T @ dual_coef, strict=True)), intercept
            )
        curvature = (sample_weights * p * (1 - p))[:, None]
        jacobian = np.block(
            [
                [np.eye(n) + curvature * kernel, curvature],
                [np.ones((1, n)), np.zeros((1, 1))],
            ]
        )
        step = np.linalg.solve(jacobian, residual)
        dual_coef = dual_coef - step[:-1]
        intercept = intercept - step[-1]
    raise AssertionError("Newton's method did not converge.")
