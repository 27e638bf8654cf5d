"""Brute-force reference implementations of the corpus operators in plain Python, without Spark."""

from __future__ import annotations

import hashlib
import math
import re
import string
from collections import Counter, defaultdict
from collections.abc import Callable, Sequence
from itertools import combinations, pairwise

import xxhash

_ASCII_LOWERCASE_TABLE = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0d]+", text or "")


def lowercase_words(text: str | None) -> list[str]:
    return words((text or "").translate(_ASCII_LOWERCASE_TABLE))


def connected_components(
    n_nodes: int, has_edge: Callable[[int, int], bool]
) -> list[int]:
    """Label each node with the smallest node index in its connected component."""
    component_ids = list(range(n_nodes))
    for i, j in combinations(range(n_nodes), 2):
        if component_ids[i] != component_ids[j] and has_edge(i, j):
            low, high = sorted([component_ids[i], component_ids[j]])
            component_ids = [
                low if component_id == high else component_id
                for component_id in component_ids
            ]
    return component_ids


def remove_repeated_lines(
    rows: Sequence[tuple], min_documents: int, min_length: int
) -> list[tuple]:
    """Deduplicate lines across documents and return ``(doc_id, text, n_lines, n_dropped)`` rows."""

    def normalize(line: str) -> str:
        return line.strip(string.whitespace).translate(_ASCII_LOWERCASE_TABLE)

    doc_ids_by_line = defaultdict(set)
    for doc_id, text in rows:
        for line in (text or "").split("\n"):
            doc_ids_by_line[normalize(line)].add(doc_id)

    def should_keep(line: str, doc_id: int | None) -> bool:
        doc_ids = doc_ids_by_line[normalize(line)]
        return (
            len(normalize(line)) < min_length
            or len(doc_ids) < min_documents
            or doc_id == max(doc_ids - {None})
        )

    result = []
    for doc_id, text in rows:
        lines = (text or "").split("\n")
        retained_lines = [line for line in lines if should_keep(line, doc_id)]
        result.append(
            (
                doc_id,
                text and "\n".join(retained_lines),
                len(lines),
                len(lines) - len(retained_lines),
            )
        )
    return result


def fingerprint(text: str | None, shingle_words: int = 3) -> int:
    """Return the text's SimHash as an unsigned 64-bit integer."""
    tokens = lowercase_words(text)
    starts = range(max(len(tokens) - shingle_words + 1, min(len(tokens), 1)))
    hashes = [
        xxhash.xxh64_intdigest(" ".join(tokens[i : i + shingle_words]).encode(), 42)
        for i in starts
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def measures(text: str | None) -> dict[str, int]:
    tokens = words(text)
    lines = [line for line in (text or "").split("\n") if words(line)]
    ngrams = [tuple(tokens[i : i + 8]) for i in range(len(tokens) - 7)]
    counts = Counter(ngrams)
    return {
        "n_words": len(tokens),
        "word_chars": sum(map(len, tokens)),
        "n_symbols": len(re.findall("[#*$%&|<>]", text or "")),
        "n_capitals": len(re.findall("[A-Z]", text or "")),
        "n_lines": len(lines),
        "n_dup_lines": len(lines) - len(set(lines)),
        "n_stutters": sum(
            prev == curr for prev, curr in zip(tokens, tokens[1:], strict=False)
        ),
        "n_repeat_words": len(
            {
                i + k
                for i, ngram in enumerate(ngrams)
                if counts[ngram] > 1
                for k in range(8)
            }
        ),
    }


def find_base_secrets(text: str | None) -> list[tuple[int, int, int, str]]:
    """Return the secret matches as sorted ``(start, rule_index, end, kind)`` tuples."""
    assignment_pattern = r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
    rules = [
        ("assign", f"(?ai){assignment_pattern}", 2, 6),
        ("access", "AKIA[A-Z0-9]+", 0, 20),
        ("hex", "[0-9a-f]+", 0, 24),
    ]
    return sorted(
        (match.start(), rule_index, match.end(), kind)
        for rule_index, (kind, pattern, group, min_length) in enumerate(rules)
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    )


class NgramModel:
    """N-gram model with recursively computed interpolated smoothing. "<" and ">" mark the start and end of a text."""

    def __init__(self, texts: Sequence[str | None], order: int) -> None:
        self.order = order
        self.counts = Counter()
        self.contexts = Counter()
        for text in texts:
            for context, token in self.events(text):
                for start in range(len(context) + 1):
                    self.counts[context[start:], token] += 1
                    self.contexts[context[start:]] += 1
        self.n_distinct = sum(not context for context, _ in self.counts)

    def events(self, text: str | None) -> list[tuple[tuple, str]]:
        tokens = ("< ", *lowercase_words(text), "> ")
        return [
            (tokens[max(i - self.order + 1, 0) : i], tokens[i])
            for i in range(1, len(tokens))
        ]

    def probability(self, context: tuple, token: str) -> float:
        if not context:
            return (self.counts[(), token] + 0.1) / (
                self.contexts[()] + 0.1 * (self.n_distinct + 1)
            )
        backoff_mass = 4 * max(self.contexts[context], 1) ** (2 / 3)
        pseudocount = backoff_mass * self.probability(context[1:], token)
        return (self.counts[context, token] + pseudocount) / (
            self.contexts[context] + backoff_mass
        )

    def score(self, text: str | None) -> float:
        return sum(math.log10(self.probability(*event)) for event in self.events(text))


def flag_repeated_words(
    texts: Sequence[str | None], ngram_size: int
) -> list[list[bool]]:
    """Return a mask per text that flags the words covered by an n-gram occurring more than once in the corpus."""
    tokenized = [words(text) for text in texts]
    doc_ngrams = [
        [tuple(tokens[i : i + ngram_size]) for i in range(len(tokens) - ngram_size + 1)]
        for tokens in tokenized
    ]
    counts = Counter(ngram for ngrams in doc_ngrams for ngram in ngrams)
    masks = [[False] * len(tokens) for tokens in tokenized]
    for mask, ngrams in zip(masks, doc_ngrams, strict=True):
        for start in (i for i, ngram in enumerate(ngrams) if counts[ngram] > 1):
            mask[start : start + ngram_size] = [True] * ngram_size
    return masks


def conversation_report(
    rows: Sequence[tuple[int | None, str | None, str | None]],
) -> tuple:
    """Compute the counts, audit string and digest of one conversation by searching all edit sequences.

    At each step, all minimum-cost paths ending in each role are kept and extended.
    """
    turns = sorted(
        (number is not None, number or 0, role or "", text or "")
        for number, role, text in rows
    )
    seen, faults = set(), []
    for *_, role, text in turns:
        truncation_fault = (
            "truncated" if words(text) and words(text)[-1][-1] not in ".!?" else None
        )
        faults.append(
            "blank"
            if not words(text)
            else "duplicate" if (role, text) in seen else truncation_fault
        )
        seen.add((role, text))

    def extend_paths(paths: list, edits: list) -> list:
        candidates = [
            (
                cost + edit_cost,
                audit + edit_code,
                new_turns[-1][0][:1] if new_turns else last_role,
                repaired + new_turns,
            )
            for cost, audit, last_role, repaired in paths
            for edit_cost, edit_code, new_turns in edits
            if not new_turns
            or last_role + new_turns[0][0][:1] in ("^s", "^u", "su", "ua", "au")
        ]
        min_cost_by_role = {
            path[2]: path[0] for path in sorted(candidates, reverse=True)
        }
        return list(
            {path for path in candidates if path[0] == min_cost_by_role[path[2]]}
        )

    def extend_with_inserts(paths: list) -> list:
        for _ in range(3):
            paths = extend_paths(
                paths,
                [
                    (0, "", ()),
                    *((2, "I", ((role, ""),)) for role in ("user", "assistant")),
                ],
            )
        return paths

    paths = extend_with_inserts([(0, "", "^", ())])
    for (*_, role, text), fault in zip(turns, faults, strict=True):
        edits, penalty = [(3, "D", ())], fault == "truncated"
        if fault in (None, "truncated"):
            edits.append((penalty, "K", ((role, text),)))
            edits += [
                (penalty + 2, "R", ((new_role, text),))
                for new_role in ("user", "assistant")
            ]
        paths = extend_with_inserts(extend_paths(paths, edits))
    cost, audit, _, repaired = min(path for path in paths if path[2] in "^a")
    turn_numbers = {number for has_number, number, *_ in turns if has_number}
    return (
        (
            max(turn_numbers) - min(turn_numbers) + 1 - len(turn_numbers)
            if turn_numbers
            else 0
        ),
        *map(faults.count, ("blank", "duplicate", "truncated")),
        sum(
            prev[2][:1] + curr[2][:1] not in ("su", "ua", "au")
            for prev, curr in pairwise(turns)
        ),
        cost,
        audit,
        hashlib.sha256("\n".join(map(":".join, repaired)).encode()).hexdigest(),
    )


class KneserNey:
    """Bigram model for one class, from counts shared by both. A stem is a word's first four letters, unpadded."""

    def __init__(self, examples: Sequence[tuple[list[str], int]], toxic: int) -> None:
        labels = defaultdict(list)
        for text, label in examples:
            for ngram in {
                *pairwise([None, *text]),
                *text,
                *((word[:4],) for word in text),
            }:
                labels[ngram].append(label)
        prior_rate = (sum(label for _, label in examples) + 0.5) / (len(examples) + 1)
        word_labels = [label for text, label in examples for _ in text]
        prior_share = (sum(word_labels) + 0.5) / (len(word_labels) + 1)

        def is_discriminative(ngram, rate: float) -> bool:
            counts = [labels[ngram].count(1), labels[ngram].count(0)]
            lifts = [
                counts[0] / sum(counts) / rate,
                counts[1] / sum(counts) / (1 - rate),
            ]
            log_likelihood_ratio = sum(
                n * math.log(lift) for n, lift in zip(counts, lifts, strict=True) if n
            )
            return log_likelihood_ratio >= 1 + math.log(len(examples) + 1) and max(
                lifts
            ) >= 6 * min(lifts)

        self.pairs = {}
        self.totals = Counter()
        self.reserves = Counter()
        self.words = {}
        self.stems = {}
        for previous, word in [
            ngram for ngram in labels if isinstance(ngram, tuple) and len(ngram) == 2
        ]:
            rate, toxic_share, n = prior_rate, prior_share, len(labels[previous, word])
            if is_discriminative(word, rate) or is_discriminative((word[:4],), rate):
                rate = toxic_share = (sum(labels[word]) + toxic_share) / (
                    len(labels[word]) + 1
                )
            if is_discriminative((previous, word), rate):
                toxic_share = (sum(labels[previous, word]) + toxic_share) / (n + 1)
            weight = toxic_share if toxic else 1 - toxic_share
            discount = 0.75 if n > 1 else 1
            self.pairs[previous, word] = (n - discount) * weight
            self.totals[previous] += n * weight
            self.reserves[previous] += discount * weight
            self.words.setdefault(word, []).append(weight)
        for word, weights in self.words.items():
            self.stems.setdefault(word[:4], []).append(sum(weights) / len(weights))
        self._seen_word, self._seen_stem = self._discounted(
            self.words
        ), self._discounted(self.stems)

    @staticmethod
    def _discounted(table: dict[str, list[float]]) -> Counter:
        total = sum(map(sum, table.values()))
        return Counter(
            {
                key: sum(weights) * (1 - 0.75 / len(weights)) / total
                for key, weights in table.items()
            }
        )

    def probability(self, previous: str | None, word: str) -> float:
        """Return P(word | previous). A stem's unseen forms count as one word, as do all words with unseen stems."""
        stem = word[:4].rstrip()
        stem_prob = self._seen_stem[stem] + (1 - self._seen_stem.total()) / (
            len(self.stems) + 1
        )
        unigram_prob = self._seen_word[word] + (
            1 - self._seen_word.total()
        ) * stem_prob / (len(self.stems.get(stem, [])) + 1)
        if previous not in self.totals:
            return unigram_prob
        return (
            self.pairs.get((previous, word), 0) + self.reserves[previous] * unigram_prob
        ) / self.totals[previous]
