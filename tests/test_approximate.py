"""Tests that sketch estimates stay within their documented error bounds."""

from __future__ import annotations

import math
import random
from collections import Counter

import pytest

from luresift.operators.terms import find_frequent_terms
from luresift.runtime import create_local_df


@pytest.fixture(params=["larger_dir", "odd_dir", "empty_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def assert_heavy_hitters(
    estimated: dict[str, int], exact: dict[str, int], one_in: int
) -> None:
    threshold = sum(exact.values()) / one_in
    assert {term for term, n in exact.items() if n >= threshold} <= estimated.keys()
    assert all(
        exact[term] >= threshold / 2 and abs(n - exact[term]) <= threshold / 2
        for term, n in estimated.items()
    )


def test_frequent_terms_stay_within_error_bounds_when_sketches_overflow(spark):
    words = [f"rare{i}" for i in range(60_000)]
    words += [f"common{count}" for count in range(200, 2400, 100) for _ in range(count)]
    random.Random(0).shuffle(words)
    words += ["local"] * 2000
    messages_df = create_local_df(spark, ([word] for word in words), "text STRING")
    assert_heavy_hitters(
        dict(find_frequent_terms(messages_df, one_in=50).collect()),
        Counter(words),
        one_in=50,
    )
