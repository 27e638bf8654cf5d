"""Discover and run the named queries."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from luresift.errors import JobError
from luresift.plans import (
    corpus,
    evaluation,
    flags,
    incremental,
    reviewing,
    senders,
    text,
    training,
    verdicts,
)
from luresift.sources.versions import publish

Query = Callable[[SparkSession, str], DataFrame]

_MODULES = (
    corpus,
    text,
    flags,
    senders,
    verdicts,
    reviewing,
    evaluation,
    training,
    incremental,
)


def discover_queries() -> dict[str, Query]:
    """Return the public functions defined in the query modules, keyed by name."""
    return {
        name: member
        for module in _MODULES
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }


def run_query(
    spark: SparkSession, name: str, data_dir: str, output: str | None = None
) -> DataFrame:
    """Run a named query and publish its result if ``output`` is set."""
    queries = discover_queries()
    if name not in queries:
        raise JobError(
            f"There is no query {name}. The queries are: {', '.join(queries)}."
        )
    result_df = queries[name](spark, data_dir)
    return publish(result_df, output) if output else result_df
