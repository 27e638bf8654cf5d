"""Logging of job summary tables."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame

_log = logging.getLogger("luresift.jobs")

_MAX_LOGGED_ROWS = 100


def log_table(title: str, df: DataFrame, level: int = logging.INFO) -> None:
    """Log the first rows of ``df`` unless it is empty. Jobs write the full table separately."""
    if not _log.isEnabledFor(level):
        return
    preview = df.limit(_MAX_LOGGED_ROWS).toArrow().to_pandas()
    if len(preview):
        _log.log(level, "%s\n%s", title, preview.to_string(index=False))
