"""Helpers for building test inputs and comparing results."""

from __future__ import annotations

import math
from collections.abc import Iterable, Sequence
from datetime import datetime, timedelta, timezone
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from luresift.runtime import create_local_df
from luresift.sources import versions
from luresift.sources.tables import Table


def get_selected_cases(request, param_name: str) -> list[dict]:
    """Return the parameters of each selected test in the requesting module that takes ``param_name``.

    Small Spark jobs leave most cores idle, so fixtures use this to run those tests' jobs concurrently.
    """
    items = (
        item
        for item in request.session.items
        if item.module is request.module and hasattr(item, "callspec")
    )
    return [
        item.callspec.params for item in items if param_name in item.callspec.params
    ]


def moment(day: int = 0, **offset: float) -> datetime:
    """Return a timestamp offset from midnight UTC on Friday, 6 March 2026."""
    return datetime(2026, 3, 6, tzinfo=timezone.utc) + timedelta(days=day, **offset)


def write_rows(table: Table, rows: Iterable[Sequence], path: Path | str) -> str:
    """Write rows to a single Parquet file using the schema of ``table``."""
    schema = to_arrow_schema(StructType.fromDDL(table.schema))
    Path(path).parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist(
            [dict(zip(schema.names, row, strict=True)) for row in rows], schema
        ),
        path,
    )
    return str(path)


def simulate_incomplete_write(df: DataFrame, output_dir: Path) -> None:
    """Write data files without a ``_SUCCESS`` marker, as if the writer crashed before finishing its commit."""
    df.write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", False).parquet(
        str(output_dir)
    )


def read_rows(table: Table, data_dir: str) -> list[tuple]:
    """Read ``table`` from ``data_dir`` as a list of tuples."""
    return [
        tuple(row.values()) for row in pq.read_table(table.under(data_dir)).to_pylist()
    ]


def published(spark: SparkSession, location: Path) -> list:
    """Collect the rows of the current version of a job's output table."""
    return spark.read.parquet(versions.current(spark, str(location))).collect()


def run_sql(statement: str, data_dir: str) -> pa.Table:
    """Run a DuckDB statement against the tables in ``data_dir`` and return the result."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            connection.read_parquet(str(path)).create_view(path.stem)
        return pa.table(connection.sql(statement))


def evaluate(
    spark: SparkSession, expression: Column, texts: Sequence[str | None]
) -> list:
    """Evaluate an expression over the ``text`` column for each value in ``texts``."""
    df = create_local_df(spark, ([text] for text in texts), "text STRING")
    return [value for (value,) in df.select(expression).collect()]


def _normalize_value(value):
    return (
        value.astimezone(timezone.utc).replace(tzinfo=None)
        if getattr(value, "tzinfo", None)
        else value
    )


def _is_close(one, other) -> bool:
    if isinstance(one, float) and isinstance(other, float):
        return math.isclose(one, other, rel_tol=1e-9, abs_tol=1e-12)
    if isinstance(one, list) and isinstance(other, list):
        return len(one) == len(other) and all(map(_is_close, one, other))
    return type(one) is type(other) and one == other


def _sorted_rows(table: pa.Table) -> list[list]:
    sort_key_indices = [
        i for i, field in enumerate(table.schema) if "double" not in str(field.type)
    ]
    rows = [
        list(map(_normalize_value, row))
        for row in zip(*(column.to_pylist() for column in table.columns), strict=True)
    ]
    return sorted(rows, key=lambda row: [repr(row[i]) for i in sort_key_indices])


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that column names and rows match, ignoring row order and comparing doubles to nine significant digits."""
    actual, expected = (
        data.toArrow() if isinstance(data, DataFrame) else data
        for data in (actual, expected)
    )
    assert actual.column_names == expected.column_names
    for actual_row, expected_row in zip(
        _sorted_rows(actual), _sorted_rows(expected), strict=False
    ):
        assert _is_close(actual_row, expected_row), f"{actual_row} != {expected_row}"
    assert actual.num_rows == expected.num_rows
