"""Spark runtime helpers for the shared working directory, checkpointing and parallelism."""

from __future__ import annotations

import re
import tempfile
import uuid
from collections.abc import Callable, Iterable, Sequence
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

import pyarrow as pa
from pyspark import cloudpickle, inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

import luresift
from luresift.errors import JobError

MEGABYTE = 1 << 20

# Typical size of an input split and of a Parquet row group.
SPLIT_BYTES = 128 * MEGABYTE

_Result = TypeVar("_Result")

# Pickle task code by value so executors do not need this package installed.
cloudpickle.register_pickle_by_value(luresift)


def is_local_mode(spark: SparkSession) -> bool:
    """Return whether the session runs in local mode rather than on a cluster."""
    return re.fullmatch(r"local(\[.*])?", spark.sparkContext.master) is not None


def get_shared_dir(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``, which every executor can reach.

    Only a single-machine session may leave it unset, and then gets a temporary folder.
    """
    sc = spark.sparkContext
    shared_dir = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not shared_dir:
        if not is_local_mode(spark):
            raise JobError(
                "Set spark.checkpoint.dir to a folder that all executors share."
            )
        shared_dir = tempfile.mkdtemp(prefix="luresift-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(shared_dir)
    return shared_dir.rstrip("/")


def new_work_dir(spark: SparkSession, purpose: str) -> str:
    """Return a unique path under the shared directory."""
    return f"{get_shared_dir(spark)}/luresift/{purpose}-{uuid.uuid4().hex}"


def materialize(rows: DataFrame) -> DataFrame:
    """Materialize ``rows`` to a reliable checkpoint that survives executor loss."""
    get_shared_dir(rows.sparkSession)
    return rows.checkpoint()


def fills_cluster(rows: DataFrame, bytes_per_core: int = SPLIT_BYTES) -> bool:
    """Return whether a freshly read table's estimated size is at least ``bytes_per_core`` for every core."""
    size_bytes = int(rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())
    return (
        size_bytes >= rows.sparkSession.sparkContext.defaultParallelism * bytes_per_core
    )


def repartition_if_small(
    rows: DataFrame, key: str, bytes_per_core: int = SPLIT_BYTES
) -> DataFrame:
    """Repartition a freshly read table by ``key``, unless it is already large enough to use every core.

    Text processing costs far more per byte than Spark's split sizes assume, and a Parquet row group is
    read by a single task.
    """
    if fills_cluster(rows, bytes_per_core):
        return rows
    return rows.repartition(rows.sparkSession.sparkContext.defaultParallelism, key)


def create_local_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: str | StructType
) -> DataFrame:
    """Create a DataFrame from literal rows as a local relation, so reading it launches no tasks."""
    struct_type = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )


def run_concurrently(
    spark: SparkSession, tasks: Sequence[Callable[[], _Result]], at_once: int = 0
) -> list[_Result]:
    """Run independent Spark workloads concurrently (all at once by default) and return their results in order."""
    with ThreadPoolExecutor(at_once or len(tasks)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(task)) for task in tasks
        ]
        return [future.result() for future in futures]
