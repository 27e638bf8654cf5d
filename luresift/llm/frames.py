"""DataFrame helpers shared by several operators."""

from __future__ import annotations

import math
import string
from collections.abc import Callable, Iterator, Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    length,
    lit,
    lower,
    make_valid_utf8,
    octet_length,
    pmod,
    struct,
    translate,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from luresift.llm.arrays import rebatch_by_bytes
from luresift.operators.components import connected_components
from luresift.operators.joins import find_skewed_keys, salted_join
from luresift.runtime import MEGABYTE, SPLIT_BYTES, materialize


def sanitized_text() -> Column:
    """Return the ``text`` column with nulls as empty strings and malformed UTF-8 as replacement characters."""
    return make_valid_utf8(coalesce(col("text").cast("string"), lit("")))


def lowercase_ascii(text: Column) -> Column:
    """Lowercase A-Z in ``text``, leaving all other characters unchanged."""
    # lower() is several times faster, but would also change non-ASCII letters.
    is_ascii = octet_length(text) == length(text)
    return when(is_ascii, lower(text)).otherwise(
        translate(text, string.ascii_uppercase, string.ascii_lowercase)
    )


def document_key() -> Column:
    """Return a non-null join key shared only by duplicate rows. It sorts by id, nulls last."""
    return struct(
        col("doc_id").isNull().alias("anonymous"),
        "doc_id",
        xxhash64("text").alias("text_hash"),
    )


def join_documents(df: DataFrame, lookup_df: DataFrame, how: str) -> DataFrame:
    """Join on ``document``, a key built from ``doc_id`` and ``text``, salting heavily duplicated rows."""
    # A skewed document key implies a skewed id, and ids can be counted without reading the text column.
    if not find_skewed_keys(df, ["doc_id"]):
        return df.join(lookup_df, "document", how)
    return salted_join(df, lookup_df, ["document"], how, row_id=["document"])


def apply_with_passthrough(
    docs: DataFrame, transform: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Apply ``transform`` to ``doc_id`` and ``text``, avoiding name collisions with the other columns.

    The other columns are packed into the ``others`` struct, which ``transform`` must preserve. They are
    restored to their original positions, unless ``transform`` adds a column with the same name.
    """
    passthrough_cols = [
        _quoted_col(name)
        for name in docs.columns
        if name.lower() not in ("doc_id", "text")
    ]
    result = transform(
        docs.select("doc_id", "text", struct(*passthrough_cols).alias("others"))
    )
    columns = {name.lower(): col("others")[name].alias(name) for name in docs.columns}
    columns |= {name.lower(): col(name) for name in result.columns if name != "others"}
    return result.select(*columns.values())


def _quoted_col(name: str) -> Column:
    return col("`" + name.replace("`", "``") + "`")


def with_computed_columns(
    df: DataFrame,
    source: Column,
    compute: Callable[[pa.Array], Mapping[str, pa.Array | np.ndarray]],
    schema: str,
    n_bytes: int = MEGABYTE,
) -> DataFrame:
    """Add the columns in ``schema`` by applying ``compute`` to ``source`` in batches of about ``n_bytes``."""
    spark_schema = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(spark_schema)

    def compute_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in rebatch_by_bytes(
            (pa.record_batch({"source": values}) for values in batches),
            "source",
            n_bytes,
        ):
            columns = pa.record_batch(dict(compute(batch["source"])))
            yield columns.select(arrow_schema.names).cast(
                arrow_schema
            ).to_struct_array()

    temp_col = "_" * (1 + max(map(len, df.columns)))
    # Mark as nondeterministic, or Catalyst would duplicate the call in every filter and Python UDF that uses its result.
    compute_udf = arrow_udf(compute_batches, spark_schema).asNondeterministic()
    new_cols = {name: col(temp_col)[name] for name in spark_schema.names}
    return (
        df.withColumn(temp_col, compute_udf(source))
        .withColumns(new_cols)
        .drop(temp_col)
    )


def bounded_sample(df: DataFrame, size: int, *key_cols: Column | str) -> DataFrame:
    """Return a deterministic, uniform sample of at most ``size`` rows, based on a hash of ``key_cols``."""
    sample_hash = xxhash64(lit("sample"), *key_cols)
    # Prefilter so that tasks do not each emit ``size`` rows.
    candidates = df.where(pmod(sample_hash, lit(max(df.count(), 1))) < 2 * size)
    return candidates.orderBy(sample_hash).limit(size)


def estimate_num_partitions(
    spark: SparkSession, n_groups: int, group_bytes: int
) -> int:
    """Return one partition per group, capped at the larger of the shuffle partition count and the data split count."""
    n_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return max(
        min(
            n_groups, max(n_partitions, math.ceil(n_groups * group_bytes / SPLIT_BYTES))
        ),
        1,
    )


def min_per_component(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Return ``(node, least)`` for nodes with edges, where ``least`` is the minimum ``first`` in the connected component."""
    members = materialize(
        connected_components(edges).join(nodes.select("node", "first"), "node")
    )
    component_mins = members.groupBy("component").agg(F.min("first").alias("least"))
    return salted_join(members, component_mins, ["component"], row_id=["node"]).select(
        "node", "least"
    )
