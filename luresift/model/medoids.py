"""Select representative messages using k-medoids over sparse feature vectors.

The cost is the mean squared distance from each message to its nearest medoid. Spark aggregates a cost
matrix over a bounded candidate pool: the cost of assigning each candidate's cluster to every other
candidate. Initial medoids are selected from that small matrix, then each is replaced by the most central
message in its cluster. Only candidate vectors and per-cluster sums are collected to the driver, never text.

Sampling is hash-based and sums use integer arithmetic, so the result does not depend on partitioning.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    arrays_zip,
    arrow_udf,
    col,
    count,
    inline,
    lit,
    log,
    rint,
    shiftrightunsigned,
    sqrt,
    struct,
    transform,
    when,
    xxhash64,
)

from luresift.operators.joins import lookup_join
from luresift.operators.splits import SEED, lot
from luresift.runtime import materialize

# Number of candidates sampled per medoid.
_CANDIDATES_PER_MEDOID = 10
MAX_MEDOIDS = 200

_RECENTRING_PASSES = 2
_ROWS_PER_BATCH = 64

# Fixed-point scale factors for sums and for comparing weights for equality, respectively.
_SUM_UNITS, _WEIGHT_UNITS = 10**6, 10**10

_POINT_COLUMNS = ["queue_no", "sms_id", "vector"]


class CentreIndex:
    """An inverted index over a small set of sparse cluster centres, keyed by feature."""

    def __init__(
        self,
        centre_ids: np.ndarray,
        features: np.ndarray,
        weights: np.ndarray,
        size: int,
    ) -> None:
        sort_order = np.lexsort([centre_ids, features])
        self._owner = centre_ids[sort_order]
        self._features = features[sort_order]
        self._weights = weights[sort_order]
        self.size, self._norms = size, np.bincount(self._owner, self._weights**2, size)

    @classmethod
    def of(cls, points: pa.Table) -> CentreIndex:
        """Build an index from the ``vector`` column of ``points``."""
        return cls(*_to_coo_arrays(points["vector"].combine_chunks()), points.num_rows)

    def squared_distances(self, vectors: pa.StructArray) -> np.ndarray:
        """Return the squared distance matrix, with one row per vector and one column per centre."""
        batches = (
            vectors[start : start + _ROWS_PER_BATCH]
            for start in range(0, len(vectors), _ROWS_PER_BATCH)
        )
        return np.concatenate(list(map(self._squared_distances, batches)))

    def nearest(self) -> Column:
        """Return a struct of the nearest ``centre`` index and its ``squared`` distance for the ``vector`` column."""

        @arrow_udf("centre BIGINT, squared DOUBLE")
        def find_nearest(vectors: pa.Array) -> pa.Array:
            sq_distances = self.squared_distances(vectors)
            return pa.StructArray.from_arrays(
                [sq_distances.argmin(axis=1), sq_distances.min(axis=1)],
                ["centre", "squared"],
            )

        return find_nearest("vector")

    def _squared_distances(self, vectors: pa.StructArray) -> np.ndarray:
        row_idx, features, weights = _to_coo_arrays(vectors)
        starts, ends = (
            np.searchsorted(self._features, features, side)
            for side in ("left", "right")
        )
        entry_idx = np.repeat(np.arange(len(row_idx)), ends - starts)
        match_idx = (
            np.arange(len(entry_idx)) + (ends - np.cumsum(ends - starts))[entry_idx]
        )
        cell_idx = row_idx[entry_idx] * self.size + self._owner[match_idx]
        n_cells = len(vectors) * self.size
        dot_products = np.bincount(
            cell_idx, weights[entry_idx] * self._weights[match_idx], n_cells
        ).reshape(-1, self.size)
        return np.maximum(
            np.bincount(row_idx, weights**2, len(vectors))[:, None]
            + self._norms
            - 2.0 * dot_products,
            0,
        )


def with_nearest_medoid(messages: DataFrame, n_medoids: int) -> DataFrame:
    """Return ``(sms_id, queue_no, is_picked, proxy_sms_id, distance)`` for messages with a ``vector``.

    Selects ``n_medoids`` messages with distinct vectors, or one per distinct vector if there are fewer, and
    assigns each message its nearest medoid as its proxy. Duplicate vectors are represented by the lowest
    ``queue_no``. The cost never exceeds that of selecting the head of the queue.
    """
    if not 1 <= n_medoids <= MAX_MEDOIDS:
        raise ValueError(f"A batch has 1 to {MAX_MEDOIDS} messages.")
    hash_cols = "vector.feature_ids", transform(
        "vector.weights", lambda weight: rint(weight * _WEIGHT_UNITS)
    )
    keyed = materialize(
        messages.select(
            *_POINT_COLUMNS,
            array(xxhash64(*hash_cols), xxhash64(*hash_cols[::-1])).alias("point"),
        )
    )
    deduplicated = keyed.groupBy("point").agg(
        F.min(struct(*_POINT_COLUMNS)).alias("first"), count("*").alias("copies")
    )
    points = materialize(deduplicated.select("point", "first.*", "copies"))

    medoids = _select_medoids(points, n_medoids)
    is_medoid = col("sms_id").isin(medoids["sms_id"].to_pylist())
    nearest_medoid_id = lit(medoids["sms_id"].to_numpy())[col("nearest.centre")]
    assignments = points.withColumn(
        "nearest", CentreIndex.of(medoids).nearest()
    ).select(
        "point",
        when(is_medoid, col("sms_id"))
        .otherwise(nearest_medoid_id)
        .alias("proxy_sms_id"),
        when(is_medoid, 0.0).otherwise(sqrt("nearest.squared")).alias("distance"),
    )
    is_picked = (col("sms_id") == col("proxy_sms_id")).alias("is_picked")
    joined = lookup_join(
        keyed.drop("vector"), assignments, ["point"], row_id=["sms_id"]
    )
    return joined.select("sms_id", "queue_no", is_picked, "proxy_sms_id", "distance")


def _select_medoids(points: DataFrame, n_medoids: int) -> pa.Table:
    queue_head = (
        points.select(_POINT_COLUMNS).orderBy("queue_no").limit(n_medoids).toArrow()
    )
    # Weighted sampling: exponential sort keys select each vector in proportion to its duplicate count.
    sample_key = -log(shiftrightunsigned(lot(col("point"), SEED), 1) / 2.0**63) / col(
        "copies"
    )
    in_head = col("sms_id").isin(queue_head["sms_id"].to_pylist())
    candidates = (
        points.orderBy(~in_head, sample_key, "queue_no")
        .select(_POINT_COLUMNS)
        .limit(n_medoids * (1 + _CANDIDATES_PER_MEDOID))
        .toArrow()
    )
    if candidates.num_rows <= n_medoids:
        return queue_head
    medoids = candidates.take(
        _select_min_cost_columns(
            _build_cost_matrix(points, CentreIndex.of(candidates)), n_medoids
        )
    )
    for _ in range(_RECENTRING_PASSES):
        medoids = _update_medoids(points, medoids)
    costs = points.select(
        *(
            _weighted_fixed_point_sum(CentreIndex.of(selection).nearest()["squared"])
            for selection in (medoids, queue_head)
        )
    ).first()
    return medoids if costs[0] < costs[1] else queue_head


def _weighted_fixed_point_sum(value: Column) -> Column:
    return F.sum(rint(value * _SUM_UNITS).cast("long") * col("copies"))


def _build_cost_matrix(points: DataFrame, candidates: CentreIndex) -> np.ndarray:
    """Build a matrix where ``[i, j]`` sums the squared distances from candidate ``i``'s cluster to candidate ``j``."""

    def sum_partition_costs(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        costs = np.zeros((candidates.size, candidates.size), np.int64)
        for batch in batches:
            sq_distances = candidates.squared_distances(batch["vector"])
            scaled_costs = np.rint(sq_distances * _SUM_UNITS).astype(np.int64)
            np.add.at(
                costs,
                sq_distances.argmin(axis=1),
                scaled_costs * batch["copies"].to_numpy()[:, None],
            )
        yield pa.record_batch({"cell": np.flatnonzero(costs), "cost": costs[costs > 0]})

    totals = (
        points.select("vector", "copies")
        .mapInArrow(sum_partition_costs, "cell BIGINT, cost BIGINT")
        .groupBy("cell")
        .sum("cost")
    )
    cell_idx, cell_costs = (column.to_numpy() for column in totals.toArrow().columns)
    return np.bincount(cell_idx, cell_costs, candidates.size**2).reshape(
        candidates.size, candidates.size
    )


def _select_min_cost_columns(costs: np.ndarray, n_columns: int) -> list[int]:
    """Select columns that approximately minimize the sum of row minima: add greedily, then swap until convergence."""

    def compute_candidate_costs(fixed_columns: list[int]) -> np.ndarray:
        totals = np.minimum(
            costs, costs[:, fixed_columns].min(axis=1, initial=np.inf)[:, None]
        ).sum(axis=0)
        totals[fixed_columns] = np.inf
        return totals

    selected, previous = [], None
    while len(selected) < n_columns:
        selected.append(compute_candidate_costs(selected).argmin())
    while selected != previous:
        previous = list(selected)
        for i in range(n_columns):
            totals = compute_candidate_costs(selected[:i] + selected[i + 1 :])
            if totals.min() < totals[selected[i]]:
                selected[i] = totals.argmin()
    return selected


def _update_medoids(points: DataFrame, medoids: pa.Table) -> pa.Table:
    """Replace each medoid with the member nearest to its cluster's centroid, which minimizes the cluster's cost."""
    centres = CentreIndex.of(medoids)
    # Append a sentinel feature to every vector to compute cluster sizes in the same pass.
    entries = arrays_zip(
        array_append("vector.feature_ids", -1), array_append("vector.weights", 1.0)
    )
    assigned = points.withColumn("centre", centres.nearest()["centre"])
    feature_weights = assigned.select(
        "centre", "copies", inline(entries).alias("feature", "weight")
    )
    totals = (
        feature_weights.groupBy("centre", "feature")
        .agg(_weighted_fixed_point_sum(col("weight")))
        .toArrow()
    )
    centre_ids, features, weight_sums = (column.to_numpy() for column in totals.columns)
    cluster_sizes = np.bincount(centre_ids, weight_sums * (features < 0), centres.size)
    centroids = CentreIndex(
        centre_ids,
        features,
        weight_sums * (features >= 0) / cluster_sizes[centre_ids],
        centres.size,
    )

    @arrow_udf("centre BIGINT, off_centre DOUBLE")
    def assign_clusters(vectors: pa.Array) -> pa.Array:
        cluster_ids = centres.squared_distances(vectors).argmin(axis=1)
        centroid_sq_distances = centroids.squared_distances(vectors)[
            np.arange(len(cluster_ids)), cluster_ids
        ]
        return pa.StructArray.from_arrays(
            [cluster_ids, centroid_sq_distances], ["centre", "off_centre"]
        )

    nearest_to_centroid = F.min(struct("placed.off_centre", *_POINT_COLUMNS)).alias(
        "point"
    )
    cluster_medoids = (
        points.withColumn("placed", assign_clusters("vector"))
        .groupBy("placed.centre")
        .agg(nearest_to_centroid)
    )
    new_medoids = (
        cluster_medoids.select("point.*")
        .select(_POINT_COLUMNS)
        .toArrow()
        .sort_by("queue_no")
    )
    return new_medoids if new_medoids.num_rows == medoids.num_rows else medoids


def _to_coo_arrays(
    vectors: pa.StructArray,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    features, weights = vectors.flatten()
    return (
        pc.list_parent_indices(features).to_numpy(),
        features.flatten().to_numpy(),
        weights.flatten().to_numpy(),
    )
