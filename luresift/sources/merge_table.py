"""Incrementally loaded Parquet tables with exactly-once merges."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from itertools import islice
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.types import StructType

from luresift.errors import MissingInputError
from luresift.runtime import SPLIT_BYTES, create_local_df
from luresift.sources import files, versions


class _Segment(NamedTuple):
    """An inclusive range of versions, ``first`` to ``last``, whose data is stored in version ``last``."""

    first: int
    last: int


@dataclass(frozen=True)
class MergeTable:
    """A single-writer, merge-on-read table whose content is ``combine`` applied to all merged rows.

    A merge writes only the incoming rows, as one atomic version (see ``versions``), without listing the
    version history, so its cost does not grow with the table. ``combine`` reduces rows with the same key
    to one, which makes a merge an upsert; its result must not depend on how the rows are batched or
    ordered. Without it the table is append-only. Whenever the latest ``compact_every`` versions are small
    and of similar age, they are compacted into one. If ``partition`` is set, rows are partitioned by that
    expression.

    Load IDs and the version ranges replaced by compaction are recorded in metadata markers before the
    version is written. A marker takes effect only once its version is committed.
    """

    spark: SparkSession
    location: str
    schema: str
    combine: Callable[[DataFrame], DataFrame] | None = None
    partition: Callable[[], Column] | None = None
    compact_every: int = 16

    def loads(self, pattern: str = "*") -> set[str]:
        """Return the IDs of the committed loads that match a glob pattern."""
        markers = (
            marker.split("/")[-2:]
            for marker in files.matching(
                self.spark, f"{self.location}/_loads/{pattern}/*"
            )
        )
        return {
            load_id for load_id, version in markers if self._is_complete(int(version))
        }

    def merge(self, df: DataFrame, load: str | None = None) -> None:
        """Merge ``df`` into the table, unless a load with the ID ``load`` is already committed."""
        if load is None or not self.loads(load):
            self.write(df, load and f"_loads/{load}/{{number}}")
            self._compact()

    def write(self, df: DataFrame, marker_template: str | None = None) -> None:
        """Write ``df`` as the next version, first creating the optional marker with ``{number}`` set to that version."""
        version = versions.claim(self.spark, self.location)
        if marker_template:
            files.make_dir(
                self.spark, f"{self.location}/{marker_template.format(number=version)}"
            )
        df = df.select(StructType.fromDDL(self.schema).names)
        writer = (
            df.withColumn("part", self.partition()).write.partitionBy("part")
            if self.partition
            else df.write
        )
        versions.fill(writer.format("parquet").mode("append"), self._folder(version))

    def read(self) -> DataFrame:
        """Read the table as of its last committed merge."""
        return self._combined(self.read_uncombined())

    def read_uncombined(self, partitions: Iterable[object] | None = None) -> DataFrame:
        """Read all or selected partitions without applying ``combine``, for callers that aggregate anyway."""
        paths = [self._folder(segment.last) for segment in self._segments()]
        if partitions is not None:
            pattern = f"part={{{','.join(map(str, partitions))}}}"
            paths = [
                partition_dir
                for path in paths
                for partition_dir in files.matching(self.spark, f"{path}/{pattern}")
            ]
        return self._scan(paths)

    def partitions(self) -> set[str]:
        """Return the values of the non-empty partitions as strings."""
        patterns = (
            f"{self._folder(segment.last)}/part=*" for segment in self._segments()
        )
        return {
            path.rpartition("=")[2]
            for pattern in patterns
            for path in files.matching(self.spark, pattern)
        }

    def _compact(self) -> None:
        while (
            len(segments := list(islice(self._segments(), self.compact_every)))
            == self.compact_every
        ):
            spans = [last - first + 1 for first, last in segments]
            paths = [self._folder(last) for _, last in segments]
            is_same_tier = spans[-1] < self.compact_every * spans[0]
            if (
                not is_same_tier
                or files.size(self.spark, paths) > len(paths) * SPLIT_BYTES
            ):
                return
            self.write(
                self._combined(self._scan(paths)),
                f"_replaces/{{number}}/{segments[-1].first}",
            )

    def _segments(self) -> Iterator[_Segment]:
        """Yield a segment for each committed version not superseded by compaction, newest first."""
        version = versions.get_last_claimed_version(self.spark, self.location)
        while version:
            first_version = version
            if self._is_complete(version):
                for marker in files.matching(
                    self.spark, f"{self.location}/_replaces/{version}/*"
                ):
                    first_version = int(marker.rpartition("/")[2])
                yield _Segment(first_version, version)
            version = first_version - 1

    def _is_complete(self, version: int) -> bool:
        version_dir = self._folder(version)
        if not files.exists(self.spark, version_dir):
            raise MissingInputError(
                f"The folder {version_dir} is part of its table's record, but is gone. Restore it."
            )
        return versions.is_complete(self.spark, version_dir)

    def _folder(self, version: int) -> str:
        return versions.get_version_dir(self.location, version)

    def _combined(self, df: DataFrame) -> DataFrame:
        return self.combine(df) if self.combine else df

    def _scan(self, paths: list[str]) -> DataFrame:
        if not paths:
            return create_local_df(self.spark, [], self.schema)
        return self.spark.read.schema(self.schema).parquet(
            *paths, recursiveFileLookup=True
        )
