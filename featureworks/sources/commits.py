"""Merge-on-read Parquet tables updated through incremental, numbered commits instead of full rewrites."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from featureworks.operators.reshape import union_by_name
from featureworks.sources.storage import (
    list_child_names,
    is_complete,
    create_small_df,
    get_size_bytes,
    write_table,
)

Merge = Callable[[DataFrame], DataFrame]


@dataclass(frozen=True)
class CommitTable:
    """A versioned table with one ``commit=N`` directory per batch of changes.

    A commit writes only its own rows and becomes visible once the write completes, so an interrupted write leaves
    the previous version readable. ``merge`` resolves rows from multiple commits, tagged with a ``commit`` column,
    into the current state; without it, the table is append-only. The rows within each commit must already be merged.

    Every ``snapshot_every`` commits, the size of the accumulated changes is compared with the last snapshot or the
    first commit. Once the changes reach ``snapshot_share`` of its size in bytes, the table is compacted into a snapshot
    that later reads start from. This bounds write amplification to a constant factor.

    Only one writer is supported at a time, and it must complete or retry a commit before starting the next.
    """

    spark: SparkSession
    path: str
    schema: str
    merge: Merge | None = None
    partition_by: tuple[str, ...] = ()
    snapshot_every: int = 20
    snapshot_share: float = 0.25

    def last_commit(self) -> int:
        """Return the version of the latest completed commit, or -1 if there is none."""
        return self._newest(self.path)

    def has_commit(self, version: int) -> bool:
        """Return whether commit ``version`` was fully written."""
        return is_complete(self.spark, f"{self.path}/commit={version}")

    def commit(self, df: DataFrame, version: int) -> DataFrame:
        """Write ``df`` as commit ``version``, overwriting any earlier attempt, and return it read back from storage."""
        prev_version = version - 1
        if self.merge and self._is_snapshot_due(prev_version):
            write_table(
                self.read(prev_version),
                f"{self._snapshots}/commit={prev_version}",
                self.partition_by,
            )
        return write_table(
            df.select(self._columns), f"{self.path}/commit={version}", self.partition_by
        )

    def changes(self, version: int) -> DataFrame:
        """Return the rows written by a single commit."""
        return self._scan(self.path, [version]).select(self._columns)

    def read(
        self,
        as_of: int | None = None,
        narrow: Callable[[DataFrame], DataFrame] | None = None,
    ) -> DataFrame:
        """Read the current state of the table, or its state after commit ``as_of``.

        ``narrow`` filters to the required keys before commits are merged, which avoids shuffling the whole table.
        """
        df, n_commits = self._read_commits(as_of)
        if narrow:
            df = narrow(df)
        return (self.merge(df) if self.merge and n_commits > 1 else df).select(
            self._columns
        )

    def unmerged(self, as_of: int | None = None) -> DataFrame:
        """Return the rows that ``read`` would merge, including superseded ones. This requires no shuffle."""
        return self._read_commits(as_of)[0]

    def _read_commits(self, as_of: int | None) -> tuple[DataFrame, int]:
        as_of = self._newest(self.path, as_of)
        snapshot_version = self._newest(self._snapshots, as_of)
        commit_versions = [
            v for v in self._numbers(self.path) if snapshot_version < v <= as_of
        ]
        sources = {
            self._snapshots: [snapshot_version] if snapshot_version >= 0 else [],
            self.path: commit_versions,
        }
        scans = [
            self._scan(base_path, versions)
            for base_path, versions in sources.items()
            if versions
        ]
        return union_by_name(
            scans or [create_small_df(self.spark, [], self.schema)]
        ), sum(map(len, sources.values()))

    def _is_snapshot_due(self, as_of: int) -> bool:
        snapshot_version = self._newest(self._snapshots)
        if (
            as_of <= snapshot_version
            or (as_of - snapshot_version) % self.snapshot_every
        ):
            return False
        paths = (
            [f"{self._snapshots}/commit={snapshot_version}"]
            if snapshot_version >= 0
            else []
        )
        paths += [
            f"{self.path}/commit={v}"
            for v in self._numbers(self.path)
            if snapshot_version < v <= as_of
        ]
        base_size, *delta_sizes = (get_size_bytes(self.spark, path) for path in paths)
        return sum(delta_sizes) >= self.snapshot_share * base_size

    @property
    def _columns(self) -> list[str]:
        return StructType.fromDDL(self.schema).names

    @property
    def _snapshots(self) -> str:
        return f"{self.path}/_snapshots"

    def _numbers(self, base_path: str) -> list[int]:
        names = list_child_names(self.spark, base_path)
        return sorted(
            int(name.removeprefix("commit="))
            for name in names
            if name.startswith("commit=")
        )

    def _newest(self, base_path: str, max_version: int | None = None) -> int:
        candidates = (
            v
            for v in reversed(self._numbers(base_path))
            if max_version is None or v <= max_version
        )
        return next(
            (
                v
                for v in candidates
                if is_complete(self.spark, f"{base_path}/commit={v}")
            ),
            -1,
        )

    def _scan(self, base_path: str, versions: list[int]) -> DataFrame:
        reader = self.spark.read.schema(f"{self.schema}, commit bigint").option(
            "basePath", base_path
        )
        return reader.parquet(
            *(f"{base_path}/commit={version}" for version in versions)
        )


def merge_latest_by(*keys: str) -> Merge:
    """Return a merge function that keeps the row from the latest commit for each key."""

    def merge(df: DataFrame) -> DataFrame:
        return (
            df.groupBy(*keys)
            .agg(F.max_by(F.struct("*"), "commit").alias("newest"))
            .select("newest.*")
        )

    return merge


def merge_sum_by(*keys: str) -> Merge:
    """Return a merge function that sums the value columns for each key."""

    def merge(df: DataFrame) -> DataFrame:
        value_columns = df.drop("commit", *keys).columns
        return df.groupBy(*keys).agg(
            *(F.sum(column).alias(column) for column in value_columns)
        )

    return merge
