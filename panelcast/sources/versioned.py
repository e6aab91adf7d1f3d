"""A table that supports upserts and appends through atomic, versioned commits."""

import re
from collections.abc import Mapping, Sequence
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcast.operators.ranking import get_latest_records
from panelcast.sources import files
from panelcast.sources.schemas import to_ddl
from panelcast.sources.scratch import (
    materialize_summary,
    broadcast_if_small,
    create_local_table,
)
from panelcast.sources.tables import (
    BUCKET_COLUMN,
    table_exists,
    read_table,
    write_table,
)

# Number of folders at one level that are compacted into a single folder at the next.
COMPACTION_FAN_IN = 4

# The bucket count is part of the on-disk layout, so it must never change.
BUCKETS = 32

_COMMIT_FOLDER_PATTERN = re.compile(r"/commits-(\d+)-(\d+)-level-(\d+)$")


class _CommitRange(NamedTuple):
    first: int
    last: int
    level: int


class VersionedTable:
    """Merge-on-read Parquet table with the latest row per key; append-only if it has no keys.

    A commit writes only its own rows, to a new folder, so its cost is independent of table size
    and a crash leaves the table unchanged. Conflicts are resolved on read: the row with the highest
    ``newest`` values wins, with ties going to the latest commit. Tiered compaction keeps both the
    folder count and write amplification logarithmic in the number of commits.

    Rows are partitioned by season, or by a hash of the key column ``bucket_by`` for tables queried
    by that column. Key lookups scan only the matching partitions. Rows with the same value of the
    key column ``owner`` are deduplicated and stored together, which compresses much better.

    Only one writer is supported at a time. Nothing is ever deleted; see :meth:`superseded`.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        columns: Mapping[str, str],
        keys: Sequence[str] = (),
        newest: Sequence[str] = (),
        bucket_by: str | None = None,
        owner: str | None = None,
    ):
        self.spark = spark
        self.path = path
        self.columns = columns
        self.keys = keys
        self.newest = newest
        self.bucket_by = bucket_by
        self.owner = owner

    def last_version(self) -> int:
        """Return the latest committed version, or -1 if there are no commits."""
        ranges = self._live_spans()
        return ranges[-1].last if ranges else -1

    def commit(self, df: DataFrame, version: int | None = None) -> None:
        """Write ``df`` as the next commit. Repeating the latest ``version`` is a no-op."""
        ranges = self._live_spans()
        last_version = ranges[-1].last if ranges else -1
        version = last_version + 1 if version is None else version
        if version < last_version:
            raise ValueError(
                f"{self.path} is past version {version}. Was a checkpoint lost?"
            )
        if version == last_version:
            return
        while (
            len(tail := ranges[-COMPACTION_FAN_IN:]) == COMPACTION_FAN_IN
            and tail[0].level == tail[-1].level
        ):
            compacted = _CommitRange(tail[0].first, tail[-1].last, tail[0].level + 1)
            self._write(self._scan(tail), compacted)
            ranges[-COMPACTION_FAN_IN:] = [compacted]
        versioned_df = df.selectExpr(*self.columns, f"{version}L AS _version")
        self._write(versioned_df, _CommitRange(version, version, 0))

    def read(self, keys_df: DataFrame | None = None) -> DataFrame:
        """Return the current rows, optionally filtered to the keys in ``keys_df``."""
        ranges = self._live_spans()
        df = self._scan(ranges, keys_df)
        return (self._settled(df) if len(ranges) > 1 else df).drop("_version")

    def last_commit(self) -> DataFrame:
        """Return the latest commit's rows, including any that lose conflict resolution on read."""
        return self._scan(self._live_spans()[-1:]).drop("_version")

    def affected(self, *columns: str) -> DataFrame | None:
        """Return the latest commit's ``columns`` as a :meth:`read` filter; None on the first commit."""
        ranges = self._live_spans()
        return self._scan(ranges[-1:]).select(*columns) if len(ranges) > 1 else None

    def superseded(self) -> list[str]:
        """List folders replaced by compaction, which can be deleted once no reader is using them."""
        live_ranges = self._live_spans()
        return [
            self._folder(commit_range)
            for commit_range in self._spans()
            if commit_range not in live_ranges
            and any(
                r.first <= commit_range.first and commit_range.last <= r.last
                for r in live_ranges
            )
        ]

    def _folder(self, commit_range: _CommitRange) -> str:
        return f"{self.path}/commits-{commit_range.first}-{commit_range.last}-level-{commit_range.level}"

    def _spans(self) -> list[_CommitRange]:
        matches = (
            _COMMIT_FOLDER_PATTERN.search(folder)
            for folder in files.list_children(self.spark, self.path)
        )
        return [_CommitRange(*map(int, match.groups())) for match in matches if match]

    def _live_spans(self) -> list[_CommitRange]:
        """Return the fully written commit ranges not superseded by compaction, oldest first."""
        live_ranges = []
        for commit_range in sorted(self._spans(), key=lambda r: (r.first, -r.last)):
            is_superseded = live_ranges and commit_range.last <= live_ranges[-1].last
            if not is_superseded and table_exists(
                self.spark, self._folder(commit_range)
            ):
                live_ranges.append(commit_range)
        return live_ranges

    def _scan(
        self, ranges: Sequence[_CommitRange], keys_df: DataFrame | None = None
    ) -> DataFrame:
        if not ranges:
            return create_local_table(
                self.spark, [], to_ddl({**self.columns, "_version": "bigint"})
            )
        commit_dfs = (
            read_table(self.spark, self._folder(commit_range))
            for commit_range in ranges
        )
        df = reduce(DataFrame.unionByName, commit_dfs)
        if keys_df is None:
            return df.drop(BUCKET_COLUMN)
        keys_df = materialize_summary(keys_df.distinct())
        if self.bucket_by in keys_df.columns:
            df = df.filter(
                F.col(BUCKET_COLUMN).isin(
                    _collect_partition_values(keys_df, self._bucket())
                )
            )
        elif "season" in keys_df.columns:
            df = df.filter(
                F.col("season").isin(
                    _collect_partition_values(keys_df, F.col("season"))
                )
            )
        df = df.drop(BUCKET_COLUMN)
        return df.join(
            broadcast_if_small(keys_df), keys_df.columns, "left_semi"
        ).select(*df.columns)

    def _bucket(self) -> Column:
        return F.pmod(F.xxhash64(self.bucket_by), F.lit(BUCKETS)).cast("int")

    def _write(self, df: DataFrame, commit_range: _CommitRange) -> None:
        df = self._settled(df.repartition(self.owner) if self.owner else df)
        output_df = (
            df.withColumn(BUCKET_COLUMN, self._bucket()) if self.bucket_by else df
        )
        # The deduplication shuffle already produces evenly sized partitions.
        write_table(
            output_df,
            self._folder(commit_range),
            rebalance=bool(self.bucket_by or not self.keys),
        )

    def _settled(self, df: DataFrame) -> DataFrame:
        return (
            get_latest_records(df, self.keys, [*self.newest, "_version"])
            if self.keys
            else df
        )


def _collect_partition_values(df: DataFrame, partition_col: Column) -> list:
    """Collect the distinct partition values (seasons or buckets) in ``df``."""
    return df.agg(F.collect_set(partition_col)).first()[0]
