"""Merge-on-read upserts on plain Parquet.

Overwriting a table in place costs a full rewrite on every load and loses data if the job fails midway. Instead, each
load writes only its new and changed rows to a numbered version directory, which becomes visible once Spark commits
it. Readers take each key's row from the latest version that has it. Periodically, a load compacts the table into a
full snapshot, making all earlier versions obsolete. A writer deletes its own obsolete versions one compaction cycle
later, giving readers time to finish. Versions from earlier runs are left to the storage retention policy. Concurrent
writers are not supported.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import broadcast, col, lit, max_by, struct, when
from pyspark.sql.types import StructType

from zoneflow.operators.joins import fits_broadcast
from zoneflow.operators.tables import summary_table, union_all
from zoneflow.sources import files
from zoneflow.sources.parquet import read_table, replace_table
from zoneflow.sources.scratch import materialize, working_scope

_FULL_SNAPSHOT_MARKER = "_WHOLE_TABLE"


@dataclass(frozen=True)
class KeyedTable:
    """A table with one row per non-null key. Readers open at most ``max_folders`` version directories."""

    spark: SparkSession
    folder: str
    schema: StructType
    keys: Sequence[str]
    max_folders: int = 16
    _written: list[list[str]] = field(
        default_factory=lambda: [[]], init=False, repr=False, compare=False
    )

    def read(self) -> DataFrame:
        """Return the current snapshot, which stays readable and unchanged for the next ``max_folders`` upserts."""
        version_dfs = self._parts()
        return (
            self._overlay(version_dfs)
            if version_dfs
            else summary_table(self.spark, [], self.schema)
        )

    def upsert(self, df: DataFrame) -> None:
        """Atomically insert or replace rows. ``df`` must have one row per key."""
        version_dfs = self._parts()
        should_compact = len(version_dfs) >= self.max_folders
        df = df.select(*self.schema.names)
        path = self._path(max(self._numbers(), default=0) + 1)
        with working_scope():
            replace_table(
                (
                    self._overlay([*version_dfs, materialize(df, "changes")])
                    if should_compact
                    else df
                ),
                path,
            )
        if should_compact:
            files.write_marker(self.spark, files.join_path(path, _FULL_SNAPSHOT_MARKER))
            self._start_cycle()
        self._written[-1].append(path)

    def merge(
        self, incoming_df: DataFrame, merge_fn: Callable[[Column, Column], Column]
    ) -> None:
        """Insert rows with new keys and update existing keys to ``merge_fn(stored, incoming)``.

        ``incoming_df`` must have one row per key. ``merge_fn`` takes and returns structs of the non-key columns.
        Unchanged rows are not rewritten. The stored table is scanned once, and only shuffled if there are too many
        incoming keys to broadcast.
        """
        version_dfs = self._parts()
        with working_scope():
            self.upsert(
                self._changes(version_dfs, incoming_df, merge_fn)
                if version_dfs
                else incoming_df
            )

    def _changes(
        self,
        version_dfs: Sequence[DataFrame],
        incoming_df: DataFrame,
        merge_fn: Callable[[Column, Column], Column],
    ) -> DataFrame:
        incoming_df = materialize(incoming_df, "incoming")
        keys_df = incoming_df.select(*self.keys)
        if fits_broadcast(keys_df):
            version_dfs = [
                df.join(broadcast(keys_df), list(self.keys), "left_semi")
                for df in version_dfs
            ]
        stored_df = self._newest(version_dfs).select(
            *self.keys, self._values().alias("stored")
        )
        joined_df = incoming_df.select(
            *self.keys, self._values().alias("incoming")
        ).join(stored_df, list(self.keys), "left")
        old, new = col("stored"), col("incoming")
        merged_df = joined_df.withColumn(
            "merged", when(old.isNull(), new).otherwise(merge_fn(old, new))
        )
        return merged_df.filter(~col("merged").eqNullSafe(old)).select(
            *self.keys, "merged.*"
        )

    def _start_cycle(self) -> None:
        """Start a new compaction cycle, deleting the versions this instance wrote before the previous full snapshot."""
        if len(self._written) > 1:
            for path in self._written.pop(0):
                fs, hadoop_path = files.get_filesystem_and_path(self.spark, path)
                fs.delete(hadoop_path, True)
        self._written.append([])

    def _values(self) -> Column:
        return struct(*[name for name in self.schema.names if name not in self.keys])

    def _path(self, version: int) -> str:
        return files.join_path(self.folder, f"{version:08d}")

    def _numbers(self) -> list[int]:
        if not files.exists(self.spark, self.folder):
            return []
        return [
            int(name)
            for name in files.list_names(self.spark, self.folder)
            if name.isdecimal()
        ]

    def _parts(self) -> list[DataFrame]:
        """Read the committed versions from the latest full snapshot onward, oldest first."""
        version_dfs = []
        for path in map(self._path, reversed(self._numbers())):
            if files.is_committed(self.spark, path):
                version_dfs.append(read_table(self.spark, path, self.schema))
                if files.exists(
                    self.spark, files.join_path(path, _FULL_SNAPSHOT_MARKER)
                ):
                    break
        return version_dfs[::-1]

    def _newest(self, version_dfs: Sequence[DataFrame]) -> DataFrame:
        """Deduplicate across versions, keeping the latest row for each key."""
        if len(version_dfs) == 1:
            return version_dfs[0]
        combined_df = union_all(
            [
                df.withColumn("_recency", lit(recency))
                for recency, df in enumerate(version_dfs)
            ]
        )
        latest_df = combined_df.groupBy(*self.keys).agg(
            max_by(self._values(), "_recency").alias("_values")
        )
        return latest_df.select(*self.keys, "_values.*")

    def _overlay(self, version_dfs: Sequence[DataFrame]) -> DataFrame:
        """Return the same rows as :meth:`_newest`, without shuffling the large base version if the deltas are small."""
        base_df, *delta_dfs = version_dfs
        if not delta_dfs:
            return base_df
        unchanged_df = base_df.join(union_all(delta_dfs), list(self.keys), "left_anti")
        return unchanged_df.unionByName(self._newest(delta_dfs)).select(
            *self.schema.names
        )
