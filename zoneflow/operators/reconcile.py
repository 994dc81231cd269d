"""Resolve name variants to canonical ids."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, collect_set, explode, struct
from pyspark.sql.types import StructType

from zoneflow.functions.rows import quoted
from zoneflow.operators.joins import (
    fits_broadcast,
    join_lookup,
    join_salted,
    deduplicate_hot_keys,
    deduplicate,
)
from zoneflow.operators.parts import PARTITION_COLUMN, PartitionPlan
from zoneflow.operators.tables import conform, structs_to_json
from zoneflow.sources.scratch import materialize


@dataclass(frozen=True)
class Lookup:
    """A lookup table of place ids, their accepted spellings and, optionally, arrays of child ids.

    The first spelling is the display name. A place may span several rows to list more spellings or children.
    """

    table: DataFrame
    spellings: Sequence[str]
    children: str | None = None
    id_column: str = "place_id"

    @cached_property
    def aliases(self) -> DataFrame:
        """Distinct ``spelling`` and ``place_id`` pairs. A spelling may map to several places."""
        pairs = self.table.select(
            explode(array(*self.spellings)).alias("spelling"),
            col(self.id_column).alias("place_id"),
        )
        return pairs.filter(col("spelling").isNotNull()).distinct()

    def is_small(self) -> bool:
        """Return whether the aliases can be broadcast, allowing for one alias per spelling column in each row."""
        return fits_broadcast(self.table, copies=len(self.spellings))

    @cached_property
    def names(self) -> DataFrame:
        """``place_id`` and display ``name`` pairs."""
        return self.table.select(self.id_column, self.spellings[0]).toDF(
            "place_id", "name"
        )

    @cached_property
    def links(self) -> DataFrame:
        """``child_id`` and ``parent_id`` pairs for every non-null child, including duplicates."""
        if self.children is None:
            raise ValueError("This lookup has no column of children")
        pairs = self.table.select(explode(self.children), self.id_column).toDF(
            "child_id", "parent_id"
        )
        return pairs.filter(col("child_id").isNotNull())


@dataclass(frozen=True)
class Level:
    """A hierarchy level to resolve, defined by its input name column, lookup and output id column."""

    name_column: str
    lookup: Lookup
    id_column: str

    def attach_ids(self, df: DataFrame, how: str = "left") -> DataFrame:
        """Join ids by exact name. Unmatched names get a null id by default; ambiguous names yield one row per id."""
        aliases = self.lookup.aliases.toDF(self.name_column, self.id_column)
        return join_lookup(
            df, aliases, [self.name_column], how, is_small=self.lookup.is_small()
        )


def resolve_ids(
    df: DataFrame,
    levels: Sequence[Level],
    *,
    distinct_by: Sequence[str] = (),
    parts: PartitionPlan | None = None,
) -> DataFrame:
    """Add an id column for each level, matching the levels independently.

    Set ``distinct_by`` to a few narrow columns that form a nearly unique key to deduplicate rows on all columns.
    Small lookups are broadcast. Otherwise, only distinct name combinations are looked up, and the result is joined
    back with one salted join. Either way, the rows are shuffled at most once, regardless of the number of levels.
    If ``parts`` is given, that shuffle also applies the partition plan, and the result includes ``PARTITION_COLUMN``.
    """
    if parts is not None:
        return _resolve_partitioned(df, levels, distinct_by, parts)
    if all(level.lookup.is_small() for level in levels):
        return _join_all_ids(
            deduplicate(df, distinct_by) if distinct_by else df, levels
        )

    name_columns = [level.name_column for level in levels]
    id_columns = [level.id_column for level in levels]
    # Structs compare null fields as equal, which makes the join null-safe for rows with a missing name.
    join_key = struct(*name_columns).alias("_names")
    combinations = _join_all_ids(df.groupBy(*name_columns).count(), levels)
    crosswalk = materialize(
        combinations.select(join_key, *id_columns, "count"), "crosswalk"
    )
    keyed_df = (
        (deduplicate_hot_keys(df, distinct_by) if distinct_by else df)
        .select("*", join_key)
        .drop(*name_columns)
    )
    ids = crosswalk.drop("count")
    resolved = join_salted(
        keyed_df,
        ids,
        ["_names"],
        "left",
        key_counts=crosswalk,
        distinct=bool(distinct_by),
    )
    return resolved.select("*", "_names.*").select(
        *map(quoted, df.columns), *id_columns
    )


def _resolve_partitioned(
    df: DataFrame,
    levels: Sequence[Level],
    distinct_by: Sequence[str],
    parts: PartitionPlan,
) -> DataFrame:
    """Apply the partition plan, then resolve ids, using a co-partitioned join if a lookup is too large to broadcast."""
    if distinct_by:
        partitioned = parts.gather(
            parts.label(deduplicate_hot_keys(df, distinct_by))
        ).distinct()
    else:
        partitioned = parts.gather(parts.label(df))
    if all(level.lookup.is_small() for level in levels):
        return _join_all_ids(partitioned, levels)

    name_columns = [level.name_column for level in levels]
    id_columns = [level.id_column for level in levels]
    join_key = struct(*name_columns).alias("_names")
    combinations = _join_all_ids(
        parts.label(df)
        .groupBy(*name_columns)
        .agg(collect_set(PARTITION_COLUMN).alias(PARTITION_COLUMN)),
        levels,
    )
    ids = parts.gather(
        combinations.select(
            join_key, *id_columns, explode(PARTITION_COLUMN).alias(PARTITION_COLUMN)
        )
    )
    return (
        partitioned.select("*", join_key)
        .join(ids.hint("shuffle_hash"), [PARTITION_COLUMN, "_names"], "left")
        .drop("_names")
    )


def _join_all_ids(df: DataFrame, levels: Sequence[Level]) -> DataFrame:
    for level in levels:
        df = level.attach_ids(df)
    return df


def reconcile(
    df: DataFrame,
    levels: Sequence[Level],
    output_schema: StructType,
    *,
    drop: Sequence[str] = (),
    distinct_by: Sequence[str] = (),
    reshape: Callable[[DataFrame], DataFrame] | None = None,
    parts: PartitionPlan | None = None,
) -> DataFrame:
    """Resolve a source's names to canonical ids and conform it to ``output_schema``.

    Drops the source-specific code columns in ``drop``, resolves ids, then applies the optional ``reshape`` transform.
    Remaining structs are serialized to JSON, and the result has exactly the columns of ``output_schema``. If ``parts``
    is given, the result is partitioned by that plan, and ``output_schema`` may include ``PARTITION_COLUMN``.
    """
    resolved = resolve_ids(df.drop(*drop), levels, distinct_by=distinct_by, parts=parts)
    if reshape is not None:
        resolved = resolved.transform(reshape)
    return conform(structs_to_json(resolved), output_schema)
