"""Writing and repairing date-partitioned listings uses one shuffle, with each sort bounded by the rows-per-task limit."""

from __future__ import annotations

import pytest
from pyspark.sql.functions import spark_partition_id

from tests.support import (
    assert_matches_sql,
    collect_sorted_rows,
    settings,
    count_full_row_shuffles,
)
from zoneflow import session, sqltext
from zoneflow.plans.formatting import write_zone
from zoneflow.sources import zone
from zoneflow.sources.parquet import replace_table
from zoneflow.sources.raw import RawTables


@pytest.mark.usefixtures("as_if_huge")
def test_date_partitioned_write_shuffles_listings_once(
    spark, odd_tables, tmp_path, monkeypatch
):
    shuffle_counts = []

    def record_shuffles_and_replace(df, *args, **kwargs):
        shuffle_counts.append(count_full_row_shuffles(df))
        replace_table(df, *args, **kwargs)

    monkeypatch.setattr(zone, "replace_table", record_shuffles_and_replace)
    with settings(spark, {session.ROWS_PER_TASK_KEY: "1000"}):
        formatted_zone = write_zone(
            RawTables(spark, odd_tables),
            zone.Zone(spark, str(tmp_path), True),
            ["listings"],
        )
    assert shuffle_counts == [1]
    assert_matches_sql(
        formatted_zone.read("listings"),
        sqltext.build_sql_query("format_listings"),
        odd_tables,
    )


def test_small_partition_session_inherits_config_without_modifying_original(
    spark, tmp_path
):
    spark.range(400, numPartitions=4).write.parquet(path := str(tmp_path / "rows"))

    def get_scan_partition_sizes(spark_session):
        return [
            size
            for _, size in collect_sorted_rows(
                spark_session.read.parquet(path).groupBy(spark_partition_id()).count()
            )
        ]

    overrides = {
        session.ROWS_PER_TASK_KEY: "100",
        "spark.sql.files.minPartitionNum": "1",
    }
    with settings(spark, overrides):
        cloned_session = session.with_small_input_partitions(spark)
        assert {key: cloned_session.conf.get(key) for key in overrides} == overrides
        assert (
            get_scan_partition_sizes(cloned_session),
            get_scan_partition_sizes(spark),
        ) == ([100] * 4, [400])
