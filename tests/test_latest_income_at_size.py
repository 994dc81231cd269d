"""Tests that the partition count scales with the row count when joining adverts to their latest income."""

from __future__ import annotations

from datetime import date

import pytest
from pyspark.sql.functions import spark_partition_id

from tests.support import create_df, collect_sorted_rows, settings
from tests.test_task_sizes import FEW_PARTITIONS_CONF
from zoneflow.market.income import with_latest_income


@pytest.mark.usefixtures("as_if_huge")
def test_latest_income_join_bounds_partition_size_for_skewed_neighborhood(spark):
    rows = [("N1", date(2021, 1, 4), float(price)) for price in range(1000)]
    adverts = create_df(
        spark, "id_neighborhood string, extract_date date, price double", rows * 2
    ).coalesce(1)
    income = create_df(
        spark,
        "id_neighborhood string, year bigint, rfd double",
        [("N1", 2020, 80.0), ("N1", 2022, 90.0)],
    )
    with settings(spark, FEW_PARTITIONS_CONF):
        partition_stats = collect_sorted_rows(
            with_latest_income(adverts, income)
            .groupBy(spark_partition_id(), "rfd")
            .count()
        )
    _, incomes, partition_sizes = zip(*partition_stats, strict=True)
    assert (
        set(incomes) == {80.0}
        and sum(partition_sizes) == 2000
        and max(partition_sizes) <= 300
    )
