"""Tests for formatted tables and indicators, covering hand-computed results and physical plans."""

from __future__ import annotations

import re
from pathlib import Path

import pytest
from pyspark.sql.functions import lit, spark_partition_id

from tests.support import (
    DEFAULT_LOOKUPS,
    make_listing,
    create_df,
    get_physical_plan,
    collect_sorted_rows,
    settings,
    write_tables,
)
from zoneflow.operators.joins import fits_broadcast, deduplicate_hot_keys
from zoneflow.plans import indicators, queries
from zoneflow.plans.formatting import format_income, format_table
from zoneflow.plans.views import Views
from zoneflow.schemas import MEASURE_LABELS


def document(*entries, name="el Port"):
    return {
        "neigh_name": name,
        "district_name": "Old-Town",
        "info": [{"year": y, "rfd": rfd} for y, rfd in entries],
    }


def test_adverts_are_counted_once_per_snapshot(spark, tmp_path):
    adverts = [
        make_listing("A", "2021_01_02"),
        make_listing("A", "2021_01_02", snapshot_folder="2021_01_02_rerun"),
        make_listing("A", "2021_01_09"),
        make_listing("B", price=400.0, neighborhood="Harbour"),
        make_listing("unpriced", price=None),
        make_listing("penthouse", price=1000.0, property_type="penthouse"),
        make_listing("rental", price=5.0, operation="rent"),
        make_listing("capital letter", price=5.0, operation="Sale"),
        make_listing("unmatched", price=7.0, neighborhood="EL PORT"),
    ]
    views = Views.of_tables(spark, write_tables(tmp_path, listings=adverts))
    assert collect_sorted_rows(views.monthly_flat_prices) == [
        (2021, 1, "D1", "N1", "Old Town", "El Port", 200.0)
    ]
    assert collect_sorted_rows(
        indicators.sale_price_by_neighborhood(views.listings())
    ) == [(None, 7.0), ("N1", 400.0)]


def test_rows_differing_only_in_unused_column_are_not_deduplicated(spark, tmp_path):
    adverts = [
        make_listing("A"),
        make_listing("A", parking_space={}),
        make_listing("B", price=400.0),
    ]
    result = queries.kpi_sale_price_by_neighborhood(
        spark, write_tables(tmp_path, listings=adverts)
    )
    assert collect_sorted_rows(result) == [("N1", 200.0)]


@pytest.mark.parametrize(("keep_repeats", "mean"), [(False, 95.0), (True, 90.0)])
def test_income_entries_are_deduplicated_unless_keep_repeats_is_set(
    spark, tmp_path, keep_repeats, mean
):
    documents = [
        document((2016, 80.0), (2017, 110.0)),
        document((2016, 80.0)),
        document(),
        {"info": None},
    ]
    raw = Views.of_tables(spark, write_tables(tmp_path, income_series=documents)).raw
    income = format_income(
        raw.read("income_series"), raw.income_lookups, keep_repeats=keep_repeats
    )
    assert collect_sorted_rows(indicators.income_by_neighborhood(income)) == [
        ("N1", mean)
    ]


def test_income_price_ratio_is_zero_without_price_and_not_duplicated_across_districts(
    spark, tmp_path
):
    label = MEASURE_LABELS["total_eur_m2"]
    values = {"2015": "3200", "2016": "NA", "2017": "0", "2018*": "1"}
    tables_dir = write_tables(
        tmp_path,
        income_series=[
            document(*[(year, 100.0) for year in (2015, 2016, 2017, 2018, None)])
        ],
        price_measures=[
            (year, "1", None, "1", "Harbour", label, value)
            for year, value in values.items()
        ],
        income_lookup_district=[
            *DEFAULT_LOOKUPS["income_lookup_district"],
            ("D3", "Docks", None, None, ["N1"]),
        ],
    )
    ratios = queries.kpi_income_price_ratio(spark, tables_dir)
    assert collect_sorted_rows(ratios, "year", "total_eur_m2", "kpi") == [
        (2015, 3200.0, 0.0313),
        (2016, None, 0),
        (2017, 0, 0),
    ]
    assert set(collect_sorted_rows(ratios, "district", "neighborhood")) == {
        ("Old Town", "El Port")
    }


def test_neighborhood_dimension_has_one_row_per_parent_district_and_uses_portal_names(
    spark, tmp_path
):
    districts = [
        ("D2", "Hills", None, None, ["N1", "N1", None, "N9"]),
        ("D3", "Docks", None, None, None),
    ]
    result = queries.dim_neighborhood(
        spark, write_tables(tmp_path, income_lookup_district=districts)
    )
    assert collect_sorted_rows(result) == [
        ("N1", "El Port", "D1"),
        ("N1", "El Port", "D2"),
        ("N2", "Gràcia", "D1"),
    ]


def assert_filters_pushed_down(plan):
    assert re.search(
        r"PushedFilters: .*EqualTo\(operation,sale\).*EqualTo\(property_type,flat\)",
        plan,
    )
    assert not re.search(
        "Python|CartesianProduct|BroadcastNestedLoopJoin|SinglePartition", plan
    )


def test_filters_are_pushed_down_through_deduplication_and_broadcast_joins(
    spark, small_tables
):
    plan = get_physical_plan(queries.kpi_flat_sale_price_by_month(spark, small_tables))
    assert_filters_pushed_down(plan)
    assert "BroadcastHashJoin" in plan and "_salt" not in plan
    assert not re.search(r"hashpartitioning\(.*thumbnail", plan)


@pytest.mark.usefixtures("as_if_huge")
def test_large_lookups_use_single_salted_join_with_adverts(spark, small_tables):
    plan = get_physical_plan(queries.kpi_flat_sale_price_by_month(spark, small_tables))
    assert_filters_pushed_down(plan)
    assert len(re.findall(r"Left keys .*_salt", plan)) == 1
    assert plan.count("listings.parquet") == 1


def test_indicator_prunes_unused_columns_from_zone_scan(spark, small_tables):
    zone = queries.create_working_zone(spark, small_tables, "listings")
    plan = get_physical_plan(
        indicators.sale_price_by_neighborhood(zone.read("listings"))
    )
    assert (
        "ReadSchema: struct<id_neighborhood:string,operation:string,price:double>"
        in plan
    )


@pytest.mark.usefixtures("as_if_huge")
def test_formatting_shuffles_non_skewed_adverts_once_without_broadcasts(
    spark, small_tables
):
    plan = get_physical_plan(
        format_table(Views.of_tables(spark, small_tables).raw, "listings")
    )
    assert len(re.findall(r"\) Exchange\nInput .*thumbnail", plan)) == 1


@pytest.mark.usefixtures("as_if_huge")
def test_hot_key_adverts_are_deduplicated_before_join(spark, tmp_path):
    adverts = (
        [make_listing("mass")] * 500
        + [make_listing("twice")] * 2
        + [make_listing(str(i)) for i in range(50)]
    )
    views = Views.of_tables(spark, write_tables(tmp_path, listings=adverts))
    assert (
        deduplicate_hot_keys(views.raw.read("listings"), ["property_code"]).count()
        == 53
    )
    assert queries.format_listings(spark, views.raw.folder).count() == 52


@pytest.mark.usefixtures("as_if_huge")
def test_income_price_join_distributes_hot_key_across_partitions(spark):
    income = create_df(
        spark,
        "id_neighborhood string, year bigint, rfd double",
        [("N1", 2020, rfd) for rfd in range(200)],
    )
    prices = create_df(
        spark, "any_year string, id_neighborhood string", [("2020", "N1")] * 30
    )
    joined_df = indicators.join_income_with_prices(
        income, prices.withColumns(dict.fromkeys(MEASURE_LABELS, lit(1.0)))
    )
    partition_sizes = [
        count
        for _, count in collect_sorted_rows(
            joined_df.groupBy(spark_partition_id()).count()
        )
    ]
    assert sum(partition_sizes) == 6000 and max(partition_sizes) <= 2000


def test_aliases_are_broadcast_only_if_three_times_lookup_size_fits_threshold(
    spark, small_tables
):
    size_bytes = Path(small_tables, "rent_lookup_neighborhood.parquet").stat().st_size
    for multiplier, is_small in ((2, False), (3, True)):
        with settings(
            spark,
            {"spark.sql.autoBroadcastJoinThreshold": str(multiplier * size_bytes)},
        ):
            lookup = Views.of_tables(spark, small_tables).raw.rent_lookups.neighborhood
            assert fits_broadcast(lookup.table) and lookup.is_small() == is_small
