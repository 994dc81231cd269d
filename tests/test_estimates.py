"""Tests for reports with no exact SQL equivalent: sketches, samples, the price index and inferred lookups."""

from __future__ import annotations

import math
from datetime import date

import numpy as np
import pandas as pd
import pytest

from tests.support import (
    make_listing,
    arrow_rows,
    assert_same_rows,
    create_df,
    collect_sorted_rows,
    run_sql,
    write_tables,
)
from zoneflow import sqltext
from zoneflow.market import queries as market
from zoneflow.market.price_index import mix_adjusted_index
from zoneflow.matching import queries as matching
from zoneflow.matching.lookups import to_place_lookups
from zoneflow.plans.formatting import format_listings, neighborhood_dimension
from zoneflow.sources.raw import RawTables


def expected_table(name, tables_dir):
    return run_sql(sqltext.build_sql_query(name), tables_dir).to_pandas(
        date_as_object=False
    )


def test_approx_quantiles_are_observed_prices_within_rank_tolerance(
    spark, medium_tables
):
    sales = expected_table("format_listings", medium_tables).query(
        "operation == 'sale' and price > 0"
    )
    estimates = market.approx_price_quantiles(spark, medium_tables).collect()
    assert sum(row.row_count for row in estimates) == 2 * len(sales)
    for row in estimates:
        district_mask = (row.rollup_level == "all") | sales.id_district.isin(
            [row.id_district]
        )
        prices = sales.price[district_mask & (sales.extract_date.dt.year == row.year)]
        assert row.row_count == len(prices)
        for quantile, estimate in {0.1: row.p10, 0.5: row.p50, 0.9: row.p90}.items():
            assert estimate in prices.values
            assert (
                (prices < estimate).mean() - 0.01
                <= quantile
                <= (prices <= estimate).mean() + 0.01
            )


def test_approx_distinct_counts_are_within_tolerance_for_every_period(
    spark, medium_tables
):
    exact = run_sql(
        """SELECT province, year, month, count(*), count(DISTINCT property_code)
        FROM (SELECT *, snapshot_folder[:4]::INT AS year, snapshot_folder[6:7]::INT AS month FROM listings)
        GROUP BY province, ROLLUP (year, month)""",
        medium_tables,
    )
    expected = {
        row[:3]: (row[3], pytest.approx(row[4], rel=0.03, abs=1))
        for row in arrow_rows(exact)
    }
    estimates = collect_sorted_rows(
        market.approx_distinct_adverts(spark, medium_tables).drop("period")
    )
    assert {row[:3]: row[3:] for row in estimates} == expected


def test_stratified_sample_is_deterministic_unbiased_and_weighted_to_population(
    spark, medium_tables
):
    adverts = expected_table("current_adverts", medium_tables).fillna(
        {"id_neighborhood": "none"}
    )
    adverts["rank"] = adverts.groupby("id_neighborhood").property_code.rank()
    sample_df = market.stratified_listing_sample(spark, medium_tables)
    assert collect_sorted_rows(sample_df) == collect_sorted_rows(
        market.stratified_listing_sample(spark, medium_tables)
    )

    sampled = sample_df.toPandas().fillna({"id_neighborhood": "none"}).merge(adverts)
    sizes = adverts.groupby("id_neighborhood").size()
    strata = sampled.groupby("id_neighborhood")
    assert sampled.property_code.is_unique
    assert strata.draw_no.apply(sorted).tolist() == [
        list(range(1, min(size, 20) + 1)) for size in sizes
    ]
    assert np.allclose(strata.sample_weight.sum(), sizes)
    downsampled = sampled[sampled.group_size > 20]
    assert (
        (downsampled["rank"] - 0.5) / downsampled.group_size
    ).mean() == pytest.approx(0.5, abs=1.5 / math.sqrt(len(downsampled)))


def test_price_index_matches_dummy_variable_regression(spark, medium_tables):
    listings = expected_table("format_listings", medium_tables).dropna(
        subset="id_neighborhood"
    )
    flats = listings.query(
        "operation == 'sale' and property_type == 'flat' and size > 0 and price > 1"
    )
    month_dummies = pd.get_dummies(flats.extract_date.dt.to_period("M"), dtype=float)
    design_matrix = np.hstack(
        [
            month_dummies.values[:, 1:],
            pd.get_dummies(flats.id_neighborhood, dtype=float).values,
        ]
    )
    effects, *_ = np.linalg.lstsq(design_matrix, np.log(flats.price / flats["size"]))
    expected = [
        (
            month.year,
            month.month,
            int(month_dummies[month].sum()),
            100 * math.exp(effect),
        )
        for month, effect in zip(month_dummies, [0, *effects], strict=False)
    ]
    assert_same_rows(
        collect_sorted_rows(market.mix_adjusted_price_index(spark, medium_tables)),
        expected,
    )


def test_price_index_chains_connected_months_and_is_null_for_disconnected_months(spark):
    prices = [
        ("a", 1, 100),
        ("a", 3, 110),
        ("b", 3, 500),
        ("b", 4, 1000),
        ("c", 2, 70),
        ("c", 5, 80),
    ]
    rows = [
        (neighborhood_id, date(2021, month, 1), price)
        for neighborhood_id, month, price in prices
    ]
    listings = create_df(
        spark, "id_neighborhood string, extract_date date, price double", rows
    ).selectExpr("*", "'sale' AS operation", "'flat' AS property_type", "1D AS size")
    index = collect_sorted_rows(mix_adjusted_index(listings), "month", "price_index")
    assert_same_rows(index, [(1, 100.0), (2, None), (3, 110.0), (4, 220.0), (5, None)])


def test_approx_name_linking_has_high_recall_and_no_false_positives(
    spark, medium_tables
):
    expected = set(
        arrow_rows(
            run_sql(sqltext.build_sql_query("similar_source_names"), medium_tables)
        )
    )
    actual = collect_sorted_rows(
        matching.approx_link_source_names(spark, medium_tables)
    )
    assert set(actual) <= expected
    assert len(actual) == len(set(actual)) >= 0.98 * len(expected)


def test_alias_suggestions_rank_places_by_minimum_edit_distance(spark, tmp_path):
    # The misspellings are synthetic.
    names = ["El Pert", "El Pert", "Gracia", "El Port", "Nowhere", "", None]
    lookup = [
        ("N1", "El Port", "el port", None),
        ("N0", "El Pont", None, None),
        ("N2", "Gràcia", "gracia", ""),
    ]
    adverts = [make_listing("A", neighborhood=name) for name in names]
    tables_dir = write_tables(
        tmp_path, listings=adverts, rent_lookup_neighborhood=lookup
    )
    assert collect_sorted_rows(
        matching.suggest_aliases_by_edit_distance(spark, tables_dir)
    ) == [
        ("El Pert", "N0", "El Pont", 2, 2, 2),
        ("El Pert", "N1", "El Port", 1, 1, 2),
        ("Gracia", "N2", "Gràcia", 1, 1, 1),
    ]


@pytest.fixture(scope="module")
def discovered(spark, medium_tables):
    return matching.build_alias_lookups(spark, medium_tables)


def test_inferred_places_match_curated_lookups(discovered, medium_tables):
    curated = expected_table("unpivot_aliases", medium_tables).query("id_count == 1")
    curated = (
        curated[["place_level", "spelling", "place_id"]]
        .drop_duplicates()
        .rename(columns={"place_id": "true_id"})
    )
    inferred = discovered.toPandas()
    assert not inferred.duplicated(["place_level", "spelling", "place_id"]).any()
    # A spelling maps to multiple places exactly when the official data has multiple codes for that name.
    ambiguous_names = run_sql(
        """SELECT place_level, spelling FROM (
            SELECT 'district' AS place_level, nom_districte AS spelling, codi_districte AS code FROM price_measures
            UNION SELECT 'neighborhood', nom_barri, codi_barri FROM price_measures
        ) WHERE spelling NOT IN ('', 'NA') GROUP BY ALL HAVING count(DISTINCT try_cast(code AS INT)) > 1""",
        medium_tables,
    ).to_pandas()
    ambiguous_aliases = inferred[
        inferred.duplicated(["place_level", "spelling"], keep=False)
    ]
    assert set(ambiguous_aliases.place_id) == set(
        inferred.merge(ambiguous_names).place_id
    )
    matched = inferred.merge(curated)

    def count_pairs(*keys):
        return sum(math.comb(size, 2) for size in matched.groupby(list(keys)).size())

    assert count_pairs("place_id", "true_id") >= 0.98 * count_pairs("place_id")
    assert count_pairs("place_id", "true_id") >= 0.98 * count_pairs("true_id")

    true_ids = dict(zip(matched.place_id, matched.true_id, strict=True))
    neighborhoods = matched.query("place_level == 'neighborhood'")
    links = set(
        zip(
            neighborhoods.true_id,
            neighborhoods.parent_id.map(true_ids.get),
            strict=True,
        )
    )
    true_links = set(
        arrow_rows(run_sql(sqltext.build_sql_query("district_links"), medium_tables))
    )
    assert len(links & true_links) >= 0.93 * len(links)


def test_inferred_lookups_resolve_listing_neighborhoods(
    spark, discovered, medium_tables
):
    lookups = to_place_lookups(discovered)
    listings = format_listings(
        RawTables(spark, medium_tables).read("listings"), lookups
    ).where("neighborhood != ''")
    matched_df = listings.join(
        neighborhood_dimension(lookups, lookups), "id_neighborhood"
    )
    assert matched_df.count() / listings.count() == pytest.approx(1, abs=0.005)


def test_places_with_distinct_official_codes_are_not_merged(spark, tmp_path):
    # All names and misspellings are synthetic.
    long_name = "Polígon " + " ".join(
        f"parcel·la{letter}" for letter in "abcdefghijklmnopqrst"
    )
    names = [
        "Zona D",
        "Zona I",
        "Zona L",
        "Centre",
        "Север 1",
        "Юг 1",
        "Κέντρο",
        "Pla",
        "Pia",
        "Horta",
        long_name,
    ]
    places = [("1", "Nord", name) for name in names] + [("2", "Sud", "Centre")]
    prices = [
        ("2020", code, district, str(n), name, "L", "1")
        for n, (code, district, name) in enumerate(places)
    ]
    variants = {
        "ZONA I": "Zona I",
        "ΚΕΝΤΡΟ": "Κέντρο",
        "Horte": "Horta",
        "Plá": "Pla",
        f"{long_name}x": long_name,
    }
    adverts = [
        make_listing("A", district="Nord", neighborhood=name) for name in variants
    ]
    adverts += [
        make_listing("A", district="Sud", neighborhood=name)
        for name in ("el Centre", "Centro")
    ]
    aliases_df = matching.build_alias_lookups(
        spark, write_tables(tmp_path, listings=adverts, price_measures=prices * 2)
    )
    rows = aliases_df.collect()
    districts = {
        row.place_id: row.spelling for row in rows if row.place_level == "district"
    }
    ids = {
        (districts[row.parent_id], row.spelling): row.place_id
        for row in rows
        if row.place_level == "neighborhood"
    }

    assert len({ids[district, name] for _, district, name in places} - {None}) == len(
        places
    )
    assert [ids["Nord", variant] for variant in variants] == [
        ids["Nord", name] for name in variants.values()
    ]
    assert ids["Sud", "el Centre"] == ids["Sud", "Centro"] == ids["Sud", "Centre"]
