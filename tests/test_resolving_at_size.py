"""Joins against large lookup tables shuffle each row's place names only once."""

from __future__ import annotations

import re

import pytest

from tests.support import (
    make_listing,
    get_physical_plan,
    collect_sorted_rows,
    write_tables,
)
from zoneflow.operators.reconcile import resolve_ids
from zoneflow.plans.formatting import LISTING_PLACE_COLUMNS
from zoneflow.sources.raw import RawTables


@pytest.mark.usefixtures("as_if_huge")
def test_resolve_ids_shuffles_place_names_once_and_preserves_column_order(
    spark, tmp_path
):
    raw = RawTables(
        spark,
        write_tables(
            tmp_path, listings=[make_listing("1"), make_listing("2", district=None)]
        ),
    )
    listings_df = raw.read("listings").select(
        "property_code", *LISTING_PLACE_COLUMNS, "price"
    )
    resolved_df = resolve_ids(
        listings_df, raw.rent_lookups.levels(*LISTING_PLACE_COLUMNS)
    )
    (exchange_node,) = re.findall(
        r"\) Exchange\nInput .*property_code.*", get_physical_plan(resolved_df)
    )
    assert "_names#" in exchange_node and "neighborhood#" not in exchange_node
    assert collect_sorted_rows(resolved_df) == [
        ("1", "Old Town", "El Port", 100.0, "D1", "N1"),
        ("2", None, "El Port", 100.0, None, "N1"),
    ]
