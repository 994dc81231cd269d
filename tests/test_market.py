"""Market report tests on small synthetic inputs with hand-computed results. Adverts default to 50 m²."""

from __future__ import annotations

import math

from tests.support import (
    make_listing,
    get_physical_plan,
    collect_sorted_rows,
    write_tables,
)
from zoneflow.market.queries import price_per_m2_rollup


def sales(prices, **overrides):
    """Build one 1 m² advert for each price."""
    return [
        make_listing(f"{overrides} {i}", price=price, size=1.0, **overrides)
        for i, price in enumerate(prices)
    ]


def test_rollup_counts_relocated_advert_once_per_group_without_count_distinct(
    spark, tmp_path
):
    advert_versions = [
        make_listing("A"),
        make_listing("A", neighborhood="Gràcia"),
        make_listing("A", district=None),
        make_listing("A", "2022_01_03"),
    ]
    rollup = price_per_m2_rollup(
        spark, write_tables(tmp_path, listings=[*advert_versions, make_listing("B")])
    )
    assert collect_sorted_rows(rollup.drop("mean_price", "eur_m2")) == [
        (2021, "all", None, None, 4, 2),
        (2021, "district", None, None, 1, 1),
        (2021, "district", "D1", None, 3, 2),
        (2021, "neighborhood", None, "N1", 1, 1),
        (2021, "neighborhood", "D1", "N1", 2, 2),
        (2021, "neighborhood", "D1", "N2", 1, 1),
        (2022, "all", None, None, 1, 1),
        (2022, "district", "D1", None, 1, 1),
        (2022, "neighborhood", "D1", "N1", 1, 1),
    ]
    assert "count(distinct" not in get_physical_plan(rollup)
