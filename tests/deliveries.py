"""Write raw tables in their providers' source formats, without using the library's own writers."""

from __future__ import annotations

import json
import re
from pathlib import Path

import pyarrow.compute as pc
import pyarrow.parquet as pq

from zoneflow.schemas import LOOKUPS
from zoneflow.sources.lines import PRICE_HEADER
from zoneflow.sources.raw import Deliveries

_SOURCE_FIELD_NAMES = {
    "place_id": "_id",
    "record_id": "_id",
    "neigh_name": "neigh_name ",
    "rfd": "RFD",
}


def _rename_fields(value: object) -> object:
    if isinstance(value, dict):
        return {
            _SOURCE_FIELD_NAMES.get(name, name): _rename_fields(child)
            for name, child in value.items()
        }
    return list(map(_rename_fields, value)) if isinstance(value, list) else value


def _write_lines(path: Path, lines: list[str]) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_bytes("".join(f"{line}\n" for line in lines).encode())


def _quote_csv_field(text: str | None) -> str:
    return "" if text is None else '"' + text.replace('"', '""') + '"'


def write_source_files(tables_dir: str, root: Path) -> Deliveries:
    """Write landing files under ``root``, with camelCase snapshot columns and the price CSV columns reversed."""
    paths = Deliveries.under(str(root))
    listings = pq.read_table(f"{tables_dir}/listings.parquet")
    for name in listings["snapshot_folder"].unique().to_pylist():
        snapshot = listings.filter(pc.field("snapshot_folder") == name).drop_columns(
            ["snapshot_folder", "landed_at"]
        )
        camel_case = [
            re.sub("_(.)", lambda match: match[1].upper(), column)
            for column in snapshot.column_names
        ]
        Path(paths.listings, name).mkdir(parents=True)
        pq.write_table(
            snapshot.rename_columns(camel_case),
            Path(paths.listings, name, "part.parquet"),
        )

    for name, folder in {
        "income_series": paths.income,
        **dict.fromkeys(LOOKUPS, paths.lookups),
    }.items():
        rows = pq.read_table(f"{tables_dir}/{name}.parquet").to_pylist()
        _write_lines(
            Path(folder, f"{name}.json"),
            [json.dumps(_rename_fields(row)) for row in rows],
        )

    prices = pq.read_table(f"{tables_dir}/price_measures.parquet").to_pylist()
    records = [
        PRICE_HEADER.split(","),
        *[list(map(_quote_csv_field, row.values())) for row in prices],
    ]
    _write_lines(
        Path(paths.prices, "prices.csv"),
        [",".join(reversed(record)) for record in records],
    )
    return paths
