"""Explicit schemas for the raw and formatted tables, so that column types never depend on schema inference."""

from __future__ import annotations

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

TEXT = StringType()
INT = IntegerType()
LONG = LongType()
DOUBLE = DoubleType()
FLAG = BooleanType()
DATE = DateType()


def build_schema(**fields: DataType) -> StructType:
    """Build a schema of nullable fields in the given order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in fields.items()]
    )


_RAW_LISTING_FIELDS = dict(
    property_code=TEXT,
    operation=TEXT,
    property_type=TEXT,
    price=DOUBLE,
    size=DOUBLE,
    price_by_area=DOUBLE,
    rooms=LONG,
    bathrooms=LONG,
    floor=TEXT,
    status=TEXT,
    district=TEXT,
    neighborhood=TEXT,
    municipality=TEXT,
    province=TEXT,
    country=TEXT,
    address=TEXT,
    show_address=FLAG,
    latitude=DOUBLE,
    longitude=DOUBLE,
    distance=DOUBLE,
    exterior=FLAG,
    has_lift=FLAG,
    has_plan=FLAG,
    has_video=FLAG,
    has_360=FLAG,
    has_3d_tour=FLAG,
    has_staging=FLAG,
    new_development=FLAG,
    new_development_finished=FLAG,
    top_new_development=FLAG,
    num_photos=LONG,
    external_reference=TEXT,
    thumbnail=TEXT,
    url=TEXT,
    detailed_type=build_schema(typology=TEXT, sub_typology=TEXT),
    parking_space=build_schema(
        has_parking=FLAG, included_in_price=FLAG, parking_price=LONG
    ),
    suggested_texts=build_schema(title=TEXT, subtitle=TEXT),
)

# Raw zone.

SOURCE_LISTINGS = build_schema(**_RAW_LISTING_FIELDS)
RAW_LISTINGS = build_schema(
    **_RAW_LISTING_FIELDS, snapshot_folder=TEXT, landed_at=TimestampNTZType()
)
INCOME_SERIES = build_schema(
    record_id=LONG,
    neigh_name=TEXT,
    district_id=LONG,
    district_name=TEXT,
    info=ArrayType(build_schema(year=LONG, pop=LONG, rfd=DOUBLE)),
)
PRICE_MEASURES = build_schema(
    any_year=TEXT,
    codi_districte=TEXT,
    nom_districte=TEXT,
    codi_barri=TEXT,
    nom_barri=TEXT,
    preu_mitja_habitatge=TEXT,
    valor=TEXT,
)
RELEASE_LINES = build_schema(
    line_id=LONG, file_name=TEXT, landed_at=TimestampNTZType(), raw_line=TEXT
)

# Lookup column order: shared ID; source, normalized and reconciled names; child neighborhood IDs (districts only).
LOOKUPS = {
    "rent_lookup_district": build_schema(
        place_id=TEXT, di=TEXT, di_n=TEXT, di_re=TEXT, ne_id=ArrayType(TEXT)
    ),
    "rent_lookup_neighborhood": build_schema(
        place_id=TEXT, ne=TEXT, ne_n=TEXT, ne_re=TEXT
    ),
    "income_lookup_district": build_schema(
        place_id=TEXT,
        district=TEXT,
        district_name=TEXT,
        district_reconciled=TEXT,
        neighborhood_id=ArrayType(TEXT),
    ),
    "income_lookup_neighborhood": build_schema(
        place_id=TEXT,
        neighborhood=TEXT,
        neighborhood_name=TEXT,
        neighborhood_reconciled=TEXT,
    ),
}

RAW_TABLES = {
    "listings": RAW_LISTINGS,
    "income_series": INCOME_SERIES,
    "price_measures": PRICE_MEASURES,
    "income_lines": RELEASE_LINES,
    "price_lines": RELEASE_LINES,
    **LOOKUPS,
}

# The missing-value marker and price measure labels used by the statistics office.
MISSING_MARKER = "NA"
MEASURE_LABELS = {
    "new_eur_m2": "Nou. Euros/m2 construït",
    "new_keur": "Nou. Milers d'euros",
    "total_eur_m2": "Total. Euros/m2 construït",
    "total_keur": "Total. Milers d'euros",
    "used_eur_m2": "Usat. Euros/m2 construït",
    "used_keur": "Usat. Milers d'euros",
}

# Formatted zone.

PLACE_IDS = ("id_district", "id_neighborhood")

_LISTING_FIELDS = {
    **{
        name: TEXT if isinstance(dtype, StructType) else dtype
        for name, dtype in _RAW_LISTING_FIELDS.items()
    },
    "extract_date": DATE,
    "id_district": TEXT,
    "id_neighborhood": TEXT,
}
LISTINGS = build_schema(**dict(sorted(_LISTING_FIELDS.items())))
INCOME = build_schema(
    id_district=TEXT, id_neighborhood=TEXT, year=LONG, rfd=DOUBLE, pop=LONG
)
PRICE = build_schema(
    any_year=TEXT,
    id_district=TEXT,
    nom_districte=TEXT,
    id_neighborhood=TEXT,
    nom_barri=TEXT,
    **dict.fromkeys(MEASURE_LABELS, DOUBLE),
)
DISTRICT = build_schema(id_district=TEXT, name=TEXT)
NEIGHBORHOOD = build_schema(id_neighborhood=TEXT, name=TEXT, id_district=TEXT)

FORMATTED_TABLES = {
    "listings": LISTINGS,
    "income": INCOME,
    "price": PRICE,
    "district": DISTRICT,
    "neighborhood": NEIGHBORHOOD,
}
