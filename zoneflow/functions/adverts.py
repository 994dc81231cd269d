"""Listing predicates and expressions shared by the indicators. Comparisons are case- and whitespace-sensitive."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import col, try_divide

# Sellers who do not want to show a price enter one euro.
PLACEHOLDER_PRICE = 1


def is_sale() -> Column:
    """Check whether the property is listed for sale."""
    return col("operation") == "sale"


def is_flat_sale() -> Column:
    """Check whether the property is a flat listed for sale."""
    return is_sale() & (col("property_type") == "flat")


def has_price_and_size() -> Column:
    """Check that price and size are both positive, as required for a meaningful price per square metre."""
    return (col("price") > 0) & (col("size") > 0)


def price_per_m2() -> Column:
    """Compute the asking price per square metre."""
    return try_divide("price", "size")
