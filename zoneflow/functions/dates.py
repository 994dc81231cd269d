"""Column expressions for snapshot dates and calendar periods."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import col, lit, month, replace, substring, when, year


def snapshot_date(folder_name: Column | str = "snapshot_folder") -> Column:
    """Parse the ``YYYY_MM_DD`` prefix of a snapshot folder name as ``extract_date``."""
    return (
        replace(substring(folder_name, 1, 10), lit("_"), lit("-"))
        .cast("date")
        .alias("extract_date")
    )


def year_and_month(date_col: Column | str = "extract_date") -> list[Column]:
    """Extract ``year`` and ``month`` columns from a date."""
    return [year(date_col).alias("year"), month(date_col).alias("month")]


def month_index(year_col: str = "year", month_col: str = "month") -> Column:
    """Return the months since January of year 0, so consecutive months differ by one across year boundaries."""
    return col(year_col) * 12 + col(month_col) - 1


def parse_year(text: Column) -> Column:
    """Parse a year of exactly four ASCII digits. Anything else, such as the footnoted ``2019*``, returns null."""
    return when(text.rlike(r"\A[0-9]{4}\z"), text.try_cast("int"))
