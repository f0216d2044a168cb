"""Column derivations applied to a trip table.

Each adds one derived column to a DataFrame of trip lines (text fields as
delivered), built from the expressions in :mod:`spokeflow.functions`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spokeflow.functions.derive import calendar_age, elapsed_age, row_key, station_day_label, weekday_name
from spokeflow.functions.parsing import marker_to_null, read_year, start_day


def with_start_date(df: DataFrame, column: str = "start_time", name: str = "start_date") -> DataFrame:
    """Adds the start day: the text before the first space, as ISO or month/day/year."""
    return df.withColumn(name, start_day(column))


def with_birth_year(df: DataFrame, column: str = "birth_year", name: str = "birth_year_num") -> DataFrame:
    """Adds the birth year read as a number and truncated (``'1985.0'`` is 1985)."""
    return df.withColumn(name, read_year(column))


def with_age(
    df: DataFrame,
    method: str = "calendar",
    day: str = "start_date",
    birth_year: str = "birth_year_num",
    name: str = "age",
) -> DataFrame:
    """Adds the rider's age on the trip day.

    ``"calendar"``: trip year minus birth year.  ``"elapsed"``: whole 365-day
    periods since 1 January of the birth year (birth years 1..9999 only).
    """
    if method == "calendar":
        return df.withColumn(name, calendar_age(day, birth_year))
    if method == "elapsed":
        by = F.col(birth_year)
        safe = F.when((by >= 1) & (by <= 9999), by)
        return df.withColumn(name, F.when(safe.isNotNull(), elapsed_age(day, safe)))
    raise ValueError(f"unknown age method {method!r}")


def with_weekday(df: DataFrame, day: str = "start_date", name: str = "weekday") -> DataFrame:
    """Adds the full English weekday name of the day."""
    return df.withColumn(name, weekday_name(day))


def with_station_day_label(
    df: DataFrame, station: str = "start_station_name", weekday: str = "weekday", name: str = "day_of_week"
) -> DataFrame:
    """Adds ``'station,Weekday'`` (NULL when either part is NULL or the marker)."""
    return df.withColumn(name, station_day_label(marker_to_null(station), weekday))


def with_row_key(df: DataFrame, day: str = "start_date", bike: str = "bike_id", name: str = "row_key") -> DataFrame:
    """Adds the keyed-table key ``yyyy-MM-dd#bike``."""
    return df.withColumn(name, row_key(day, bike))
