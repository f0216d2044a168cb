"""Shared derivations of trips and weather from their delivered lines.

These are the building blocks every report starts from:

* :func:`typed_trips`   -- every line, fields read to their declared types.
* :func:`keyed_trips`   -- complete, dated lines, one per start day and bike,
  the last delivered line winning.
* :func:`keyed_weather` -- complete weather lines, one per day, the revision
  file winning over the daily file.
* :func:`trips`         -- one row per delivered line (re-delivered copies of
  a file dropped), with the parsed fields most reports need.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spokeflow.functions.derive import row_key
from spokeflow.functions.parsing import (
    iso_day,
    marker_to_null,
    read_double,
    read_int,
    start_day,
)
from spokeflow.operators.cleaning import all_present, distinct_lines, latest_per_key
from spokeflow.schemas import (
    KEYED_TRIP_COLUMNS,
    TRIP_DOUBLE_FIELDS,
    TRIP_FIELDS,
    TRIP_INT_FIELDS,
    WEATHER_FIELDS,
    WEATHER_FILE_ORDER,
)

# Input order of trip lines: a later line replaces an earlier one.
LINE_ORDER = ("loaded_at", "src_file", "src_line")


def typed_field(name: str) -> Column:
    """A trip field read to its declared type; text keeps blanks, drops the marker."""
    if name in TRIP_INT_FIELDS:
        return read_int(name).alias(name)
    if name in TRIP_DOUBLE_FIELDS:
        return read_double(name).alias(name)
    return marker_to_null(name).alias(name)


def is_complete_trip() -> Column:
    """No trip field is NULL or blank (the marker counts as present)."""
    return all_present(TRIP_FIELDS)


def typed_trips(lines: DataFrame) -> DataFrame:
    """Every trip line typed by position, repeats kept.

    Numbers read as int or double (unreadable gives NULL); text is kept as
    is, with the marker as NULL; ``start_date`` and ``is_complete`` added.
    """
    return lines.select(
        "src_file",
        "src_line",
        "loaded_at",
        *[typed_field(f) for f in TRIP_FIELDS],
        start_day("start_time").alias("start_date"),
        is_complete_trip().alias("is_complete"),
    )


def keyed_trip_candidates(lines: DataFrame) -> DataFrame:
    """Complete lines with a readable start day, before deduplication."""
    return lines.withColumn("start_date", start_day("start_time")).where(
        is_complete_trip() & F.col("start_date").isNotNull()
    )


def keyed_trips(lines: DataFrame, order: Sequence[str] = LINE_ORDER) -> DataFrame:
    """The keyed trip table: one row per (start day, bike id text).

    The winner is the last line in ``order``; a bike's same-day rides
    therefore collapse to one row, so the table counts active bikes.  Fields are
    read before the shuffle, which is smaller than with their text.
    """
    places = [f"_order_{n}" for n in range(len(order))]
    typed = keyed_columns(keyed_trip_candidates(lines).withColumns(dict(zip(places, map(F.col, order), strict=True))), places)
    return latest_per_key(typed, ["row_key"], places).drop(*places)


def keyed_columns(latest: DataFrame, carried: Sequence[str] = ()) -> DataFrame:
    """The keyed table's columns from deduplicated candidate lines, after the ``carried`` ones."""
    cols = {
        "row_key": row_key("start_date", "bike_id"),
        "start_date": F.col("start_date"),
    }
    for f in TRIP_FIELDS:
        if f != "start_time":
            cols[f] = typed_field(f)
    return latest.select(*carried, *[cols[c].alias(c) for c in KEYED_TRIP_COLUMNS])


def weather_file_rank(src_file: str = "src_file") -> Column:
    """Position of a weather file in delivery order (unknown files first)."""
    return F.array_position(F.array(*[F.lit(f) for f in WEATHER_FILE_ORDER]), F.col(src_file))


def typed_weather(lines: DataFrame) -> DataFrame:
    """Every weather line typed: date, amounts as numbers, temperatures as ints."""
    return lines.select(
        "src_file",
        "src_line",
        iso_day("weather_date").alias("weather_date"),
        read_double("prcp").alias("prcp"),
        read_double("snow").alias("snow"),
        read_double("snwd").alias("snwd"),
        read_int("tmin").alias("tmin"),
        read_int("tmax").alias("tmax"),
        all_present(WEATHER_FIELDS).alias("is_complete"),
    )


def keyed_weather(lines: DataFrame) -> DataFrame:
    """The keyed weather table: one row per real ``yyyy-MM-dd`` day.

    Only lines with no NULL or blank field count; per day the last line of
    the last file wins.  Trace precipitation (``T``) reads as NULL.
    """
    typed = typed_weather(lines).where(F.col("is_complete") & F.col("weather_date").isNotNull())
    ranked = typed.withColumn("_file_rank", weather_file_rank())
    latest = latest_per_key(ranked, ["weather_date"], ["_file_rank", "src_line"])
    return latest.select(*WEATHER_FIELDS)


def trips(lines: DataFrame, columns: Sequence[str] = TRIP_FIELDS, **derived: Column) -> DataFrame:
    """One row per delivered line, re-delivered copies dropped.

    Only ``columns`` and what is ``derived`` from the line (plus the line key) travel through the
    shuffle; repeated trips on other lines stay.  Numbers and days read here take a task far less
    memory than their text.
    """
    keep = ["src_file", "src_line", *[c for c in columns if c not in ("src_file", "src_line")]]
    return distinct_lines(lines.select(*keep, *(c.alias(n) for n, c in derived.items())))


def ride_hashes() -> list[Column]:
    """``ride_1`` and ``ride_2``: 64-bit hashes of all 15 trip fields, equal for lines of one ride."""
    nulls = sum(F.col(f).isNull().cast("int") * (1 << n) for n, f in enumerate(TRIP_FIELDS))  # hashes skip nulls
    return [F.xxhash64(F.lit(seed), nulls, *TRIP_FIELDS).alias(f"ride_{seed}") for seed in (1, 2)]


def rides(lines: DataFrame, **columns: Column) -> DataFrame:
    """One row per ride: lines equal in all 15 trip fields count once, however often delivered.

    ``columns`` are derived from the trip fields.  Only they and two 64-bit hashes
    of the fields, ``ride_1`` and ``ride_2``, travel through the shuffle.
    """
    return lines.select(*(c.alias(n) for n, c in columns.items()), *ride_hashes()).distinct()
