"""Declared layouts of the trip and weather feeds.

Columns bind by position; header names in delivered files are ignored.
"""

from __future__ import annotations

from pyspark.sql import types as T

# The 15 trip fields in feed order.
TRIP_FIELDS = (
    "trip_duration",
    "start_time",
    "stop_time",
    "start_station_id",
    "start_station_name",
    "start_station_latitude",
    "start_station_longitude",
    "end_station_id",
    "end_station_name",
    "end_station_latitude",
    "end_station_longitude",
    "bike_id",
    "user_type",
    "birth_year",
    "gender",
)

# The 6 weather fields in feed order (inches and degrees Fahrenheit).
WEATHER_FIELDS = ("weather_date", "prcp", "snow", "snwd", "tmin", "tmax")

# Trip fields read as whole numbers, as decimal numbers, and kept as text.
TRIP_INT_FIELDS = ("trip_duration", "start_station_id", "end_station_id", "bike_id", "gender")
TRIP_DOUBLE_FIELDS = (
    "start_station_latitude",
    "start_station_longitude",
    "end_station_latitude",
    "end_station_longitude",
)
TRIP_TEXT_FIELDS = (
    "start_time",
    "stop_time",
    "start_station_name",
    "end_station_name",
    "user_type",
    "birth_year",
)

# Columns a delivered line carries besides its fields.
LINE_META = ("src_file", "src_line", "loaded_at")

# Order of the weather files: a later file restates days of an earlier one.
WEATHER_FILE_ORDER = ("weather_daily.csv", "weather_revised.csv")


def raw_schema(fields) -> T.StructType:
    """All-text schema for reading delimited lines by position."""
    return T.StructType([T.StructField(f, T.StringType(), True) for f in fields])


def typed_trip_type(name: str) -> T.DataType:
    if name in TRIP_INT_FIELDS:
        return T.IntegerType()
    if name in TRIP_DOUBLE_FIELDS:
        return T.DoubleType()
    return T.StringType()


# Keyed trip table: row key, then the trip fields with the start day in
# place of the start time.
KEYED_TRIP_COLUMNS = (
    "row_key",
    "trip_duration",
    "start_date",
    "stop_time",
    "start_station_id",
    "start_station_name",
    "start_station_latitude",
    "start_station_longitude",
    "end_station_id",
    "end_station_name",
    "end_station_latitude",
    "end_station_longitude",
    "bike_id",
    "user_type",
    "birth_year",
    "gender",
)
