"""Column expressions: text readers and derived fields."""

from spokeflow.functions.parsing import (
    MARKER,
    is_blank,
    is_present,
    iso_day,
    marker_to_null,
    norm_user_type,
    read_double,
    read_int,
    read_year,
    start_day,
    start_timestamp,
)
from spokeflow.functions.derive import (
    calendar_age,
    elapsed_age,
    great_circle_km,
    month_start,
    row_key,
    station_day_label,
    weekday_name,
)

__all__ = [
    "MARKER",
    "is_blank",
    "is_present",
    "iso_day",
    "marker_to_null",
    "norm_user_type",
    "read_double",
    "read_int",
    "read_year",
    "start_day",
    "start_timestamp",
    "calendar_age",
    "elapsed_age",
    "great_circle_km",
    "month_start",
    "row_key",
    "station_day_label",
    "weekday_name",
]
