"""Derived columns: ages, weekdays, keys, labels and distances."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

EARTH_RADIUS_KM = 6371.0


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def calendar_age(day: Column | str, birth_year: Column | str) -> Column:
    """Year of the trip day minus the birth year (no plausibility filter).

    NULL instead of an overflow error for absurd birth years.
    """
    return F.try_subtract(F.year(_col(day)), _col(birth_year)).cast("int")


def elapsed_age(day: Column | str, birth_year: Column | str) -> Column:
    """Whole 365-day periods from 1 January of the birth year to the trip day.

    Rounded down, so a trip before the birth year gives a negative age.  The
    birth year must already be limited to 1..9999 (``make_date`` range).
    """
    by = _col(birth_year)
    days = F.datediff(_col(day), F.make_date(by, F.lit(1), F.lit(1)))
    return F.floor(days / F.lit(365)).cast("int")


def weekday_name(day: Column | str) -> Column:
    """Full English weekday name, ``Monday`` .. ``Sunday``."""
    return F.date_format(_col(day), "EEEE")


def station_day_label(name: Column | str, weekday: Column | str) -> Column:
    """``'station,Weekday'``; NULL when either part is NULL."""
    return F.concat(_col(name), F.lit(","), _col(weekday))


def row_key(day: Column | str, bike_text: Column | str) -> Column:
    """Key of the keyed trip table: ``yyyy-MM-dd#bike``."""
    return F.concat(F.date_format(_col(day), "yyyy-MM-dd"), F.lit("#"), _col(bike_text))


def month_start(day: Column | str) -> Column:
    """First day of the day's month."""
    return F.trunc(_col(day), "month")


def clock_seconds(stamp: Column | str) -> Column:
    """Whole seconds of the local clock since 1970 of a timestamp without time zone."""
    t = _col(stamp)
    day = F.datediff(F.to_date(t), F.lit("1970-01-01").cast("date")).cast("bigint")
    return day * 86400 + F.hour(t) * 3600 + F.minute(t) * 60 + F.second(t)


def clock_day(seconds: Column | str) -> Column:
    """The day of :func:`clock_seconds`."""
    return F.date_from_unix_date(F.floor(_col(seconds) / 86400).cast("int"))


def clock_timestamp(seconds: Column | str) -> Column:
    """:func:`clock_seconds` as a timestamp that shows the same clock in the session's zone."""
    rest = F.make_dt_interval(secs=F.pmod(_col(seconds), F.lit(86400)))
    return (clock_day(seconds).cast("timestamp_ntz") + rest).cast("timestamp")


def great_circle_km(
    lat1: Column | str,
    lon1: Column | str,
    lat2: Column | str,
    lon2: Column | str,
    radius_km: float = EARTH_RADIUS_KM,
) -> Column:
    """Haversine distance between two points given in degrees."""
    p1, p2 = F.radians(_col(lat1)), F.radians(_col(lat2))
    dphi = p2 - p1
    dlmb = F.radians(_col(lon2)) - F.radians(_col(lon1))
    a = F.pow(F.sin(dphi / 2), 2) + F.cos(p1) * F.cos(p2) * F.pow(F.sin(dlmb / 2), 2)
    return F.lit(2.0 * radius_km) * F.asin(F.sqrt(a))
