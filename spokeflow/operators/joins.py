"""Equi-joins of trips (or daily aggregates) to the weather of their day.

Keyed weather has at most one row per calendar day, so it is small at any
trip volume.  Three strategies:

* ``"auto"``      -- no hint; Catalyst and adaptive execution choose, using
  the size statistics of both sides (a broadcast when weather is small).
* ``"broadcast"`` -- the weather side is sent whole to every task, after a
  row-count check; above the limit it falls back to a shuffle join.
* ``"shuffle"``   -- a sort-merge join on the day, both sides exchanged.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest side, in rows, that a join will broadcast after counting it.
# One row per day covers several thousand years of daily weather.
MAX_BROADCAST_ROWS = 1_000_000


class MissingWeatherError(RuntimeError):
    """A day with trips has no keyed weather and the caller asked to fail."""


def row_count_at_most(df: DataFrame, max_rows: int) -> bool:
    """True when ``df`` has at most ``max_rows`` rows (reads at most one more)."""
    return df.limit(max_rows + 1).count() <= max_rows


def broadcast_if_small(df: DataFrame, max_rows: int = MAX_BROADCAST_ROWS) -> tuple[DataFrame, bool]:
    """Mark ``df`` for broadcast when a count proves it small."""
    if row_count_at_most(df, max_rows):
        return F.broadcast(df), True
    return df, False


def join_weather(
    df: DataFrame,
    weather: DataFrame,
    day: str = "start_date",
    weather_day: str = "weather_date",
    how: str = "inner",
    strategy: str = "auto",
    max_broadcast_rows: int = MAX_BROADCAST_ROWS,
) -> DataFrame:
    """Join each row of ``df`` to the weather row(s) of its day.

    ``how`` is ``"inner"`` (rows without weather vanish; repeated weather
    days multiply rows) or ``"left"`` (weather columns NULL when missing).
    """
    if strategy not in ("auto", "broadcast", "shuffle"):
        raise ValueError(f"unknown join strategy {strategy!r}")
    if how not in ("inner", "left"):
        raise ValueError(f"unknown join type {how!r}")
    right = weather
    if strategy == "broadcast":
        right, ok = broadcast_if_small(weather, max_broadcast_rows)
        if not ok:
            right = weather.hint("merge")
    elif strategy == "shuffle":
        right = weather.hint("merge")
    return df.join(right, df[day] == right[weather_day], how)


def first_missing_day(days: DataFrame, weather: DataFrame, day: str = "start_date",
                      weather_day: str = "weather_date"):
    """One day of ``days`` that has no weather row, or ``None``.

    An anti join of two day-level tables; only one row reaches the driver.
    """
    missing = days.select(day).join(
        weather.select(F.col(weather_day).alias("_wd")), F.col(day) == F.col("_wd"), "left_anti"
    )
    row = missing.orderBy(day).limit(1).collect()
    return row[0][0] if row else None
