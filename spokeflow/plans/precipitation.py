"""How riding in the rain varies with rider age.

Three reports join every trip line to the weather lines of its start day
and summarise precipitation per rider age:

* :func:`age_precipitation` -- calendar age (trip year minus birth year);
  rows counted whether or not precipitation is known; sorted by age.
* :func:`elapsed_age_precipitation` -- whole 365-day periods since
  1 January of the birth year; counts only rides with known precipitation.
* :func:`known_gender_age_precipitation` -- elapsed age over rides whose
  gender is known, with no timestamp-length or birth-year filter.

Trip lines are not deduplicated and weather lines are not keyed: repeated
lines on either side multiply, as a plain join of the two feeds does.

Plan: scan only the trip columns used, filter in the scan's stage, join to
the (small, size-checked by the planner) weather lines, aggregate partially
per task, then one small shuffle on the age.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spokeflow.functions.derive import calendar_age, elapsed_age
from spokeflow.functions.parsing import MARKER, read_int, read_year, start_day
from spokeflow.operators.cleaning import keep_full_timestamps
from spokeflow.operators.joins import join_weather
from spokeflow.plans.trips import typed_weather
from spokeflow.sources.tables import read_ride_lines, read_weather_lines


def dated_weather_lines(weather_lines: DataFrame) -> DataFrame:
    """Weather lines with a real ``yyyy-MM-dd`` day, precipitation read."""
    return (
        typed_weather(weather_lines)
        .where(F.col("weather_date").isNotNull())
        .select("weather_date", "prcp")
    )


def age_precipitation(ride_lines: DataFrame, weather_lines: DataFrame, min_length: int = 17) -> DataFrame:
    """Rides and precipitation statistics per calendar age, sorted by age.

    Lines need a birth year that is not NULL or the marker (blank passes and
    forms the NULL-age group) and a start time of at least ``min_length``
    characters.
    """
    rides = keep_full_timestamps(
        ride_lines.select("start_time", "birth_year").where(
            F.col("birth_year").isNotNull() & (F.col("birth_year") != MARKER)
        ),
        "start_time",
        min_length,
    ).select(start_day("start_time").alias("start_date"), read_year("birth_year").alias("birth_year_num"))
    joined = join_weather(rides, dated_weather_lines(weather_lines))
    return (
        joined.groupBy(calendar_age("start_date", "birth_year_num").alias("age"))
        .agg(
            F.count(F.lit(1)).alias("num_of_people"),
            F.max("prcp").alias("max_precipitation"),
            F.avg("prcp").alias("average_precipitation"),
            F.min("prcp").alias("minimum_precipitation"),
        )
        .orderBy(F.asc_nulls_first("age"))
    )


def _elapsed_age_stats(rides: DataFrame, weather_lines: DataFrame) -> DataFrame:
    joined = join_weather(rides, dated_weather_lines(weather_lines))
    age = F.when(F.col("birth_year_num").isNotNull(), elapsed_age("start_date", "birth_year_num"))
    return joined.groupBy(age.alias("age")).agg(
        F.count("prcp").alias("num_rides"),
        F.avg("prcp").alias("avg_precipitation"),
        F.max("prcp").alias("max_precipitation"),
        F.min("prcp").alias("min_precipitation"),
    )


def elapsed_age_precipitation(ride_lines: DataFrame, weather_lines: DataFrame, min_length: int = 17) -> DataFrame:
    """Precipitation statistics per elapsed age (whole 365-day periods).

    Lines need a birth year that reads as a number (years 1 to 9999) and a
    start time of at least ``min_length`` characters.  ``num_rides`` counts
    rides with known precipitation.
    """
    rides = (
        keep_full_timestamps(ride_lines.select("start_time", "birth_year"), "start_time", min_length)
        .select(start_day("start_time").alias("start_date"), read_year("birth_year", 1, 9999).alias("birth_year_num"))
        .where(F.col("birth_year_num").isNotNull())
    )
    return _elapsed_age_stats(rides, weather_lines)


def known_gender_age_precipitation(ride_lines: DataFrame, weather_lines: DataFrame) -> DataFrame:
    """Elapsed-age precipitation statistics over rides with a known gender.

    Short timestamps stay and an unreadable birth year forms the NULL-age
    group; gender filters rows but is not a group key.
    """
    rides = ride_lines.where(read_int("gender").isNotNull()).select(
        start_day("start_time").alias("start_date"), read_year("birth_year", 1, 9999).alias("birth_year_num")
    )
    return _elapsed_age_stats(rides, weather_lines)


def age_precipitation_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return age_precipitation(read_ride_lines(spark, tables_dir), read_weather_lines(spark, tables_dir))


def elapsed_age_precipitation_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return elapsed_age_precipitation(read_ride_lines(spark, tables_dir), read_weather_lines(spark, tables_dir))


def known_gender_age_precipitation_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return known_gender_age_precipitation(read_ride_lines(spark, tables_dir), read_weather_lines(spark, tables_dir))
