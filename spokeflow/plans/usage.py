"""How usage spreads over routes, start stations, genders and weekdays.

Counts over every trip line as delivered (repeats count each time).  Each
report is one partial aggregate per task and one shuffle on the group key;
the hub station's tenth of all lines is collapsed by the partial aggregate
before anything crosses the network.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spokeflow.functions.derive import station_day_label, weekday_name
from spokeflow.functions.parsing import MARKER, marker_to_null, read_int, start_day
from spokeflow.operators.cleaning import keep_full_timestamps
from spokeflow.sources.tables import read_ride_lines


def route_frequency(ride_lines: DataFrame) -> DataFrame:
    """Lines per directed (start id, end id) pair, least used first.

    Lines need a start-station name that is not NULL or the marker and two
    readable station ids.  Each name is the smallest seen in the group
    (code point order, NULL and the marker ignored), so a renamed station
    does not split its route.
    """
    rides = ride_lines.where(
        F.col("start_station_name").isNotNull() & (F.col("start_station_name") != MARKER)
    ).select(
        read_int("start_station_id").alias("start_station_id"),
        read_int("end_station_id").alias("end_station_id"),
        marker_to_null("start_station_name").alias("start_station_name"),
        marker_to_null("end_station_name").alias("end_station_name"),
    ).where(F.col("start_station_id").isNotNull() & F.col("end_station_id").isNotNull())
    # Counting by id and name first leaves few rows for the smallest name, which needs a sort.
    named = rides.groupBy(*rides.columns).agg(F.count(F.lit(1)).alias("lines"))
    return (
        named.groupBy("start_station_id", "end_station_id")
        .agg(
            F.min("start_station_name").alias("start_station_name"),
            F.min("end_station_name").alias("end_station_name"),
            F.sum("lines").alias("station_frequency"),
        )
        .select("start_station_id", "start_station_name", "end_station_id", "end_station_name", "station_frequency")
        .orderBy("station_frequency", "start_station_id", "end_station_id")
    )


def start_station_frequency(ride_lines: DataFrame) -> DataFrame:
    """Lines per exact start-station name (blank is its own group), least used first."""
    return (
        ride_lines.where(F.col("start_station_name").isNotNull() & (F.col("start_station_name") != MARKER))
        .groupBy("start_station_name")
        .agg(F.count(F.lit(1)).alias("station_frequency"))
        .orderBy("station_frequency", "start_station_name")
    )


def gender_counts(ride_lines: DataFrame) -> DataFrame:
    """Lines (trips, not people) per gender code that reads as an integer."""
    return (
        ride_lines.select(read_int("gender").alias("gender"))
        .where(F.col("gender").isNotNull())
        .groupBy("gender")
        .agg(F.count(F.lit(1)).alias("num_of_people"))
    )


def station_weekday_counts(ride_lines: DataFrame, min_length: int = 17) -> DataFrame:
    """Lines per start station and weekday, reported as one ``'station,Weekday'`` label.

    Grouped by name and label but only the label is returned, so a NULL
    label appears once for lines without a name and once per station with
    lines whose start day does not read.
    """
    rides = keep_full_timestamps(ride_lines.select("start_time", "start_station_name"), "start_time", min_length)
    name = marker_to_null("start_station_name")
    label = station_day_label(name, weekday_name(start_day("start_time")))
    return (
        rides.groupBy(name.alias("_name"), label.alias("day_of_week"))
        .agg(F.count(F.lit(1)).alias("num_of_people"))
        .select("day_of_week", "num_of_people")
    )


def route_frequency_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return route_frequency(read_ride_lines(spark, tables_dir))


def start_station_frequency_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return start_station_frequency(read_ride_lines(spark, tables_dir))


def gender_counts_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return gender_counts(read_ride_lines(spark, tables_dir))


def station_weekday_counts_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return station_weekday_counts(read_ride_lines(spark, tables_dir))
