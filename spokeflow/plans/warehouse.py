"""The shared ride table: each real ride once, with its stations' names of the day and the weather.

Names change and are spelled in several ways.  A station has one name at a time: from the first
day that a name is seen until the first day of another.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from spokeflow.functions.parsing import read_int, start_day, start_timestamp
from spokeflow.plans.ingest import trip_weather_facts
from spokeflow.plans.stations import clean_name
from spokeflow.plans.trips import keyed_weather, rides
from spokeflow.session import materialize, output_path
from spokeflow.sources.stored import StoredTable
from spokeflow.sources.tables import read_ride_lines, read_weather_lines

# What the tables need of a ride.
TEXT_FIELDS = ("start_time", "start_station_name", "end_station_name", "user_type", "birth_year")
NUMBER_FIELDS = ("trip_duration", "start_station_id", "end_station_id", "bike_id", "gender")


def is_whole_ride() -> Column:
    """The start time, duration, bike and both stations can be read."""
    whole = start_timestamp("start_time").isNotNull()
    for field in ("trip_duration", "bike_id", "start_station_id", "end_station_id"):
        whole = whole & read_int(field).isNotNull()
    return whole


def names_by_day(rides: DataFrame) -> DataFrame:
    """``station_id, name, first_day, last_day``: the one name of each station on each day.

    Case makes no other name; the spelling on most trip ends counts, then the first by code
    points.  Of names first seen on one day, only that on most ends holds, then the smallest.
    """
    day = start_day("start_time").alias("day")
    ends = rides.select(F.inline(F.array(*(F.struct(read_int(f"{p}_station_id").alias("station_id"), clean_name(f"{p}_station_name").alias("name"), day) for p in ("start", "end")))))
    spelled = ends.groupBy("station_id", "name").agg(F.count(F.lit(1)).alias("ends"), F.min("day").alias("first_day"), F.max("day").alias("last"))
    spelled = spelled.withColumn("last", F.max("last").over(Window.partitionBy("station_id"))).where("name is not null").withColumn("any_case", F.lower("name"))
    usual = F.min(F.struct(-F.col("ends"), "name"))["name"].alias("name")
    names = spelled.groupBy("station_id", "any_case").agg(usual, F.sum("ends").alias("ends"), F.min("first_day").alias("first_day"), F.max("last").alias("last"))
    rank = F.row_number().over(Window.partitionBy("station_id", "first_day").orderBy(F.desc("ends"), "any_case"))
    names = names.withColumn("rank", rank).where("rank = 1")
    following = F.lead("first_day").over(Window.partitionBy("station_id").orderBy("first_day"))
    return names.select("station_id", "name", "first_day", F.coalesce(F.date_sub(following, 1), "last").alias("last_day"))


def with_station_names(facts: DataFrame, names: DataFrame) -> DataFrame:
    """``facts`` with ``start_name`` and ``end_name``, the names on the start day.

    Names are joined as one list for each station, so no ride is lost or doubled.
    """
    lists = names.groupBy("station_id").agg(F.array_sort(F.collect_list(F.struct("first_day", "name"))).alias("names"))
    for end in ("start", "end"):
        own = lists.select(F.col("station_id").alias(f"{end}_station_id"), F.col("names").alias(f"{end}_names"))
        facts = facts.join(own, f"{end}_station_id", "left")
        known = F.filter(f"{end}_names", lambda n: n["first_day"] <= F.col("start_day"))
        facts = facts.withColumn(f"{end}_name", F.try_element_at(known, F.lit(-1))["name"]).drop(f"{end}_names")
    return facts


def kept_rides(ride_lines: DataFrame) -> DataFrame:
    """Each ride that can be read, once, with what the tables need of it.

    Numbers are read before the shuffle, which they make smaller.
    """
    columns = {f: F.col(f) for f in TEXT_FIELDS} | {f: read_int(f) for f in NUMBER_FIELDS}
    return rides(ride_lines.where(is_whole_ride()), **columns).drop("ride_1", "ride_2")


def build_warehouse(spark: SparkSession, ride_lines: DataFrame, weather: DataFrame) -> DataFrame:
    """Replace the tables of rides, station names, days and quarantined lines; return the rides.

    Lines equal in all trip fields are one ride.  Lines of rides that cannot be read go to quarantine.
    """
    whole = F.coalesce(is_whole_ride(), F.lit(False))
    StoredTable(spark, "warehouse_quarantine").replace(ride_lines.where(~whole))
    StoredTable(spark, "warehouse_days").replace(weather)
    kept = output_path(spark, "warehouse_kept_rides")
    kept_rides(ride_lines).write.parquet(kept)
    whole_rides = spark.read.parquet(kept)
    names = StoredTable(spark, "warehouse_station_names").replace(names_by_day(whole_rides))
    facts = with_station_names(trip_weather_facts(whole_rides, weather, carried=()), names)
    return StoredTable(spark, "warehouse_rides").replace(facts.select(
        "start_ts", "start_day", "duration_s", "bike_id", "start_station_id", "start_name", "end_station_id", "end_name",
        "user_type", "birth_year", "gender", "prcp", "snow", "snwd", "tmin", "tmax",
    ))


def trip_warehouse_build_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return build_warehouse(spark, read_ride_lines(spark, tables_dir), materialize(keyed_weather(read_weather_lines(spark, tables_dir))))
