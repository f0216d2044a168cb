"""Fleet reports: per-bike usage, moves between trips, lifetimes, idle bikes,
implausible trips and trip-duration percentiles.

Trips are delivered lines counted once per ``(src_file, src_line)``.

Per-bike sequences are never ordered as one group: a bike's trips are
ordered within each (bike, day) -- a few rides -- and the link from one day
to the previous active day runs over per-day summaries, whose number per
bike is bounded by the calendar.  So a bike holding a large share of all
trips still spreads over many tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from spokeflow.functions.derive import great_circle_km, month_start
from spokeflow.functions.parsing import norm_user_type, read_double, read_int, start_day, start_timestamp
from spokeflow.operators.quantiles import exact_percentiles
from spokeflow.plans.trips import trips
from spokeflow.sources.tables import read_ride_lines

MIN_DURATION_S = 60
MAX_DURATION_S = 86400
MAX_SPEED_KMH = 45.0
STAMP_TOLERANCE_S = 60


def _bike_days(trips_df: DataFrame) -> DataFrame:
    return trips_df.select(
        "*", read_int("bike_id").alias("_bike"), start_day("start_time").alias("_day")
    ).where(F.col("_bike").isNotNull() & F.col("_day").isNotNull())


def bike_daily_usage(trips_df: DataFrame) -> DataFrame:
    """Per bike and day: trips, total riding seconds and distinct start stations."""
    t = _bike_days(trips_df)
    return t.groupBy(F.col("_bike").alias("bike_id"), F.col("_day").alias("day")).agg(
        F.count(F.lit(1)).alias("trips"),
        F.coalesce(F.sum(read_int("trip_duration").cast("long")), F.lit(0)).cast("bigint").alias("ride_seconds"),
        F.count_distinct(read_int("start_station_id")).alias("stations"),
    )


def bike_lifetime_summary(trips_df: DataFrame) -> DataFrame:
    """Per bike: first and last day in service, trips, days ridden and riding hours."""
    t = _bike_days(trips_df)
    d = read_int("trip_duration")
    kept = F.when(d.between(MIN_DURATION_S, MAX_DURATION_S), d)
    return t.groupBy(F.col("_bike").alias("bike_id")).agg(
        F.min("_day").alias("first_day"),
        F.max("_day").alias("last_day"),
        F.count(F.lit(1)).alias("trips"),
        F.count_distinct("_day").alias("days_ridden"),
        (F.coalesce(F.sum(kept.cast("long")), F.lit(0)) / 3600.0).alias("ride_hours"),
    )


def dormant_bikes(trips_df: DataFrame, idle_days: int = 30) -> DataFrame:
    """Bikes whose last ride is at least ``idle_days`` before the last day of data.

    The last day of data is one aggregate value; the fleet, which grows with
    the data, is never gathered into one task.
    """
    t = _bike_days(trips_df).select(
        F.col("_bike").alias("bike_id"), F.col("_day").alias("day"), read_int("start_station_id").alias("station")
    )
    last = t.groupBy("bike_id").agg(F.max("day").alias("last_day"))
    end = last.agg(F.max("last_day")).first()[0]
    if end is None:
        return last.select("bike_id", "last_day", F.lit(0).alias("days_idle"), F.lit(None).cast("int").alias("last_station"))
    last = last.select("bike_id", "last_day", F.datediff(F.lit(end), "last_day").alias("days_idle"))
    idle = last.where(F.col("days_idle") >= idle_days)
    stations = t.join(idle.select("bike_id", F.col("last_day").alias("day")), ["bike_id", "day"]).groupBy("bike_id").agg(
        F.min("station").alias("last_station")
    )
    return idle.join(stations, "bike_id", "left").select(
        "bike_id", "last_day", F.col("days_idle").cast("int").alias("days_idle"), "last_station"
    )


def bike_relocation_gaps(trips_df: DataFrame) -> DataFrame:
    """Trips that start somewhere other than where the bike's previous trip ended.

    Trips are ordered per bike by start time, file and line.  One window
    over (bike, day) gives each trip its previous trip within the day and
    marks the day's first and last trips.  A day's first trip follows the
    last trip of the bike's previous active day: a second window, per bike,
    runs over the first and last trips only -- at most two rows per bike and
    day, so its groups are bounded by the calendar, not by trips.
    """
    t = trips_df.select(
        "src_file",
        "src_line",
        read_int("bike_id").alias("bike_id"),
        read_int("start_station_id").alias("s"),
        read_int("end_station_id").alias("e"),
        start_timestamp("start_time").alias("ts"),
    ).where(F.col("bike_id").isNotNull() & F.col("s").isNotNull() & F.col("e").isNotNull() & F.col("ts").isNotNull())
    order = ["ts", "src_file", "src_line"]
    w_day = Window.partitionBy("bike_id", F.to_date("ts")).orderBy(*order)
    t = t.select(
        "bike_id",
        "s",
        "e",
        "ts",
        "src_file",
        "src_line",
        F.lag("e").over(w_day).alias("prev_e"),
        F.lag("ts").over(w_day).alias("prev_ts"),
        F.lead("ts").over(w_day).isNull().alias("_last"),
    )
    first = F.col("prev_ts").isNull()
    w_bike = Window.partitionBy("bike_id").orderBy(*order)
    edges = t.where(first | F.col("_last")).select(
        "bike_id", "s", "ts", first.alias("_first"),
        F.lag("e").over(w_bike).alias("prev_e"), F.lag("ts").over(w_bike).alias("prev_ts"),
    ).where("_first")
    inner = t.where(~first).select("bike_id", "s", "ts", "prev_e", "prev_ts")
    moves = edges.drop("_first").unionByName(inner).where(F.col("prev_e").isNotNull() & (F.col("prev_e") != F.col("s")))
    return moves.select(
        "bike_id",
        F.col("prev_ts").alias("prev_start"),
        F.col("ts").alias("this_start"),
        F.col("prev_e").alias("from_station"),
        F.col("s").alias("to_station"),
    )


def implausible_trip_report(trips_df: DataFrame) -> DataFrame:
    """Trips whose duration, stamps or speed cannot be right, with the first failing rule.

    Rules in order: ``bad_duration`` (not a whole number of seconds within
    60..86400), ``stamp_mismatch`` (stop minus start differs from the
    duration by more than a minute), ``too_fast`` (over 45 km/h in a
    straight line between non-zero coordinates).
    """
    d = read_int("trip_duration")
    start = start_timestamp("start_time", local=True)
    stop = start_timestamp("stop_time", local=True)
    elapsed = F.timestamp_diff("MICROSECOND", start, stop)
    lat1, lon1 = read_double("start_station_latitude"), read_double("start_station_longitude")
    lat2, lon2 = read_double("end_station_latitude"), read_double("end_station_longitude")
    coords_ok = F.lit(True)
    for c in (lat1, lon1, lat2, lon2):
        coords_ok = coords_ok & c.isNotNull() & (c != 0)
    speed = great_circle_km(lat1, lon1, lat2, lon2) / (d / 3600.0)
    reason = (
        F.when(d.isNull() | (d < MIN_DURATION_S) | (d > MAX_DURATION_S), "bad_duration")
        .when(
            start.isNotNull() & stop.isNotNull() & (F.abs(elapsed - d.cast("long") * 1_000_000) > STAMP_TOLERANCE_S * 1_000_000),
            "stamp_mismatch",
        )
        .when(coords_ok & (speed > MAX_SPEED_KMH), "too_fast")
    )
    return trips_df.select("src_file", "src_line", reason.alias("reason")).where(F.col("reason").isNotNull())


def trip_duration_percentiles(trips_df: DataFrame) -> DataFrame:
    """Exact 50th, 90th and 99th duration percentiles per user type and month."""
    d = read_int("trip_duration")
    t = trips_df.select(
        norm_user_type("user_type").alias("user_type"),
        month_start(start_day("start_time")).alias("month"),
        F.when(d.between(MIN_DURATION_S, MAX_DURATION_S), d).alias("d"),
    ).where(F.col("month").isNotNull() & F.col("d").isNotNull())
    p = exact_percentiles(t, ["user_type", "month"], "d", {"p50": 50, "p90": 90, "p99": 99}, count_name="trips")
    return p.select("user_type", "month", F.col("trips").cast("bigint").alias("trips"), "p50", "p90", "p99")


# --- runners -----------------------------------------------------------------


def _trips(spark: SparkSession, tables_dir: str, *columns: str) -> DataFrame:
    return trips(read_ride_lines(spark, tables_dir), columns)


def bike_daily_usage_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return bike_daily_usage(_trips(spark, tables_dir, "bike_id", "start_time", "trip_duration", "start_station_id"))


def bike_lifetime_summary_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return bike_lifetime_summary(_trips(spark, tables_dir, "bike_id", "start_time", "trip_duration"))


def dormant_bikes_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return dormant_bikes(_trips(spark, tables_dir, "bike_id", "start_time", "start_station_id"))


def bike_relocation_gaps_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return bike_relocation_gaps(_trips(spark, tables_dir, "bike_id", "start_time", "start_station_id", "end_station_id"))


def implausible_trip_report_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    cols = [
        "trip_duration",
        "start_time",
        "stop_time",
        "start_station_latitude",
        "start_station_longitude",
        "end_station_latitude",
        "end_station_longitude",
    ]
    return implausible_trip_report(_trips(spark, tables_dir, *cols))


def trip_duration_percentiles_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return trip_duration_percentiles(_trips(spark, tables_dir, "trip_duration", "start_time", "user_type"))
