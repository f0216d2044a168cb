"""Ridership over the calendar, the weather and the riders.

All reports count *trips*: delivered lines, each counted once per
``(src_file, src_line)`` so that a re-delivered file adds nothing, while
repeated trips on other lines stay.  Pass the result of
:func:`spokeflow.plans.trips.trips` (or a stored copy of it) as ``trips``.

Day-level series are first reduced to one row per day by a distributed
aggregate; calendar filling, rolling windows and leave-one-out statistics
then run over that day table, whose size is bounded by the calendar (a few
hundred rows per year), never by the trip volume.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from spokeflow.functions.derive import calendar_age, elapsed_age, month_start, weekday_name
from spokeflow.functions.parsing import (
    is_subscriber,
    norm_user_type,
    read_int,
    read_year,
    start_day,
    start_timestamp,
)
from spokeflow.operators.joins import join_weather
from spokeflow.plans.trips import keyed_weather, rides, trips
from spokeflow.session import materialize
from spokeflow.sources.tables import read_ride_lines, read_weather_lines


def trips_per_day(trips_df: DataFrame, extra: dict | None = None) -> DataFrame:
    """Trips per non-NULL start day, with optional extra aggregates."""
    aggs = [F.count(F.lit(1)).alias("trips")]
    for name, expr in (extra or {}).items():
        aggs.append(expr.alias(name))
    return (
        trips_df.select(start_day("start_time").alias("day"), *trips_df.columns)
        .where(F.col("day").isNotNull())
        .groupBy("day")
        .agg(*aggs)
    )


def calendar_days(daily: DataFrame, day: str = "day") -> DataFrame:
    """Every day from the first to the last day of ``daily`` (one column ``day``)."""
    bounds = daily.agg(F.min(day).alias("lo"), F.max(day).alias("hi"))
    return bounds.where(F.col("lo").isNotNull()).select(F.explode(F.sequence("lo", "hi")).alias("day"))


def zero_filled(daily: DataFrame, value: str = "trips") -> DataFrame:
    """``daily`` over the full calendar span, missing days given 0."""
    cal = calendar_days(daily)
    return cal.join(daily, "day", "left").select("day", F.coalesce(value, F.lit(0)).cast("bigint").alias(value))


def daily_ridership_weather(lines: DataFrame, weather: DataFrame) -> DataFrame:
    """Per trip day: trips, distinct bikes, subscriber share, and the day's weather.

    Two plain aggregations -- per (day, bike), then per day -- count the
    distinct bikes without an expanded copy of every trip.  Takes trip lines as delivered.
    """
    per_bike = (
        trips(lines, (), day=start_day("start_time"), bike=read_int("bike_id"), sub=is_subscriber("user_type").cast("long"))
        .where(F.col("day").isNotNull())
        .groupBy("day", "bike")
        .agg(F.count(F.lit(1)).alias("n"), F.sum("sub").alias("subs"))
    )
    daily = per_bike.groupBy("day").agg(
        F.sum("n").cast("bigint").alias("trips"),
        F.count("bike").alias("bikes"),
        F.sum("subs").alias("_subs"),
    )
    joined = join_weather(daily, weather, day="day", how="left")
    return joined.select(
        F.col("day").alias("start_day"),
        "trips",
        "bikes",
        (F.col("_subs") / F.col("trips")).alias("subscriber_share"),
        "prcp",
        "snow",
        "snwd",
        "tmin",
        "tmax",
    )


def _weather_days_in_trip_span(trips_df: DataFrame, weather: DataFrame, needed: str, extra: dict | None = None):
    """Keyed weather days with ``needed`` known inside the trip span, with trips (0 if none)."""
    daily = trips_per_day(trips_df, extra)
    cal = calendar_days(daily)
    days = weather.where(F.col(needed).isNotNull()).join(cal, F.col("weather_date") == cal.day).drop("day")
    joined = days.join(daily, days.weather_date == daily.day, "left")
    return joined.withColumn("trips", F.coalesce("trips", F.lit(0)).cast("bigint"))


def ridership_by_precip_band(trips_df: DataFrame, weather: DataFrame) -> DataFrame:
    """Average daily trips on dry, light, moderate and heavy precipitation days."""
    days = _weather_days_in_trip_span(trips_df, weather, "prcp")
    p = F.col("prcp")
    band = (
        F.when(p == 0, "dry")
        .when((p > 0) & (p <= 0.1), "light")
        .when((p > 0.1) & (p <= 0.5), "moderate")
        .when(p > 0.5, "heavy")
    )
    return (
        days.select(band.alias("band"), "trips")
        .where(F.col("band").isNotNull())
        .groupBy("band")
        .agg(F.count(F.lit(1)).alias("days"), F.sum("trips").cast("bigint").alias("trips"))
        .select("band", "days", "trips", (F.col("trips") / F.col("days")).alias("avg_daily_trips"))
    )


def temperature_band_ridership(trips_df: DataFrame, weather: DataFrame) -> DataFrame:
    """Average daily trips and subscriber share per 10-degree band of the day's maximum."""
    days = _weather_days_in_trip_span(
        trips_df, weather, "tmax", {"subs": F.sum(is_subscriber("user_type").cast("long"))}
    )
    band = (F.floor(F.col("tmax") / 10) * 10).cast("int")
    agg = days.groupBy(band.alias("band_low")).agg(
        F.count(F.lit(1)).alias("days"),
        F.sum("trips").cast("bigint").alias("trips"),
        F.sum(F.coalesce("subs", F.lit(0))).cast("bigint").alias("_subs"),
    )
    return agg.select(
        "band_low",
        "days",
        "trips",
        (F.col("trips") / F.col("days")).alias("avg_daily_trips"),
        F.when(F.col("trips") > 0, F.col("_subs") / F.col("trips")).alias("subscriber_share"),
    )


def snow_day_effect(trips_df: DataFrame, weather: DataFrame) -> DataFrame:
    """Trips on days with snow on the ground against snow-free days of the same month and weekday."""
    days = _weather_days_in_trip_span(trips_df, weather, "snwd").select(
        F.col("weather_date").alias("day"), "snwd", "trips"
    )
    days = days.withColumn("_m", month_start("day")).withColumn("_wd", F.dayofweek("day"))
    base = (
        days.where(F.col("snwd") == 0)
        .groupBy("_m", "_wd")
        .agg(F.avg("trips").alias("baseline"))
    )
    snowy = days.where(F.col("snwd") > 0).join(base, ["_m", "_wd"], "left")
    return snowy.select(
        "day",
        "snwd",
        "trips",
        "baseline",
        F.when(F.col("baseline") != 0, F.col("trips") / F.col("baseline")).alias("ratio"),
    )


def rolling_ridership_trend(trips_df: DataFrame) -> DataFrame:
    """Daily trips with trailing 7-day and 28-day means over the full calendar.

    The window runs over the zero-filled day table (one row per calendar
    day), ordered by day.
    """
    days = zero_filled(trips_per_day(trips_df))
    w7 = Window.orderBy("day").rowsBetween(-6, 0)
    w28 = Window.orderBy("day").rowsBetween(-27, 0)
    return days.select("day", "trips", F.avg("trips").over(w7).alias("avg_7"), F.avg("trips").over(w28).alias("avg_28"))


def ridership_anomaly_days(trips_df: DataFrame, min_other_days: int = 3, threshold: float = 3.0) -> DataFrame:
    """Days whose trips lie more than ``threshold`` sample deviations from their group.

    The group is the same calendar month and weekday; mean and deviation
    are over the *other* days of the group (leave one out), computed exactly
    from integer sums.
    """
    days = zero_filled(trips_per_day(trips_df))
    g = days.withColumn("_m", month_start("day")).withColumn("_wd", F.dayofweek("day"))
    g = g.withColumn("_wide", F.col("trips").cast("decimal(19,0)"))  # squares of billions of trips pass a bigint
    sums = g.groupBy("_m", "_wd").agg(
        F.count(F.lit(1)).alias("_n"),
        F.sum("trips").alias("_s"),
        F.sum(F.col("_wide") * F.col("_wide")).alias("_ss"),
    )
    x = F.col("trips")
    n = F.col("_n") - 1
    s = F.col("_s") - x
    ss = F.col("_ss") - F.col("_wide") * F.col("_wide")
    wide = s.cast("decimal(19,0)")
    j = g.join(sums, ["_m", "_wd"]).where(n >= min_other_days)
    j = j.select(
        "day",
        "trips",
        (s / n).alias("mean"),
        F.sqrt((n * ss - wide * wide).cast("double") / (n * (n - 1))).alias("stddev"),
    )
    j = j.where(F.col("stddev") > 0).withColumn("z", (F.col("trips") - F.col("mean")) / F.col("stddev"))
    return j.where(F.abs("z") > threshold).select("day", "trips", "mean", "stddev", "z")


def monthly_ridership_growth(trips_df: DataFrame) -> DataFrame:
    """Trips per month and user type, with the change against the same month a year earlier."""
    m = (
        trips_df.select(month_start(start_day("start_time")).alias("month"), norm_user_type("user_type").alias("user_type"))
        .where(F.col("month").isNotNull())
        .groupBy("month", "user_type")
        .agg(F.count(F.lit(1)).alias("trips"))
    )
    prior = m.select(
        F.add_months("month", 12).alias("month"), "user_type", F.col("trips").alias("prior_year_trips")
    )
    j = m.join(prior, ["month", "user_type"], "left")
    return j.select(
        "month",
        "user_type",
        "trips",
        "prior_year_trips",
        (F.col("trips") / F.col("prior_year_trips") - 1).alias("yoy_change"),
    )


def weekday_hour_profile(trips_df: DataFrame) -> DataFrame:
    """Trips and mean minutes by user type, weekday and start hour."""
    t = trips_df.select(
        start_timestamp("start_time").alias("ts"),
        norm_user_type("user_type").alias("user_type"),
        read_int("trip_duration").alias("d"),
    ).where(F.col("ts").isNotNull())
    return t.groupBy("user_type", weekday_name(F.to_date("ts")).alias("weekday"), F.hour("ts").alias("hour")).agg(
        F.count(F.lit(1)).alias("trips"), F.avg(F.col("d") / 60).alias("avg_minutes")
    )


def age_band_gender_mix(trips_df: DataFrame, lo: int = 16, hi: int = 90) -> DataFrame:
    """Trips by 10-year calendar-age band and gender code, with each gender's share of the band."""
    age = calendar_age(start_day("start_time"), read_year("birth_year"))
    t = trips_df.select(age.alias("age"), read_int("gender").alias("gender")).where(F.col("age").between(lo, hi))
    agg = t.groupBy((F.floor(F.col("age") / 10) * 10).cast("int").alias("band_low"), "gender").agg(
        F.count(F.lit(1)).alias("trips")
    )
    band_total = F.sum("trips").over(Window.partitionBy("band_low"))
    return agg.select("band_low", "gender", "trips", (F.col("trips") / band_total).alias("share"))


def age_definition_gap(ride_lines: DataFrame) -> DataFrame:
    """Lines whose calendar age and elapsed age differ, per pair of ages (repeats counted)."""
    day = start_day("start_time")
    by = read_year("birth_year", 1, 9999)
    t = ride_lines.select(day.alias("day"), by.alias("by")).where(F.col("day").isNotNull() & F.col("by").isNotNull())
    t = t.select(calendar_age("day", "by").alias("calendar_age"), elapsed_age("day", "by").alias("elapsed_age"))
    return (
        t.where(F.col("calendar_age") != F.col("elapsed_age"))
        .groupBy("calendar_age", "elapsed_age")
        .agg(F.count(F.lit(1)).alias("lines"))
    )


def weather_sensitivity_by_station(
    trips_df: DataFrame, weather: DataFrame, wet_above: float = 0.1
) -> DataFrame:
    """Mean departures per station on dry days and on wet days, and their ratio.

    Days are keyed weather days with known precipitation within the span of
    trip start days: dry when precipitation is 0, wet when above
    ``wet_above`` inches (days in between count as neither).  A station's
    mean is its departures on those days over the number of such days, so
    days without departures count as 0 without building a station-by-day
    grid.  ``wet_dry_ratio`` below 1 marks stations whose demand drops in rain.
    """
    daily = trips_per_day(trips_df)
    cal = calendar_days(daily)
    p = F.col("prcp")
    kind = F.when(p == 0, "dry").when(p > wet_above, "wet")
    days = (
        weather.where(p.isNotNull())
        .join(cal, F.col("weather_date") == cal.day)
        .select(F.col("weather_date").alias("day"), kind.alias("kind"))
        .where(F.col("kind").isNotNull())
    )
    # At most two rows (dry, wet): the day counts come back as two numbers.
    per_kind = days.groupBy("kind").agg(F.count(F.lit(1)).alias("n_days"))
    dep = (
        trips_df.select(start_day("start_time").alias("day"), read_int("start_station_id").alias("station_id"))
        .where(F.col("day").isNotNull() & F.col("station_id").isNotNull())
        .join(days, "day")
        .groupBy("station_id", "kind")
        .agg(F.count(F.lit(1)).alias("departures"))
    )
    counts = {r["kind"]: r["n_days"] for r in per_kind.collect()}
    sums = dep.groupBy("station_id").agg(
        F.sum(F.when(F.col("kind") == "dry", F.col("departures")).otherwise(0)).alias("_dry"),
        F.sum(F.when(F.col("kind") == "wet", F.col("departures")).otherwise(0)).alias("_wet"),
    )
    j = sums.select(
        "*", F.lit(counts.get("dry", 0)).alias("dry_days"), F.lit(counts.get("wet", 0)).alias("wet_days")
    )
    avg_dry = F.when(F.col("dry_days") > 0, F.col("_dry") / F.col("dry_days"))
    avg_wet = F.when(F.col("wet_days") > 0, F.col("_wet") / F.col("wet_days"))
    return j.select(
        "station_id",
        F.col("dry_days").cast("bigint").alias("dry_days"),
        F.col("wet_days").cast("bigint").alias("wet_days"),
        avg_dry.alias("avg_dry_departures"),
        avg_wet.alias("avg_wet_departures"),
        F.when(avg_dry > 0, avg_wet / avg_dry).alias("wet_dry_ratio"),
    )


WET_INCHES = 0.1


def comparable_days(weather: DataFrame) -> DataFrame:
    """Wet and dry days with the group in which they compare: year, month and weekday."""
    p = F.col("prcp")
    day = F.col("weather_date")
    return weather.where((p == 0) | (p > WET_INCHES)).select(day.alias("day"), (p > WET_INCHES).alias("wet"), month_start(day).alias("month"), F.dayofweek(day).alias("weekday"))


def weather_sensitivity_matched(trips_df: DataFrame, weather: DataFrame) -> DataFrame:
    """Mean departures per station on wet days and on the dry days that match them.

    A wet day matches the dry days of its month and weekday; wet days without any are left
    out.  So each dry day weighs as many wet days as it stands for, and season
    and weekday do not enter the ratio.
    """
    t = trips_df.select(start_day("start_time").alias("day"), read_int("start_station_id").alias("station_id")).where("day is not null")
    daily = t.groupBy("station_id", "day").agg(F.count(F.lit(1)).alias("n"))
    group = Window.partitionBy("month", "weekday")
    days = comparable_days(weather).join(calendar_days(daily), "day")
    wet, dry = F.count_if("wet").over(group), F.count_if(~F.col("wet")).over(group)
    days = materialize(days.select("day", "wet", (wet / F.nullif(dry, F.lit(0))).alias("stands_for")).where("stands_for > 0"))
    wet_days = days.where("wet").count()
    sums = daily.where("station_id is not null").join(days, "day", "left").groupBy("station_id").agg(
        F.sum(F.when(F.col("wet"), F.col("n")).otherwise(0)).alias("on_wet"), F.sum(F.when(~F.col("wet"), F.col("n") * F.col("stands_for")).otherwise(0.0)).alias("on_dry")
    )
    count = F.nullif(F.lit(wet_days).cast("bigint"), F.lit(0))
    return sums.select(
        "station_id", F.lit(wet_days).cast("bigint").alias("wet_days"), (F.col("on_wet") / count).alias("wet_avg"), (F.col("on_dry") / count).alias("dry_avg"),
        F.when(count.isNotNull(), F.col("on_wet") / F.nullif("on_dry", F.lit(0.0))).alias("ratio"),
    )


def rain_riding_by_age(ride_lines: DataFrame, weather: DataFrame) -> DataFrame:
    """Rides per age on wet days, against the share that the age has of rides on matching dry days.

    Days match as in :func:`weather_sensitivity_matched`.  Rides need a start day and a
    birth year; wet days whose matches have no rides are left out.
    """
    day = start_day("start_time")
    t = rides(ride_lines, day=day, age=calendar_age(day, read_year("birth_year"))).where("day is not null and age is not null")
    daily = t.groupBy("day", "age").agg(F.count(F.lit(1)).alias("n"))
    days = comparable_days(weather)
    with_wet = days.where("wet").select("month", "weekday").distinct()
    counts = daily.join(days, "day").join(with_wet, ["month", "weekday"], "left_semi").groupBy("month", "weekday", "age").agg(
        F.sum(F.when(F.col("wet"), F.col("n")).otherwise(0)).alias("wet"), F.sum(F.when(~F.col("wet"), F.col("n")).otherwise(0)).alias("dry")
    )
    group = Window.partitionBy("month", "weekday")  # a row for each age
    shares = counts.select("age", "wet", "dry", F.sum("wet").over(group).alias("all_wet"), F.sum("dry").over(group).alias("all_dry")).where("all_dry > 0")
    found = shares.groupBy("age").agg(F.sum("wet").alias("wet_rides"), F.sum(F.col("all_wet") * F.col("dry") / F.col("all_dry")).alias("expected_rides"))
    return found.select("age", "wet_rides", "expected_rides", (F.col("wet_rides") / F.nullif("expected_rides", F.lit(0.0))).alias("ratio"))


# --- runners -----------------------------------------------------------------


def _trips(spark: SparkSession, tables_dir: str, *columns: str) -> DataFrame:
    return trips(read_ride_lines(spark, tables_dir), columns)


def _weather(spark: SparkSession, tables_dir: str) -> DataFrame:
    return keyed_weather(read_weather_lines(spark, tables_dir))


def daily_ridership_weather_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return daily_ridership_weather(read_ride_lines(spark, tables_dir), _weather(spark, tables_dir))


def ridership_by_precip_band_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ridership_by_precip_band(_trips(spark, tables_dir, "start_time"), _weather(spark, tables_dir))


def temperature_band_ridership_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _trips(spark, tables_dir, "start_time", "user_type")
    return temperature_band_ridership(t, _weather(spark, tables_dir))


def snow_day_effect_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return snow_day_effect(_trips(spark, tables_dir, "start_time"), _weather(spark, tables_dir))


def rolling_ridership_trend_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rolling_ridership_trend(_trips(spark, tables_dir, "start_time"))


def ridership_anomaly_days_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ridership_anomaly_days(_trips(spark, tables_dir, "start_time"))


def monthly_ridership_growth_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return monthly_ridership_growth(_trips(spark, tables_dir, "start_time", "user_type"))


def weekday_hour_profile_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return weekday_hour_profile(_trips(spark, tables_dir, "start_time", "user_type", "trip_duration"))


def age_band_gender_mix_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return age_band_gender_mix(_trips(spark, tables_dir, "start_time", "birth_year", "gender"))


def age_definition_gap_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return age_definition_gap(read_ride_lines(spark, tables_dir))


def weather_sensitivity_by_station_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _trips(spark, tables_dir, "start_time", "start_station_id")
    return weather_sensitivity_by_station(t, _weather(spark, tables_dir))


def weather_sensitivity_matched_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return weather_sensitivity_matched(_trips(spark, tables_dir, "start_time", "start_station_id"), _weather(spark, tables_dir))


def rain_riding_by_age_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rain_riding_by_age(read_ride_lines(spark, tables_dir), _weather(spark, tables_dir))
