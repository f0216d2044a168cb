"""Data-quality reports on the delivered lines.

These look at the feed as delivered -- every line, repeats included -- to
show what loads will drop and why: per-file audits, late and repeated
lines, time layouts, birth-year forms, quarantine of lines that fail
checks, and the days the weather revision changed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from spokeflow.functions.derive import month_start
from spokeflow.functions.parsing import (
    MARKER,
    iso_day,
    is_blank,
    norm_user_type,
    read_double,
    read_int,
    start_day,
    utc_date,
)
from spokeflow.operators.cleaning import all_present, latest_per_key
from spokeflow.plans.trips import is_complete_trip, keyed_weather, ride_hashes, typed_trips
from spokeflow.schemas import TRIP_FIELDS, WEATHER_FIELDS
from spokeflow.sources.stored import StoredTable
from spokeflow.sources.tables import read_ride_lines, read_weather_lines

LATE_AFTER_DAYS = 35

# Layouts of the start time: a year-month-day date or a month/day/year date,
# then a clock with seconds (optionally a fraction) or with minutes only.
LAYOUTS = (
    ("iso", r"^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2} [0-9]{1,2}:[0-9]{2}:[0-9]{2}$"),
    ("iso_fraction", r"^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2} [0-9]{1,2}:[0-9]{2}:[0-9]{2}\.[0-9]+$"),
    ("us_seconds", r"^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4} [0-9]{1,2}:[0-9]{2}:[0-9]{2}$"),
    ("us_minutes", r"^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4} [0-9]{1,2}:[0-9]{2}$"),
)

# Plausible birth years: integers outside this range are reported as implausible.
BIRTH_YEAR_RANGE = (1900, 2010)


def file_load_audit(ride_lines: DataFrame) -> DataFrame:
    """Per delivered file: lines, distinct lines, complete lines and the days covered."""
    day = start_day("start_time")
    return ride_lines.groupBy("src_file").agg(
        F.max("loaded_at").alias("loaded_at"),
        F.count(F.lit(1)).alias("lines"),
        F.count_distinct("src_line").alias("distinct_lines"),
        F.sum(is_complete_trip().cast("long")).cast("bigint").alias("complete_lines"),
        F.min(day).alias("first_day"),
        F.max(day).alias("last_day"),
    )


def late_arrival_report(ride_lines: DataFrame, late_after_days: int = LATE_AFTER_DAYS) -> DataFrame:
    """Lines landing more than ``late_after_days`` after their start day, per file and start month."""
    day = start_day("start_time")
    t = ride_lines.select("src_file", day.alias("day"), F.datediff(utc_date("loaded_at"), day).alias("late_by"))
    t = t.where(F.col("day").isNotNull() & (F.col("late_by") > late_after_days))
    return t.groupBy("src_file", month_start("day").alias("start_month")).agg(
        F.count(F.lit(1)).alias("late_lines"), F.max("late_by").cast("int").alias("max_days_late")
    )


def duplicate_line_report(ride_lines: DataFrame) -> DataFrame:
    """Trip contents (all 15 fields as text) carried by more than one line.

    Two plain aggregations -- lines per (content, file), then per content --
    so counting distinct files needs no expanded copy of every line.  Two 64-bit
    hashes stand for the content, so the shuffles carry little of the text.
    """
    content = ["bike_id", "start_time", "ride_1", "ride_2"]
    lines = ride_lines.select("src_file", "bike_id", "start_time", *ride_hashes())
    per_file = lines.groupBy(*content, "src_file").agg(F.count(F.lit(1)).alias("_n"))
    g = per_file.groupBy(*content).agg(
        F.sum("_n").cast("bigint").alias("copies"),
        F.count(F.lit(1)).alias("files"),
        F.min("src_file").alias("first_file"),
    )
    return g.where(F.col("copies") > 1).select("bike_id", "start_time", "copies", "files", "first_file")


def start_time_layout(c: Column | str = "start_time") -> Column:
    """The layout a start time is written in (dates need not be real)."""
    col = F.col(c) if isinstance(c, str) else c
    expr = F.when(col.isNull() | is_blank(col), "missing")
    for name, pattern in LAYOUTS:
        expr = expr.when(col.rlike(pattern), name)
    return expr.otherwise("other")


def start_time_layout_profile(ride_lines: DataFrame) -> DataFrame:
    """Lines per file and start-time layout, with those under 17 characters."""
    t = ride_lines.select("src_file", start_time_layout().alias("layout"), F.length("start_time").alias("n"))
    return t.groupBy("src_file", "layout").agg(
        F.count(F.lit(1)).alias("lines"), F.sum((F.coalesce(F.col("n"), F.lit(0)) < 17).cast("long")).cast("bigint").alias("short_lines")
    )


def birth_year_class(c: Column | str = "birth_year") -> Column:
    """How a birth-year field reads: absent, blank, marker, decimal, implausible, year or other."""
    col = F.col(c) if isinstance(c, str) else c
    whole = col.rlike(r"^[+-]?[0-9]+$")
    lo, hi = BIRTH_YEAR_RANGE
    year = read_double(col)
    return (
        F.when(col.isNull(), "absent")
        .when(is_blank(col), "blank")
        .when(col == MARKER, "marker")
        .when(col.rlike(r"^[+-]?[0-9]*\.0+$"), "decimal")
        .when(whole & ((year < lo) | (year > hi)), "implausible")
        .when(whole & year.isNotNull(), "year")
        .otherwise("other")
    )


def birth_year_profile(ride_lines: DataFrame) -> DataFrame:
    """Lines per user type and birth-year class."""
    return ride_lines.groupBy(norm_user_type("user_type").alias("user_type"), birth_year_class().alias("class")).agg(
        F.count(F.lit(1)).alias("lines")
    )


def _reads_or_marker(c: str, reader) -> Column:
    return (F.col(c) == MARKER) | reader(c).isNotNull()


def trip_line_reason(ride_lines: DataFrame) -> Column:
    """The first failed check of a trip line, or NULL when the line is accepted."""
    any_null = F.lit(False)
    for f in TRIP_FIELDS:
        any_null = any_null | F.col(f).isNull()
    any_blank = F.lit(False)
    for f in TRIP_FIELDS:
        any_blank = any_blank | is_blank(f)
    numbers_ok = F.lit(True)
    for f in ("trip_duration", "start_station_id", "end_station_id", "bike_id"):
        numbers_ok = numbers_ok & _reads_or_marker(f, read_int)
    for f in ("start_station_latitude", "start_station_longitude", "end_station_latitude", "end_station_longitude"):
        numbers_ok = numbers_ok & _reads_or_marker(f, read_double)
    return (
        F.when(any_null, "short_line")
        .when(any_blank, "blank_field")
        .when(start_day("start_time").isNull(), "bad_start_time")
        .when(~numbers_ok, "bad_number")
    )


def trip_line_quarantine(ride_lines: DataFrame) -> DataFrame:
    """Every trip line with the reason it is rejected (NULL when accepted), plus its fields."""
    return ride_lines.withColumn("reason", trip_line_reason(ride_lines))


def weather_line_reason() -> Column:
    """The first failed check of a weather line, or NULL when the line is accepted."""

    def number_or_trace(c):
        return (F.col(c) == "T") | read_double(c).isNotNull()

    numbers_ok = number_or_trace("prcp") & number_or_trace("snow") & number_or_trace("snwd")
    numbers_ok = numbers_ok & read_int("tmin").isNotNull() & read_int("tmax").isNotNull()
    return (
        F.when(~all_present(WEATHER_FIELDS), "blank_field")
        .when(iso_day("weather_date").isNull(), "bad_date")
        .when(~numbers_ok, "bad_number")
        .when(read_int("tmin") > read_int("tmax"), "min_above_max")
    )


def weather_line_quarantine(weather_lines: DataFrame) -> DataFrame:
    """Every weather line with the reason it is rejected (NULL when accepted), plus its fields."""
    return weather_lines.withColumn("reason", weather_line_reason())


def weather_revision_diff(weather_lines: DataFrame, daily: str = "weather_daily.csv",
                          revised: str = "weather_revised.csv") -> DataFrame:
    """Days whose values the revision file changed, old and new side by side."""
    fields = ("prcp", "snow", "snwd", "tmin", "tmax")

    def last_of(name, prefix):
        lines = weather_lines.where(F.col("src_file") == name)
        last = latest_per_key(lines, ["weather_date"], ["src_line"])
        return last.select("weather_date", *[F.col(f).alias(f"{prefix}_{f}") for f in fields])

    old, new = last_of(daily, "old"), last_of(revised, "new")
    j = old.join(new, "weather_date")
    changed = sum((~F.col(f"old_{f}").eqNullSafe(F.col(f"new_{f}"))).cast("int") for f in fields)
    return j.select(
        "weather_date", "old_prcp", "new_prcp", "old_tmax", "new_tmax", changed.alias("changed")
    ).where(F.col("changed") > 0)


def weather_monthly_summary(weather: DataFrame) -> DataFrame:
    """Monthly climate from keyed weather: wet days, totals, means and missing days."""
    m = month_start("weather_date")
    agg = weather.groupBy(m.alias("month")).agg(
        F.count(F.lit(1)).alias("days"),
        F.count_if(F.col("prcp") > 0).alias("wet_days"),
        F.sum("prcp").alias("total_prcp"),
        F.sum("snow").alias("total_snow"),
        F.avg("tmax").alias("mean_tmax"),
        F.avg("tmin").alias("mean_tmin"),
    )
    missing = (F.dayofmonth(F.last_day("month")) - F.col("days")).cast("int")
    return agg.select("month", "days", "wet_days", "total_prcp", "total_snow", "mean_tmax", "mean_tmin", missing.alias("missing_days"))


# --- runners -----------------------------------------------------------------


def file_load_audit_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return file_load_audit(read_ride_lines(spark, tables_dir))


def late_arrival_report_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return late_arrival_report(read_ride_lines(spark, tables_dir))


def duplicate_line_report_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return duplicate_line_report(read_ride_lines(spark, tables_dir))


def start_time_layout_profile_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return start_time_layout_profile(read_ride_lines(spark, tables_dir))


def birth_year_profile_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return birth_year_profile(read_ride_lines(spark, tables_dir))


def trip_line_quarantine_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Replace the typed trip table by the accepted lines and the quarantine table by the others."""
    checked = trip_line_quarantine(read_ride_lines(spark, tables_dir))
    accepted = StoredTable(spark, "trips").replace(typed_trips(checked.where(F.col("reason").isNull())))
    rejected = StoredTable(spark, "trip_quarantine").replace(checked.where(F.col("reason").isNotNull()))
    accepted = accepted.select("src_file", "src_line", F.lit(None).cast("string").alias("reason"))
    return accepted.unionByName(rejected.select("src_file", "src_line", "reason"))


def weather_line_quarantine_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Check every weather line and replace the quarantine table by the rejected ones."""
    checked = weather_line_quarantine(read_weather_lines(spark, tables_dir))
    StoredTable(spark, "weather_quarantine").replace(checked.where(F.col("reason").isNotNull()))
    return checked.select("src_file", "src_line", "reason")


def weather_revision_diff_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return weather_revision_diff(read_weather_lines(spark, tables_dir))


def weather_monthly_summary_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return weather_monthly_summary(keyed_weather(read_weather_lines(spark, tables_dir)))
