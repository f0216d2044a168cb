"""Where bikes are: rides under way, overlapping rides, bikes and docks at stations, outages.

All reports follow changes through time instead of comparing rides or filling a grid.
Running totals never cover more than one day of one bike or station at a time; what is
carried from day to day comes from totals per day, whose number is bounded by the calendar.
So neither a hub nor a bike with very many rides meets in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from spokeflow.functions.derive import clock_day, clock_seconds, clock_timestamp
from spokeflow.functions.parsing import read_int, start_day, start_timestamp
from spokeflow.plans.trips import rides, trips
from spokeflow.sources.tables import read_ride_lines

DAY = 86400


def _timed_rides(ride_lines: DataFrame, *ids: str) -> DataFrame:
    """Rides with a start in clock seconds, a duration and integer ``ids``, none of them missing."""
    start = clock_seconds(start_timestamp("start_time", local=True))
    columns = {"start": start, "duration": read_int("trip_duration"), **{i: read_int(i) for i in ids}}
    return rides(ride_lines, **columns).dropna(subset=list(columns))


def _totals_within_day(changes: DataFrame, *keys: str, counts: Sequence[str] = ()) -> DataFrame:
    """For each second with changes, the sum of all changes of its day up to then (``level``).

    ``changes`` has ``at`` in clock seconds and ``change``; those of one second count as their sum,
    as do the columns ``counts``.
    """
    changes = changes.groupBy(*keys, F.floor(F.col("at") / DAY).alias("_day"), "at").agg(*(F.sum(c).alias(c) for c in ("change", *counts)))
    so_far = Window.partitionBy(*keys, "_day").orderBy("at")
    return changes.withColumn("level", F.sum("change").over(so_far))


def peak_rides_under_way(ride_lines: DataFrame) -> DataFrame:
    """Per day with a ride, the most rides under way at one moment and the first such moment.

    Rides last from one minute to a day.  One that is under way at midnight counts from
    00:00:00 on the next day too; one that ends as another starts does not overlap it.
    """
    kept = _timed_rides(ride_lines).where(F.col("duration").between(60, DAY))
    end = F.col("start") + F.col("duration")
    midnight = F.col("start") - F.pmod("start", F.lit(DAY)) + DAY
    over = (end > midnight).cast("int")
    # Every day starts from nothing: a ride over midnight ends there (unseen) and starts anew.
    events = F.array(
        F.struct(F.col("start").alias("at"), F.lit(1).alias("change"), F.lit(1).alias("starts")),
        F.struct(end.alias("at"), F.when(end == midnight, 0).otherwise(-1).alias("change"), F.lit(0).alias("starts")),
        F.struct(midnight.alias("at"), over.alias("change"), F.lit(0).alias("starts")),
    )
    levels = _totals_within_day(kept.select(F.inline(events)), counts=["starts"])
    best = F.max(F.struct("level", (-F.col("at")).alias("first")))
    days = levels.groupBy("_day").agg(best.alias("best"), F.sum("starts").alias("starts"))
    return days.where("starts > 0").select(
        clock_day(-F.col("best.first")).alias("day"), F.col("best.level").alias("peak_rides"), clock_timestamp(-F.col("best.first")).alias("peak_at")
    )


def bike_double_bookings(ride_lines: DataFrame) -> DataFrame:
    """Rides that overlap others of the same bike, with the number of those.

    Two rides overlap when each starts before the other ends.  So a ride overlaps all that
    start before its end, but for those that end by its start: two ranks, and no pairs.
    """
    kept = _timed_rides(ride_lines, "bike_id").where(F.col("duration") > 0)
    kept = kept.groupBy("bike_id", "start", "duration").agg(F.count(F.lit(1)).alias("rides"))
    end = F.col("start") + F.col("duration")
    events = kept.select("*", F.inline(F.array(
        F.struct(F.col("start").alias("at"), F.col("rides").alias("starts"), F.lit(0).cast("bigint").alias("ends")),
        F.struct(end.alias("at"), F.lit(0).cast("bigint").alias("starts"), F.col("rides").alias("ends")),
    ))).withColumn("day", F.floor(F.col("at") / DAY))

    earlier_days = Window.partitionBy("bike_id").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    carried = events.groupBy("bike_id", "day").agg(F.sum("starts").alias("starts"), F.sum("ends").alias("ends"))
    carried = carried.select("bike_id", "day", *(F.coalesce(F.sum(c).over(earlier_days), F.lit(0)).alias(f"{c}_before") for c in ("starts", "ends")))
    today = Window.partitionBy("bike_id", "day").orderBy("at")
    ranked = events.select(
        "bike_id", "day", "start", "duration", "rides", (F.col("starts") > 0).alias("is_start"),
        F.coalesce(F.sum("starts").over(today.rangeBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("started"),
        F.sum("ends").over(today.rangeBetween(Window.unboundedPreceding, 0)).alias("ended"),
    ).join(carried, ["bike_id", "day"])
    # The start event knows how many had ended by then, the end event how many had started before.
    share = F.when(F.col("is_start"), -F.col("ended") - F.col("ends_before")).otherwise(F.col("started") + F.col("starts_before"))
    found = ranked.groupBy("bike_id", "start", "duration", "rides").agg((F.sum(share) - 1).alias("overlaps")).where("overlaps > 0")
    each = F.explode(F.sequence(F.lit(1).cast("bigint"), "rides"))
    return found.select("bike_id", clock_timestamp("start").alias("start_ts"), F.col("duration").alias("duration_s"), "overlaps", each.alias("_n")).drop("_n")


def station_stock_needs(ride_lines: DataFrame) -> DataFrame:
    """Per station and day, the bikes needed at its start to serve all rides, and the docks for all returns."""
    kept = _timed_rides(ride_lines, "start_station_id", "end_station_id").where(F.col("duration").between(60, DAY))
    changes = kept.select(F.inline(F.array(
        F.struct(F.col("start_station_id").alias("station_id"), F.col("start").alias("at"), F.lit(-1).alias("change")),
        F.struct(F.col("end_station_id").alias("station_id"), (F.col("start") + F.col("duration")).alias("at"), F.lit(1).alias("change")),
    )))
    days = _totals_within_day(changes, "station_id").groupBy("station_id", "_day").agg(F.min("level").alias("least"), F.max("level").alias("most"))
    needed = F.greatest(-F.col("least"), F.lit(0))
    return days.select(
        "station_id", F.date_from_unix_date(F.col("_day").cast("int")).alias("day"),
        needed.alias("bikes_needed"), (needed + F.greatest("most", F.lit(0))).alias("docks_needed"),
    )


def station_overnight_bikes(ride_lines: DataFrame, idle_days: int = 30) -> DataFrame:
    """Bikes at each station at the end of each day with rides, and those idle for ``idle_days`` or more.

    A bike stands where its latest ride ended, until its next one.  Only arrivals,
    departures and the day a bike becomes idle are followed; stations are filled in
    for the days between two changes.
    """
    kept = ride_lines.select(
        read_int("bike_id").alias("bike_id"), read_int("end_station_id").alias("station_id"),
        start_timestamp("start_time", local=True).alias("ts"), "src_file", "src_line",
    ).where("bike_id is not null and station_id is not null and ts is not null")
    last = kept.groupBy("bike_id", F.to_date("ts").alias("day")).agg(F.max(F.struct("ts", "src_file", "src_line", "station_id"))["station_id"].alias("station_id"))
    stays = last.withColumn("until", F.lead("day").over(Window.partitionBy("bike_id").orderBy("day")))
    idle = F.date_add("day", idle_days)
    idles = F.col("until").isNull() | (F.col("until") > idle)
    changes = stays.select("station_id", F.inline(F.array(
        F.struct("day", F.lit(1).alias("bikes"), F.lit(0).alias("idle_bikes")),
        F.struct(F.col("until").alias("day"), F.lit(-1).alias("bikes"), F.when(idles, -1).otherwise(0).alias("idle_bikes")),
        F.struct(F.when(idles, idle).alias("day"), F.lit(0).alias("bikes"), F.lit(1).alias("idle_bikes")),
    ))).where("day is not null").groupBy("station_id", "day").agg(F.sum("bikes").alias("bikes"), F.sum("idle_bikes").alias("idle_bikes"))

    # Days with rides are numbered, so that days without any between two changes cost nothing.
    ridden = last.select("day", F.lit(1).alias("ridden")).distinct()
    numbers = changes.select("day").distinct().join(ridden, "day", "left").withColumn("number", F.coalesce(F.sum("ridden").over(Window.orderBy("day")), F.lit(0)))
    # A change on a day without rides shows on the next day that has some.
    last_number = F.sum("ridden").over(Window.partitionBy()).alias("last_number")
    numbers = numbers.select("day", "ridden", (F.col("number") + F.col("ridden").isNull().cast("int")).alias("number"), last_number)
    at_station = Window.partitionBy("station_id").orderBy("day")
    levels = changes.join(numbers.drop("ridden"), "day").select(
        "station_id", "number", F.coalesce(F.lead("number").over(at_station) - 1, "last_number").alias("last_number"),
        F.sum("bikes").over(at_station).alias("bikes"), F.sum("idle_bikes").over(at_station).alias("idle_bikes"),
    ).where("bikes > 0 and number <= last_number")
    filled = levels.select("station_id", F.explode(F.sequence("number", "last_number")).alias("number"), "bikes", "idle_bikes")
    days = numbers.where("ridden = 1").select("day", "number")
    return filled.join(days, "number").select("station_id", "day", "bikes", "idle_bikes")


def station_outage_spans(trips_df: DataFrame, least_expected: float = 10) -> DataFrame:
    """Days in a row without any trip end at a station that would normally have seen ``least_expected``."""
    day = start_day("start_time").alias("day")
    ends = trips_df.select(day, F.explode(F.array(read_int("start_station_id"), read_int("end_station_id"))).alias("station_id"))
    days = ends.where("day is not null and station_id is not null").groupBy("station_id", "day").agg(F.count(F.lit(1)).alias("ends"))
    station = Window.partitionBy("station_id")
    span = F.datediff(F.max("day").over(station), F.min("day").over(station)) + 1
    gaps = days.select(
        "station_id", F.date_add(F.lag("day").over(station.orderBy("day")), 1).alias("first_day"), F.date_sub("day", 1).alias("last_day"),
        F.sum("ends").over(station).alias("ends"), span.alias("span"),
    ).where("first_day <= last_day")
    length = F.datediff("last_day", "first_day") + 1
    return gaps.select("station_id", "first_day", "last_day", length.alias("days"), (length * F.col("ends") / F.col("span")).alias("expected")).where(F.col("expected") >= least_expected)


# --- runners -----------------------------------------------------------------


def peak_rides_under_way_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return peak_rides_under_way(read_ride_lines(spark, tables_dir))


def bike_double_bookings_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return bike_double_bookings(read_ride_lines(spark, tables_dir))


def station_stock_needs_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return station_stock_needs(read_ride_lines(spark, tables_dir))


def station_overnight_bikes_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return station_overnight_bikes(read_ride_lines(spark, tables_dir))


def station_outage_spans_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return station_outage_spans(trips(read_ride_lines(spark, tables_dir), ("start_time", "start_station_id", "end_station_id")))
