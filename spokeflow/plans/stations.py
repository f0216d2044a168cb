"""Station and route reports: popularity, flows, launches, names and positions.

Trips are delivered lines counted once per ``(src_file, src_line)``.  Every
report aggregates per station, route or station-day first -- a partial
aggregate in each task, so the hub station's tenth of all trips is
collapsed before the shuffle -- and ranks, shares and self-joins then run
over those aggregates, whose size is bounded by the number of stations
(times months or days), not by trips.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from spokeflow.functions.derive import EARTH_RADIUS_KM, great_circle_km, month_start
from spokeflow.functions.parsing import (
    MARKER,
    norm_user_type,
    read_double,
    read_int,
    start_day,
    start_timestamp,
)
from spokeflow.operators.quantiles import exact_percentiles
from spokeflow.operators.transport import least_cost_moves
from spokeflow.plans.trips import trips
from spokeflow.session import materialize
from spokeflow.sources.stored import StoredTable
from spokeflow.sources.tables import read_ride_lines


def station_trip_counts(trips_df: DataFrame) -> DataFrame:
    """Trips per readable start station id."""
    return (
        trips_df.select(read_int("start_station_id").alias("station_id"))
        .where(F.col("station_id").isNotNull())
        .groupBy("station_id")
        .agg(F.count(F.lit(1)).alias("trips"))
    )


def busiest_start_stations(trips_df: DataFrame, top: int = 10) -> DataFrame:
    """The ``top`` start stations by trips (ties: smaller id), with their share of all trips."""
    counts = station_trip_counts(trips_df)
    total = F.sum("trips").over(Window.partitionBy())
    ranked = counts.select("station_id", "trips", (F.col("trips") / total).alias("share"))
    best = ranked.orderBy(F.desc("trips"), "station_id").limit(top)
    rank = F.row_number().over(Window.orderBy(F.desc("trips"), "station_id"))
    return best.select(rank.alias("rank"), "station_id", "trips", "share")


def top_routes_per_station(trips_df: DataFrame, top: int = 5) -> DataFrame:
    """For each start station, its ``top`` end stations by trips (ties: smaller id)."""
    routes = (
        trips_df.select(read_int("start_station_id").alias("s"), read_int("end_station_id").alias("e"))
        .where(F.col("s").isNotNull() & F.col("e").isNotNull())
        .groupBy("s", "e")
        .agg(F.count(F.lit(1)).alias("trips"))
    )
    rank = F.row_number().over(Window.partitionBy("s").orderBy(F.desc("trips"), "e"))
    return (
        routes.select("s", "e", "trips", rank.alias("rank"))
        .where(F.col("rank") <= top)
        .select(F.col("s").alias("start_station_id"), "rank", F.col("e").alias("end_station_id"), "trips")
    )


def _station_months(trips_df: DataFrame) -> DataFrame:
    return (
        trips_df.select(
            month_start(start_day("start_time")).alias("month"),
            read_int("start_station_id").alias("station_id"),
        )
        .where(F.col("month").isNotNull() & F.col("station_id").isNotNull())
        .groupBy("month", "station_id")
        .agg(F.count(F.lit(1)).alias("trips"))
    )


def hub_share_by_month(trips_df: DataFrame) -> DataFrame:
    """Share of each month's trips that start at the busiest station overall."""
    m = _station_months(trips_df)
    totals = m.groupBy("station_id").agg(F.sum("trips").alias("_total"))
    is_hub = F.row_number().over(Window.orderBy(F.desc("_total"), "station_id")) == 1
    hub = totals.select("station_id", is_hub.alias("_hub"))
    tagged = m.join(hub, "station_id")
    monthly = tagged.groupBy("month").agg(
        F.sum("trips").cast("bigint").alias("trips"),
        F.sum(F.when(F.col("_hub"), F.col("trips")).otherwise(0)).cast("bigint").alias("hub_trips"),
        F.max(F.when(F.col("_hub"), F.col("station_id"))).alias("_hub_id"),
    )
    hub_id = F.max("_hub_id").over(Window.partitionBy())
    return monthly.select(
        "month", hub_id.alias("hub_id"), "trips", "hub_trips", (F.col("hub_trips") / F.col("trips")).alias("share")
    )


def station_monthly_rank(trips_df: DataFrame) -> DataFrame:
    """Rank of each start station by trips within each month, and its change from the month before."""
    m = _station_months(trips_df)
    ranked = m.withColumn("rank", F.rank().over(Window.partitionBy("month").orderBy(F.desc("trips"))).cast("int"))
    prev = ranked.select(
        F.add_months("month", 1).alias("month"), "station_id", F.col("rank").alias("prev_rank")
    )
    j = ranked.join(prev, ["month", "station_id"], "left")
    return j.select(
        "month", "station_id", "trips", "rank", "prev_rank", (F.col("prev_rank") - F.col("rank")).alias("rank_change")
    )


def _ends(trips_df: DataFrame) -> DataFrame:
    """Both ends of each trip: one row per (trip, side) with the side's station id and start day."""
    day = start_day("start_time")
    starts = trips_df.select(read_int("start_station_id").alias("station_id"), day.alias("day"))
    ends = trips_df.select(read_int("end_station_id").alias("station_id"), day.alias("day"))
    return starts.unionByName(ends)


def station_launches(trips_df: DataFrame) -> DataFrame:
    """Stations first seen per month, and the trips started at them in that month."""
    ends = _ends(trips_df).where(F.col("station_id").isNotNull() & F.col("day").isNotNull())
    launch = ends.groupBy("station_id").agg(month_start(F.min("day")).alias("month"))
    per_month = launch.groupBy("month").agg(F.count(F.lit(1)).alias("stations"))
    m = _station_months(trips_df)
    first = m.join(launch, ["station_id", "month"]).groupBy("month").agg(
        F.sum("trips").cast("bigint").alias("first_month_trips")
    )
    return per_month.join(first, "month", "left").select(
        "month", "stations", F.coalesce("first_month_trips", F.lit(0)).cast("bigint").alias("first_month_trips")
    )


def station_daily_net_flow(trips_df: DataFrame) -> DataFrame:
    """Departures, arrivals and net flow per station and day."""
    day = start_day("start_time")
    dep = trips_df.select(read_int("start_station_id").alias("station_id"), day.alias("day"), F.lit(1).alias("d"), F.lit(0).alias("a"))
    arr = trips_df.select(read_int("end_station_id").alias("station_id"), day.alias("day"), F.lit(0).alias("d"), F.lit(1).alias("a"))
    flows = dep.unionByName(arr).where(F.col("station_id").isNotNull() & F.col("day").isNotNull())
    agg = flows.groupBy("station_id", "day").agg(
        F.sum("d").cast("bigint").alias("departures"), F.sum("a").cast("bigint").alias("arrivals")
    )
    return agg.select("station_id", "day", "departures", "arrivals", (F.col("arrivals") - F.col("departures")).alias("net"))


def hourly_departures_by_station(trips_df: DataFrame) -> DataFrame:
    """Average departures per hour of day per start station, weekdays and weekends apart.

    The average is over all days with any trip, also those whose trips lack a station id.
    """
    t = trips_df.select(start_timestamp("start_time").alias("ts"), read_int("start_station_id").alias("station_id"))
    t = t.where(F.col("ts").isNotNull())
    kind = F.when(F.dayofweek("ts").isin(1, 7), "weekend").otherwise("weekday")
    t = t.select("station_id", kind.alias("day_kind"), F.hour("ts").alias("hour"), F.to_date("ts").alias("day"))
    days = t.groupBy("day_kind").agg(F.count_distinct("day").alias("days"))
    dep = t.where(F.col("station_id").isNotNull()).groupBy("station_id", "day_kind", "hour").agg(F.count(F.lit(1)).alias("departures"))
    # ``days`` has one row per day kind (two rows), so broadcasting it is safe.
    j = dep.join(F.broadcast(days), "day_kind")
    return j.select(
        "station_id", "day_kind", "hour", "departures", "days", (F.col("departures") / F.col("days")).alias("avg_per_day")
    )


def round_trip_share(trips_df: DataFrame) -> DataFrame:
    """Share of trips per start station and user type that end where they began."""
    t = trips_df.select(
        read_int("start_station_id").alias("s"), read_int("end_station_id").alias("e"), norm_user_type("user_type").alias("user_type")
    ).where(F.col("s").isNotNull() & F.col("e").isNotNull())
    agg = t.groupBy(F.col("s").alias("start_station_id"), "user_type").agg(
        F.count(F.lit(1)).alias("trips"), F.sum((F.col("s") == F.col("e")).cast("long")).alias("round_trips")
    )
    return agg.select("start_station_id", "user_type", "trips", "round_trips", (F.col("round_trips") / F.col("trips")).alias("share"))


def commute_pairs(trips_df: DataFrame, morning=(6, 9), evening=(16, 19)) -> DataFrame:
    """Station pairs with morning flow one way and evening flow back, scored by commuting carried."""
    t = trips_df.select(
        start_timestamp("start_time").alias("ts"), read_int("start_station_id").alias("s"), read_int("end_station_id").alias("e")
    ).where(F.col("ts").isNotNull() & F.col("s").isNotNull() & F.col("e").isNotNull() & (F.col("s") != F.col("e")))
    t = t.where(F.dayofweek("ts").between(2, 6))
    h = F.hour("ts")
    am = h.between(*morning)
    pm = h.between(*evening)
    t = t.where(am | pm).select(
        F.least("s", "e").alias("station_a"),
        F.greatest("s", "e").alias("station_b"),
        (F.col("s") < F.col("e")).alias("forward"),
        am.alias("am"),
    )
    fwd, am_c = F.col("forward"), F.col("am")

    def cnt(cond):
        return F.sum(cond.cast("long")).cast("bigint")

    agg = t.groupBy("station_a", "station_b").agg(
        cnt(am_c & fwd).alias("am_ab"),
        cnt(~am_c & ~fwd).alias("pm_ba"),
        cnt(am_c & ~fwd).alias("am_ba"),
        cnt(~am_c & fwd).alias("pm_ab"),
    )
    return agg.withColumn(
        "commute_score", F.least("am_ab", "pm_ba") + F.least("am_ba", "pm_ab")
    )


def clean_name(c: str):
    t = F.trim(F.col(c))
    return F.when((t != "") & (t != MARKER), t)


def is_place() -> Column:
    """``lat`` and ``lon`` are known and not 0,0."""
    return F.col("lat").isNotNull() & F.col("lon").isNotNull() & ~((F.col("lat") == 0) & (F.col("lon") == 0))


def usual_places(ends: DataFrame) -> DataFrame:
    """The most frequent position of each station, other than 0,0 (ties: smaller latitude, then longitude)."""
    pos = (
        ends.where(is_place())
        .groupBy("station_id", "lat", "lon")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    best = pos.groupBy("station_id").agg(F.max(F.struct("n", (-F.col("lat")).alias("nlat"), (-F.col("lon")).alias("nlon"))).alias("b"))
    return best.select("station_id", (-F.col("b.nlat")).alias("latitude"), (-F.col("b.nlon")).alias("longitude"))


def station_catalog(trips_df: DataFrame) -> DataFrame:
    """A station dimension from trip ends: current name, usual position, first and last day.

    The trips are read once.  Ends are first counted per station, day, file, name and position;
    all else is found in those counts.
    """

    def end(prefix):
        return F.struct(
            read_int(f"{prefix}_station_id").alias("station_id"),
            clean_name(f"{prefix}_station_name").alias("name"),
            read_double(f"{prefix}_station_latitude").alias("lat"),
            read_double(f"{prefix}_station_longitude").alias("lon"),
        )

    ends = trips_df.select(start_day("start_time").alias("day"), "src_file", "src_line", F.inline(F.array(end("start"), end("end"))))
    counts = ends.where(F.col("station_id").isNotNull() & F.col("day").isNotNull()).groupBy(
        "station_id", "day", "src_file", "name", "lat", "lon"
    ).agg(F.count(F.lit(1)).alias("n"), F.max("src_line").alias("src_line"))
    latest_name = F.max(F.when(F.col("name").isNotNull(), F.struct("day", "src_file", "src_line", "name")))
    places = counts.groupBy("station_id", "lat", "lon").agg(
        latest_name.alias("latest"), F.min("day").alias("first_day"), F.max("day").alias("last_day"), F.sum("n").alias("n")
    )
    return places.groupBy("station_id").agg(
        F.max("latest")["name"].alias("current_name"),
        F.max(F.when(is_place(), F.struct("n", (-F.col("lat")).alias("lat"), (-F.col("lon")).alias("lon")))).alias("best"),
        F.min("first_day").alias("first_day"),
        F.max("last_day").alias("last_day"),
        F.sum("n").alias("ends"),
    ).select(
        "station_id", "current_name", (-F.col("best.lat")).alias("latitude"), (-F.col("best.lon")).alias("longitude"), "first_day", "last_day", "ends"
    )


def station_name_history(ride_lines: DataFrame) -> DataFrame:
    """Every trimmed name each station id was reported under, with first and last day."""
    day = start_day("start_time")

    def side(prefix):
        return ride_lines.select(
            read_int(f"{prefix}_station_id").alias("station_id"),
            clean_name(f"{prefix}_station_name").alias("station_name"),
            day.alias("day"),
        )

    ends = side("start").unionByName(side("end")).where(F.col("station_id").isNotNull() & F.col("station_name").isNotNull())
    agg = ends.groupBy("station_id", "station_name").agg(
        F.count(F.lit(1)).alias("lines"), F.min("day").alias("first_day"), F.max("day").alias("last_day")
    )
    names = F.count(F.lit(1)).over(Window.partitionBy("station_id"))
    return agg.select("station_id", "station_name", "lines", "first_day", "last_day", names.alias("names_for_id"))


def station_coordinate_conflicts(ride_lines: DataFrame) -> DataFrame:
    """Stations reported at more than one position, or at the 0,0 placeholder."""

    def side(prefix):
        return ride_lines.select(
            read_int(f"{prefix}_station_id").alias("station_id"),
            read_double(f"{prefix}_station_latitude").alias("lat"),
            read_double(f"{prefix}_station_longitude").alias("lon"),
        )

    ends = side("start").unionByName(side("end")).dropna()
    pairs = ends.groupBy("station_id", "lat", "lon").agg(F.count(F.lit(1)).alias("n"))
    zero = (F.col("lat") == 0) & (F.col("lon") == 0)
    agg = pairs.groupBy("station_id").agg(
        F.count(F.lit(1)).alias("positions"),
        F.sum(F.when(zero, F.col("n")).otherwise(0)).cast("bigint").alias("zero_lines"),
        (F.max(F.when(~zero, F.col("lat"))) - F.min(F.when(~zero, F.col("lat")))).alias("lat_spread"),
        (F.max(F.when(~zero, F.col("lon"))) - F.min(F.when(~zero, F.col("lon")))).alias("lon_spread"),
    )
    return agg.where((F.col("positions") > 1) | (F.col("zero_lines") > 0))


def route_distance_speed(trips_df: DataFrame) -> DataFrame:
    """Per directed station pair: straight-line distance and lower-median riding speed."""
    t = trips_df.select(
        "src_file",
        "src_line",
        read_int("start_station_id").alias("s"),
        read_int("end_station_id").alias("e"),
        read_double("start_station_latitude").alias("lat1"),
        read_double("start_station_longitude").alias("lon1"),
        read_double("end_station_latitude").alias("lat2"),
        read_double("end_station_longitude").alias("lon2"),
        read_int("trip_duration").alias("d"),
    )
    coords_ok = F.lit(True)
    for c in ("lat1", "lon1", "lat2", "lon2"):
        coords_ok = coords_ok & F.col(c).isNotNull() & (F.col(c) != 0)
    t = t.where(
        F.col("s").isNotNull() & F.col("e").isNotNull() & (F.col("s") != F.col("e")) & coords_ok & F.col("d").between(60, 86400)
    )
    t = t.withColumn("km", great_circle_km("lat1", "lon1", "lat2", "lon2"))
    t = t.withColumn("kmh", F.col("km") / (F.col("d") / 3600.0))
    pair = t.groupBy("s", "e").agg(
        F.count(F.lit(1)).alias("trips"),
        F.min(F.struct("src_file", "src_line", "km"))["km"].alias("distance_km"),
    )
    med = exact_percentiles(t, ["s", "e"], "kmh", {"median_kmh": 50})
    return pair.join(med, ["s", "e"]).select(
        F.col("s").alias("start_station_id"), F.col("e").alias("end_station_id"), "trips", "distance_km", "median_kmh"
    )


def station_rebalancing_needs(trips_df: DataFrame) -> DataFrame:
    """Mean departures, arrivals and net outflow per station, weekday and hour.

    A trip departs its start station in the hour of its start time and
    arrives at its end station in the hour of its stop time (both read as
    timestamps).  Means are per occurrence of that weekday in the span of
    start days, so a station's typical hour-of-week flow shows where bikes
    pile up and where they run out -- what a rebalancing crew plans against.
    Weekday is 1 (Sunday) to 7 (Saturday).
    """
    start = start_timestamp("start_time")
    stop = start_timestamp("stop_time")
    t = trips_df.select(
        start.alias("a"), stop.alias("b"),
        read_int("start_station_id").alias("s"), read_int("end_station_id").alias("e"),
    )
    dep = t.where(F.col("a").isNotNull() & F.col("s").isNotNull()).select(
        F.col("s").alias("station_id"), F.dayofweek("a").alias("weekday"), F.hour("a").alias("hour"),
        F.lit(1).alias("d"), F.lit(0).alias("r"),
    )
    arr = t.where(F.col("b").isNotNull() & F.col("e").isNotNull()).select(
        F.col("e").alias("station_id"), F.dayofweek("b").alias("weekday"), F.hour("b").alias("hour"),
        F.lit(0).alias("d"), F.lit(1).alias("r"),
    )
    flows = dep.unionByName(arr).groupBy("station_id", "weekday", "hour").agg(
        F.sum("d").cast("bigint").alias("departures"), F.sum("r").cast("bigint").alias("arrivals")
    )
    days = t.select(F.to_date("a").alias("day")).where(F.col("day").isNotNull())
    span = days.agg(F.min("day").alias("lo"), F.max("day").alias("hi")).where(F.col("lo").isNotNull())
    weeks = (
        span.select(F.explode(F.sequence("lo", "hi")).alias("day"))
        .groupBy(F.dayofweek("day").alias("weekday"))
        .agg(F.count(F.lit(1)).alias("occurrences"))
    )
    # Rides of a span under a week may end on a weekday after it, which then occurs once.
    j = flows.join(weeks, "weekday", "left")
    n = F.coalesce("occurrences", F.lit(1))
    return j.select(
        "station_id",
        "weekday",
        "hour",
        (F.col("departures") / n).alias("avg_departures"),
        (F.col("arrivals") / n).alias("avg_arrivals"),
        ((F.col("departures") - F.col("arrivals")) / n).alias("avg_net_outflow"),
    )


def rebalancing_haul_plan(lines: DataFrame) -> DataFrame:
    """Bikes to carry from station to station so that weekday mornings leave no station with more or fewer.

    Trips that start from Monday to Friday before noon count, if both stations have a position.
    Surpluses are summed on the cluster; the plan, which has the least possible sum of bikes times
    kilometres, is then made in one task from one row per station.
    """
    ts = start_timestamp("start_time", local=True)
    ends = {"station_id": ("id", read_int), "lat": ("latitude", read_double), "lon": ("longitude", read_double)}
    fields = {f"{p}_{n}": read(f"{p}_station_{c}") for p in ("start", "end") for n, (c, read) in ends.items()}
    t = trips(lines, (), morning=F.dayofweek(ts).between(2, 6) & (F.hour(ts) < 12), **fields).select(
        "morning", *(F.struct(*(F.col(f"{p}_{n}").alias(n) for n in ends)).alias(p) for p in ("start", "end"))
    )
    places = materialize(usual_places(t.select(F.inline(F.array("start", "end"))).where("station_id is not null")))
    routes = t.where("morning").groupBy(F.col("start.station_id").alias("a"), F.col("end.station_id").alias("b")).agg(F.count(F.lit(1)).alias("n"))
    for end in ("a", "b"):
        routes = routes.join(places.select(F.col("station_id").alias(end)), end, "left_semi")
    changes = routes.select(F.inline(F.array(F.struct(F.col("a").alias("station_id"), (-F.col("n")).alias("n")), F.struct(F.col("b").alias("station_id"), "n"))))
    surplus = changes.groupBy("station_id").agg(F.sum("n").alias("surplus")).where("surplus <> 0").join(places, "station_id")

    def plan(stations: pd.DataFrame) -> pd.DataFrame:
        stations = stations.sort_values("station_id")
        over, under = stations[stations.surplus > 0], stations[stations.surplus < 0]
        (lat1, lon1), (lat2, lon2) = (np.radians(s[["latitude", "longitude"]].to_numpy().T) for s in (over, under))
        half = np.sin((lat2 - lat1[:, None]) / 2) ** 2 + np.cos(lat1)[:, None] * np.cos(lat2) * np.sin((lon2 - lon1[:, None]) / 2) ** 2
        km = 2 * EARTH_RADIUS_KM * np.arcsin(np.sqrt(np.minimum(half, 1)))
        bikes = least_cost_moves(over.surplus.to_numpy(), -under.surplus.to_numpy(), km)
        a, b = np.nonzero(bikes)
        return pd.DataFrame({"from_station": over.station_id.to_numpy()[a], "to_station": under.station_id.to_numpy()[b], "bikes": bikes[a, b], "km": km[a, b]})

    return surplus.groupBy().applyInPandas(plan, "from_station int, to_station int, bikes bigint, km double")


# --- runners -----------------------------------------------------------------


def _trips(spark: SparkSession, tables_dir: str, *columns: str) -> DataFrame:
    return trips(read_ride_lines(spark, tables_dir), columns)


def busiest_start_stations_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return busiest_start_stations(_trips(spark, tables_dir, "start_station_id"))


def top_routes_per_station_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return top_routes_per_station(_trips(spark, tables_dir, "start_station_id", "end_station_id"))


def hub_share_by_month_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return hub_share_by_month(_trips(spark, tables_dir, "start_time", "start_station_id"))


def station_monthly_rank_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return station_monthly_rank(_trips(spark, tables_dir, "start_time", "start_station_id"))


def station_launches_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return station_launches(_trips(spark, tables_dir, "start_time", "start_station_id", "end_station_id"))


def station_daily_net_flow_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return station_daily_net_flow(_trips(spark, tables_dir, "start_time", "start_station_id", "end_station_id"))


def hourly_departures_by_station_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return hourly_departures_by_station(_trips(spark, tables_dir, "start_time", "start_station_id"))


def round_trip_share_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return round_trip_share(_trips(spark, tables_dir, "start_station_id", "end_station_id", "user_type"))


def commute_pairs_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return commute_pairs(_trips(spark, tables_dir, "start_time", "start_station_id", "end_station_id"))


def station_catalog_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Replace the station table and return it as stored."""
    cols = [f"{p}_station_{c}" for p in ("start", "end") for c in ("id", "name", "latitude", "longitude")]
    catalog = station_catalog(_trips(spark, tables_dir, "start_time", *cols))
    return StoredTable(spark, "station_catalog").replace(catalog)


def station_name_history_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return station_name_history(read_ride_lines(spark, tables_dir))


def station_coordinate_conflicts_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return station_coordinate_conflicts(read_ride_lines(spark, tables_dir))


def route_distance_speed_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    cols = [f"{p}_station_{c}" for p in ("start", "end") for c in ("id", "latitude", "longitude")]
    return route_distance_speed(_trips(spark, tables_dir, "trip_duration", *cols))


def rebalancing_haul_plan_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rebalancing_haul_plan(read_ride_lines(spark, tables_dir))


def station_rebalancing_needs_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    cols = ("start_time", "stop_time", "start_station_id", "end_station_id")
    return station_rebalancing_needs(_trips(spark, tables_dir, *cols))
