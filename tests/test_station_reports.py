"""Station reports on a few made-up trips with rows worked out by hand."""

from __future__ import annotations

from spokeflow.plans import stations, usage


def test_hourly_averages_count_days_without_a_station_id(spark):
    trips = spark.createDataFrame(
        [("2015-03-02 08:10:00", "7"), ("2015-03-02 08:20:00", "7"), ("2015-03-03 09:00:00", ""), (None, "7")],
        "start_time string, start_station_id string",
    )
    got = [tuple(r) for r in stations.hourly_departures_by_station(trips).collect()]
    assert got == [(7, "weekday", 8, 2, 2, 1.0)]


def test_rides_that_end_after_the_last_start_day_stay(spark):
    trips = spark.createDataFrame(
        [("2015-03-02 23:50:00", "2015-03-03 00:10:00", "7", "8")],
        "start_time string, stop_time string, start_station_id string, end_station_id string",
    )
    got = sorted(tuple(r) for r in stations.station_rebalancing_needs(trips).collect())
    assert got == [(7, 2, 23, 1.0, 0.0, 1.0), (8, 3, 0, 0.0, 1.0, -1.0)]


def test_renamed_stations_share_a_route(spark):
    lines = spark.createDataFrame(
        [("1", "B", "2", "x"), ("1", "A", "2", "\\N"), ("1", "A", "2", "y"), ("1", None, "2", "x")],
        "start_station_id string, start_station_name string, end_station_id string, end_station_name string",
    )
    assert [tuple(r) for r in usage.route_frequency(lines).collect()] == [(1, "A", 2, "x", 3)]
