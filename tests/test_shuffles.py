"""What the heavy reports read, hold and shuffle, as their plans show it."""

from __future__ import annotations

import pytest

from spokeflow.plans import quality, ridership, stations, stock, trips, warehouse
from spokeflow.sources.tables import read_ride_lines, read_weather_lines


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _shuffled(df) -> list[str]:
    """The rows that enter each shuffle: the output of the step below it, first to run last."""
    return _plan(df).split("Exchange hashpartitioning")[1:]


@pytest.fixture
def lines(spark, small_dir):
    return read_ride_lines(spark, small_dir)


def test_repeated_content_is_counted_by_hashes(lines):
    assert all("stop_time" not in keys.split("\n")[0] for keys in _shuffled(quality.duplicate_line_report(lines)))


def test_keyed_trips_are_not_sorted_before_the_shuffle(lines):
    assert "Sort" not in _shuffled(trips.keyed_trips(lines))[-1]


def test_station_catalog_reads_trips_once(lines):
    assert _plan(stations.station_catalog(trips.trips(lines))).count("FileScan") == 1


def test_kept_rides_shuffle_only_what_the_tables_need(lines):
    assert all("end_station_latitude" not in keys.split("\n")[0] for keys in _shuffled(warehouse.kept_rides(lines)))


def test_peak_of_rides_reads_them_once(lines):
    assert _plan(stock.peak_rides_under_way(lines)).count("FileScan") == 1


def test_daily_ridership_drops_copies_of_read_fields(spark, small_dir, lines):
    weather = trips.keyed_weather(read_weather_lines(spark, small_dir))
    shuffled = _shuffled(ridership.daily_ridership_weather(lines, weather))
    assert any("src_line" in keys for keys in shuffled)
    assert all("start_time" not in keys.split("\n")[0] for keys in shuffled)


def test_haul_plan_drops_copies_of_read_fields(lines):
    shuffled = [keys.split("\n")[0] for keys in _shuffled(stations.rebalancing_haul_plan(lines))]
    assert any("src_line" in keys for keys in shuffled)
    assert all("start_time" not in keys for keys in shuffled)
