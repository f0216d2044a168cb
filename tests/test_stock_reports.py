"""Stock, overlap, outage and hauling reports on made-up rides, with answers worked out by hand or by brute force."""

from __future__ import annotations

import datetime as dt
from itertools import permutations

import numpy as np

from spokeflow.catalog import REPORTS
from spokeflow.operators.transport import least_cost_moves
from spokeflow.plans import stock
from spokeflow.plans.stations import rebalancing_haul_plan
from spokeflow.plans.trips import keyed_trips, keyed_weather
from spokeflow.schemas import TRIP_FIELDS

DEFAULT = dict.fromkeys(TRIP_FIELDS, "1") | {"trip_duration": "600", "start_time": "2015-01-05 08:00:00"}


def lines(spark, *changed):
    """Ride lines with the given fields; the others are the same for all."""
    rows = [("f.csv", n, dt.datetime(2015, 6, 1), *(DEFAULT | c).values()) for n, c in enumerate(changed)]
    return spark.createDataFrame(rows, "src_file string, src_line long, loaded_at timestamp, " + ", ".join(f"{f} string" for f in TRIP_FIELDS))


def ride(start, duration=600, bike=1, a=1, b=1):
    return {"start_time": start, "trip_duration": str(duration), "bike_id": str(bike), "start_station_id": str(a), "end_station_id": str(b)}


def rows(df, *order):
    return [tuple(str(v) if isinstance(v, dt.date) else v for v in r) for r in df.orderBy(*order or df.columns).collect()]


def test_peak_counts_rides_over_midnight_and_not_touching_ends(spark):
    found = stock.peak_rides_under_way(lines(
        spark, ride("2015-01-05 23:00:00", 7200, 1), ride("2015-01-05 23:30", 1800, 2), ride("1/5/2015 23:59:59.5", 61, 3),
        ride("2015-01-06 00:30:00", 60, 4), ride("2015-01-06 00:31:00", 60, 5), ride("2015-01-08 00:00:00", 86400, 6), ride("2015-01-09 00:00:00", 60, 7), ride("2015-01-10 05:00:00", 59, 8),
    ))
    assert rows(found) == [
        ("2015-01-05", 3, "2015-01-05 23:59:59"), ("2015-01-06", 2, "2015-01-06 00:00:00"), ("2015-01-08", 1, "2015-01-08 00:00:00"), ("2015-01-09", 1, "2015-01-09 00:00:00"),
    ]


def test_overlaps_of_a_busy_bike_and_of_a_ride_over_months(spark):
    r = np.random.default_rng(1)
    rides = [(int(s), int(d)) for s, d in zip(r.integers(0, 40 * 86400, 2000), r.integers(1, 4000, 2000))] + [(0, 100 * 86400), (5, 5), (10, 5), (10, 5)]
    first = dt.datetime(2015, 1, 1)
    made = [ride(str(first + dt.timedelta(seconds=s)), d) | {"gender": str(n)} for n, (s, d) in enumerate(rides)]
    starts, ends = np.array(rides).T[0], np.array(rides).sum(1)
    overlaps = ((starts[:, None] < ends) & (starts < ends[:, None])).sum(1) - 1
    expected = sorted((1, str(first + dt.timedelta(seconds=s)), d, int(n)) for (s, d), n in zip(rides, overlaps) if n)
    assert rows(stock.bike_double_bookings(lines(spark, *made, made[0], ride("2015-01-01 00:00:00", 9, 2)))) == expected


def test_bikes_idle_for_29_and_30_days(spark):
    found = stock.station_overnight_bikes(lines(
        spark, ride("2015-01-01 08:00:00", bike=1, b=7), ride("2015-01-01 09:00:00", bike=2, b=7), ride("2015-01-01 07:00:00", bike=2, b=8),
        ride("2015-01-30 09:00:00", bike=3, b=9), ride("2015-02-02 09:00:00", bike=3, b=9), ride("2015-02-03 09:00:00", bike=1, b=9),
    ))
    assert rows(found) == [
        (7, "2015-01-01", 2, 0), (7, "2015-01-30", 2, 0), (7, "2015-02-02", 2, 2), (7, "2015-02-03", 1, 1), (9, "2015-01-30", 1, 0), (9, "2015-02-02", 1, 0), (9, "2015-02-03", 2, 0),
    ]
    found = stock.station_overnight_bikes(lines(spark, ride("2015-01-01 08:00:00", bike=1, b=7), *(ride(f"2015-01-{d} 08:00:00", bike=2, b=8) for d in (30, 31))))
    assert rows(found.where("station_id = 7")) == [(7, "2015-01-01", 1, 0), (7, "2015-01-30", 1, 0), (7, "2015-01-31", 1, 1)]


def test_only_gaps_between_trip_ends_are_outages(spark):
    made = [ride(f"2015-01-{d:02d} 08:00:00", a=1, b=2 if d > 9 else 1) for d in (*range(3, 10), *range(15, 20)) for _ in range(10)]
    found = stock.station_outage_spans(lines(spark, *made))
    assert rows(found) == [(1, "2015-01-10", "2015-01-14", 5, 5 * 190 / 17)]


def test_stock_needs(spark):
    found = stock.station_stock_needs(lines(spark, ride("2015-01-05 08:00:00", 600, a=1, b=2), ride("2015-01-05 08:10:00", 600, a=2, b=1), ride("2015-01-05 08:20:00", 600, a=1, b=1), ride("2015-01-05 23:59:00", 600, a=1, b=2)))
    assert rows(found) == [(1, "2015-01-05", 1, 1), (2, "2015-01-05", 0, 0), (2, "2015-01-06", 0, 1)]


def test_moves_cost_the_least_possible():
    r = np.random.default_rng(2)
    for n, m in ((1, 1), (1, 3), (3, 2), (4, 4)) * 10:
        units = r.integers(max(n, m), 8)
        supply, demand = (np.bincount(np.r_[np.arange(k), r.integers(0, k, units - k)], minlength=k) for k in (n, m))
        cost = r.random((n, m)).round(1)
        moved = least_cost_moves(supply, demand, cost)
        assert (moved >= 0).all() and (moved.sum(1) == supply).all() and (moved.sum(0) == demand).all()
        a, b = np.repeat(np.arange(n), supply), np.repeat(np.arange(m), demand)
        assert np.isclose((moved * cost).sum(), min(cost[a, list(p)].sum() for p in set(permutations(b.tolist()))))


def test_haul_plan_clears_every_surplus(spark, odd_dir):
    place = {"start_station_latitude": "40.7", "start_station_longitude": "-74.0", "end_station_latitude": "40.8", "end_station_longitude": "-74.0"}
    made = [ride("2015-01-05 08:00:00", a=1, b=2) | place] * 3 + [ride("2015-01-05 12:00:00", a=1, b=2) | place, ride("2015-01-04 08:00:00", a=1, b=2) | place, ride("2015-01-05 08:00:00", a=1, b=3) | place | {"end_station_latitude": "0.0", "end_station_longitude": "0"}]
    found, = rebalancing_haul_plan(lines(spark, *made)).collect()
    assert found[:3] == (2, 1, 3) and abs(found.km - 6371 * np.radians(0.1)) < 1e-6
    assert rebalancing_haul_plan(lines(spark, made[3])).collect() == []
    plan = REPORTS["rebalancing_haul_plan"](spark, odd_dir).collect()
    assert plan and not {r.from_station for r in plan} & {r.to_station for r in plan} and all(r.bikes > 0 for r in plan)
