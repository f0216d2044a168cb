"""Text readers: dates, timestamps, numbers, markers and derived ages."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from spokeflow.functions import (
    calendar_age,
    elapsed_age,
    is_present,
    marker_to_null,
    read_int,
    read_year,
    start_day,
    start_timestamp,
)
from spokeflow.plans.quality import birth_year_class, start_time_layout


def _one(spark, expr, values, type_="string"):
    df = spark.createDataFrame([(v,) for v in values], f"v {type_}")
    return [r[0] for r in df.select(expr(F.col("v"))).collect()]


def test_start_day_layouts_and_bad_dates(spark):
    values = [
        "2014-09-01 08:00:00",
        "9/1/2014 09:00:00",
        "09/01/2014 10:00:00",
        "9/2/2014 7:05",
        "2016-10-12 07:54:05.0229",
        "2/30/2015 10:00:00",
        "2015-02-29 10:00",
        "20150902 15:00:00",
        "9/1/14 9:00",
        "12015-01-01 00:00:00",
        "",
        None,
    ]
    got = _one(spark, start_day, values)
    d = dt.date
    assert got == [
        d(2014, 9, 1), d(2014, 9, 1), d(2014, 9, 1), d(2014, 9, 2), d(2016, 10, 12),
        None, None, None, None, None, None, None,
    ]


def test_start_timestamp_reads_clock_and_fraction(spark):
    values = [
        "2014-09-01 08:00:00",
        "9/2/2014 7:05",
        "2016-10-12 07:54:05.0229",
        "3/23/2015 24:10",
        "3/23/2015 8:61",
        "2/30/2015 10:00:00",
        "2015-03-01",
        "garbage",
    ]
    got = _one(spark, lambda c: start_timestamp(c, local=True), values)
    assert got[:3] == [
        dt.datetime(2014, 9, 1, 8, 0),
        dt.datetime(2014, 9, 2, 7, 5),
        dt.datetime(2016, 10, 12, 7, 54, 5, 22900),
    ]
    assert got[3:] == [None] * 5


def test_numbers_and_markers(spark):
    values = ["12", " 7 ", "1985.0", "\\N", "", "abc", None]
    assert _one(spark, read_int, values) == [12, 7, None, None, None, None, None]
    assert _one(spark, read_year, values) == [12, 7, 1985, None, None, None, None]
    assert _one(spark, marker_to_null, values) == ["12", " 7 ", "1985.0", None, "", "abc", None]
    assert _one(spark, is_present, values) == [True, True, True, True, False, True, False]


def test_year_bounds(spark):
    got = _one(spark, lambda c: read_year(c, 1, 9999), ["0", ".0", "1899", "10000", "2001"])
    assert got == [None, None, 1899, None, 2001]


def test_two_age_definitions_differ_in_late_december(spark):
    df = spark.createDataFrame([(dt.date(2014, 12, 23), 1980), (dt.date(2014, 9, 1), 1980)], "d date, y int")
    rows = df.select(calendar_age("d", "y"), elapsed_age("d", "y")).collect()
    assert [tuple(r) for r in rows] == [(34, 35), (34, 34)]


def test_layout_and_birth_year_classes(spark):
    layouts = _one(
        spark,
        start_time_layout,
        ["2014-09-01 08:00:00", "2016-10-12 07:54:05.0229", "9/1/2014 09:00:00", "9/2/2014 7:05", "", None, "20150902 15:00:00"],
    )
    assert layouts == ["iso", "iso_fraction", "us_seconds", "us_minutes", "missing", "missing", "other"]
    classes = _one(spark, birth_year_class, [None, " ", "\\N", "1985.0", "1899", "1985", "19x5", ".0"])
    assert classes == ["absent", "blank", "marker", "decimal", "implausible", "year", "other", "decimal"]
