"""Table operators on small made-up rows, including odd ones."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

from pyspark.sql import functions as F
from spokeflow.operators.cleaning import (
    keep_complete_rows,
    keep_dated_rows,
    keep_full_timestamps,
    latest_per_key,
    require_not_null,
)
from spokeflow.operators.joins import broadcast_if_small, join_weather
from spokeflow.operators.quantiles import exact_percentiles

D = dt.date


def test_filters(spark):
    df = spark.createDataFrame(
        [("2014-09-01 08:00:00", "a", "1"), ("9/2/2014 7:05", "", "2"), (None, "c", None), ("9/1/2014 09:00:00", "\\N", "3")],
        "t string, name string, g string",
    )
    assert require_not_null(df, ["t", "g"]).count() == 3
    assert keep_full_timestamps(df, "t").count() == 2
    assert [r.g for r in keep_complete_rows(df, ["t", "name", "g"]).collect()] == ["1", "3"]
    dated = df.withColumn("d", F.when(F.col("g") == "1", F.lit(D(2014, 9, 1))))
    assert keep_dated_rows(dated, "d").count() == 1


def test_latest_per_key_is_deterministic(spark):
    rows = [("k", 1, "a"), ("k", 3, "c"), ("k", 2, "b"), ("j", 1, "x")]
    for parts in (1, 3):
        df = spark.createDataFrame(rows, "key string, seq int, v string").repartition(parts)
        got = {r.key: r.v for r in latest_per_key(df, ["key"], ["seq"]).collect()}
        assert got == {"k": "c", "j": "x"}


def test_join_weather_modes_and_broadcast_fallback(spark):
    days = spark.createDataFrame([(D(2014, 9, 1),), (D(2014, 9, 3),)], "start_date date")
    weather = spark.createDataFrame([(D(2014, 9, 1), 0.5)], "weather_date date, prcp double")
    assert join_weather(days, weather).count() == 1
    assert join_weather(days, weather, how="left").count() == 2
    _, small = broadcast_if_small(weather, max_rows=10)
    _, big = broadcast_if_small(weather, max_rows=0)
    assert small and not big
    plan = join_weather(days, weather, strategy="broadcast", max_broadcast_rows=0)._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" not in plan


def test_exact_percentiles_smallest_value_reaching_each_fraction(spark):
    df = spark.createDataFrame([("a", v) for v in [5, 1, 3, 2, 4, 4]] + [("b", 7)], "g string, v int")
    got = {r.g: tuple(r)[1:] for r in exact_percentiles(df, ["g"], "v", {"p50": 50, "p90": 90}, count_name="n").collect()}
    assert got == {"a": (3, 5, 6), "b": (7, 7, 1)}
