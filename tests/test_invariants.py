"""Cross-report invariants, plan shapes and independence from partitioning."""

from __future__ import annotations

import pytest
from spokeflow.plans.trips import keyed_trips, keyed_weather
from spokeflow.sources.tables import read_ride_lines, read_weather_lines


@pytest.fixture(scope="module")
def keyed_inputs(spark, mid_dir):
    return keyed_trips(read_ride_lines(spark, mid_dir)), keyed_weather(read_weather_lines(spark, mid_dir))


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_keyed_table_is_unique_on_its_key(keyed_inputs):
    kt, _ = keyed_inputs
    assert kt.groupBy("row_key").count().where("count > 1").count() == 0
    assert kt.count() == kt.select("start_date", "bike_id").distinct().count()


def test_scan_reads_only_used_columns(spark, mid_dir):
    from spokeflow.plans.usage import gender_counts

    plan = _plan(gender_counts(read_ride_lines(spark, mid_dir)))
    assert "ReadSchema: struct<gender:string>" in plan


def test_keyed_winner_does_not_depend_on_partitioning(spark, mid_dir):
    lines = read_ride_lines(spark, mid_dir)
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "3")
        a = sorted(tuple(r) for r in keyed_trips(lines.repartition(5)).collect())
        spark.conf.set("spark.sql.shuffle.partitions", "17")
        b = sorted(tuple(r) for r in keyed_trips(lines.repartition(11)).collect())
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert a == b
