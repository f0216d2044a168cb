"""Round trips of the sinks, per-file appends and resumable keyed loads."""

from __future__ import annotations

import os
import tempfile

import pytest
from spokeflow.plans.trips import keyed_trips, keyed_weather


def _new_dir() -> str:
    return tempfile.mkdtemp(prefix="spokeflow-sink-")


def _rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


def test_scale_settings_grow_with_input():
    from spokeflow.session import scale_settings

    small = scale_settings(10 * 1024 * 1024, cores=8)
    big = scale_settings(100 * 1024**4, cores=8000)
    assert small["spark.sql.shuffle.partitions"] == "16"
    assert int(big["spark.sql.shuffle.partitions"]) == 409600
    assert big["spark.sql.adaptive.skewJoin.enabled"] == "true"


def test_command_line_runs_a_report(spark, small_dir):
    from spokeflow.__main__ import main

    out = os.path.join(_new_dir(), "gender")
    assert main(["run", "gender_counts", "--tables", small_dir, "--out", out]) == 0
    assert spark.read.parquet(out).count() == 3
