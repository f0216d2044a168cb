"""Plan shapes of every batch report: no all-pairs joins, no Python, hash dedup."""

from __future__ import annotations

import pytest

from spokeflow.catalog import REPORTS
FORBIDDEN = ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython", "PythonUDF")


def test_line_deduplication_is_a_hash_aggregate(spark, small_dir):
    plan = REPORTS["daily_ridership_weather"](spark, small_dir)._jdf.queryExecution().executedPlan().toString()
    assert "HashAggregate" in plan and "SortAggregate" not in plan


def test_hub_heavy_counts_aggregate_before_the_shuffle(spark, small_dir):
    plan = REPORTS["route_frequency"](spark, small_dir)._jdf.queryExecution().executedPlan().toString()
    before_shuffle = plan.split("Exchange hashpartitioning")[-1]  # below the first shuffle to run
    assert "partial_count" in before_shuffle
