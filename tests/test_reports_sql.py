"""Every report with a SQL statement of its result, compared with DuckDB.

The SQL beside each report computes the same rows from the raw tables with
an independent engine.  Runs over the odd-rows tables (nulls, repeated rows
and keys) and the smallest scale.
"""

from __future__ import annotations

import os

import pytest

from spokeflow.catalog import REPORTS
from spokeflow.plans import reference_sql, reference_sql_names
from tests.compare import assert_same_rows, duck

NAMES = reference_sql_names()


def test_every_statement_belongs_to_a_report():
    assert set(NAMES) <= set(REPORTS)


@pytest.mark.parametrize("name", NAMES)
def test_report_matches_sql_on_odd_rows(spark, odd_dir, name):
    got = REPORTS[name](spark, odd_dir)
    assert_same_rows(got, duck(odd_dir, reference_sql(name)))


@pytest.mark.parametrize("name", ["age_precipitation", "route_frequency", "daily_ridership_weather"])
def test_report_matches_sql_on_smallest_scale(spark, small_dir, name):
    got = REPORTS[name](spark, small_dir)
    assert_same_rows(got, duck(small_dir, reference_sql(name)))
