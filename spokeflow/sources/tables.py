"""Readers for the delivered line tables and the keyed trip store.

Each table is one Parquet dataset named ``<name>.parquet`` inside a tables
folder.  Reads are lazy; Catalyst prunes columns and pushes filters into the
Parquet scan, so callers select only what they use.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

RIDE_LINES = "ride_lines"
WEATHER_LINES = "weather_lines"
RIDE_STORE = "ride_store"


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(tables_dir, name))


def read_ride_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw trip lines: ``src_file, src_line, loaded_at`` and 15 text fields."""
    return read_table(spark, tables_dir, RIDE_LINES)


def read_weather_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw weather lines: ``src_file, src_line`` and 6 text fields."""
    return read_table(spark, tables_dir, WEATHER_LINES)


def read_ride_store(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The keyed trip store as written by an earlier load."""
    return read_table(spark, tables_dir, RIDE_STORE)
