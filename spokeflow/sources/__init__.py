"""Sources and sinks: line tables, CSV files, stored tables and reports."""

from spokeflow.sources.tables import (
    read_ride_lines,
    read_ride_store,
    read_weather_lines,
    table_path,
)

__all__ = ["read_ride_lines", "read_ride_store", "read_weather_lines", "table_path"]
