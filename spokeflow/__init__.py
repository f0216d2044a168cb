"""spokeflow: bike-share trip and weather analytics on Spark.

The package turns raw trip and weather lines into typed tables, keyed
tables and reports.  Every job is a chain of DataFrame operations so that
Catalyst plans it and Spark runs it distributed:

* ``functions`` -- column expressions that read the feed's text fields
  (dates, timestamps, numbers, markers) and derive ages, weekdays, keys.
* ``sources``   -- readers for the line tables, CSV files and stored tables,
  and the sinks that write tables and reports.
* ``operators`` -- table-level building blocks: cleaning, last-write-wins
  deduplication, weather joins, aggregates, graph and sketch operators.
* ``plans``     -- the reports and loads themselves, each a function of
  DataFrames plus a ``*_job(spark, tables_dir)`` runner.
* ``streaming`` -- Structured Streaming versions of the ingest jobs.
"""

__version__ = "0.1.0"
