"""barwise: daily market-bar analytics on Apache Spark.

Loads landed vendor quotes into a stored bars table, derives five technical indicators with
window functions, forecasts each series over the coming weekdays, checks and snapshots the
results, and serves chart-ready views. Every job is a composition of DataFrame operations that
runs across all symbols at once.

Layout:

- ``sources``: declared schemas, input readers and the versioned Parquet table store.
- ``functions``: column expressions shared by the operators (cleaning, rounding, calendars).
- ``operators``: ``DataFrame -> DataFrame`` building blocks (bars, indicators, merges, checks,
  snapshots, forecasts, views, monitoring).
- ``plans``: the named jobs, each a function of ``(spark, base_dir)`` that reads the input
  tables under ``base_dir`` and returns its result.
- ``streaming``: the bar load and indicator update as Structured Streaming queries.
"""

__version__ = "0.1.0"
