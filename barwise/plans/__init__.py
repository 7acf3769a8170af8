"""The named jobs: functions of ``(spark, base_dir, ...)`` returning a DataFrame.

``base_dir`` is the folder holding the input tables (``quote_extracts``, ``fetch_runs``,
``price_bars``, ``forecast_bars``, ``watchlists``). Jobs that maintain tables write them to a
:class:`~barwise.sources.tables.TableStore`; by default each call gets a fresh run folder
under the configured store root, and returns what it committed.
"""
