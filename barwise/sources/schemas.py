"""Declared schemas of the input tables and of the tables the jobs write.

Inputs are always read with these schemas instead of inferring them, so a malformed landing
file fails loudly and every job sees the same types. Timestamps carry no zone
(``timestamp_ntz``): a bar's calendar day is the day written in the timestamp.
"""

from pyspark.sql import types as T

QUOTE_EXTRACTS = T.StructType(
    [
        T.StructField("run_id", T.LongType()),
        T.StructField("symbol", T.StringType()),
        T.StructField("Date", T.TimestampNTZType()),
        T.StructField("Open", T.DoubleType()),
        T.StructField("High", T.DoubleType()),
        T.StructField("Low", T.DoubleType()),
        T.StructField("Close", T.DoubleType()),
        T.StructField("Volume", T.DoubleType()),
        T.StructField("Dividends", T.DoubleType()),
        T.StructField("Splits", T.DoubleType()),
        T.StructField("fetched_at", T.TimestampNTZType()),
    ]
)

FETCH_RUNS = T.StructType(
    [
        T.StructField("run_id", T.LongType()),
        T.StructField("symbol", T.StringType()),
        T.StructField("requested_by", T.StringType()),
        T.StructField("requested_at", T.TimestampNTZType()),
        T.StructField("window_start", T.DateType()),
        T.StructField("window_end", T.DateType()),
        T.StructField("status", T.StringType()),
        T.StructField("finished_at", T.TimestampNTZType()),
        T.StructField("landed_at", T.TimestampNTZType()),
        T.StructField("retry_of", T.LongType()),
        T.StructField("error", T.StringType()),
    ]
)

BARS = T.StructType(
    [
        T.StructField("date", T.DateType()),
        T.StructField("open", T.DoubleType()),
        T.StructField("high", T.DoubleType()),
        T.StructField("low", T.DoubleType()),
        T.StructField("close", T.DoubleType()),
        T.StructField("volume", T.LongType()),
        T.StructField("symbol", T.StringType()),
    ]
)

WATCHLISTS = T.StructType(
    [
        T.StructField("desk", T.StringType()),
        T.StructField("symbol", T.StringType()),
        T.StructField("added_at", T.TimestampNTZType()),
        T.StructField("removed_at", T.TimestampNTZType()),
        T.StructField("note", T.StringType()),
    ]
)

FORECAST_LOG = T.StructType(
    [
        T.StructField("as_of", T.DateType()),
        T.StructField("symbol", T.StringType()),
        T.StructField("date", T.DateType()),
        T.StructField("open", T.DoubleType()),
        T.StructField("high", T.DoubleType()),
        T.StructField("low", T.DoubleType()),
        T.StructField("close", T.DoubleType()),
        T.StructField("volume", T.LongType()),
        T.StructField("made_at", T.TimestampNTZType()),
    ]
)

SPLIT_BARS = T.StructType([*BARS.fields, T.StructField("loaded_at", T.TimestampNTZType())])

SHARE_SPLITS = T.StructType(
    [
        T.StructField("symbol", T.StringType()),
        T.StructField("ex_date", T.DateType()),
        T.StructField("ratio", T.DoubleType()),
        T.StructField("announced_at", T.TimestampNTZType()),
    ]
)

INPUTS = {
    "quote_extracts": QUOTE_EXTRACTS,
    "fetch_runs": FETCH_RUNS,
    "price_bars": BARS,
    "forecast_bars": BARS,
    "forecast_log": FORECAST_LOG,
    "watchlists": WATCHLISTS,
    "split_bars": SPLIT_BARS,
    "share_splits": SHARE_SPLITS,
}

# Column order of every bar-shaped table (stored bars and stored forecasts).
BAR_COLUMNS = [f.name for f in BARS.fields]
