"""Readers for the input tables of a deployment.

Each input lives at ``{base_dir}/{name}.parquet`` and is read with its declared schema from
:mod:`barwise.sources.schemas`. The readers are lazy: Catalyst prunes columns and pushes
filters into the Parquet scan of whatever a job later selects.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from barwise.sources.schemas import INPUTS


def input_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_input(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read one input table with its declared schema."""
    return spark.read.schema(INPUTS[name]).parquet(input_path(base_dir, name))


def quote_extracts(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_input(spark, base_dir, "quote_extracts")


def fetch_runs(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_input(spark, base_dir, "fetch_runs")


def price_bars(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_input(spark, base_dir, "price_bars")


def forecast_bars(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_input(spark, base_dir, "forecast_bars")


def forecast_log(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_input(spark, base_dir, "forecast_log")


def watchlists(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_input(spark, base_dir, "watchlists")


def split_bars(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_input(spark, base_dir, "split_bars")


def share_splits(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_input(spark, base_dir, "share_splits")
