"""Reports that tell what to fetch, restate or review next."""

from __future__ import annotations

import datetime as dt

import pytest

from barwise.operators.monitoring import drifting_errors, missing_fetches
from barwise.plans import charts, forecasting, monitoring_jobs
from tests.conftest import assert_same_rows, data_dir, duck_rows


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01"])
@pytest.mark.parametrize("job, sql", [
    (charts.rsi_signal_outcomes, charts.RSI_SIGNAL_OUTCOMES_SQL),
    (monitoring_jobs.fetch_plan, monitoring_jobs.FETCH_PLAN_SQL),
    (monitoring_jobs.split_basis_report, monitoring_jobs.SPLIT_BASIS_REPORT_SQL),
    (forecasting.forecast_drift_alert, forecasting.FORECAST_DRIFT_ALERT_SQL),
])
def test_reports_match_sql(spark, job, sql, scale):
    base = data_dir(scale)
    assert_same_rows(job(spark, base), duck_rows(base, sql))


def test_planted_drift_is_dated(spark):
    first = dt.date(2024, 7, 1)
    day = lambda k: first + dt.timedelta(days=k)
    error = {"steady": lambda k: 0.25, "drifts": lambda k: 0.25 + 0.5 * (k >= 50), "mends": lambda k: 0.5 - 0.004 * k}
    rows = [(day(k), name, "close", f(k)) for name, f in error.items() for k in range(70)]
    found = drifting_errors(spark.createDataFrame(rows, "as_of date, symbol string, measure string, mape double"), 3).collect()
    assert {r["symbol"]: r["drift_start"] for r in found} == {"drifts": day(50)}


def test_plan_is_empty_once_its_requests_succeeded(spark):
    runs = [("aaa ", dt.date(2024, 5, 1), dt.date(2024, 5, 20), "succeeded"), ("AAA", dt.date(2024, 5, 10), dt.date(2024, 6, 1), "failed")]
    schema = "symbol string, window_start date, window_end date, status string"
    symbols = spark.createDataFrame([("AAA",), ("NEW",)], "symbol string")
    plan = missing_fetches(spark.createDataFrame(runs, schema), symbols, dt.date(2024, 6, 3), 30).collect()
    spans = sorted((r["symbol"], r["window_start"], r["window_end"], r["weekdays"]) for r in plan)
    assert spans == [("AAA", dt.date(2024, 5, 20), dt.date(2024, 6, 3), 10), ("NEW", dt.date(2024, 5, 4), dt.date(2024, 6, 3), 20)]
    done = runs + [(s, a, b, "succeeded") for s, a, b, _ in spans]
    assert missing_fetches(spark.createDataFrame(done, schema), symbols, dt.date(2024, 6, 3), 30).isEmpty()
