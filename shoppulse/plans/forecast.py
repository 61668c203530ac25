"""Linear regression and forecasting queries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shoppulse.analytics import forecast
from shoppulse.jobs import forecast as jobs
from shoppulse.plans.fragments import ITEM_VIEWS_SQL
from shoppulse.sources.logs import BEHAVIOR, POINTS
from shoppulse.sources.tables import load
from shoppulse.storage import new_scratch_path

_TRAINING_POINTS_SQL = (
    "SELECT * FROM labeled_points WHERE isfinite(x) AND isfinite(label)"
)
_LINE_COEFFICIENTS_SQL = """
if(count(DISTINCT x) > 1, regr_slope(label, x), NULL) AS slope,
if(count(DISTINCT x) > 1, regr_intercept(label, x), NULL) AS intercept
"""

FITTED_LINE_SQL = f"""
SELECT count(*) AS point_count, {_LINE_COEFFICIENTS_SQL},
       if(count(DISTINCT x) > 1 AND count(DISTINCT label) > 1, regr_r2(label, x), NULL) AS r2
FROM ({_TRAINING_POINTS_SQL})
"""


def linear_fit_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Fit a streaming linear regression on all labelled points; return coefficients and R^2."""
    return jobs.linear_fit_stream(
        spark, POINTS.path_in(folder), new_scratch_path(spark)
    )


PREDICTED_POINTS_SQL = f"""
WITH line AS ({FITTED_LINE_SQL})
SELECT *, intercept + slope * x AS prediction
FROM (SELECT seq, x, (SELECT slope FROM line) AS slope, (SELECT intercept FROM line) AS intercept
      FROM labeled_points WHERE isfinite(x))
"""


def linear_forecast_job(spark: SparkSession, folder: str) -> DataFrame:
    """Fit and persist a linear model, then return each point with its predicted label."""
    return jobs.linear_forecast(spark, POINTS.path_in(folder), new_scratch_path(spark))


CROSS_VALIDATION_SQL = f"""
WITH folded AS (SELECT *, ((seq % 7 + 7) % 7)::INTEGER AS fold FROM ({_TRAINING_POINTS_SQL})),
lines AS (
    SELECT held_out, count(*) AS train_count, {_LINE_COEFFICIENTS_SQL}
    FROM (SELECT *, unnest(range(7)) AS held_out FROM folded) WHERE fold != held_out GROUP BY ALL
)
SELECT fold, coalesce(train_count, 0) AS train_count, count(*) AS test_count, slope, intercept,
       sqrt(avg((intercept + slope * x - label) ** 2)) AS rmse,
       avg(abs(intercept + slope * x - label)) AS mae
FROM folded LEFT JOIN lines ON held_out = fold GROUP BY ALL
"""


def linear_fit_cross_validation(spark: SparkSession, folder: str) -> DataFrame:
    """Return the linear model's held-out errors from seven-fold cross-validation."""
    return forecast.cross_validate(load(spark, folder, POINTS))


def linear_fit_descent(spark: SparkSession, folder: str) -> DataFrame:
    """Return the linear model after each of up to ten gradient descent iterations."""
    return forecast.run_gradient_descent(load(spark, folder, POINTS))


ITEM_VIEW_TRENDS_SQL = f"""
WITH hourly AS (
    SELECT item_id, floor(epoch(ts) / 3600)::BIGINT AS hour, count(*) AS cnt
    FROM ({ITEM_VIEWS_SQL}) GROUP BY ALL
), grid AS (
    SELECT item_id, unnest(generate_series(earliest, latest)) AS hour, latest + 1 AS upcoming
    FROM (SELECT DISTINCT item_id, min(hour) OVER () AS earliest, max(hour) OVER () AS latest
          FROM hourly)
), lines AS (
    SELECT item_id, sum(cnt)::BIGINT AS view_count,
           if(count(*) > 1, regr_slope(coalesce(cnt, 0), hour - upcoming), NULL) AS slope,
           if(count(*) > 1, regr_intercept(coalesce(cnt, 0), hour - upcoming), NULL) AS forecast
    FROM grid LEFT JOIN hourly USING (item_id, hour) GROUP BY item_id
)
SELECT item_id, view_count, if(abs(slope) <= 1e-9, 0, slope) AS slope,
       if(abs(forecast) <= 1e-9, 0, forecast) AS forecast
FROM lines
"""


def item_view_trends(spark: SparkSession, folder: str) -> DataFrame:
    """Fit a linear trend to each item's hourly views and project it one hour ahead."""
    return forecast.item_view_trends(load(spark, folder, BEHAVIOR))


def item_views_next_hour(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each active item's views for the next hour from the previous three hours."""
    return forecast.item_views_next_hour(load(spark, folder, BEHAVIOR))


def page_view_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """Forecast the site's hourly page views for the next day."""
    return forecast.page_view_forecast(load(spark, folder, BEHAVIOR))
