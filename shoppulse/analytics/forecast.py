"""Linear regression on labelled points, and trend forecasts for shop traffic."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shoppulse.analytics.selection import page_views
from shoppulse.functions.fields import is_finite
from shoppulse.functions.time import HOUR, period_number, period_start
from shoppulse.operators.regression import fit_least_squares, line_fit
from shoppulse.sources.tables import create_empty_df, create_literal_df
from shoppulse.storage import truncate_lineage

_HOURS_PER_DAY = 24
_SEASONAL_PERIODS = (24, 12)
_EPSILON = 1e-9


def filter_training_points(points: DataFrame) -> DataFrame:
    """Keep points whose feature and label are both finite."""
    return points.filter(is_finite("x") & is_finite("label"))


def fit_linear_regression(points: DataFrame) -> DataFrame:
    """Return one row with the least-squares fit and its metrics, for batch or streaming input."""
    fit = line_fit(F.col("x"), F.col("label"))
    return filter_training_points(points).agg(fit.alias("fit")).select("fit.*")


def score_points(
    points: DataFrame, slope: float | None, intercept: float | None
) -> DataFrame:
    """Compute a ``prediction`` for every point with a finite feature, labelled or not."""
    coefficients = {
        "slope": F.lit(slope).cast("double"),
        "intercept": F.lit(intercept).cast("double"),
    }
    scored = points.filter(is_finite("x")).select("seq", "x").withColumns(coefficients)
    return scored.withColumn("prediction", F.expr("intercept + slope * x"))


def run_gradient_descent(
    points: DataFrame,
    iterations: int = 10,
    step_size: float = 0.5,
    tolerance: float = 0.001,
) -> DataFrame:
    """Run gradient descent on the standardised feature, returning each iteration's fit and loss.

    The gradient and loss depend only on the means and covariances of the points, so a single pass
    over the data covers all iterations.
    """
    schema = "iteration int, slope double, intercept double, loss double"
    moments = filter_training_points(points).selectExpr(
        "min(x) < max(x)",
        "avg(x)",
        "stddev_pop(x)",
        "avg(label)",
        "var_pop(label)",
        "covar_pop(x, label)",
    )
    x_varies, mean_x, stddev_x, mean_label, label_variance, covariance = moments.first()
    if not x_varies or not stddev_x:
        return create_empty_df(points.sparkSession, schema)

    optimal_weight = covariance / stddev_x
    residual_variance = max(label_variance - optimal_weight * optimal_weight, 0.0)

    def compute_loss(weight: float, bias: float) -> float:
        distance = math.hypot(weight - optimal_weight, bias - mean_label)
        return (distance * distance + residual_variance) / 2

    history = []
    weight = bias = 0.0
    for iteration in range(1, iterations + 1):
        previous_loss = compute_loss(weight, bias)
        weight -= step_size * (weight - optimal_weight)
        bias -= step_size * (bias - mean_label)
        loss = compute_loss(weight, bias)
        slope = weight / stddev_x
        history.append((iteration, slope, bias - slope * mean_x, loss))
        if abs(previous_loss - loss) < tolerance * previous_loss:
            break
    return create_literal_df(points.sparkSession, history, schema)


def cross_validate(points: DataFrame, num_folds: int = 7) -> DataFrame:
    """Run k-fold cross-validation, returning the coefficients and test errors for each fold.

    One pass fits all the models and a second evaluates them.
    """
    fold = F.col("fold")
    with_folds = filter_training_points(points).withColumn(
        "fold", F.pmod("seq", F.lit(num_folds)).cast("int")
    )
    fits = (
        line_fit(F.when(fold != test_fold, F.col("x")), F.col("label"))
        for test_fold in range(num_folds)
    )
    models = with_folds.agg(F.array(*fits).alias("fits")).selectExpr(
        "posexplode(fits) AS (fold, fit)"
    )
    error = F.expr("fit.intercept + fit.slope * x - label")
    test_points = with_folds.join(F.broadcast(models), "fold")
    return test_points.groupBy("fold").agg(
        F.first("fit.point_count").alias("train_count"),
        F.count("*").alias("test_count"),
        F.first("fit.slope").alias("slope"),
        F.first("fit.intercept").alias("intercept"),
        F.sqrt(F.avg(error * error)).alias("rmse"),
        F.avg(F.abs(error)).alias("mae"),
    )


def _item_views_by_hour(behavior: DataFrame) -> DataFrame:
    return page_views(behavior, "item_id").withColumn("hour", period_number("ts", HOUR))


def _hour_range(df: DataFrame) -> range:
    first_hour, last_hour = df.agg(F.min("hour"), F.max("hour")).first()
    return range(0) if first_hour is None else range(first_hour, last_hour + 1)


def item_view_trends(behavior: DataFrame) -> DataFrame:
    """Fit a linear trend to each item's hourly views over the whole log and forecast the next hour.

    Hours are centred on the midpoint of the log, so hours without views contribute nothing to the
    sums and the series does not need to be zero-filled.
    """
    views = _item_views_by_hour(behavior)
    hours = _hour_range(views)
    num_hours = len(hours)
    doubled_offset = 2 * (F.col("hour") - hours.start) - (num_hours - 1)
    sums = views.groupBy("item_id").agg(
        F.count("*").alias("view_count"), F.sum(doubled_offset).alias("moment")
    )
    slope = F.try_divide("moment", F.lit(num_hours * (num_hours**2 - 1) / 6))
    forecast = F.try_divide("view_count", F.lit(num_hours)) + slope * (
        (num_hours + 1) / 2
    )

    def snap_to_zero(value: Column) -> Column:
        return F.when(F.abs(value) <= _EPSILON, 0.0).otherwise(value)

    return sums.select(
        "item_id",
        "view_count",
        snap_to_zero(slope).alias("slope"),
        snap_to_zero(forecast).alias("forecast"),
    )


def _build_lag_features(views: DataFrame) -> DataFrame:
    """Count views per item and hour, adding the counts for the two previous hours and the next.

    Hours without views produce no row.
    """
    hourly_counts = views.groupBy("item_id", "hour").agg(F.count("*").alias("last_cnt"))
    item_window = Window.partitionBy("item_id").orderBy("hour")
    offsets = {"one_before": -1, "two_before": -2, "next_cnt": 1}
    return hourly_counts.withColumns(
        {
            name: F.coalesce(
                F.sum("last_cnt").over(item_window.rangeBetween(offset, offset)),
                F.lit(0),
            )
            for name, offset in offsets.items()
        }
    )


def item_views_next_hour(behavior: DataFrame) -> DataFrame:
    """Predict next-hour views for each item viewed in the last hour.

    A single autoregressive model, shared by all items, uses the previous three hours as features.
    """
    views = _item_views_by_hour(behavior)
    last_hour = _hour_range(views).stop - 1
    training_data = _build_lag_features(views).filter(F.col("hour") < last_hour)
    model = fit_least_squares(
        training_data, ["last_cnt", "one_before", "two_before"], "next_cnt"
    )
    recent_views = views.filter(F.col("ts") >= period_start(F.lit(last_hour - 2), HOUR))
    active_items = _build_lag_features(recent_views).filter(F.col("hour") == last_hour)
    return active_items.select(
        "item_id",
        period_start(F.col("hour") + 2, HOUR).alias("window_end"),
        "last_cnt",
        (model.predict() if model else F.lit(None).cast("double")).alias("prediction"),
    )


def page_view_forecast(behavior: DataFrame, horizon: int = _HOURS_PER_DAY) -> DataFrame:
    """Forecast hourly site views for the next ``horizon`` hours from trend and daily seasonality.

    Returns no rows if the log spans less than a day, which is too short to estimate seasonality.
    """
    spark = behavior.sparkSession
    hourly_counts = truncate_lineage(
        page_views(behavior).groupBy(period_number("ts", HOUR).alias("hour")).count()
    )
    hours = _hour_range(hourly_counts)
    if len(hours) < _HOURS_PER_DAY:
        return create_empty_df(spark, "window_end timestamp, forecast double")

    elapsed_hours = F.col("hour") - hours.start
    features = {"trend": elapsed_hours}
    for period in _SEASONAL_PERIODS:
        angle = elapsed_hours * (2 * math.pi / period)
        features |= {f"sine_{period}": F.sin(angle), f"cosine_{period}": F.cos(angle)}

    def build_time_features(start: int, stop: int) -> DataFrame:
        return spark.range(start, stop).toDF("hour").withColumns(features)

    series = (
        build_time_features(hours.start, hours.stop)
        .join(hourly_counts, "hour", "left")
        .fillna({"count": 0})
    )
    model = fit_least_squares(series, list(features), "count")
    return build_time_features(hours.stop, hours.stop + horizon).select(
        period_start(F.col("hour") + 1, HOUR).alias("window_end"),
        model.predict().alias("forecast"),
    )
