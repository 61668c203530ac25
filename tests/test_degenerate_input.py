"""Tests for empty logs and inputs with too little variance to fit a model."""

import pyarrow.parquet as pq
import pytest

from shoppulse.analytics import forecast
from shoppulse.cli import named_queries
from shoppulse.sources.logs import BEHAVIOR, POINTS
from tests.support import TABLES, make_arrow_table, make_log_df, to_sorted_rows

QUERIES = named_queries()


@pytest.fixture(scope="module")
def empty(tmp_path_factory):
    data_dir = str(tmp_path_factory.mktemp("empty"))
    for table in TABLES:
        pq.write_table(make_arrow_table(table, []), table.path_in(data_dir))
    return data_dir


@pytest.mark.parametrize("name", QUERIES)
def test_empty_logs_return_empty_results(name, narrow_spark, empty, side_by_side):
    expected = [(0, None, None, None)] if name == "linear_fit_stream" else []
    assert (
        side_by_side(lambda name: to_sorted_rows(QUERIES[name](narrow_spark, empty)))
        == expected
    )


def test_constant_feature_yields_no_fit(spark):
    points_df = make_log_df(
        spark, POINTS, [(0.1, 1.0), (0.1, 2.0), (0.1, 4.0), (5.0, None)]
    )
    assert to_sorted_rows(forecast.fit_linear_regression(points_df)) == [
        (3, None, None, None)
    ]
    assert to_sorted_rows(forecast.run_gradient_descent(points_df)) == []
    assert to_sorted_rows(forecast.cross_validate(points_df))[0] == (
        1,
        2,
        1,
        None,
        None,
        None,
        None,
    )


def test_constant_labels_yield_zero_slope_and_null_r2(spark):
    points_df = make_log_df(spark, POINTS, [(1.0, 0.1), (2.0, 0.1), (7.0, 0.1)])
    assert to_sorted_rows(forecast.fit_linear_regression(points_df)) == [
        (3, 0.0, pytest.approx(0.1), None)
    ]


def test_single_hour_yields_no_trend_or_forecast(spark):
    views_df = make_log_df(spark, BEHAVIOR, [(1, 9, 1, "pv", 10), (2, 9, 1, "pv", 20)])
    assert to_sorted_rows(forecast.item_view_trends(views_df)) == [(9, 2, None, None)]
    assert to_sorted_rows(forecast.item_views_next_hour(views_df)) == [
        (9, 7200, 2, None)
    ]
    assert to_sorted_rows(forecast.page_view_forecast(views_df)) == []
