"""Jobs that fit a linear regression to labelled points and save the model for later runs."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from shoppulse import storage
from shoppulse.analytics.forecast import fit_linear_regression, score_points
from shoppulse.jobs.from_text import load_valid_rows
from shoppulse.sinks.tables import write_table
from shoppulse.sources.logs import POINTS
from shoppulse.sources.tables import read_table, create_literal_df
from shoppulse.sources.text import BadLinePolicy, InputFormat
from shoppulse.streaming.job import StreamJob
from shoppulse.streaming.options import FINISHED_LOG_OPTIONS, StreamOptions


class LinearModel(NamedTuple):
    """A fitted linear model. Slope and intercept are ``None`` without two distinct ``x`` values."""

    point_count: int = 0
    slope: float | None = None
    intercept: float | None = None
    r2: float | None = None


def _list_model_versions(spark: SparkSession, model: str) -> list[int]:
    stems = (
        name.removesuffix(".json") for name in storage.list_child_names(spark, model)
    )
    return [int(stem) for stem in stems if stem.isdigit()]


def save_linear_model(
    spark: SparkSession, model: str, linear_model: LinearModel
) -> None:
    """Save ``linear_model`` as a new version, so readers never see a partially written model."""
    version = max(_list_model_versions(spark, model), default=0) + 1
    storage.write_json_once(
        spark, f"{model}/{version:012d}.json", linear_model._asdict()
    )


def load_linear_model(spark: SparkSession, model: str) -> LinearModel | None:
    """Load the latest version from the ``model`` directory, or return ``None`` if there is none."""
    versions = _list_model_versions(spark, model)
    if not versions:
        return None
    return LinearModel(**storage.read_json(spark, f"{model}/{max(versions):012d}.json"))


def linear_forecast(
    spark: SparkSession,
    source: str,
    output: str,
    *,
    model: str | None = None,
    fit: bool = True,
    input_format: InputFormat = "table",
    bad_lines: BadLinePolicy = "fail",
) -> DataFrame:
    """Fit a linear model to the labelled points, save it, and write ``predictions`` for all points.

    The model is saved in the ``model`` directory, by default under ``output``. If ``fit`` is
    false, the points are scored with the model already saved there.
    """
    model = model or f"{output}/model"
    if input_format == "text":
        points = load_valid_rows(spark, POINTS, source, output, input_format, bad_lines)
    else:
        points = read_table(spark, source, POINTS.schema)
    if fit:
        save_linear_model(
            spark, model, LinearModel(*fit_linear_regression(points).first())
        )
    linear_model = load_linear_model(spark, model)
    if linear_model is None:
        raise FileNotFoundError(f"no model is stored in {model}")
    return write_table(
        score_points(points, linear_model.slope, linear_model.intercept),
        f"{output}/predictions",
    )


def linear_fit_stream(
    spark: SparkSession,
    source: str,
    output: str,
    *,
    options: StreamOptions = FINISHED_LOG_OPTIONS,
) -> DataFrame:
    """Incrementally fit a linear model to all points using running sums, saving it to ``model``."""
    job = StreamJob(spark, output, options)

    def save_model(fit: DataFrame, _batch_id: int) -> None:
        (row,) = fit.collect()
        save_linear_model(spark, job.path("model"), LinearModel(*row))

    job.each_batch(
        "fit", fit_linear_regression(job.read(POINTS, source)), save_model, "complete"
    )
    job.run()
    linear_model = load_linear_model(spark, job.path("model")) or LinearModel()
    schema = "point_count bigint, slope double, intercept double, r2 double"
    return create_literal_df(spark, [linear_model], schema)
