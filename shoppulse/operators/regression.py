"""Single-pass least squares regression. Only a few centred aggregates leave the executors."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Features are treated as collinear if their correlation matrix has an eigenvalue below this.
_RANK_TOLERANCE = 1e-12


def line_fit(x: Column, y: Column) -> Column:
    """Return an aggregate struct of ``point_count``, ``slope``, ``intercept`` and ``r2``.

    Rows where ``x`` or ``y`` is null are skipped. The fit is null with fewer than two distinct
    ``x`` values, and ``r2`` is also null when ``y`` is constant. The aggregation state has a fixed
    size, so this also works in streaming queries.
    """
    both_non_null = x.isNotNull() & y.isNotNull()

    def has_variance(col: Column) -> Column:
        return F.min(F.when(both_non_null, col)) < F.max(F.when(both_non_null, col))

    slope = F.when(has_variance(x), F.regr_slope(y, x))
    return F.struct(
        F.regr_count(y, x).alias("point_count"),
        slope.alias("slope"),
        F.when(has_variance(x), F.regr_intercept(y, x)).alias("intercept"),
        F.when(has_variance(x) & has_variance(y), F.regr_r2(y, x)).alias("r2"),
    )


@dataclass(frozen=True)
class LinearModel:
    """A linear model with an intercept and one weight per feature column."""

    intercept: float
    weights: dict[str, float]

    def predict(self) -> Column:
        """Return a column expression that computes the prediction from the feature columns."""
        terms = (F.col(name) * weight for name, weight in self.weights.items())
        return sum(terms, F.lit(self.intercept))


def fit_least_squares(
    df: DataFrame, features: Sequence[str], label: str
) -> LinearModel | None:
    """Regress ``label`` on non-null ``features`` with an intercept; return ``None`` if not unique."""
    cols = [*features, label]
    mean_exprs = ", ".join(f"avg(`{col}`)" for col in cols)
    cov_exprs = ", ".join(
        f"covar_pop(`{feature}`, `{col}`)" for feature in features for col in cols
    )
    n, mean, cov = df.selectExpr(
        "count(*)", f"array({mean_exprs})", f"array({cov_exprs})"
    ).first()
    if n <= len(features):
        return None

    covariance = np.reshape(cov, (len(features), len(cols)))
    stddev = np.sqrt(np.diag(covariance))
    if not stddev.all():
        return None
    correlation = covariance[:, :-1] / np.outer(stddev, stddev)
    if np.linalg.eigvalsh(correlation)[0] < _RANK_TOLERANCE:
        return None
    weights = np.linalg.solve(correlation, covariance[:, -1] / stddev) / stddev
    intercept = mean[-1] - weights @ mean[:-1]
    return LinearModel(
        float(intercept), dict(zip(features, weights.tolist(), strict=True))
    )
