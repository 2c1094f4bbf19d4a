"""Linear models solved from means and co-moments that Spark aggregates in a single pass."""

from collections.abc import Iterable, Sequence
from functools import reduce
from itertools import combinations_with_replacement
from typing import NamedTuple

import numpy as np
from pyspark.ml import Model
from pyspark.ml.param import Param, Params
from pyspark.ml.param.shared import HasInputCols, HasPredictionCol
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import array, avg, col, covar_pop, lit, struct

from panelcast.functions.numeric import all_of, finite_or_null, is_finite, total
from panelcast.sources.schemas import require_columns

# Eigenvalues of the standardized Gram matrix below this fraction of the largest are treated as zero.
RANK_TOLERANCE = 1e-12
# Twice the shape, and twice the rate, of the nearly flat gamma priors on both precisions.
GAMMA_PRIOR = 2e-6


class LinearModel(
    Model, HasInputCols, HasPredictionCol, DefaultParamsReadable, DefaultParamsWritable
):
    """A linear model with an intercept and one slope per column in ``inputCols``, all persisted as params.

    The prediction is null for rows with a non-finite feature, and for all rows if there was no training data.
    """

    intercept = Param(
        Params._dummy(), "intercept", "the prediction where all features are 0"
    )
    slopes = Param(Params._dummy(), "slopes", "the change per unit of each feature")

    def __init__(self, **params):
        super().__init__()
        self._set(**params)

    def is_fitted(self) -> bool:
        return self.isSet(self.slopes)

    def coefficients(self) -> tuple[float, list[float]]:
        """Return the intercept and the slopes."""
        return self.getOrDefault(self.intercept), self.getOrDefault(self.slopes)

    def prediction(self) -> Column:
        if not self.is_fitted():
            return lit(None).cast("double")
        intercept, slopes = self.coefficients()
        features = [
            finite_or_null(col(name).cast("double")) for name in self.getInputCols()
        ]
        return (
            total(
                feature * slope for feature, slope in zip(features, slopes, strict=True)
            )
            + intercept
        )

    def _transform(self, dataset: DataFrame) -> DataFrame:
        require_columns(dataset.columns, self.getInputCols(), "the table to score")
        return dataset.withColumn(self.getPredictionCol(), self.prediction())


class Moments(NamedTuple):
    """Count, means, minima, maxima and scatter matrix of the feature columns followed by the label column."""

    count: int
    mean: np.ndarray
    lowest: np.ndarray
    highest: np.ndarray
    scatter: np.ndarray

    @staticmethod
    def _aggregate(columns: Sequence[str]) -> Column:
        values = [col(name).cast("double") for name in columns]
        column_stats = [array(*map(agg_fn, values)) for agg_fn in (avg, F.min, F.max)]
        covariances = array(
            *[covar_pop(a, b) for a, b in combinations_with_replacement(values, 2)]
        )
        return struct(F.count("*"), *column_stats, covariances)

    @classmethod
    def _from_row(cls, row: Row) -> "Moments | None":
        count, mean, minima, maxima, covariances = row
        if not count:
            return None
        upper = np.zeros((len(mean), len(mean)))
        upper[np.triu_indices(len(mean))] = covariances
        return cls(
            count,
            *map(np.array, (mean, minima, maxima)),
            count * (upper + np.triu(upper, 1).T)
        )

    @classmethod
    def of(cls, df: DataFrame, columns: Sequence[str]) -> "Moments | None":
        """Compute the moments of the rows where all ``columns`` are finite, or return None if there are none."""
        return cls._from_row(
            _filter_finite_rows(df, columns).agg(cls._aggregate(columns)).first()[0]
        )

    @classmethod
    def per_group(
        cls, df: DataFrame, key: str, columns: Sequence[str]
    ) -> dict[int, "Moments"]:
        """Compute the moments of the finite rows per low-cardinality ``key`` (e.g. fold or block), sorted by key."""
        group_stats = (
            _filter_finite_rows(df, columns)
            .groupBy(key)
            .agg(cls._aggregate(columns))
            .collect()
        )
        return {group: cls._from_row(row) for group, row in sorted(group_stats)}

    def merge(self, other: "Moments") -> "Moments":
        count = self.count + other.count
        delta = other.mean - self.mean
        return Moments(
            count,
            self.mean + delta * other.count / count,
            np.minimum(self.lowest, other.lowest),
            np.maximum(self.highest, other.highest),
            self.scatter
            + other.scatter
            + np.outer(delta, delta) * (self.count * other.count / count),
        )

    def products(self) -> tuple[np.ndarray, np.ndarray, float]:
        """Return the centred X'X, X'y and y'y, with constant columns set to exactly 0 to remove rounding error."""
        has_variance = self.lowest < self.highest
        scatter = self.scatter * np.outer(has_variance, has_variance)
        return scatter[:-1, :-1], scatter[:-1, -1], scatter[-1, -1]

    def model(self, features: Sequence[str], slopes: np.ndarray) -> LinearModel:
        intercept = float(self.mean[-1] - self.mean[:-1] @ slopes)
        return LinearModel(
            inputCols=list(features), intercept=intercept, slopes=slopes.tolist()
        )


def fit_least_squares(
    df: DataFrame, features: Sequence[str], label: str
) -> LinearModel:
    """Fit ordinary least squares with an intercept, using the minimum-norm slopes if the solution is not unique."""
    return _solve_from_moments(Moments.of(df, [*features, label]), features)


def solve_pooled(groups: Iterable[Moments], features: Sequence[str]) -> LinearModel:
    """Fit least squares on the merged moments of several groups, without rescanning the data."""
    groups = list(groups)
    return _solve_from_moments(
        reduce(Moments.merge, groups) if groups else None, features
    )


def _solve_from_moments(
    moments: Moments | None, features: Sequence[str]
) -> LinearModel:
    """Solve on standardized features, since raw ids and months differ by many orders of magnitude."""
    if moments is None:
        return LinearModel(inputCols=list(features))
    gram, xty, _ = moments.products()
    slopes = np.zeros(len(features))
    has_variance = np.diag(gram) > 0
    if has_variance.any():
        scale = np.sqrt(np.diag(gram)[has_variance])
        eigenvalues, eigenvectors = np.linalg.eigh(
            gram[np.ix_(has_variance, has_variance)] / np.outer(scale, scale)
        )
        is_nonzero = eigenvalues > RANK_TOLERANCE * eigenvalues.max()
        basis = eigenvectors[:, is_nonzero]
        solution = (
            basis
            @ (basis.T @ (xty[has_variance] / scale) / eigenvalues[is_nonzero])
            / scale
        )
        # The null space does not affect predictions; project it out to get the minimum-norm solution.
        null_basis = (
            np.where(
                np.abs(eigenvectors[:, ~is_nonzero]) > 1e-9,
                eigenvectors[:, ~is_nonzero],
                0.0,
            )
            / scale[:, None]
        )
        null_basis = np.linalg.qr(null_basis)[0]
        slopes[has_variance] = solution - null_basis @ (null_basis.T @ solution)
    return moments.model(features, slopes)


class RidgeFit(NamedTuple):
    model: LinearModel
    n_rows: int
    noise_precision: float | None
    weight_precision: float | None


def fit_bayesian_ridge(
    df: DataFrame,
    features: Sequence[str],
    label: str,
    max_iterations: int = 300,
    tolerance: float = 1e-3,
) -> RidgeFit:
    """Fit ridge regression, choosing the shrinkage by evidence maximization (MacKay, Neural Computation 1992).

    The iterations only use the moments, so the data is read once regardless of the number of iterations.
    """
    moments = Moments.of(df, [*features, label])
    if moments is None:
        return RidgeFit(LinearModel(inputCols=list(features)), 0, None, None)
    gram, xty, yty = moments.products()
    eigenvalues, eigenvectors = np.linalg.eigh(gram)
    eigenvalues, projected_xty = np.maximum(eigenvalues, 0.0), eigenvectors.T @ xty

    def solve(noise_precision: float, weight_precision: float) -> np.ndarray:
        return eigenvectors @ (
            projected_xty / (eigenvalues + weight_precision / noise_precision)
        )

    alpha = moments.count / yty if yty > 0 else 1.0
    lam = 1.0
    previous_weights = None
    for _ in range(max_iterations):
        weights = solve(alpha, lam)
        effective_dof = np.sum(alpha * eigenvalues / (lam + alpha * eigenvalues))
        squared_error = max(yty - 2 * weights @ xty + weights @ gram @ weights, 0.0)
        lam = (effective_dof + GAMMA_PRIOR) / (weights @ weights + GAMMA_PRIOR)
        alpha = (moments.count - effective_dof + GAMMA_PRIOR) / (
            squared_error + GAMMA_PRIOR
        )
        if (
            previous_weights is not None
            and np.abs(weights - previous_weights).sum() < tolerance
        ):
            break
        previous_weights = weights
    return RidgeFit(
        moments.model(features, solve(alpha, lam)),
        moments.count,
        float(alpha),
        float(lam),
    )


def _filter_finite_rows(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    return df.filter(all_of(is_finite(col(name).cast("double")) for name in columns))
