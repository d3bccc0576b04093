"""Linear models over a few numeric columns with missing values.

One aggregation sums the values and their cross-products for each missingness pattern. These are sufficient
statistics for the models, so fitting one never rescans the data, however many iterations it takes.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from civiclean.functions.columns import sum_columns
from civiclean.operators.frames import create_literal_df
from civiclean.operators.joins import lookup_join

# Limits the data collected and broadcast: at most 2 ** 12 patterns, each with a 12 by 12 matrix.
MAX_COLUMNS = 12
# A model has converged when an iteration changes it by at most this much, scaled by its standard deviations.
TOLERANCE = 1e-8
REFIT_TOLERANCE = 0.01
# Exceeding these limits raises an error rather than returning an unconverged model.
MAX_ITERATIONS = 200_000
MAX_REFITS = 200
# Rows beyond this distance are excluded when the model is refitted.
INLIER_DISTANCE = 2.0


def _pattern(columns: Sequence[str]) -> Column:
    """Encode the missingness pattern as a bitmask with one bit set per non-null column."""
    return sum_columns(
        F.when(F.isnotnull(name), 1 << bit).otherwise(0)
        for bit, name in enumerate(columns)
    )


def _dot(left: Column | str, right: Column | str) -> Column:
    return F.aggregate(
        F.zip_with(left, right, lambda a, b: a * b), F.lit(0.0), lambda acc, x: acc + x
    )


@dataclass(frozen=True)
class Moments:
    """Row counts, sums and cross-product sums per missingness pattern. Nulls are treated as 0."""

    columns: Sequence[str]
    patterns: np.ndarray
    counts: np.ndarray
    sums: np.ndarray
    products: np.ndarray

    @classmethod
    def of(cls, df: DataFrame, columns: Sequence[str]) -> Moments:
        num_columns = len(columns)
        if num_columns > MAX_COLUMNS:
            raise ValueError(f"at most {MAX_COLUMNS} columns can be modelled together")
        row_indices, col_indices = np.triu_indices(num_columns + 1)
        terms = ["1d", *[f"coalesce(`{name}`, 0d)" for name in columns]]
        totals = F.array(
            *[
                F.expr(f"sum({terms[i]} * {terms[j]})")
                for i, j in zip(row_indices, col_indices)
            ]
        )
        pattern_totals = sorted(df.groupBy(_pattern(columns)).agg(totals).collect())
        grams = np.zeros((len(pattern_totals), num_columns + 1, num_columns + 1))
        for gram, (_, values) in zip(grams, pattern_totals):
            gram[row_indices, col_indices] = gram[col_indices, row_indices] = values
        patterns = np.array([pattern for pattern, _ in pattern_totals], dtype=int)
        return cls(columns, patterns, grams[:, 0, 0], grams[:, 0, 1:], grams[:, 1:, 1:])

    @property
    def present(self) -> np.ndarray:
        return (self.patterns[:, None] >> np.arange(len(self.columns)) & 1).astype(
            float
        )

    @property
    def means(self) -> np.ndarray:
        """The mean of each column's non-null values, or 0 if it has none."""
        return self.sums.sum(axis=0) / np.maximum(self.counts @ self.present, 1)

    def around(self, centre: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the per-pattern sums and cross-products of the observed values, centred on ``centre``."""
        shift = self.present * centre
        sums = self.sums - self.counts[:, None] * shift
        products = (
            self.products
            - shift[:, :, None] * self.sums[:, None, :]
            - sums[:, :, None] * shift[:, None, :]
        )
        return sums, products


def ridge_estimate(
    train_df: DataFrame, features: Sequence[str], target: str, penalty: float = 1.0
) -> Column:
    """Fit a ridge regression with an unpenalised intercept and return its prediction expression.

    Null features are imputed with their mean. The prediction is null if there are no training rows.
    """
    moments = Moments.of(train_df, [*features, target])
    if not len(moments.patterns):
        return F.lit(None).cast("double")
    means = moments.means
    scatter = moments.around(means)[1].sum(axis=0)
    slopes = np.linalg.solve(
        scatter[:-1, :-1] + penalty * np.eye(len(features)), scatter[:-1, -1]
    )
    terms = zip(features, means.tolist(), slopes.tolist())
    return sum_columns(
        F.zeroifnull(F.col(name) - mean) * slope for name, mean, slope in terms
    ) + float(means[-1])


@dataclass(frozen=True)
class Gaussian:
    """A multivariate normal model, applicable to rows with any of the missingness patterns in ``moments``."""

    moments: Moments
    mean: np.ndarray
    covariance: np.ndarray

    @classmethod
    def fit(cls, moments: Moments, noise: float) -> Gaussian:
        """Fit by expectation-maximisation: estimate the missing values and refit until convergence.

        ``noise`` is the minimum standard deviation in any direction, which keeps the covariance invertible.
        """
        num_rows = max(moments.counts.sum(), 1)

        def build_model(mean: np.ndarray, covariance: np.ndarray) -> Gaussian:
            eigenvalues, eigenvectors = np.linalg.eigh(covariance)
            return cls(
                moments,
                mean,
                eigenvectors * np.maximum(eigenvalues, noise**2) @ eigenvectors.T,
            )

        model = build_model(
            moments.means, moments.around(moments.means)[1].sum(axis=0) / num_rows
        )
        for _ in range(MAX_ITERATIONS):
            sums, products = moments.around(model.mean)
            # Per pattern: the map from observed to expected deviations, and the count-weighted conditional covariance.
            coefficients = model.covariance @ model.precisions
            conditional_scatter = moments.counts[:, None, None] * (
                model.covariance - coefficients @ model.covariance
            )
            mean_delta = np.einsum("pij,pj->i", coefficients, sums) / num_rows
            scatter = (
                coefficients @ products @ coefficients.mT + conditional_scatter
            ).sum(axis=0)
            previous = model
            model = build_model(
                model.mean + mean_delta,
                scatter / num_rows - np.outer(mean_delta, mean_delta),
            )
            if model.distance_to(previous) <= TOLERANCE:
                return model
        raise ArithmeticError(
            f"the model of {moments.columns} didn't settle in {MAX_ITERATIONS} steps"
        )

    def distance_to(self, other: Gaussian) -> float:
        """Return the largest difference in any mean or covariance, scaled by this model's standard deviations."""
        stddevs = np.sqrt(np.diag(self.covariance))
        covariance_diff = abs(self.covariance - other.covariance) / np.outer(
            stddevs, stddevs
        )
        return max((abs(self.mean - other.mean) / stddevs).max(), covariance_diff.max())

    @property
    def precisions(self) -> np.ndarray:
        """The inverse covariance of each pattern's observed columns, with zeros for the missing ones."""
        present = self.moments.present
        pair_mask = present[:, :, None] * present[:, None, :]
        return (
            np.linalg.inv(np.where(pair_mask, self.covariance, np.eye(len(self.mean))))
            * pair_mask
        )

    def with_expected(self, df: DataFrame, name: str) -> DataFrame:
        """Add an array of each column's conditional mean, given the row's observed values."""
        expected = F.zip_with(
            "_matrix",
            F.lit(self.mean),
            lambda row, mean: mean + _dot(row, "_deviations"),
        )
        return self._joined(df, self.covariance @ self.precisions).select(
            *df.columns, expected.alias(name)
        )

    def with_surprise(self, df: DataFrame, distance: str, cause: str) -> DataFrame:
        """Add the Mahalanobis distance, normalised for the observed column count, and the most anomalous column."""
        columns = self.moments.columns
        num_observed = F.bit_count("_pattern")
        weighted_deviations = F.transform(
            "_matrix", lambda row: _dot(row, "_deviations")
        )
        squared_z_scores = F.transform(
            "_pulls", lambda x, i: F.try_divide(x * x, F.col("_matrix")[i][i])
        )
        most_anomalous = F.array_max(
            F.arrays_zip(
                squared_z_scores.alias("surprise"), F.lit(list(columns)).alias("name")
            )
        )
        return (
            self._joined(df, self.precisions)
            .withColumn("_pulls", weighted_deviations)
            .select(
                *df.columns,
                F.sqrt(F.try_divide(_dot("_pulls", "_deviations"), num_observed)).alias(
                    distance
                ),
                F.when(num_observed > 0, most_anomalous["name"]).alias(cause),
            )
        )

    def _joined(self, df: DataFrame, matrices: np.ndarray) -> DataFrame:
        """Join each row to its pattern's matrix and add its deviations from the mean, using 0 for nulls."""
        columns = self.moments.columns
        entries = list(zip(self.moments.patterns.tolist(), matrices.tolist()))
        matrix_lookup = create_literal_df(
            df.sparkSession, entries, "_pattern int, _matrix array<array<double>>"
        )
        deviations = F.array(
            *[
                F.zeroifnull(F.col(name) - mean)
                for name, mean in zip(columns, self.mean.tolist())
            ]
        )
        with_deviations = df.withColumns(
            {"_pattern": _pattern(columns), "_deviations": deviations}
        )
        return lookup_join(with_deviations, F.broadcast(matrix_lookup), ["_pattern"])


def score_outliers(
    df: DataFrame, columns: Sequence[str], noise: float, distance: str, cause: str
) -> DataFrame:
    """Score each row against a Gaussian fitted to the inliers, so that outliers don't bias the model.

    The model is refitted on its own inliers until it matches an earlier fit within ``REFIT_TOLERANCE``.
    """
    all_moments = Moments.of(df, columns)
    models = [Gaussian.fit(all_moments, noise)]
    while len(models) <= MAX_REFITS:
        scored = models[-1].with_surprise(df, distance, cause)
        if any(
            models[-1].distance_to(previous) <= REFIT_TOLERANCE
            for previous in models[:-1]
        ):
            return scored
        inlier_moments = Moments.of(
            scored.filter(F.col(distance) <= INLIER_DISTANCE), columns
        )
        models.append(replace(Gaussian.fit(inlier_moments, noise), moments=all_moments))
    raise ArithmeticError(
        f"the ordinary rows of {columns} didn't settle in {MAX_REFITS} fits"
    )
