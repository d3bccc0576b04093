"""Least-squares fit of an additive fixed-effects model, such as council + category + year.

The input is a table of cells: the factors, the cell's ``weight`` (its row count) and its mean ``value``.

The highest-cardinality factor is absorbed: given the other effects, its own are weighted means. The remaining normal
equations are solved by conjugate gradients. The cells are aggregated once, and each iteration stores only one row per
level of the other factors, so these may have any number of levels too. The preconditioner inverts the block of the
highest-weight levels, so a fit usually converges in one or two iterations.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial
from itertools import count

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from civiclean.operators.frames import union_all
from civiclean.operators.joins import lookup_join
from civiclean.session import run_concurrently
from civiclean.workspace import IterationCheckpointer, materialize

# The fit has converged when no level's absolute mean residual exceeds this.
TOLERANCE = 1e-11
# Exact arithmetic needs at most one iteration per level. Allow this many more for rounding error.
EXTRA_ITERATIONS = 100
# Size of the preconditioner's dense block; other levels are scaled diagonally. Affects only the iteration count.
COUPLED_LEVELS = 128


def _level_key(factor: str) -> Column:
    return F.xxhash64(F.lit(factor), F.isnull(factor), factor)


def _demean(cells: DataFrame, absorbed_factor: str, column: str) -> DataFrame:
    means = cells.groupBy(absorbed_factor).agg(
        (F.sum(F.col("weight") * F.col(column)) / F.sum("weight")).alias("_mean")
    )
    return lookup_join(cells, means, [absorbed_factor], nulls_match=True).withColumn(
        column, F.col(column) - F.col("_mean")
    )


class _NormalEquations:
    """Normal equations for the non-absorbed factors, stored as tables of co-occurrence weights between levels."""

    def __init__(self, cells: DataFrame, absorbed_factor: str, factors: Sequence[str]):
        exploded_levels = F.explode(F.array(*map(_level_key, factors)))
        weight = F.sum("weight")
        weighted_sum = F.sum(F.col("weight") * F.col("value"))
        cells = cells.withColumn("unit", _level_key(absorbed_factor))
        unit_stats = cells.groupBy("unit").agg(
            weight.alias("unit_weight"), (weighted_sum / weight).alias("unit_mean")
        )
        by_level = cells.withColumn("level", exploded_levels)
        # Co-occurrence weights of each level with each absorbed level (unit) and with each non-absorbed level.
        loads = by_level.groupBy("unit", "level").agg(
            weight.alias("weight"), weighted_sum.alias("total")
        )
        pairs = (
            by_level.withColumn("other", exploded_levels)
            .groupBy("level", "other")
            .agg(weight.alias("weight"))
        )
        jobs = [
            partial(materialize, df)
            for df in (lookup_join(loads, unit_stats, ["unit"]), pairs)
        ]
        self._loads, self._pairs = run_concurrently(cells.sparkSession, jobs)

    def right_side(self) -> DataFrame:
        residual = F.sum(F.expr("total - weight * unit_mean")).alias("residual")
        return self._loads.groupBy("level").agg(
            F.sum("weight").alias("weight"), residual
        )

    def block(self, levels: Sequence[int]) -> np.ndarray:
        """Return the coefficient submatrix for a few levels. Each task pre-aggregates before the shuffle."""
        load = F.struct(
            "level", (F.col("weight") / F.sqrt("unit_weight")).alias("load")
        )
        by_unit = (
            self._loads.filter(F.col("level").isin(levels))
            .groupBy("unit")
            .agg(F.collect_list(load).alias("own"))
        )
        products = by_unit.select("own", F.inline("own")).select(
            "*", F.inline("own").alias("other", "other_load")
        )
        direct_terms = self._pairs.filter(
            F.col("level").isin(levels) & F.col("other").isin(levels)
        )
        terms = direct_terms.union(
            products.selectExpr("level", "other", "-load * other_load")
        )
        level_index = {level: i for i, level in enumerate(levels)}
        matrix = np.zeros((len(levels), len(levels)))
        for level, other, coefficient in (
            terms.groupBy("level", "other").sum("weight").collect()
        ):
            matrix[level_index[level], level_index[other]] = coefficient
        return matrix

    def with_response(self, levels: DataFrame) -> DataFrame:
        """Add ``response``, the product of the coefficient matrix and the ``direction`` vector."""
        directions = levels.select("level", "direction")
        loads, pairs = (
            lookup_join(df, directions, ["level"]) for df in (self._loads, self._pairs)
        )
        means = loads.groupBy("unit").agg(
            F.sum(F.expr("weight * direction / unit_weight")).alias("mean")
        )
        direct_terms = pairs.selectExpr(
            "other AS level", "weight * direction AS response"
        )
        absorbed_terms = lookup_join(self._loads, means, ["unit"]).selectExpr(
            "level", "-weight * mean AS response"
        )
        sum_exprs = [
            F.sum(name).alias(name)
            for name in (*levels.drop("level").columns, "response")
        ]
        return (
            union_all([levels, direct_terms, absorbed_terms])
            .groupBy("level")
            .agg(*sum_exprs)
        )


def _pseudo_inverse(block: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Invert the block, treating near-zero eigenvalues as 1. It is singular: only sums of effects are identifiable."""
    scale = np.outer(weights, weights) ** -0.5
    eigenvalues, eigenvectors = np.linalg.eigh(block * scale)
    return (
        eigenvectors
        / np.where(eigenvalues > 1e-9, eigenvalues, 1)
        @ eigenvectors.T
        * scale
    )


def _solve(equations: _NormalEquations) -> DataFrame:
    """Solve for the ``effect`` of each ``level`` using preconditioned conjugate gradients."""
    effect, residual, direction, response = map(
        F.col, ("effect", "residual", "direction", "response")
    )
    checkpointer = IterationCheckpointer()
    levels = checkpointer.advance(
        equations.right_side().withColumns(
            {"effect": F.lit(0.0), "direction": F.lit(0.0)}
        )
    )
    top_weights = dict(
        levels.select("level", "weight")
        .orderBy(F.desc("weight"), "level")
        .take(COUPLED_LEVELS)
    )
    coupled_levels = list(top_weights)
    block_inverse = _pseudo_inverse(
        equations.block(coupled_levels), np.array([*top_weights.values()], float)
    )

    mean_residual = residual / F.col("weight")
    is_coupled = F.col("level").isin(coupled_levels)
    stat_exprs = [
        F.count("*").alias("levels"),
        F.max(F.abs(mean_residual)).alias("largest"),
        F.map_from_entries(
            F.collect_list(F.when(is_coupled, F.struct("level", residual)))
        ).alias("coupled"),
        F.sum(F.when(is_coupled, 0).otherwise(mean_residual * residual)).alias(
            "size_of_rest"
        ),
    ]
    squared_norm = np.inf
    for iteration in count():
        stats = levels.agg(*stat_exprs).first()
        if not stats.levels or stats.largest <= TOLERANCE:
            return levels.select("level", "effect")
        if iteration > stats.levels + EXTRA_ITERATIONS:
            raise ArithmeticError(
                f"the additive fit doesn't converge: a mean residual of {stats.largest} is left"
            )
        residuals = np.array([stats.coupled[level] for level in coupled_levels])
        previous_squared_norm = squared_norm
        squared_norm = float(residuals @ block_inverse @ residuals + stats.size_of_rest)
        block_solution = F.map_from_arrays(
            F.lit(np.array(coupled_levels)), F.lit(block_inverse @ residuals)
        )
        next_direction = (
            F.coalesce(F.try_element_at(block_solution, "level"), mean_residual)
            + squared_norm / previous_squared_norm * direction
        )
        levels = checkpointer.advance(
            equations.with_response(levels.withColumn("direction", next_direction))
        )
        step_size = squared_norm / levels.agg(F.sum(direction * response)).first()[0]
        updates = {
            "effect": effect + step_size * direction,
            "residual": residual - step_size * response,
        }
        levels = levels.withColumns(updates).drop("response")


def fit_additive(
    cells: DataFrame, absorbed_factor: str, factors: Sequence[str]
) -> DataFrame:
    """Add ``fitted`` to the cells. ``absorbed_factor`` is the factor with the most levels; null counts as a level."""
    cells = materialize(cells)
    effects = _solve(_NormalEquations(cells, absorbed_factor, factors))
    residuals = cells.withColumn("_residual", F.col("value"))
    for factor in factors:
        joined = lookup_join(
            residuals.withColumn("level", _level_key(factor)), effects, ["level"]
        )
        residuals = joined.withColumn(
            "_residual", F.col("_residual") - F.col("effect")
        ).drop("effect")
    fitted = F.col("value") - F.col("_residual")
    return _demean(residuals, absorbed_factor, "_residual").select(
        *cells.columns, fitted.alias("fitted")
    )
