"""Imputation of missing values from related columns."""

from __future__ import annotations

from collections.abc import Mapping
from decimal import Decimal
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from civiclean.functions.columns import (
    ColumnOrName,
    sum_columns,
    all_not_null,
    first_match,
)
from civiclean.functions.numbers import MONEY, fit, rounded_ratio

UTILISATION = DecimalType(10, 1)
PER_CAPITA = DecimalType(10, 2)
ONE_PERCENT = Decimal("0.01")


class FinanceColumns(NamedTuple):
    """The reported measures of a spending record. Any two of them determine the others.

    variance = actual - budget, and utilisation = 100 * actual / budget.
    """

    budget: Column
    actual: Column
    variance: Column
    utilisation: Column

    # These results are unrounded. The divisors have low precision, so enough digits remain to round correctly later.
    def budget_by_actual(self) -> Column:
        return F.try_divide(self.actual * 100, self.utilisation)

    def budget_by_variance(self) -> Column:
        return F.try_divide(self.variance * 100, self.utilisation - 100)

    def actual_by_budget(self) -> Column:
        return self.budget * self.utilisation * ONE_PERCENT


def fill_missing(reported: ColumnOrName, *fallbacks: ColumnOrName) -> Column:
    """Fill nulls with the first non-null fallback. Reported values are kept even if they are incorrect."""
    return F.coalesce(reported, *fallbacks)


def _apply_first_formula(
    *formulas: tuple[Column, Column, Column], default: Column | None = None
) -> Column:
    """Return the result of the first (input, input, result) formula with non-null inputs, rounded to pence.

    Formulas are selected by their inputs, so one that divides by zero returns null instead of falling through.
    """
    rules = [
        (all_not_null(left, right), fit(result, MONEY))
        for left, right, result in formulas
    ]
    return first_match(rules, default)


def impute_budget(finance: FinanceColumns) -> Column:
    budget, actual, variance, utilisation = finance
    candidate = _apply_first_formula(
        (actual, variance, actual - variance),
        (actual, utilisation, finance.budget_by_actual()),
        (variance, utilisation, finance.budget_by_variance()),
    )
    return fill_missing(budget, candidate)


def candidate_actual(finance: FinanceColumns) -> Column:
    """Derive actual spend from the other measures, falling back to the reported value if no formula applies."""
    budget, actual, variance, utilisation = finance
    return _apply_first_formula(
        (budget, variance, budget + variance),
        (budget, utilisation, finance.actual_by_budget()),
        (variance, utilisation, finance.budget_by_variance() + variance),
        default=actual,
    )


def impute_actual(finance: FinanceColumns) -> Column:
    return fill_missing(finance.actual, candidate_actual(finance))


def impute_variance(finance: FinanceColumns) -> Column:
    budget, actual, variance, utilisation = finance
    candidate = _apply_first_formula(
        (actual, budget, actual - budget),
        (actual, utilisation, actual - finance.budget_by_actual()),
        (budget, utilisation, finance.actual_by_budget() - budget),
    )
    return fill_missing(variance, candidate)


def impute_utilisation(finance: FinanceColumns) -> Column:
    budget, actual, variance, utilisation = finance
    filled_actual = fill_missing(actual, budget + variance)
    filled_budget = fill_missing(budget, actual - variance)
    return fill_missing(
        utilisation, rounded_ratio(filled_actual * 100, filled_budget, UTILISATION)
    )


def per_capita(amount: Column, population: Column) -> Column:
    return fit(F.try_divide(amount, population), PER_CAPITA)


def impute_per_capita(reported: Column, amount: Column, population: Column) -> Column:
    return fill_missing(reported, per_capita(amount, population))


def weighted_score(weights: Mapping[str, Decimal]) -> Column:
    """Return the weighted sum of percentage columns, or null if any is null, even one with zero weight."""
    return (
        sum_columns(F.col(name) * weight for name, weight in weights.items())
        * ONE_PERCENT
    )


def impute_weighted_score(
    reported: ColumnOrName, weights: Mapping[str, Decimal], target: DecimalType
) -> Column:
    """Fill null scores with the weighted score, then round all scores to the target type."""
    return fit(fill_missing(reported, weighted_score(weights)), target)


def reconcile_durations(
    planned_col: str, actual_col: str, delay_col: str
) -> dict[str, Column]:
    """Return ``withColumns`` expressions that recompute actual duration and delay from each other's reported value.

    Non-null values are overwritten too. A column is left unchanged if an input is null
    or the result overflows.
    """
    return {
        actual_col: F.coalesce(F.try_add(planned_col, delay_col), actual_col),
        delay_col: F.coalesce(F.try_subtract(actual_col, planned_col), delay_col),
    }
