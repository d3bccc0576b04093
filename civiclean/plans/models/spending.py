"""Budget estimation and anomaly detection models for spending lines."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from civiclean.functions.columns import sum_columns
from civiclean.functions.numbers import share
from civiclean.functions.recovery import impute_budget
from civiclean.operators.effects import fit_additive
from civiclean.operators.frames import derive_in_stages
from civiclean.operators.joins import lookup_join
from civiclean.operators.moments import score_outliers
from civiclean.plans.cleaning.councils import COUNCIL_KEY, select_populations
from civiclean.plans.cleaning.spending import FINANCE_COLUMNS, finance_columns
from civiclean.plans.dataset import RAW, Dataset
from civiclean.workspace import materialize

BUDGET_FACTORS = ["council_id", "spend_category", "spend_year"]

SIGNALS = (
    "budget_size",
    "share_spent",
    "actual",
    "variance",
    "utilisation",
    "per_capita",
)
# Discrepancies below this level (about 3% of the budget) are treated as noise.
SIGNAL_NOISE = 0.02


def _aggregate_by_factors(
    df: DataFrame, factors: list[str], value: Column
) -> DataFrame:
    return (
        df.groupBy(*factors)
        .agg(F.count(value).alias("weight"), F.avg(value).alias("value"))
        .filter("weight > 0")
    )


def _fit_budget_model(finances: DataFrame) -> DataFrame:
    """Return the mean log budget per council, category and year, with its fit as the sum of those three effects."""
    return fit_additive(
        _aggregate_by_factors(finances, BUDGET_FACTORS, F.log("budget_gbp")).dropna(),
        BUDGET_FACTORS[0],
        BUDGET_FACTORS[1:],
    )


def expected_budgets(spark: SparkSession, source: str, layer: str = RAW) -> DataFrame:
    """Compare each council's typical budget per category and year with the model's expected budget.

    Log budgets are fitted by least squares as the sum of council, category and year effects. The typical
    budget is the geometric mean; an amount in the wrong unit skews it far from the expected budget.
    """
    return _fit_budget_model(Dataset(spark, source, layer).finances).select(
        *BUDGET_FACTORS,
        F.col("weight").alias("row_count"),
        F.exp("value").alias("typical_budget"),
        F.exp("fitted").alias("expected_budget"),
    )


def with_expected_budget(lines: DataFrame) -> DataFrame:
    """Add ``expected_budget``, as computed by ``expected_budgets``, to clean spending lines. Reads the input twice."""
    expected = _fit_budget_model(lines).select(
        *BUDGET_FACTORS, F.exp("fitted").alias("expected_budget")
    )
    return lookup_join(lines, expected, BUDGET_FACTORS)


def _signed_log_scale(ratio: Column) -> Column:
    """Apply asinh, which is roughly linear near zero and logarithmic at large magnitudes.

    The sign is applied separately because Spark's asinh fails on large negative values.
    """
    return F.signum(ratio) * F.asinh(F.abs(ratio))


def _with_anomaly_signals(lines: DataFrame) -> DataFrame:
    """Add anomaly signals, using the median of four implied spend-to-budget ratios as the reference value."""
    budget = F.col("budget")
    spend_per_capita = F.col("spend_per_capita_gbp")
    budget_per_capita = share(budget, "population_2021")
    # Below one pound per capita, rounding to pence makes the implied amount unreliable.
    is_reliable = F.greatest(F.abs(spend_per_capita), F.abs(budget_per_capita)) >= 1
    implied_ratios = {
        "actual": _signed_log_scale(share("actual_spend_gbp", budget)),
        "variance": _signed_log_scale(1 + share("variance_gbp", budget)),
        "utilisation": _signed_log_scale(F.col("pct_budget_utilised") / 100.0),
        "per_capita": F.when(
            is_reliable, _signed_log_scale(share(spend_per_capita, budget_per_capita))
        ),
    }
    non_null_count = sum_columns(
        F.isnotnull(name).cast("int") for name in implied_ratios
    )
    median = F.get(
        F.sort_array(F.array(*implied_ratios), asc=False),
        F.shiftright(non_null_count, 1),
    )
    return derive_in_stages(
        lines,
        implied_ratios,
        {"budget_size": F.col("size") - F.col("fitted"), "share_spent": median},
        {name: F.col(name) - F.col("share_spent") for name in implied_ratios},
    )


def score_spending_anomalies(spark: SparkSession, source: str) -> DataFrame:
    """Compute a multivariate anomaly score for each spending line.

    Typical lines score below 2, and lines with no usable signals get null. ``oddest_signal`` names the most
    anomalous signal: an unusual ``budget_size`` for the council and category, an extreme ``share_spent``,
    or an ``actual``, ``variance``, ``utilisation`` or ``per_capita`` value inconsistent with the others.
    """
    dataset = Dataset(spark, source)
    group_keys = ["council_id", "spend_category"]
    output_columns = [
        "spend_id",
        *group_keys,
        "spend_year",
        *FINANCE_COLUMNS,
        "spend_per_capita_gbp",
    ]
    lines = materialize(
        dataset.recorded_finances.select(
            *output_columns, impute_budget(finance_columns()).alias("budget")
        )
    )
    lines = lines.withColumn(
        "size", F.log1p(F.abs(F.coalesce("budget", "actual_spend_gbp")))
    )
    baseline = fit_additive(
        _aggregate_by_factors(lines, group_keys, F.col("size")).dropna(
            subset=COUNCIL_KEY
        ),
        group_keys[0],
        group_keys[1:],
    )
    group_lookup = lookup_join(
        baseline.select(*group_keys, "fitted"),
        select_populations(dataset.councils),
        COUNCIL_KEY,
    )
    signals = materialize(
        _with_anomaly_signals(
            lookup_join(lines, group_lookup, group_keys, nulls_match=True)
        ).select(*output_columns, *SIGNALS)
    )
    return score_outliers(
        signals, SIGNALS, SIGNAL_NOISE, "anomaly_score", "oddest_signal"
    ).drop(*SIGNALS)
