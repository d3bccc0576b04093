"""Repair spending lines entered in the wrong unit or with a mistyped council id or label."""

from __future__ import annotations

from decimal import Decimal
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from civiclean.functions.columns import first_match, true_condition_names
from civiclean.functions.numbers import MONEY, fit, share, remove_chars
from civiclean.functions.recovery import UTILISATION, per_capita
from civiclean.operators.joins import lookup_join
from civiclean.plans.cleaning.councils import COUNCIL_KEY, select_populations
from civiclean.plans.cleaning.spending import (
    CLEAN_SPENDING_COLUMNS,
    FINANCE_COLUMNS,
    recover_spending_measures,
)
from civiclean.plans.dataset import Dataset
from civiclean.plans.matching.labels import LABEL_COLUMNS, label_map
from civiclean.plans.models.spending import BUDGET_FACTORS, with_expected_budget
from civiclean.plans.repairs.keys import match_unlisted_council_ids
from civiclean.sources.tables import materialize_table
from civiclean.workspace import materialize


class Unit(NamedTuple):
    pounds: Decimal
    # A budget is assumed to be in this unit if its ratio to the expected budget falls in this range.
    ratios: tuple[float, float]


POUNDS = "pounds"
# Units in which amounts are sometimes entered by mistake.
WRONG_UNITS = {
    "pence": Unit(Decimal("0.01"), (20, 500)),
    "thousands": Unit(Decimal("1000"), (0.0002, 0.01)),
}
# A utilisation below this may be a fraction that was entered in place of a percentage.
MAX_FRACTION = 2


def _with_recorded_unit(recorded_df: DataFrame) -> DataFrame:
    """Recover missing measures, keep the originals in ``recorded``, and add ``expected_budget`` and ``recorded_unit``.

    The unit is inferred only from recorded budgets, since a recovered budget inherits any scale error in its inputs.
    """
    recovered_df = materialize(
        recover_spending_measures(
            recorded_df.withColumn("recorded", F.struct(*FINANCE_COLUMNS))
        )
    )
    ratio = share("recorded.budget_gbp", "expected_budget")
    inferred_unit = first_match(
        [(ratio.between(*unit.ratios), name) for name, unit in WRONG_UNITS.items()],
        POUNDS,
    )
    return with_expected_budget(recovered_df).withColumn("recorded_unit", inferred_unit)


def _convert_to_pounds(spending_df: DataFrame) -> DataFrame:
    """Convert budgets and actuals in the wrong unit to pounds, recomputing variance to keep them consistent."""
    scale_factor = first_match(
        [
            (F.col("recorded_unit") == name, unit.pounds)
            for name, unit in WRONG_UNITS.items()
        ]
    )
    budget, actual = (
        fit(F.col(name) * scale_factor, MONEY)
        for name in ("budget_gbp", "actual_spend_gbp")
    )
    converted = {
        "budget_gbp": budget,
        "actual_spend_gbp": actual,
        "variance_gbp": fit(actual - budget, MONEY),
    }
    return spending_df.withColumns(
        {name: F.nvl2(scale_factor, value, name) for name, value in converted.items()}
    )


def repair_budget_units(spark: SparkSession, source: str) -> DataFrame:
    """Find lines whose amounts are in pence or thousands, or whose utilisation is a fraction, and propose repairs.

    ``findings`` lists the issues, and the measures are returned both as recorded and as they would be cleaned after
    repair. A utilisation is flagged as a ``fraction`` if it is about a hundredth of the value implied by the line's
    recorded amounts or, failing that, by its actual spend and expected budget.
    """
    recorded_df = Dataset(spark, source).recorded_finances.select(
        "spend_id", *BUDGET_FACTORS, *FINANCE_COLUMNS
    )
    recorded_columns = {name: F.col(f"recorded.{name}") for name in FINANCE_COLUMNS}
    budget, actual, variance, utilisation = recorded_columns.values()
    spend_ratio = share(
        F.coalesce(actual, budget + variance),
        F.coalesce(budget, actual - variance, "expected_budget"),
    )
    is_understated = share(100 * spend_ratio, utilisation).between(
        *WRONG_UNITS["pence"].ratios
    )
    is_fraction = (utilisation > 0) & (utilisation < MAX_FRACTION) & is_understated
    percentage = F.when(is_fraction, fit(utilisation * 100, UTILISATION)).otherwise(
        utilisation
    )
    findings = true_condition_names(
        {
            **{name: F.col("recorded_unit") == name for name in WRONG_UNITS},
            "fraction": is_fraction,
        }
    )

    flagged_df = (
        _with_recorded_unit(recorded_df)
        .withColumn("findings", findings)
        .filter("findings <> ''")
    )
    repaired_df = _convert_to_pounds(
        recover_spending_measures(
            flagged_df.withColumns(
                recorded_columns | {"pct_budget_utilised": percentage}
            )
        )
    )
    repaired_columns = [
        F.col(name).alias(f"repaired_{name}") for name in FINANCE_COLUMNS
    ]
    return repaired_df.select(
        "spend_id",
        *BUDGET_FACTORS,
        "findings",
        "expected_budget",
        "recorded.*",
        *repaired_columns,
    )


def _with_repaired_names(spending_df: DataFrame, councils: DataFrame) -> DataFrame:
    """Replace mistyped council ids with the listed ids, and labels with their most frequent spelling."""
    normalized_id = F.lower(remove_chars("council_id", " \t\u00a0"))
    lookups = {
        "council_id": materialize(
            match_unlisted_council_ids(
                spending_df.select("council_id").distinct(), councils, normalized_id
            )
        )
    }
    label_columns = LABEL_COLUMNS["infrastructure_spending"]
    labels_df = spending_df.unpivot([], label_columns, "column_name", "value")
    label_lookup_df = materialize(label_map(labels_df).filter("spelling <> standard"))
    for name in label_columns:
        lookups[name] = label_lookup_df.filter(F.col("column_name") == name).select(
            "spelling", "standard"
        )
    for name, lookup_df in lookups.items():
        joined_df = lookup_join(
            spending_df, lookup_df.toDF(name, "replacement"), [name]
        )
        spending_df = joined_df.withColumn(name, F.coalesce("replacement", name)).drop(
            "replacement"
        )
    return spending_df


def repair_spending_returns(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Write clean spending with council ids, labels and units repaired; ``recorded_unit`` holds the original unit.

    For lines entered in pence or thousands, variance and per-capita spend are recomputed from the converted
    amounts, overwriting any recorded values. All other lines keep their values.
    """
    dataset = Dataset(spark, source)
    councils_df = materialize(select_populations(dataset.councils))
    spending_df = _with_recorded_unit(
        _with_repaired_names(dataset.recorded_finances, councils_df)
    )
    converted_df = lookup_join(
        _convert_to_pounds(spending_df), councils_df, COUNCIL_KEY
    )
    population = F.col("population_2021")
    cleaned_per_capita = F.coalesce(
        "spend_per_capita_gbp", per_capita(F.col("candidate_actual_gbp"), population)
    )
    recomputed_per_capita = per_capita(F.col("actual_spend_gbp"), population)
    spend_per_capita = F.when(
        F.col("recorded_unit") == POUNDS, cleaned_per_capita
    ).otherwise(recomputed_per_capita)
    repaired_df = converted_df.withColumn(
        "spend_per_capita_gbp", spend_per_capita
    ).select(*CLEAN_SPENDING_COLUMNS, "recorded_unit")
    return materialize_table(repaired_df, output, "repaired_spending")
