"""Cleaning rules for the spending returns."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from civiclean.functions import recovery
from civiclean.functions.numbers import MONEY, parse_currency, to_int
from civiclean.functions.recovery import PER_CAPITA, UTILISATION, FinanceColumns
from civiclean.operators.joins import lookup_join
from civiclean.plans.cleaning.councils import COUNCIL_KEY, select_populations
from civiclean.plans.cleaning.readings import as_decimal, parse_columns
from civiclean.sources.schemas import SPENDING_COLUMNS

CLEAN_SPENDING_COLUMNS = ("spend_id", *SPENDING_COLUMNS[1:])
FINANCE_COLUMNS = (
    "budget_gbp",
    "actual_spend_gbp",
    "variance_gbp",
    "pct_budget_utilised",
)

# Only budget and actual spend are expected to contain a pound sign or thousands separators.
SPENDING_PARSERS = {
    "spend_year": to_int,
    "budget_gbp": parse_currency,
    "actual_spend_gbp": parse_currency,
    "variance_gbp": as_decimal(MONEY),
    "pct_budget_utilised": as_decimal(UTILISATION),
    "spend_per_capita_gbp": as_decimal(PER_CAPITA),
}


def finance_columns() -> FinanceColumns:
    return FinanceColumns(*map(F.col, FINANCE_COLUMNS))


def parse_spending(raw_df: DataFrame) -> DataFrame:
    """Parse the spending columns without imputing missing values. Extra columns pass through."""
    parsed_df = raw_df.withColumns(
        parse_columns(SPENDING_COLUMNS[1:], SPENDING_PARSERS)
    )
    return parsed_df.withColumnRenamed("column1", "spend_id")


def recover_spending_measures(parsed_df: DataFrame) -> DataFrame:
    """Impute the four interdependent finance columns from recorded values and add ``candidate_actual_gbp``."""
    finance = finance_columns()
    return parsed_df.withColumns(
        {
            "budget_gbp": recovery.impute_budget(finance),
            "actual_spend_gbp": recovery.impute_actual(finance),
            "variance_gbp": recovery.impute_variance(finance),
            "pct_budget_utilised": recovery.impute_utilisation(finance),
            "candidate_actual_gbp": recovery.candidate_actual(finance),
        }
    )


def with_per_capita(spending_df: DataFrame, councils: DataFrame) -> DataFrame:
    """Impute missing per-capita spend from the candidate actual spend and the council's population.

    Most rows already have a value. These skip the lookup join, avoiding the shuffle that a large
    councils table requires.
    """
    recorded = F.col("spend_per_capita_gbp")
    imputed = recovery.impute_per_capita(
        recorded, F.col("candidate_actual_gbp"), F.col("population_2021")
    )
    imputed_df = (
        lookup_join(
            spending_df.filter(F.isnull(recorded)),
            select_populations(councils),
            COUNCIL_KEY,
        )
        .withColumn("spend_per_capita_gbp", imputed)
        .drop("population_2021")
    )
    return spending_df.filter(F.isnotnull(recorded)).unionByName(imputed_df)


def build_clean_spending(raw_df: DataFrame, councils: DataFrame) -> DataFrame:
    spending_df = recover_spending_measures(parse_spending(raw_df))
    return with_per_capita(spending_df, councils).select(*CLEAN_SPENDING_COLUMNS)
