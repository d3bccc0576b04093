"""Cleaning rules for the regions table."""

from __future__ import annotations

from pyspark.sql import DataFrame

from civiclean.functions.numbers import parse_grouped_int, to_int
from civiclean.functions.text import to_bounded_text, trim_text
from civiclean.operators.frames import project_columns


def build_clean_regions(raw_df: DataFrame) -> DataFrame:
    """Limit string lengths and parse counts. This is the region reference table, so aliases are not resolved."""
    columns = {
        "region_id": to_bounded_text("region_id", 10),
        "region_name": to_bounded_text(trim_text("region_name"), 50),
        "country": to_bounded_text("country", 20),
        "total_population_2021": parse_grouped_int("total_population_2021"),
        "area_sq_km": parse_grouped_int("area_sq_km"),
        "num_local_authorities": to_int("num_local_authorities"),
        # Downstream consumers depend on this misspelt column name.
        "gdp_per_capital_gbp": parse_grouped_int("gdp_per_capita_gbp"),
    }
    return project_columns(raw_df, columns)
