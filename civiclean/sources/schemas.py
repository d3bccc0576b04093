"""Schemas for all input tables.

Extract columns are all nullable strings, as values aren't validated until a cleaning job parses them.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql.types import (
    DataType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

REGION_COLUMNS = (
    "region_id",
    "region_name",
    "country",
    "total_population_2021",
    "area_sq_km",
    "num_local_authorities",
    "gdp_per_capita_gbp",
)

COUNCIL_COLUMNS = (
    "council_id",
    "council_name",
    "region_id",
    "region_name",
    "country",
    "population_2021",
    "area_sq_km",
    "urban_rural_classification",
    "deprivation_band",
    "imd_rank",
    "year_established",
)

# The extract truncates column names to 28 characters.
SUBSCORES = (
    "income_deprivation",
    "employment_deprivation",
    "education_skills_and_trainin",
    "health_deprivation_and_disab",
    "crime",
    "barriers_to_housing_and_serv",
    "living_environment",
    "children_and_young_people",
    "older_people",
    "geographic_access_to_service",
)

DEPRIVATION_COLUMNS = (
    "council_id",
    "council_name",
    "region_name",
    "reference_year",
    "overall_imd_score",
    "overall_imd_rank",
    "deprivation_band",
    *SUBSCORES,
)

# column1 is the spending id.
SPENDING_COLUMNS = (
    "column1",
    "council_id",
    "council_name",
    "region_name",
    "spend_year",
    "spend_category",
    "budget_gbp",
    "actual_spend_gbp",
    "variance_gbp",
    "pct_budget_utilised",
    "spend_per_capita_gbp",
    "funding_source",
)

ROAD_COLUMNS = (
    "record_id",
    "council_id",
    "council_name",
    "region_name",
    "survey_year",
    "road_type",
    "total_road_length_km",
    "pct_good_condition",
    "pct_satisfactory",
    "pct_poor",
    "pct_very_poor",
    "avg_condition_score",
    "maintenance_backlog_gbp",
    "survey_date",
)

PROJECT_COLUMNS = (
    "project_id",
    "council_id",
    "council_name",
    "region_name",
    "project_type",
    "project_name",
    "start_date",
    "planned_end_date",
    "actual_end_date",
    "budget_gbp",
    "actual_cost_gbp",
    "cost_variance_gbp",
    "planned_duration_months",
    "actual_duration_months",
    "delay_months",
    "status",
    "primary_delay_reason",
    "contractor",
    "consultant",
    "pct_complete",
)


def text_schema(columns: Iterable[str], /, **leading_fields: DataType) -> StructType:
    """Build a schema of string columns, preceded by any typed fields that a feed adds."""
    types = leading_fields | dict.fromkeys(columns, StringType())
    return StructType(
        [StructField(name, data_type) for name, data_type in types.items()]
    )


# The six source extracts read by the cleaning job.
RAW_SCHEMAS = {
    "raw_region": text_schema(REGION_COLUMNS),
    "local_authorities": text_schema(COUNCIL_COLUMNS),
    "infrastructure_spending": text_schema(SPENDING_COLUMNS),
    "road_conditions": text_schema(ROAD_COLUMNS),
    "deprivation_score": text_schema(DEPRIVATION_COLUMNS),
    "projects_register": text_schema(PROJECT_COLUMNS),
}

# Incremental feeds that arrive after the initial extracts.
FEED_SCHEMAS = {
    "council_updates": text_schema(
        COUNCIL_COLUMNS, update_id=LongType(), received_at=TimestampNTZType()
    ),
    "project_updates": text_schema(
        PROJECT_COLUMNS,
        update_id=LongType(),
        changed_at=TimestampNTZType(),
        received_at=TimestampNTZType(),
        change_type=StringType(),
    ),
    "spending_csv_lines": text_schema(
        ["line_text"], line_id=LongType(), file_name=StringType(), line_no=IntegerType()
    ),
}

SCHEMAS = RAW_SCHEMAS | FEED_SCHEMAS

# The intended primary key of each table. These are not enforced.
RAW_KEYS = {
    "local_authorities": "council_id",
    "infrastructure_spending": "column1",
    "road_conditions": "record_id",
    "deprivation_score": "council_id",
    "projects_register": "project_id",
}

# Tables with a council_id foreign key and denormalised copies of the council's name and region.
COUNCIL_CHILD_TABLES = (
    "infrastructure_spending",
    "road_conditions",
    "deprivation_score",
    "projects_register",
)
COUNCIL_TABLES = ("local_authorities", *COUNCIL_CHILD_TABLES)
