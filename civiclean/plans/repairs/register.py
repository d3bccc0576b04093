"""Apply the repairs proposed by other jobs to the project register."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from civiclean.functions.columns import true_condition_names
from civiclean.functions.dates import parse_mixed_date
from civiclean.operators.frames import with_raw_struct
from civiclean.operators.joins import lookup_join
from civiclean.plans.cleaning.councils import COUNCIL_KEY
from civiclean.plans.cleaning.projects import (
    PROJECT_DATES,
    build_clean_projects,
    staged_projects,
)
from civiclean.plans.dataset import Dataset
from civiclean.plans.matching.labels import label_map
from civiclean.plans.matching.names import repair_orphan_keys
from civiclean.plans.repairs.dates import date_order_by_council
from civiclean.plans.repairs.gaps import derive_missing_costs
from civiclean.plans.repairs.keys import repair_council_ids
from civiclean.sources.tables import materialize_table
from civiclean.workspace import materialize

_COUNCIL_REFERENCE_COLUMNS = ["council_id", "council_name"]


def _build_council_repair_lookup(
    spark: SparkSession, source: str, staged_df: DataFrame
) -> DataFrame:
    """Map each council id and name pair that needs repair to its ``right_id`` and ``month_first`` flag.

    Combining the three repairs in one lookup lets them be applied to the wide register with a single join.
    """
    id_matches_df = repair_council_ids(spark, source).filter(
        "table_name = 'projects_register'"
    )
    name_matches_df = (
        repair_orphan_keys(spark, source)
        .select(*_COUNCIL_REFERENCE_COLUMNS, "matched_council_id")
        .distinct()
    )
    date_orders_df = date_order_by_council(spark, source).withColumnRenamed(
        "council_id", "right_id"
    )
    return materialize(
        staged_df.select(*_COUNCIL_REFERENCE_COLUMNS)
        .distinct()
        .transform(lookup_join, id_matches_df, COUNCIL_KEY)
        .transform(
            lookup_join, name_matches_df, _COUNCIL_REFERENCE_COLUMNS, nulls_match=True
        )
        .withColumn(
            "right_id", F.coalesce("listed_id", "matched_council_id", "council_id")
        )
        .transform(lookup_join, date_orders_df, ["right_id"])
        .select(
            *_COUNCIL_REFERENCE_COLUMNS,
            "right_id",
            (F.col("verdict") == "month_first").alias("month_first"),
        )
        .filter("month_first OR right_id IS DISTINCT FROM council_id")
    )


def repair_project_register(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Write a clean register with council ids, swapped dates, missing costs and project type labels repaired.

    Flags and derived dates are computed from the repaired values. ``repaired_columns`` lists the changed columns.
    """
    dataset = Dataset(spark, source)
    staged_df = staged_projects(with_raw_struct(dataset.raw("projects_register")))
    type_lookup_df = label_map(
        staged_df.unpivot([], ["project_type"], "column_name", "value")
    )
    type_lookup_df = materialize(
        type_lookup_df.selectExpr("spelling AS project_type", "standard")
    )
    joined_df = lookup_join(
        staged_df,
        _build_council_repair_lookup(spark, source, staged_df),
        _COUNCIL_REFERENCE_COLUMNS,
        nulls_match=True,
    )
    joined_df = lookup_join(joined_df, type_lookup_df, ["project_type"])

    replacements = {"council_id": "right_id", "project_type": "standard"}
    for name in PROJECT_DATES:
        replacements[name] = F.when(
            F.col("month_first"), parse_mixed_date(f"raw.{name}", ["month_first"])
        )
    repairs = {
        name: F.coalesce(value, name) for name, value in replacements.items()
    } | derive_missing_costs()
    changed_columns = true_condition_names(
        {name: ~F.equal_null(name, f"before.{name}") for name in repairs}
    )
    repaired_df = joined_df.withColumn("before", F.struct(*repairs)).withColumns(
        repairs
    )
    repaired_df = repaired_df.select(
        *staged_df.drop("raw").columns, changed_columns.alias("repaired_columns")
    )
    return materialize_table(
        build_clean_projects(repaired_df, dataset.councils), output, "repaired_projects"
    )
