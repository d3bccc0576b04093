"""Reports on roads and projects, and a per-council profile that combines all tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from civiclean.functions.columns import all_not_null
from civiclean.functions.flags import GOOD_SURVEY, VALID
from civiclean.functions.numbers import MONEY_TOTAL, fit, share
from civiclean.functions.text import firm_key
from civiclean.operators.frames import filter_rows, unpivot_cases
from civiclean.operators.ordered import rank_descending
from civiclean.plans.dataset import RAW, Dataset
from civiclean.sources.tables import materialize_table


def _select_valid_roads(dataset: Dataset, *columns: str) -> DataFrame:
    return filter_rows(
        dataset.roads,
        F.col("survey_quality_flag") == GOOD_SURVEY,
        "survey_quality_flag",
        *columns,
    )


def road_condition_trend(
    spark: SparkSession, source: str, layer: str = RAW
) -> DataFrame:
    """Track length-weighted road condition and the maintenance backlog, using only valid surveys.

    Returns one row per region, road type and year, with the previous calendar year's score where available.
    """
    road_keys = ["region_name", "road_type"]
    year = "survey_year"
    length = "total_road_length_km"
    score = "avg_condition_score"
    backlog = "maintenance_backlog_gbp"
    yearly_df = (
        _select_valid_roads(
            Dataset(spark, source, layer), *road_keys, year, length, score, backlog
        )
        .filter(all_not_null(*road_keys, year) & (F.col(length) > 0))
        .groupBy(*road_keys, year)
        .agg(
            F.count("*").alias("surveys"),
            share(F.sum(F.col(score) * F.col(length)), F.sum(length)).alias(
                "weighted_score"
            ),
            F.sum(backlog).alias("backlog_gbp"),
        )
    )
    previous_year_window = (
        Window.partitionBy(*road_keys)
        .orderBy(F.col(year).cast("long"))
        .rangeBetween(-1, -1)
    )
    return yearly_df.withColumn(
        "previous_score", F.max("weighted_score").over(previous_year_window)
    )


def contractor_overrun_ranking(
    spark: SparkSession, source: str, layer: str = RAW
) -> DataFrame:
    """Rank contractors by total cost overrun on completed projects, and count how many of those were late.

    Names that differ only in case, punctuation or legal form are treated as one contractor. Ties share a rank.
    """
    completed_df = Dataset(spark, source, layer).flagged_projects.filter(
        "status = 'Completed'"
    )
    columns = (
        firm_key("contractor").alias("firm_key"),
        "budget_gbp",
        "actual_cost_gbp",
        "delay_months",
    )
    overrun = F.sum("actual_cost_gbp") - F.sum("budget_gbp")
    contractors_df = (
        filter_rows(
            completed_df,
            all_not_null("firm_key", "actual_cost_gbp") & (F.col("budget_gbp") > 0),
            *columns,
        )
        .groupBy("firm_key")
        .agg(
            F.count("*").alias("projects"),
            F.count_if(F.col("delay_months") > 0).alias("late_projects"),
            fit(overrun, MONEY_TOTAL).alias("overrun_gbp"),
            share(overrun, F.sum("budget_gbp")).alias("overrun_share"),
        )
    )
    return rank_descending(contractors_df, [], "overrun_gbp", "overrun_rank")


def open_projects_by_month(
    spark: SparkSession, source: str, layer: str = RAW
) -> DataFrame:
    """Report the number and total budget of projects scheduled to be open, by region and month.

    Uses a running sum of deltas: each project is added in its start month and subtracted in its end month,
    so long projects are no more expensive to process than short ones.
    """
    start = "start_date"
    end = "derived_planned_end_date"
    is_scheduled = F.isnotnull("region_name") & (F.col(end) > F.col(start))
    events = unpivot_cases(
        "event",
        start={"day": start, "change": F.lit(1)},
        end={"day": end, "change": F.lit(-1)},
    )
    monthly_df = (
        filter_rows(
            Dataset(spark, source, layer).flagged_projects,
            is_scheduled,
            "region_name",
            "budget_gbp",
            start,
            end,
        )
        .select("region_name", "budget_gbp", events)
        .groupBy("region_name", F.trunc("day", "month").alias("month_start"))
        .agg(
            F.count_if(F.col("event") == "start").alias("started"),
            F.count_if(F.col("event") == "end").alias("ended"),
            F.sum(F.col("change") * F.zeroifnull("budget_gbp")).alias("budget_change"),
        )
    )
    # Aggregating to one row per month bounds the window partition size.
    cumulative_window = Window.partitionBy("region_name").orderBy("month_start")
    return monthly_df.withColumns(
        {
            "open_projects": F.sum(F.col("started") - F.col("ended")).over(
                cumulative_window
            ),
            "open_budget_gbp": fit(
                F.sum("budget_change").over(cumulative_window), MONEY_TOTAL
            ),
        }
    ).drop("budget_change")


def _build_council_profiles(dataset: Dataset) -> DataFrame:
    """Build council profiles, aggregating each table to one row per council first to avoid join fan-out."""
    row_count = F.count("*")
    spending_df = dataset.finances.groupBy("council_id").agg(
        row_count.alias("spending_rows"),
        F.sum("actual_spend_gbp").alias("actual_spend_gbp"),
    )
    valid_roads_df = _select_valid_roads(dataset, "council_id", "avg_condition_score")
    roads_df = valid_roads_df.groupBy("council_id").agg(
        row_count.alias("good_surveys"),
        share(F.sum("avg_condition_score"), row_count).alias("mean_road_score"),
    )
    valid_scores_df = dataset.deprivation.filter(
        F.col("imd_score_quality_flag") == VALID
    )
    deprivation_df = valid_scores_df.groupBy("council_id").agg(
        F.max_by(
            "overall_imd_score", F.struct("reference_year", "overall_imd_score")
        ).alias("imd_score")
    )
    projects_df = dataset.flagged_projects.groupBy("council_id").agg(
        row_count.alias("projects"),
        F.count_if(F.col("status") == "Delayed").alias("delayed_projects"),
    )
    profile_df = dataset.listed_councils.select(
        "council_id", "region_name", "population_2021"
    )
    for summary_df in (spending_df, roads_df, deprivation_df, projects_df):
        profile_df = profile_df.join(summary_df, "council_id", "left")
    return profile_df.fillna(
        0, ["spending_rows", "good_surveys", "projects", "delayed_projects"]
    )


def council_profile(
    spark: SparkSession, source: str, output: str | None = None, layer: str = RAW
) -> DataFrame:
    """Write one row per council summarising its spending, road condition, deprivation and projects."""
    return materialize_table(
        _build_council_profiles(Dataset(spark, source, layer)),
        output,
        "council_profile",
    )


def deprivation_gradient(
    spark: SparkSession, source: str, layer: str = RAW
) -> DataFrame:
    """Compute the slope index of inequality for road condition, project delays and per-capita spend.

    For each region and overall, the population is ranked from 0 (least deprived) to 1 (most deprived) by council
    deprivation score. ``gap`` is the slope of the population-weighted least-squares fit of a measure against that rank.
    """
    measures = unpivot_cases(
        "measure",
        road_score={"value": "mean_road_score"},
        delayed_share={"value": share("delayed_projects", "projects")},
        spend_per_head={"value": share("actual_spend_gbp", "population_2021")},
    )
    scopes = unpivot_cases(
        "scope", region={"region_name": "region_name"}, all={"region_name": F.lit(None)}
    )
    group_keys = ["measure", "scope", "region_name"]
    population = F.col("people")
    by_score_df = (
        _build_council_profiles(Dataset(spark, source, layer))
        .filter("imd_score IS NOT NULL AND population_2021 > 0")
        .select(
            "region_name",
            "imd_score",
            F.col("population_2021").alias("people"),
            measures,
        )
        .filter("value IS NOT NULL")
        .select("measure", "imd_score", "people", "value", scopes)
        .groupBy(*group_keys, "imd_score")
        .agg(
            F.count("*").alias("councils"),
            F.sum(population).alias("people"),
            F.expr("sum(people * value) AS total"),
        )
    )
    # Each partition has at most one row per score from 0.00 to 100.00. Its population-weighted mean rank is 0.5.
    cumulative_population = F.sum(population).over(
        Window.partitionBy(*group_keys).orderBy("imd_score")
    )
    relative_rank = (cumulative_population - population / 2) / F.sum(population).over(
        Window.partitionBy(*group_keys)
    )
    offset = F.col("offset")
    return (
        by_score_df.withColumn("offset", relative_rank - 0.5)
        .groupBy(*group_keys)
        .agg(
            F.sum("councils").alias("councils"),
            F.sum(population).alias("population"),
            share(F.sum("total"), F.sum(population)).alias("mean_value"),
            share(
                F.sum(offset * F.col("total")), F.sum(offset * offset * population)
            ).alias("gap"),
        )
    )
