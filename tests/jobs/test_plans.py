"""Test the physical plans of the queries that process the most data."""

import re

import pytest

from civiclean.operators import sampling
from civiclean.plans.checks.projects import check_out_of_range, review_sample
from civiclean.plans.cleaning.projects import build_clean_projects, staged_projects
from civiclean.plans.dataset import Dataset
from civiclean.plans.incremental.batches import get_pending_monthly_batches
from civiclean.plans.reports.spending import regional_spending_rollup
from civiclean.sources.tables import Namespace
from tests.support import SKEW_JOIN_SETTINGS, get_final_plan, session_settings

# The JVM does not JIT-compile methods above this size, and interpreting them is several times slower.
JIT_METHOD_SIZE_LIMIT = 8000


@pytest.fixture
def data(spark, typical_source):
    return Dataset(spark, typical_source)


@pytest.mark.parametrize(
    "view", ["regions", "finances", "roads", "deprivation", "flagged_projects"]
)
def test_row_level_cleaning_has_no_shuffle_or_python_udf(data, view):
    assert not re.search("Exchange|Python", get_final_plan(getattr(data, view)))


def test_councils_are_partially_aggregated_before_single_shuffle(data):
    plan = get_final_plan(data.councils)
    assert plan.count("Exchange") == 1
    assert plan.index("Exchange") < plan.index("partial_min_by")


def test_only_rows_missing_per_capita_spend_are_shuffled(data, as_if_large):
    reported_plan, derived_plan = get_final_plan(data.spending).split("SortMergeJoin")
    assert reported_plan.count("FileScan") == 1 and "Exchange" not in reported_plan
    assert derived_plan.count("FileScan") == 2 and "Exchange" in derived_plan


def test_clean_tables_do_not_rescan_raw_councils(data):
    input_files = [
        file for df in data.clean_tables().values() for file in df.inputFiles()
    ]
    assert not any("local_authorities" in file for file in input_files)


def test_check_prunes_unused_columns(spark, typical_source):
    plan = get_final_plan(check_out_of_range(spark, typical_source))
    assert "ReadSchema: struct<project_id:string,pct_complete:string>" in plan


def test_report_parses_each_column_once(spark, typical_source):
    assert (
        get_final_plan(regional_spending_rollup(spark, typical_source)).count("RLIKE")
        == 5
    )


def test_monthly_batch_filter_is_pushed_down(spark, data):
    batches = get_pending_monthly_batches(
        data.raw("project_updates"), Namespace(spark).table("new")
    )
    assert re.search(
        r"PushedFilters: .*GreaterThanOrEqual\(received_at",
        get_final_plan(batches[1][0]),
    )


def test_sampling_applies_partial_group_limit_before_shuffle(
    spark, typical_source, monkeypatch
):
    plans = []
    monkeypatch.setattr(
        sampling, "materialize", lambda df: plans.append(get_final_plan(df)) or df
    )
    review_sample(spark, typical_source)
    assert re.search("WindowGroupLimit .* Partial", plans[0])


def test_skewed_council_partition_is_split_across_tasks(spark, data, as_if_large):
    projects_df = data.raw("projects_register")
    hot_key_df = projects_df.filter("council_id = 'LA00000001'")
    for _ in range(12):
        projects_df = projects_df.union(hot_key_df)
    with session_settings(spark, SKEW_JOIN_SETTINGS):
        assert "skew=true" in get_final_plan(
            build_clean_projects(staged_projects(projects_df), data.councils)
        )


@pytest.mark.parametrize(
    "view", ["councils", "spending", "roads", "deprivation", "projects"]
)
def test_generated_methods_stay_below_jit_size_limit(spark, data, capsys, view):
    with session_settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        getattr(data, view).explain("codegen")
    method_sizes = re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)
    assert max(map(int, method_sizes)) < JIT_METHOD_SIZE_LIMIT
