"""Tests that approximate or nondeterministic jobs stay within their error bounds relative to exact results."""

import json
import math
from bisect import bisect_left, bisect_right
from collections import Counter
from decimal import Decimal

import pyarrow.parquet as pq
import pytest

from civiclean.plans.checks.projects import review_sample
from civiclean.plans.matching.names import near_duplicate_projects
from civiclean.plans.profiling import estimates
from civiclean.plans.profiling.columns import preview_raw_tables
from civiclean.sources.schemas import RAW_SCHEMAS
from tests.support import assert_same_rows, run_spec, write_tables


@pytest.fixture(params=["larger_source", "awkward_source"])
def source(request) -> str:
    return request.getfixturevalue(request.param)


def values(source: str, table: str, column: str) -> list[str]:
    return (
        pq.read_table(f"{source}/{table}.parquet", columns=[column])[column]
        .drop_null()
        .to_pylist()
    )


def test_preview_returns_ten_source_rows_per_table(spark, awkward_source):
    preview_rows = preview_raw_tables(spark, awkward_source).collect()
    for table in RAW_SCHEMAS:
        table_preview = [row for row in preview_rows if row.table_name == table]
        raw_rows = Counter(
            tuple(row.items())
            for row in pq.read_table(f"{awkward_source}/{table}.parquet").to_pylist()
        )
        assert sorted(row.row_no for row in table_preview) == list(range(1, 11))
        assert (
            not Counter(
                tuple(json.loads(row.row_json).items()) for row in table_preview
            )
            - raw_rows
        )


def test_approx_distinct_counts_are_within_five_percent(spark, source):
    profile = estimates.approx_distinct_profile(spark, source).collect()
    assert len(profile) == sum(map(len, RAW_SCHEMAS.values()))
    for table, column, non_null_count, estimate in profile:
        column_values = values(source, table, column)
        assert non_null_count == len(column_values)
        assert estimate == pytest.approx(len(set(column_values)), rel=0.05)


def test_duplicate_rows_do_not_change_distinct_estimate(spark, tmp_path):
    rows = [{"column1": str(i)} for i in range(60_000)]
    unique = write_tables(tmp_path / "once", infrastructure_spending=rows)
    duplicated = write_tables(
        tmp_path / "twice", infrastructure_spending=rows[::-1] + rows
    )
    assert_same_rows(
        *[
            estimates.approx_distinct_profile(spark, path).drop("filled")
            for path in (unique, duplicated)
        ]
    )


def test_frequent_values_include_all_heavy_hitters_and_exclude_rare_values(
    spark, source
):
    results = estimates.approx_frequent_values(spark, source).collect()
    for column in RAW_SCHEMAS["infrastructure_spending"].names:
        counts = Counter(values(source, "infrastructure_spending", column))
        non_null_count, reported = counts.total(), {
            row.raw_text: row for row in results if row.column_name == column
        }
        assert {
            value for value, count in counts.items() if count >= 0.01 * non_null_count
        } <= reported.keys()
        for value, row in reported.items():
            assert row.filled == non_null_count
            assert counts[value] >= 0.005 * non_null_count
            assert row.count_estimate == pytest.approx(
                counts[value], abs=0.002 * non_null_count
            )


def test_approx_key_overlaps_are_within_five_percent(spark, source):
    overlaps = estimates.approx_key_overlap(spark, source).collect()
    assert len(overlaps) == 10
    for row in overlaps:
        keys_a, keys_b = (
            {key.strip(" ") for key in values(source, table, "council_id")}
            for table in row[:2]
        )
        assert row.table_a < row.table_b
        assert row[2:] == pytest.approx(
            (len(keys_a), len(keys_b), len(keys_a & keys_b)), rel=0.05
        )


def test_approx_percentiles_are_input_values_within_rank_tolerance(spark, source):
    spending_pdf = (
        run_spec(source, "clean_spending")
        .to_pandas()
        .dropna(subset=["spend_category", "actual_spend_gbp"])
    )
    amounts = {
        name: sorted(group)
        for name, group in spending_pdf.groupby("spend_category")["actual_spend_gbp"]
    }
    percentiles = estimates.approx_spending_quantiles(spark, source).collect()
    assert len(percentiles) == 5 * len(amounts)
    for category, percentile, count, amount in percentiles:
        min_rank = bisect_left(amounts[category], amount) + 1
        max_rank = bisect_right(amounts[category], amount)
        tolerance = 0.002 * count + 1
        assert count == len(amounts[category])
        assert min_rank <= max_rank
        assert min_rank - tolerance <= percentile * count / 100 <= max_rank + tolerance


def test_quantile_sketch_preserves_precision_of_max_amount(spark, tmp_path):
    max_amount = "9999999999999999.99"
    rows = [
        {"spend_category": "a", "actual_spend_gbp": max_amount},
        {"spend_category": "no amounts"},
    ]
    percentiles_df = estimates.approx_spending_quantiles(
        spark, write_tables(tmp_path, infrastructure_spending=rows)
    )
    assert [row.amount_gbp for row in percentiles_df.collect()] == [
        Decimal(max_amount)
    ] * 5


def test_review_sample_has_up_to_100_source_rows_per_stratum(spark, source):
    flagged_table = run_spec(source, "flag_duration_gap")
    stratum_sizes = Counter(flagged_table["duration_diff_flag"].to_pylist())
    sample_df = review_sample(spark, source)
    expected = [
        (flag, i + 1, size)
        for flag, size in stratum_sizes.items()
        for i in range(min(size, 100))
    ]
    assert_same_rows(
        sample_df.select("duration_diff_flag", "sample_no", "stratum_rows"), expected
    )
    sampled_rows = Counter(
        map(tuple, sample_df.select(*flagged_table.column_names).collect())
    )
    assert not sampled_rows - Counter(
        tuple(row.values()) for row in flagged_table.to_pylist()
    )


@pytest.mark.parametrize("fixture", ["typical_source", "awkward_source"])
def test_near_duplicates_have_no_false_positives_and_high_recall(
    spark, request, fixture
):
    source = request.getfixturevalue(fixture)
    expected = Counter(
        tuple(row.values())
        for row in run_spec(source, "all_near_duplicate_projects").to_pylist()
    )
    actual = Counter(map(tuple, near_duplicate_projects(spark, source).collect()))
    assert actual
    assert not actual - expected
    assert len(expected - actual) <= math.ceil(0.01 * len(expected))
