"""Test jobs on small inputs against hand-computed results. The data errors in these inputs are synthetic."""

from datetime import date, datetime
from decimal import Decimal

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from civiclean.catalog import batch_jobs
from civiclean.operators.frames import create_literal_df
from civiclean.plans.incremental.versions import diff_against_version
from civiclean.sources.schemas import SCHEMAS
from civiclean.sources.tables import Namespace, scan_table
from tests.support import assert_same_rows, write_rows, write_tables

JOBS = batch_jobs()


def rows(columns: str, *values: tuple) -> list[dict]:
    return [dict(zip(columns.split(), row, strict=True)) for row in values]


@pytest.fixture
def run(spark, tmp_path):
    return lambda job, *options, **tables: JOBS[job](
        spark, write_tables(tmp_path / job, **tables), *options
    )


def test_recovery_trail(run):
    trail_df = run(
        "recovery_trail",
        local_authorities=rows("council_id population_2021", ("A", "4")),
        infrastructure_spending=rows(
            "column1 council_id budget_gbp actual_spend_gbp variance_gbp pct_budget_utilised spend_per_capita_gbp",
            ("gaps", "A", "n/a", "£90", "-10", None, None),
            ("whole", "A", "100", "90", "5", "1", "7"),
            ("hopeless", "A", "100", None, None, None, None),
        ),
    )
    recovered_cells = [
        ("budget_gbp", "n/a", 100),
        ("pct_budget_utilised", None, 90),
        ("spend_per_capita_gbp", None, Decimal("22.5")),
    ]
    assert_same_rows(trail_df, [("gaps", "A", *cell) for cell in recovered_cells])


def test_unreadable_values(run):
    raw_values = (
        ("2021/22", "£1,000", "£5"),
        ("2021/22", None, "5"),
        ("2021", "1e3", None),
    )
    spending = rows("spend_year budget_gbp variance_gbp", *raw_values)
    expected = [
        ("spend_year", "2021/22", 2),
        ("variance_gbp", "£5", 1),
        ("budget_gbp", "1e3", 1),
    ]
    assert_same_rows(
        run("unreadable_values", infrastructure_spending=spending).drop("table_name"),
        expected,
    )


def test_check_condition_score(run):
    surveys = rows(
        "record_id pct_good_condition pct_satisfactory pct_poor pct_very_poor avg_condition_score",
        ("on the limit", "50", "25", "20", "5", "0.71"),
        ("beyond it", "50", "25", "20", "5", "0.689"),
        ("bad shares", "50", "25", "20", "6", "0.1"),
        ("no score", "50", "25", "20", "5", None),
    )
    expected = [("beyond it", None, Decimal("0.689"), Decimal("0.7"))]
    assert_same_rows(run("check_condition_score", road_conditions=surveys), expected)


def test_check_survey_year(run):
    surveys = rows(
        "record_id survey_year survey_date",
        ("same", "2020", "31 December 2020"),
        ("stand-in", "2020", "01/01/1900"),
        ("no date", "2020", "soon"),
        ("no year", None, "2020-01-01"),
    )
    assert_same_rows(
        run("check_survey_year", road_conditions=surveys),
        [("stand-in", None, 2020, date(1900, 1, 1))],
    )


def test_profile_hidden_whitespace(run):
    regions = rows(
        "region_name country",
        (" \tNorth", " plain "),
        ("South\u00a0 ", "in\tside"),
        (None, None),
    )
    profile_df = run("profile_hidden_whitespace", raw_region=regions)
    assert_same_rows(profile_df, [("raw_region", "region_name", 2, " \tNorth")])


def test_repair_council_ids(run):
    repaired_df = run(
        "repair_council_ids",
        local_authorities=rows("council_id", ("LA1",), ("LA2",), ("La2",)),
        road_conditions=rows(
            "council_id",
            ("la1",),
            (" la1",),
            ("LA1\t",),
            ("LA1",),
            ("la2",),
            ("LA3",),
            (None,),
        ),
    )
    assert_same_rows(
        repaired_df,
        [("road_conditions", "la1", "LA1", 2), ("road_conditions", "LA1\t", "LA1", 1)],
    )


def test_repair_project_register(run):
    columns = "project_id council_id council_name project_type start_date budget_gbp actual_cost_gbp cost_variance_gbp"
    repaired_df = run(
        "repair_project_register",
        local_authorities=rows("council_id council_name", ("LA1", "Millbrook Council")),
        projects_register=rows(
            columns,
            *[("sound", "LA1", None, "Roads", "03/24/2021", "10", "12", "2")] * 20,
            ("mistyped", "la1", None, "ROADS", "03/04/2021", None, "12", "2"),
            (
                "by name",
                None,
                "Milbrook Council",
                "Roads",
                "2021-03-24",
                "10",
                "12",
                "2",
            ),
        ),
    )
    actual_df = repaired_df.select(
        "project_id",
        "council_id",
        "project_type",
        "start_date",
        "budget_gbp",
        "repaired_columns",
    )
    expected = [
        ("sound", "LA1", "Roads", date(2021, 3, 24), 10, ""),
        (
            "mistyped",
            "LA1",
            "Roads",
            date(2021, 3, 4),
            10,
            "council_id,project_type,start_date,budget_gbp",
        ),
        ("by name", "LA1", "Roads", date(2021, 3, 24), 10, "council_id"),
    ]
    assert_same_rows(actual_df.distinct(), expected)


def test_profile_project_feed(run):
    def make_update(
        update_id: int, project_id: str | None, changed_day: int, received_day: int
    ) -> tuple:
        return (
            update_id,
            project_id,
            datetime(2025, 7, changed_day),
            datetime(2025, 7, received_day),
        )

    updates = [
        *[make_update(1, "P", 5, 5)] * 3,
        make_update(2, "P", 2, 9),
        make_update(3, None, 8, 8),
        make_update(4, None, 7, 9),
    ]
    feed = rows("update_id project_id changed_at received_at", *updates)
    assert_same_rows(
        run("profile_project_feed", project_updates=feed),
        [(date(2025, 7, 1), 4, 2, 2, 7, 1)],
    )


SPENDING_IN_WRONG_UNITS = {
    "local_authorities": rows("council_id population_2021", ("LA1", "8")),
    "infrastructure_spending": rows(
        "column1 council_id spend_category spend_year "
        "budget_gbp actual_spend_gbp variance_gbp pct_budget_utilised spend_per_capita_gbp",
        *[("sound", "LA1", "Roads", "2020", "1000", "900", "-7", "90", "3")] * 50,
        ("sound", "la\t1", "ROADS", "2020", "1000", "900", "-7", "90", "3"),
        ("pence", "LA1", "Roads", "2020", "100049", "90050", "-9999", "90", "3"),
        ("thousands", "LA1", "Roads", "2020", "1.2", None, "-0.2", None, None),
        ("fraction", "LA1", "Roads", "2020", None, "900", None, "0.9", None),
        ("barely begun", "LA1", "Roads", "2020", "1000", "9", None, "0.9", None),
    ),
}


def test_repair_budget_units(run):
    repaired_df = run("repair_budget_units", **SPENDING_IN_WRONG_UNITS)
    expected = [
        (
            "pence",
            "pence",
            Decimal("1000.49"),
            Decimal("900.50"),
            Decimal("-99.99"),
            90,
        ),
        ("thousands", "thousands", 1200, 1000, -200, Decimal("83.3")),
        ("fraction", "fraction", 1000, 900, -100, 90),
    ]
    assert_same_rows(
        repaired_df.select(
            "spend_id", "findings", repaired_df.colRegex("`repaired_.*`")
        ),
        expected,
    )


def test_repair_spending_returns(run):
    repaired_df = run("repair_spending_returns", **SPENDING_IN_WRONG_UNITS)
    assert (
        repaired_df.filter("council_id = 'LA1' AND spend_category = 'Roads'").count()
        == 55
    )
    columns = [
        "spend_id",
        "recorded_unit",
        "budget_gbp",
        "actual_spend_gbp",
        "variance_gbp",
        "spend_per_capita_gbp",
    ]
    expected = [
        ("sound", "pounds", 1000, 900, -7, 3),
        (
            "pence",
            "pence",
            Decimal("1000.49"),
            Decimal("900.50"),
            Decimal("-99.99"),
            Decimal("112.56"),
        ),
        ("thousands", "thousands", 1200, 1000, -200, 125),
        ("fraction", "pounds", 100_000, 900, -99_100, Decimal("112.5")),
        ("barely begun", "pounds", 1000, 9, -991, Decimal("1.13")),
    ]
    assert_same_rows(repaired_df.select(*columns).distinct(), expected)


def test_deprivation_gradient(run):
    gradient_df = run(
        "deprivation_gradient",
        local_authorities=rows(
            "council_id region_name population_2021",
            ("A", "London", "100"),
            ("B", None, "300"),
        ),
        deprivation_score=rows(
            "council_id overall_imd_score", ("A", "10"), ("B", "11")
        ),
        infrastructure_spending=rows(
            "council_id actual_spend_gbp", ("A", "1000"), ("B", "6000")
        ),
    )
    # The councils have cumulative population midpoints of 1/8 and 5/8, and per capita spend of 10 and 20.
    expected = [
        ("all", None, 2, 400, 17.5, 20.0),
        ("region", "London", 1, 100, 10.0, None),
        ("region", None, 1, 300, 20.0, None),
    ]
    assert_same_rows(gradient_df, [("spend_per_head", *row) for row in expected])


def test_enforce_table_keys(spark, run, tmp_path):
    outcomes_df = run(
        "enforce_table_keys",
        str(tmp_path / "out"),
        raw_region=rows("region_id", ("R ",), (None,)),
        local_authorities=rows("council_id region_id", ("A", "R"), ("B", "unknown")),
        infrastructure_spending=rows(
            "column1 council_id", (" S", "A"), (" S", "A"), ("T", "B")
        ),
        deprivation_score=rows(
            "council_id reference_year", ("A", "2015"), ("A", "2019"), ("A", None)
        ),
    )
    rejected = [
        (None, "no_key"),
        ("B", "orphan"),
        ("S", "duplicate"),
        ("T", "orphan"),
        *[("A", "duplicate")] * 2,
    ]
    assert_same_rows(
        outcomes_df.select("row_key", "outcome"),
        [*rejected, *[(key, "kept") for key in "RASA"]],
    )
    assert (
        scan_table(spark, str(tmp_path / "out"), "kept/clean_spending").first().spend_id
        == "S"
    )
    assert (
        scan_table(spark, str(tmp_path / "out"), "kept/clean_deprivation")
        .first()
        .reference_year
        == 2019
    )


def test_diff_against_version(spark):
    table = Namespace(spark).table("things")
    old_rows = [(key, 1, "x") for key in ("same", "gone", "twice", "pad", None)] + [
        ("swap", 1, "x"),
        ("swap", 2, "y"),
    ]
    new_rows = [(key, 1, "x") for key in ("same", "new", "twice", "twice", "pad ")]
    new_rows += [("swap", 1, "y"), ("swap", 2, "x"), (None, 2, None)]
    for snapshot in (old_rows, new_rows):
        table.write(
            create_literal_df(spark, snapshot, "id string, number int, label string")
        )
    expected = [
        ("gone", "removed", 1, 0, ""),
        ("new", "added", 0, 1, ""),
        ("twice", "changed", 1, 2, ""),
        ("swap", "changed", 2, 2, ""),
        (None, "changed", 1, 1, "number,label"),
        ("pad", "changed", 1, 1, "id"),
    ]
    assert_same_rows(diff_against_version(table, 1, "id"), expected)
    assert diff_against_version(table, 2, "id").isEmpty()


def test_repair_road_shares(run):
    records = rows(
        "record_id pct_good_condition pct_satisfactory pct_poor pct_very_poor avg_condition_score",
        ("one gap", "50", "n/a", "20", "5", None),
        ("nothing left", "80", None, "20", "0", "0.1"),
        ("over 100", "80", None, "20", "0.01", None),
        ("negative", "80", None, "-20", "5", None),
        ("two gaps", "50", None, None, "5", None),
        ("no gap", "50", "20", "20", "5", None),
    )
    repaired_df = run("repair_road_shares", road_conditions=records)
    expected = [
        ("one gap", 25, "Good", Decimal("0.7"), "pct_satisfactory"),
        ("nothing left", 0, "Good", Decimal("0.1"), "pct_satisfactory"),
        *[
            (record_id, None, "Incomplete Data", None, None)
            for record_id in ("over 100", "negative", "two gaps")
        ],
        ("no gap", 20, "Bad Survey Input", Decimal("0.67"), None),
    ]
    columns = (
        "record_id",
        "pct_satisfactory",
        "survey_quality_flag",
        "avg_condition_score",
        "recovered_share",
    )
    assert_same_rows(repaired_df.select(*columns), expected)


def test_check_road_lengths(run):
    council_lengths = {
        "A": ["62", "100", "100", "150", "150.01", "0", None],
        "too few": ["1", "9"],
        None: ["1", "1", "9"],
    }
    records = [
        (council, "Motorway", length)
        for council, lengths in council_lengths.items()
        for length in lengths
    ]
    outliers_df = run(
        "check_road_lengths",
        road_conditions=rows("council_id road_type total_road_length_km", *records),
    )
    assert_same_rows(
        outliers_df,
        [(None, "A", "Motorway", Decimal(length), 100) for length in ("62", "150.01")],
    )


def test_profile_raw_files(spark, tmp_path):
    for table in SCHEMAS:
        write_rows(tmp_path / f"{table}.parquet" / "0.parquet", table, [])
    region_dir = tmp_path / "raw_region.parquet"
    full_row = dict.fromkeys(SCHEMAS["raw_region"].names, "1")
    write_rows(region_dir / "1.parquet", "raw_region", [full_row, {}])
    pq.write_table(
        pa.Table.from_pylist([full_row]).rename_columns({"country": "nation"}),
        region_dir / "2.parquet",
    )
    profile_df = JOBS["profile_raw_files"](spark, str(tmp_path))
    actual_df = profile_df.selectExpr(
        "table_name", "right(file_path, 9)", "row_count", "empty_columns"
    )
    assert_same_rows(
        actual_df,
        [("raw_region", "1.parquet", 2, ""), ("raw_region", "2.parquet", 1, "country")],
    )


def test_status_transitions(run):
    histories = {
        "reopened": ["ongoing", "Completed", "COMPLETED", "Ongoing", "Completed"],
        "recovered": ["Delayed", "Ongoing", "On Hold"],
        "created again": ["Completed", "delete", "Planning"],
        None: ["Completed", "Planning"],
    }
    changes = [
        (project_id, status)
        for project_id, statuses in histories.items()
        for status in statuses
    ]
    updates = [
        (
            -day,
            datetime(2025, 7, day),
            "delete" if status == "delete" else "upsert",
            project_id,
            status,
        )
        for day, (project_id, status) in enumerate(changes, 1)
    ]
    feed = rows("update_id changed_at change_type project_id status", *updates * 2)
    expected = [
        ("Ongoing", "Completed", 2, 1, False),
        ("Completed", "Ongoing", 1, 1, True),
        ("Delayed", "Ongoing", 1, 1, False),
        ("Ongoing", "On Hold", 1, 1, None),
    ]
    assert_same_rows(run("status_transitions", project_updates=feed), expected)


def test_project_completion_curve(run):
    projects = rows(
        "project_id status start_date planned_end_date planned_duration_months actual_end_date",
        ("quick", "Completed", "2020-01-01", "2020-03-01", "2", "2020-03-15"),
        ("running", "delayed", "2020-10-01", "2020-11-01", "1", None),
        ("slow", "Completed", "2020-01-01", "2020-03-01", "2", "2020-07-01"),
        ("finished later", "Completed", "2020-01-01", "2020-03-01", "2", "2021-05-01"),
        ("not started", "Ongoing", "2021-01-01", "2021-03-01", "2", None),
        ("stand-in start", "Ongoing", "01/01/1900", "2020-03-01", "2", None),
        ("no end", "Completed", "2020-01-01", "2020-03-01", "2", None),
        ("cancelled", "Cancelled", "2020-01-01", "2020-03-01", "2", None),
    )
    curve_df = run("project_completion_curve", "2020-12-31", projects_register=projects)
    assert_same_rows(
        curve_df.drop("project_type"),
        [(2, 4, 1, 1, 0.75), (6, 2, 1, 0, 0.375), (11, 1, 0, 1, 0.375)],
    )


def test_project_budget_by_year(run):
    projects = rows(
        "region_name start_date planned_end_date planned_duration_months budget_gbp",
        ("London", "2020-12-31", "2021-03-31", "3", "100"),
        ("London", "2021-01-01", "2022-01-01", "12", "£1,200"),
        ("London", "2021-01-01", "2022-01-01", "2147483647", "5"),
        ("London", "2021-01-01", "2021-01-20", "0", "5"),
        (None, "2020-11-01", "2022-02-01", "15", "-9999999999999999.90"),
    )
    expected = [
        ("London", 2020, 1, 1, Decimal("33.33")),
        ("London", 2021, 2, 14, Decimal("1266.67")),
        (None, 2020, 1, 2, Decimal("-1333333333333333.32")),
        (None, 2021, 1, 12, Decimal("-7999999999999999.92")),
        (None, 2022, 1, 1, Decimal("-666666666666666.66")),
    ]
    assert_same_rows(
        run("project_budget_by_year", projects_register=projects), expected
    )


def test_infer_missing_status(run):
    projects = rows(
        "project_id status pct_complete delay_months",
        *[
            ("late", status, "40", "2")
            for status in ("Delayed", "DELAYED", "delayed", "Ongoing", *["On Hold"] * 9)
        ],
        *[("idle", status, "0", None) for status in ("Planning", "Ongoing")],
        ("clear", None, "99", "1"),
        ("tied", " ", "0", "-3"),
        ("alone", None, "250", None),
    )
    expected = [
        ("clear", "some", False, True, "Delayed", 4, 0.75),
        ("tied", "none", False, False, "Ongoing", 2, 0.5),
        ("alone", "unknown", False, False, None, 0, None),
    ]
    assert_same_rows(run("infer_missing_status", projects_register=projects), expected)
