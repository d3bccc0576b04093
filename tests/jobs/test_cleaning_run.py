"""Tests for the cleaning job's write modes and recovery from interrupted runs."""

from pathlib import Path

import pytest

from civiclean.catalog import batch_jobs
from civiclean.plans.checks.projects import check_out_of_range, quarantine_projects
from civiclean.plans.cleaning import jobs
from civiclean.plans.cleaning.run import CHECKS, CLEAN_TABLES
from civiclean.plans.dataset import Dataset
from civiclean.sources.raw import read_raw, stream_raw, write_raw
from civiclean.sources.schemas import PROJECT_COLUMNS
from civiclean.sources.tables import scan_table
from civiclean.streaming.cleaning import stream_clean_spending
from civiclean.workspace import shared_folder
from tests.support import (
    SPECS,
    Stopped,
    assert_matches_spec,
    fail_before_commit,
    write_rows,
    write_tables,
)

LATE_TABLES = ("clean_road_conditions", "clean_deprivation", "clean_projects")


def files(directory: Path | str) -> dict[Path, int]:
    return {
        path: path.stat().st_mtime_ns
        for path in Path(directory).rglob("*")
        if path.is_file()
    }


def resume_and_get_written_tables(spark, source: str, output: Path) -> set[str]:
    return {
        row.name
        for row in jobs.resume_clean_all(spark, source, str(output)).collect()
        if row.outcome == "written"
    }


def test_interrupted_job_resumes_without_rewriting_committed_tables(
    spark, awkward_source, tmp_path
):
    raw_files = files(awkward_source)
    with pytest.raises(Stopped), fail_before_commit(
        lambda table, _: table.location.endswith(LATE_TABLES)
    ):
        jobs.clean_all(spark, awkward_source, str(tmp_path))
    files_before_resume = files(tmp_path)
    assert list((tmp_path / "clean_road_conditions").rglob("*.parquet"))

    assert resume_and_get_written_tables(spark, awkward_source, tmp_path) == set(
        LATE_TABLES
    )
    assert files_before_resume.items() <= files(tmp_path).items()
    for name in CLEAN_TABLES:
        assert_matches_spec(
            scan_table(spark, str(tmp_path), name), awkward_source, name
        )
    for name in filter(SPECS.__contains__, CHECKS):
        assert_matches_spec(
            scan_table(spark, str(tmp_path), f"checks/{name}"), awkward_source, name
        )

    files_after_resume = files(tmp_path)
    assert not resume_and_get_written_tables(spark, awkward_source, tmp_path)
    assert files(tmp_path) == files_after_resume
    assert files(awkward_source) == raw_files
    assert not list(Path(shared_folder(spark)).glob("staging-*"))


def test_existing_tables_are_replaced_only_in_overwrite_mode(
    spark, awkward_source, typical_source, tmp_path
):
    jobs.clean_deprivation(spark, awkward_source, str(tmp_path))
    files_before = files(tmp_path)
    with pytest.raises(FileExistsError, match="clean_deprivation"):
        jobs.clean_all(spark, typical_source, str(tmp_path))
    with pytest.raises(ValueError, match="mode"):
        jobs.clean_all(spark, typical_source, str(tmp_path), "append")
    assert files(tmp_path) == files_before
    overwritten_df = jobs.clean_deprivation(
        spark, typical_source, str(tmp_path), "overwrite"
    )
    assert_matches_spec(overwritten_df, typical_source, "clean_deprivation")


def test_single_table_job_reuses_published_councils(spark, awkward_source, tmp_path):
    jobs.clean_local_authorities(spark, awkward_source, str(tmp_path))
    council_files = files(tmp_path)
    assert_matches_spec(
        jobs.clean_spending(spark, awkward_source, str(tmp_path)),
        awkward_source,
        "clean_spending",
    )
    assert council_files.items() <= files(tmp_path).items()
    assert len(list((tmp_path / "clean_local_authorities").glob("v*"))) == 1


def test_resuming_interrupted_overwrite_replaces_old_table(
    spark, awkward_source, typical_source, tmp_path
):
    jobs.clean_region(spark, awkward_source, str(tmp_path))
    with pytest.raises(Stopped), fail_before_commit(lambda *_: True):
        jobs.clean_region(spark, typical_source, str(tmp_path), "overwrite")
    assert_matches_spec(
        scan_table(spark, str(tmp_path), "clean_region"), awkward_source, "clean_region"
    )
    resumed_df = jobs.clean_region(spark, typical_source, str(tmp_path), "resume")
    assert_matches_spec(resumed_df, typical_source, "clean_region")


@pytest.mark.parametrize("second_job", [jobs.clean_spending, jobs.clean_projects])
def test_single_table_job_does_not_reuse_stale_councils(spark, tmp_path, second_job):
    def write_source(name: str, **populations: str) -> str:
        return write_tables(
            tmp_path / name,
            local_authorities=[
                {"council_id": key, "population_2021": value}
                for key, value in populations.items()
            ],
            infrastructure_spending=[{"council_id": "A", "actual_spend_gbp": "1000"}],
            projects_register=[{"council_id": "B"}],
        )

    old = (
        second_job(spark, write_source("old", A="10"), str(tmp_path / "out"))
        .first()
        .asDict()
    )
    new = (
        second_job(
            spark,
            write_source("new", A="100", B="5"),
            str(tmp_path / "out"),
            "overwrite",
        )
        .first()
        .asDict()
    )
    changes = [
        (old[column], new[column]) for column in old if old[column] != new[column]
    ]
    assert changes == [
        (
            (100, 10)
            if second_job is jobs.clean_spending
            else ("Invalid - Broken FK", "Valid")
        )
    ]


def test_catalog_table_reflects_overwrite_and_streaming_batch(spark, tmp_path):
    def get_spend_ids() -> list[str]:
        return sorted(
            row.spend_id
            for row in spark.sql(
                "SELECT * FROM named.infrastructure_spending"
            ).collect()
        )

    output = str(tmp_path / "out")
    source_a, source_b = (
        write_tables(tmp_path / name, infrastructure_spending=[{"column1": name}])
        for name in "ab"
    )
    jobs.clean_spending(spark, source_a, output, schema="named")
    assert get_spend_ids() == ["a"]
    jobs.clean_spending(spark, source_b, output, "overwrite")
    assert get_spend_ids() == ["b"]
    write_rows(
        tmp_path / "landing" / "0.parquet",
        "infrastructure_spending",
        [{"column1": "c"}],
    )
    spending_stream = stream_raw(
        spark, str(tmp_path / "landing"), "infrastructure_spending"
    )
    stream_clean_spending(
        spending_stream, spark.table("named.local_authorities"), output
    ).awaitTermination()
    assert get_spend_ids() == ["b", "c"]


def test_dataset_reads_from_requested_layer(spark, awkward_source, tmp_path):
    location = write_tables(tmp_path / "100% both", raw_region=[{"region_id": "fresh"}])
    jobs.clean_region(spark, awkward_source, location)
    assert [row.region_id for row in Dataset(spark, location).regions.collect()] == [
        "fresh"
    ]
    assert_matches_spec(
        Dataset(spark, location, "clean").regions, awkward_source, "clean_region"
    )
    with pytest.raises(ValueError, match="raw table"):
        Dataset(spark, location, "clean").raw("raw_region")


@pytest.fixture(scope="module")
def published(spark, awkward_source, tmp_path_factory) -> str:
    location = str(tmp_path_factory.mktemp("published") / "two words")
    jobs.clean_all(spark, awkward_source, location, schema="clean")
    return location


def test_clean_tables_can_be_queried_in_a_catalog_schema(
    spark, awkward_source, published
):
    assert len(spark.catalog.listTables("clean")) == len(CLEAN_TABLES)
    assert_matches_spec(
        spark.sql("SELECT * FROM clean.infrastructure_spending"),
        awkward_source,
        "clean_spending",
    )


@pytest.mark.parametrize(
    "name",
    [name for name, job in batch_jobs().items() if ".reports." in job.__module__],
)
def test_reports_depend_only_on_published_tables(
    spark, awkward_source, published, name
):
    assert_matches_spec(
        batch_jobs()[name](spark, published, layer="clean"), awkward_source, name
    )


@pytest.mark.parametrize(
    "job", [jobs.stage_projects, check_out_of_range, jobs.clean_region]
)
def test_rejects_raw_table_missing_required_column(
    spark, awkward_source, tmp_path, job
):
    for table in ("raw_region", "projects_register"):
        write_raw(
            read_raw(spark, awkward_source, table).drop("region_name"),
            str(tmp_path),
            table,
        )
    with pytest.raises(ValueError, match="region_name"):
        job(spark, str(tmp_path))


def test_quarantine_routes_each_row_once_and_preserves_raw_values(
    spark, awkward_source, tmp_path
):
    quarantine_projects(spark, awkward_source, str(tmp_path))
    valid_df, bad_df = (
        scan_table(spark, str(tmp_path), f"{kind}_projects")
        for kind in ("accepted", "quarantined")
    )
    combined_df = valid_df.select(*PROJECT_COLUMNS).union(
        bad_df.select(*PROJECT_COLUMNS)
    )
    assert_matches_spec(combined_df, awkward_source, "stage_projects")
    assert (
        bad_df.select("raw.*")
        .exceptAll(read_raw(spark, awkward_source, "projects_register"))
        .isEmpty()
    )
