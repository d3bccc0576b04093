"""Streaming output must match the batch result, even if the query fails after a commit and is restarted."""

from collections import Counter
from datetime import datetime
from functools import partial
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import Window
from pyspark.sql import functions as F

from civiclean.operators.frames import create_literal_df
from civiclean.plans.cleaning.councils import build_clean_councils
from civiclean.plans.cleaning.projects import validate_projects, staged_projects
from civiclean.plans.dataset import Dataset
from civiclean.plans.incremental.projects import (
    read_current_projects,
    get_or_create_project_table,
)
from civiclean.sources.raw import stream_raw
from civiclean.sources.tables import Namespace, Table, scan_table
from civiclean.streaming import cleaning, projects
from tests import awkward
from tests.support import (
    Stopped,
    assert_matches_spec,
    assert_same_rows,
    run_spec,
    fail_before_commit,
    write_rows,
)


@pytest.fixture
def data(spark, awkward_source):
    return Dataset(spark, awkward_source)


@pytest.fixture
def run(spark, tmp_path: Path, monkeypatch):
    """Provide a runner that streams an edge-case table in three micro-batches and returns an output table reader."""
    original_publish = Table._publish

    def publish_then_fail(table, commit):
        original_publish(table, commit)
        if commit.progress.get("number") == 1:
            raise Stopped

    def run_stream(table_name: str, start_query):
        rows = awkward.tables(seed=1)[table_name]
        landing_dir = tmp_path / "landing"
        output = str(tmp_path / "out")
        for part in range(3):
            write_rows(landing_dir / f"{part}.parquet", table_name, rows[part::3])
        with monkeypatch.context() as patch, pytest.raises(
            StreamingQueryException, match="Stopped"
        ):
            patch.setattr(Table, "_publish", publish_then_fail)
            start_query(
                stream_raw(spark, str(landing_dir), table_name, 1), output=output
            ).awaitTermination()
        start_query(
            stream_raw(spark, str(landing_dir), table_name, 1), output=output
        ).awaitTermination()
        return partial(scan_table, spark, output)

    return run_stream


def test_spending_stream_matches_batch_job(run, data, awkward_source):
    read_table = run(
        "infrastructure_spending",
        partial(cleaning.stream_clean_spending, councils=data.councils),
    )
    assert_matches_spec(read_table("clean_spending"), awkward_source, "clean_spending")


def test_best_council_record_is_retained_across_batches(run, data):
    read_table = run("council_updates", cleaning.stream_best_council)
    assert_same_rows(
        read_table("best_councils"),
        build_clean_councils(data.raw("council_updates"), deliveries=F.count("*")),
    )


def test_late_road_records_are_counted_in_their_survey_month(run, data):
    monthly_counts: dict[tuple, Counter] = {}
    for row in data.roads.collect():
        month = row.survey_date and row.survey_date.replace(day=1)
        monthly_counts.setdefault((row.region_name, month), Counter())[
            row.survey_quality_flag
        ] += 1
    labels = ("Good", "Bad Survey Input", "Incomplete Data")
    expected = [
        (*key, counts.total(), *[counts[label] for label in labels])
        for key, counts in monthly_counts.items()
    ]
    assert_same_rows(
        run("road_conditions", cleaning.stream_survey_quality)("survey_quality"),
        expected,
    )


def test_each_update_is_routed_exactly_once(run, data):
    read_table = run(
        "project_updates",
        partial(projects.stream_validate_updates, councils=data.councils),
    )
    updates_df = data.raw("project_updates").distinct()
    invalid_df = validate_projects(staged_projects(updates_df), data.councils).filter(
        "failed_checks <> ''"
    )
    invalid_df = invalid_df.filter("change_type <> 'delete'")
    assert_same_rows(read_table("quarantined_updates").drop("raw"), invalid_df)
    assert_same_rows(
        read_table("quarantined_updates").select("raw.*"),
        updates_df.join(invalid_df, "update_id", "semi"),
    )
    accepted_df = updates_df.join(invalid_df, "update_id", "anti").select(
        "update_id", F.lit("accepted"), F.lit("")
    )
    assert_same_rows(
        read_table("accepted_updates").select("update_id", "verdict", "failed_checks"),
        accepted_df,
    )


def test_late_updates_add_and_amend_alerts(run, data):
    readings_df = staged_projects(data.raw("project_updates").distinct()).filter(
        "project_id IS NOT NULL AND change_type <> 'delete' AND pct_complete BETWEEN 0 AND 100"
    )
    project_window = Window.partitionBy("project_id").orderBy("changed_at", "update_id")
    previous_max = (
        F.max("pct_complete")
        .over(project_window.rowsBetween(Window.unboundedPreceding, -1))
        .alias("peak")
    )
    expected_df = readings_df.select(
        "update_id", "project_id", "changed_at", "pct_complete", previous_max
    )
    read_table = run("project_updates", projects.stream_progress_alerts)
    assert_same_rows(
        read_table("progress_alerts"), expected_df.filter("pct_complete < peak")
    )


def test_restart_with_new_checkpoint_fails_instead_of_losing_rows(
    spark, data, tmp_path
):
    def run_stream(landing_dir: str) -> None:
        write_rows(
            tmp_path / landing_dir / "0.parquet",
            "infrastructure_spending",
            [{"column1": landing_dir}],
        )
        spending_stream = stream_raw(
            spark, str(tmp_path / landing_dir), "infrastructure_spending"
        )
        cleaning.stream_clean_spending(
            spending_stream, data.councils, str(tmp_path / "out")
        ).awaitTermination()

    run_stream("first")
    (tmp_path / "out" / "_progress").rename(tmp_path / "mislaid")
    with pytest.raises(StreamingQueryException, match="a stream with other progress"):
        run_stream("second")


def update(update_id: int, day: int, **fields: str | None) -> dict:
    timestamp = datetime(2025, 7, day)
    return {
        "update_id": update_id,
        "changed_at": timestamp,
        "received_at": timestamp,
        "change_type": "upsert",
        **fields,
    }


def test_progress_history_is_read_only_for_late_arriving_peak(
    spark, tmp_path, monkeypatch
):
    original_read, tables_read = Table.read, []
    monkeypatch.setattr(
        Table,
        "read",
        lambda table: tables_read.append(Path(table.location).name)
        or original_read(table),
    )

    def process_batch(*readings: tuple[int, int]) -> list[tuple]:
        rows = [
            update(day, day, project_id="P", pct_complete=str(percent))
            for day, percent in readings
        ]
        write_rows(
            tmp_path / "landing" / f"{readings[0][0]}.parquet", "project_updates", rows
        )
        updates_stream = stream_raw(spark, str(tmp_path / "landing"), "project_updates")
        projects.stream_progress_alerts(
            updates_stream, str(tmp_path)
        ).awaitTermination()
        return sorted(
            scan_table(spark, str(tmp_path), "progress_alerts")
            .select("update_id", "earlier_peak")
            .collect()
        )

    assert process_batch((1, 50), (5, 40), (6, 60)) == [(5, 50)]
    assert process_batch((7, 55), (8, 90), (2, 10), (5, 40)) == [
        (2, 50),
        (5, 50),
        (7, 60),
    ]
    assert "progress_readings" not in tables_read
    assert process_batch((3, 70)) == [(2, 50), (5, 70), (6, 70), (7, 70)]


def test_orphan_updates_are_released_as_of_earliest_council_arrival(spark, tmp_path):
    councils_df = create_literal_df(spark, [("listed",)], "council_id string")
    feeds = ["project_updates", "council_updates"]

    def process_batch(batch_name: str, *rows_per_feed: list[dict]) -> list[tuple]:
        for feed, rows in zip(feeds, rows_per_feed):
            write_rows(tmp_path / feed / f"{batch_name}.parquet", feed, rows)
        streams = [stream_raw(spark, str(tmp_path / feed), feed) for feed in feeds]
        projects.stream_release_orphans(
            *streams, councils_df, str(tmp_path / "out")
        ).awaitTermination()
        orphans = scan_table(spark, str(tmp_path / "out"), "orphan_updates").collect()
        assert all(
            (row.state == "held") == (row.released_at is None)
            and row.raw.status == " raw"
            for row in orphans
        )
        return sorted(
            (row.update_id, row.released_at and row.released_at.day) for row in orphans
        )

    cases = [
        (1, 2, " new"),
        (2, 20, "new"),
        (3, 2, None),
        (4, 2, "listed"),
        (5, 2, "NEW"),
    ]
    changes = [
        update(update_id, day, council_id=council_id, status=" raw")
        for update_id, day, council_id in cases
    ]
    deletion = update(6, 2, change_type="delete")
    assert process_batch("a", [*changes, deletion], [update(1, 1)]) == [
        (1, None),
        (2, None),
        (3, None),
        (5, None),
    ]
    assert process_batch("b", changes[:1], [update(2, 10, council_id="new ")]) == [
        (1, 10),
        (2, 20),
        (3, None),
        (5, None),
    ]
    assert process_batch("c", [], [update(3, 5, council_id="new")]) == [
        (1, 5),
        (2, 20),
        (3, None),
        (5, None),
    ]


@pytest.mark.parametrize("from_register", [True, False])
def test_streaming_project_upserts_match_batch_job(
    spark, data, awkward_source, tmp_path, from_register
):
    updates = awkward.tables(seed=1)["project_updates"]
    namespace = Namespace(spark, str(tmp_path / "out"))
    for part in range(2):
        write_rows(
            tmp_path / "landing" / f"{part}.parquet",
            "project_updates",
            updates[part::2],
        )
    updates_stream = stream_raw(spark, str(tmp_path / "landing"), "project_updates", 1)
    if from_register:
        get_or_create_project_table(namespace, data.staged_projects)

    def is_second_merge(table, commit):
        return table.location.endswith("current_projects") and commit.version == 3

    with fail_before_commit(is_second_merge), pytest.raises(
        StreamingQueryException, match="Stopped"
    ):
        projects.stream_current_projects(
            updates_stream, namespace.location
        ).awaitTermination()
    projects.stream_current_projects(
        updates_stream, namespace.location
    ).awaitTermination()

    expected = run_spec(awkward_source, "upsert_projects")
    if not from_register:
        expected = expected.filter(expected["update_id"].is_valid())
    assert_same_rows(
        read_current_projects(namespace.table("current_projects")), expected
    )
    null_key_df = data.raw("project_updates").filter("project_id IS NULL").distinct()
    assert_same_rows(namespace.table("unkeyed_project_updates").read(), null_key_df)
