"""Incremental merges must produce the same result after failures, replays and out-of-order delivery."""

from datetime import datetime

import pytest
from pyspark.sql import functions as F

from civiclean.plans.cleaning.projects import staged_projects
from civiclean.plans.incremental.councils import merge_councils, upsert_councils
from civiclean.plans.incremental.projects import merge_project_changes, upsert_projects
from civiclean.plans.incremental.spending import (
    merge_spending_corrections,
    refresh_per_capita,
)
from civiclean.sources.raw import read_raw
from civiclean.sources.tables import Namespace, scan_table
from tests import awkward
from tests.support import (
    Stopped,
    assert_matches_spec,
    assert_same_rows,
    fail_before_commit,
    write_tables,
)


@pytest.mark.parametrize("job", [upsert_councils, upsert_projects])
def test_merge_resumes_from_last_committed_month(spark, awkward_source, tmp_path, job):
    with pytest.raises(Stopped), fail_before_commit(
        lambda _, commit: "2025-09-01" in commit.progress
    ):
        job(spark, awkward_source, str(tmp_path))
    table = Namespace(spark, str(tmp_path)).table(
        job.__name__.replace("upsert", "current")
    )
    assert sorted(table.current().progress) == ["2025-07-01", "2025-08-01"]
    assert table.read().count()
    with fail_before_commit(lambda _, commit: 0 < len(commit.progress) < 3):
        assert_matches_spec(
            job(spark, awkward_source, str(tmp_path)), awkward_source, job.__name__
        )


@pytest.mark.parametrize(
    ("job", "feed"),
    [(upsert_councils, "council_updates"), (upsert_projects, "project_updates")],
)
def test_late_arriving_files_are_merged(spark, awkward_source, tmp_path, job, feed):
    tables = awkward.tables(seed=1)
    # Omit all of July and half of August from the first run.
    tables[feed] = [
        row
        for row in tables[feed]
        if row["received_at"].month + row["update_id"] % 2 > 8
    ]
    job(spark, write_tables(tmp_path / "early", **tables), str(tmp_path / "out"))
    assert_matches_spec(
        job(spark, awkward_source, str(tmp_path / "out")), awkward_source, job.__name__
    )


def test_rejected_rows_from_earlier_runs_are_retained(spark, tmp_path):
    output = str(tmp_path / "out")
    timestamp = datetime(2025, 7, 1)
    for row_id in (1, 2):
        source = write_tables(
            tmp_path / str(row_id),
            project_updates=[
                {
                    "update_id": row_id,
                    "changed_at": timestamp,
                    "received_at": timestamp,
                    "change_type": "upsert",
                }
            ],
            spending_csv_lines=[
                {
                    "line_id": row_id,
                    "file_name": "x.csv",
                    "line_no": 2,
                    "line_text": "cut short",
                }
            ],
        )
        upsert_projects(spark, source, output)
        merge_spending_corrections(spark, source, output)
    assert_same_rows(
        scan_table(spark, output, "unkeyed_project_updates").select("update_id"),
        [(1,), (2,)],
    )
    assert_same_rows(
        scan_table(spark, output, "rejected_corrections").select("line_id"),
        [(1,), (2,)],
    )


def test_replaying_old_batches_is_idempotent(spark, awkward_source, tmp_path):
    upsert_councils(spark, awkward_source, str(tmp_path))
    upsert_projects(spark, awkward_source, str(tmp_path))
    namespace = Namespace(spark, str(tmp_path))
    is_first_month = F.month("received_at") == 7
    council_updates_df = read_raw(spark, awkward_source, "council_updates").filter(
        is_first_month
    )
    project_updates_df = staged_projects(
        read_raw(spark, awkward_source, "project_updates")
    ).filter(is_first_month)
    assert merge_councils(
        namespace.table("current_councils"), council_updates_df
    ).isEmpty()
    assert merge_project_changes(
        namespace.table("current_projects"), project_updates_df
    ).isEmpty()


def test_corrections_and_refreshes_are_idempotent_and_order_independent(
    spark, tmp_path
):
    lines = [
        "header",
        "S1,A,,,,,,1,,,,",
        "S1 ,A,,,,,,3000,,,,",
        ",A,,,,,,1,,,,",
        "cut short",
    ]
    received_at = datetime(2025, 7, 1)
    source = write_tables(
        tmp_path / "raw",
        local_authorities=[{"council_id": "A", "population_2021": "100"}],
        council_updates=[
            {
                "update_id": 1,
                "received_at": received_at,
                "council_id": "A",
                "population_2021": "200",
            }
        ],
        infrastructure_spending=[
            {
                "column1": spend_id,
                "council_id": "A",
                "actual_spend_gbp": "1000",
                "spend_per_capita_gbp": per_capita,
            }
            for spend_id, per_capita in [
                ("S1", None),
                (" S1", None),
                ("S2", "7"),
                ("S2", None),
                (None, None),
            ]
        ],
        spending_csv_lines=[
            {"line_id": n, "file_name": "x.csv", "line_no": n, "line_text": line}
            for n, line in enumerate(lines, 1)
        ],
    )
    output = str(tmp_path / "out")
    merge_spending_corrections(spark, source, output)
    expected_changes = [("S1 ", "A", 30, 15), ("S2", "A", 10, 5), (None, "A", 10, 5)]
    assert_same_rows(refresh_per_capita(spark, source, output), expected_changes)
    assert refresh_per_capita(spark, source, output).isEmpty()
    rerun_df = merge_spending_corrections(spark, source, output)
    expected_rows = [("S1 ", 15, 3), ("S2", 7, None), ("S2", 5, None), (None, 5, None)]
    assert_same_rows(
        rerun_df.select("spend_id", "spend_per_capita_gbp", "line_id"), expected_rows
    )
    rejected_df = scan_table(spark, output, "rejected_corrections").select(
        "line_no", "line_text", "reason"
    )
    assert_same_rows(rejected_df, [(4, lines[3], "no id"), (5, lines[4], "malformed")])

    refresh_per_capita(spark, source, str(tmp_path / "other order"))
    reverse_order_df = merge_spending_corrections(
        spark, source, str(tmp_path / "other order")
    )
    assert_same_rows(reverse_order_df, rerun_df)
