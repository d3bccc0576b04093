from pathlib import Path

import pytest
from pyspark.sql import functions as F

from civiclean.files import CommitLog
from civiclean.operators.frames import create_literal_df
from civiclean.sources import tables
from tests.support import assert_same_rows


@pytest.fixture
def table(spark, tmp_path):
    return tables.Namespace(spark, str(tmp_path)).table("things")


@pytest.fixture
def things(spark):
    return lambda *rows: create_literal_df(spark, rows, "key string, value int")


def test_materialized_table_can_be_read_by_name(spark, tmp_path, things):
    with pytest.raises(FileNotFoundError):
        tables.scan_table(spark, str(tmp_path), "things")
    assert_same_rows(
        tables.materialize_table(things(("a", 1)), str(tmp_path), "things"), [("a", 1)]
    )
    assert_same_rows(tables.scan_table(spark, str(tmp_path), "things"), [("a", 1)])


def test_reads_use_snapshot_isolation(table, things):
    snapshot_df = table.write(things(("a", 1)))
    table.write(snapshot_df.withColumn("value", F.col("value") + 1))
    assert_same_rows(snapshot_df, [("a", 1)])
    assert_same_rows(table.read(version=1), [("a", 1)])
    assert_same_rows(table.read(), [("a", 2)])


def test_failed_write_preserves_previous_version(spark, table, things):
    table.append(things(("a", 1)), {"batch": "first"})
    bad_df = spark.range(4).select(
        F.lit("a").alias("key"),
        (F.lit(1) / (F.col("id") - 3)).cast("int").alias("value"),
    )
    with pytest.raises(Exception, match="DIVIDE_BY_ZERO"):
        table.upsert(bad_df, ["key"], {"batch": "second"})
    assert_same_rows(table.read(), [("a", 1)])
    assert table.current().progress == {"batch": "first"}


def test_upsert_replaces_all_rows_for_key_without_rewriting_base(table, things):
    table.write(things(("a", 1), ("a", 2), ("b", 3), ("b", 3), (None, 4)))
    (base_folder,) = table.folders()
    table.upsert(things(("a", 5), ("c", 6)), ["key"])
    table.upsert(things(("c", 7), ("c", 8), (None, 9)), ["key"])
    table.upsert(things(), ["key"])
    assert_same_rows(
        table.read(), [("a", 5), ("b", 3), ("b", 3), ("c", 7), ("c", 8), (None, 9)]
    )
    assert table.folders()[0] == base_folder


def test_exceeding_folder_limit_triggers_compaction(table, things, monkeypatch):
    monkeypatch.setattr(tables, "MAX_FOLDERS", 2)
    for batch in range(3):
        table.upsert(
            things(("same", batch), (f"new {batch}", batch)), ["key"], {"batch": batch}
        )
    assert len(table.folders()) == 1
    assert table.current().progress == {"batch": 2}
    assert_same_rows(
        table.read(), [("same", 2), ("new 0", 0), ("new 1", 1), ("new 2", 2)]
    )


def test_small_upserts_are_compacted_without_rewriting_large_base(
    table, things, monkeypatch
):
    monkeypatch.setattr(tables, "MAX_FOLDERS", 2)
    expected = {str(i): i for i in range(20_000)}
    table.write(things(*expected.items()))
    (base_folder,) = table.folders()
    for batch in range(1, 5):
        changes = {"0": -batch, str(batch): -batch, f"new {batch}": batch}
        table.upsert(things(*changes.items()), ["key"])
        expected |= changes
    assert table.folders()[0] == base_folder
    assert len(table.folders()) == 3
    assert_same_rows(table.read(), expected.items())


def test_large_upsert_triggers_immediate_compaction(table, things, as_if_large):
    table.write(things(*[(str(i), i) for i in range(20_000)]))
    table.upsert(things(("0", -1)), ["key"])
    assert len(table.folders()) == 2
    table.upsert(things(*[(str(i), -i) for i in range(1, 10_000)]), ["key"])
    assert len(table.folders()) == 1
    assert table.read().selectExpr("count(*)", "count_if(value < 0)").first() == (
        20_000,
        10_000,
    )


def test_append_bounds_folder_count_and_write_amplification(table, things, monkeypatch):
    monkeypatch.setattr(tables, "MAX_FOLDERS", 8)
    for batch in range(100):
        table.append(things(("a", batch)))
        assert len(table.folders()) <= 8
    assert_same_rows(table.read(), [("a", batch) for batch in range(100)])
    assert table.spark.read.parquet(f"{table.location}/v*").count() < 1000


def test_incompatible_writes_are_rejected(table, things):
    table.append(things(("a", 1)))
    table.upsert(things(("a", 2)), ["key"])
    with pytest.raises(ValueError, match="has the columns"):
        table.upsert(things().drop("value"), ["key"])
    with pytest.raises(ValueError, match="is maintained by"):
        table.upsert(things(), ["value"])
    with pytest.raises(ValueError, match="appended"):
        table.append(things())


def test_commit_log_tracks_latest_version_and_rejects_overwrites(spark, tmp_path: Path):
    commit_log = CommitLog(spark, str(tmp_path))
    for version in range(1, 12):
        assert commit_log.last_number() == version - 1
        commit_log.add(version, f"£{version}")
    with pytest.raises(FileExistsError):
        commit_log.add(11, "a second writer")
    assert commit_log.read(11) == "£11"
