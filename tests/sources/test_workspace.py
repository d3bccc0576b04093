from pathlib import Path
from unittest.mock import Mock

import pytest

from civiclean import workspace


def list_staging_tables(spark) -> list[Path]:
    return list(Path(workspace.shared_folder(spark)).glob("staging-*"))


def test_materialize_writes_to_configured_checkpoint_dir(spark):
    materialized_df = workspace.materialize(spark.range(3))
    assert all(
        spark.conf.get("spark.checkpoint.dir") in file
        for file in materialized_df.inputFiles()
    )
    assert materialized_df.count() == 3


def test_iteration_checkpointer_retains_only_latest_checkpoint(spark):
    folder = Path(workspace.shared_folder(spark))
    checkpointer = workspace.IterationCheckpointer()
    df = spark.range(1)
    existing_paths = set(folder.iterdir())
    for _ in range(3):
        df = checkpointer.advance(df.selectExpr("id + 1 AS id"))
    assert df.first().id == 3
    assert len(set(folder.iterdir()) - existing_paths) == 1


def test_cluster_requires_checkpoint_dir():
    mock_spark = Mock()
    mock_spark.conf.get.return_value = (
        mock_spark.sparkContext.getCheckpointDir.return_value
    ) = None
    mock_spark.sparkContext.master = "yarn"
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        workspace.shared_folder(mock_spark)


def test_staging_table_is_dropped_on_failure(spark):
    with pytest.raises(KeyError), workspace.stage_table(spark.range(3)) as staged_df:
        assert staged_df.count() == 3
        assert len(list_staging_tables(spark)) == 1
        raise KeyError
    assert not list_staging_tables(spark)
