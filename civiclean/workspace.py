"""Persist intermediate results to the cluster's shared directory so they survive executor loss."""

from __future__ import annotations

import atexit
import shutil
import tempfile
import threading
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from civiclean.files import TempDirectory

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

_shared_folder_lock = threading.Lock()


def shared_folder(spark: SparkSession) -> str:
    """Return the directory shared by all executors. Local sessions fall back to a temporary directory if unset."""
    sc = spark.sparkContext
    with _shared_folder_lock:
        checkpoint_dir = (
            spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
        )
        if checkpoint_dir:
            return checkpoint_dir
        if sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                f"set {SHARED_FOLDER_SETTING} to a folder that all executors share"
            )
        temp_dir = tempfile.mkdtemp(prefix="civiclean-")
        atexit.register(shutil.rmtree, temp_dir, ignore_errors=True)
        sc.setCheckpointDir(temp_dir)
        return sc.getCheckpointDir()


def scratch_folder(spark: SparkSession, purpose: str) -> TempDirectory:
    return TempDirectory(spark, shared_folder(spark), purpose)


def output_location(spark: SparkSession, location: str | None) -> str:
    """Return the job's output path: ``location`` if given, otherwise a new path under the shared directory."""
    return location or scratch_folder(spark, "output").location


def _write_and_reread(
    rows: DataFrame, temp_dir: TempDirectory, spark: SparkSession
) -> DataFrame:
    rows.write.parquet(temp_dir.location)
    return spark.read.schema(rows.schema).parquet(temp_dir.location)


def materialize(rows: DataFrame) -> DataFrame:
    """Eagerly write the DataFrame to Parquet and read it back to truncate its lineage. Files are deleted on exit.

    Unlike a checkpoint, a Parquet table supports pruning on read and gives the planner accurate size statistics.
    """
    temp_dir = scratch_folder(rows.sparkSession, "intermediate")
    materialized_df = _write_and_reread(rows, temp_dir, rows.sparkSession)
    temp_dir.remove_at_exit()
    return materialized_df


class IterationCheckpointer:
    """Checkpoints each iteration of a loop, deleting the previous checkpoint once the new one is written."""

    def __init__(self) -> None:
        self._current: TempDirectory | None = None

    def advance(self, rows: DataFrame) -> DataFrame:
        """Like ``materialize``, but invalidates the DataFrame returned by the previous call."""
        previous_dir, self._current = self._current, scratch_folder(
            rows.sparkSession, "iteration"
        )
        materialized_df = _write_and_reread(rows, self._current, rows.sparkSession)
        self._current.remove_at_exit()
        if previous_dir:
            previous_dir.remove()
        return materialized_df


@contextmanager
def stage_table(
    rows: DataFrame, spark: SparkSession | None = None
) -> Iterator[DataFrame]:
    """Write the DataFrame to a staging table that is dropped when the ``with`` block exits.

    The table is read using ``spark``, which defaults to the DataFrame's own session.
    """
    spark = spark or rows.sparkSession
    staging_dir = scratch_folder(spark, "staging")
    try:
        yield _write_and_reread(rows, staging_dir, spark)
    finally:
        staging_dir.remove()
