"""Versioned Parquet tables with atomic commits.

Each write goes to a new subdirectory of the table. A commit record in ``_commits`` then lists the
directories that make up that version. A job that fails at any point leaves the previous version readable,
partial writes are never visible to readers, and committed data is never modified or deleted.
"""

from __future__ import annotations

import json
import logging
import uuid
from collections.abc import Mapping, Sequence
from dataclasses import asdict, dataclass, field, replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructType

from civiclean.files import HadoopDirectory, CommitLog
from civiclean.operators.joins import lookup_join
from civiclean.session import run_concurrently
from civiclean.workspace import output_location

logger = logging.getLogger(__name__)

# Each directory adds read overhead, so small ones are compacted once the part or patch count exceeds this limit.
MAX_FOLDERS = 32
# The whole table is rewritten only once its patches reach this fraction of the base data size.
REWRITE_THRESHOLD = 0.25

_PATCH = "_patch"

# Writer-defined metadata recording which work has been committed, so the writer can resume.
Progress = Mapping[str, int | str]


@dataclass(frozen=True)
class Commit:
    """Metadata for one table version."""

    version: int = 0
    schema: dict = field(default_factory=dict)
    parts: Sequence[str] = ()
    # Directories of upserted rows, which replace all earlier rows with the same key (merge-on-read).
    patches: Sequence[str] = ()
    key: Sequence[str] = ()
    progress: Progress = field(default_factory=dict)


class Table:
    """A versioned table that supports one writer at a time and any number of readers."""

    def __init__(self, spark: SparkSession, location: str):
        self.spark = spark
        self.location = location
        self._commits = CommitLog(spark, f"{location}/_commits")

    def version(self) -> int:
        """Return the current version, which is the number of committed writes."""
        return self._commits.last_number()

    def exists(self) -> bool:
        return self.version() > 0

    def current(self) -> Commit:
        return Commit(**json.loads(self._commits.current() or "{}"))

    def read(self, version: int | None = None) -> DataFrame:
        """Read a snapshot of the given version, or the latest by default. Later writes don't affect the result."""
        commit = (
            self.current()
            if version is None
            else Commit(**json.loads(self._commits.read(version)))
        )
        if not commit.version:
            raise FileNotFoundError(f"no complete table at {self.location}")
        return self._rows(commit)

    def write(self, df: DataFrame) -> DataFrame:
        """Overwrite the table with ``df`` and return the rows read back from storage."""
        version = self.version() + 1
        commit = Commit(version, df.schema.jsonValue(), [self._store(df, version)])
        self._publish(commit)
        return self._rows(commit)

    def append(self, df: DataFrame, progress: Progress | None = None) -> None:
        commit = self._next_commit(df, progress)
        if commit.key:
            raise ValueError(
                f"{self.location} is maintained by key and can't be appended to"
            )
        part = self._store(df, commit.version)
        self._publish(
            self._with_parts_folded(replace(commit, parts=[*commit.parts, part]))
        )

    def upsert(
        self, df: DataFrame, key: Sequence[str], progress: Progress | None = None
    ) -> DataFrame:
        """Upsert ``df``, replacing all existing rows with a matching key. Key comparison is null-safe.

        Only the given rows are written, so the cost scales with the size of the change rather than the table.
        Returns the upserted rows read back from storage.
        """
        commit = self._next_commit(df, progress)
        if commit.key and list(key) != list(commit.key):
            raise ValueError(
                f"{self.location} is maintained by {commit.key}, not by {key}"
            )
        if view_name := self._names().current():
            raise ValueError(
                f"{self.location} is read as {view_name}, which can't show changes by key"
            )
        patch = self._store_patch(df, commit.version)
        self._publish(
            self._with_patches_folded(
                replace(commit, patches=[*commit.patches, patch], key=list(key))
            )
        )
        return self._scan([patch], df.schema)

    def folders(self) -> list[str]:
        """Return the data directories of the current version. The table's other data directories can be expired."""
        commit = self.current()
        return [f"{self.location}/{name}" for name in (*commit.parts, *commit.patches)]

    def publish_as(self, schema: str, name: str) -> None:
        """Register the table as the catalog view ``schema.name``. Every later write, by any job, refreshes the view."""
        if self.current().key:
            raise ValueError(
                f"{self.location} is maintained by key; read it with scan_table"
            )
        view_name_log = self._names()
        if view_name_log.current() != f"{schema}.{name}":
            view_name_log.add(view_name_log.last_number() + 1, f"{schema}.{name}")
        self.refresh_name()

    def refresh_name(self) -> None:
        """Point the table's catalog view, if it has one, at the current version."""
        if view_name := self._names().current():
            root = (
                HadoopDirectory(self.spark, self.location)
                .full_name()
                .replace("`", "``")
            )
            path_glob = f"{root}/{{{','.join(self.current().parts)}}}"
            self.spark.sql(
                f"CREATE SCHEMA IF NOT EXISTS {view_name.rpartition('.')[0]}"
            )
            self.spark.sql(
                f"CREATE OR REPLACE VIEW {view_name} AS SELECT * FROM parquet.`{path_glob}`"
            )

    def _names(self) -> CommitLog:
        return CommitLog(self.spark, f"{self.location}/_names")

    def _next_commit(self, df: DataFrame, progress: Progress | None) -> Commit:
        commit = self.current()
        schema = commit.schema or df.schema.jsonValue()
        expected_dtypes = {
            column.name: column.dataType.simpleString()
            for column in StructType.fromJson(schema)
        }
        if expected_dtypes != dict(df.dtypes):
            raise ValueError(
                f"{self.location} has the columns {expected_dtypes}, not {dict(df.dtypes)}"
            )
        progress = {**commit.progress, **(progress or {})}
        return replace(
            commit, version=commit.version + 1, schema=schema, progress=progress
        )

    def _store(self, df: DataFrame, version: int) -> str:
        dir_name = f"v{version:08d}-{uuid.uuid4().hex[:12]}"
        df.write.parquet(f"{self.location}/{dir_name}")
        return dir_name

    def _store_patch(self, df: DataFrame, version: int) -> str:
        return self._store(df.withColumn(_PATCH, F.lit(version).cast("long")), version)

    def _sizes(self, dir_names: Sequence[str]) -> list[int]:
        return list(map(HadoopDirectory(self.spark, self.location).size_of, dir_names))

    def _settled(self, dir_names: Sequence[str]) -> int:
        """Count the oldest directories that are each larger than all newer ones combined.

        Compacting only the rest at least doubles the size of a row's directory, which limits write amplification.
        """
        sizes = self._sizes(dir_names)
        return next(
            (i for i, size in enumerate(sizes[:-2]) if size <= sum(sizes[i + 1 :])),
            len(sizes) - 2,
        )

    def _with_parts_folded(self, commit: Commit) -> Commit:
        if len(commit.parts) <= MAX_FOLDERS:
            return commit
        compact_from = self._settled(commit.parts)
        compacted_part = self._store(
            self._rows(replace(commit, parts=commit.parts[compact_from:])),
            commit.version,
        )
        return replace(commit, parts=[*commit.parts[:compact_from], compacted_part])

    def _with_patches_folded(self, commit: Commit) -> Commit:
        # Merging patches on read needs no shuffle as long as Spark can broadcast their keys.
        broadcast_threshold = (
            self.spark._jsparkSession.sessionState().conf().autoBroadcastJoinThreshold()
        )
        patch_bytes = sum(self._sizes(commit.patches))
        if (
            patch_bytes > broadcast_threshold
            and patch_bytes >= REWRITE_THRESHOLD * sum(self._sizes(commit.parts))
        ):
            return replace(
                commit,
                parts=[self._store(self._rows(commit), commit.version)],
                patches=(),
            )
        if len(commit.patches) <= MAX_FOLDERS:
            return commit
        compact_from = self._settled(commit.patches)
        merged = self._rows(
            replace(commit, parts=(), patches=commit.patches[compact_from:])
        )
        return replace(
            commit,
            patches=[
                *commit.patches[:compact_from],
                self._store_patch(merged, commit.version),
            ],
        )

    def _publish(self, commit: Commit) -> None:
        self._commits.add(commit.version, json.dumps(asdict(commit)))
        self.refresh_name()
        logger.info("published version %d of %s", commit.version, self.location)

    def _scan(self, dir_names: Sequence[str], schema: StructType) -> DataFrame:
        return self.spark.read.schema(schema).parquet(
            *[f"{self.location}/{name}" for name in dir_names]
        )

    def _rows(self, commit: Commit) -> DataFrame:
        schema = StructType.fromJson(commit.schema)
        if not commit.patches:
            return self._scan(commit.parts, schema)
        patch_schema = StructType.fromJson(commit.schema).add(_PATCH, LongType())
        latest_patch = (
            self._scan(commit.patches, patch_schema)
            .groupBy(*commit.key)
            .agg(F.max(_PATCH).alias("_newest"))
        )
        all_rows = self._scan([*commit.parts, *commit.patches], patch_schema)
        return (
            lookup_join(all_rows, latest_patch, commit.key, nulls_match=True)
            .filter(F.equal_null(_PATCH, "_newest"))
            .select(*schema.names)
        )


class Namespace:
    """A directory of versioned tables. Defaults to a new location under the shared work directory."""

    def __init__(self, spark: SparkSession, location: str | None = None):
        self.spark = spark
        self.location = output_location(spark, location)

    def create(self) -> None:
        HadoopDirectory(self.spark, self.location).create()

    def table(self, name: str) -> Table:
        return Table(self.spark, f"{self.location}/{name}")

    def write_all(self, /, **tables: DataFrame) -> dict[str, DataFrame]:
        """Write several tables concurrently and return each one read back from storage."""
        writes = [partial(self.table(name).write, df) for name, df in tables.items()]
        return dict(zip(tables, run_concurrently(self.spark, writes)))


def scan_table(spark: SparkSession, location: str, name: str) -> DataFrame:
    """Read the table ``name`` from the namespace at ``location``."""
    return Namespace(spark, location).table(name).read()


def materialize_table(df: DataFrame, location: str | None, name: str) -> DataFrame:
    """Write ``df`` as a new table or table version in the namespace, and return the rows read back from storage."""
    return Namespace(df.sparkSession, location).table(name).write(df)
