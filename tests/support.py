"""Test helpers for building small input datasets and comparing results."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from decimal import Decimal
from fractions import Fraction
from pathlib import Path
from typing import NamedTuple
from unittest import mock

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from civiclean.operators.frames import create_literal_df
from civiclean.sources.schemas import SCHEMAS
from civiclean.sources.tables import Commit, Table
from civiclean.specs import Specs

SPECS = Specs()

# Let AQE detect skewed join keys in test-sized tables, and optimize them only when no extra shuffle is needed.
SKEW_JOIN_SETTINGS = {
    "spark.sql.shuffle.partitions": "32",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1KB",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "8KB",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
}


class Stopped(Exception):
    """Raised to simulate a job being killed."""


def write_rows(path: Path, table_name: str, rows: Sequence[dict]) -> None:
    """Write one Parquet file with a raw table's schema. Columns missing from a row are null."""
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist(list(rows), to_arrow_schema(SCHEMAS[table_name])), path
    )


def write_tables(folder: Path, **rows_by_table: Sequence[dict]) -> str:
    """Write all raw tables to a folder and return its path. Omitted tables are written empty."""
    for table_name in SCHEMAS:
        write_rows(
            folder / f"{table_name}.parquet",
            table_name,
            rows_by_table.get(table_name, []),
        )
    return str(folder)


def connect(source: str) -> duckdb.DuckDBPyConnection:
    connection = duckdb.connect()
    for table_name in SCHEMAS:
        connection.read_parquet(f"{source}/{table_name}.parquet").create_view(
            table_name
        )
    return connection


def run_spec(source: str, spec_name: str, specs: Specs = SPECS) -> pa.Table:
    """Run the named SQL specification in DuckDB against the raw tables in `source`."""
    with connect(source) as connection:
        return connection.sql(specs.statement(spec_name)).to_arrow_table()


def evaluate(
    spark: SparkSession, schema: str, inputs: Iterable, *columns: Column
) -> list:
    """Evaluate column expressions for each row, preserving input order. Single values needn't be wrapped in tuples."""
    rows = [
        (index, *(row if isinstance(row, tuple) else [row]))
        for index, row in enumerate(inputs)
    ]
    # The shuffle prevents constant folding, so Spark runs generated code as it does on real tables.
    input_df = create_literal_df(spark, rows, f"_number int, {schema}").repartition(2)
    results = sorted(
        input_df.select("_number", *columns).collect(), key=lambda row: row[0]
    )
    return [row[1] if len(columns) == 1 else tuple(row[1:]) for row in results]


def round_to_decimal(
    value: Fraction | None, precision: int, scale: int
) -> Decimal | None:
    """Round half away from zero. Return None if the value is None or overflows the decimal type."""
    if value is None:
        return None
    unscaled = math.floor(abs(value) * 10**scale + Fraction(1, 2))
    return (
        Decimal(unscaled if value > 0 else -unscaled).scaleb(-scale)
        if unscaled < 10**precision
        else None
    )


def _to_tuples(rows: DataFrame | pa.Table | Iterable[Sequence]) -> list[tuple]:
    if isinstance(rows, pa.Table):
        return [tuple(row.values()) for row in rows.to_pylist()]
    return [
        tuple(row) for row in (rows.collect() if isinstance(rows, DataFrame) else rows)
    ]


def _sort_key(row: tuple) -> tuple:
    non_float_key = [
        (value is None, 0 if value is None or isinstance(value, float) else value)
        for value in row
    ]
    return non_float_key, [value for value in row if isinstance(value, float)]


def _values_match(first, second) -> bool:
    if isinstance(first, float) and isinstance(second, float):
        return math.isclose(first, second, rel_tol=1e-8, abs_tol=1e-9)
    return first == second


def assert_same_rows(actual, expected) -> None:
    """Assert that rows match in any order, including duplicate counts. Floats are compared with a tolerance."""
    actual = sorted(_to_tuples(actual), key=_sort_key)
    expected = sorted(_to_tuples(expected), key=_sort_key)
    for got, want in zip(actual, expected):
        assert len(got) == len(want) and all(
            map(_values_match, got, want)
        ), f"{got} is not {want}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def assert_matches_spec(
    actual_df: DataFrame, source: str, spec_name: str, specs: Specs = SPECS
) -> None:
    expected = run_spec(source, spec_name, specs)
    assert actual_df.columns == expected.column_names
    assert_same_rows(actual_df, expected)


def get_final_plan(df: DataFrame) -> str:
    """Execute the query and return its final physical plan."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


class Shuffle(NamedTuple):
    """An executed shuffle: the plan rooted at its Exchange node, rows written and uncompressed size in bytes."""

    plan: str
    rows: int
    size: int


def _iter_shuffles(node) -> Iterator[Shuffle]:
    if node.nodeName() == "Exchange":
        metrics = [
            node.metrics().apply(name).value()
            for name in ("shuffleRecordsWritten", "dataSize")
        ]
        yield Shuffle(node.toString(), *metrics)
    elif node.nodeName() == "AdaptiveSparkPlan":
        yield from _iter_shuffles(node.executedPlan())
    elif node.nodeName().endswith("QueryStage"):
        yield from _iter_shuffles(node.plan())
    for index in range(node.children().size()):
        yield from _iter_shuffles(node.children().apply(index))


@contextmanager
def recorded_shuffles() -> Iterator[list[Shuffle]]:
    """Record the shuffles executed for each Parquet write within this context."""
    shuffles = []
    original_write = DataFrameWriter.parquet

    def record_and_write(writer: DataFrameWriter, path: str) -> None:
        plan = writer._df._jdf.queryExecution().executedPlan()
        plan.execute().count()
        shuffles.extend(_iter_shuffles(plan))
        original_write(writer, path)

    with mock.patch.object(DataFrameWriter, "parquet", record_and_write):
        yield shuffles


def fail_before_commit(should_fail: Callable[[Table, Commit], bool]):
    """Return a context manager that fails matching writes after their data files are written but before commit."""
    original_publish = Table._publish

    def fail_or_publish(table: Table, commit: Commit) -> None:
        if should_fail(table, commit):
            raise Stopped
        original_publish(table, commit)

    return mock.patch.object(Table, "_publish", fail_or_publish)


@contextmanager
def session_settings(spark: SparkSession, settings: Mapping[str, str]):
    original_settings = {name: spark.conf.get(name) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_settings.items():
            spark.conf.set(name, value)
