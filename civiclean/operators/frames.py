"""Helpers for projecting, unioning and previewing DataFrames."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from civiclean.functions.columns import ColumnOrName, as_column


def project_columns(df: DataFrame, columns: Mapping[str, ColumnOrName]) -> DataFrame:
    """Select the given columns in order, aliasing each to its key in the mapping."""
    return df.select(*[as_column(value).alias(name) for name, value in columns.items()])


def derive_in_stages(df: DataFrame, *stages: Mapping[str, Column]) -> DataFrame:
    """Add or replace columns in stages. A stage can reference the output of earlier stages, but not its own."""
    return reduce(lambda acc, stage: acc.withColumns(dict(stage)), stages, df)


def filter_rows(
    df: DataFrame, condition: Column | str, *columns: ColumnOrName
) -> DataFrame:
    """Select the columns, then filter on them without predicate pushdown.

    Spark pushes an ordinary filter below the projection by inlining every expression it references, so a
    parsed column is parsed again for each reference. Here the columns pass through a generator first,
    which blocks the pushdown. Use this when most rows pass, and a plain ``where`` when few do.
    """
    return df.select(F.inline(F.array(F.struct(*columns)))).where(condition)


def insert_after(df: DataFrame, /, **new_columns: Column) -> DataFrame:
    """Insert each aliased column immediately after the existing column named by its keyword."""
    return df.select(
        *[
            column
            for name in df.columns
            for column in (name, new_columns.get(name))
            if column is not None
        ]
    )


def with_raw_struct(df: DataFrame) -> DataFrame:
    """Copy all columns into a ``raw`` struct so the original values remain available after cleaning."""
    return df.withColumn("raw", F.struct(*df.columns))


def unpivot_cases(label_col: str, /, **cases: Mapping[str, ColumnOrName]) -> Column:
    """Build a ``select`` expression that emits one row per case, with its name in ``label_col`` and its columns."""
    structs = [
        F.struct(
            F.lit(case).alias(label_col),
            *[as_column(value).alias(name) for name, value in columns.items()],
        )
        for case, columns in cases.items()
    ]
    return F.inline(F.array(*structs))


def create_literal_df(
    spark: SparkSession, rows: Sequence[Sequence], schema: str
) -> DataFrame:
    """Create a small DataFrame of constants. Using Arrow embeds it in the query plan and avoids Python tasks."""
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union the DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def union_with_label(dfs: Mapping[str, DataFrame], label_col: str) -> DataFrame:
    """Union the DataFrames, prepending ``label_col`` with the name of each row's source."""
    return union_all(
        df.select(F.lit(name).alias(label_col), "*") for name, df in dfs.items()
    )


def row_digest(*columns: str) -> Column:
    """Build an aggregate checksum that is sensitive to row values and duplicates, but not to row order."""
    # xxhash64 skips nulls, so hash the null indicators as well.
    hashes = F.xxhash64(*columns, *map(F.isnull, columns)).cast("decimal(20,0)")
    return F.concat_ws(":", F.count("*"), F.sum(hashes))


def content_digest(df: DataFrame) -> str:
    return df.agg(row_digest(*df.columns)).first()[0]


def repartition_for_compute(df: DataFrame, *keys: str) -> DataFrame:
    """Repartition across all shuffle partitions before a step that is expensive relative to its input size."""
    return df.repartition(
        int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), F.xxhash64(*keys)
    )


def preview(df: DataFrame, num_rows: int = 10) -> DataFrame:
    """Return up to ``num_rows`` arbitrary rows as numbered JSON, so different schemas can be shown together.

    The rows are collected eagerly, which reads only as many files as needed; a limit inside a larger plan
    would open every file.
    """
    json_rows = df.select(F.to_json(F.struct("*"), {"ignoreNullFields": "false"})).take(
        num_rows
    )
    numbered_rows = [
        (row_no, row_json) for row_no, (row_json,) in enumerate(json_rows, 1)
    ]
    return create_literal_df(
        df.sparkSession, numbered_rows, "row_no int, row_json string"
    )
