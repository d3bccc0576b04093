"""Column profiling for all-string tables. Each profile takes one pass, regardless of the number of columns."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from civiclean.functions.columns import first_match
from civiclean.operators.frames import create_literal_df, union_all


class UnpivotedCells:
    """All-string tables unpivoted into ``values``, with one (``column_no``, ``value``) row per cell."""

    def __init__(self, tables: Mapping[str, DataFrame]):
        qualified_names, cell_dfs = [], []
        for table_name, df in tables.items():
            cells = df.select(
                F.posexplode(F.array(*df.columns)).alias("position", "value")
            )
            cell_dfs.append(
                cells.select(
                    (F.col("position") + len(qualified_names)).alias("column_no"),
                    "value",
                )
            )
            qualified_names += [(table_name, column) for column in df.columns]
        self.values = union_all(cell_dfs)
        self._names = create_literal_df(
            self.values.sparkSession,
            [(column_no, *name) for column_no, name in enumerate(qualified_names)],
            "column_no int, table_name string, column_name string",
        )

    def summarise(self, cells: DataFrame, /, **aggregates: Column) -> DataFrame:
        """Aggregate cells derived from ``values`` to one row per table and column. Missing counts default to 0."""
        column_stats = cells.groupBy("column_no").agg(
            *[expr.alias(name) for name, expr in aggregates.items()]
        )
        count_cols = [
            name for name, data_type in column_stats.dtypes if data_type == "bigint"
        ]
        # Safe to broadcast: one row per column, regardless of table size.
        return (
            self._names.join(F.broadcast(column_stats), "column_no", "left")
            .drop("column_no")
            .fillna(0, count_cols)
        )


def most_frequent(value_col: str, count_col: str) -> Column:
    """Build an aggregate that picks the non-null mode from value counts, breaking ties by the smallest value."""
    return F.min(
        F.when(
            F.isnotnull(value_col),
            F.struct(-F.col(count_col), F.col(value_col).alias("value")),
        )
    )["value"]


def profile_columns(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Compute each column's exact null, blank, padded and distinct counts, maximum length and most frequent value."""
    cells = UnpivotedCells(tables)
    value = F.col("value")
    is_blank = F.trim(value) == ""

    def count_cells_where(condition: Column) -> Column:
        return F.sum(F.when(condition, F.col("count")))

    return cells.summarise(
        cells.values.groupBy("column_no", "value").count(),
        row_count=F.sum("count"),
        null_count=count_cells_where(F.isnull(value)),
        blank_count=count_cells_where(is_blank),
        padded_count=count_cells_where(~is_blank & (F.trim(value) != value)),
        distinct_count=F.count(value),
        max_length=F.max(F.length(value)),
        top_value=most_frequent("value", "count"),
        top_count=F.max(F.when(F.isnotnull(value), F.col("count"))),
    )


def infer_types(
    tables: Mapping[str, DataFrame],
    parsers: Mapping[str, Callable[[str], Column]],
    min_parse_rate: Fraction,
) -> DataFrame:
    """Infer each column's type from the first parser to reach ``min_parse_rate`` on non-blank values, else ``text``."""
    cells = UnpivotedCells(tables)
    parse_counts = cells.summarise(
        cells.values.filter(F.trim("value") != ""),
        filled=F.count("*"),
        **{name: F.count(parse("value")) for name, parse in parsers.items()},
    )
    non_blank_count = F.col("filled")
    meets_threshold = {
        name: (non_blank_count > 0)
        & (
            F.col(name) * min_parse_rate.denominator
            >= non_blank_count * min_parse_rate.numerator
        )
        for name in parsers
    }
    return parse_counts.select(
        "table_name",
        "column_name",
        first_match([(meets_threshold[name], name) for name in parsers], "text").alias(
            "inferred_type"
        ),
        non_blank_count,
        first_match(
            [(meets_threshold[name], F.col(name)) for name in parsers], non_blank_count
        ).alias("readable"),
    )
