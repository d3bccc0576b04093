"""Running totals, ranks and exact quantiles over groups of any size.

A window function sorts a whole group in one task. Here the rows are first range-partitioned by (group, order)
into slices of about equal size, so a large group spans many slices. The window runs within each slice, and
the aggregates of the group's earlier slices are joined from a carry-over table with at most two rows per slice.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from civiclean.functions.columns import ColumnOrName
from civiclean.operators.joins import lookup_join
from civiclean.workspace import materialize

_SLICE = "_slice"


@dataclass(frozen=True)
class WindowAggregate:
    """A window aggregate and the function that combines a slice's carry-over with its local result."""

    value: ColumnOrName
    aggregate: Callable[[ColumnOrName], Column]
    combine: Callable[[Column, Column], Column]
    # End of the window frame, relative to the current row. The start is always unbounded preceding.
    last_row: int = -1

    def over(self, value: ColumnOrName, window: WindowSpec) -> Column:
        return self.aggregate(value).over(
            window.rowsBetween(Window.unboundedPreceding, self.last_row)
        )


def _null_safe_add(first: Column, second: Column) -> Column:
    return F.coalesce(first, F.lit(0)) + F.coalesce(second, F.lit(0))


def sum_before(value: ColumnOrName) -> WindowAggregate:
    """Sum over the group's preceding rows; 0 for the first row."""
    return WindowAggregate(value, F.sum, _null_safe_add)


def count_before() -> WindowAggregate:
    return sum_before(F.lit(1))


def max_before(value: ColumnOrName) -> WindowAggregate:
    """Take the maximum over the group's preceding rows; null for the first row."""
    return WindowAggregate(value, F.max, F.greatest)


def min_before(value: ColumnOrName) -> WindowAggregate:
    return WindowAggregate(value, F.min, F.least)


def group_sum(value: ColumnOrName) -> WindowAggregate:
    """Sum over the whole group. The carry-over already includes the slice's own rows."""
    return WindowAggregate(value, F.sum, F.coalesce, Window.unboundedFollowing)


def running(
    df: DataFrame,
    group_by: Sequence[str],
    order_by: Sequence[ColumnOrName],
    /,
    **measures: WindowAggregate,
) -> DataFrame:
    """Add one window aggregate column per measure. Ties in ``order_by`` are ordered arbitrarily."""
    if not group_by:
        return running(
            df.withColumn("_all", F.lit(0)), ["_all"], order_by, **measures
        ).drop("_all")
    sliced = _slice(df, group_by, order_by)
    slice_window = Window.partitionBy(_SLICE, *group_by).orderBy(*order_by)
    carry_over = F.broadcast(_compute_slice_carry(sliced, group_by, measures))
    sliced = lookup_join(sliced, carry_over, [_SLICE, *group_by], nulls_match=True)
    measure_exprs = [
        measure.combine(
            F.col(f"_carried_{name}"), measure.over(measure.value, slice_window)
        ).alias(name)
        for name, measure in measures.items()
    ]
    return sliced.select(*df.columns, *measure_exprs)


def _slice(
    df: DataFrame, group_by: Sequence[str], order_by: Sequence[ColumnOrName]
) -> DataFrame:
    """Assign slice IDs and materialize them, because Spark resamples the range bounds on each evaluation."""
    # Use the input partition ID as a tiebreaker so that even identical rows can be split across slices.
    range_partitioned = df.withColumn(
        _SLICE, F.spark_partition_id()
    ).repartitionByRange(*group_by, *order_by, _SLICE)
    return materialize(range_partitioned.withColumn(_SLICE, F.spark_partition_id()))


def _compute_slice_carry(
    sliced: DataFrame, group_by: Sequence[str], measures: dict[str, WindowAggregate]
) -> DataFrame:
    """Compute each slice's carry-over aggregates for groups that span slice boundaries."""
    # A group that spans a boundary is the first group of the next slice, so there is at most one per slice.
    first_groups = (
        sliced.groupBy(_SLICE)
        .agg(F.min(F.struct(*group_by)).alias("group"))
        .select("group.*")
    )
    boundary_group_rows = lookup_join(
        sliced, F.broadcast(first_groups), group_by, "left_semi", nulls_match=True
    )
    slice_totals = boundary_group_rows.groupBy(_SLICE, *group_by).agg(
        *[
            measure.aggregate(measure.value).alias(name)
            for name, measure in measures.items()
        ]
    )
    group_window = Window.partitionBy(*group_by).orderBy(_SLICE)
    carry_exprs = [
        measure.over(name, group_window).alias(f"_carried_{name}")
        for name, measure in measures.items()
    ]
    return slice_totals.select(_SLICE, *group_by, *carry_exprs)


def rank_descending(
    df: DataFrame, group_by: Sequence[str], value: str, rank_col: str
) -> DataFrame:
    """Rank rows within each group by descending value, with gaps after ties. Null values get a null rank."""
    df = materialize(df)
    value_counts = (
        df.filter(F.isnotnull(value))
        .groupBy(*group_by, value)
        .agg(F.count("*").alias("_tied"))
    )
    running_counts = running(
        value_counts, group_by, [F.desc(value)], _ahead=sum_before("_tied")
    )
    ranks = running_counts.select(
        *group_by, value, (F.col("_ahead") + 1).alias(rank_col)
    )
    return lookup_join(df, ranks, [*group_by, value], nulls_match=True)


def exact_quantiles(
    df: DataFrame, group_by: Sequence[str], value: str, /, **quantiles: Fraction
) -> DataFrame:
    """Compute each named quantile q per group, as the value at position ceil(q * n) of its n sorted non-null values."""
    value_counts = (
        df.groupBy(*group_by, value)
        .agg(F.count(value).alias("_copies"))
        .filter("_copies > 0")
    )
    running_counts = running(
        value_counts,
        group_by,
        [value],
        _below=sum_before("_copies"),
        _size=group_sum("_copies"),
    )
    cumulative_count = F.col("_below") + F.col("_copies")
    return running_counts.groupBy(*group_by).agg(
        *[
            F.min(
                F.when(
                    cumulative_count * q.denominator >= F.col("_size") * q.numerator,
                    F.col(value),
                )
            ).alias(name)
            for name, q in quantiles.items()
        ]
    )
