"""Find, rank, compare and deduplicate rows that share a key.

Deduplication uses an aggregation instead of a window function. Partial aggregation reduces each task's rows
to one per key before the shuffle, so a skewed key costs no more than any other.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from civiclean.functions.columns import ColumnOrName, as_column, true_condition_names
from civiclean.operators.joins import semi_join, orphan_rows
from civiclean.operators.ordered import count_before, running


def preference_sort_key(
    descending: Iterable[ColumnOrName] = (), then_ascending: Iterable[ColumnOrName] = ()
) -> Column:
    """Build a sort key that orders the most preferred row first, with nulls last in every column.

    ``descending`` takes integer columns. With all other columns in ``then_ascending``, only exact
    duplicates tie, so the result doesn't depend on input order.
    """
    criteria = [
        *[-as_column(value).cast("long") for value in descending],
        *map(as_column, then_ascending),
    ]
    fields = [field for value in criteria for field in (F.isnull(value), value)]
    return F.struct(
        *[field.alias(f"_{position}") for position, field in enumerate(fields)]
    )


def _non_key_columns(rows: DataFrame, keys: Sequence[str]) -> list[str]:
    return [name for name in rows.columns if name not in keys]


def find_duplicate_keys(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the duplicate keys with their row count in ``occurence``. Null keys form one group."""
    return (
        rows.groupBy(*keys).agg(F.count("*").alias("occurence")).filter("occurence > 1")
    )


def rows_with_duplicate_key(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the rows whose key is non-null and duplicated."""
    return semi_join(rows, find_duplicate_keys(rows, keys), keys)


def rows_with_unique_key(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the rows whose key is non-null and unique."""
    return orphan_rows(rows.dropna(subset=keys), find_duplicate_keys(rows, keys), keys)


def rank_duplicates(
    rows: DataFrame, keys: Sequence[str], preferred: Column
) -> DataFrame:
    """Return the rows with a duplicate key, numbered from 1 per key in ``rn`` by a ``preference_sort_key``."""
    duplicates = rows_with_duplicate_key(rows, keys).withColumn(
        "_preference", preferred
    )
    ranked = running(duplicates, keys, ["_preference"], _ahead=count_before())
    return ranked.select(*rows.columns, (F.col("_ahead") + 1).cast("int").alias("rn"))


def _keep_one_per_key(
    rows: DataFrame, keys: Sequence[str], row_agg: Column, totals: dict[str, Column]
) -> DataFrame:
    deduped = rows.groupBy(*keys).agg(
        row_agg.alias("_row"), *[agg.alias(name) for name, agg in totals.items()]
    )
    return deduped.select(
        *[name if name in keys else f"_row.{name}" for name in rows.columns], *totals
    )


def dedup_keep_best(
    rows: DataFrame, keys: Sequence[str], preferred: Column, /, **totals: Column
) -> DataFrame:
    """Keep the most preferred row per key, adding ``totals`` aggregated over all the key's rows. Supports streaming."""
    return _keep_one_per_key(
        rows, keys, F.min_by(F.struct(*_non_key_columns(rows, keys)), preferred), totals
    )


def dedup_keep_latest(
    rows: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Keep the latest row per key according to the ``order_by`` columns."""
    return _keep_one_per_key(
        rows,
        keys,
        F.max_by(F.struct(*_non_key_columns(rows, keys)), F.struct(*order_by)),
        {},
    )


def merge_duplicates(
    rows: DataFrame, keys: Sequence[str], preferred: Column
) -> DataFrame:
    """Merge each key's rows, taking the most preferred non-null value per column. ``versions`` is the row count."""
    first_non_null = [
        F.min_by(name, F.when(F.isnotnull(name), F.col("_preference"))).alias(name)
        for name in _non_key_columns(rows, keys)
    ]
    ranked = rows.withColumn("_preference", preferred)
    return ranked.groupBy(*keys).agg(*first_non_null, F.count("*").alias("versions"))


def find_duplicate_conflicts(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Report each duplicate key's row count (``copies``), distinct row count (``versions``) and conflicting columns."""
    conflict_conditions = {
        name: (F.min(name) != F.max(name)) | F.count(name).between(1, F.count("*") - 1)
        for name in _non_key_columns(rows, keys)
    }
    return (
        rows.groupBy(*rows.columns)
        .agg(F.count("*").alias("_copies"))
        .groupBy(*keys)
        .agg(
            F.sum("_copies").alias("copies"),
            F.count("*").alias("versions"),
            true_condition_names(conflict_conditions).alias("conflicting_columns"),
        )
        .filter("copies > 1")
    )
