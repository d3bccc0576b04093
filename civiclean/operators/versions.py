"""Diff two versions of a table that may contain duplicate keys."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from civiclean.functions.columns import first_match, true_condition_names
from civiclean.operators.frames import union_with_label
from civiclean.operators.grouping import sum_by
from civiclean.operators.joins import flag_possible_matches, lookup_join, semi_join
from civiclean.workspace import materialize


def compare_versions(old_df: DataFrame, new_df: DataFrame, key: Column) -> DataFrame:
    """Return each ``row_key`` whose rows differ as multisets, using null-safe comparison for keys and values.

    The result has ``change_kind``, the counts ``old_rows`` and ``new_rows``, and for changed keys the
    ``changed_columns`` whose value sets differ. Only the columns of ``old_df`` are compared. Rows and cells are
    compared by value in tasks of bounded size, so skewed keys are distributed like any other.
    """
    columns = old_df.columns
    is_old = F.col("_version") == "old"
    indicators = {"_old": is_old.cast("long"), "_new": (~is_old).cast("long")}
    combined = union_with_label(
        {"old": old_df, "new": new_df.select(*columns)}, "_version"
    ).withColumn("row_key", key)
    row_counts = sum_by(
        combined.withColumns(indicators), ["row_key", *columns], list(indicators)
    )
    totals = F.sum("_old").alias("old_rows"), F.sum("_new").alias("new_rows")
    differs = F.bool_or(F.col("_old") != F.col("_new")).alias("differs")
    changed_keys = materialize(
        row_counts.groupBy("row_key").agg(*totals, differs).filter("differs")
    )

    updated_keys = changed_keys.filter("old_rows > 0 AND new_rows > 0")
    candidates = flag_possible_matches(
        combined, updated_keys, "row_key", "_may_differ"
    ).filter("_may_differ")
    updated_rows = materialize(
        semi_join(candidates, updated_keys, ["row_key"], nulls_match=True)
    )
    cell = F.explode(
        F.map_from_arrays(
            F.lit(columns), F.array(*[F.col(name).cast("string") for name in columns])
        )
    )
    cells = updated_rows.select("row_key", "_version", cell.alias("column", "value"))
    changed_columns = (
        sum_by(
            cells.withColumns(indicators),
            ["row_key", "column", "value"],
            list(indicators),
        )
        .filter("_old = 0 OR _new = 0")
        .groupBy("row_key")
        .agg(
            true_condition_names(
                {name: F.bool_or(F.col("column") == name) for name in columns}
            ).alias("columns")
        )
    )
    change_kind = first_match(
        [(F.col("old_rows") == 0, "added"), (F.col("new_rows") == 0, "removed")],
        "changed",
    )
    return lookup_join(
        changed_keys, changed_columns, ["row_key"], nulls_match=True
    ).select(
        "row_key",
        change_kind.alias("change_kind"),
        "old_rows",
        "new_rows",
        F.coalesce("columns", F.lit("")).alias("changed_columns"),
    )
