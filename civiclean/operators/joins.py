"""Skew-tolerant lookup joins and referential integrity checks.

Lookups are never forced to broadcast: Spark broadcasts the lookup if it is small enough, and shuffles
otherwise. In a shuffle, adaptive query execution splits a skewed partition over many tasks, but only if both
sides come directly from an exchange. A lookup that was just aggregated by the join key doesn't, because
Spark reuses its partitioning, and the hot key would land in one task. Null-safe equality hashes keys
differently from an aggregation, so it always gets its own exchange. Every lookup here uses it for that reason.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from civiclean.functions.columns import all_not_null
from civiclean.functions.flags import BROKEN_FOREIGN_KEY, VALID
from civiclean.operators.frames import (
    insert_after,
    create_literal_df,
    unpivot_cases,
    union_with_label,
    union_all,
)
from civiclean.workspace import materialize

# Maximum Bloom filter size in 64-bit words. The cap holds for any key count, so the filter is safe to broadcast.
SUMMARY_WORDS = 2**18


def lookup_join(
    rows: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    nulls_match: bool = False,
) -> DataFrame:
    """Join to ``lookup``, which should have one or very few rows per key. Unmatched rows are kept by default."""
    if not nulls_match:
        lookup = lookup.filter(all_not_null(*keys))
    aliases = {key: f"_lookup_{key}" for key in keys}
    join_conditions = [F.equal_null(key, alias) for key, alias in aliases.items()]
    return rows.join(lookup.withColumnsRenamed(aliases), join_conditions, how).drop(
        *aliases.values()
    )


def semi_join(
    rows: DataFrame, other: DataFrame, keys: Sequence[str], nulls_match: bool = False
) -> DataFrame:
    """Return the rows whose key exists in ``other``."""
    return lookup_join(
        rows, other.select(*keys).distinct(), keys, "left_semi", nulls_match
    )


def orphan_rows(child: DataFrame, parent: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the child rows whose key is null or missing from ``parent``."""
    return lookup_join(child, parent.select(*keys).distinct(), keys, "left_anti")


def flag_possible_matches(
    rows: DataFrame, other: DataFrame, key: str, flag_col: str
) -> DataFrame:
    """Flag rows whose key may exist in ``other``, using a Bloom filter to avoid shuffling them. Nulls match.

    There are no false negatives, but the false positive rate grows with the size of ``other``, so flagged rows
    still need an exact check. The key must have the same type in both tables.
    """
    word_index = F.pmod(F.xxhash64(key), F.lit(SUMMARY_WORDS))
    bit_positions = [
        F.shiftright(F.xxhash64(key), shift).bitwiseAND(63).cast("int")
        for shift in (40, 46, 52)
    ]
    bitmask = reduce(
        Column.bitwiseOR,
        [
            F.call_function("shiftleft", F.lit(1).cast("long"), position)
            for position in bit_positions
        ],
    )
    bloom_filter = materialize(
        other.groupBy(word_index.alias("_word")).agg(F.bit_or(bitmask).alias("_bits"))
    )
    return (
        rows.join(F.broadcast(bloom_filter), word_index == F.col("_word"), "left")
        .withColumn(flag_col, F.equal_null(F.col("_bits").bitwiseAND(bitmask), bitmask))
        .drop("_word", "_bits")
    )


def tiled_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], tile_rows: int = 256
) -> DataFrame:
    """Perform a salted inner join for many-to-many keys, where the output is skewed rather than the input.

    Each key's left rows are hashed into tiles of about ``tile_rows``, and its right rows are replicated to every tile.
    """
    tile_counts = (
        left.groupBy(*keys)
        .agg(F.ceil(F.count("*") / tile_rows).alias("_tiles"))
        .filter("_tiles > 1")
    )
    num_tiles = F.coalesce("_tiles", F.lit(1))
    salted_left = lookup_join(left, tile_counts, keys).withColumn(
        "_tile", F.pmod(F.xxhash64(*left.columns), num_tiles)
    )
    replicated_right = lookup_join(right, tile_counts, keys).withColumn(
        "_tile", F.explode(F.sequence(F.lit(0), num_tiles - 1))
    )
    return (
        salted_left.drop("_tiles")
        .join(replicated_right.drop("_tiles").hint("merge"), [*keys, "_tile"])
        .drop("_tile")
    )


def flag_foreign_key(
    child: DataFrame, parent: DataFrame, keys: Sequence[str], flag_col: str
) -> DataFrame:
    """Insert ``flag_col`` after the foreign key, marking whether it exists in ``parent``. All child rows are kept."""
    parent_keys = parent.select(*keys).distinct().withColumn("_known", F.lit(VALID))
    status = F.coalesce("_known", F.lit(BROKEN_FOREIGN_KEY)).alias(flag_col)
    return insert_after(
        lookup_join(child, parent_keys, keys), **{keys[-1]: status}
    ).drop("_known")


def audit_foreign_key(
    parent: DataFrame, children: Mapping[str, DataFrame], key: str
) -> DataFrame:
    """Count rows, null keys, orphan rows, orphan keys and unreferenced parent keys for each child table.

    All tables are counted by key in one aggregation, so there is no join for duplicate keys to fan out.
    """
    tables = {"_parent": parent, **children}
    key_counts = (
        union_with_label(
            {name: df.select(key) for name, df in tables.items()}, "_table"
        )
        .groupBy(key)
        .agg(*[F.count_if(F.col("_table") == name).alias(name) for name in tables])
    )
    in_parent = F.isnotnull(key) & (F.col("_parent") > 0)
    is_orphan = F.isnotnull(key) & (F.col("_parent") == 0)
    child_counts = unpivot_cases(
        "child_table", **{name: {"uses": name} for name in children}
    )
    # Add a zero-count row per child table so that empty tables are reported too.
    zero_counts = create_literal_df(
        parent.sparkSession,
        [(name, 0) for name in children],
        "child_table string, uses long",
    )
    reference_count = F.col("uses")
    return (
        union_all([key_counts.select(key, "_parent", child_counts), zero_counts])
        .groupBy("child_table")
        .agg(
            F.sum(reference_count).alias("row_count"),
            F.sum(F.when(F.isnull(key), reference_count).otherwise(0)).alias(
                "null_keys"
            ),
            F.sum(F.when(is_orphan, reference_count).otherwise(0)).alias("orphan_rows"),
            F.count_if(is_orphan & (reference_count > 0)).alias("orphan_keys"),
            F.count_if(in_parent & (reference_count == 0)).alias("childless_parents"),
        )
    )
