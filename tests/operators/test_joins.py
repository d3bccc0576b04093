import pytest
from pyspark.sql import functions as F

from civiclean.operators import joins
from civiclean.operators.frames import create_literal_df
from tests.support import (
    SKEW_JOIN_SETTINGS,
    assert_same_rows,
    get_final_plan,
    session_settings,
)


@pytest.fixture
def children(spark):
    return create_literal_df(
        spark, [("a", 1), ("a", 1), ("A", 2), (None, 3)], "key string, value int"
    )


@pytest.fixture
def parents(spark):
    return create_literal_df(spark, [("a",), ("a",), ("b",), (None,)], "key string")


def test_null_safe_join_is_opt_in(spark, children):
    lookup_df = create_literal_df(
        spark, [("a", "x"), (None, "y")], "key string, label string"
    )
    non_null_key_rows = [("a", 1, "x"), ("a", 1, "x"), ("A", 2, None)]
    assert_same_rows(
        joins.lookup_join(children, lookup_df, ["key"]),
        [*non_null_key_rows, (None, 3, None)],
    )
    assert_same_rows(
        joins.lookup_join(children, lookup_df, ["key"], nulls_match=True),
        [*non_null_key_rows, (None, 3, "y")],
    )


def test_orphans_match_broken_fk_flags_and_duplicate_parents_do_not_fan_out(
    children, parents
):
    broken_fk = "Invalid - Broken FK"
    expected = [
        ("a", "Valid", 1),
        ("a", "Valid", 1),
        ("A", broken_fk, 2),
        (None, broken_fk, 3),
    ]
    assert_same_rows(
        joins.flag_foreign_key(children, parents, ["key"], "flag"), expected
    )
    assert_same_rows(
        joins.orphan_rows(children, parents, ["key"]), [("A", 2), (None, 3)]
    )
    assert_same_rows(joins.semi_join(children, parents, ["key"]), [("a", 1), ("a", 1)])


def test_foreign_key_audit_counts_both_directions(children, parents):
    audit_df = joins.audit_foreign_key(
        parents, {"some": children, "none": children.limit(0)}, "key"
    )
    assert_same_rows(audit_df, [("some", 4, 1, 1, 1, 1), ("none", 0, 0, 0, 0, 2)])


@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
@pytest.mark.parametrize("as_key", [F.hex, F.xxhash64], ids=["nullable", "never null"])
def test_skew_join_applies_with_aggregated_lookup(spark, as_if_large, how, as_key):
    skewed_key = as_key(
        F.when(F.col("id") % 3 == 0, 1).otherwise(F.col("id") % 2000)
    ).alias("key")
    df = spark.range(0, 60_000, numPartitions=8).select(
        skewed_key, F.xxhash64("id").alias("payload")
    )
    lookup_df = (
        spark.range(3000).groupBy(as_key(F.col("id") % 1500).alias("key")).count()
    )
    with session_settings(spark, SKEW_JOIN_SETTINGS):
        assert "skew=true" in get_final_plan(
            joins.lookup_join(df, lookup_df, ["key"], how)
        )


def test_tiled_join_matches_inner_join_and_distributes_skewed_key(spark, as_if_large):
    left_df = spark.range(700).select(
        F.least("id", F.lit(5)).alias("key"), F.col("id").alias("a")
    )
    right_df = spark.range(3, 40).select(
        F.least("id", F.lit(5)).alias("key"), F.col("id").alias("b")
    )
    joined_df = joins.tiled_join(left_df, right_df, ["key"], tile_rows=20)
    assert_same_rows(joined_df, left_df.join(right_df, "key"))
    assert (
        joined_df.filter("key = 5").select(F.spark_partition_id()).distinct().count()
        > 4
    )


@pytest.mark.parametrize(
    "words, most_flagged", [(joins.SUMMARY_WORDS, 1010), (1, 5001)]
)
def test_match_filter_has_no_false_negatives_even_when_saturated(
    spark, as_if_large, monkeypatch, words, most_flagged
):
    monkeypatch.setattr(joins, "SUMMARY_WORDS", words)
    df = spark.range(5001).selectExpr(
        "CAST(nullif(id, 0) AS string) AS key", "id % 5 = 0 AS listed"
    )
    flagged_df = joins.flag_possible_matches(df, df.filter("listed"), "key", "flag")
    assert "hashpartitioning" not in get_final_plan(flagged_df)
    assert flagged_df.count() == 5001
    assert flagged_df.filter("flag AND listed").count() == 1001
    assert flagged_df.filter("flag").count() <= most_flagged
