from pyspark.sql import functions as F

from civiclean.functions.numbers import to_int
from civiclean.operators import frames
from civiclean.operators.checks import check_whitespace
from tests.support import assert_same_rows, get_final_plan


def test_stage_resolves_columns_against_previous_stage(spark):
    df = frames.create_literal_df(spark, [(1, 2)], "a int, b int")
    derived_df = frames.derive_in_stages(
        df, {"a": F.col("b"), "b": F.col("a")}, {"c": F.col("a") * 10}
    )
    assert_same_rows(derived_df, [(2, 1, 20)])


def test_filter_drops_rows_with_null_predicate_and_parses_once(spark):
    texts_df = spark.range(4).select(
        F.when(F.col("id") > 0, F.col("id").cast("string")).alias("text")
    )
    filtered_df = frames.filter_rows(
        texts_df, "n < 2 OR n > 2", to_int("text").alias("n")
    )
    assert_same_rows(filtered_df, [(1,), (3,)])
    assert get_final_plan(filtered_df).count("RLIKE") == 1


def test_trailing_space_check_is_opt_in(spark):
    df = frames.create_literal_df(
        spark,
        [(" 1", "  a "), ("2", "b "), ("3", "\tc"), ("4", None)],
        "id string, s string",
    )
    assert_same_rows(check_whitespace(df, "id", "s"), [("1", "a", 1, 3, 2)])
    assert_same_rows(
        check_whitespace(df, "id", "s", True),
        [("1", "a", 1, 4, 3), ("2", "b", 1, 2, 1)],
    )
