import pytest

from civiclean.operators import duplicates
from civiclean.operators.frames import create_literal_df
from tests.support import assert_same_rows

ROWS = [
    ("a", 1990, "old"),
    ("a", 2000, None),
    ("a", None, "undated"),
    ("b", 2000, "y"),
    ("b", 2000, "x"),
    ("b", 2000, None),
    ("c", -(2**31), "copy"),
    ("c", -(2**31), "copy"),
    ("d", 1, "alone"),
    (None, 1, "first"),
    (None, 2, "second"),
]


@pytest.fixture(params=[1, -1], ids=["forwards", "backwards"])
def rows(request, spark):
    return create_literal_df(
        spark, ROWS[:: request.param], "key string, year int, name string"
    )


@pytest.fixture
def newest(spark):
    return duplicates.preference_sort_key(["year"], ["name"])


def test_null_keys_are_grouped_in_counts_but_match_no_rows(rows):
    assert_same_rows(
        duplicates.find_duplicate_keys(rows, ["key"]),
        [("a", 3), ("b", 3), ("c", 2), (None, 2)],
    )
    assert_same_rows(duplicates.rows_with_duplicate_key(rows, ["key"]), ROWS[:8])
    assert_same_rows(duplicates.rows_with_unique_key(rows, ["key"]), [ROWS[8]])


def test_dedup_keeps_best_row_intact_and_is_idempotent(rows, newest):
    deduped_df = duplicates.dedup_keep_best(rows, ["key"], newest)
    assert_same_rows(deduped_df, [ROWS[index] for index in (1, 4, 6, 8, 10)])
    assert_same_rows(
        duplicates.dedup_keep_best(deduped_df, ["key"], newest), deduped_df
    )


def test_ranks_are_consecutive_including_exact_duplicates(rows, newest):
    expected = [(*row, rank) for row, rank in zip(ROWS, [2, 1, 3, 2, 1, 3, 1, 2])]
    assert_same_rows(duplicates.rank_duplicates(rows, ["key"], newest), expected)


def test_merge_fills_nulls_from_next_ranked_row(rows, newest):
    assert_same_rows(
        duplicates.merge_duplicates(rows, ["key"], newest).filter("key = 'a'"),
        [("a", 2000, "old", 3)],
    )


def test_conflicts_list_differing_columns(rows):
    expected = [
        ("a", 3, 3, "year,name"),
        ("b", 3, 3, "name"),
        ("c", 2, 1, ""),
        (None, 2, 2, "year,name"),
    ]
    assert_same_rows(duplicates.find_duplicate_conflicts(rows, ["key"]), expected)
