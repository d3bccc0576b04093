"""Tests that key constraint enforcement shuffles full rows only for potential violations."""

from collections import Counter

from civiclean.operators import joins
from civiclean.plans.checks.constraints import enforce_table_keys
from tests.support import assert_matches_spec, recorded_shuffles, write_tables


def test_valid_row_payloads_are_not_shuffled(spark, as_if_large, tmp_path):
    # Use a synthetic name long enough to make the key size negligible by comparison.
    long_name = "x" * 4000
    roads = [
        {"record_id": f"R{i}", "council_id": "A", "council_name": long_name}
        for i in range(1000)
    ]
    roads += [
        roads[0],
        {**roads[1], "council_id": "unknown"},
        {**roads[2], "record_id": None},
    ]
    source = write_tables(
        tmp_path,
        raw_region=[{"region_id": "N"}],
        local_authorities=[{"council_id": "A", "region_id": "N"}],
        road_conditions=roads,
    )
    with recorded_shuffles() as shuffles:
        outcomes = (
            enforce_table_keys(spark, source)
            .filter("table_name = 'clean_road_conditions'")
            .collect()
        )
    assert Counter(row.outcome for row in outcomes) == {
        "kept": 1000,
        "duplicate": 1,
        "orphan": 1,
        "no_key": 1,
    }
    assert (
        0 < sum(shuffle.size for shuffle in shuffles) < len(roads) * len(long_name) / 10
    )


def test_false_positives_do_not_drop_valid_rows(spark, typical_source, monkeypatch):
    monkeypatch.setattr(joins, "SUMMARY_WORDS", 4)
    assert_matches_spec(
        enforce_table_keys(spark, typical_source), typical_source, "enforce_table_keys"
    )
