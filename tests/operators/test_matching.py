"""The matching operators against brute force. All names, and the typing errors in them, are made up."""

import random
from itertools import combinations, product

import pytest
from pyspark.sql import functions as F

from civiclean.operators import similarity
from civiclean.operators.components import label_components
from civiclean.operators.edit_distance import (
    edit_distance_join,
    edit_distance_self_join,
)
from civiclean.operators.frames import create_literal_df
from tests.support import assert_same_rows


def mistyped(text: str, rng: random.Random, alphabet: str) -> str:
    for _ in range(rng.randint(0, 3)):
        position = rng.randint(0, len(text))
        text = (
            text[:position]
            + rng.choice(["", rng.choice(alphabet)])
            + text[position + rng.randint(0, 1) :]
        )
    return text


def families(alphabet: str, lengths: list[int], num_variants: int) -> list[str]:
    rng = random.Random(5)
    originals = ["".join(rng.choices(alphabet, k=length)) for length in lengths]
    return sorted(
        {
            mistyped(original, rng, alphabet)
            for original in originals
            for _ in range(num_variants)
        }
    )


TEXTS = {
    "every short text": [
        "".join(letters)
        for length in range(8)
        for letters in product("ab", repeat=length)
    ],
    "typing errors": families("abcdefé😀 ", [*range(3, 40), 400], 14),
    "shared boilerplate": [f"{n} Metropolitan Borough Council" for n in range(700)],
}


def column(spark, texts):
    return create_literal_df(spark, [(text,) for text in texts], "text string")


def brute_force_edit_matches(spark, probes, targets):
    pairs_df = create_literal_df(
        spark,
        [(probe, targets) for probe in probes],
        "probe string, targets array<string>",
    )
    return (
        pairs_df.repartition(8)
        .select("probe", F.explode("targets").alias("target"))
        .withColumn("distance", F.levenshtein("probe", "target"))
        .filter("distance <= 2")
    )


@pytest.mark.parametrize("kind", TEXTS)
def test_edit_distance_self_join_matches_brute_force(spark, kind):
    texts = TEXTS[kind]
    expected = brute_force_edit_matches(spark, texts, texts).filter("probe < target")
    assert_same_rows(edit_distance_self_join(column(spark, texts)), expected)


@pytest.mark.parametrize("kind", TEXTS)
def test_edit_distance_join_matches_brute_force(spark, kind):
    probes = TEXTS[kind][::7]
    targets = TEXTS[kind][1:]
    expected = brute_force_edit_matches(spark, probes, targets)
    assert_same_rows(
        edit_distance_join(column(spark, probes), column(spark, targets)), expected
    )


def test_connected_components_handle_long_chains_and_large_stars(spark):
    chain = random.Random(2).sample(range(200), 200)
    edges = [
        *zip(chain, chain[1:]),
        *[(450, leaf) for leaf in range(200, 500)],
        (600, 601),
        (601, 600),
    ]
    expected = [
        (node, 0 if node < 200 else 200 if node < 500 else node - (node == 601))
        for node in range(603)
    ]
    assert_same_rows(
        label_components(
            spark.range(603), "id", create_literal_df(spark, edges, "a long, b long")
        ),
        expected,
    )


def reference_similar_pairs(rows: list[tuple]) -> set[tuple]:
    trigrams = {
        key: {text[start : start + 3] for start in range(len(text) - 2)}
        for key, _, text in rows
    }
    jaccard_pairs = {
        (a, b, group, len(trigrams[a] & trigrams[b]) / len(trigrams[a] | trigrams[b]))
        for (a, group, _), (b, other_group, _) in combinations(sorted(rows), 2)
        if group == other_group and trigrams[a]
    }
    return {pair for pair in jaccard_pairs if pair[-1] >= 0.8}


def collect_similar_pairs(spark, rows: list[tuple]) -> set[tuple]:
    df = create_literal_df(spark, rows, "id int, owner string, name string")
    pairs = [
        tuple(row)
        for row in similarity.find_similar_rows(df, "id", "owner", "name").collect()
    ]
    assert len(pairs) == len(set(pairs))
    return set(pairs)


def test_similar_pairs_match_brute_force(spark):
    names = (
        families("abcdefghijklmnoé😀 ", [*range(3, 90, 2), 3000], 12)
        + ["ab", "ab", "abc"]
        + ["the same"] * 400
    )
    rows = [
        (row_id, "hot" if row_id % 5 else "cold", name)
        for row_id, name in enumerate(names)
    ]
    assert collect_similar_pairs(spark, rows) == reference_similar_pairs(rows)


def test_similar_pairs_match_brute_force_for_large_group(spark):
    rows = [
        (row_id, "hot", f"mill lane bridge repairs, lot {row_id * 7919}")
        for row_id in range(2000)
    ]
    assert collect_similar_pairs(spark, rows) == reference_similar_pairs(rows)


def test_similar_pairs_match_brute_force_for_group_of_near_duplicates(spark):
    rows = [
        (row_id, "hot", f"mill lane bridge repairs, lot {row_id * 7}")
        for row_id in range(500)
    ]
    assert collect_similar_pairs(spark, rows) == reference_similar_pairs(rows)
