import random
from fractions import Fraction
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from civiclean.llm.batches import sizes_to_offsets
from civiclean.llm.near_dedup import (
    SimilarityConfig,
    drop_near_duplicates,
    find_near_duplicate_groups,
)
from civiclean.llm.superminhash import band_keys, shingle_sets, compute_signatures
from civiclean.llm.union_find import find_roots, find_connected_components
from civiclean.operators.frames import create_literal_df
from tests.llm.corpus import (
    DOCUMENT_SCHEMA,
    EDGE_CASE_TEXTS,
    documents,
    lower_words,
    generate_text,
    with_conflicting_columns,
)
from tests.support import assert_same_rows


def reference_near_dedup(texts, width, is_candidate_pair=lambda i, j: True):
    shingles = [
        {
            tuple(words[i : i + width])
            for i in range(max(len(words) - width + 1, bool(words)))
        }
        for words in map(lower_words, texts)
    ]
    components = list(range(len(shingles)))
    for (i, first), (j, second) in combinations(enumerate(shingles), 2):
        overlap = len(first & second)
        if (
            overlap
            and 5 * overlap >= 4 * (len(first) + len(second) - overlap)
            and is_candidate_pair(i, j)
        ):
            min_root, max_root = sorted((components[i], components[j]))
            components = [min_root if root == max_root else root for root in components]
    return [(n, len(shingles[n]), root, root == n) for n, root in enumerate(components)]


def families(seed: int) -> list[str]:
    """Generate texts near the similarity threshold: edited copies, truncated copies, and pages sharing a template."""
    rng, texts = random.Random(seed), []
    for group_id in range(4):
        base_words = generate_text(group_id, 100).split()
        for variant in range(25):
            edited = [
                f"{group_id}.{variant}.{i}" if rng.random() < variant / 250 else word
                for i, word in enumerate(base_words)
            ]
            texts += [" ".join(edited), " ".join(base_words[: rng.randint(40, 100)])]
            texts.append(
                f"{generate_text(group_id + 10, 60)} {generate_text(rng.getrandbits(30), rng.randint(4, 25))}"
            )
    rng.shuffle(texts)
    return texts


@pytest.mark.parametrize("width", [2, 5])
def test_groups_match_brute_force(spark, width):
    threshold_texts = [
        "a b c d e f",
        "A B c d e",
        "a b c d e f g h i",
        "a b c d e f g h",
    ]
    texts = [*families(width), *EDGE_CASE_TEXTS, *EDGE_CASE_TEXTS, *threshold_texts]
    docs_df = with_conflicting_columns(documents(spark, texts), ["kept", "fingerprint"])
    assert_same_rows(
        find_near_duplicate_groups(docs_df, SimilarityConfig(width)),
        reference_near_dedup(texts, width),
    )


def test_connects_all_similar_pairs_within_lsh_bucket(spark, as_if_large):
    # With one coarse band, most bucket members are dissimilar to the first, so exact verification must find their edges.
    texts = families(0)
    buckets = band_keys(compute_signatures(*shingle_sets(pa.array(texts), 2), 1), 1)
    groups_df = find_near_duplicate_groups(
        documents(spark, texts),
        SimilarityConfig(2, Fraction(4, 5), bands=1, band_rows=1),
    )
    components = {row.doc_id: row.component_id for row in groups_df.collect()}
    bucket_groups = reference_near_dedup(
        texts, 2, lambda i, j: buckets[i] == buckets[j]
    )
    all_pairs_groups = reference_near_dedup(texts, 2)
    assert all(components[n] == components[root] for n, _, root, _ in bucket_groups)
    assert all(
        all_pairs_groups[n][2] == all_pairs_groups[root][2]
        for n, root in components.items()
    )


def test_signatures_are_unbiased_with_lower_variance_than_minhash():
    elements = np.random.default_rng(0).integers(
        2**64, size=(2000, 40), dtype=np.uint64
    )
    overlapping_sets = elements[:, :30], elements[:, 10:]
    first, second = (
        compute_signatures(sets.ravel(), sizes_to_offsets([30] * 2000), 128)
        for sets in overlapping_sets
    )
    jaccard_estimates = (first == second).mean(axis=1)
    assert jaccard_estimates.mean() == pytest.approx(0.5, abs=0.005)
    assert jaccard_estimates.var() < 0.65 * 0.5 * 0.5 / 128


def test_early_termination_preserves_signatures():
    elements = np.random.default_rng(1).integers(2**64, size=300, dtype=np.uint64)
    # Singleton sets iterate over every rank, so they never terminate early.
    assert (
        compute_signatures(elements, np.array([0, 300]), 64)
        == compute_signatures(elements, np.arange(301), 64).min(axis=0)
    ).all()


def test_union_find_merges_paths_within_and_across_partitions(spark, as_if_large):
    path = np.random.default_rng(0).permutation(200) - 50
    assert set(find_roots(path[:-1], path[1:])[1]) == {-50}
    edges_df = create_literal_df(
        spark,
        [*zip(path[:-1].tolist(), path[1:].tolist()), (901, 900)],
        "a long, b long",
    )
    assert_same_rows(
        find_connected_components(edges_df),
        [*[(node, -50) for node in path.tolist()], (900, 900), (901, 900)],
    )


def test_keeps_one_row_per_duplicate_group(spark):
    text = generate_text(0, 200)
    retained_rows = [
        (1, text),
        (3, generate_text(1, 200)),
        (4, None),
        (5, ""),
        (6, ""),
        (None, text),
        (None, "other"),
    ]
    duplicate_rows = [(1, text), (2, f"{text} more"), (9, text.upper())]
    docs_df, expected_df = (
        with_conflicting_columns(
            create_literal_df(
                spark, [(*row, None, None, None) for row in rows], DOCUMENT_SCHEMA
            ),
            ["kept"],
        )
        for rows in (duplicate_rows + retained_rows, retained_rows)
    )
    assert_same_rows(drop_near_duplicates(docs_df), expected_df)
    assert drop_near_duplicates(docs_df.limit(0)).isEmpty()


def test_texts_with_same_id_are_deduplicated_independently(spark):
    first, second, third, fourth = (
        generate_text(seed, 100 + 10 * seed) for seed in range(4)
    )
    rows = [
        (0, first),
        (1, f"{first} more"),
        (1, second),
        (1, third),
        (2, f"{second} more"),
        (3, f"{third} more"),
    ]
    docs_df = create_literal_df(
        spark, [*rows, (4, fourth), (4, f"{fourth} more")], "doc_id long, text string"
    )
    assert_same_rows(
        find_near_duplicate_groups(docs_df).drop("kept"),
        [
            (0, 96, 0),
            (1, 97, 0),
            (1, 106, 1),
            (1, 116, 1),
            (2, 107, 1),
            (3, 117, 1),
            (4, 126, 4),
            (4, 127, 4),
        ],
    )
    deduplicated_df = drop_near_duplicates(docs_df).selectExpr(
        "doc_id", "replace(text, ' more')"
    )
    assert_same_rows(
        deduplicated_df, [(0, first), (1, second), (1, third), (4, fourth)]
    )
