import math
import random
import re
from collections import Counter

import pytest

from civiclean.llm.mixing import (
    assign_cyclic_weights,
    mix_documents,
    plan_mix,
    compute_source_targets,
)
from civiclean.operators.frames import create_literal_df
from tests.llm.corpus import (
    DOCUMENT_SCHEMA,
    EDGE_CASE_TEXTS,
    documents,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, get_final_plan

SIZE_SCHEMA = "doc_id long, source string, size long"
WEIGHT_SCHEMA = "source string, weight double"


def reference_allocation(totals: dict, weights: dict) -> dict:
    capped = set()
    while True:
        remaining_budget = sum(totals.values()) - sum(
            3 * totals[source] for source in capped
        )
        size_per_weight = remaining_budget / sum(
            weight for source, weight in weights.items() if source not in capped
        )
        over_cap = {
            source
            for source in totals.keys() - capped
            if size_per_weight * weights[source] > 3 * totals[source]
        }
        if not over_cap:
            return {
                source: (
                    3 * totals[source]
                    if source in capped
                    else size_per_weight * weights[source]
                )
                for source in totals
            }
        capped |= over_cap


def test_targets_and_copy_counts_match_reference_allocation(spark, as_if_large):
    rng = random.Random(0)
    counts = {"Z": 3, "a": 600, "b": 90, "c": 110, "é": 30, "😀": 200, None: 40}
    sources = [source for source, count in counts.items() for _ in range(count)]
    rows = [
        (n, source, int(rng.lognormvariate(3, 1))) for n, source in enumerate(sources)
    ]
    sizes_df = with_conflicting_columns(
        create_literal_df(spark, [*rows, (None, "a", None), rows[9]], SIZE_SCHEMA),
        ["target", "expected"],
    )
    plan_df = plan_mix(sizes_df, assign_cyclic_weights(sizes_df, (5, 2, 1)))
    assert not re.search("Python|Arrow|NestedLoop", get_final_plan(plan_df))

    plan_rows = plan_df.fillna({"size": 0}).collect()
    assert len(plan_rows) == len(rows) + 2
    totals = {
        source: sum(row.size for row in plan_rows if row.source == source)
        for source in counts
    }
    for source, target in reference_allocation(
        totals, dict(zip(counts, (5, 2, 1) * 3))
    ).items():
        source_rows, rate = [
            row for row in plan_rows if row.source == source
        ], target / totals[source]
        assert all(
            row.source_size == totals[source] and row.target == pytest.approx(target)
            for row in source_rows
        )
        assert {row.copies for row in source_rows} <= {
            math.floor(rate),
            math.ceil(rate),
        }
        assert abs(sum(row.copies for row in source_rows) - rate * len(source_rows)) < 1
        assert abs(sum(row.copies * row.size for row in source_rows) - target) < max(
            row.size for row in source_rows
        )
    assert_same_rows(
        plan_mix(sizes_df.repartition(5), assign_cyclic_weights(sizes_df, (5, 2, 1))),
        plan_df,
    )


def test_sampling_probability_is_independent_of_document_size(spark):
    sizes_df = create_literal_df(
        spark, [(n, str(n // 4), 1 + n % 4) for n in range(4000)], SIZE_SCHEMA
    )
    plan_df = plan_mix(sizes_df, assign_cyclic_weights(sizes_df, [1]), scale=0.25)
    assert all(
        200 < row[1] < 300 for row in plan_df.groupBy("size").sum("copies").collect()
    )


def test_sources_without_weight_or_size_have_zero_target(spark):
    sizes_df = create_literal_df(
        spark, [(1, "a", 10), (2, "b", 90), (3, "c", 0), (4, "d", 5)], SIZE_SCHEMA
    )
    weights_df = create_literal_df(
        spark, [("a", 1), ("b", 0), ("c", 9), ("absent", 9)], WEIGHT_SCHEMA
    )
    assert_same_rows(
        compute_source_targets(sizes_df, weights_df),
        [("a", 10, 30.0), ("b", 90, 0.0), ("c", 0, 0.0), ("d", 5, 0.0)],
    )


def test_emits_planned_number_of_copies(spark):
    rows = [(n, "a b", None, "big", 3) for n in range(30)] + [
        (None, "c d", None, None, None)
    ] * 10
    docs_df = with_conflicting_columns(
        create_literal_df(spark, rows, DOCUMENT_SCHEMA), ["copies", "size"]
    )
    mixed_df = mix_documents(docs_df, assign_cyclic_weights(docs_df, [1]))
    assert mixed_df.columns == docs_df.columns
    copy_counts = Counter(mixed_df.collect())
    assert set(copy_counts) <= set(docs_df.collect())
    assert sorted(copy_counts.values()) == [1] * 20 + [20]


def test_single_source_is_unchanged(spark):
    docs_df = documents(spark, EDGE_CASE_TEXTS)
    assert_same_rows(
        mix_documents(docs_df, assign_cyclic_weights(docs_df, [5])), docs_df
    )
    assert mix_documents(
        docs_df.limit(0), assign_cyclic_weights(docs_df.limit(0), [5])
    ).isEmpty()
