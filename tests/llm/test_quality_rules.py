import random
import re
from collections import Counter

from civiclean.llm.quality_rules import (
    filter_by_quality_rules,
    apply_quality_rules,
    compute_text_metrics,
)
from civiclean.operators.frames import create_literal_df
from tests.llm.corpus import (
    DOCUMENT_SCHEMA,
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    with_conflicting_columns,
    split_words,
)
from tests.support import assert_same_rows, get_final_plan

COUNT_COLUMNS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]


def reference_counts(text: str | None) -> tuple[int, ...]:
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    ngrams = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        i + j
        for i, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for j in range(5)
    }
    symbol_count = sum(character in "#*$%&|<>" for character in text or "")
    return (
        len(words),
        sum(map(len, words)),
        symbol_count,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def test_counts_match_brute_force(spark):
    rng = random.Random(0)
    texts = [
        *EDGE_CASE_TEXTS,
        *[
            "".join(rng.choices(["a ", "b ", "#\n", "\n", "\r"], k=n))
            for n in range(150)
        ],
    ]
    metrics_df = compute_text_metrics(documents(spark, texts).repartition(2))
    assert_same_rows(
        metrics_df.select("doc_id", *COUNT_COLUMNS),
        [(n, *reference_counts(text)) for n, text in enumerate(texts)],
    )
    assert not re.search("Python|Arrow", get_final_plan(metrics_df))


def generate_symbol_heavy_text(seed: int) -> str:
    return generate_text(seed, 80).replace(" ", " * ")


def test_outlier_thresholds_are_per_source(spark):
    rows = [(n, generate_text(n, 80), "north", "news", 0) for n in range(40)]
    rows += [
        (n, generate_symbol_heavy_text(n), "north", None, 0) for n in range(100, 130)
    ]
    rows += [(n, generate_text(n, 80), None, f"small {n}", 0) for n in range(200, 230)]
    rows += [
        (1000, generate_symbol_heavy_text(0), "north", "news", 0),
        (1001, generate_symbol_heavy_text(0), "north", None, 0),
    ]
    rows += [
        (1002, generate_symbol_heavy_text(0), None, "small", 0),
        (1003, generate_symbol_heavy_text(0), "rare", "news", 0),
    ]
    verdicts_df = apply_quality_rules(
        compute_text_metrics(create_literal_df(spark, rows, DOCUMENT_SCHEMA))
    )
    rejected_df = verdicts_df.filter("NOT kept").selectExpr(
        "doc_id", "array_contains(outlying, 'symbols')"
    )
    assert_same_rows(rejected_df, [(1000, True), (1002, True)])


def test_base_rules_at_boundary_values(spark):
    words = [f"w{n}" for n in range(45)]
    texts = [words[:9], words[:10], words + words[:5], words[:44] + words[:5]]
    verdicts_df = apply_quality_rules(
        compute_text_metrics(documents(spark, map(" ".join, texts)))
    )
    expected = [(0, True, False), (1, False, True), (2, False, True), (3, True, False)]
    assert_same_rows(verdicts_df.select("doc_id", "base_failed", "kept"), expected)


def test_handles_edge_case_rows(spark):
    valid_rows = [(None, generate_text(0, 30), None, None, None)] * 2
    docs = documents(spark, EDGE_CASE_TEXTS).union(
        create_literal_df(spark, valid_rows, DOCUMENT_SCHEMA)
    )
    docs = with_conflicting_columns(docs, ["kept", "n_words", "limits", "symbols"])
    assert_same_rows(filter_by_quality_rules(docs), docs.filter("doc_id IS NULL"))
    assert (
        apply_quality_rules(compute_text_metrics(docs))
        .filter("kept AND limits = 'mine'")
        .count()
        == 2
    )
    assert filter_by_quality_rules(docs.limit(0)).isEmpty()
