"""Tests for each pipeline stage on synthetic edge-case rows."""

from collections import Counter

import pytest

import corpus_pipeline
from civiclean.llm.quality_classifier import MIN_QUALITY_SCORE, score_quality
from civiclean.llm.queries import train_quality_model, read_table
from civiclean.operators.frames import create_literal_df
from civiclean.workspace import materialize
from tests.llm.corpus import (
    DOCUMENT_SCHEMA,
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    with_conflicting_columns,
    split_words,
)
from tests.support import assert_same_rows


@pytest.fixture(scope="module")
def source(data_root) -> str:
    return str(data_root / "sf0.001")


@pytest.fixture(scope="module")
def awkward(spark, source):
    """Edge-case texts, nulls in every column and regular documents, all duplicated, with conflicting column names."""
    regular_rows = read_table(spark, source, "documents").sort("doc_id").take(5)
    rows = [
        (-1 - n, text, None, None if n % 2 else "odd", None)
        for n, text in enumerate(EDGE_CASE_TEXTS)
    ]
    rows += [
        (None,) * 5,
        (None, generate_text(0, 50), "north", "odd", 1),
        *map(tuple, regular_rows),
    ]
    columns = [
        "score",
        "size",
        "copies",
        "weight",
        "first",
        "text_hash",
        "length",
        "start",
        "offset",
        "dropped_lines",
    ]
    return materialize(
        with_conflicting_columns(
            create_literal_df(spark, rows * 2, DOCUMENT_SCHEMA), columns
        )
    )


def test_classifier_keeps_rows_meeting_min_score(spark, source, awkward):
    scored = score_quality(
        awkward.withColumnRenamed("score", "mine"), train_quality_model(spark, source)
    ).collect()
    accepted = [row[:-1] for row in scored if row.score >= MIN_QUALITY_SCORE]
    assert 0 < len(accepted) < len(scored)
    assert_same_rows(
        corpus_pipeline.keep_good_documents(spark, awkward, source), accepted
    )


def test_line_dedup_only_recomputes_length_when_no_boilerplate(spark, source, awkward):
    expected = [
        (*row[:4], None if row.text is None else len(row.text), *row[5:])
        for row in awkward.collect()
    ]
    assert_same_rows(
        corpus_pipeline.remove_boilerplate(spark, awkward, source), expected
    )


def test_near_dedup_removes_exact_duplicates(spark, source, awkward):
    assert_same_rows(
        corpus_pipeline.keep_one_of_each(spark, awkward, source), set(awkward.collect())
    )


def test_source_mix_upsamples_unchanged_rows_at_most_three_times(
    spark, source, awkward
):
    input_counts = Counter(awkward.collect())
    mixed_counts = Counter(
        corpus_pipeline.mix_sources(spark, awkward, source).collect()
    )
    assert any(split_words(row.text) for row in mixed_counts)
    assert all(count <= 3 * input_counts[row] for row, count in mixed_counts.items())


def test_packing_preserves_all_documents_and_tokens(spark, source, awkward):
    packed_df = materialize(corpus_pipeline.pack_sequences(spark, awkward, source))
    assert_same_rows(
        packed_df.filter("start = 0").select("doc_id"), awkward.select("doc_id")
    )
    assert packed_df.selectExpr(
        "sum(length) = sum(doc_tokens) FILTER (WHERE start = 0)"
    ).first()[0]


@pytest.mark.parametrize("name", dict(corpus_pipeline.STAGES))
def test_stage_returns_empty_output_for_empty_input(spark, source, name):
    assert materialize(
        dict(corpus_pipeline.STAGES)[name](spark, documents(spark, []), source)
    ).isEmpty()


def test_heavily_duplicated_text_keeps_one_intact_copy(spark, source):
    duplicated_text = f"{generate_text(0, 30)}\n{generate_text(1, 30)}"
    unique_texts = [generate_text(seed, 40) for seed in range(2, 22)]
    docs = documents(
        spark, [duplicated_text] * 10 + [f"{text}\nfooter" for text in unique_texts]
    )
    cleaned_df = materialize(corpus_pipeline.remove_boilerplate(spark, docs, source))
    deduped_df = corpus_pipeline.keep_one_of_each(spark, cleaned_df, source)
    assert_same_rows(
        deduped_df.select("text"),
        [(text,) for text in (duplicated_text, *unique_texts)],
    )
