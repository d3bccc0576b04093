"""End-to-end tests for the corpus queries and pipeline on full tables."""

import zlib

import duckdb
import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from civiclean.llm import queries
from civiclean.llm.__main__ import main
from civiclean.workspace import materialize
from tests.llm.test_near_dedup import reference_near_dedup
from tests.llm.test_neighbours import recall_at_k
from tests.llm.test_quality_rules import COUNT_COLUMNS, reference_counts
from tests.support import SPECS, assert_same_rows


@pytest.fixture(scope="module")
def source(data_root) -> str:
    return str(data_root / "sf0.001")


@pytest.fixture(scope="module")
def texts(spark, source) -> list[str]:
    return [
        row.text
        for row in queries.read_table(spark, source, "documents")
        .sort("doc_id")
        .collect()
    ]


def held_out_accuracy(predictions_df, labels_df, is_correct_expr: str) -> float:
    rows = (
        predictions_df.join(labels_df, "doc_id")
        .selectExpr("doc_id", "held_out", is_correct_expr)
        .collect()
    )
    assert all(
        held_out == (zlib.crc32(str(doc_id).encode()) % 5 == 0)
        for doc_id, held_out, _ in rows
    )
    return np.mean([is_correct for _, held_out, is_correct in rows if held_out])


def test_language_detection_accuracy(spark, typical_source):
    labels_df = queries.read_table(spark, typical_source, "documents")
    assert (
        held_out_accuracy(
            queries.document_languages(spark, typical_source),
            labels_df,
            "lang = lang_pred",
        )
        > 0.98
    )


def test_quality_classifier_accuracy(spark, typical_source):
    labels_df = queries.read_table(spark, typical_source, "labels")
    assert (
        held_out_accuracy(
            queries.quality_scores(spark, typical_source),
            labels_df,
            "quality = predicted",
        )
        > 0.95
    )


def test_recurrent_model_beats_unigram_baseline_on_held_out_texts(spark, source):
    held_out_df = queries.document_likelihoods(spark, source).filter("held_out")
    assert (
        held_out_df.selectExpr("sum(score - base_score) / sum(n_tokens)").first()[0]
        > 0.1
    )


def test_quality_rules_match_reference_counts_and_labels(spark, source, texts):
    verdicts_df = queries.rule_verdicts(spark, source)
    assert_same_rows(
        verdicts_df.select("doc_id", *COUNT_COLUMNS),
        [(n, *reference_counts(text)) for n, text in enumerate(texts)],
    )
    labelled_df = verdicts_df.join(
        queries.read_table(spark, source, "labels"), "doc_id"
    )
    assert labelled_df.selectExpr("avg(int(int(kept) = quality))").first()[0] > 0.9


def test_word_pair_duplicates_match_duckdb(spark, typical_source):
    with duckdb.connect() as connection:
        connection.read_parquet(f"{typical_source}/documents.parquet").create_view(
            "documents"
        )
        expected = connection.sql(SPECS.statement("word_pair_duplicates")).fetchall()
    assert_same_rows(queries.word_pair_duplicates(spark, typical_source), expected)


def test_nearest_neighbour_recall(spark, source):
    embeddings_df = queries.read_table(spark, source, "embeddings").sort("vec_id")
    vectors = np.array([row.embedding for row in embeddings_df.collect()])
    assert (
        recall_at_k(
            queries.embedding_neighbours(spark, source).collect(),
            vectors,
            range(0, len(vectors), 20),
            20,
        )
        >= 0.9
    )


def test_every_page_gets_url_verdict_and_retains_text_after_boilerplate_removal(
    spark, typical_source
):
    page_ids_df = queries.read_table(spark, typical_source, "pages").select("page_id")
    verdicts_df = queries.url_verdicts(spark, typical_source)
    pages_df = queries.pages_without_boilerplate(spark, typical_source)
    assert_same_rows(verdicts_df.select("page_id"), page_ids_df)
    assert {row.rule for row in verdicts_df.collect()} == {
        None,
        *[host + path for _, host, path in queries.URL_RULES],
    }
    assert_same_rows(pages_df.filter("text <> ''").select("page_id"), page_ids_df)
    assert pages_df.filter("dropped_lines > 0").count()


def test_source_mix_approximates_corpus_size(spark, source, tmp_path):
    main(["source_mix", source, str(tmp_path / "mix")])
    mix_df = spark.read.parquet(str(tmp_path / "mix"))
    assert mix_df.selectExpr("sum(taken) / sum(size)").first()[0] == pytest.approx(
        1, abs=0.1
    )


def test_packed_sequences_are_nearly_full(spark, source):
    token_counts_df = (
        queries.packed_pieces(spark, source)
        .groupBy("sequence_id")
        .agg(F.sum("length").alias("tokens"))
    )
    assert token_counts_df.selectExpr(
        "max(tokens) <= 2048 AND avg(tokens) > 2000"
    ).first()[0]


def test_each_pipeline_stage_transforms_its_input(spark, source):
    results = [queries.read_table(spark, source, "documents")]
    for _, stage in corpus_pipeline.STAGES:
        results.append(materialize(stage(spark, results[-1], source)))
    raw_df, filtered_df, cleaned_df, deduped_df, mixed_df, packed_df = results
    assert all(result.dtypes == raw_df.dtypes for result in results[:-1])
    assert (
        0.7 * raw_df.count() < filtered_df.count() < raw_df.count()
        and filtered_df.exceptAll(raw_df).isEmpty()
    )
    assert_same_rows(cleaned_df.select("doc_id"), filtered_df.select("doc_id"))
    assert (
        cleaned_df.exceptAll(filtered_df).count()
        and cleaned_df.filter("n_chars <> length(text)").isEmpty()
    )
    rows = cleaned_df.sort("doc_id").collect()
    assert_same_rows(
        deduped_df,
        [
            rows[n]
            for n, _, _, is_kept in reference_near_dedup([row.text for row in rows], 5)
            if is_kept
        ],
    )
    assert (
        mixed_df.subtract(deduped_df).isEmpty()
        and mixed_df.count() > mixed_df.distinct().count()
    )
    assert_same_rows(
        packed_df.filter("start = 0").select("doc_id"), mixed_df.select("doc_id")
    )
