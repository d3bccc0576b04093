import pytest

from civiclean.llm.quality_classifier import (
    drop_low_quality,
    fit_quality_model,
    score_quality,
)
from civiclean.operators.frames import create_literal_df
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, get_final_plan

LABEL_SCHEMA = "doc_id long, quality int"


def text(number: int) -> str:
    """Generate a text, corrupting the first two of every six: one with uppercase and "!!", one with repeated words."""
    words = generate_text(number, 60).split()
    if number % 6 == 0:
        return " ".join(f"{word.upper()}!!" for word in words)
    return " ".join(
        [word for word in words[:4] for _ in range(15)] if number % 6 == 1 else words
    )


@pytest.fixture(scope="module")
def model(spark):
    labels = [(doc_id, int(doc_id % 6 > 1)) for doc_id in range(300)]
    docs = with_conflicting_columns(
        documents(spark, map(text, range(300))), ["label", "quality"]
    )
    invalid_labels = [(None, 1), (2, None), (3, 7), (999, 0)]
    return fit_quality_model(
        docs.union(docs),
        create_literal_df(spark, [*labels, *labels, *invalid_labels], LABEL_SCHEMA),
    )


def test_drops_unseen_low_quality_rows_and_preserves_clean_rows(spark, model):
    docs = with_conflicting_columns(
        documents(spark, map(text, range(600, 720))), ["score"]
    )
    filtered_df = drop_low_quality(docs, model)
    assert_same_rows(filtered_df, docs.filter("doc_id % 6 > 1"))
    assert "Exchange" not in get_final_plan(filtered_df)


def test_score_uses_full_text(spark, model):
    clean_text = generate_text(1, 3000)
    clean_row, corrupted_row = score_quality(
        documents(spark, [clean_text, f"{clean_text} {' '.join([text(0)] * 400)}"]),
        model,
    ).collect()
    assert clean_row.score > 0.9 and corrupted_row.score < 0.3


def test_handles_edge_case_rows(spark, model):
    docs = with_conflicting_columns(
        documents(spark, EDGE_CASE_TEXTS + EDGE_CASE_TEXTS[::-1]).coalesce(1), ["score"]
    )
    scores = [row.score for row in score_quality(docs, model).collect()]
    assert all(0 <= score <= 1 for score in scores)
    assert scores[0] == scores[1]
    assert scores == pytest.approx(scores[::-1])
    assert score_quality(docs.limit(0), model).isEmpty()


def test_model_without_labels_rejects_no_rows(spark):
    docs = documents(spark, ["some words", None])
    model = fit_quality_model(docs, create_literal_df(spark, [], LABEL_SCHEMA))
    assert [row.score for row in score_quality(docs, model).collect()] == [0.5, 0.5]
