import numpy as np
import pytest

from civiclean.llm.language_id import fit_language_model, identify_languages
from civiclean.llm.svm import OneVsOneClassifier
from civiclean.operators.frames import create_literal_df
from tests.llm.corpus import (
    DOCUMENT_SCHEMA,
    EDGE_CASE_TEXTS,
    SYLLABLES,
    documents,
    generate_text,
    with_conflicting_columns,
)
from tests.support import get_final_plan

LANGUAGES = list(SYLLABLES)


def make_corpus(spark, doc_ids, extra_rows=()):
    rows = [
        (n, generate_text(n, 40, LANGUAGES[n % 4]), LANGUAGES[n % 4], "web", 0)
        for n in doc_ids
    ]
    return create_literal_df(spark, [*rows, *extra_rows], DOCUMENT_SCHEMA)


@pytest.fixture(scope="module")
def model(spark):
    invalid_rows = [
        (900, None, "void", None, None),
        (901, "12 34", "digits", None, None),
        (902, "abc", None, None, None),
    ]
    return fit_language_model(
        with_conflicting_columns(
            make_corpus(spark, [*range(200), 0, 0], [*invalid_rows, (None,) * 5]),
            ["label"],
        )
    )


def test_infers_language_families_from_text(model):
    assert sorted(map(sorted, model.families)) == [
        ["coast", "isles"],
        ["fjord", "north"],
    ]


def test_identifies_unseen_texts_without_shuffle(spark, model):
    predictions_df = identify_languages(make_corpus(spark, range(1000, 1200)), model)
    assert all(
        row.lang_pred == row.lang and 0.5 < row.score <= 1
        for row in predictions_df.collect()
    )
    assert "Exchange" not in get_final_plan(predictions_df)


def test_small_sample_includes_rare_languages(spark):
    docs_df = make_corpus(spark, [*range(0, 2000, 4), 1, 5, 2, 6])
    model = fit_language_model(
        docs_df, max_examples=12, families={"north": "a", "coast": "a"}
    )
    assert model.families == [["coast", "north"], ["fjord"]]


def test_handles_edge_case_rows(spark, model):
    docs_df = with_conflicting_columns(
        documents(spark, EDGE_CASE_TEXTS), ["score", "predicted"]
    )
    rows = identify_languages(docs_df.union(docs_df), model).collect()
    assert len(rows) == 2 * len(EDGE_CASE_TEXTS)
    for row in rows:
        assert (
            (row.lang_pred == "und")
            == (row.score == 0)
            == (not any(map(str.isalpha, row.text or "")))
        )
        assert row.predicted == row["a.b"] == "mine"


def test_handles_empty_or_single_language_corpus(spark):
    docs_df = documents(spark, ["some words"])
    assert (
        identify_languages(docs_df, fit_language_model(docs_df.limit(0)))
        .first()
        .lang_pred
        == "und"
    )
    monolingual_model = fit_language_model(docs_df)
    assert identify_languages(docs_df, monolingual_model).select(
        "lang_pred", "score"
    ).first() == ("north", 1)
    assert identify_languages(docs_df.limit(0), monolingual_model).isEmpty()


def test_ties_resolve_to_first_class():
    classifier = OneVsOneClassifier.fit(
        np.eye(4), [np.array([row]) for row in range(3)]
    )
    assert classifier.predict(np.eye(4))[0].tolist() == [0, 1, 2, 0]
