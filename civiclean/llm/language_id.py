"""Two-stage language identification: predict the family, then the language within it.

Both stages are one-versus-one linear SVMs over hashed character n-grams. The second only separates closely related
languages, so its weights focus on their differences. Families are learned from the examples unless provided.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from civiclean.llm.batches import (
    hash_char_ngrams,
    list_array_to_matrix,
    offsets_to_segment_ids,
    matrix_to_list_array,
    make_text_udf,
)
from civiclean.llm.columns import text_or_empty, unwrap_row, wrap_row
from civiclean.llm.examples import collect_examples
from civiclean.llm.svm import OneVsOneClassifier

UNDETERMINED = "und"
NGRAM_SIZES = (1, 2, 3)
FEATURE_BITS = 12


def _may_be_letter(points: np.ndarray) -> np.ndarray:
    return ((points >= ord("a")) & (points <= ord("z"))) | (points > 0xA0)


def _ngram_profiles(texts: pa.Array) -> np.ndarray:
    """Return the square roots of each text's n-gram frequencies: a unit vector, or zeros if it has no letters."""
    counts = np.zeros((len(texts), 1 << FEATURE_BITS), np.float32)
    for hashes, bounds in hash_char_ngrams(
        pc.utf8_lower(texts), NGRAM_SIZES, FEATURE_BITS, _may_be_letter
    ):
        counts += np.bincount(
            (offsets_to_segment_ids(bounds) << FEATURE_BITS) + hashes,
            minlength=counts.size,
        ).reshape(counts.shape)
    counts[~pc.match_substring_regex(texts, r"\pL").to_numpy(zero_copy_only=False)] = 0
    return np.sqrt(counts / np.maximum(counts.sum(axis=1, keepdims=True), 1))


def cluster_families(centroids: np.ndarray) -> list[list[int]]:
    """Cluster n languages into about sqrt(n) families by repeatedly merging the two most similar by mean profile."""
    families = [[language] for language in range(len(centroids))]
    unit_centroids = centroids / np.linalg.norm(centroids, axis=1, keepdims=True)
    while len(families) > math.ceil(math.sqrt(len(centroids))):
        means = np.array([unit_centroids[family].mean(axis=0) for family in families])
        left_idx, right_idx = np.triu_indices(len(families), 1)
        closest_pair = np.argmax((means @ means.T)[left_idx, right_idx])
        families[left_idx[closest_pair]] += families.pop(right_idx[closest_pair])
    return families


@dataclass(frozen=True)
class LanguageModel:
    families: Sequence[Sequence[str]]
    between_families: OneVsOneClassifier
    within_family: Sequence[OneVsOneClassifier]

    def predict(self, texts: pa.Array) -> pa.StructArray:
        languages = np.full(len(texts), UNDETERMINED, object)
        scores = np.zeros(len(texts))
        if self.families:
            profiles = _ngram_profiles(texts)
            has_letter = profiles.any(axis=1)
            predicted_family, family_confidence = self.between_families.predict(
                profiles
            )
            for family_idx, (members, classifier) in enumerate(
                zip(self.families, self.within_family)
            ):
                rows = np.flatnonzero((predicted_family == family_idx) & has_letter)
                member_idx, confidence = classifier.predict(profiles[rows])
                languages[rows] = np.array(members, object)[member_idx]
                scores[rows] = family_confidence[rows] * confidence
        return pa.StructArray.from_arrays(
            [pa.array(languages, pa.string()), scores], ["lang", "score"]
        )


def fit_language_model(
    docs: DataFrame, max_examples: int = 3000, families: Mapping[str, str] | None = None
) -> LanguageModel:
    """Train on the ``text`` and ``lang`` of at most ``max_examples`` documents, roughly balanced across languages.

    Each example takes 16 KB on the driver. Rows with a null ``doc_id`` or ``lang``, or with no letters,
    are ignored, and duplicate rows count once. ``families`` optionally maps languages to family names; an unmapped
    language forms its own family.
    """
    features_udf = make_text_udf(
        lambda texts: matrix_to_list_array(_ngram_profiles(texts)), "array<float>"
    )
    labels = docs.select("doc_id", F.col("lang").cast("string").alias("label"))
    examples = collect_examples(docs, labels, features_udf, max_examples, balanced=True)
    profiles = list_array_to_matrix(examples["features"], 1 << FEATURE_BITS)
    valid_rows = np.argsort(examples["doc_id"].to_numpy())
    valid_rows = valid_rows[profiles.any(axis=1)[valid_rows]]
    lang_names, lang_ids = np.unique(
        examples["label"].to_numpy()[valid_rows], return_inverse=True
    )
    rows_by_lang = [
        valid_rows[lang_ids == lang_id] for lang_id in range(len(lang_names))
    ]

    if families is None and rows_by_lang:
        groups = cluster_families(
            np.array([profiles[rows].mean(axis=0) for rows in rows_by_lang])
        )
    else:
        family_names = [families.get(name, name) for name in lang_names]
        groups = [
            [i for i, name in enumerate(family_names) if name == family]
            for family in sorted(set(family_names))
        ]
    return LanguageModel(
        [lang_names[group].tolist() for group in groups],
        OneVsOneClassifier.fit(
            profiles,
            [
                np.concatenate([rows_by_lang[member] for member in group])
                for group in groups
            ],
        ),
        [
            OneVsOneClassifier.fit(profiles, [rows_by_lang[member] for member in group])
            for group in groups
        ],
    )


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``lang_pred`` and a ``score`` from 0 to 1, based only on the full ``text``. Requires no shuffle.

    The result is ``und`` and 0 if the text is null or has no letters, or if the model had no training examples. Ties
    go to the family and language listed first in the model. All rows, including duplicates, and all columns are
    preserved, except that existing ``lang_pred`` and ``score`` columns are overwritten.
    """
    predict_udf = make_text_udf(model.predict, "lang string, score double")
    predictions = wrap_row(docs, predicted=predict_udf(text_or_empty("text")))
    return unwrap_row(predictions, lang_pred="predicted.lang", score="predicted.score")
