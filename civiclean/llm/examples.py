"""Bounded sampling of labelled texts for classifier training."""

from __future__ import annotations

from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from civiclean.llm.columns import text_or_empty, uniform
from civiclean.operators.joins import lookup_join, semi_join


def collect_examples(
    docs: DataFrame,
    labels: DataFrame,
    featurize: Callable[[Column], Column],
    limit: int,
    balanced: bool = False,
) -> pa.Table:
    """Collect up to ``limit`` rows of ``doc_id``, ``label`` and ``features``, sampled independently of partitioning.

    ``labels`` has ``doc_id`` and ``label``; rows with a null in either are dropped, and ids are deduplicated. Sampling
    is done on ids, so only the sampled texts are shuffled. If ``balanced``, every label gets about the same number of
    examples, and any quota that rare labels can't fill goes to the others.
    """
    valid_labels = semi_join(
        labels.dropna().groupBy("doc_id").agg(F.min("label").alias("label")),
        docs,
        ["doc_id"],
    )
    sort_key = uniform("doc_id")
    if balanced:
        valid_labels = lookup_join(
            valid_labels, valid_labels.groupBy("label").count(), ["label"]
        )
        sort_key = sort_key * F.col("count")
    sampled_labels = (
        valid_labels.orderBy(sort_key, "doc_id").limit(limit).select("doc_id", "label")
    )
    texts = docs.select("doc_id", "text").join(F.broadcast(sampled_labels), "doc_id")
    deduplicated = texts.groupBy("doc_id", "label").agg(F.min("text").alias("text"))
    return deduplicated.select(
        "doc_id", "label", featurize(text_or_empty("text")).alias("features")
    ).toArrow()
