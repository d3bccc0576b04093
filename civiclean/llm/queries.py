"""Queries that run each corpus operator on its full table with production settings.

``source`` is a directory with ``documents``, ``labels``, ``pages`` and ``embeddings``, each as ``<table>.parquet``.
Jobs that train a model exclude one fold of the documents from training and flag it as ``held_out`` for evaluation.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from civiclean.llm.columns import assign_fold, word_count
from civiclean.llm.language_id import fit_language_model, identify_languages
from civiclean.llm.line_dedup import drop_boilerplate_lines
from civiclean.llm.lm_scoring import fit_recurrent_model, score_likelihood
from civiclean.llm.mixing import assign_cyclic_weights, plan_mix
from civiclean.llm.near_dedup import SimilarityConfig, find_near_duplicate_groups
from civiclean.llm.neighbours import build_index, find_nearest_neighbours
from civiclean.llm.packing import pack_pieces, tokenize_into_pieces
from civiclean.llm.quality_classifier import (
    MIN_QUALITY_SCORE,
    QualityModel,
    fit_quality_model,
    score_quality,
)
from civiclean.llm.quality_rules import apply_quality_rules, compute_text_metrics
from civiclean.llm.url_filter import ALLOW, BLOCK, RULE_SCHEMA, apply_url_rules
from civiclean.llm.web import extract_alias_links, html_to_text, url_host
from civiclean.operators.frames import create_literal_df

URL_RULES = [
    (ALLOW, "org", "/"),
    (BLOCK, "example.org", "/es/"),
    (BLOCK, "example.org", "/en/1"),
    (ALLOW, "com", "/fr/"),
    (BLOCK, "com", "/de/"),
]
# Weights are assigned round-robin to the sources, sorted by name.
SOURCE_WEIGHTS = (5, 2, 1)
# The tokenizer file, relative to the TOKENIZER_DIR environment variable, and the end-of-document token id.
TOKENIZER_FILE = "word_bpe_49k.json"
END_ID = 1
QUERY_STRIDE = 20
NUM_NEIGHBOURS = 20


def read_table(spark: SparkSession, source: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{source}/{table}.parquet")


def _classifier_holdout() -> Column:
    return (assign_fold("doc_id", 5) == 0).alias("held_out")


def train_quality_model(spark: SparkSession, source: str) -> QualityModel:
    """Train the quality classifier on the labelled documents, excluding the held-out fold."""
    labels = read_table(spark, source, "labels").filter(~_classifier_holdout())
    return fit_quality_model(read_table(spark, source, "documents"), labels)


def encode_documents(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Tokenize documents into pieces with the production tokenizer, adding a checksum of each piece's token ids."""
    tokenizer_file = os.path.join(
        tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE
    )
    pieces = tokenize_into_pieces(docs, tokenizer_file, END_ID, by_word=True)
    return pieces.select(
        "doc_id",
        "start",
        "length",
        F.crc32("ids").alias("ids_crc32"),
        "doc_tokens",
        "ids",
    )


def document_languages(spark: SparkSession, source: str) -> DataFrame:
    """Predict the language of every document."""
    docs = read_table(spark, source, "documents")
    model = fit_language_model(docs.filter(~_classifier_holdout()))
    predictions = identify_languages(docs.select("doc_id", "text"), model)
    return predictions.select("doc_id", _classifier_holdout(), "lang_pred", "score")


def url_verdicts(spark: SparkSession, source: str) -> DataFrame:
    """Allow or block each page's URL by its matching rule, falling back to the rules of its aliases."""
    pages = read_table(spark, source, "pages")
    rules = create_literal_df(spark, URL_RULES, RULE_SCHEMA)
    return apply_url_rules(
        pages.select("page_id", "url"), rules, extract_alias_links(pages)
    ).drop("url")


def packed_pieces(spark: SparkSession, source: str) -> DataFrame:
    """Return the position of each document piece in the packed training sequences."""
    return pack_pieces(
        encode_documents(read_table(spark, source, "documents")).drop("ids")
    )


def pages_without_boilerplate(spark: SparkSession, source: str) -> DataFrame:
    """Extract each page's text and remove boilerplate lines repeated across its host."""
    pages = read_table(spark, source, "pages")
    texts = pages.select(
        "page_id", url_host("url").alias("host"), html_to_text("html").alias("text")
    )
    return drop_boilerplate_lines(texts, "host")


def source_mix(spark: SparkSession, source: str) -> DataFrame:
    """Compute how many words each document contributes to the weighted source mix."""
    docs = read_table(spark, source, "documents")
    sizes = docs.select("doc_id", "source", word_count("text").alias("size"))
    plan = plan_mix(sizes, assign_cyclic_weights(docs, SOURCE_WEIGHTS))
    sampled_words = (F.col("copies") * F.col("size")).alias("taken")
    return plan.select(
        "doc_id", "size", "source_size", "target", sampled_words, "source", "copies"
    )


def rule_verdicts(spark: SparkSession, source: str) -> DataFrame:
    """Check each document's text metrics against the base rules and the thresholds for its language and source."""
    docs = read_table(spark, source, "documents").select(
        "doc_id", "lang", "source", "text"
    )
    verdicts = apply_quality_rules(compute_text_metrics(docs).drop("text"))
    metrics = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    return verdicts.select(
        "doc_id",
        *metrics,
        "base_failed",
        "kept",
        F.array_join("outlying", ",").alias("outlying"),
    )


def word_pair_duplicates(spark: SparkSession, source: str) -> DataFrame:
    """Group near-duplicate documents that share at least 80% of their word bigrams."""
    return find_near_duplicate_groups(
        read_table(spark, source, "documents"), SimilarityConfig(shingle_words=2)
    )


def quality_scores(spark: SparkSession, source: str) -> DataFrame:
    """Score every document for quality."""
    scored = score_quality(
        read_table(spark, source, "documents"), train_quality_model(spark, source)
    )
    predicted = (F.col("score") >= MIN_QUALITY_SCORE).cast("int").alias("predicted")
    return scored.select("doc_id", _classifier_holdout(), "score", predicted)


def document_likelihoods(spark: SparkSession, source: str) -> DataFrame:
    """Score every document with a recurrent language model and a unigram baseline."""
    docs = read_table(spark, source, "documents")
    held_out = (assign_fold("doc_id", 7) == 2).alias("held_out")
    model = fit_recurrent_model(docs.filter(~held_out))
    train_tokens = F.lit(model.tokens).cast("long").alias("train_tokens")
    scored = score_likelihood(docs, model)
    return scored.select(
        "doc_id", held_out, "n_tokens", "n_known", train_tokens, "base_score", "score"
    )


def embedding_neighbours(spark: SparkSession, source: str) -> DataFrame:
    """Find the nearest neighbours of every 20th embedding among all embeddings."""
    embeddings = read_table(spark, source, "embeddings")
    queries = embeddings.filter(F.col("vec_id") % QUERY_STRIDE == 0)
    return find_nearest_neighbours(build_index(embeddings), queries, NUM_NEIGHBOURS)
