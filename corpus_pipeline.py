"""Pipeline that transforms raw documents into packed training sequences.

Each stage consumes the full output of the previous stage. All but the last preserve the document schema and pass
extra columns through unchanged, regardless of their names. Text is never truncated, and empty input produces empty
output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from civiclean.llm.line_dedup import drop_boilerplate_lines
from civiclean.llm.mixing import assign_cyclic_weights, mix_documents
from civiclean.llm.near_dedup import drop_near_duplicates
from civiclean.llm.packing import pack_pieces
from civiclean.llm.quality_classifier import drop_low_quality
from civiclean.llm.queries import (
    SOURCE_WEIGHTS,
    encode_documents,
    train_quality_model,
    read_table,
)
from civiclean.workspace import materialize


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter out low-quality documents using a classifier trained on the labelled documents in ``sf_dir``.

    Scores depend only on the text, and null text is scored as empty. Duplicate rows are all kept or all dropped.
    """
    return drop_low_quality(docs, train_quality_model(spark, sf_dir))


def remove_boilerplate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove lines repeated within a source (the document's site) and recompute ``n_chars``.

    Exact duplicates count as one page so that the copy retained by the next stage still has its text. No rows are
    dropped, null text stays null, and rows with a null source are grouped as one site.
    """
    pages_df = docs.select(F.struct("*").alias("doc"), "source", "text")
    cleaned_df = drop_boilerplate_lines(pages_df, "source", copies_count_once=True)
    doc = (
        F.col("doc")
        .withField("text", F.col("text"))
        .withField("n_chars", F.length("text").cast("long"))
    )
    return cleaned_df.select(doc.alias("doc")).select("doc.*")


def keep_one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents, keeping the smallest id in each near-duplicate cluster.

    Identical rows are kept once. Rows with a null id or no words are never treated as duplicates.
    """
    return drop_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample and upsample documents to match the target source weights. Upsampled copies keep their id.

    Null is treated as its own source, null text counts as zero words, and duplicate rows are sampled independently.
    """
    return mix_documents(docs, assign_cyclic_weights(docs, SOURCE_WEIGHTS))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize and pack documents, returning one row per chunk with its token ids and position in a sequence.

    All rows are packed, including duplicates and null ids. Null or empty text encodes to just the end token.
    """
    return pack_pieces(encode_documents(docs))


STAGES = [
    ("quality_classifier", keep_good_documents),
    ("line_dedup", remove_boilerplate),
    ("near_dedup", keep_one_of_each),
    ("source_mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each stage's output as Parquet."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
