"""Similarity self-join for texts in the same group with a trigram Jaccard similarity of at least 0.8.

Uses prefix filtering: with trigrams sorted rarest first, two sets can reach the threshold only if their prefixes
overlap; see Xiao et al., "Efficient Similarity Joins for Near Duplicate Detection" (2008). Candidate pairs come from
a join on rare trigrams, in tiles of bounded size. They are pruned with a bitmap filter and then verified exactly.
There are no false negatives or false positives, regardless of group size.
"""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from civiclean.operators.frames import filter_rows, repartition_for_compute
from civiclean.operators.joins import lookup_join, tiled_join
from civiclean.workspace import materialize

JACCARD_THRESHOLD = Fraction(4, 5)


def trigrams(text_col: str) -> Column:
    """Return the distinct substrings of three code points in the text."""
    return F.array_distinct(F.regexp_extract_all(text_col, F.lit("(?s)(?=(...))."), 1))


def _ratio_at_least(
    numerator: Column, threshold: Fraction, denominator: Column
) -> Column:
    return numerator * threshold.denominator >= denominator * threshold.numerator


def _with_sketch(texts: DataFrame) -> DataFrame:
    """Add a ``sketch`` struct for each text: an id, its trigram count and a 128-bit XOR bitmap of its trigrams."""
    bitmap_template = "aggregate(grams, 0L, (bits, gram) -> bits ^ shiftleft(bigint(hash(gram) {} 0), hash(gram)))"
    sketch = F.struct(
        F.monotonically_increasing_id().alias("id"),
        F.size("grams").alias("size"),
        F.expr(bitmap_template.format("<")).alias("low_bits"),
        F.expr(bitmap_template.format(">=")).alias("high_bits"),
    )
    return (
        texts.withColumn("grams", trigrams("text"))
        .withColumn("sketch", sketch)
        .drop("grams")
    )


def _filter_by_sketch(pairs: DataFrame) -> DataFrame:
    """Return the ids of sketches ``a`` and ``b`` that could reach the threshold, smaller set first.

    Mirrored pairs are dropped. The Hamming distance between two bitmaps is a lower bound on the number of
    trigrams in which their texts differ.
    """
    hamming_distance = F.expr(
        "bit_count(a.low_bits ^ b.low_bits) + bit_count(a.high_bits ^ b.high_bits)"
    )
    total_size = F.col("a.size") + F.col("b.size")
    may_match = _ratio_at_least(
        total_size - hamming_distance, JACCARD_THRESHOLD, total_size + hamming_distance
    )
    is_ordered = F.expr("a.size < b.size OR (a.size = b.size AND a.id < b.id)")
    return pairs.filter(is_ordered & may_match).selectExpr(
        "a.id AS id_a", "b.id AS id_b"
    )


def _find_candidate_pairs(texts: DataFrame) -> DataFrame:
    """Return the pairs that pass the prefix and bitmap filters, a superset of the true matches."""
    grams = repartition_for_compute(texts, "group", "text").withColumn(
        "gram", F.explode(trigrams("text"))
    )
    grams = grams.select(F.xxhash64("group", "gram").alias("gram"), "sketch")
    shared_grams = lookup_join(
        grams,
        grams.groupBy("gram").count().filter("count > 1").hint("merge"),
        ["gram"],
        "inner",
    )
    # Each window partition holds only the trigrams of one text.
    remaining_count = F.row_number().over(
        Window.partitionBy("sketch.id").orderBy(F.desc("count"), "gram")
    )

    def is_in_prefix(min_overlap: Fraction) -> Column:
        return _ratio_at_least(F.col("remaining"), min_overlap, F.col("sketch.size"))

    prefixes = materialize(
        shared_grams.withColumn("remaining", remaining_count).filter(
            is_in_prefix(JACCARD_THRESHOLD)
        )
    )
    index_prefixes = prefixes.filter(
        is_in_prefix(2 * JACCARD_THRESHOLD / (1 + JACCARD_THRESHOLD))
    ).selectExpr("gram", "sketch AS a")
    return _filter_by_sketch(
        tiled_join(index_prefixes, prefixes.selectExpr("gram", "sketch AS b"), ["gram"])
    ).distinct()


def _find_similar_texts(records: DataFrame) -> DataFrame:
    """Return (``group``, ``text_a``, ``text_b``, ``similarity``), including self-pairs for duplicated texts."""
    texts = materialize(_with_sketch(records.groupBy("group", "text").count()))
    pairs = lookup_join(
        _find_candidate_pairs(texts),
        texts.selectExpr("sketch.id AS id_a", "text AS text_a", "group"),
        ["id_a"],
    )
    scored = (
        lookup_join(
            pairs, texts.selectExpr("sketch.id AS id_b", "text AS text_b"), ["id_b"]
        )
        .withColumns({"a": trigrams("text_a"), "b": trigrams("text_b")})
        .withColumn(
            "similarity",
            F.size(F.array_intersect("a", "b")) / F.size(F.array_union("a", "b")),
        )
    )
    matches = filter_rows(
        scored,
        F.col("similarity") >= float(JACCARD_THRESHOLD),
        "group",
        "text_a",
        "text_b",
        "similarity",
    )
    return materialize(
        matches.union(
            texts.filter("count > 1").select("group", "text", "text", F.lit(1.0))
        )
    )


def find_similar_rows(
    df: DataFrame, key_col: str, group_col: str, text_col: str
) -> DataFrame:
    """Return (``key_a``, ``key_b``, group, ``similarity``) for pairs of rows in the same group with similar texts.

    The similarity is the Jaccard index of the trigram sets. Identical texts are hashed and scored only once.
    """
    non_null_rows = (
        df.select(key_col, group_col, text_col).toDF("key", "group", "text").dropna()
    )
    records = materialize(non_null_rows.filter("length(text) >= 3"))
    pairs = _find_similar_texts(records)
    for side in "ab":
        pairs = tiled_join(
            pairs,
            records.toDF(f"key_{side}", "group", f"text_{side}"),
            ["group", f"text_{side}"],
        )
    return pairs.filter("text_a <> text_b OR key_a < key_b").select(
        F.least("key_a", "key_b").alias("key_a"),
        F.greatest("key_a", "key_b").alias("key_b"),
        F.col("group").alias(group_col),
        "similarity",
    )
