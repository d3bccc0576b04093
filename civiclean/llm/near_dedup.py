"""Near-duplicate detection using SuperMinHash, LSH banding, verification on full shingle sets, and union-find.

No step enumerates all pairs in a bucket, regardless of bucket size:

1. Documents with identical shingle sets are collapsed into one node.
2. Each member of an LSH bucket is compared only with the bucket's first member. This connects near-duplicate groups
   of any size in linear time, and resolves every bucket whose members end up in a single component.
3. Members of the remaining buckets are resolved exactly, by prefix filtering across components; see Xiao et al.,
   "Efficient Similarity Joins for Near Duplicate Detection" (2008). Documents that only share a passage have too
   many unique shingles to pass the filter.

The result connects every pair that an all-pairs comparison within each bucket would, using only verified edges.
"""

from __future__ import annotations

import hashlib
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from civiclean.llm.batches import to_list_array, matrix_to_list_array, make_text_udf
from civiclean.llm.columns import text_or_empty, wrap_row
from civiclean.llm.superminhash import band_keys, shingle_sets, compute_signatures
from civiclean.llm.union_find import find_connected_components
from civiclean.operators.frames import project_columns
from civiclean.operators.joins import lookup_join, semi_join, tiled_join
from civiclean.workspace import materialize

_ROW_KEY = ("doc_id", "text_hash")


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity threshold, shingle size and LSH parameters for near-duplicate detection.

    A pair with similarity s shares no band with a probability of about ``(1 - s ** band_rows) ** bands``. With the
    defaults, this false negative rate is 6 in 100,000 at 0.8, and 3 in 10 million at 0.85.
    """

    shingle_words: int = 5
    threshold: Fraction = Fraction(4, 5)
    bands: int = 32
    band_rows: int = 6

    def sketch(self, texts: pa.Array) -> pa.StructArray:
        shingles, offsets = shingle_sets(texts, self.shingle_words)
        fingerprints = [
            hashlib.blake2b(shingle_set, digest_size=16).digest()
            for shingle_set in np.split(shingles, offsets[1:-1])
        ]
        buckets = band_keys(
            compute_signatures(shingles, offsets, self.bands * self.band_rows),
            self.bands,
        )
        columns = [
            np.diff(offsets),
            pa.array(fingerprints, pa.binary()),
            matrix_to_list_array(buckets),
        ]
        return pa.StructArray.from_arrays(
            columns, ["n_shingles", "fingerprint", "buckets"]
        )

    def shingles(self, texts: pa.Array) -> pa.ListArray:
        shingles, offsets = shingle_sets(texts, self.shingle_words)
        return to_list_array(shingles.view(np.int64), offsets)

    def holds(self, texts: pa.Array, other_texts: pa.Array) -> pa.BooleanArray:
        sides = [
            shingle_sets(side, self.shingle_words) for side in (texts, other_texts)
        ]
        pairs = zip(*[np.split(shingles, offsets[1:-1]) for shingles, offsets in sides])
        intersection_sizes = np.array(
            [len(np.intersect1d(*pair, assume_unique=True)) for pair in pairs]
        )
        union_sizes = sum(np.diff(offsets) for _, offsets in sides) - intersection_sizes
        return pa.array(
            intersection_sizes * self.threshold.denominator
            >= union_sizes * self.threshold.numerator
        )


def _verify_pairs(
    pairs: DataFrame, texts: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return the distinct (``node``, ``other``) pairs whose full shingle sets meet the similarity threshold."""
    with_text = lookup_join(
        pairs.select("node", "other").distinct(), texts, ["node"], "inner"
    )
    with_both_texts = lookup_join(
        with_text, texts.toDF("other", "other_text"), ["other"], "inner"
    )
    return with_both_texts.filter(
        make_text_udf(similarity.holds, "boolean")("text", "other_text")
    ).select("node", "other")


def _with_component(df: DataFrame, components: DataFrame) -> DataFrame:
    return lookup_join(df, components, ["node"]).withColumn(
        "component", F.coalesce("component", "node")
    )


def _filter_cross_component_keys(df: DataFrame, key: str) -> DataFrame:
    """Keep rows whose key occurs in more than one component, and add the key's ``frequency``."""
    spans_components = F.min("component") != F.max("component")
    keys = (
        df.groupBy(key)
        .agg(F.count("*").alias("frequency"), spans_components.alias("mixed"))
        .filter("mixed")
    )
    return lookup_join(df, keys.drop("mixed"), [key], "inner")


def _build_prefix_index(
    nodes: DataFrame, texts: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Index each shingle that could be the rarest one a node shares with a similar node in another component.

    Such a pair overlaps in at most this shingle and the more frequent ones, which gives an upper bound, ``reach``,
    on the size of the matching set.
    """
    shingles = make_text_udf(similarity.shingles, "array<long>")("text")
    node_shingles = materialize(
        nodes.join(texts, "node").select(
            "node", "component", shingles.alias("shingles")
        )
    )
    postings = node_shingles.selectExpr(
        "node",
        "component",
        "bigint(size(shingles)) AS size",
        "explode(shingles) AS shingle",
    )
    frequency_window = Window.partitionBy("node").orderBy(
        F.desc("frequency"), "shingle"
    )
    max_overlap = F.row_number().over(frequency_window).cast("long")
    numerator, denominator = similarity.threshold.as_integer_ratio()
    max_match_size = F.floor(
        max_overlap * (numerator + denominator) / numerator
    ) - F.col("size")
    ranked = _filter_cross_component_keys(postings, "shingle").select(
        "shingle", "node", "component", "size", max_match_size.alias("reach")
    )
    return ranked.filter(F.col("reach") * denominator >= F.col("size") * numerator)


def _candidate_condition() -> Column:
    return F.expr(
        "component <> other_component AND size <= other_reach AND other_size <= reach"
    )


def _filter_smaller_side_prefixes(prefixes: DataFrame) -> DataFrame:
    """Keep the prefix entries on which a node could match a node of equal or larger size."""
    entries = prefixes.filter("size <= reach").select(
        "shingle", "node", "component", "size", "reach"
    )
    return entries.toDF(
        "shingle", "other", "other_component", "other_size", "other_reach"
    )


def _top_candidate_pairs(prefixes: DataFrame) -> DataFrame:
    """Pair each prefix entry with at most one candidate: the one with the most slack (``reach - size``).

    This merges dense clusters before ``_remaining_candidate_pairs`` runs.
    """
    slack = F.col("other_reach") - F.col("other_size")
    best = F.max(
        F.struct(
            slack.alias("spare"),
            "other",
            "other_component",
            "other_size",
            "other_reach",
        )
    )
    top_candidates = (
        _filter_smaller_side_prefixes(prefixes)
        .groupBy("shingle")
        .agg(best.alias("hub"))
        .select("shingle", "hub.*")
    )
    return lookup_join(prefixes, top_candidates, ["shingle"], "inner").filter(
        _candidate_condition()
    )


def _remaining_candidate_pairs(prefixes: DataFrame) -> DataFrame:
    """Return all pairs that pass the prefix filter.

    Entries are first joined to per-component aggregates, so pairs within a component are never generated.
    """
    smaller_side = _filter_smaller_side_prefixes(prefixes)
    component_bounds = smaller_side.groupBy("shingle", "other_component").agg(
        F.min("other_size").alias("other_size"),
        F.max("other_reach").alias("other_reach"),
    )
    joined = tiled_join(prefixes, component_bounds, ["shingle"])
    candidates = materialize(
        joined.filter(_candidate_condition()).drop("other_size", "other_reach")
    )
    return tiled_join(candidates, smaller_side, ["shingle", "other_component"]).filter(
        _candidate_condition()
    )


def _find_components(
    nodes: DataFrame, all_texts: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Given nodes with their LSH ``buckets``, return ``node`` and ``component`` for those linked to another node."""
    members = nodes.select("node", F.explode("buckets").alias("bucket"))
    buckets = members.groupBy("bucket").agg(
        F.min("node").alias("other"), F.count("*").alias("members")
    )
    collisions = materialize(
        lookup_join(members, buckets.filter("members > 1"), ["bucket"], "inner")
    )
    texts = materialize(
        semi_join(all_texts, collisions, ["node"])
        .groupBy("node")
        .agg(F.min("text").alias("text"))
    )
    components = find_connected_components(
        _verify_pairs(collisions.filter("node <> other"), texts, similarity)
    )

    large_bucket_members = _with_component(
        collisions.filter("members > 2").select("node", "bucket"), components
    )
    unresolved_nodes = (
        _filter_cross_component_keys(large_bucket_members, "bucket")
        .select("node", "component")
        .distinct()
    )
    prefixes = materialize(_build_prefix_index(unresolved_nodes, texts, similarity))
    for generate_candidates in (_top_candidate_pairs, _remaining_candidate_pairs):
        if prefixes.isEmpty():
            break
        edges = materialize(
            _verify_pairs(generate_candidates(prefixes), texts, similarity)
        )
        if not edges.isEmpty():
            components = find_connected_components(components.union(edges))
            prefixes = materialize(
                _with_component(prefixes.drop("component"), components)
            )
    return components


def _with_node_id(df: DataFrame, reused_ids: DataFrame) -> DataFrame:
    """Add ``node``: the ``doc_id``, or a hash of the row key if several distinct texts share that id."""
    node = F.when(F.col("reused"), F.xxhash64(*_ROW_KEY)).otherwise(F.col("doc_id"))
    return lookup_join(df, reused_ids, ["doc_id"]).withColumn("node", node)


def _with_group_representative(
    docs: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return each row's key, ``n_shingles``, and the smallest key in its group as the struct ``first``."""
    key_columns = F.col("doc_id").cast("long").alias("doc_id"), F.xxhash64(
        "text"
    ).alias("text_hash")
    texts = docs.select(*key_columns, text_or_empty("text").alias("text"))
    sketch_udf = make_text_udf(
        similarity.sketch, "n_shingles long, fingerprint binary, buckets array<long>"
    )
    sketches = materialize(
        texts.withColumn("sketch", sketch_udf("text")).select(*_ROW_KEY, "sketch.*")
    )
    is_reused = (F.min("text_hash") != F.max("text_hash")).alias("reused")
    reused_ids = materialize(sketches.groupBy("doc_id").agg(is_reused).filter("reused"))

    row_key = F.struct(*_ROW_KEY)
    is_linkable = F.isnotnull("doc_id") & (F.col("n_shingles") > 0)
    nodes = materialize(
        _with_node_id(sketches.filter(is_linkable), reused_ids)
        .groupBy("fingerprint")
        .agg(
            F.min("node").alias("node"),
            F.min(row_key).alias("first_equal"),
            F.first("buckets").alias("buckets"),
        )
    )
    components = _find_components(nodes, _with_node_id(texts, reused_ids), similarity)
    representatives = (
        nodes.join(components, "node")
        .groupBy("component")
        .agg(F.min("first_equal").alias("first_linked"))
    )
    fingerprint_lookup = lookup_join(
        _with_component(nodes, components), representatives, ["component"]
    ).drop("buckets")
    representative_key = F.when(
        is_linkable, F.coalesce("first_linked", "first_equal")
    ).otherwise(row_key)
    return lookup_join(sketches, fingerprint_lookup, ["fingerprint"]).select(
        *_ROW_KEY, "n_shingles", representative_key.alias("first")
    )


def find_near_duplicate_groups(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` (the group's smallest id) and ``kept`` for each row.

    Two documents are linked if the Jaccard similarity of their full shingle sets meets the threshold; shingles are
    compared by 64-bit hash. Null texts and texts without words are never linked. Neither are rows with a null id,
    which get a null component and are kept. Duplicate rows get the same result, and different texts that share an id
    are evaluated separately. Other columns are ignored.
    """
    component = F.col("first.doc_id")
    return _with_group_representative(docs, similarity).select(
        "doc_id",
        "n_shingles",
        component.alias("component_id"),
        F.equal_null("doc_id", component).alias("kept"),
    )


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep the row with the smallest id in each group, unchanged; see ``find_near_duplicate_groups``.

    Ties are broken by the smaller text hash. At most one row is kept for each combination of id and text.
    """

    def build_join_keys(text_hash: Column) -> dict[str, Column]:
        return {
            "id_hash": F.xxhash64(F.col("doc_id").cast("long")),
            "text_hash": text_hash,
        }

    duplicates = _with_group_representative(docs, similarity).filter(
        F.struct(*_ROW_KEY) != F.col("first")
    )
    duplicate_keys = project_columns(
        duplicates, build_join_keys(F.col("text_hash"))
    ).distinct()
    unique_rows = wrap_row(docs, **build_join_keys(F.xxhash64("text"))).dropDuplicates(
        duplicate_keys.columns
    )
    return unique_rows.join(duplicate_keys, duplicate_keys.columns, "left_anti").select(
        "row.*"
    )
