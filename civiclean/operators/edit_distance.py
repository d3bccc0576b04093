"""Exact similarity joins for texts within edit distance 2, without a cross join.

Each text is split into segments, and two edits can affect at most two of them. A text gets one signature per pair
of segments, computed with that pair masked out, so any text within two edits can reproduce one of its signatures.
Joining on signatures produces candidate pairs, and only those are compared.

Names that share long boilerplate produce hot signatures. These are deferred to another pass with twice as many
segments, which masks less of each text. Once segments are single characters, texts that share a signature are
true matches, so the work is bounded by the size of either the input or the output.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from civiclean.operators.frames import repartition_for_compute, union_all
from civiclean.operators.joins import semi_join, orphan_rows
from civiclean.workspace import materialize

MAX_EDITS = 2
INITIAL_SEGMENTS = 6


def _signatures(
    texts: DataFrame, num_segments: int, length_deltas: Sequence[int] | None = None
) -> DataFrame:
    """Generate one row per text and signature.

    With ``length_deltas``, generate the signatures of any potential match that is shorter by one of those amounts.
    """
    (column,) = texts.columns
    length_delta = F.col("growth")
    first = F.col("first")
    second = F.col("second")
    length = F.length(column) - length_delta

    def get_offset(segment: Column) -> Column:
        return F.floor(segment * F.col("length") / F.col("pieces")).cast("int")

    # An edit in the first masked segment shifts the text between the two masked segments.
    shifts = F.sequence(
        F.greatest(length_delta - 1, F.lit(-1)), F.least(length_delta + 1, F.lit(1))
    )
    shifts = (
        F.when(second > first + 1, shifts).otherwise(F.lit([0]))
        if length_deltas
        else F.lit([0])
    )
    prefix = F.left(column, get_offset(first))
    middle = F.substring(
        column,
        get_offset(first + 1) + F.col("shift") + 1,
        get_offset(second) - get_offset(first + 1),
    )
    suffix = F.right(column, F.col("length") - get_offset(second + 1))
    return (
        repartition_for_compute(texts, column)
        .withColumn("growth", F.explode(F.lit(list(length_deltas or [0]))))
        .withColumns(
            {
                "length": length,
                "pieces": F.greatest(F.least(length, F.lit(num_segments)), F.lit(2)),
            }
        )
        .filter("length >= 0")
        .withColumn("first", F.explode(F.sequence(F.lit(0), F.col("pieces") - 2)))
        .withColumn("second", F.explode(F.sequence(first + 1, F.col("pieces") - 1)))
        .withColumn("shift", F.explode(shifts))
        .select(
            column,
            F.xxhash64("length", first, second, prefix, middle, suffix).alias(
                "signature"
            ),
        )
    )


def _match_on_signatures(
    probes: DataFrame, targets: DataFrame, length_deltas: Sequence[int]
) -> DataFrame:
    """Return (``probe``, ``target``, ``distance``) for each match, once per shared signature."""
    probes = probes.toDF("probe")
    targets = targets.toDF("target")
    num_segments = INITIAL_SEGMENTS
    candidates = []
    while True:
        probe_sigs = _signatures(probes, num_segments, length_deltas)
        target_sigs = _signatures(targets, num_segments)
        # Up to this many targets per signature, comparing them all is cheaper than generating finer signatures.
        max_bucket_size = 2 * num_segments**2
        splittable = target_sigs.filter(F.length("target") > num_segments)
        hot_sigs = materialize(
            splittable.groupBy("signature")
            .count()
            .filter(F.col("count") > max_bucket_size)
        )
        # Force a sort-merge join, or Spark may broadcast a side based on its size estimate from before the explode.
        candidates.append(
            probe_sigs.join(
                orphan_rows(target_sigs, hot_sigs, ["signature"]).hint("merge"),
                "signature",
            )
        )
        if hot_sigs.isEmpty():
            break
        deferred = materialize(semi_join(probe_sigs, hot_sigs, ["signature"]))
        probes = deferred.select("probe").distinct()
        targets = materialize(
            semi_join(target_sigs, deferred, ["signature"]).select("target").distinct()
        )
        num_segments *= 2
    distance = F.levenshtein("probe", "target", MAX_EDITS).alias("distance")
    return (
        union_all(candidates)
        .select("probe", "target", distance)
        .filter("distance >= 0")
    )


def edit_distance_join(probes: DataFrame, targets: DataFrame) -> DataFrame:
    """Return all (``probe``, ``target``, ``distance``) within two edits. Each input is one column of distinct texts."""
    return _match_on_signatures(
        probes, targets, range(-MAX_EDITS, MAX_EDITS + 1)
    ).distinct()


def edit_distance_self_join(texts: DataFrame) -> DataFrame:
    """Return all (``text_a``, ``text_b``, ``distance``) at edit distance 1 or 2 in one column of distinct texts."""
    matches = _match_on_signatures(texts, texts, range(MAX_EDITS + 1)).filter(
        "distance > 0"
    )
    ordered_pair = F.least("probe", "target").alias("text_a"), F.greatest(
        "probe", "target"
    ).alias("text_b")
    return matches.select(*ordered_pair, "distance").distinct()
