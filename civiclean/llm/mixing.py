"""Mix sources to target weights by systematic sampling, using native Spark expressions.

Each document has an expected copy count of ``target / source size``. The cumulative sum of these counts, shifted by
one random offset per source, gives each document an interval, and the document is sampled once per integer in that
interval. Its copy count is therefore the expected count rounded down or up. Documents are sorted by size, so a
source's sampled word count differs from its target by at most the size of its longest document.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from civiclean.llm.columns import uniform, unwrap_row, word_count, wrap_row
from civiclean.operators.joins import lookup_join
from civiclean.operators.ordered import group_sum, count_before, running, sum_before
from civiclean.workspace import materialize

MAX_COPIES = 3
# Decimal sums are exact, so consecutive sampling intervals have no gaps or overlaps.
_COPIES_TYPE = "decimal(15,9)"


def assign_cyclic_weights(docs: DataFrame, weight_cycle: Sequence[float]) -> DataFrame:
    """Assign each ``source`` a ``weight`` by cycling through ``weight_cycle``, in code point order with nulls last."""
    indexed_sources = running(
        docs.select("source").distinct(),
        [],
        [F.asc_nulls_last("source")],
        position=count_before(),
    )
    weight = F.get(
        F.lit([float(weight) for weight in weight_cycle]),
        (F.col("position") % len(weight_cycle)).cast("int"),
    )
    return indexed_sources.select("source", weight.alias("weight"))


def compute_source_targets(
    sizes: DataFrame,
    weights: DataFrame,
    scale: float = 1.0,
    max_copies: int = MAX_COPIES,
) -> DataFrame:
    """Allocate ``scale`` times the total size by weight, returning ``source``, ``source_size`` and ``target``.

    Each target is capped at ``max_copies`` times its source size, and the excess is redistributed by weight to the
    other sources, up to their caps. A source without a positive weight gets a target of 0. Multiple positive weights
    for the same source are summed.
    """
    source_sizes = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    positive_weights = (
        weights.filter("weight > 0")
        .groupBy("source")
        .agg(F.sum("weight").cast("double").alias("weight"))
    )
    cap = F.col("source_size") * float(max_copies)
    weight = F.col("weight")
    sources = materialize(
        lookup_join(source_sizes, positive_weights, ["source"], nulls_match=True)
    )

    # Water-filling: sources reach their caps in order of cap / weight. For each source, assume all earlier ones are
    # capped and compute the remaining budget per unit of remaining weight. The true level is the maximum of these.
    aggregates = {
        "filled": sum_before(cap),
        "spent": sum_before(weight),
        "all_weight": group_sum(weight),
    }
    running_totals = running(
        sources.filter(weight.isNotNull()), [], [cap / weight, "source"], **aggregates
    )
    remaining_budget = sources.agg(
        F.sum("source_size") * float(scale)
    ).scalar() - F.col("filled")
    levels = running_totals.select(
        (
            remaining_budget / F.greatest(F.col("all_weight") - F.col("spent"), weight)
        ).alias("level")
    )
    level = levels.agg(F.max("level")).first()[0] or 0.0
    return sources.select(
        "source",
        "source_size",
        F.least(cap, F.coalesce(weight * level, F.lit(0.0))).alias("target"),
    )


def plan_mix(
    sizes: DataFrame,
    weights: DataFrame,
    scale: float = 1.0,
    max_copies: int = MAX_COPIES,
    seed: int = 0,
) -> DataFrame:
    """Add ``source_size``, ``target`` and the number of ``copies`` to rows with ``doc_id``, ``source`` and ``size``.

    ``weights`` has ``source`` and ``weight``; see ``compute_source_targets``. A null source forms its own group, a
    null size counts as 0, and a source of size 0 is excluded from the mix. Ties in size are broken by a hash of
    ``doc_id``, so the same rows and seed give the same plan regardless of partitioning. Duplicate rows are sampled
    separately. Existing columns with the three output names are overwritten.
    """
    size = F.coalesce(F.col("size").cast("long"), F.lit(0))
    rows = materialize(
        wrap_row(
            sizes, source="source", size=size, turn=F.xxhash64(F.lit(seed), "doc_id")
        )
    )
    targets = compute_source_targets(rows, weights, scale, max_copies).withColumns(
        {
            "expected": F.coalesce(
                F.try_divide("target", "source_size"), F.lit(0.0)
            ).cast(_COPIES_TYPE),
            "offset": uniform("source", seed=seed).cast(_COPIES_TYPE),
        }
    )
    with_targets = lookup_join(rows, targets, ["source"], nulls_match=True)
    running_totals = running(
        with_targets, ["source"], ["size", "turn"], before=sum_before("expected")
    )
    start = F.col("offset") + F.col("before")
    copies = (F.floor(start + F.col("expected")) - F.floor(start)).cast("long")
    return unwrap_row(
        running_totals, source_size="source_size", target="target", copies=copies
    )


def mix_documents(
    docs: DataFrame,
    weights: DataFrame,
    scale: float = 1.0,
    max_copies: int = MAX_COPIES,
    seed: int = 0,
) -> DataFrame:
    """Return each row, unchanged, as many times as ``plan_mix`` samples it, using word count as the document size.

    Rows with the same ``doc_id``, ``source`` and ``text`` are deduplicated and their copy counts summed. The plan is
    computed without the text column, so the text is shuffled only once.
    """
    join_keys = {
        "id_hash": F.xxhash64("doc_id"),
        "content_hash": F.xxhash64("source", F.isnull("source"), "text"),
    }
    sizes = (
        docs.select("doc_id", "source", "text")
        .withColumns({"size": word_count("text"), **join_keys})
        .drop("text")
    )
    plan = plan_mix(sizes, weights, scale, max_copies, seed)
    copy_counts = (
        plan.filter("copies > 0")
        .groupBy(*join_keys)
        .agg(F.sum("copies").alias("copies"))
    )
    sampled = (
        wrap_row(docs, **join_keys)
        .dropDuplicates(list(join_keys))
        .join(copy_counts, list(join_keys))
    )
    return sampled.select("row", F.explode(F.sequence(F.lit(1), "copies"))).select(
        "row.*"
    )
