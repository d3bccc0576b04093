"""Quality rules whose thresholds adapt to each language and source.

Typical word lengths and symbol rates differ between, say, German prose and a code forum. Each signal's quartiles are
therefore estimated per language and source, from sketches that Spark builds in each task and then merges, and a
document is rejected if it is an outlier within its own group. Only native Spark expressions are used.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from civiclean.llm.columns import WORD_PATTERN, let, text_or_empty, unwrap_row, wrap_row
from civiclean.operators.joins import lookup_join
from civiclean.workspace import materialize

SYMBOL_PATTERN = r"[#*$%&|<>]"
WINDOW_WORDS = 5
MIN_WORDS = 10
MAX_REPEAT_PERCENT = 20
# An approximate quantile's rank error is at most 1 / SKETCH_ACCURACY of its group's row count.
SKETCH_ACCURACY = 1000


@dataclass(frozen=True)
class QualitySignal:
    """A ratio of two counts that flags unusually high values and, if ``two_sided``, unusually low ones."""

    count: str
    per: str
    # Minimum interquartile range (IQR). Most documents have no symbols or repeats, so the observed IQR can be zero.
    least_spread: float
    two_sided: bool = False

    def value(self) -> Column:
        return F.try_divide(self.count, self.per)

    def limits(self, quartiles: Column, iqr_multiplier: float) -> Column:
        margin = iqr_multiplier * F.greatest(
            quartiles[1] - quartiles[0], F.lit(self.least_spread)
        )
        low = quartiles[0] - margin if self.two_sided else F.lit(0.0)
        return F.struct(low.alias("low"), (quartiles[1] + margin).alias("high"))


SIGNALS = {
    "word_length": QualitySignal("word_chars", "n_words", 0.5, two_sided=True),
    "symbols": QualitySignal("n_symbols", "n_words", 0.03),
    "repeated_lines": QualitySignal("n_dup_lines", "n_lines", 0.1),
    "repeated_words": QualitySignal("n_repeat_words", "n_words", 0.05),
}


def _count_words_in_repeats(windows: Column) -> Column:
    """Count the words covered by windows whose hash occurs more than once. Sorting makes duplicates adjacent."""

    def find_duplicate_starts(sorted_windows: Column) -> Column:
        def is_duplicate(window: Column, i: Column) -> Column:
            return (window["hash"] == F.get(sorted_windows, i - 1)["hash"]) | (
                window["hash"] == F.get(sorted_windows, i + 1)["hash"]
            )

        return F.sort_array(F.filter(sorted_windows, is_duplicate)["start"])

    def count_covered_words(starts: Column) -> Column:
        new_word_counts = F.transform(
            starts,
            lambda start, i: F.least(start - F.get(starts, i - 1), F.lit(WINDOW_WORDS)),
        )
        return F.aggregate(new_word_counts, F.lit(0), lambda acc, x: acc + x)

    indexed_windows = F.transform(
        windows,
        lambda window, start: F.struct(window.alias("hash"), start.alias("start")),
    )
    all_distinct = F.size(F.array_distinct(windows)) == F.size(windows)
    return F.when(all_distinct, 0).otherwise(
        let(
            let(F.sort_array(indexed_windows), find_duplicate_starts),
            count_covered_words,
        )
    )


def _window_hashes(hashes: Column) -> Column:
    start_hashes = F.slice(
        hashes, 1, F.greatest(F.size(hashes) - (WINDOW_WORDS - 1), F.lit(0))
    )
    return F.transform(
        start_hashes,
        lambda start_hash, start: F.xxhash64(
            start_hash, *[F.get(hashes, start + i) for i in range(1, WINDOW_WORDS)]
        ),
    )


def compute_text_metrics(docs: DataFrame) -> DataFrame:
    """Add count metrics computed over each full ``text``. Does not shuffle.

    ``n_words``, ``word_chars`` and ``n_symbols`` count words, their code points and markup symbols. ``n_lines`` counts
    lines containing a word, and ``n_dup_lines`` counts those that duplicate an earlier line. ``n_repeat_words`` counts
    the words covered by any 5-gram that occurs more than once; 5-grams are compared by 64-bit hash. All counts are 0
    for a null text. Existing columns with these names are overwritten.
    """
    text = text_or_empty("text")
    parsed = wrap_row(
        docs,
        words=F.regexp_extract_all(text, F.lit(WORD_PATTERN), 0),
        lines=F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD_PATTERN)),
        symbols=F.regexp_count(text, F.lit(SYMBOL_PATTERN)),
    )
    windows = let(F.transform("words", lambda word: F.xxhash64(word)), _window_hashes)
    counts = {
        "n_words": F.size("words"),
        "word_chars": F.length(F.concat_ws("", "words")),
        "n_symbols": F.col("symbols"),
        "n_lines": F.size("lines"),
        "n_dup_lines": F.size("lines") - F.size(F.array_distinct("lines")),
        "n_repeat_words": let(windows, _count_words_in_repeats),
    }
    return unwrap_row(
        parsed, **{name: count.cast("long") for name, count in counts.items()}
    )


def _fails_base_rules() -> Column:
    num_words = F.col("n_words")
    return (num_words < MIN_WORDS) | (
        100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * num_words
    )


def fit_signal_thresholds(
    metrics: DataFrame, iqr_multiplier: float = 3.0, min_support: int = 20
) -> DataFrame:
    """Compute each signal's ``limits`` per ``lang`` and ``source``, at ``iqr_multiplier`` IQRs beyond the quartiles.

    All documents that pass the base rules are used. A group with fewer than ``min_support`` of them falls back to the
    language-level limits, or gets null limits if the language also has too few. Null languages and sources form their
    own groups.
    """
    quartiles = [
        F.percentile_approx(s.value(), [0.25, 0.75], SKETCH_ACCURACY).alias(n)
        for n, s in SIGNALS.items()
    ]
    limits = F.struct(
        *[
            signal.limits(F.col(name), iqr_multiplier).alias(name)
            for name, signal in SIGNALS.items()
        ]
    )
    group_limits = materialize(
        metrics.filter(~_fails_base_rules())
        .groupingSets([["lang", "source"], ["lang"]], "lang", "source")
        .agg(
            F.grouping("source").alias("pooled"),
            F.count("*").alias("support"),
            *quartiles,
        )
        .select(
            "lang",
            "source",
            "pooled",
            F.when(F.col("support") >= min_support, limits).alias("limits"),
        )
    )
    language_limits = group_limits.filter("pooled = 1").select(
        "lang", F.col("limits").alias("pooled_limits")
    )
    with_fallback = lookup_join(
        group_limits.filter("pooled = 0"), language_limits, ["lang"], nulls_match=True
    )
    return materialize(
        with_fallback.select(
            "lang", "source", F.coalesce("limits", "pooled_limits").alias("limits")
        )
    )


def apply_quality_rules(
    metrics: DataFrame, iqr_multiplier: float = 3.0, min_support: int = 20
) -> DataFrame:
    """Add ``base_failed``, the ``outlying`` signal names, and ``kept`` to the output of ``compute_text_metrics``.

    The base rules reject texts with fewer than ten words (including null or empty texts) or with more than 20% of
    their words in repeated 5-grams. Other texts are kept unless a signal falls outside the inclusive limits from
    ``fit_signal_thresholds``. All rows are returned and counted, including duplicates. Existing columns with the three
    output names are overwritten. The input is materialized once, so drop ``text`` first if only the flags are needed.
    """
    metrics = materialize(metrics)
    signal_values = {name: signal.value() for name, signal in SIGNALS.items()}
    rows = wrap_row(
        metrics,
        lang="lang",
        source="source",
        failed=_fails_base_rules(),
        **signal_values,
    )
    joined = lookup_join(
        rows,
        fit_signal_thresholds(metrics, iqr_multiplier, min_support),
        ["lang", "source"],
        nulls_match=True,
    )
    outlier_checks = [
        F.when(
            ~F.col(name).between(
                F.col(f"limits.{name}.low"), F.col(f"limits.{name}.high")
            ),
            name,
        )
        for name in SIGNALS
    ]
    outlier_signals = F.array_compact(F.array(*outlier_checks))
    return unwrap_row(
        joined,
        base_failed="failed",
        outlying=outlier_signals,
        kept=~F.col("failed") & (F.size(outlier_signals) == 0),
    )


def filter_by_quality_rules(
    docs: DataFrame, iqr_multiplier: float = 3.0, min_support: int = 20
) -> DataFrame:
    """Return the rows that pass ``apply_quality_rules``, unchanged."""
    metrics = compute_text_metrics(
        docs.select(F.struct("*").alias("doc"), "lang", "source", "text")
    ).drop("text")
    return (
        apply_quality_rules(metrics, iqr_multiplier, min_support)
        .filter("kept")
        .select("doc.*")
    )
