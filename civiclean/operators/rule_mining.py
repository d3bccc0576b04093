"""Mine candidate data quality rules from a typed table.

Candidate rules are generated from per-column sketches and then evaluated against all rows. Rules that meet
the confidence threshold are reported with their exact violation counts.
"""

from __future__ import annotations

import datetime
import math
from collections.abc import Iterator, Sequence
from itertools import permutations
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from civiclean.functions.columns import all_not_null
from civiclean.functions.numbers import share
from civiclean.operators.frames import create_literal_df, unpivot_cases, union_all
from civiclean.operators.sketches import THETA_BITS, MAX_TRACKED_ITEMS

MIN_CONFIDENCE = 0.9
MIN_ROWS = 10
# Range bounds lie twice as far from the median as the bounds of the central 95% of values, and are
# clamped to any natural floor or ceiling that those values satisfy.
RANGE_QUANTILES = [0.025, 0.5, 0.975]
NATURAL_FLOORS = (0,)
NATURAL_CEILINGS = (1, 100)
# A column is categorical if values with at least this relative frequency cover most of its rows.
MIN_LABEL_SHARE = 0.005
# The maximum number of values that can reach that frequency, plus one for null.
_MAX_LABEL_CANDIDATES = math.ceil(1 / MIN_LABEL_SHARE) + 1
# Maximum cardinality ratio of a dependent column to its determinant, allowing for misspellings.
SPELLINGS_PER_VALUE = 3
# Larger batches would generate a method that exceeds the JVM's size limit for compilation.
RULES_PER_SCAN = 40

_ALL_ROWS = "true"
_EPOCH = datetime.date(1970, 1, 1).toordinal()


class Rule(NamedTuple):
    """A candidate rule. ``rule`` is a Spark SQL predicate unless the kind is ``unique`` or ``dependency``."""

    rule_kind: str
    column_name: str
    rule: str
    applies_to: str = _ALL_ROWS
    determinant: str | None = None
    labels: Sequence[str] = ()

    def outcome(self) -> Column:
        """Return whether a row passes, or null if the rule doesn't apply. Text from the data is never run as SQL."""
        predicate = (
            F.col(self.column_name).isin(*self.labels)
            if self.labels
            else F.expr(self.rule)
        )
        return F.when(F.expr(self.applies_to), predicate)


def _sketch_columns(
    df: DataFrame, segments: Sequence[str], min_rows: int
) -> dict[tuple[str, str], Row]:
    """Collect a fixed-size summary for each segment and column."""
    cells = {}
    for name, dtype in df.dtypes:
        number = (
            F.unix_date(name)
            if dtype == "date"
            else F.lit(None) if dtype == "string" else F.col(name)
        )
        cells[name] = {
            "number": number.cast("double"),
            "text": name if dtype == "string" else F.lit(None),
        }
    matching_segments = F.array_compact(
        F.array(*[F.when(F.expr(segment), segment) for segment in segments])
    )
    summaries = (
        df.withColumn("_segment", F.explode(matching_segments))
        .select("_segment", unpivot_cases("name", **cells))
        .groupBy("_segment", "name")
        .agg(
            F.count("*").alias("rows"),
            (F.count("number") + F.count("text")).alias("filled"),
            F.percentile_approx("number", RANGE_QUANTILES, 1000).alias("quantiles"),
            F.theta_sketch_estimate(F.theta_sketch_agg("text", THETA_BITS)).alias(
                "distinct"
            ),
            F.expr(
                f"approx_top_k(text, {_MAX_LABEL_CANDIDATES}, {MAX_TRACKED_ITEMS})"
            ).alias("top"),
        )
    )
    return {
        (row["_segment"], row["name"]): row
        for row in summaries.filter(F.col("rows") >= min_rows).collect()
    }


def _quote_sql_string(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def _sql_range_bounds(dtype: str, quantiles: Sequence[float]) -> str:
    """Return SQL bounds, rounded outward for readability to integers, or to two significant digits if large."""
    lower, median, upper = quantiles
    low, high = 2 * lower - median, 2 * upper - median
    if dtype == "date":
        days = [
            min(max(_EPOCH + int(day), 1), datetime.date.max.toordinal())
            for day in (low, high)
        ]
        return " AND ".join(f"DATE '{datetime.date.fromordinal(day)}'" for day in days)
    low = max([low, *[floor for floor in NATURAL_FLOORS if floor <= lower]])
    high = min([high, *[ceiling for ceiling in NATURAL_CEILINGS if ceiling >= upper]])
    steps = [
        10 ** int(math.log10(abs(bound)) - 1) if abs(bound) >= 10_000 else 1
        for bound in (low, high)
    ]
    return f"{math.floor(low / steps[0]) * steps[0]} AND {math.ceil(high / steps[1]) * steps[1]}"


def _frequent_labels(summary: Row) -> list[str]:
    """Return the frequent values, deduplicated case-insensitively by keeping the most frequent variant."""
    labels: dict[str, str] = {}
    for value, count in summary["top"]:
        if value is not None and count >= max(2, MIN_LABEL_SHARE * summary["filled"]):
            labels.setdefault(value.lower(), value)
    return sorted(labels.values())


def _suggest_column_rules(name: str, dtype: str, summary: Row) -> Iterator[Rule]:
    non_null_ratio = summary["filled"] / summary["rows"]
    if non_null_ratio >= MIN_CONFIDENCE:
        yield Rule("required", name, f"{name} IS NOT NULL")
    if non_null_ratio <= 1 - MIN_CONFIDENCE:
        yield Rule("forbidden", name, f"{name} IS NULL")
    elif dtype != "string":
        yield Rule(
            "range",
            name,
            f"{name} BETWEEN {_sql_range_bounds(dtype, summary['quantiles'])}",
        )
    elif labels := _frequent_labels(summary):
        yield Rule(
            "labels",
            name,
            f"{name} IN ({', '.join(map(_quote_sql_string, labels))})",
            labels=labels,
        )


def _is_stricter(
    rule: Rule, segment_summary: Row, table_summary: Row, table_rules: Sequence[Rule]
) -> bool:
    """Return whether a segment-level rule is stricter than the table-level rules."""
    if rule.rule_kind == "range":
        (low, _, high), (table_low, _, table_high) = (
            segment_summary["quantiles"],
            table_summary["quantiles"],
        )
        return high - low < (table_high - table_low) / 2
    return all(rule.rule_kind != other.rule_kind for other in table_rules)


def _suggest_row_rules(
    dtypes: dict[str, str], summaries: dict[tuple[str, str], Row]
) -> Iterator[Rule]:
    for (segment, name), summary in sorted(summaries.items()):
        table_summary = summaries[_ALL_ROWS, name]
        table_rules = list(_suggest_column_rules(name, dtypes[name], table_summary))
        for rule in _suggest_column_rules(name, dtypes[name], summary):
            if segment == _ALL_ROWS or _is_stricter(
                rule, summary, table_summary, table_rules
            ):
                yield rule._replace(applies_to=segment)
    for earlier, later in permutations(
        [name for name, dtype in dtypes.items() if dtype == "date"], 2
    ):
        yield Rule("order", later, f"{earlier} <= {later}")


def _suggest_group_rules(summaries: dict[tuple[str, str], Row]) -> Iterator[Rule]:
    """Suggest uniqueness and functional dependency rules for string columns.

    A dependency requires a determinant with repeated values and a dependent column with no dominant value.
    """
    string_stats = {
        name: row
        for (segment, name), row in sorted(summaries.items())
        if segment == _ALL_ROWS
    }
    string_stats = {
        name: row for name, row in string_stats.items() if row["distinct"] > 1
    }
    for name, summary in string_stats.items():
        if summary["distinct"] >= MIN_CONFIDENCE * summary["filled"]:
            yield Rule("unique", name, f"{name} is unique", determinant=name)
    for (determinant, lhs_stats), (name, rhs_stats) in permutations(
        string_stats.items(), 2
    ):
        no_dominant_value = all(
            count < rhs_stats["filled"] / 2
            for value, count in rhs_stats["top"]
            if value is not None
        )
        has_repeats = lhs_stats["distinct"] <= lhs_stats["filled"] / 2
        if (
            has_repeats
            and no_dominant_value
            and rhs_stats["distinct"] <= SPELLINGS_PER_VALUE * lhs_stats["distinct"]
        ):
            yield Rule(
                "dependency",
                name,
                f"{determinant} determines {name}",
                determinant=determinant,
            )


def _evaluate_row_rules(
    df: DataFrame, rules: Sequence[Rule], first_rule_no: int
) -> DataFrame:
    return (
        df.select(
            F.posexplode(F.array(*map(Rule.outcome, rules))).alias("position", "holds")
        )
        .groupBy((F.col("position") + first_rule_no).alias("rule_no"))
        .agg(
            F.count("holds").alias("rows_checked"), F.count_if("holds").alias("obeying")
        )
    )


def _evaluate_group_rules(
    df: DataFrame, rules: Sequence[Rule], first_rule_no: int
) -> DataFrame:
    """Count the checked and passing rows for each uniqueness or dependency rule.

    For each determinant value, rows with the most frequent dependent value pass. For ``unique``, only one row does.
    """

    def hash_pair(rule_no: int, rule: Rule) -> Column:
        hashes = F.xxhash64(rule.determinant).alias("cause"), F.xxhash64(
            rule.column_name
        ).alias("effect")
        return F.struct(
            F.when(all_not_null(rule.determinant, rule.column_name), rule_no).alias(
                "rule_no"
            ),
            *hashes,
        )

    numbered_rules = list(enumerate(rules, first_rule_no))
    is_unique_rule = F.col("rule_no").isin(
        [rule_no for rule_no, rule in numbered_rules if rule.rule_kind == "unique"]
    )
    return (
        df.select(
            F.inline(
                F.array(*[hash_pair(rule_no, rule) for rule_no, rule in numbered_rules])
            )
        )
        .dropna()
        .groupBy("rule_no", "cause", "effect")
        .count()
        .groupBy("rule_no", "cause")
        .agg(
            F.sum("count").alias("rows"),
            F.when(is_unique_rule, 1).otherwise(F.max("count")).alias("obeying"),
        )
        .groupBy("rule_no")
        .agg(F.sum("rows").alias("rows_checked"), F.sum("obeying").alias("obeying"))
    )


def suggest_rules(
    df: DataFrame, segments: Sequence[str] = (), min_rows: int = MIN_ROWS
) -> DataFrame:
    """Return rules satisfied by at least 90% of the rows they apply to. Scans the table several times.

    ``segments`` are SQL predicates, such as one per status, defining subsets to mine for stricter rules.
    ``min_rows`` is the minimum support: a rule that applies to fewer rows could hold by chance.
    """
    summaries = _sketch_columns(df, [_ALL_ROWS, *segments], min_rows)
    row_rules = list(_suggest_row_rules(dict(df.dtypes), summaries))
    group_rules = list(_suggest_group_rules(summaries))
    results = [
        create_literal_df(
            df.sparkSession, [], "rule_no int, rows_checked long, obeying long"
        )
    ]
    for offset in range(0, len(row_rules), RULES_PER_SCAN):
        results.append(
            _evaluate_row_rules(df, row_rules[offset : offset + RULES_PER_SCAN], offset)
        )
    if group_rules:
        results.append(_evaluate_group_rules(df, group_rules, len(row_rules)))
    rules_df = create_literal_df(
        df.sparkSession,
        [(rule_no, *rule[:4]) for rule_no, rule in enumerate(row_rules + group_rules)],
        "rule_no int, rule_kind string, column_name string, rule string, applies_to string",
    )
    return (
        rules_df.join(union_all(results), "rule_no")
        .withColumn("violations", F.col("rows_checked") - F.col("obeying"))
        .withColumn("confidence", share("obeying", "rows_checked"))
        .filter(
            (F.col("rows_checked") >= min_rows)
            & (F.col("confidence") >= MIN_CONFIDENCE)
        )
        .drop("rule_no", "obeying")
    )
