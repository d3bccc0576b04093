"""Remove boilerplate lines that repeat across a site's pages, such as menus, footers and notices.

Lines are flagged by the share of a site's pages they appear on, not by a corpus-wide count. This removes a small site's
footer but keeps a sentence that many sites quote once. Lines are trimmed of whitespace and compared by 64-bit hash.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from civiclean.functions.columns import ColumnOrName, as_column
from civiclean.llm.columns import WORD_PATTERN, let, unwrap_row, wrap_row
from civiclean.operators.joins import lookup_join
from civiclean.workspace import materialize

MAX_SHARE = 0.05
MIN_PAGES = 3


def _line_key(line: Column) -> Column:
    return F.xxhash64(F.btrim(line, F.lit(" \t\v\f\r")))


def _sorted_array_contains(sorted_keys: Column, key: Column) -> Column:
    """Test membership by binary search, to avoid quadratic time on long pages that are all boilerplate."""

    def advance(index: Column, bit: Column) -> Column:
        next_index = index + F.pow(2, bit).cast("int")
        return F.when(F.get(sorted_keys, next_index) <= key, next_index).otherwise(
            index
        )

    bits = F.sequence(F.log2(F.size(sorted_keys)).cast("int"), F.lit(0))
    return F.get(sorted_keys, F.aggregate(bits, F.lit(0), advance)) == key


def find_boilerplate_lines(
    pages: DataFrame,
    site: ColumnOrName,
    max_share: float = MAX_SHARE,
    min_pages: int = MIN_PAGES,
    copies_count_once: bool = False,
) -> DataFrame:
    """Return ``site``, ``line_key``, ``pages`` and ``share`` for each line on over ``max_share`` of a site's pages.

    A line must also be on at least ``min_pages`` pages; otherwise every line of a single-page site would qualify. Each
    line counts once per page, and blank lines are never boilerplate. With ``copies_count_once``, a site's pages with
    identical lines are deduplicated before computing both the line counts and the site total.
    """
    if not 0 < max_share <= 1:
        raise ValueError(f"max_share must be above 0 and at most 1, not {max_share}")
    texts = pages.select(as_column(site).alias("site"), "text")
    line_keys = F.transform(
        F.filter(F.split("text", "\n"), lambda line: line.rlike(WORD_PATTERN)),
        _line_key,
    )
    hashed_pages = texts.select("site", F.array_distinct(line_keys).alias("keys"))
    if copies_count_once:
        hashed_pages = materialize(hashed_pages.distinct())
    repeated_lines = (
        # A plain explode would make Spark recompute the keys to filter out pages that have none.
        hashed_pages.select("site", F.explode_outer("keys").alias("line_key"))
        .filter(F.isnotnull("line_key"))
        .groupBy("site", "line_key")
        .agg(F.count("*").alias("pages"))
        .filter(F.col("pages") >= min_pages)
    )
    with_totals = lookup_join(
        repeated_lines,
        hashed_pages.groupBy("site").count(),
        ["site"],
        "inner",
        nulls_match=True,
    )
    line_shares = with_totals.select(
        "site", "line_key", "pages", (F.col("pages") / F.col("count")).alias("share")
    )
    return line_shares.filter(F.col("share") > max_share)


def drop_boilerplate_lines(
    pages: DataFrame,
    site: ColumnOrName,
    max_share: float = MAX_SHARE,
    min_pages: int = MIN_PAGES,
    copies_count_once: bool = False,
) -> DataFrame:
    """Remove the lines flagged by ``find_boilerplate_lines`` from each ``text`` and count them in ``dropped_lines``.

    Other lines are kept unchanged and in order. All rows are preserved: null text stays null, and text that is all
    boilerplate becomes empty. Each row counts as a page of its site, even if it is a duplicate or has no text, and rows
    with a null site form one site. An existing ``dropped_lines`` column is overwritten.

    Duplicate pages count separately, so a duplicate group that exceeds ``max_share`` of a site loses all its lines.
    Set ``copies_count_once`` if pages are deduplicated downstream, so that an intact copy remains.

    Regardless of site size, its boilerplate list has at most (mean lines per page) / ``max_share`` entries. Texts are
    shuffled only if the combined lists of all sites are too large for Spark to broadcast.
    """
    boilerplate = find_boilerplate_lines(
        pages, site, max_share, min_pages, copies_count_once
    )
    keys_by_site = materialize(
        boilerplate.groupBy("site").agg(F.collect_list("line_key").alias("boilerplate"))
    )
    joined = lookup_join(
        wrap_row(pages, site=site), keys_by_site, ["site"], nulls_match=True
    )

    def remove_lines(keys: Column) -> Column:
        remaining = F.filter(
            "lines",
            lambda line: ~let(
                _line_key(line), lambda key: _sorted_array_contains(keys, key)
            ),
        )
        return F.when(F.size(keys) > 0, remaining).otherwise(F.col("lines"))

    matched_keys = F.sort_array(
        F.array_intersect(F.transform("lines", _line_key), "boilerplate")
    )
    cleaned = joined.withColumn("lines", F.split("row.text", "\n")).withColumn(
        "kept", let(matched_keys, remove_lines)
    )
    num_dropped = F.coalesce(F.array_size("lines") - F.array_size("kept"), F.lit(0))
    return unwrap_row(
        cleaned, text=F.array_join("kept", "\n"), dropped_lines=num_dropped.cast("long")
    )
