"""URL and HTML parsing helpers."""

from __future__ import annotations

import html
import string
from urllib.parse import urljoin

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from civiclean.functions.columns import ColumnOrName
from civiclean.llm.columns import text_or_empty

_URL_PATTERN = r"://([^/?#]*)([^?#]*)([^#]*)"
# Matches a comment, script or style element after its opening "<". If unclosed, it matches to the end of the page.
_HIDDEN_MARKUP_PATTERN = (
    r"!--.*?(?:-->|\z)|script\b.*?(?:</script>|\z)|style\b.*?(?:</style>|\z)"
)
# Tags that don't start a new line.
_INLINE_TAGS = (
    "a|abbr|b|cite|code|em|font|i|img|mark|q|s|small|span|strong|sub|sup|time|u"
)


def ascii_lower(text: ColumnOrName) -> Column:
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def url_host(url: ColumnOrName) -> Column:
    """Extract the ASCII-lowercased host, from the first ``://`` to the next ``/``, ``?`` or ``#``. Empty if absent."""
    return ascii_lower(F.regexp_extract(text_or_empty(url), _URL_PATTERN, 1))


def url_path(url: ColumnOrName) -> Column:
    """Extract the path, between the host and the next ``?`` or ``#``. Empty if absent."""
    return F.regexp_extract(text_or_empty(url), _URL_PATTERN, 2)


def normalize_url(url: ColumnOrName) -> Column:
    """Strip the scheme and fragment, which don't affect which page a URL identifies. Null if there is no host."""
    query = F.regexp_extract(text_or_empty(url), _URL_PATTERN, 3)
    return F.concat(
        F.lit("://"), F.nullif(url_host(url), F.lit("")), url_path(url), query
    )


def html_to_text(markup: ColumnOrName) -> Column:
    """Strip tags, comments, scripts and styles, starting a new line for each block. Entities are not decoded."""
    blocks = F.regexp_replace(
        markup,
        rf"(?is)<(?:{_HIDDEN_MARKUP_PATTERN}|/?(?:{_INLINE_TAGS})\b[^<>]*+>)",
        "",
    )
    return F.btrim(
        F.regexp_replace(blocks, r"<[!/\w][^<>]*+>(?:\s*+<[!/\w][^<>]*+>)*+", "\n"),
        F.lit("\n"),
    )


def _extract_attribute(tag: Column, name: str) -> Column:
    pattern = rf"""(?is)\s{name}\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S+))"""
    return F.trim(
        F.concat(
            *[F.regexp_extract(tag, pattern, group_idx) for group_idx in (1, 2, 3)]
        )
    )


def _resolve_urls(bases: pa.Array, references: pa.Array) -> pa.Array:
    def resolve_url(base: str, reference: str) -> str | None:
        try:
            return urljoin(
                base, html.unescape(reference) if ";" in reference else reference
            )
        except ValueError:
            return None

    return pa.array(
        map(resolve_url, bases.to_pylist(), references.to_pylist()), pa.string()
    )


def extract_alias_links(pages: DataFrame) -> DataFrame:
    """Return ``url`` and ``target`` for each canonical link and meta refresh redirect in the pages' ``html``.

    Relative targets are resolved against the page's ``url``; unparseable targets are null. Tags inside comments
    and scripts are ignored.
    """
    tags = F.regexp_extract_all(
        text_or_empty("html"),
        F.lit(rf"(?is)<(?:{_HIDDEN_MARKUP_PATTERN}|((?:link|meta)\s[^<>]*+)>)"),
        1,
    )
    tag = F.col("tag")
    refresh_url = F.regexp_extract(
        _extract_attribute(tag, "content"),
        r"""(?is)[;,]\s*(?:url\s*=\s*)?['"]?([^'"]*)""",
        1,
    )
    reference = F.when(
        _extract_attribute(tag, "rel").rlike(r"(?i)(^|\s)canonical(\s|$)"),
        _extract_attribute(tag, "href"),
    ).when(F.lower(_extract_attribute(tag, "http-equiv")) == "refresh", refresh_url)
    references = (
        pages.select(text_or_empty("url").alias("url"), F.explode(tags).alias("tag"))
        .select("url", reference.alias("reference"))
        .filter("reference <> ''")
    )
    resolve_udf = F.arrow_udf(_resolve_urls, "string").asNondeterministic()
    return references.select("url", resolve_udf("url", "reference").alias("target"))
