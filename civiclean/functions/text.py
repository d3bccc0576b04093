"""Trimming, comparing and standardising text.

"Space" always means U+0020. Tabs and non-breaking spaces are treated as ordinary characters.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from civiclean.functions.columns import ColumnOrName

# Canonical names of the nine English regions, mapped to their aliases.
REGIONS = {
    "East Midlands": [],
    "East of England": ["Eastern England"],
    "London": ["Greater London"],
    "North East": ["NE England"],
    "North West": ["NW England"],
    "South East": ["SE England"],
    "South West": ["SW England"],
    "West Midlands": ["W Midlands"],
    "Yorkshire and The Humber": ["Yorkshire & Humber"],
}

# Canonical project statuses. These have no aliases.
STATUSES = {"Planning": [], "Ongoing": [], "Delayed": [], "Completed": []}

# Legal suffixes to ignore when matching company names.
LEGAL_FORMS = ("ltd", "limited", "plc", "llp")


def trim_text(text: ColumnOrName) -> Column:
    """Trim leading and trailing spaces. This is the default cleaning rule for text."""
    return F.trim(text)


def trim_whitespace(text: ColumnOrName) -> Column:
    """Trim leading and trailing whitespace, including tabs, line breaks and non-breaking spaces."""
    return F.btrim(text, F.lit(" \t\r\n\u00a0"))


def to_bounded_text(text: ColumnOrName, length: int) -> Column:
    """Truncate text to ``length`` characters. Spark's cast to varchar does not truncate."""
    return F.substring(text, 1, length)


def equals_ignore_case(text: ColumnOrName, literal: str) -> Column:
    return F.lower(text) == literal.lower()


def _lookup_case_insensitive(text: Column, replacements: Mapping[str, str]) -> Column:
    entries = [
        F.lit(part) for old, new in replacements.items() for part in (old.lower(), new)
    ]
    return F.try_element_at(F.create_map(*entries), F.lower(text))


def override_values(text: ColumnOrName, overrides: Mapping[str, str]) -> Column:
    """Apply overrides, ignoring case and trailing spaces. Unmatched values pass through untrimmed."""
    return F.coalesce(_lookup_case_insensitive(F.rtrim(text), overrides), text)


def lookup_canonical_label(
    text: ColumnOrName, labels: Mapping[str, Sequence[str]]
) -> Column:
    """Look up the canonical label for the trimmed text by name or alias, ignoring case. Returns null if unmatched."""
    lookup = {
        variant: label
        for label, aliases in labels.items()
        for variant in (label, *aliases)
    }
    return _lookup_case_insensitive(F.trim(text), lookup)


def canonicalize(text: ColumnOrName, labels: Mapping[str, Sequence[str]]) -> Column:
    """Return the canonical label, falling back to the trimmed text."""
    return F.coalesce(lookup_canonical_label(text, labels), F.trim(text))


def canonicalize_region(text: ColumnOrName) -> Column:
    return canonicalize(text, REGIONS)


def canonicalize_status(text: ColumnOrName) -> Column:
    return canonicalize(text, STATUSES)


def fold_spelling(text: ColumnOrName) -> Column:
    """Lowercase the text and collapse repeated spaces, so that case and spacing variants compare equal."""
    return F.lower(F.regexp_replace(text, "  +", " "))


def value_shape(text: ColumnOrName) -> Column:
    """Return a value's format pattern: runs of ASCII letters become ``A`` and runs of digits become ``9``."""
    return F.regexp_replace(F.regexp_replace(text, "[A-Za-z]+", "A"), "[0-9]+", "9")


def words(text: ColumnOrName) -> Column:
    """Tokenise the lowercased text into runs of ASCII letters."""
    return F.regexp_extract_all(F.lower(text), F.lit("[a-z]+"), 0)


def firm_key(name: ColumnOrName) -> Column:
    """Build a lowercase company match key without punctuation or a legal suffix. Returns null if the key is empty."""
    expanded = F.replace(name, F.lit("&"), F.lit(" and "))
    normalised = F.lower(F.trim(F.regexp_replace(expanded, "[^A-Za-z0-9]+", " ")))
    return F.nullif(
        F.regexp_replace(normalised, f"(^| )({'|'.join(LEGAL_FORMS)})$", ""), F.lit("")
    )
