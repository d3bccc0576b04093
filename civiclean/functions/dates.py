"""Mixed-format date parsing and calendar-month arithmetic."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import groupby

from pyspark.sql import Column
from pyspark.sql import functions as F

from civiclean.functions.columns import ColumnOrName, as_column, first_match

MONTH_NAMES = "January February March April May June July August September October November December".split()

# In order of precedence. The sources are British, so 03/04/2021 is 3 April.
_LAYOUTS = {
    "iso": "{year}-{month}-{day}",
    "day_first": "{day}{separator}{month}{same_separator}{year}",
    "month_first": "{month}{separator}{day}{same_separator}{year}",
    "name_first": "{name} {day}, {year}",
    "day_name": "{day} {name} {year}",
}
DATE_STYLES = tuple(_LAYOUTS)

FIRST_YEAR, LAST_YEAR = 1, 9999


def _style_pattern(style: str, index: int) -> str:
    """Build the regex for a date style, with ``index`` appended to each capture group name."""
    month_pattern = "|".join(f"{name}|{name[:3]}" for name in MONTH_NAMES)
    return _LAYOUTS[style].format(
        year=f"(?<year{index}>(?!0000)[0-9]{{4}})",
        month=f"(?<month{index}>0?[1-9]|1[0-2])",
        name=f"(?=(?<month{index}>[A-Za-z]{{3}}))(?i:{month_pattern})",
        day=f"(?<day{index}>[0-9]{{1,2}})",
        separator=f"(?<separator{index}>[-/.])",
        same_separator=rf"\k<separator{index}>",
    )


def _parse_with_styles(
    text: ColumnOrName, styles: Sequence[str], has_month_name: bool
) -> Column:
    """Normalise the text to year-month-day using the first matching style, then parse it.

    The capture groups of the other styles are empty. A regex match is enough to select the style, because a
    date with a valid month but an invalid day is not valid in any other style.
    """
    pattern = rf"\A *+(?:{'|'.join(_style_pattern(style, n) for n, style in enumerate(styles))}) *+\z"
    group_refs = [
        "".join(f"${{{part}{n}}}" for n in range(len(styles)))
        for part in ("year", "month", "day")
    ]
    normalised = F.regexp_replace(text, pattern, "-".join(group_refs))
    date = (
        F.try_to_date(normalised, "yyyy-MMM-d")
        if has_month_name
        else normalised.try_cast("date")
    )
    return F.when(F.rlike(text, F.lit(pattern)), date)


def parse_mixed_date(text: ColumnOrName, styles: Sequence[str] = DATE_STYLES) -> Column:
    """Parse a date using the first style that matches the whole string, ignoring surrounding spaces.

    Returns null if no style matches or the date is invalid.
    """
    groups = groupby(styles, lambda style: "{name}" in _LAYOUTS[style])
    return F.coalesce(
        *[
            _parse_with_styles(text, list(group), has_month_name)
            for has_month_name, group in groups
        ]
    )


def date_style(text: ColumnOrName, styles: Sequence[str] = DATE_STYLES) -> Column:
    """Return the name of the style that ``parse_mixed_date`` uses for the text."""
    return first_match(
        [(F.isnotnull(parse_mixed_date(text, [style])), style) for style in styles]
    )


def _month_index(date: ColumnOrName) -> Column:
    """Return the months since January of year 0, as a long to avoid overflow when adding extreme durations."""
    return F.year(date).cast("long") * 12 + F.month(date) - 1


def month_boundaries_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the signed number of month boundaries crossed. Days are ignored: 31 January to 1 February is 1."""
    return _month_index(end) - _month_index(start)


def derive_end_date(start: ColumnOrName, months: ColumnOrName) -> Column:
    """Add calendar months to ``start``, clamping to the end of the month. Returns null outside years 1 to 9999."""
    months = as_column(months)
    in_range = (_month_index(start) + months).between(
        FIRST_YEAR * 12, LAST_YEAR * 12 + 11
    )
    return F.when(in_range, F.add_months(start, months))
