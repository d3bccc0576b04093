"""Helpers for parsing raw string columns into clean, typed columns."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping
from functools import partial

from pyspark.sql import Column
from pyspark.sql.types import DecimalType

from civiclean.functions.columns import ColumnOrName
from civiclean.functions.numbers import to_decimal
from civiclean.functions.text import canonicalize_region, trim_text

ColumnParser = Callable[[ColumnOrName], Column]


def as_decimal(target: DecimalType) -> ColumnParser:
    return partial(to_decimal, target=target)


def parse_columns(
    column_names: Iterable[str], parsers: Mapping[str, ColumnParser]
) -> dict[str, Column]:
    """Apply each column's parser. By default, ``region_name`` is standardised and other columns are trimmed."""
    parsers = {"region_name": canonicalize_region, **parsers}
    return {name: parsers.get(name, trim_text)(name) for name in column_names}
