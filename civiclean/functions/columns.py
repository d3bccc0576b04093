"""Expression helpers shared by the other column functions."""

from __future__ import annotations

import operator
from collections.abc import Iterable, Sequence
from functools import reduce
from typing import Any

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def as_column(value: ColumnOrName) -> Column:
    return F.col(value) if isinstance(value, str) else value


def first_match(rules: Sequence[tuple[Column, Any]], default: Any = None) -> Column:
    """Return the value of the first rule whose condition is true. Null conditions are treated as false."""
    case_expr = F.when(*rules[0])
    for condition, value in rules[1:]:
        case_expr = case_expr.when(condition, value)
    return case_expr if default is None else case_expr.otherwise(default)


def all_not_null(*cols: ColumnOrName) -> Column:
    return reduce(operator.and_, map(F.isnotnull, cols))


def sum_columns(cols: Iterable[ColumnOrName]) -> Column:
    """Return the row-wise sum of the columns, or null if any of them is null."""
    return reduce(operator.add, map(as_column, cols))


def true_condition_names(conditions: dict[str, Column]) -> Column:
    """Return the comma-separated names of the true conditions, in order, or an empty string if none is true."""
    return F.concat_ws(
        ",", *[F.when(condition, name) for name, condition in conditions.items()]
    )
