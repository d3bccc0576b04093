"""Column expressions and row helpers shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from civiclean.functions.columns import ColumnOrName, as_column
from civiclean.operators.frames import project_columns

# Words are delimited by ASCII whitespace.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def text_or_empty(text: ColumnOrName) -> Column:
    """Replace nulls with empty strings and invalid UTF-8 bytes with the Unicode replacement character."""
    return F.make_valid_utf8(F.coalesce(as_column(text).cast("string"), F.lit("")))


def word_count(text: ColumnOrName) -> Column:
    return F.regexp_count(text_or_empty(text), F.lit(WORD_PATTERN)).cast("long")


def uniform(*cols: ColumnOrName, seed: int = 0) -> Column:
    """Hash the columns to a pseudorandom number in [0, 1) that is deterministic across task retries."""
    return F.shiftrightunsigned(F.xxhash64(F.lit(seed), *cols), 11) / float(1 << 53)


def assign_fold(row_id: ColumnOrName, num_folds: int) -> Column:
    """Assign an evaluation fold using the CRC-32 of the row ID as a string, modulo ``num_folds``."""
    return F.crc32(as_column(row_id).cast("string").cast("binary")) % num_folds


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once. Inside a lambda, Spark would re-evaluate it per element."""
    return F.transform(F.array(value), lambda x: body(x))[0]


def wrap_row(df: DataFrame, /, **working_cols: ColumnOrName) -> DataFrame:
    """Nest all input columns in a ``row`` struct to avoid name collisions, and add the working columns."""
    return project_columns(df, {"row": F.struct("*"), **working_cols})


def unwrap_row(df: DataFrame, /, **results: ColumnOrName) -> DataFrame:
    """Restore the columns nested by ``wrap_row`` and append the results, replacing columns with the same name."""
    original_cols = {
        name.lower(): F.col("row")[name].alias(name)
        for name in df.schema["row"].dataType.names
    }
    result_cols = {
        name.lower(): as_column(value).alias(name) for name, value in results.items()
    }
    return df.select(*(original_cols | result_cols).values())
