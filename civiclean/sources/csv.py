"""CSV readers and writers that preserve values exactly.

The dialect is RFC 4180: comma-delimited, with a header, and with quotes inside a quoted value escaped by doubling.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from civiclean.operators.frames import filter_rows
from civiclean.operators.joins import lookup_join
from civiclean.workspace import materialize

LINE_ENDS = {"crlf": "\r\n", "lf": "\n"}
EXTRACT_LINE_END = "crlf"
EXPORT_LINE_END = "lf"
EXPORT_NULL = "NULL"

_FIELD_PATTERN = '(?:"(?:[^"]++|"")*+"|[^",]*+)'


def csv_reader_options(
    line_end: str = EXTRACT_LINE_END, multiline: bool = True
) -> dict[str, str | bool]:
    """Return reader options that parse empty fields as null and preserve whitespace, backslashes and the text NULL.

    The read fails on a header that doesn't match the schema, or on a malformed record.
    """
    options = {
        "header": True,
        "enforceSchema": False,
        "mode": "FAILFAST",
        "escape": '"',
    }
    # An explicit lineSep stops the parser from normalising line breaks inside quoted values.
    return (
        options | {"multiLine": True, "lineSep": LINE_ENDS[line_end]}
        if multiline
        else options
    )


def read_raw_csv(
    spark: SparkSession,
    location: str,
    schema: StructType,
    line_end: str = EXTRACT_LINE_END,
    multiline: bool = True,
) -> DataFrame:
    """Read CSV files with an explicit schema.

    Multiline files aren't splittable, so Spark reads each in a single task; ``read_large_csv`` has no such
    limit. If no value contains a line break, pass ``multiline=False`` to let Spark split the files.
    """
    return (
        spark.read.schema(schema)
        .options(**csv_reader_options(line_end, multiline))
        .csv(location)
    )


def _read_records(spark: SparkSession, location: str) -> DataFrame:
    """Read each CSV record as ``text``, without its trailing line feed, along with an ``is_header`` flag.

    A line break is inside a value if and only if an odd number of quotes precedes it in the file. A first pass counts
    the lines that flip quote parity in each file block, so blocks can be read independently from their starting parity.
    """
    line = F.col("value")
    lines = spark.read.text(location, lineSep="\n").select(
        F.xxhash64("_metadata.file_path").alias("file"),
        F.col("_metadata.file_block_start").alias("block"),
        F.monotonically_increasing_id().alias("position"),
        line.alias("text"),
        (
            (F.octet_length(line) - F.octet_length(F.replace(line, F.lit('"')))) % 2
        ).alias("flips"),
    )
    blocks = lines.groupBy("file", "block").agg(F.sum("flips").alias("flips"))
    prior_flips = F.sum("flips").over(
        Window.partitionBy("file").orderBy("block")
    ) - F.col("flips")
    is_balanced = F.sum("flips").over(Window.partitionBy("file")) % 2 == 0
    validated = F.when(is_balanced, prior_flips).otherwise(
        F.raise_error(f"a file in {location} has an unclosed quote")
    )
    block_start_states = materialize(
        blocks.select("file", "block", validated.alias("carried"))
    )

    block_window = (
        Window.partitionBy("file", "block")
        .orderBy("position")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    annotated = lookup_join(lines, block_start_states, ["file", "block"]).withColumns(
        {
            "before": F.col("carried")
            + F.sum("flips").over(block_window)
            - F.col("flips"),
            "is_header": (F.col("block") == 0)
            & (F.row_number().over(block_window) == 1),
        }
    )
    is_single_line = (F.col("flips") == 0) & (F.col("before") % 2 == 0)
    # A multiline record spans the lines from one quote parity flip to the next.
    sorted_lines = F.sort_array(F.collect_list(F.struct("block", "position", "text")))[
        "text"
    ]
    reassembled = (
        annotated.filter(~is_single_line)
        .groupBy("file", F.shiftright("before", 1))
        .agg(
            F.array_join(sorted_lines, "\n").alias("text"),
            F.bool_or("is_header").alias("is_header"),
        )
    )
    return (
        annotated.filter(is_single_line)
        .select("text", "is_header")
        .union(reassembled.select("text", "is_header"))
    )


def read_large_csv(
    spark: SparkSession,
    location: str,
    schema: StructType,
    line_end: str = EXTRACT_LINE_END,
) -> DataFrame:
    """Read CSV files of any size with one task per block, even if quoted values contain line breaks.

    Returns the same values as ``read_raw_csv``. Fails on a mismatched header, unclosed quote or malformed record.
    """
    text = (
        F.regexp_replace("text", r"\r\z", "")
        if LINE_ENDS[line_end] == "\r\n"
        else F.col("text")
    )
    records = _read_records(spark, location).select(
        text.alias("_record"), F.col("is_header").alias("_is_header")
    )
    parsed = parse_csv_lines(
        records.filter("_is_header OR _record <> ''"), "_record", schema
    )
    header_matches = (
        F.lower(F.concat_ws(",", *schema.names)) == ",".join(schema.names).lower()
    )
    is_valid = F.col("well_formed") & (~F.col("_is_header") | header_matches)
    error_message = F.concat(
        F.lit(f"not a header or record of {schema.names}: "),
        F.left("_record", F.lit(200)),
    )
    is_data_row = F.when(is_valid, ~F.col("_is_header")).otherwise(
        F.raise_error(error_message)
    )
    return filter_rows(parsed, "_kept", *schema.names, is_data_row.alias("_kept")).drop(
        "_kept"
    )


def write_clean_csv(df: DataFrame, location: str) -> None:
    """Write CSV to a new directory with headers and ``NULL`` for nulls, preserving decimal scale and whitespace."""
    df.write.csv(
        location,
        header=True,
        nullValue=EXPORT_NULL,
        dateFormat="yyyy-MM-dd",
        escape='"',
        lineSep=LINE_ENDS[EXPORT_LINE_END],
        ignoreLeadingWhiteSpace=False,
        ignoreTrailingWhiteSpace=False,
    )


def parse_csv_lines(lines: DataFrame, line_col: str, schema: StructType) -> DataFrame:
    """Add a ``well_formed`` flag and the schema's string columns, which are null for a malformed line.

    Spark's CSV parser silently repairs unescaped and unclosed quotes. This parser requires exactly one valid
    field per column, so corrupt records are detected and can be quarantined.
    """
    well_formed = F.col(line_col).rlike(
        rf"\A{_FIELD_PATTERN}(?:,{_FIELD_PATTERN}){{{len(schema) - 1}}}\z"
    )
    fields = F.regexp_extract_all(
        F.concat(line_col, F.lit(",")), F.lit(f"({_FIELD_PATTERN}),"), 1
    )
    parsed_cols = {}
    for position, name in enumerate(schema.names):
        field = F.get("_fields", position)
        unquoted = F.replace(
            F.substring(field, 2, F.length(field) - 2), F.lit('""'), F.lit('"')
        )
        parsed_cols[name] = F.nullif(
            F.when(field.startswith('"'), unquoted).otherwise(field), F.lit("")
        )
    return (
        lines.withColumn("_fields", F.when(well_formed, fields))
        .withColumns({"well_formed": well_formed, **parsed_cols})
        .drop("_fields")
    )
