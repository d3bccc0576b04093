"""CSV ingestion and export jobs."""

from __future__ import annotations

from collections.abc import Mapping
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from civiclean.operators.profiling import UnpivotedCells
from civiclean.plans.dataset import RAW, Dataset
from civiclean.session import run_concurrently
from civiclean.sources import csv
from civiclean.sources.raw import read_raw, write_raw
from civiclean.sources.schemas import RAW_SCHEMAS, SPENDING_COLUMNS, text_schema
from civiclean.sources.tables import Namespace
from civiclean.workspace import output_location

LINEAGE_COLUMNS = ("line_id", "file_name", "line_no", "line_text")


def _compute_control_totals(
    tables: Mapping[str, DataFrame], is_null: Column
) -> DataFrame:
    """Compute row, null and character counts per column for source-to-target reconciliation."""
    cells = UnpivotedCells(tables)
    return cells.summarise(
        cells.values,
        row_count=F.count("*"),
        null_count=F.count_if(is_null),
        total_chars=F.sum(F.when(~is_null, F.length("value"))),
    )


def load_raw_tables(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    line_end: str = csv.EXTRACT_LINE_END,
    tables: str | None = None,
    single_line: str | None = None,
) -> DataFrame:
    """Load the CSV extracts into a raw layer unchanged and return control totals per column.

    ``source`` contains a ``<table>.csv`` file or ``<table>`` directory for each of the six tables, or for those
    listed in ``tables``. ``output`` can then be used as the source of any other job. Large files are read in
    parallel. List tables with no embedded line breaks in ``single_line`` to avoid an extra scan and a shuffle.
    """
    raw_location = output_location(spark, output)
    table_names = tables.split(",") if tables else list(RAW_SCHEMAS)

    def load_table(table: str) -> None:
        path_glob = f"{source}/{{{table},{table}.csv}}"
        if table in (single_line or "").split(","):
            raw_df = csv.read_raw_csv(
                spark, path_glob, RAW_SCHEMAS[table], multiline=False
            )
        else:
            raw_df = csv.read_large_csv(spark, path_glob, RAW_SCHEMAS[table], line_end)
        write_raw(raw_df, raw_location, table)

    run_concurrently(spark, [partial(load_table, table) for table in table_names])
    return _compute_control_totals(
        Dataset(spark, raw_location).raw_tables(table_names), F.isnull("value")
    )


def write_clean_csv(
    spark: SparkSession, source: str, output: str | None = None, layer: str = RAW
) -> DataFrame:
    """Export the six clean tables as CSV directories and return control totals computed from the written files."""
    tables = Dataset(spark, source, layer).clean_tables()
    location = output_location(spark, output)

    def export_table(name: str) -> DataFrame:
        path = f"{location}/{name}"
        csv.write_clean_csv(tables[name], path)
        return csv.read_raw_csv(
            spark, path, text_schema(tables[name].columns), csv.EXPORT_LINE_END
        )

    exported_dfs = run_concurrently(
        spark, [partial(export_table, name) for name in tables]
    )
    return _compute_control_totals(
        dict(zip(tables, exported_dfs)), F.equal_null("value", F.lit(csv.EXPORT_NULL))
    )


def parse_spending_lines(lines_df: DataFrame) -> DataFrame:
    """Parse the data lines of spending CSV files into the raw spending columns and a ``well_formed`` flag."""
    records_df = lines_df.withColumn(
        "record", F.regexp_replace("line_text", r"\r\z", "")
    )
    data_lines_df = records_df.filter("line_no <> 1 AND record <> ''")
    return csv.parse_csv_lines(
        data_lines_df, "record", RAW_SCHEMAS["infrastructure_spending"]
    ).drop("record")


def read_raw_csv(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Parse spending CSV lines into a raw table and quarantine malformed lines with their lineage columns.

    Headers and empty lines are skipped. Lines are parsed independently, so a malformed line cannot corrupt the next.
    """
    parsed_df = parse_spending_lines(read_raw(spark, source, "spending_csv_lines"))
    outputs = Namespace(spark, output).write_all(
        delivered_spending=parsed_df.filter("well_formed").select(
            "line_id", *SPENDING_COLUMNS
        ),
        malformed_lines=parsed_df.filter("NOT well_formed").select(*LINEAGE_COLUMNS),
    )
    valid_df = outputs["delivered_spending"].select(
        "line_id", F.lit(True).alias("well_formed"), *SPENDING_COLUMNS
    )
    malformed_df = outputs["malformed_lines"].select(
        "line_id", F.lit(False).alias("well_formed")
    )
    return valid_df.unionByName(malformed_df, allowMissingColumns=True)
