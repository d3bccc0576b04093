"""The raw layer: one Parquet file or directory per input table, named ``<table>.parquet``."""

from __future__ import annotations

from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession

from civiclean.files import HadoopDirectory
from civiclean.sources.csv import csv_reader_options
from civiclean.sources.schemas import SCHEMAS


def _path(location: str, table: str) -> str:
    return f"{location}/{table}.parquet"


def read_raw(spark: SparkSession, location: str, table: str) -> DataFrame:
    """Read a raw table or feed with its declared schema.

    Raises ``ValueError`` if the first file is missing a declared column, which would otherwise be read as all null.
    """
    df = spark.read.schema(SCHEMAS[table]).parquet(_path(location, table))
    files = df._jdf.inputFiles()
    if len(files):
        file_cols = {
            name.lower()
            for name in HadoopDirectory(spark, location).parquet_columns(
                unquote(files[0])
            )
        }
        if missing := [name for name in SCHEMAS[table].names if name not in file_cols]:
            raise ValueError(f"{_path(location, table)} lacks the columns {missing}")
    return df


def write_raw(df: DataFrame, location: str, table: str) -> None:
    """Write a table to the raw layer. Raw tables are immutable, so this fails if the table already exists."""
    df.write.parquet(_path(location, table))


def stream_raw(
    spark: SparkSession,
    landing_dir: str,
    table: str,
    files_per_batch: int | None = None,
    file_format: str = "parquet",
) -> DataFrame:
    """Stream Parquet or CSV files from a landing directory, using the table's schema."""
    reader = spark.readStream.format(file_format).schema(SCHEMAS[table])
    if file_format == "csv":
        reader = reader.options(**csv_reader_options())
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    # By default Spark skips a file whose timestamp is a week older than the newest it has seen.
    return reader.option("maxFileAge", "36500d").load(landing_dir)
