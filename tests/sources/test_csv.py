"""Tests for CSV reading and writing against Python's csv module. The malformed lines are synthetic."""

import csv
from datetime import date
from decimal import Decimal

import pytest

from civiclean.operators.frames import create_literal_df
from civiclean.plans.cleaning.jobs import clean_region
from civiclean.plans.exchange.jobs import load_raw_tables
from civiclean.sources.csv import (
    parse_csv_lines,
    read_large_csv,
    read_raw_csv,
    write_clean_csv,
)
from civiclean.sources.raw import read_raw, stream_raw
from civiclean.sources.schemas import RAW_SCHEMAS, REGION_COLUMNS, text_schema
from civiclean.sources.tables import scan_table
from civiclean.streaming.cleaning import stream_clean_spending
from tests import awkward
from tests.support import assert_same_rows, session_settings

SCHEMA = text_schema(["a", "b"])
TEXTS = [
    " padded ",
    "  ",
    "NULL",
    "a,b",
    '"',
    ' "a" ',
    'a\\"b',
    "\\",
    "#",
    "a\nb",
    "a\r\nb",
    "a\rb",
    "£😀" * 25_000,
]


def write_extract(path, header, rows, encoding="utf-8") -> str:
    path.parent.mkdir(exist_ok=True, parents=True)
    with open(path, "w", newline="", encoding=encoding) as file:
        csv.writer(file).writerows([header, *rows])
    return str(path)


@pytest.mark.parametrize("encoding", ["utf-8", "utf-8-sig"])
def test_read_preserves_values(spark, tmp_path, encoding):
    rows = [(text, text) for text in TEXTS] + [(None, None)]
    assert_same_rows(
        read_raw_csv(
            spark, write_extract(tmp_path / "x.csv", ["A", "b"], rows, encoding), SCHEMA
        ),
        rows,
    )


def test_reads_single_line_records_with_multiline_disabled(spark, tmp_path):
    rows = [(text, None) for text in TEXTS if "\n" not in text and "\r" not in text]
    assert_same_rows(
        read_raw_csv(
            spark,
            write_extract(tmp_path / "x.csv", "ab", rows),
            SCHEMA,
            multiline=False,
        ),
        rows,
    )


@pytest.mark.parametrize(
    ("header", "row"), [("ba", "12"), ("abc", "123"), ("ab", "123")]
)
def test_rejects_header_or_record_not_matching_schema(spark, tmp_path, header, row):
    with pytest.raises(Exception, match="FAILED_READ_FILE"):
        read_raw_csv(
            spark, write_extract(tmp_path / "x.csv", header, [row]), SCHEMA
        ).collect()


@pytest.mark.parametrize("encoding", ["utf-8", "utf-8-sig"])
def test_reads_multiline_file_across_many_partitions(
    spark, tmp_path, as_if_large, encoding
):
    multiline_value = 'looks,"like"\r\n\r\na record\n' * 500
    rows = [
        (first, second) for first in TEXTS[:-1] for second in [*TEXTS[:-1], None]
    ] * 10
    rows[700:700] = [
        (multiline_value, multiline_value),
        (None, None),
        (TEXTS[-1], "\n"),
    ]
    path = write_extract(tmp_path / "x.csv", ["A", "b"], rows, encoding)
    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": "5000"}):
        assert spark.read.text(path).rdd.getNumPartitions() > 20
        assert_same_rows(read_large_csv(spark, path, SCHEMA), rows)


@pytest.mark.parametrize(
    ("text", "reason"),
    [
        ("b,a\n1,2\n", "not a header"),
        ("a,b\n1,2,3\n", "not a header or record"),
        ('a,b\n1,"2\n3,4\n', "unclosed quote"),
    ],
)
def test_rejects_malformed_large_file(spark, tmp_path, text, reason):
    (tmp_path / "x.csv").write_text(text)
    with pytest.raises(Exception, match=reason):
        read_large_csv(spark, str(tmp_path), SCHEMA, "lf").collect()


def test_loaded_tables_match_extracts(spark, tmp_path):
    tables = {
        name: [list(row.values()) for row in awkward.tables(seed=2)[name]]
        for name in RAW_SCHEMAS
    }
    for name, rows in tables.items():
        write_extract(
            tmp_path / "in" / f"{name}.csv", RAW_SCHEMAS[name].names, rows[:10]
        )
        write_extract(
            tmp_path / "in" / name / "more.csv", RAW_SCHEMAS[name].names, rows[10:]
        )
    totals_df = load_raw_tables(spark, str(tmp_path / "in"), str(tmp_path / "raw"))
    expected = []
    for name, rows in tables.items():
        assert_same_rows(
            read_raw(spark, str(tmp_path / "raw"), name),
            [[v or None for v in row] for row in rows],
        )
        for column, values in zip(RAW_SCHEMAS[name].names, zip(*rows)):
            expected.append(
                (
                    name,
                    column,
                    len(rows),
                    sum(not v for v in values),
                    sum(len(v or "") for v in values),
                )
            )
    assert_same_rows(totals_df, expected)


@pytest.mark.parametrize("single_line", [None, "raw_region"])
def test_single_table_can_be_loaded_and_cleaned_but_not_overwritten(
    spark, tmp_path, single_line
):
    source_dir = tmp_path / "in"
    raw_dir = str(tmp_path / "raw")
    write_extract(
        source_dir / "raw_region.csv",
        REGION_COLUMNS,
        [["R1", " North ", "England", "1,200", "30", "2", None]],
    )
    totals_df = load_raw_tables(
        spark, str(source_dir), raw_dir, tables="raw_region", single_line=single_line
    )
    assert totals_df.count() == len(REGION_COLUMNS)
    assert_same_rows(
        clean_region(spark, raw_dir), [("R1", "North", "England", 1200, 30, 2, None)]
    )
    with pytest.raises(Exception, match="PATH_ALREADY_EXISTS"):
        load_raw_tables(spark, str(source_dir), raw_dir, tables="raw_region")


def test_streaming_csv_read_matches_batch_loader(spark, tmp_path):
    schema = RAW_SCHEMAS["infrastructure_spending"]
    landing_dir = tmp_path / "landing"
    rows = [[text, *[None] * (len(schema) - 1)] for text in TEXTS]
    write_extract(landing_dir / "returns.csv", schema.names, rows)
    stream_df = stream_raw(
        spark, str(landing_dir), "infrastructure_spending", file_format="csv"
    )
    councils_df = create_literal_df(spark, [], "council_id string, population_2021 int")
    stream_clean_spending(
        stream_df, councils_df, str(tmp_path / "out")
    ).awaitTermination()
    assert_same_rows(scan_table(spark, str(tmp_path / "out"), "clean_spending"), rows)


def test_export_preserves_text_decimal_scale_and_nulls(spark, tmp_path):
    rows = [(text, Decimal("-12"), date(1, 2, 3)) for text in [*TEXTS, ""]] + [
        (None, None, None)
    ]
    write_clean_csv(
        create_literal_df(spark, rows, "a string, b decimal(18,2), c date"),
        str(tmp_path / "out"),
    )
    exported = []
    for path in (tmp_path / "out").glob("*.csv"):
        with open(path, newline="", encoding="utf-8") as file:
            header, *records = csv.reader(file)
        assert header == ["a", "b", "c"]
        exported += records
    assert_same_rows(
        exported,
        [(text, "-12.00", "0001-02-03") for text in [*TEXTS, ""]] + [("NULL",) * 3],
    )


def test_well_formed_lines_require_one_valid_field_per_column(spark):
    valid_lines = {
        " a ,NULL": (" a ", "NULL"),
        '"a,""b""",""': ('a,"b"', None),
        ",": (None, None),
        "\\,\r": ("\\", "\r"),
    }
    valid_lines['"' + '""x' * 20_000 + '",'] = ('"x' * 20_000, None)
    malformed_lines = ["a", "a,b,c", '"a,b', 'a"b,c', '"a"b,c', ' "a",b', "a;b"]
    lines_df = create_literal_df(
        spark, [(line,) for line in [*valid_lines, *malformed_lines]], "line string"
    )
    expected = [(line, True, *fields) for line, fields in valid_lines.items()] + [
        (line, False, None, None) for line in malformed_lines
    ]
    assert_same_rows(parse_csv_lines(lines_df, "line", SCHEMA), expected)
