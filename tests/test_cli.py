import pytest

from civiclean.catalog import batch_jobs
from civiclean.cli import STREAMS, main
from civiclean.sources.tables import scan_table
from tests.support import assert_matches_spec, write_rows


def test_help_lists_every_job(capsys):
    with pytest.raises(SystemExit):
        main(["--help"])
    help_tokens = capsys.readouterr().out.split()
    assert all(
        name in help_tokens
        for name in [*batch_jobs(), *[stream.__name__ for stream in STREAMS]]
    )


def test_passes_options_to_job_and_saves_result(spark, awkward_source, tmp_path):
    main(
        [
            "review_sample",
            awkward_source,
            "--size",
            "2",
            "--save",
            str(tmp_path / "sample"),
        ]
    )
    assert {
        row.sample_no for row in spark.read.parquet(str(tmp_path / "sample")).collect()
    } == {1, 2}


def test_stream_appends_to_table_published_by_batch_job(
    spark, awkward_source, tmp_path, capsys
):
    output_dir = str(tmp_path / "clean")
    main(["clean_spending", awkward_source, "--output", output_dir, "--show", "1"])
    assert "spend_id" in capsys.readouterr().out
    write_rows(
        tmp_path / "landing" / "new.parquet",
        "infrastructure_spending",
        [{"column1": "new"}],
    )
    main(
        [
            "stream_clean_spending",
            str(tmp_path / "landing"),
            "--output",
            output_dir,
            "--councils",
            output_dir,
        ]
    )
    spending_df = scan_table(spark, output_dir, "clean_spending")
    assert spending_df.filter("spend_id = 'new'").count() == 1
    assert_matches_spec(
        spending_df.filter("spend_id IS DISTINCT FROM 'new'"),
        awkward_source,
        "clean_spending",
    )
