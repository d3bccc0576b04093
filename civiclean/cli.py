"""Command-line interface with one subcommand per job. Job parameters are exposed as options."""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence

from pyspark.sql import SparkSession

from civiclean.catalog import batch_jobs
from civiclean.plans.cleaning.run import COUNCILS
from civiclean.session import STREAM_SETTINGS, build_session
from civiclean.sources.raw import stream_raw
from civiclean.sources.tables import scan_table
from civiclean.streaming import cleaning, projects

# Maps each streaming job to its raw input tables.
STREAMS = {
    cleaning.stream_best_council: ["council_updates"],
    cleaning.stream_clean_spending: ["infrastructure_spending"],
    cleaning.stream_survey_quality: ["road_conditions"],
    projects.stream_current_projects: ["project_updates"],
    projects.stream_progress_alerts: ["project_updates"],
    projects.stream_release_orphans: ["project_updates", "council_updates"],
    projects.stream_validate_updates: ["project_updates"],
}

OPTION_HELP = {
    "output": "the folder for the job's tables; by default a new one under spark.checkpoint.dir",
    "mode": "what to do about existing clean tables: error (the default), overwrite or resume",
    "schema": "also offer the clean tables to SQL, as views in this catalog schema",
    "line_end": "how the lines of the files end: crlf (the default) or lf",
    "tables": "load only these tables, separated by commas",
    "single_line": "the tables whose values never hold a line break, separated by commas",
    "layer": "whether the source holds the raw tables (the default) or the published clean ones: raw or clean",
    "min_rows": "suggest only rules that at least this many rows support",
    "size": "how many rows to draw from each group",
    "seed": "fixes the random choices",
    "as_of": "the day on which the register was extracted, such as 2025-06-30",
    "train_before": "learn from the projects that start before this year",
}


def _run_batch(
    spark: SparkSession, job: Callable, save: str | None, show: int, **parameters
) -> None:
    result_df = job(spark, **parameters)
    if save:
        result_df.write.parquet(save)
    else:
        result_df.show(show, truncate=80)


def _run_stream(
    spark: SparkSession,
    job: Callable,
    files_per_batch: int | None,
    file_format: str,
    **parameters,
) -> None:
    if "councils" in parameters:
        parameters["councils"] = scan_table(spark, parameters["councils"], COUNCILS)
    inputs = [
        stream_raw(spark, parameters.pop(table), table, files_per_batch, file_format)
        for table in STREAMS[job]
    ]
    job(*inputs, **parameters).awaitTermination()


def _parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        "civiclean", description="Clean, check and repair council tables on Spark."
    )
    subparsers = parser.add_subparsers(metavar="JOB", required=True)

    def add_command(job: Callable, runner: Callable) -> argparse.ArgumentParser:
        description = inspect.getdoc(job)
        summary = description.splitlines()[0].replace("%", "%%")
        command = subparsers.add_parser(
            job.__name__, help=summary, description=description
        )
        command.set_defaults(job=job, run=runner)
        return command

    for job in batch_jobs().values():
        command = add_command(job, _run_batch)
        command.add_argument("source", help="the folder with the tables to read")
        for option in list(inspect.signature(job).parameters.values())[2:]:
            command.add_argument(
                f"--{option.name.replace('_', '-')}",
                type=str if option.default is None else type(option.default),
                default=option.default,
                help=OPTION_HELP[option.name],
            )
        command.add_argument(
            "--save",
            help="write the result to this new Parquet folder instead of showing it",
        )
        command.add_argument(
            "--show", type=int, default=20, help="how many rows of the result to show"
        )

    for job, tables in STREAMS.items():
        command = add_command(job, _run_stream)
        for table in tables:
            command.add_argument(
                table, help=f"the folder in which files of {table} arrive"
            )
        command.add_argument(
            "--file-format", choices=["parquet", "csv"], default="parquet"
        )
        command.add_argument(
            "--output",
            required=True,
            help="the folder for the tables and the saved progress",
        )
        command.add_argument(
            "--interval",
            help="keep running, with a batch this often, such as '1 minute'",
        )
        command.add_argument(
            "--files-per-batch",
            type=int,
            help="take a backlog in steps of this many files",
        )
        if "councils" in inspect.signature(job).parameters:
            command.add_argument(
                "--councils",
                required=True,
                help="a clean namespace with the council list",
            )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    options = vars(_parser().parse_args(argv))
    run = options.pop("run")
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("civiclean").setLevel(logging.INFO)
    spark = SparkSession.getActiveSession() or build_session(
        settings=STREAM_SETTINGS if run is _run_stream else None
    )
    try:
        run(spark, **options)
    except (FileExistsError, FileNotFoundError) as exc:
        raise SystemExit(f"civiclean: {exc}") from exc
