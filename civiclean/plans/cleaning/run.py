"""Orchestration of a cleaning run: its outputs, write order and resume behaviour."""

from __future__ import annotations

import json
from collections.abc import Mapping, Sequence
from functools import cache, partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from civiclean.files import CommitLog
from civiclean.operators.duplicates import find_duplicate_keys
from civiclean.operators.frames import content_digest
from civiclean.plans.cleaning.councils import (
    build_clean_councils,
    find_padded_names,
    rank_council_duplicates,
)
from civiclean.plans.cleaning.deprivation import build_clean_deprivation
from civiclean.plans.cleaning.projects import (
    build_clean_projects,
    run_project_checks,
    staged_projects,
)
from civiclean.plans.cleaning.regions import build_clean_regions
from civiclean.plans.cleaning.roads import build_clean_roads
from civiclean.plans.cleaning.spending import build_clean_spending
from civiclean.session import run_concurrently
from civiclean.sources.raw import read_raw
from civiclean.sources.schemas import RAW_KEYS
from civiclean.sources.tables import Namespace, Table
from civiclean.workspace import stage_table

WRITE_MODES = ("error", "overwrite", "resume")

COUNCILS = "clean_local_authorities"

# Maps each clean table to the check results written with it.
CLEAN_TABLES = {
    "clean_region": (),
    COUNCILS: ("rank_duplicates", "check_whitespace"),
    "clean_spending": ("duplicate_keys_infrastructure_spending",),
    "clean_road_conditions": ("duplicate_keys_road_conditions",),
    "clean_deprivation": ("duplicate_keys_deprivation_score",),
    "clean_projects": (
        "duplicate_keys_projects_register",
        "check_date_order",
        "flag_duration_gap",
        "check_forbidden_in_status",
        "check_progress_in_status",
        "check_out_of_range",
        "check_required_in_status",
        "orphan_rows",
    ),
}
CHECKS = tuple(check for checks in CLEAN_TABLES.values() for check in checks)

# Maps each clean table to its name in a catalog schema.
SQL_NAMES = {
    "clean_region": "region",
    COUNCILS: "local_authorities",
    "clean_spending": "infrastructure_spending",
    "clean_road_conditions": "road_conditions",
    "clean_deprivation": "deprivation_score",
    "clean_projects": "projects_register",
}

_COUNCIL_DEPENDENT_TABLES = {"clean_spending", "clean_projects"}


def find_raw_duplicate_keys(raw_df: DataFrame, table: str) -> DataFrame:
    """Find duplicate keys in a raw table, ignoring leading and trailing spaces."""
    return find_duplicate_keys(
        raw_df.select(F.trim(RAW_KEYS[table]).alias("key_value")), ["key_value"]
    )


class CleaningRun:
    """Writes clean tables to a namespace and their check results to its ``checks`` directory.

    ``mode`` controls how existing clean tables are handled: ``error`` fails before writing, ``overwrite``
    replaces them, and ``resume`` skips outputs that the previous run completed. When spending or projects are
    cleaned on their own, a councils table that does not match the current extract is rebuilt first, in any mode.
    """

    def __init__(
        self, raw_location: str, clean_namespace: Namespace, mode: str = "error"
    ):
        if mode not in WRITE_MODES:
            raise ValueError(f"mode must be one of {WRITE_MODES}, not {mode!r}")
        self.written: set[str] = set()
        self._spark = clean_namespace.spark
        self._clean = clean_namespace
        self._mode = mode
        self._raw = cache(partial(read_raw, clean_namespace.spark, raw_location))
        self._outdated: dict[str, int] = {}

    def result(self, name: str) -> Table:
        """Return the output ``Table`` for a clean table or check."""
        return self._clean.table(name if name in CLEAN_TABLES else f"checks/{name}")

    def publish(
        self, tables: Sequence[str] = tuple(CLEAN_TABLES), schema: str | None = None
    ) -> None:
        """Write the tables and their checks, councils first if required, and register them in ``schema`` if given."""
        self._begin(
            set(tables), [check for table in tables for check in CLEAN_TABLES[table]]
        )
        targets = (
            {*tables, COUNCILS}
            if _COUNCIL_DEPENDENT_TABLES.intersection(tables)
            else set(tables)
        )
        if COUNCILS not in tables and any(
            map(self._pending, _COUNCIL_DEPENDENT_TABLES.intersection(tables))
        ):
            self._outdate_changed_councils()
        dimension_steps = {
            "clean_region": self._regions,
            COUNCILS: partial(self._councils, with_checks=COUNCILS in tables),
        }
        fact_steps = {
            "clean_spending": self._spending,
            "clean_road_conditions": self._roads,
            "clean_deprivation": self._deprivation,
            "clean_projects": self._projects,
        }
        for steps in (dimension_steps, fact_steps):
            run_concurrently(
                self._spark, [step for table, step in steps.items() if table in targets]
            )
        if schema:
            for table in targets:
                self.result(table).publish_as(schema, SQL_NAMES[table])

    def _outdate_changed_councils(self) -> None:
        published = self.result(COUNCILS)
        if published.exists():
            if content_digest(published.read()) != content_digest(
                build_clean_councils(self._raw("local_authorities"))
            ):
                self._outdated[COUNCILS] = published.version()

    def _begin(self, tables: set[str], checks: Sequence[str]) -> None:
        """Mark the versions this run will replace as outdated, so that a resumed run does not skip them."""
        self._clean.create()
        commit_log = CommitLog(self._spark, f"{self._clean.location}/_outdated")
        last_commit = commit_log.last_number()
        self._outdated = json.loads(commit_log.read(last_commit)) if last_commit else {}
        if self._mode == "resume":
            return
        existing_versions = {
            name: version
            for name in (*tables, *checks)
            if (version := self.result(name).version())
        }
        if self._mode == "error" and (
            existing_tables := sorted(tables.intersection(existing_versions))
        ):
            raise FileExistsError(
                f"{self._clean.location} already holds {existing_tables}; overwrite or resume"
            )
        if existing_versions:
            self._outdated |= existing_versions
            commit_log.add(last_commit + 1, json.dumps(self._outdated))

    def _pending(self, name: str) -> bool:
        return self.result(name).version() <= self._outdated.get(name, 0)

    def _deliver(self, results: Mapping[str, DataFrame]) -> None:
        pending = {name: df for name, df in results.items() if self._pending(name)}
        run_concurrently(
            self._spark,
            [partial(self.result(name).write, pending[name]) for name in pending],
        )
        self.written.update(pending)

    def _key_check(self, table: str) -> dict[str, DataFrame]:
        return {
            f"duplicate_keys_{table}": find_raw_duplicate_keys(self._raw(table), table)
        }

    def _regions(self) -> None:
        self._deliver({"clean_region": build_clean_regions(self._raw("raw_region"))})

    def _councils(self, with_checks: bool) -> None:
        df = self._raw("local_authorities")
        if with_checks and any(map(self._pending, CLEAN_TABLES[COUNCILS])):
            self._deliver(
                {
                    "rank_duplicates": rank_council_duplicates(df),
                    "check_whitespace": find_padded_names(df),
                }
            )
        self._deliver({COUNCILS: build_clean_councils(df)})

    def _spending(self) -> None:
        clean_df = build_clean_spending(
            self._raw("infrastructure_spending"), self.result(COUNCILS).read()
        )
        self._deliver(
            {**self._key_check("infrastructure_spending"), "clean_spending": clean_df}
        )

    def _roads(self) -> None:
        clean_df = build_clean_roads(self._raw("road_conditions"))
        self._deliver(
            {**self._key_check("road_conditions"), "clean_road_conditions": clean_df}
        )

    def _deprivation(self) -> None:
        clean_df = build_clean_deprivation(self._raw("deprivation_score"))
        self._deliver(
            {**self._key_check("deprivation_score"), "clean_deprivation": clean_df}
        )

    def _projects(self) -> None:
        if not any(
            map(self._pending, ["clean_projects", *CLEAN_TABLES["clean_projects"]])
        ):
            return
        councils = self.result(COUNCILS).read()
        with stage_table(staged_projects(self._raw("projects_register"))) as staged_df:
            self._deliver(
                {
                    "clean_projects": build_clean_projects(staged_df, councils),
                    **self._key_check("projects_register"),
                    **run_project_checks(staged_df, councils),
                }
            )
