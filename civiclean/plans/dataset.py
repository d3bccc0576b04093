"""Read access to the raw and clean tables at a location, used by the reporting jobs."""

from __future__ import annotations

from collections.abc import Callable, Iterable
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from civiclean.plans.cleaning.councils import build_clean_councils
from civiclean.plans.cleaning.deprivation import build_clean_deprivation
from civiclean.plans.cleaning.projects import (
    build_clean_projects,
    flagged_projects,
    staged_projects,
)
from civiclean.plans.cleaning.regions import build_clean_regions
from civiclean.plans.cleaning.roads import build_clean_roads
from civiclean.plans.cleaning.spending import (
    build_clean_spending,
    parse_spending,
    recover_spending_measures,
)
from civiclean.sources.raw import read_raw
from civiclean.sources.schemas import RAW_SCHEMAS
from civiclean.sources.tables import scan_table
from civiclean.workspace import materialize

RAW = "raw"
CLEAN = "clean"


class Dataset:
    """Provides the tables at a location from either the raw or the clean layer, never a mix of both.

    In the ``raw`` layer, clean tables are derived lazily from the raw tables, so Spark can prune unused columns.
    In the ``clean`` layer, the published tables are read directly and raw tables are unavailable.
    """

    def __init__(self, spark: SparkSession, source: str, layer: str = RAW):
        if layer not in (RAW, CLEAN):
            raise ValueError(f"layer must be {RAW} or {CLEAN}, not {layer!r}")
        self._spark = spark
        self._source = source
        self._layer = layer

    def raw(self, table: str) -> DataFrame:
        if self._layer != RAW:
            raise ValueError(
                f"{table} is a raw table, and {self._source} was opened as the {self._layer} layer"
            )
        return read_raw(self._spark, self._source, table)

    def raw_tables(
        self, tables: Iterable[str] = tuple(RAW_SCHEMAS)
    ) -> dict[str, DataFrame]:
        return {table: self.raw(table) for table in tables}

    @cached_property
    def recorded_finances(self) -> DataFrame:
        return parse_spending(self.raw("infrastructure_spending"))

    @cached_property
    def staged_projects(self) -> DataFrame:
        return staged_projects(self.raw("projects_register"))

    @cached_property
    def regions(self) -> DataFrame:
        return self._clean(
            "clean_region", lambda: build_clean_regions(self.raw("raw_region"))
        )

    @cached_property
    def councils(self) -> DataFrame:
        return self._clean(
            "clean_local_authorities",
            lambda: build_clean_councils(self.raw("local_authorities")),
        )

    @cached_property
    def listed_councils(self) -> DataFrame:
        """Councils with a non-null ``council_id``, which other tables can reference."""
        return self.councils.filter("council_id IS NOT NULL")

    @cached_property
    def spending(self) -> DataFrame:
        return self._clean(
            "clean_spending",
            lambda: build_clean_spending(
                self.raw("infrastructure_spending"), self.councils
            ),
        )

    @cached_property
    def finances(self) -> DataFrame:
        """Clean spending without per-capita spend, the only column that requires a join to councils."""
        spending_df = self._clean(
            "clean_spending", lambda: recover_spending_measures(self.recorded_finances)
        )
        return spending_df.drop("spend_per_capita_gbp", "candidate_actual_gbp")

    @cached_property
    def roads(self) -> DataFrame:
        return self._clean(
            "clean_road_conditions",
            lambda: build_clean_roads(self.raw("road_conditions")),
        )

    @cached_property
    def deprivation(self) -> DataFrame:
        return self._clean(
            "clean_deprivation",
            lambda: build_clean_deprivation(self.raw("deprivation_score")),
        )

    @cached_property
    def projects(self) -> DataFrame:
        return self._clean(
            "clean_projects",
            lambda: build_clean_projects(self.staged_projects, self.councils),
        )

    @cached_property
    def flagged_projects(self) -> DataFrame:
        """Clean projects without the foreign-key flag, the only column that requires a join to councils."""
        return self._clean(
            "clean_projects", lambda: flagged_projects(self.staged_projects)
        ).drop("council_fk_flag")

    def clean_tables(self) -> dict[str, DataFrame]:
        """Return all six clean tables by published name. Councils are computed once, as three tables use them."""
        if self._layer == RAW:
            self.councils = materialize(self.councils)
        return {
            "clean_region": self.regions,
            "clean_local_authorities": self.councils,
            "clean_spending": self.spending,
            "clean_road_conditions": self.roads,
            "clean_deprivation": self.deprivation,
            "clean_projects": self.projects,
        }

    def _clean(self, name: str, build_from_raw: Callable[[], DataFrame]) -> DataFrame:
        return (
            build_from_raw()
            if self._layer == RAW
            else scan_table(self._spark, self._source, name)
        )
