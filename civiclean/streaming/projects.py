"""Streaming jobs that consume the project change feed.

Spark disables adaptive query execution, including skew join handling, in stateful streams. These jobs
therefore stage each micro-batch first and run their joins in the caller's session.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from civiclean.functions.flags import PERCENT_RANGE
from civiclean.operators.checks import ACCEPTED
from civiclean.operators.frames import union_all, with_raw_struct
from civiclean.operators.joins import lookup_join, semi_join, orphan_rows
from civiclean.plans.cleaning.councils import COUNCIL_KEY
from civiclean.plans.cleaning.projects import (
    PROJECT_KEY,
    validate_projects,
    staged_projects,
)
from civiclean.plans.incremental.projects import (
    CHANGE_ORDER,
    is_delete,
    merge_project_changes,
    get_or_create_project_table,
    quarantine_null_key_updates,
)
from civiclean.sources.tables import Namespace, Table
from civiclean.streaming.sinks import MicroBatch, start_foreach_batch
from civiclean.workspace import stage_table

UPDATE_KEY = ["update_id"]


def deduplicate_updates(updates: DataFrame) -> DataFrame:
    """Deduplicate a stream by ``update_id``, regardless of how far apart the duplicates arrive.

    Streaming ``dropDuplicates`` does no partial aggregation before its shuffle. A stateless map-side deduplication
    runs first, so that a heavily duplicated update can't overload a single task.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.take(
                np.unique(batch["update_id"].to_numpy(), return_index=True)[1]
            )

    return updates.mapInArrow(deduplicate_batches, updates.schema).dropDuplicates(
        UPDATE_KEY
    )


def stream_validate_updates(
    updates: DataFrame, councils: DataFrame, output: str, interval: str | None = None
) -> StreamingQuery:
    """Deduplicate and validate updates, appending each to ``accepted_updates`` or ``quarantined_updates``.

    Deletes have no values to validate and always pass. Quarantined updates keep their text in the ``raw`` struct.
    """
    spark = updates.sparkSession
    namespace = Namespace(spark, output)
    is_accepted = F.col("verdict") == ACCEPTED

    def validate_batch(batch_df: DataFrame, batch: MicroBatch) -> None:
        with (
            stage_table(batch_df, spark) as incoming,
            stage_table(
                validate_projects(
                    staged_projects(with_raw_struct(incoming)), councils, is_delete()
                )
            ) as validated,
        ):
            batch.append(
                namespace.table("accepted_updates"),
                validated.filter(is_accepted).drop("raw"),
            )
            batch.append(
                namespace.table("quarantined_updates"), validated.filter(~is_accepted)
            )

    return start_foreach_batch(
        deduplicate_updates(updates),
        output,
        "validated_updates",
        validate_batch,
        interval,
    )


def stream_current_projects(
    updates: DataFrame, output: str, interval: str | None = None
) -> StreamingQuery:
    """Merge a stream of project changes into ``current_projects``, using the same rules as ``upsert_projects``.

    Continues from the batch job's table in ``output``, or creates an empty one. Changes that aren't newer than the
    stored row are ignored, so the merge is idempotent for redelivered updates and replayed batches.
    """
    spark = updates.sparkSession
    namespace = Namespace(spark, output)

    def merge_batch(batch_df: DataFrame, _: MicroBatch) -> None:
        with stage_table(batch_df, spark) as incoming:
            staged = staged_projects(incoming)
            quarantine_null_key_updates(namespace, incoming)
            merge_project_changes(
                get_or_create_project_table(namespace, staged.limit(0)), staged
            )

    return start_foreach_batch(
        updates, output, "current_projects", merge_batch, interval
    )


def _lookup_stored_rows(table: Table, df: DataFrame, key: list[str]) -> DataFrame:
    """Return stored rows matching the keys in ``df``, projected to its columns. Empty if the table doesn't exist."""
    return (
        semi_join(table.read().select(*df.columns), df, key)
        if table.exists()
        else df.limit(0)
    )


def _running_peaks(readings: Column) -> Column:
    """Filter an array of timestamped readings to those whose percentage exceeds that of every earlier reading."""

    def is_new_peak(reading: Column) -> Column:
        return ~F.exists(
            readings,
            lambda other: (other.pct_complete >= reading.pct_complete)
            & (other.at < reading.at),
        )

    return F.array_distinct(F.filter(readings, is_new_peak))


def _update_peaks(peaks: Table, readings: DataFrame) -> DataFrame:
    """Return the old and updated running peaks (``highs``) and ``latest`` change time of projects with new readings.

    A project has at most 101 peaks regardless of its reading count, and they determine the maximum before any reading.
    ``amend_from`` is set if a new peak arrived late, since readings already processed may now fall below it.
    """
    batch_state = (
        readings.groupBy("project_id", "pct_complete")
        .agg(
            F.min(F.struct(*CHANGE_ORDER)).alias("at"),
            F.max("changed_at").alias("latest"),
        )
        .groupBy("project_id")
        .agg(
            F.collect_list(F.struct("pct_complete", "at")).alias("highs"),
            F.max("latest").alias("latest"),
        )
    )
    previous_state = _lookup_stored_rows(peaks, batch_state, PROJECT_KEY).toDF(
        "project_id", "old_highs", "old_latest"
    )
    candidate_peaks = F.coalesce(F.concat("old_highs", "highs"), "highs")
    joined = lookup_join(batch_state, previous_state, PROJECT_KEY).withColumn(
        "highs", candidate_peaks
    )
    merged = joined.withColumns(
        {
            "highs": _running_peaks(F.col("highs")),
            "latest": F.greatest("latest", "old_latest"),
        }
    )
    first_new_peak_at = F.array_min(
        F.array_except("highs", "old_highs")["at"]["changed_at"]
    )
    return merged.withColumn(
        "amend_from",
        F.when(first_new_peak_at <= F.col("old_latest"), first_new_peak_at),
    )


def _build_alerts(
    readings: DataFrame, peaks: DataFrame, only_amended: bool = False
) -> DataFrame:
    def get_earlier_peak(peaks_col: str) -> Column:
        return F.array_max(
            F.filter(
                peaks_col, lambda peak: peak.at < F.struct(*CHANGE_ORDER)
            ).pct_complete
        )

    joined = lookup_join(readings, peaks, PROJECT_KEY, "inner").withColumn(
        "earlier_peak", get_earlier_peak("highs")
    )
    if only_amended:
        joined = joined.filter(
            ~F.equal_null("earlier_peak", get_earlier_peak("old_highs"))
        )
    alerts = joined.filter("pct_complete < earlier_peak")
    return alerts.select(
        "update_id", "project_id", "changed_at", "pct_complete", "earlier_peak"
    )


def stream_progress_alerts(
    updates: DataFrame, output: str, interval: str | None = None
) -> StreamingQuery:
    """Upsert into ``progress_alerts`` every update that reports less progress than an earlier one for its project.

    New readings are compared with the running peaks in ``progress_peaks``. Only a late update that sets a new peak
    can affect readings already processed, so ``progress_readings`` is read only then, from that update's event time.
    """
    spark = updates.sparkSession
    namespace = Namespace(spark, output)
    readings, peaks, alerts = map(
        namespace.table, ("progress_readings", "progress_peaks", "progress_alerts")
    )

    def emit_alerts(batch_df: DataFrame, batch: MicroBatch) -> None:
        with (
            stage_table(batch_df.distinct(), spark) as incoming,
            stage_table(_update_peaks(peaks, incoming)) as state,
        ):
            new_alerts = _build_alerts(incoming, state)
            if amend_from := state.agg(F.min("amend_from").cast("string")).first()[0]:
                recent = readings.read().filter(
                    F.col("changed_at") >= F.lit(amend_from).cast("timestamp_ntz")
                )
                amended_alerts = _build_alerts(
                    recent, state.dropna(subset="amend_from"), only_amended=True
                )
                new_alerts = new_alerts.union(amended_alerts).distinct()
            batch.upsert(alerts, new_alerts, UPDATE_KEY)
            batch.append(readings, incoming)
            # Commit the peaks last, so that a restart before this point recomputes the same alerts.
            batch.upsert(
                peaks, state.select("project_id", "highs", "latest"), PROJECT_KEY
            )

    valid_readings = (
        staged_projects(updates.filter(~is_delete()))
        .select("project_id", *CHANGE_ORDER, "pct_complete")
        .filter(
            F.isnotnull("project_id") & F.col("pct_complete").between(*PERCENT_RANGE)
        )
    )
    return start_foreach_batch(
        valid_readings, output, "progress_alerts", emit_alerts, interval
    )


def stream_release_orphans(
    updates: DataFrame,
    submissions: DataFrame,
    councils: DataFrame,
    output: str,
    interval: str | None = None,
) -> StreamingQuery:
    """Track changes with an unknown council in ``orphan_updates``, marked ``held`` until the council is submitted.

    A change is then ``released`` at the later of its own receipt time and the council's first, which is stored in
    ``council_arrivals``. Rows never expire, deletes aren't held, and the ``raw`` struct keeps the original change.
    Redeliveries are idempotent, so the stream needs no state besides the two tables.
    """
    spark = updates.sparkSession
    orphans, arrivals = map(
        Namespace(spark, output).table, ("orphan_updates", "council_arrivals")
    )

    def reconcile_orphans(batch_df: DataFrame, batch: MicroBatch) -> None:
        with (
            stage_table(batch_df, spark) as incoming,
            stage_table(orphan_rows(incoming, councils, COUNCIL_KEY)) as unmatched,
        ):
            affected = unmatched.filter("raw IS NOT NULL")
            new_arrivals = (
                unmatched.filter("raw IS NULL")
                .selectExpr("council_id", "received_at AS arrived_at")
                .dropna()
            )
            if orphans.exists() and not new_arrivals.isEmpty():
                stored_orphans = orphans.read().select(*affected.columns)
                affected = affected.union(
                    semi_join(stored_orphans, new_arrivals, COUNCIL_KEY)
                )
            stored_arrivals = _lookup_stored_rows(
                arrivals,
                unmatched.selectExpr("council_id", "received_at AS arrived_at"),
                COUNCIL_KEY,
            )
            first_arrivals = (
                stored_arrivals.union(new_arrivals)
                .groupBy("council_id")
                .agg(F.min("arrived_at").alias("arrived_at"))
            )
            has_arrived = F.isnotnull("arrived_at")
            updated_orphans = lookup_join(
                affected.distinct(), first_arrivals, COUNCIL_KEY
            ).select(
                *affected.drop("raw").columns,
                F.when(has_arrived, "released").otherwise("held").alias("state"),
                F.when(has_arrived, F.greatest("received_at", "arrived_at")).alias(
                    "released_at"
                ),
                "raw",
            )
            batch.upsert(orphans, updated_orphans, UPDATE_KEY)
            batch.upsert(
                arrivals,
                semi_join(first_arrivals, new_arrivals, COUNCIL_KEY),
                COUNCIL_KEY,
            )

    id_cols = [F.trim(name).alias(name) for name in ("project_id", "council_id")]
    changes = with_raw_struct(updates.filter(~is_delete())).select(
        "update_id", *id_cols, "received_at", "raw"
    )
    events = union_all([changes, submissions.select(id_cols[1], "received_at")])
    return start_foreach_batch(
        events, output, "orphan_updates", reconcile_orphans, interval
    )
