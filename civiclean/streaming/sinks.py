"""Sinks that write micro-batches to versioned tables with exactly-once semantics across restarts."""

from __future__ import annotations

import json
from collections.abc import Callable, Sequence
from dataclasses import asdict, dataclass

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from civiclean.files import HadoopDirectory
from civiclean.sources.tables import Namespace, Table


@dataclass(frozen=True)
class MicroBatch:
    """A micro-batch's query ID and batch ID. Both are needed, as batch IDs restart at 0 with a new checkpoint."""

    stream: str
    number: int

    def must_follow(self, table: Table) -> None:
        committed = table.current().progress
        if (
            committed.get("stream", self.stream) != self.stream
            or committed.get("number", -1) > self.number
        ):
            raise RuntimeError(
                f"{table.location} was written by a stream with other progress, so rows could be lost or doubled; "
                "restore that stream's _progress folder or choose a new output"
            )

    def is_in(self, table: Table) -> bool:
        """Return whether this batch is already committed to the table, as a restart may replay the last batch."""
        self.must_follow(table)
        return table.current().progress.get("number") == self.number

    def append(self, table: Table, df: DataFrame) -> None:
        if self.is_in(table):
            table.refresh_name()
        else:
            table.append(df, asdict(self))

    def upsert(self, table: Table, df: DataFrame, key: Sequence[str]) -> None:
        if not self.is_in(table):
            table.upsert(df, key, asdict(self))


def start_foreach_batch(
    df: DataFrame,
    output: str,
    name: str,
    handler: Callable[[DataFrame, MicroBatch], None],
    interval: str | None,
    output_mode: str = "append",
) -> StreamingQuery:
    """Start a query that calls ``handler`` on each micro-batch, resuming from the checkpoint for ``name``.

    With a trigger ``interval`` such as "1 minute" it keeps running; otherwise it processes available data and stops.
    """
    checkpoint_dir = HadoopDirectory(df.sparkSession, f"{output}/_progress/{name}")

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        handler(
            batch_df,
            MicroBatch(
                json.loads(checkpoint_dir.read_text("metadata"))["id"], batch_id
            ),
        )

    writer = df.writeStream.outputMode(output_mode).option(
        "checkpointLocation", checkpoint_dir.location
    )
    writer = (
        writer.trigger(processingTime=interval)
        if interval
        else writer.trigger(availableNow=True)
    )
    return writer.foreachBatch(process_batch).start()


def start_upsert_sink(
    aggregated_df: DataFrame,
    output: str,
    name: str,
    key: Sequence[str],
    interval: str | None,
) -> StreamingQuery:
    """Upsert a streaming aggregation into a table, writing only the groups changed by each micro-batch."""
    table = Namespace(aggregated_df.sparkSession, output).table(name)

    def upsert_batch(batch_df: DataFrame, batch: MicroBatch) -> None:
        # Write replayed batches too: Spark commits the aggregation state only if the batch's rows are computed.
        batch.must_follow(table)
        table.upsert(batch_df, key, asdict(batch))

    return start_foreach_batch(
        aggregated_df, output, name, upsert_batch, interval, "update"
    )
