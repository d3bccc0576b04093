"""Splitting a change feed into monthly batches."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from civiclean.operators.frames import row_digest
from civiclean.sources.tables import Progress, Table


def get_pending_monthly_batches(
    feed_df: DataFrame, table: Table
) -> list[tuple[DataFrame, Progress]]:
    """Return a batch and its progress entry for each new or changed calendar month of ``received_at``.

    The progress entry holds a digest of the month's update ids, so late-arriving files are merged for any month and
    redeliveries are skipped. A changed month is reprocessed in full, so merges must be idempotent.
    """

    def received_on_or_after(start_date: str, month_offset: int = 0) -> Column:
        return F.col("received_at") >= F.add_months(
            F.lit(start_date), month_offset
        ).cast("timestamp_ntz")

    first_day = (
        F.trunc(F.to_date("received_at"), "month").cast("string").alias("first_day")
    )
    digests_df = (
        feed_df.select(first_day, "update_id")
        .distinct()
        .groupBy("first_day")
        .agg(row_digest("update_id"))
    )
    committed_digests = table.current().progress
    return [
        (
            feed_df.filter(
                received_on_or_after(month) & ~received_on_or_after(month, 1)
            ),
            {month: digest},
        )
        for month, digest in sorted(digests_df.collect())
        if committed_digests.get(month) != digest
    ]
