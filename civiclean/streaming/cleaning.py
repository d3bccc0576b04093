"""Streaming jobs that clean spending returns, council submissions and road records."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from civiclean.functions.flags import BAD_SURVEY, GOOD_SURVEY, INCOMPLETE_SURVEY
from civiclean.plans.cleaning.councils import COUNCIL_KEY, build_clean_councils
from civiclean.plans.cleaning.roads import build_clean_roads
from civiclean.plans.cleaning.spending import build_clean_spending
from civiclean.sources.tables import Namespace
from civiclean.streaming.sinks import start_upsert_sink, start_foreach_batch


def stream_clean_spending(
    returns: DataFrame, councils: DataFrame, output: str, interval: str | None = None
) -> StreamingQuery:
    """Clean spending returns exactly as the batch job does, and append them to ``clean_spending``."""
    table = Namespace(returns.sparkSession, output).table("clean_spending")
    cleaned = build_clean_spending(returns, councils)
    return start_foreach_batch(
        cleaned,
        output,
        "clean_spending",
        lambda df, batch: batch.append(table, df),
        interval,
    )


def stream_best_council(
    submissions: DataFrame, output: str, interval: str | None = None
) -> StreamingQuery:
    """Upsert each council's best submission so far, with its ``deliveries`` count, into ``best_councils``."""
    best_councils = build_clean_councils(submissions, deliveries=F.count("*"))
    return start_upsert_sink(
        best_councils, output, "best_councils", COUNCIL_KEY, interval
    )


def stream_survey_quality(
    records: DataFrame, output: str, interval: str | None = None
) -> StreamingQuery:
    """Count road records by quality flag for each region and month, and upsert the counts into ``survey_quality``."""
    key = ["region_name", "survey_month"]
    labels = {
        "good": GOOD_SURVEY,
        "bad_input": BAD_SURVEY,
        "incomplete": INCOMPLETE_SURVEY,
    }
    label_counts = [
        F.count_if(F.col("survey_quality_flag") == label).alias(name)
        for name, label in labels.items()
    ]
    counts = (
        build_clean_roads(records)
        .withColumn("survey_month", F.trunc("survey_date", "month"))
        .groupBy(*key)
        .agg(F.count("*").alias("surveys"), *label_counts)
    )
    return start_upsert_sink(counts, output, "survey_quality", key, interval)
