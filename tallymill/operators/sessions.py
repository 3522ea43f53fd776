"""Sessionize events using an inactivity gap."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallymill.functions.clock import format_micros


def merge_spans(spans: DataFrame, keys: Sequence[str], gap_us: int) -> DataFrame:
    """Merge each key's time spans (`first_us`, `last_us`) that are at most `gap_us` apart.

    All other columns are summed. An event is a zero-length span and a session is also a span, so
    the same call can merge stored sessions with late-arriving events.

    Spans that start in the same time bucket of length `gap_us` always share a session, so they are
    pre-aggregated on the map side. Even for a hot key, the window processes one row per bucket.
    """
    measures = [
        name for name in spans.columns if name not in (*keys, "first_us", "last_us")
    ]
    agg_exprs = [
        F.min("first_us").alias("first_us"),
        F.max("last_us").alias("last_us"),
        *(F.sum(name).alias(name) for name in measures),
    ]
    buckets = spans.groupBy(
        *keys, F.floor(F.col("first_us") / gap_us).alias("slot")
    ).agg(*agg_exprs)

    window = Window.partitionBy(*keys).orderBy("slot")
    prev_end_us = F.max("last_us").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    running_window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return (
        buckets.withColumn("after_silence", F.col("first_us") - prev_end_us > gap_us)
        .withColumn("session", F.count_if("after_silence").over(running_window))
        .groupBy(*keys, "session")
        .agg(*agg_exprs)
        .drop("session")
    )


def with_clock_times(spans: DataFrame) -> DataFrame:
    """Replace `first_us` and `last_us` with formatted times of day, `first_time` and `last_time`."""
    renames = {"first_us": "first_time", "last_us": "last_time"}
    formatted = spans.withColumns(
        {name: format_micros(F.col(name)) for name in renames}
    )
    return formatted.withColumnsRenamed(renames)
