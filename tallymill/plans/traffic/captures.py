"""Data quality checks for the capture files in a packet trace."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallymill.functions.clock import (
    extract_hour,
    is_time_of_day,
    micros_since_midnight,
)
from tallymill.operators.aggregates import count_by
from tallymill.operators.running import running_max, with_running_aggregates

LINE_BLOCK_BITS = 14


def quality(trace: DataFrame) -> DataFrame:
    """Count duplicate, missing and late lines and malformed timestamps per capture.

    A line is late if an earlier line in the same capture has a later timestamp.
    """
    time_text = F.col("time_text")
    time_us = F.when(is_time_of_day(time_text), micros_since_midnight(time_text)).alias(
        "time_us"
    )
    lines = count_by(trace, "capture_id", "line_no", time_us, name="n_rows")
    running_aggs = {"latest_us": running_max("time_us")}
    lines = with_running_aggregates(
        lines, ["capture_id"], "line_no", LINE_BLOCK_BITS, running_aggs
    )
    delay = F.col("latest_us") - F.col("time_us")
    n_lines = F.count("*")
    return lines.groupBy("capture_id").agg(
        n_lines.alias("n_lines"),
        (F.sum("n_rows") - n_lines).alias("n_copies"),
        (F.max("line_no") - F.min("line_no") - n_lines + 1).alias("n_lost"),
        (n_lines - F.count("time_us")).alias("n_bad_time"),
        F.count_if(delay > 0).alias("n_late"),
        F.greatest(F.max(delay), F.lit(0)).alias("max_late_us"),
    )


def with_status(trace: DataFrame) -> DataFrame:
    """Add `hour_of_day` and `status`, which is `ok` or the line's first validation failure."""
    time_text = F.col("time_text")
    is_incomplete = (
        F.isnull("ip") | F.isnull("src") | F.isnull("dst") | F.isnull("protocol")
    )
    status = (
        F.when(F.isnull("hour_of_day"), "bad_time")
        .when(is_incomplete, "incomplete")
        .when(~F.col("ip").isin("IP", "IP6"), "not_ip")
        .otherwise("ok")
    )
    hour = F.when(is_time_of_day(time_text), extract_hour(time_text))
    return trace.withColumn("hour_of_day", hour).withColumn("status", status)
