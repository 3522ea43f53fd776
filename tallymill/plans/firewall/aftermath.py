"""Retries and traffic after a blocked connection. Both queries use running aggregates instead of
range joins to avoid a join explosion between a busy host pair's block events and its traffic.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallymill.functions.addresses import strip_trailing_colon
from tallymill.functions.clock import MICROS_PER_SECOND, format_micros
from tallymill.operators.joins import join_dimension
from tallymill.operators.packets import get_timed_tcp_packets
from tallymill.operators.running import (
    running_min,
    running_sum,
    with_running_aggregates,
)
from tallymill.plans.firewall.decisions import filter_blocked, with_outcome
from tallymill.sources.workspace import materialize

# Time buckets of 2 ** 24 microseconds (about 17 seconds), or roughly 5,000 buckets per day.
TIME_BLOCK_BITS = 24


def find_successful_retries(trace: DataFrame, decisions: DataFrame) -> DataFrame:
    """For each blocked TCP connection, find when its host was next allowed to the same service."""
    service = strip_trailing_colon(F.col("dst")).alias("service")
    attempts = get_timed_tcp_packets(trace).select(
        "conn_id", "time_text", "src_ip", service, "time_us"
    )
    decided_attempts = with_outcome(attempts, decisions).filter(
        F.col("blocked") | F.col("allowed")
    )
    decided_attempts = materialize(decided_attempts.drop("allowed"), "decided-attempts")

    route_keys = ["src_ip", "service"]
    outcomes_by_time = decided_attempts.groupBy(*route_keys, "time_us").agg(
        F.min(F.when(~F.col("blocked"), F.col("time_us"))).alias("passed_us"),
        F.bool_or("blocked").alias("has_block"),
    )
    time_reversed = outcomes_by_time.withColumn("countdown", -F.col("time_us"))
    next_allowed_agg = {"next_us": running_min("passed_us")}
    with_next_allowed = with_running_aggregates(
        time_reversed, route_keys, "countdown", TIME_BLOCK_BITS, next_allowed_agg
    )
    retry_times = with_next_allowed.filter("has_block").select(
        *route_keys, "time_us", "next_us"
    )
    return join_dimension(
        decided_attempts.filter("blocked"), retry_times, [*route_keys, "time_us"]
    ).select(
        "conn_id",
        "time_text",
        *route_keys,
        format_micros(F.col("next_us")).alias("passed_time"),
        (F.col("next_us") - F.col("time_us")).alias("wait_us"),
    )


def count_traffic_after_block(
    trace: DataFrame,
    decisions: DataFrame,
    packets: DataFrame,
    window_seconds: int = 300,
) -> DataFrame:
    """Count a host pair's TCP packets and bytes in the `window_seconds` after each block event.

    Computed as the pair's running total at the end of the window minus the total at its start.
    """
    host_keys = ["src_ip", "dst_ip"]
    attempts = get_timed_tcp_packets(trace).select(
        "conn_id", "time_text", *host_keys, "time_us"
    )
    block_events = materialize(
        filter_blocked(attempts, decisions).drop("conn_id").distinct(), "blocks"
    )

    def make_boundary(offset_us: int, sign: int) -> Column:
        boundary_us = F.col("time_us") + offset_us + 1
        return F.struct(boundary_us.alias("time_us"), F.lit(sign).alias("sign"))

    window_bounds = F.array(
        make_boundary(0, -1), make_boundary(window_seconds * MICROS_PER_SECOND, 1)
    )
    boundary_events = block_events.select(
        "time_text", *host_keys, F.inline(window_bounds)
    )
    tcp_packets = get_timed_tcp_packets(packets).select(
        *host_keys, "time_us", "n_bytes"
    )
    traffic = (
        join_dimension(
            tcp_packets,
            block_events.select(*host_keys).distinct(),
            host_keys,
            "left_semi",
        )
        .groupBy(*host_keys, "time_us")
        .agg(F.count("*").alias("packets"), F.sum("n_bytes").alias("bytes"))
    )
    events = materialize(traffic, "blocked-traffic").unionByName(
        boundary_events, allowMissingColumns=True
    )
    running_totals = {
        "n_packets": running_sum("packets"),
        "n_bytes": running_sum("bytes"),
    }
    return (
        with_running_aggregates(
            events, host_keys, "time_us", TIME_BLOCK_BITS, running_totals
        )
        .filter(F.isnotnull("sign"))
        .groupBy("time_text", *host_keys)
        .agg(
            *(F.sum(F.col("sign") * F.col(name)).alias(name) for name in running_totals)
        )
    )
