"""Time-based TCP traffic analysis: flow sessionization, port scan and spike detection."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallymill.functions.addresses import extract_port, strip_trailing_colon
from tallymill.functions.clock import MICROS_PER_SECOND, minutes_since_midnight
from tallymill.operators.aggregates import count_by
from tallymill.operators.packets import get_timed_tcp_packets
from tallymill.operators.sessions import merge_spans, with_clock_times


def sessionize_flows(trace_df: DataFrame, idle_seconds: int = 60) -> DataFrame:
    """Sessionize TCP packets into bidirectional flows, with endpoints ordered `end_a <= end_b`.

    A gap longer than `idle_seconds` starts a new flow.
    """
    packets_df = get_timed_tcp_packets(trace_df).withColumns(
        {col_name: strip_trailing_colon(F.col(col_name)) for col_name in ("src", "dst")}
    )
    is_from_a = F.col("src") <= F.col("dst")
    spans_df = packets_df.select(
        F.least("src", "dst").alias("end_a"),
        F.greatest("src", "dst").alias("end_b"),
        F.col("time_us").alias("first_us"),
        F.col("time_us").alias("last_us"),
        F.lit(1).alias("n_packets"),
        F.when(is_from_a, F.col("n_bytes")).otherwise(0).alias("bytes_from_a"),
        F.when(is_from_a, 0).otherwise(F.col("n_bytes")).alias("bytes_from_b"),
    )
    return with_clock_times(
        merge_spans(spans_df, ["end_a", "end_b"], idle_seconds * MICROS_PER_SECOND)
    )


def detect_port_scans(trace_df: DataFrame, min_ports: int = 20) -> DataFrame:
    """Find sources probing at least `min_ports` ports on a host in a one-minute tumbling window."""
    minute = F.substring("time_text", 1, len("HH:MM")).alias("minute_text")
    n_ports = F.count_distinct(extract_port(F.col("dst"))).alias("n_ports")
    return (
        get_timed_tcp_packets(trace_df)
        .groupBy("src_ip", "dst_ip", minute)
        .agg(n_ports, F.count("*").alias("n_packets"))
        .filter(F.col("n_ports") >= min_ports)
    )


def detect_traffic_spikes(
    trace_df: DataFrame,
    spike_factor: int = 5,
    lookback_minutes: int = 30,
    min_packets: int = 20,
) -> DataFrame:
    """Find minutes when a host's inbound rate exceeds `spike_factor` times its trailing average.

    Packets are pre-aggregated by minute, so each host's window partition has at most 1,440 rows.
    """
    minute = minutes_since_midnight(F.col("time_text")).alias("minute_of_day")
    counts_df = count_by(
        get_timed_tcp_packets(trace_df), "dst_ip", minute, name="n_packets"
    )
    host_window = Window.partitionBy("dst_ip").orderBy("minute_of_day")
    lookback_window = host_window.rangeBetween(-lookback_minutes, -1)
    return counts_df.withColumn(
        "n_before", F.zeroifnull(F.sum("n_packets").over(lookback_window))
    ).filter(
        (F.col("minute_of_day") >= lookback_minutes)
        & (F.col("n_packets") >= min_packets)
        & (F.col("n_packets") * lookback_minutes > F.col("n_before") * spike_factor)
    )
