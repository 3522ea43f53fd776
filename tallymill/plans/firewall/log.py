"""Build the log of blocked connections, using protocol-aware or suffix-only host parsing."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallymill.functions.addresses import (
    host_by_last_dot,
    host_by_protocol,
    host_by_suffix,
)
from tallymill.functions.fields import parse_as
from tallymill.operators.aggregates import count_by
from tallymill.operators.joins import join_many_to_many
from tallymill.operators.sorting import total_sort
from tallymill.plans.firewall.decisions import blocks

LOG_COLUMNS = ("time_text", "conn_id", "src_ip", "dst_ip", "verdict")


def select_loggable_rows(trace: DataFrame) -> DataFrame:
    """Drop trace rows with a null `conn_id` and select the columns needed for the log."""
    return trace.dropna(subset="conn_id").select(
        "time_text", "conn_id", "src", "dst", "protocol"
    )


def to_log_entries(joined: DataFrame, by_suffix: bool = False) -> DataFrame:
    """Project trace rows joined with their decisions onto the five log columns."""
    hosts = [
        (
            host_by_suffix(F.col(endpoint))
            if by_suffix
            else host_by_protocol(F.col(endpoint), F.col("protocol"))
        )
        for endpoint in ("src", "dst")
    ]
    return joined.select("time_text", "conn_id", *hosts, "verdict").toDF(*LOG_COLUMNS)


def build_blocked_log(
    trace: DataFrame, decisions: DataFrame, by_suffix: bool = False
) -> DataFrame:
    """Join trace rows to block decisions on `conn_id`, producing one log entry per match.

    Hosts are parsed by protocol, or by numeric suffix alone if `by_suffix` is set.
    """
    return to_log_entries(
        join_many_to_many(select_loggable_rows(trace), blocks(decisions), "conn_id"),
        by_suffix,
    )


def sort_by_conn_id(log: DataFrame) -> DataFrame:
    """Sort the log numerically by `conn_id`, with non-numeric ids last."""
    numeric_id = parse_as(F.col("conn_id"), "decimal(38, 0)")
    with_numeric_id = log.withColumn("number", numeric_id)
    return total_sort(
        with_numeric_id, F.asc_nulls_last("number"), "conn_id", "time_text"
    ).drop("number")


def count_blocked_by_source(log: DataFrame, timed_only: bool) -> DataFrame:
    """Count entries per `src_ip` as `n_blocked`. With `timed_only`, null timestamps count as 0."""
    return log.groupBy("src_ip").agg(
        F.count("time_text" if timed_only else "*").alias("n_blocked")
    )


def compare_host_rules(trace: DataFrame) -> DataFrame:
    """Return the outputs of the three host parsing rules where they disagree, with counts."""
    address = F.col("address")
    addresses = trace.select(
        F.explode(F.array("src", "dst")).alias("address"), "protocol"
    )
    hosts = addresses.filter(address.isNotNull()).select(
        host_by_last_dot(address).alias("by_last_dot"),
        host_by_protocol(address, F.col("protocol")).alias("by_protocol"),
        host_by_suffix(address).alias("by_suffix"),
    )
    last_dot_host, protocol_host, suffix_host = map(F.col, hosts.columns)
    all_match = last_dot_host.eqNullSafe(protocol_host) & protocol_host.eqNullSafe(
        suffix_host
    )
    return count_by(hosts.filter(~all_match), *hosts.columns, name="n_addresses")
