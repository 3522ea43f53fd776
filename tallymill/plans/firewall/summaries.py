"""Block counts by host, subnet and port. A connection with multiple decisions is counted once."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallymill.functions.addresses import (
    has_port,
    host_by_protocol,
    is_ipv4,
    extract_port,
)
from tallymill.functions.clock import extract_hour, is_time_of_day
from tallymill.operators.aggregates import count_by
from tallymill.operators.ranking import top_k_per_group
from tallymill.plans.firewall.decisions import filter_blocked, with_outcome


def compute_block_rates(trace: DataFrame, decisions: DataFrame) -> DataFrame:
    """Compute connection counts and block rate per source. The rate excludes undecided connections."""
    src_ip = host_by_protocol(F.col("src"), F.col("protocol")).alias("src_ip")
    source_counts = (
        with_outcome(trace.select("conn_id", src_ip), decisions)
        .groupBy("src_ip")
        .agg(
            F.count("*").alias("n_connections"),
            F.count_if("blocked").alias("n_blocked"),
            F.count_if(F.isnull("blocked")).alias("n_undecided"),
        )
    )
    n_decided = F.col("n_connections") - F.col("n_undecided")
    return source_counts.withColumn("block_rate", F.try_divide("n_blocked", n_decided))


def roll_up_by_subnet(trace: DataFrame, decisions: DataFrame) -> DataFrame:
    """Count connections, blocks and blocked hosts per /8, /16 and /24 IPv4 source subnet."""
    subnets = [
        F.struct(
            F.lit(8 * n_octets).alias("prefix_bits"),
            F.substring_index("src_ip", ".", n_octets).alias("subnet"),
        )
        for n_octets in (1, 2, 3)
    ]
    return (
        compute_block_rates(trace, decisions)
        .filter(is_ipv4(F.col("src_ip")))
        .select(F.inline(F.array(*subnets)), "n_connections", "n_blocked")
        .groupBy("prefix_bits", "subnet")
        .agg(
            F.sum("n_connections").alias("n_connections"),
            F.sum("n_blocked").alias("n_blocked"),
            F.count_if(F.col("n_blocked") > 0).alias("n_blocked_hosts"),
        )
    )


def get_top_ports_by_hour(
    trace: DataFrame, decisions: DataFrame, k: int = 3
) -> DataFrame:
    """Return the `k` destination ports with the most blocked connections in each hour."""
    time, dst = F.col("time_text"), F.col("dst")
    valid_trace = trace.filter(
        has_port(F.col("protocol")) & dst.contains(".") & is_time_of_day(time)
    )
    attempts = valid_trace.select(
        "conn_id",
        extract_hour(time).alias("hour_of_day"),
        extract_port(dst).alias("dst_port"),
    )
    blocked = filter_blocked(attempts, decisions)
    counts = count_by(blocked, "hour_of_day", "dst_port", name="n_blocked")
    return top_k_per_group(counts, ["hour_of_day"], k, "n_blocked", "dst_port")
