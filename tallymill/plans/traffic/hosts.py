"""Per-host statistics for a packet trace."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallymill.functions.addresses import TCP, host_by_last_dot
from tallymill.operators.packets import get_tcp_packets

# HyperLogLog sketches with 2 ** 12 registers use at most 4 kB each, with a standard error of 1.6%.
SKETCH_BITS = 12
SKETCH_SCHEMA = "capture_id bigint, src_ip string, sketch binary"


def compute_fanout(trace: DataFrame, protocol: str = TCP) -> DataFrame:
    """Compute exact `n_destinations` per `src_ip`. Sources without a host form a null group."""
    return (
        trace.filter(F.col("protocol") == protocol)
        .groupBy(host_by_last_dot(F.col("src")).alias("src_ip"))
        .agg(F.count_distinct(host_by_last_dot(F.col("dst"))).alias("n_destinations"))
    )


def fanout_sketches(trace: DataFrame) -> DataFrame:
    """Build a mergeable HyperLogLog `sketch` of TCP destinations per capture and source."""
    sketch = F.hll_sketch_agg("dst_ip", SKETCH_BITS).alias("sketch")
    return get_tcp_packets(trace).groupBy("capture_id", "src_ip").agg(sketch)


def estimate_fanout(sketches: DataFrame) -> DataFrame:
    """Merge any set of `fanout_sketches` and return `est_destinations` per `src_ip`."""
    estimate = F.greatest(F.hll_sketch_estimate(F.hll_union_agg("sketch")), F.lit(1))
    return sketches.groupBy("src_ip").agg(estimate.alias("est_destinations"))


def contacts(trace: DataFrame) -> DataFrame:
    """Aggregate TCP packet and byte counts by source and destination host."""
    totals = [F.count("*").alias("n_packets"), F.sum("n_bytes").alias("n_bytes")]
    return get_tcp_packets(trace).groupBy("src_ip", "dst_ip").agg(*totals)


def build_traffic_profile(trace: DataFrame) -> DataFrame:
    """Count outgoing and incoming TCP packets, bytes and distinct peers for each host."""
    endpoints = F.create_map(
        F.lit("out"), F.col("src_ip"), F.lit("in"), F.col("dst_ip")
    )
    host_traffic = contacts(trace).select(
        F.explode(endpoints).alias("side", "host"), "n_packets", "n_bytes"
    )
    metrics = {
        "packets": F.col("n_packets"),
        "bytes": F.col("n_bytes"),
        "fan": F.lit(1),
    }
    return host_traffic.groupBy("host").agg(
        *(
            F.sum(F.when(F.col("side") == direction, value).otherwise(0)).alias(
                f"{name}_{direction}"
            )
            for direction in ("out", "in")
            for name, value in metrics.items()
        )
    )
