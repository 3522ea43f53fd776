"""Graph analysis of hosts that exchange TCP packets."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallymill.functions.clock import format_micros
from tallymill.operators.edges import to_undirected_edges
from tallymill.operators.iteration import search
from tallymill.operators.joins import join_dimension
from tallymill.operators.overlap import jaccard, find_overlapping_sets
from tallymill.operators.packets import get_tcp_packets, get_timed_tcp_packets
from tallymill.operators.ranking import ranking_order
from tallymill.operators.running import running_max, with_running_aggregates
from tallymill.operators.triangles import triangles_per_vertex
from tallymill.sources.workspace import materialize

BEFORE_MIDNIGHT = -1

# Each host's packets are sorted within time blocks of about one minute.
TIME_BLOCK_BITS = 26


def count_peer_triangles(trace: DataFrame) -> DataFrame:
    """Return peer and triangle counts for hosts that belong to at least one triangle."""
    edges = to_undirected_edges(
        get_tcp_packets(trace).select("src_ip", "dst_ip").toDF("src", "dst")
    )
    hosts = triangles_per_vertex(materialize(edges, "peers")).filter(
        F.col("n_triangles") > 0
    )
    return hosts.withColumnsRenamed({"vertex": "host", "degree": "n_peers"})


def find_similar_source_pairs(
    trace: DataFrame, min_percent: int = 70, min_destinations: int = 10
) -> DataFrame:
    """Find source pairs whose destination sets have a Jaccard index of at least `min_percent`%."""

    def min_overlap(size: Column) -> Column:
        return F.ceil(size * min_percent / 100)

    def required_overlap(size_a: Column, size_b: Column) -> Column:
        return F.ceil((size_a + size_b) * min_percent / (100 + min_percent))

    destinations = (
        get_tcp_packets(trace)
        .select("src_ip", "dst_ip")
        .distinct()
        .toDF("set_id", "item")
    )
    pairs = find_overlapping_sets(
        materialize(destinations, "destinations"),
        min_destinations,
        min_overlap,
        required_overlap,
    )
    return pairs.select(
        F.col("a").alias("src_a"),
        F.col("b").alias("src_b"),
        "n_common",
        jaccard().alias("jaccard"),
    )


def compute_earliest_exposure(trace: DataFrame) -> DataFrame:
    """Compute the earliest arrival time at each host reachable from the highest fan-out source.

    Paths are time-respecting: each packet leaves the previous packet's destination strictly later.
    """
    packets = get_timed_tcp_packets(trace).select("src_ip", "dst_ip", "time_us")
    packets = materialize(packets.toDF("host", "target", "start_us"), "packets")
    fanout = packets.groupBy("host").agg(F.count_distinct("target").alias("n"))
    origin = fanout.orderBy(ranking_order("n", "host")).limit(1)
    exposure_times = search(
        origin.select(
            "host", F.lit(BEFORE_MIDNIGHT).cast("bigint").alias("exposed_us")
        ),
        packets.withColumn("end_us", F.col("start_us")),
        F.when(F.col("start_us") > F.col("exposed_us"), F.col("end_us")),
        _build_temporal_shortcuts,
    )
    return exposure_times.filter(F.col("exposed_us") != BEFORE_MIDNIGHT).select(
        "host", format_micros(F.col("exposed_us")).alias("exposed_time")
    )


def _build_temporal_shortcuts(entering: DataFrame, leaving: DataFrame) -> DataFrame:
    """Extend outgoing paths back to each host's senders, using the latest feasible departure."""
    incoming = entering.select("target", "host", "end_us", "start_us")
    incoming = incoming.toDF("host", "sender", "time_us", "sent_us")
    outgoing = leaving.withColumnRenamed("start_us", "time_us")
    outgoing = join_dimension(
        outgoing, incoming.select("host", "sender").distinct(), "host"
    )
    events = incoming.unionByName(outgoing, allowMissingColumns=True)
    running_aggs = {"start_us": running_max("sent_us")}
    paths = with_running_aggregates(
        events, ["host", "sender"], "time_us", TIME_BLOCK_BITS, running_aggs
    )
    paths = paths.select(
        F.col("sender").alias("host"), "target", "start_us", "end_us"
    ).dropna()
    return paths.groupBy("host", "target", "start_us").agg(
        F.min("end_us").alias("end_us")
    )
