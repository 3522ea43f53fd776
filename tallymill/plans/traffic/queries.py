"""Traffic queries over a directory of tables. Jobs write output to the shared scratch directory."""

from pyspark.sql import DataFrame, SparkSession

from tallymill.plans.traffic import captures, contact_graph, hosts, jobs, timeline
from tallymill.sources.datasets import PACKET_TRACE
from tallymill.sources.workspace import new_scratch_path


def top_fanout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten source hosts by number of distinct TCP destinations."""
    return jobs.top_fanout(
        spark, PACKET_TRACE.path(data_dir), new_scratch_path(spark, "top-fanout")
    )


def approx_fanout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each source's distinct destination count from stored per-capture sketches."""
    sketch_dir = new_scratch_path(spark, "fanout-sketches")
    return hosts.estimate_fanout(
        jobs.sketch_fanout(spark, PACKET_TRACE.path(data_dir), sketch_dir)
    )


def host_traffic_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return inbound and outbound TCP packet, byte and peer counts for each host."""
    return hosts.build_traffic_profile(PACKET_TRACE.load(spark, data_dir))


def host_behavior_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group source hosts into five clusters by TCP behaviour."""
    model_dir = new_scratch_path(spark, "host-clusters")
    return jobs.fit_host_clusters(spark, PACKET_TRACE.path(data_dir), model_dir)


def tcp_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize TCP packets into bidirectional flows with a one-minute idle timeout."""
    return timeline.sessionize_flows(PACKET_TRACE.load(spark, data_dir))


def port_scans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find hosts that probe at least 20 ports on one target in a one-minute tumbling window."""
    return timeline.detect_port_scans(PACKET_TRACE.load(spark, data_dir))


def traffic_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find minutes in which a host's inbound packet rate exceeds five times its trailing average."""
    return timeline.detect_traffic_spikes(PACKET_TRACE.load(spark, data_dir))


def capture_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count duplicate, missing, malformed and out-of-order lines in each capture file."""
    return captures.quality(PACKET_TRACE.load(spark, data_dir))


def host_triangles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count triangles per host in the contact graph."""
    return contact_graph.count_peer_triangles(PACKET_TRACE.load(spark, data_dir))


def similar_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find source pairs with similar destination sets, a sign of coordinated scanning."""
    return contact_graph.find_similar_source_pairs(PACKET_TRACE.load(spark, data_dir))


def contact_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the earliest time each host is reachable from the source with the highest fan-out."""
    return contact_graph.compute_earliest_exposure(PACKET_TRACE.load(spark, data_dir))
