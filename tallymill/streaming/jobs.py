"""Entry points that stream input directories in micro-batches of `files_per_batch` files."""

from pyspark.sql import DataFrame, SparkSession

from tallymill.functions.fields import TUPLE_FORMAT
from tallymill.operators.aggregates import count_by
from tallymill.operators.terms import bigrams, words
from tallymill.sources.datasets import (
    CITATION_LINES,
    CONN_TRACE,
    CORPUS_LINES,
    FILE_BLOCKS,
    FIREWALL_DECISIONS,
    PACKET_TRACE,
)
from tallymill.sources.files import validate_output_paths
from tallymill.sources.lines import parse_edges
from tallymill.sources.sinks import write_ranking
from tallymill.streaming import filestore, firewall, graph, text, traffic

FILES_PER_BATCH = 1000


def stream_top_words(
    spark: SparkSession,
    text_dir: str,
    state_dir: str,
    output_dir: str,
    *,
    k: int = 11,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Maintain running word counts and write the top `k` as `(word,n)` lines in rank order."""
    validate_output_paths(spark, output_dir)
    lines = CORPUS_LINES.read_stream(spark, text_dir, files_per_batch)
    ranking = text.TopTerms(spark, state_dir, "word", k).consume(words(lines))
    write_ranking(ranking, output_dir, TUPLE_FORMAT)
    return ranking


def stream_top_bigrams(
    spark: SparkSession,
    text_dir: str,
    state_dir: str,
    output_dir: str,
    *,
    k: int = 11,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Maintain running bigram counts and write the top `k` as `(bigram,n)` lines."""
    validate_output_paths(spark, output_dir)
    lines = CORPUS_LINES.read_stream(spark, text_dir, files_per_batch)
    ranking = text.TopTerms(spark, state_dir, "bigram", k).consume(bigrams(lines))
    write_ranking(ranking, output_dir, TUPLE_FORMAT)
    return ranking


def stream_word_counts(
    spark: SparkSession,
    text_dir: str,
    state_dir: str,
    *,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Maintain a table of running word counts."""
    lines = CORPUS_LINES.read_stream(spark, text_dir, files_per_batch)
    return text.WordTotals(spark, state_dir).consume(lines)


def stream_heavy_bigrams(
    spark: SparkSession,
    text_dir: str,
    state_dir: str,
    *,
    one_in: int = 1000,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Find heavy-hitter bigrams (frequency at least 1/`one_in`) using bounded state."""
    lines = CORPUS_LINES.read_stream(spark, text_dir, files_per_batch)
    return text.HeavyBigrams(spark, state_dir, one_in).consume(lines)


def stream_firewall_log(
    spark: SparkSession,
    trace_dir: str,
    decisions_dir: str,
    state_dir: str,
    *,
    n_salts: int = firewall.FirewallLog.n_salts,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Append blocked connections to a log table, whether they or their decisions arrive first.

    Connections with a hot ID are salted across up to `n_salts` state store partitions.
    """
    trace = CONN_TRACE.read_stream(spark, trace_dir, files_per_batch)
    decisions = FIREWALL_DECISIONS.read_stream(spark, decisions_dir, files_per_batch)
    return firewall.FirewallLog(spark, state_dir, n_salts).consume(trace, decisions)


def stream_blocked_sources(
    spark: SparkSession,
    trace_path: str,
    decisions_dir: str,
    state_dir: str,
    *,
    k: int = 10,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Maintain a ranking of the `k` most blocked sources in a static trace."""
    decisions = FIREWALL_DECISIONS.read_stream(spark, decisions_dir, files_per_batch)
    trace = CONN_TRACE.read(spark, trace_path)
    return firewall.TopBlockedSources(spark, state_dir, k).consume(trace, decisions)


def stream_trace_ingest(
    spark: SparkSession,
    trace_table: str,
    state_dir: str,
    *,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Deduplicate captured lines, store them by hour, and quarantine invalid ones."""
    packets = PACKET_TRACE.read_stream(spark, trace_table, files_per_batch)
    archived = traffic.PacketArchive(spark, state_dir).consume(packets)
    return count_by(archived, "hour_of_day", "status", name="n_lines")


def stream_fanout_alerts(
    spark: SparkSession,
    trace_dir: str,
    state_dir: str,
    *,
    threshold: int = 20,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Maintain a table of sources that have contacted at least `threshold` distinct hosts."""
    packets = PACKET_TRACE.read_stream(spark, trace_dir, files_per_batch)
    return traffic.SweepAlerts(spark, state_dir, threshold).consume(packets)


def stream_traffic_windows(
    spark: SparkSession,
    trace_dir: str,
    state_dir: str,
    *,
    minutes: int = 5,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Maintain a table of TCP load in windows of length `minutes` that slide by one minute."""
    packets = PACKET_TRACE.read_stream(spark, trace_dir, files_per_batch)
    return traffic.SlidingWindowLoad(spark, state_dir, minutes).consume(packets)


def stream_host_sessions(
    spark: SparkSession,
    trace_dir: str,
    state_dir: str,
    *,
    idle_seconds: int = 300,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Maintain a table of sessions per source, using an inactivity gap of `idle_seconds`."""
    packets = PACKET_TRACE.read_stream(spark, trace_dir, files_per_batch)
    return traffic.HostSessions(spark, state_dir, idle_seconds).consume(packets)


def stream_triangle_counts(
    spark: SparkSession,
    edges_dir: str,
    state_dir: str,
    *,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Incrementally maintain a table of triangle counts per vertex."""
    edges = parse_edges(CITATION_LINES.read_stream(spark, edges_dir, files_per_batch))
    return graph.TriangleCounts(spark, state_dir).consume(edges)


def stream_file_checksums(
    spark: SparkSession,
    blocks_table: str,
    state_dir: str,
    *,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Maintain a manifest of running checksums as blocks arrive in any order."""
    blocks = FILE_BLOCKS.read_stream(spark, blocks_table, files_per_batch)
    return filestore.RunningChecksums(spark, state_dir).consume(blocks)
