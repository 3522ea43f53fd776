"""Backfills that replay full tables through the streaming jobs in several micro-batches."""

from collections.abc import Callable
from contextlib import AbstractContextManager

from pyspark.sql import DataFrame, SparkSession

from tallymill.session import choose_num_partitions, override_shuffle_partitions
from tallymill.sources.datasets import (
    CITATION_LINES,
    CONN_TRACE,
    CORPUS_LINES,
    FILE_BLOCKS,
    FIREWALL_DECISIONS,
    PACKET_TRACE,
    Dataset,
)
from tallymill.sources.replay import prepare_stream_source
from tallymill.sources.workspace import new_scratch_path
from tallymill.streaming import jobs


def _configure_state_partitions(
    spark: SparkSession, dataset: Dataset, data_dir: str
) -> AbstractContextManager:
    """Set the number of state partitions from the input size, which is known for a backfill."""
    return override_shuffle_partitions(
        spark, choose_num_partitions(dataset.load(spark, data_dir))
    )


def _run_backfill(
    job: Callable[..., DataFrame],
    spark: SparkSession,
    dataset: Dataset,
    data_dir: str,
    *output_dirs: str
) -> DataFrame:
    source_path, files_per_batch = prepare_stream_source(spark, dataset, data_dir)
    state_dir = new_scratch_path(spark, job.__name__)
    with _configure_state_partitions(spark, dataset, data_dir):
        return job(
            spark, source_path, state_dir, *output_dirs, files_per_batch=files_per_batch
        )


def stream_top_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 11 most frequent words in the streamed corpus."""
    output_dir = new_scratch_path(spark, "top-words")
    return _run_backfill(
        jobs.stream_top_words, spark, CORPUS_LINES, data_dir, output_dir
    )


def stream_top_bigrams(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 11 most frequent bigrams in the streamed corpus."""
    output_dir = new_scratch_path(spark, "top-bigrams")
    return _run_backfill(
        jobs.stream_top_bigrams, spark, CORPUS_LINES, data_dir, output_dir
    )


def stream_word_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the final count of each word in the streamed corpus."""
    return _run_backfill(jobs.stream_word_counts, spark, CORPUS_LINES, data_dir)


def stream_heavy_bigrams(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the streamed corpus's heavy-hitter bigrams (0.1% threshold) with estimated counts."""
    return _run_backfill(jobs.stream_heavy_bigrams, spark, CORPUS_LINES, data_dir)


def stream_firewall_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the log of blocked connections by joining the connection and decision streams."""
    trace_dir, n_trace_files = prepare_stream_source(spark, CONN_TRACE, data_dir)
    decisions_dir, n_decision_files = prepare_stream_source(
        spark, FIREWALL_DECISIONS, data_dir
    )
    state_dir = new_scratch_path(spark, "stream_firewall_log")
    with _configure_state_partitions(spark, CONN_TRACE, data_dir):
        return jobs.stream_firewall_log(
            spark,
            trace_dir,
            decisions_dir,
            state_dir,
            files_per_batch=min(n_trace_files, n_decision_files),
        )


def stream_blocked_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 10 most blocked sources after processing all decisions."""
    decisions_dir, files_per_batch = prepare_stream_source(
        spark, FIREWALL_DECISIONS, data_dir
    )
    state_dir = new_scratch_path(spark, "stream_blocked_sources")
    return jobs.stream_blocked_sources(
        spark,
        CONN_TRACE.path(data_dir),
        decisions_dir,
        state_dir,
        files_per_batch=files_per_batch,
    )


def stream_trace_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return counts of ingested and quarantined lines by hour and status."""
    return _run_backfill(jobs.stream_trace_ingest, spark, PACKET_TRACE, data_dir)


def stream_fanout_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sources that contacted at least 20 distinct hosts, with their alert times."""
    return _run_backfill(jobs.stream_fanout_alerts, spark, PACKET_TRACE, data_dir)


def stream_traffic_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return TCP load in five-minute windows that slide by one minute."""
    return _run_backfill(jobs.stream_traffic_windows, spark, PACKET_TRACE, data_dir)


def stream_host_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each source's sessions, using a five-minute inactivity gap."""
    return _run_backfill(jobs.stream_host_sessions, spark, PACKET_TRACE, data_dir)


def stream_triangle_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each patent's triangle count after processing all citations."""
    return _run_backfill(jobs.stream_triangle_counts, spark, CITATION_LINES, data_dir)


def stream_file_checksums(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each file's checksum after processing all blocks."""
    return _run_backfill(jobs.stream_file_checksums, spark, FILE_BLOCKS, data_dir)
