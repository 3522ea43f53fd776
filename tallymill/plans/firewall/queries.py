"""Firewall queries over a data directory. Jobs write their output to the shared scratch directory."""

from pyspark.sql import DataFrame, SparkSession

from tallymill.plans.firewall import aftermath, decisions, jobs, log, summaries
from tallymill.sources.datasets import CONN_TRACE, FIREWALL_DECISIONS, PACKET_TRACE
from tallymill.sources.replay import split_into_batches
from tallymill.sources.workspace import new_scratch_path


def _get_input_paths(data_dir: str) -> tuple[str, str]:
    return CONN_TRACE.path(data_dir), FIREWALL_DECISIONS.path(data_dir)


def _load_tables(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    return CONN_TRACE.load(spark, data_dir), FIREWALL_DECISIONS.load(spark, data_dir)


def firewall_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return blocked connections, using protocol-aware host parsing."""
    return jobs.firewall_log(
        spark, *_get_input_paths(data_dir), new_scratch_path(spark, "firewall-log")
    )


def blocked_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count blocked connections per source host."""
    output_dir = new_scratch_path(spark, "blocked-sources")
    return jobs.blocked_sources(
        spark, *_get_input_paths(data_dir), f"{output_dir}/log", f"{output_dir}/sources"
    )


def firewall_log_by_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return blocked connections, using suffix-only host parsing."""
    return jobs.firewall_log_by_id(
        spark, *_get_input_paths(data_dir), new_scratch_path(spark, "firewall-log")
    )


def blocked_sources_by_suffix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count blocked connections per source host, using suffix-only host parsing."""
    output_dir = new_scratch_path(spark, "blocked-sources")
    output_paths = f"{output_dir}/log", f"{output_dir}/sources"
    return jobs.blocked_sources_by_suffix(
        spark, *_get_input_paths(data_dir), *output_paths
    )


def export_trace_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export each connection in tab-separated, space-separated and tuple formats."""
    return jobs.export_trace_lines(
        spark, CONN_TRACE.path(data_dir), new_scratch_path(spark, "export")
    )


def address_rule_differences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find mismatches among the three host parsing rules, which make the two firewall logs differ."""
    return log.compare_host_rules(CONN_TRACE.load(spark, data_dir))


def firewall_block_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the block rate and the blocked and undecided connection counts per source."""
    return summaries.compute_block_rates(*_load_tables(spark, data_dir))


def blocked_subnet_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up total and blocked connection counts by /8, /16 and /24 source subnet."""
    return summaries.roll_up_by_subnet(*_load_tables(spark, data_dir))


def top_blocked_ports_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the three most frequently blocked destination ports per hour."""
    return summaries.get_top_ports_by_hour(*_load_tables(spark, data_dir))


def firewall_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find connection IDs that are unmatched, duplicated or have conflicting verdicts."""
    return decisions.reconcile(*_load_tables(spark, data_dir))


def upsert_latest_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the decision log in batches and return the latest verdict per connection."""
    batches = split_into_batches(spark, FIREWALL_DECISIONS, data_dir)
    return jobs.upsert_latest_verdicts(
        spark, batches, new_scratch_path(spark, "verdict-table")
    )


def retries_after_block(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each blocked connection to the next allowed one from its host to the same service."""
    return aftermath.find_successful_retries(*_load_tables(spark, data_dir))


def packets_after_block(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate traffic between two hosts in the five minutes after a blocked connection."""
    return aftermath.count_traffic_after_block(
        *_load_tables(spark, data_dir), PACKET_TRACE.load(spark, data_dir)
    )


def infer_block_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the most general rules with a high block rate from the decision log."""
    return jobs.infer_block_rules(
        spark, *_get_input_paths(data_dir), new_scratch_path(spark, "block-rules")
    )


def block_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a classifier and predict each connection's probability of being blocked."""
    return jobs.fit_block_classifier(
        spark, *_get_input_paths(data_dir), new_scratch_path(spark, "block-model")
    )
