"""Entry points for connection traces and firewall decisions."""

from pyspark.ml.classification import LogisticRegressionModel
from pyspark.sql import DataFrame, SparkSession

from tallymill.functions.fields import (
    SPACE_DELIMITED,
    TAB_DELIMITED,
    TUPLE_FORMAT,
    LineFormat,
)
from tallymill.operators.logistic import prediction_error
from tallymill.operators.ranking import ranking_order
from tallymill.plans.firewall import classifier, decisions, log, policy
from tallymill.sources.datasets import CONN_TRACE, FIREWALL_DECISIONS
from tallymill.sources.files import validate_output_paths, write_json
from tallymill.sources.sinks import write_lines, write_table
from tallymill.sources.workspace import materialize

EXPORT_STYLES = {"tab": TAB_DELIMITED, "space": SPACE_DELIMITED, "tuple": TUPLE_FORMAT}


def _materialize_blocked_log(
    spark: SparkSession, trace_path: str, decisions_path: str, by_suffix: bool
) -> DataFrame:
    trace = CONN_TRACE.read(spark, trace_path)
    entries = log.build_blocked_log(
        trace, FIREWALL_DECISIONS.read(spark, decisions_path), by_suffix
    )
    return materialize(entries, "firewall-log")


def _write_sources(
    source_counts: DataFrame, path: str, line_format: LineFormat
) -> DataFrame:
    ranked = source_counts.orderBy(ranking_order("n_blocked", "src_ip")).select(
        "n_blocked", "src_ip"
    )
    write_lines(ranked, path, line_format)
    return source_counts


def firewall_log(
    spark: SparkSession, trace_path: str, decisions_path: str, log_dir: str
) -> DataFrame:
    """Write blocked connections as five tab-separated fields, using protocol-aware host parsing."""
    validate_output_paths(spark, log_dir)
    entries = _materialize_blocked_log(
        spark, trace_path, decisions_path, by_suffix=False
    )
    write_lines(entries, log_dir)
    return entries


def blocked_sources(
    spark: SparkSession,
    trace_path: str,
    decisions_path: str,
    log_dir: str,
    ranking_dir: str,
) -> DataFrame:
    """Write the firewall log and per-source counts as `n TAB host` lines, in descending order.

    Entries without a timestamp are logged but not counted.
    """
    validate_output_paths(spark, log_dir, ranking_dir)
    entries = firewall_log(spark, trace_path, decisions_path, log_dir)
    return _write_sources(
        log.count_blocked_by_source(entries, timed_only=True),
        ranking_dir,
        TAB_DELIMITED,
    )


def firewall_log_by_id(
    spark: SparkSession, trace_path: str, decisions_path: str, log_dir: str
) -> DataFrame:
    """Write blocked connections in numeric id order, using suffix-only host parsing."""
    validate_output_paths(spark, log_dir)
    entries = _materialize_blocked_log(
        spark, trace_path, decisions_path, by_suffix=True
    )
    write_lines(log.sort_by_conn_id(entries), log_dir, SPACE_DELIMITED)
    return entries


def blocked_sources_by_suffix(
    spark: SparkSession,
    trace_path: str,
    decisions_path: str,
    log_dir: str,
    ranking_dir: str,
) -> DataFrame:
    """Write the id-ordered log and per-source counts as `(n,host)` lines, in descending order."""
    validate_output_paths(spark, log_dir, ranking_dir)
    entries = firewall_log_by_id(spark, trace_path, decisions_path, log_dir)
    return _write_sources(
        log.count_blocked_by_source(entries, timed_only=False),
        ranking_dir,
        TUPLE_FORMAT,
    )


def export_trace_lines(
    spark: SparkSession, trace_path: str, output_dir: str
) -> DataFrame:
    """Write a connection trace as text to the `tab`, `space` and `tuple` subdirectories."""
    validate_output_paths(spark, output_dir)
    trace = CONN_TRACE.read(spark, trace_path)
    for name, line_format in EXPORT_STYLES.items():
        write_lines(trace, f"{output_dir}/{name}", line_format)
    lines = trace.select(
        *(line_format.render(trace.columns) for line_format in EXPORT_STYLES.values())
    )
    return lines.toDF(*(f"{name}_line" for name in EXPORT_STYLES))


def upsert_latest_verdicts(
    spark: SparkSession, batch_paths: list[str], table_dir: str
) -> DataFrame:
    """Upsert batches of decisions into a table of the latest verdict per connection.

    Each batch is identified by its path and applied only once.
    """
    table = decisions.verdict_table(spark, table_dir)
    for batch in table.pending(batch_paths):
        batch_df = FIREWALL_DECISIONS.read(spark, batch.source)
        table.merge(decisions.get_latest_verdicts(batch_df), batch)
    return table.read()


def infer_block_rules(
    spark: SparkSession,
    trace_path: str,
    decisions_path: str,
    table_dir: str,
    *,
    min_connections: int = 10,
    min_percent: int = 80,
) -> DataFrame:
    """Write the most general combinations of protocol, hosts and port with a high block rate."""
    validate_output_paths(spark, table_dir)
    tables = CONN_TRACE.read(spark, trace_path), FIREWALL_DECISIONS.read(
        spark, decisions_path
    )
    return write_table(
        policy.block_rules(*tables, min_connections, min_percent), table_dir
    )


def fit_block_classifier(
    spark: SparkSession,
    trace_path: str,
    decisions_path: str,
    model_dir: str,
    *,
    n_features: int = classifier.N_FEATURES,
) -> DataFrame:
    """Train a classifier to predict blocked connections, and save the model and its test error.

    Protocols, ports, hosts and networks are hashed into `n_features` features.
    """
    validate_output_paths(spark, model_dir)
    trace = CONN_TRACE.read(spark, trace_path)
    folds = classifier.with_folds(trace, FIREWALL_DECISIONS.read(spark, decisions_path))
    folds = materialize(folds, "labeled-connections")
    model = classifier.fit(
        folds.filter(folds.fold == "train"), f"{model_dir}/model", n_features
    )
    scored = classifier.score(folds, model)
    test_error = prediction_error(
        scored.filter(scored.fold == "test"), "blocked", "p_blocked"
    )
    write_json(spark, f"{model_dir}/test_error.json", test_error)
    return scored.select("conn_id", "dst", "protocol", "blocked", "fold", "p_blocked")


def score_connections(
    spark: SparkSession, model_dir: str, trace_path: str, output_dir: str
) -> DataFrame:
    """Score a trace with a saved model and write it with each connection's block probability."""
    validate_output_paths(spark, output_dir)
    model = LogisticRegressionModel.load(f"{model_dir}/model")
    return write_table(
        classifier.score(CONN_TRACE.read(spark, trace_path), model), output_dir
    )
