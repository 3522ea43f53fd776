"""Job entry points for packet traces."""

from pyspark.ml.clustering import KMeansModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallymill.functions.addresses import TCP
from tallymill.operators.ranking import top_k
from tallymill.plans.traffic import behavior, hosts
from tallymill.sources.datasets import PACKET_TRACE
from tallymill.sources.files import validate_output_paths
from tallymill.sources.sinks import write_ranking, write_table
from tallymill.sources.workspace import materialize, materialize_with_count


def top_fanout(
    spark: SparkSession,
    trace_path: str,
    output_dir: str,
    *,
    protocol: str = TCP,
    k: int = 10
) -> DataFrame:
    """Write the top `k` sources by distinct destinations as `host TAB n` lines, in rank order."""
    validate_output_paths(spark, output_dir)
    fanout = hosts.compute_fanout(PACKET_TRACE.read(spark, trace_path), protocol)
    ranking = materialize(top_k(fanout, k, "n_destinations", "src_ip"), "top-fanout")
    write_ranking(ranking, output_dir)
    return ranking


def sketch_fanout(
    spark: SparkSession, trace_table: str, sketches_dir: str
) -> DataFrame:
    """Save a mergeable HyperLogLog sketch of destinations per capture and source."""
    validate_output_paths(spark, sketches_dir)
    return write_table(
        hosts.fanout_sketches(PACKET_TRACE.read(spark, trace_table)), sketches_dir
    )


def estimate_fanout(
    spark: SparkSession, sketches_dirs: list[str], output_dir: str
) -> DataFrame:
    """Estimate the distinct destination count per source using only saved sketches."""
    validate_output_paths(spark, output_dir)
    sketches = spark.read.schema(hosts.SKETCH_SCHEMA).parquet(*sketches_dirs)
    return write_table(hosts.estimate_fanout(sketches), output_dir)


def fit_host_clusters(
    spark: SparkSession, trace_path: str, model_dir: str, *, k: int = 5
) -> DataFrame:
    """Cluster source hosts by their TCP behavior and save the model.

    No model is saved if the trace has no TCP sources.
    """
    validate_output_paths(spark, model_dir)
    source_metrics = behavior.source_measures(PACKET_TRACE.read(spark, trace_path))
    features, n_sources = materialize_with_count(source_metrics, "source-measures")
    if not n_sources:
        return features.withColumn("cluster_no", F.lit(0))
    model = behavior.fit(features, k)
    model.save(model_dir)
    return behavior.assign(features, model)


def assign_host_clusters(
    spark: SparkSession, model_dir: str, trace_path: str, output_dir: str
) -> DataFrame:
    """Assign the source hosts in a new trace to clusters using a saved model."""
    validate_output_paths(spark, output_dir)
    features = behavior.source_measures(PACKET_TRACE.read(spark, trace_path))
    return write_table(
        behavior.assign(features, KMeansModel.load(model_dir)), output_dir
    )
