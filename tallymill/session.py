"""SparkSession setup, recommended configuration and DataFrame size estimation."""

from collections.abc import Iterator, Mapping
from contextlib import AbstractContextManager, contextmanager

from pyspark.sql import DataFrame, SparkSession

# These settings affect performance and skew handling only, never results.
RECOMMENDED_SETTINGS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Above 2,000 partitions Spark reports average shuffle block sizes, which would hide skew.
    "spark.shuffle.accurateBlockSkewedFactor": "5",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Recording the Python call site of every column expression slows iterative jobs down.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
}

# Target on-disk bytes per core, and per partition once all cores are in use.
BYTES_PER_CORE = 128 << 10
BYTES_PER_PARTITION = 2 << 20


def build_session(
    app_name: str = "tallymill", extra_conf: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession. The master is set by the launcher or `extra_conf`."""
    conf = {**RECOMMENDED_SETTINGS, **(extra_conf or {})}
    return SparkSession.builder.appName(app_name).config(map=conf).getOrCreate()


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def estimate_size_bytes(df: DataFrame) -> int:
    """Return the optimizer's size estimate, which is based on file sizes for a stored table."""
    return df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()


def count_files(df: DataFrame) -> int:
    """Count a DataFrame's input files without fetching their names from the JVM."""
    return len(df._jdf.inputFiles())


def fits_broadcast(df: DataFrame) -> bool:
    """Return whether a DataFrame's estimated size is within the auto-broadcast join threshold."""
    return (
        estimate_size_bytes(df) <= df.sparkSession._jconf.autoBroadcastJoinThreshold()
    )


def choose_num_partitions(df: DataFrame) -> int:
    """Choose a partition count from the estimated size, capped at the shuffle partition count.

    Use this for shuffles that adaptive query execution is not allowed to coalesce.
    """
    spark = df.sparkSession
    size_bytes = estimate_size_bytes(df)
    n_cores = min(spark.sparkContext.defaultParallelism, size_bytes // BYTES_PER_CORE)
    return min(
        get_shuffle_partitions(spark),
        max(2, n_cores, size_bytes // BYTES_PER_PARTITION),
    )


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, str]) -> Iterator[None]:
    """Override SQL settings within a `with` block and restore the previous values on exit."""
    previous = {key: spark.conf.get(key, None) for key in values}
    try:
        for key, value in values.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in previous.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def override_shuffle_partitions(
    spark: SparkSession, n_partitions: int
) -> AbstractContextManager:
    """Override the number of shuffle partitions within a `with` block."""
    return settings(spark, {"spark.sql.shuffle.partitions": str(n_partitions)})
