"""Aggregations with map-side combine, so a hot key shuffles only one row per task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

N_SALT_BUCKETS = 512


def count_by(df: DataFrame, *keys: str | Column, name: str = "n") -> DataFrame:
    """Count rows per key. Null keys form their own group."""
    return df.groupBy(*keys).agg(F.count("*").alias(name))


def sum_by(df: DataFrame, *keys: str) -> DataFrame:
    """Sum every non-key column per key. The sum is null if all of a key's values are null."""
    sums = [F.sum(name).alias(name) for name in df.columns if name not in keys]
    return df.groupBy(*keys).agg(*sums)


def latest_by_key(
    updates: DataFrame, keys: Sequence[str], sequence_col: str
) -> DataFrame:
    """Deduplicate a change log, keeping the row with the highest `sequence_col` per key."""
    latest = [
        F.max_by(name, sequence_col).alias(name)
        for name in updates.columns
        if name not in keys
    ]
    return updates.groupBy(*keys).agg(*latest)


def arg_max(label: Column, value: Column) -> Column:
    """Return an aggregate that selects the label of the row with the largest integer value.

    Ties are broken by the smallest label, and null values rank last.
    """
    # Bitwise NOT reverses the order of integers and, unlike negation, cannot overflow.
    sort_key = F.struct(value.isNull(), F.bitwise_not(value), label.alias("label"))
    return F.min(sort_key)["label"]


def lane() -> Column:
    """Return a salt column for two-stage aggregation of large sketches over a few groups.

    Without it, a single task would merge a sketch from every input task.
    """
    return F.pmod(F.spark_partition_id(), F.lit(N_SALT_BUCKETS)).alias("lane")
