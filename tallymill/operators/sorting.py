"""Global sorting, range partitioning and global row numbers."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallymill.operators.aggregates import count_by
from tallymill.session import choose_num_partitions
from tallymill.sources.workspace import materialize

# With this many sampled keys, the size of a range has a standard error of 3% of its target.
SAMPLE_KEYS_PER_RANGE = 1_000


def total_sort(df: DataFrame, *sort_keys: str | Column) -> DataFrame:
    """Sort across all partitions, even if the sort keys are heavily skewed.

    A range shuffle sends equal sort keys to one task. Breaking ties by source partition ID spreads
    them across several tasks and is stable across task retries. The partition count is fixed
    because partitions of highly compressible duplicates would otherwise be coalesced into one.
    """
    salted = df.withColumn("_from", F.spark_partition_id())
    partitioned = salted.repartitionByRange(
        choose_num_partitions(df), *sort_keys, "_from"
    ).drop("_from")
    return partitioned.sortWithinPartitions(*sort_keys)


def range_bucket(key: Column, boundaries: Sequence[str]) -> Column:
    """Return the index of the first ascending boundary >= `key`, or `len(boundaries)` if none."""
    if list(boundaries) != sorted(boundaries):
        raise ValueError(f"boundaries must ascend: {list(boundaries)}")
    if not boundaries:
        return F.lit(0)
    bucket = F.when(key <= boundaries[0], 0)
    for index, boundary in enumerate(boundaries[1:], 1):
        bucket = bucket.when(key <= boundary, index)
    return bucket.otherwise(len(boundaries))


def estimate_range_boundaries(df: DataFrame, key: str, n_ranges: int) -> list[str]:
    """Estimate `range_bucket` boundaries that split the rows into ranges of roughly equal size.

    The boundaries are quantiles of a sample whose size does not grow with the input. A small input
    is used in full, so its quantiles are exact.
    """
    fraction = min(1.0, n_ranges * SAMPLE_KEYS_PER_RANGE / max(1, df.count()))
    sample = df.select(key).sample(fraction=fraction, seed=0)
    ranges = sample.withColumn("range", F.ntile(n_ranges).over(Window.orderBy(key)))
    upper_bounds = (
        ranges.filter(F.col("range") < n_ranges)
        .groupBy("range")
        .agg(F.max(key).alias("end"))
    )
    return sorted(row.end for row in upper_bounds.collect())


def part_file_order(file_name: Column) -> list[Column]:
    """Return sort keys that put Spark's part files in row order."""
    partition = F.regexp_extract(file_name, r"part-([0-9]+)-", 1)
    file_in_partition = F.regexp_extract(file_name, r"[-.]c([0-9]+)\.[a-z.]+\z", 1)
    return [
        partition.try_cast("bigint"),
        file_in_partition.try_cast("bigint"),
        file_name,
    ]


def with_row_numbers(sorted_df: DataFrame) -> DataFrame:
    """Number the rows of one sorted Parquet directory from 1, in a leading `place` column.

    A row's number is its index in its file plus the row count of the preceding files, so the only
    window runs over one row per file.
    """
    indexed = sorted_df.select("*", "_metadata.file_name", "_metadata.row_index")
    file_window = Window.orderBy(*part_file_order(F.col("file_name")))
    first_row_number = F.sum("n").over(file_window) - F.col("n") + 1
    file_offsets = count_by(indexed, "file_name").select(
        "file_name", first_row_number.alias("first_place")
    )
    row_number = F.col("first_place") + F.col("row_index")
    joined = indexed.join(materialize(file_offsets, "first-places"), "file_name")
    return joined.select(row_number.alias("place"), *sorted_df.columns)
