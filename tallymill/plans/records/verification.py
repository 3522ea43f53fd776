"""Verify that output records are sorted and complete."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallymill.functions.binary import xor_bytes
from tallymill.operators.sorting import part_file_order
from tallymill.sources.lines import parse_key_value
from tallymill.sources.workspace import materialize

# An input split is the byte range of a file that one task reads sequentially.
_SPLIT_KEYS = ["bucket", "file_name", "file_block_start"]


class VerificationError(Exception):
    """Raised when output files are not sorted or do not match the input records."""


def _checksum() -> Column:
    record_bytes = F.concat("rec_key", "rec_value").cast("binary")
    return F.bit_xor(xor_bytes(record_bytes)).alias("checksum")


def _raise_on_violations(violations: DataFrame, message: str) -> None:
    violation = violations.first()
    if violation is not None:
        raise VerificationError(f"{message}: {violation.asDict()}")


def _summarize_splits(spark: SparkSession, sorted_dir: str) -> DataFrame:
    bucket = F.regexp_extract("_metadata.file_path", r"/bucket=([0-9]+)/[^/]+\z", 1)
    lines = spark.read.text(sorted_dir, recursiveFileLookup=True).select(
        F.col("value").alias("line"),
        bucket.try_cast("int").alias("bucket"),
        "_metadata.file_name",
        "_metadata.file_block_start",
        F.monotonically_increasing_id().alias("position"),
    )
    previous_key = F.lag("rec_key").over(
        Window.partitionBy(*_SPLIT_KEYS).orderBy("position")
    )
    records = parse_key_value(lines, keep=[*_SPLIT_KEYS, "position"])
    return (
        records.withColumn("descends", F.col("rec_key") < previous_key)
        .groupBy(*_SPLIT_KEYS)
        .agg(
            F.count("*").alias("n_records"),
            F.min("rec_key").alias("first_key"),
            F.max("rec_key").alias("last_key"),
            _checksum(),
            F.count_if("descends").alias("n_descents"),
        )
    )


def build_verified_manifest(bucketed: DataFrame, sorted_dir: str) -> DataFrame:
    """Verify the output and return each bucket's record count, key range and XOR checksum.

    Raises `VerificationError` unless the files are sorted by key and match the `bucketed` input.
    """
    split_stats = materialize(
        _summarize_splits(bucketed.sparkSession, sorted_dir), "sorted-splits"
    )
    split_window = Window.orderBy(
        "bucket", *part_file_order(F.col("file_name")), "file_block_start"
    )
    lagged_stats = split_stats.withColumn(
        "key_before", F.lag("last_key").over(split_window)
    )
    is_unsorted = (F.col("n_descents") > 0) | (F.col("first_key") < F.col("key_before"))
    _raise_on_violations(lagged_stats.filter(is_unsorted), "keys are out of order")

    manifest = split_stats.groupBy("bucket").agg(
        F.sum("n_records").alias("n_records"),
        F.min("first_key").alias("first_key"),
        F.max("last_key").alias("last_key"),
        F.bit_xor("checksum").alias("checksum"),
    )
    actual = manifest.select(
        "bucket", F.struct("n_records", "checksum").alias("written")
    )
    expected = bucketed.groupBy("bucket").agg(
        F.struct(F.count("*").alias("n_records"), _checksum()).alias("expected")
    )
    comparison = actual.join(expected, "bucket", "full")
    is_mismatch = ~F.col("written").eqNullSafe(F.col("expected"))
    _raise_on_violations(
        comparison.filter(is_mismatch), "a bucket differs from the input"
    )
    return manifest
