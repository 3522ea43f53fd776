"""Validate records (`rec_key`, `rec_value`) and sort them into key ranges."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallymill.operators.sorting import range_bucket, total_sort
from tallymill.sources.lines import parse_key_value
from tallymill.sources.merged_table import MergedTable
from tallymill.sources.sinks import write_lines

# Field lengths of a valid record, in code points.
KEY_LENGTH = 15
VALUE_LENGTH = 40

# Inclusive upper bounds of the first nine of ten fixed ranges. The space in "D " is intentional.
FIXED_BOUNDARIES = ("A", "B", "C", "D ", "E", "F", "G", "H", "I")


def _length_checks() -> tuple[Column, Column]:
    return F.length("rec_key") == KEY_LENGTH, F.length("rec_value") == VALUE_LENGTH


def filter_sortable_records(
    records: DataFrame, strict: bool = False, drop_range: Sequence[str] = ()
) -> DataFrame:
    """Keep records whose key or value has a valid length. `strict` requires both to be valid.

    `drop_range` takes two keys and excludes the key range `(lower, upper]`.
    """
    if drop_range:
        lower, upper = drop_range
        records = records.filter(
            (F.col("rec_key") <= lower) | (F.col("rec_key") > upper)
        )
    key_valid, value_valid = _length_checks()
    return records.filter(
        key_valid & value_valid if strict else key_valid | value_valid
    )


def with_status(records: DataFrame) -> DataFrame:
    """Add a validation `status` column: `ok`, `bad_key`, `bad_value` or `bad_both`."""
    key_valid, value_valid = _length_checks()
    status = (
        F.when(key_valid & value_valid, "ok")
        .when(value_valid, "bad_key")
        .when(key_valid, "bad_value")
        .otherwise("bad_both")
    )
    return records.withColumn("status", status)


def with_bucket(
    records: DataFrame, boundaries: Sequence[str] = FIXED_BOUNDARIES
) -> DataFrame:
    """Prepend a `bucket` column with the index of each record's key range."""
    bucket = range_bucket(F.col("rec_key"), boundaries).alias("bucket")
    return records.select(bucket, "rec_key", "rec_value")


def write_sorted(
    records: DataFrame, path: str, boundaries: Sequence[str] = FIXED_BOUNDARIES
) -> DataFrame:
    """Write `key TAB value` lines to `bucket=N` partitions, sorted by key across part files.

    Tasks are split by data distribution rather than by bucket, so a skewed bucket or hot key is
    sorted in parallel. Returns the records and their buckets, read back from the output files.
    """
    bucketed = with_bucket(records, boundaries)
    padded_bucket = F.lpad(
        F.col("bucket").cast("string"), len(str(len(boundaries))), "0"
    )
    sorted_records = total_sort(
        bucketed.withColumn("bucket", padded_bucket), *bucketed.columns
    )
    write_lines(sorted_records, path, partition_by=["bucket"])
    bucket = F.regexp_extract(
        "_metadata.file_path", r"bucket=([0-9]+)/[^/]*\z", 1
    ).cast("int")
    output_lines = records.sparkSession.read.text(path, lineSep="\n").select(
        "value", bucket
    )
    return parse_key_value(output_lines.toDF("line", "bucket"), keep=["bucket"]).select(
        bucketed.columns
    )


def sorted_table(spark: SparkSession, path: str) -> MergedTable:
    """Return a record table whose files are sorted by key and value after each `rewrite`."""
    schema = "rec_key string, rec_value string"
    return MergedTable(
        spark, path, schema, lambda df: total_sort(df, "rec_key", "rec_value")
    )
