"""Record queries over a directory of tables. Jobs write to the shared scratch directory."""

from pyspark.sql import DataFrame, SparkSession

from tallymill.plans.records import jobs
from tallymill.sources.datasets import RECORD_LINES
from tallymill.sources.replay import split_into_batches
from tallymill.sources.workspace import new_scratch_path


def sort_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sortable records, bucketed into ten fixed key ranges."""
    return jobs.sort_records(
        spark, RECORD_LINES.path(data_dir), new_scratch_path(spark, "sorted")
    )


def sort_records_balanced(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sortable records, bucketed into ten key ranges of similar size."""
    output_dir = new_scratch_path(spark, "sorted")
    return jobs.sort_records_balanced(spark, RECORD_LINES.path(data_dir), output_dir)


def verify_sorted_output(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sort the records and return each output bucket's verified count, key range and checksum."""
    paths = RECORD_LINES.path(data_dir), new_scratch_path(spark, "sorted")
    jobs.sort_records(spark, *paths)
    return jobs.verify_sorted_output(spark, *paths)


def validate_records_strict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count records and distinct keys by validation status."""
    scratch_dir = new_scratch_path(spark, "validated")
    output_dirs = f"{scratch_dir}/records", f"{scratch_dir}/quarantine"
    return jobs.validate_records(spark, RECORD_LINES.path(data_dir), *output_dirs)


def merge_sorted_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the input into a sorted table in batches and return its records with row numbers."""
    batch_paths = split_into_batches(spark, RECORD_LINES, data_dir)
    table_dir = new_scratch_path(spark, "sorted-table")
    jobs.merge_sorted_records(spark, batch_paths[:1], table_dir)
    return jobs.merge_sorted_records(spark, batch_paths, table_dir)
