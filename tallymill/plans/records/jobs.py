"""Entry points for `key TAB value` records."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallymill.operators.sorting import estimate_range_boundaries, with_row_numbers
from tallymill.plans.records import ordering, verification
from tallymill.sources.datasets import RECORD_LINES, read_records
from tallymill.sources.files import validate_output_paths
from tallymill.sources.lines import parse_key_value
from tallymill.sources.sinks import write_lines, write_quarantine


def sort_records(
    spark: SparkSession,
    records_path: str,
    output_dir: str,
    *,
    boundaries: Sequence[str] = ordering.FIXED_BOUNDARIES,
    strict: bool = False,
    drop_range: Sequence[str] = (),
) -> DataFrame:
    """Sort records into fixed key ranges, dropping those whose key and value are both invalid.

    `boundaries` are the inclusive upper bounds of all ranges but the last. `strict` also drops
    records where only one field has an invalid length. `drop_range` takes two keys and excludes
    the key range `(lower, upper]`.
    """
    validate_output_paths(spark, output_dir)
    records = ordering.filter_sortable_records(
        read_records(spark, records_path), strict, drop_range
    )
    return ordering.write_sorted(records, output_dir, boundaries)


def sort_records_balanced(
    spark: SparkSession, records_path: str, output_dir: str, *, n_ranges: int = 10
) -> DataFrame:
    """Sort records into key ranges of similar size, with boundaries estimated from the data."""
    validate_output_paths(spark, output_dir)
    records = ordering.filter_sortable_records(read_records(spark, records_path))
    boundaries = estimate_range_boundaries(records, "rec_key", n_ranges)
    return ordering.write_sorted(records, output_dir, boundaries)


def verify_sorted_output(
    spark: SparkSession, records_path: str, sorted_dir: str
) -> DataFrame:
    """Fail unless the output of `sort_records` with default options is sorted and complete."""
    bucketed = ordering.with_bucket(
        ordering.filter_sortable_records(read_records(spark, records_path))
    )
    return verification.build_verified_manifest(bucketed, sorted_dir)


def validate_records(
    spark: SparkSession, records_path: str, output_dir: str, quarantine_dir: str
) -> DataFrame:
    """Write the records with valid key and value lengths, and quarantine the rest."""
    validate_output_paths(spark, output_dir, quarantine_dir)
    lines = RECORD_LINES.read(spark, records_path)
    records = ordering.with_status(parse_key_value(lines, keep=["line"]))
    write_lines(records.filter(F.col("status") == "ok").select("line"), output_dir)
    write_quarantine(records, quarantine_dir)
    return records.groupBy("status").agg(
        F.count("*").alias("n_records"), F.count_distinct("rec_key").alias("n_keys")
    )


def merge_sorted_records(
    spark: SparkSession, deliveries: list[str], table_dir: str
) -> DataFrame:
    """Incrementally merge record batches into a sorted table without rereading earlier batches.

    Each batch in `deliveries` is identified by its path and merged only once. All pending batches
    are merged in a single rewrite.
    """
    table = ordering.sorted_table(spark, table_dir)
    if pending_batches := table.pending(deliveries):
        batch_dfs = (read_records(spark, batch.source) for batch in pending_batches)
        table.rewrite(
            ordering.filter_sortable_records(reduce(DataFrame.union, batch_dfs)),
            *pending_batches,
        )
    return with_row_numbers(table.read())
