"""File store queries over a directory of tables. Jobs write to the shared scratch directory."""

from pyspark.sql import DataFrame, SparkSession

from tallymill.plans.filestore import checksums, jobs, reads
from tallymill.sources.datasets import BYTE_RANGES, FILE_BLOCKS, MIRROR_BLOCKS
from tallymill.sources.workspace import new_scratch_path


def xor_checksum(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each file's checksum of the 1,000 bytes at offset one billion."""
    return jobs.xor_checksum(
        spark, FILE_BLOCKS.path(data_dir), new_scratch_path(spark, "checksums")
    )


def pair_xors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 500 pairwise XOR values that make up each file's range checksum."""
    return checksums.xor_byte_pairs(FILE_BLOCKS.load(spark, data_dir))


def file_checksums(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each file's size and whole-file checksum."""
    return jobs.file_checksums(
        spark, FILE_BLOCKS.path(data_dir), new_scratch_path(spark, "manifest")
    )


def checksum_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each file's report: the 500 pair XORs, a caption and the checksum, one per line."""
    return jobs.checksum_report(
        spark, FILE_BLOCKS.path(data_dir), new_scratch_path(spark, "reports")
    )


def verify_mirror(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the store with its mirror, flagging corrupted, missing and extra files."""
    stores = FILE_BLOCKS.load(spark, data_dir), MIRROR_BLOCKS.load(spark, data_dir)
    return checksums.compare_stores(*stores)


def repair_mirror(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the patch actions needed to sync the mirror with the store."""
    store_paths = FILE_BLOCKS.path(data_dir), MIRROR_BLOCKS.path(data_dir)
    return jobs.repair_mirror(spark, *store_paths, new_scratch_path(spark, "patch"))


def read_byte_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the response to each byte-range read request."""
    return reads.read_from_blocks(
        BYTE_RANGES.load(spark, data_dir), FILE_BLOCKS.load(spark, data_dir)
    )
