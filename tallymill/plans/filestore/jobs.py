"""Entry points for a binary file store, backed by raw files or a `.parquet` table of blocks."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallymill.plans.filestore import checksums, reads, repair
from tallymill.plans.filestore.checksums import DEFAULT_LENGTH, DEFAULT_OFFSET
from tallymill.sources.binary_files import read_as_blocks
from tallymill.sources.datasets import BYTE_RANGES, FILE_BLOCKS, is_table
from tallymill.sources.files import validate_output_paths
from tallymill.sources.sinks import write_lines, write_table
from tallymill.sources.workspace import materialize


def _load_blocks(
    spark: SparkSession, path: str, offset: int = 0, length: int | None = None
) -> DataFrame:
    """Load a store's blocks. For raw files, only blocks in the given range are read."""
    if is_table(path):
        return FILE_BLOCKS.read(spark, path)
    return read_as_blocks(spark, path, offset, length)


def xor_checksum(
    spark: SparkSession,
    store_path: str,
    output_dir: str,
    *,
    offset: int = DEFAULT_OFFSET,
    length: int = DEFAULT_LENGTH,
) -> DataFrame:
    """Write a table of each file's 8-bit XOR checksum over `length` bytes starting at `offset`.

    Bytes past the end of a file are treated as zero.
    """
    validate_output_paths(spark, output_dir)
    blocks = _load_blocks(spark, store_path, offset, length)
    return write_table(checksums.range_checksums(blocks, offset, length), output_dir)


def pair_xors(
    spark: SparkSession,
    store_path: str,
    output_dir: str,
    *,
    offset: int = DEFAULT_OFFSET,
    length: int = DEFAULT_LENGTH,
) -> DataFrame:
    """Write a table with the XOR of each consecutive byte pair in the given range of each file."""
    validate_output_paths(spark, output_dir)
    blocks = _load_blocks(spark, store_path, offset, length)
    return write_table(checksums.xor_byte_pairs(blocks, offset, length), output_dir)


def checksum_report(
    spark: SparkSession,
    store_path: str,
    output_dir: str,
    *,
    offset: int = DEFAULT_OFFSET,
    length: int = DEFAULT_LENGTH,
) -> DataFrame:
    """Write a text report for a byte range of each file: pair XORs, a caption and the checksum.

    Each line starts with the file's path and a tab. A file's lines are contiguous and ordered.
    """
    validate_output_paths(spark, output_dir)
    blocks = _load_blocks(spark, store_path, offset, length)
    reports = materialize(
        checksums.build_report_lines(blocks, offset, length), "reports"
    )
    write_lines(reports.select("file_path", F.explode("lines")), output_dir)
    return reports.select("file_path", F.array_join("lines", "\n").alias("report"))


def file_checksums(
    spark: SparkSession, store_path: str, manifest_dir: str
) -> DataFrame:
    """Write a manifest table with each file's size and whole-file XOR checksum."""
    validate_output_paths(spark, manifest_dir)
    return write_table(
        checksums.manifest(_load_blocks(spark, store_path)), manifest_dir
    )


def verify_mirror(
    spark: SparkSession, store_path: str, mirror_path: str, output_dir: str
) -> DataFrame:
    """Write each file's status in the mirror: matching the store, corrupted, missing or extra."""
    validate_output_paths(spark, output_dir)
    comparison = checksums.compare_stores(
        _load_blocks(spark, store_path), _load_blocks(spark, mirror_path)
    )
    return write_table(comparison, output_dir)


def repair_mirror(
    spark: SparkSession, store_path: str, mirror_path: str, patch_dir: str
) -> DataFrame:
    """Diff a mirror against its store byte by byte and write a patch that repairs the mirror."""
    validate_output_paths(spark, patch_dir)
    patch = repair.compute_patch(
        _load_blocks(spark, store_path), _load_blocks(spark, mirror_path)
    )
    return patch.write(patch_dir).actions


def apply_patch(
    spark: SparkSession, patch_dir: str, mirror_path: str, repaired_table: str
) -> DataFrame:
    """Write a repaired copy of a mirror as a block table, using only the mirror and its patch."""
    validate_output_paths(spark, repaired_table)
    repaired = repair.patch_blocks(
        _load_blocks(spark, mirror_path), repair.Patch.read(spark, patch_dir)
    )
    return write_table(repaired, repaired_table)


def read_byte_ranges(
    spark: SparkSession,
    requests_table: str,
    store_path: str,
    output_dir: str,
    *,
    pieces_dir: str = "",
) -> DataFrame:
    """Serve a table of byte-range read requests. A bad request does not fail the others.

    If `pieces_dir` is set, responses that are `too_large` for a single row are written there in
    chunks, each with its own `byte_offset`.
    """

    def serve_requests(requests_df: DataFrame) -> DataFrame:
        if is_table(store_path):
            return reads.read_from_blocks(
                requests_df, FILE_BLOCKS.read(spark, store_path)
            )
        return reads.read_from_files(requests_df, store_path)

    validate_output_paths(spark, *filter(None, [output_dir, pieces_dir]))
    requests = BYTE_RANGES.read(spark, requests_table)
    responses = write_table(serve_requests(requests), output_dir)
    if pieces_dir:
        oversized = requests.join(
            responses.filter(responses.status == "too_large"), "range_id", "left_semi"
        )
        chunks = serve_requests(reads.split_requests(oversized)).filter(
            F.col("content_hex") != ""
        )
        write_table(chunks.select("range_id.*", "content_hex"), pieces_dir)
    return responses
