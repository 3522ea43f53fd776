"""Signed 8-bit XOR checksums. Each block is reduced to a single value before the shuffle, so
only per-block checksums are aggregated, never a file's content."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallymill.functions.binary import pair_xor, xor_bytes
from tallymill.plans.filestore.blocks import (
    assemble_bytes,
    block_end,
    clip_blocks,
    collect_sorted_blocks,
    split_into_pages,
)

# Default byte range to checksum.
DEFAULT_OFFSET = 1_000_000_000
DEFAULT_LENGTH = 1_000

# The report line that precedes the checksum.
REPORT_CAPTION = "Final Checksum"

PAIR_PAGE_BITS = 10
MAX_REPORT_BYTES = 1 << 20


def _validate_range(offset: int, length: int) -> None:
    if offset < 0 or length < 0:
        raise ValueError(f"offset and length must not be negative: {offset}, {length}")


def manifest(blocks: DataFrame) -> DataFrame:
    """Compute each file's block count, stored byte count, size (including holes) and checksum.

    Supports both batch and streaming DataFrames.
    """
    return blocks.groupBy("file_path").agg(
        F.count("*").alias("n_blocks"),
        F.sum(F.length("payload")).alias("n_bytes"),
        F.max(block_end()).alias("file_size"),
        F.bit_xor(xor_bytes(F.col("payload"))).alias("checksum"),
    )


def compare_stores(blocks: DataFrame, mirror_blocks: DataFrame) -> DataFrame:
    """Return both sizes and checksums, and a comparison `status`, for each file in either store."""
    columns = ["file_path", "file_size", "checksum"]
    mirror = manifest(mirror_blocks).select(*columns)
    mirror = mirror.toDF("file_path", "mirror_size", "mirror_checksum")
    status = (
        F.when(F.isnull("mirror_size"), "missing")
        .when(F.isnull("file_size"), "extra")
        .when(F.col("file_size") != F.col("mirror_size"), "size_differs")
        .when(F.col("checksum") != F.col("mirror_checksum"), "checksum_differs")
        .otherwise("same")
    )
    joined = manifest(blocks).select(*columns).join(mirror, "file_path", "full")
    return joined.withColumn("status", status)


def range_checksums(
    blocks: DataFrame, offset: int = DEFAULT_OFFSET, length: int = DEFAULT_LENGTH
) -> DataFrame:
    """Compute each file's `checksum` over a byte range; 0 if the file has no bytes in the range."""
    _validate_range(offset, length)
    clipped = clip_blocks(blocks, F.lit(offset), F.lit(offset + length))
    block_checksums = clipped.select(
        "file_path", xor_bytes(F.col("payload")).alias("checksum")
    )
    with_all_files = block_checksums.union(blocks.select("file_path", F.lit(0)))
    return with_all_files.groupBy("file_path").agg(
        F.bit_xor("checksum").alias("checksum")
    )


def xor_byte_pairs(
    blocks: DataFrame, offset: int = DEFAULT_OFFSET, length: int = DEFAULT_LENGTH
) -> DataFrame:
    """XOR each consecutive byte pair in a range, for files with stored bytes in that range.

    A trailing odd byte is paired with zero. XORing a file's values gives its `range_checksums`
    result.
    """
    _validate_range(offset, length)
    page_size = 1 << PAIR_PAGE_BITS
    clipped = clip_blocks(blocks, F.lit(offset), F.lit(offset + length))
    paged_blocks = split_into_pages(
        clipped.withColumn("byte_offset", F.col("byte_offset") - offset), PAIR_PAGE_BITS
    )
    if length > page_size:
        all_pages = F.explode(F.sequence(F.lit(0), F.lit((length - 1) // page_size)))
        placeholder_pages = (
            clipped.select("file_path").distinct().withColumn("page", all_pages)
        )
        paged_blocks = paged_blocks.unionByName(
            placeholder_pages, allowMissingColumns=True
        )

    page_start = F.col("page") * page_size
    n_bytes = F.least(length - page_start, F.lit(page_size)).cast("int")
    pages = (
        paged_blocks.groupBy("file_path", "page")
        .agg(collect_sorted_blocks().alias("pieces"))
        .withColumn(
            "content", F.unhex(assemble_bytes(F.col("pieces"), page_start, n_bytes))
        )
    )
    pairs = pages.withColumn(
        "pair", F.explode(F.sequence(F.lit(0), F.shiftright(n_bytes - 1, 1)))
    )
    return pairs.select(
        "file_path",
        (F.shiftright(page_start, 1) + F.col("pair")).cast("int").alias("pair_no"),
        pair_xor(F.col("content"), F.col("pair")).alias("pair_xor"),
    )


def build_report_lines(
    blocks: DataFrame, offset: int = DEFAULT_OFFSET, length: int = DEFAULT_LENGTH
) -> DataFrame:
    """Build each file's report as a `lines` array: pair XORs, the caption and the checksum."""
    _validate_range(offset, length)
    if not 0 < length <= MAX_REPORT_BYTES:
        raise ValueError(
            f"a report covers 1 to {MAX_REPORT_BYTES} bytes; pair_xors takes any length"
        )
    clipped = clip_blocks(blocks, F.lit(offset), F.lit(offset + length))
    files = clipped.unionByName(blocks.select("file_path"), allowMissingColumns=True)
    files = files.groupBy("file_path").agg(collect_sorted_blocks().alias("pieces"))
    # Wrap in a generator (explode) so the range is assembled once rather than once per pair.
    content = F.explode(
        F.array(F.unhex(assemble_bytes(F.col("pieces"), F.lit(offset), F.lit(length))))
    )
    pair_indices = F.sequence(F.lit(0), F.lit((length - 1) // 2))
    xor_values = F.transform(pair_indices, lambda i: pair_xor(F.col("content"), i))
    checksum = F.aggregate("values", F.lit(0), lambda acc, x: acc.bitwiseXOR(x))
    footer = F.array(F.lit(REPORT_CAPTION), checksum.cast("string"))
    with_xor_values = files.withColumn("content", content).withColumn(
        "values", xor_values
    )
    lines = F.concat(F.col("values").cast("array<string>"), footer)
    return with_xor_values.select("file_path", lines.alias("lines"))
