"""Sparse files stored as block rows with columns `file_path`, `byte_offset` and `payload`.

Blocks of one file never overlap. A file ends where its last block ends, and holes read as zeros.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def block_end() -> Column:
    """Return the exclusive end offset of a block."""
    return F.col("byte_offset") + F.length("payload")


def file_sizes(blocks: DataFrame, output_col: str = "file_size") -> DataFrame:
    """Return the size of each `file_path`, including holes."""
    return blocks.groupBy("file_path").agg(F.max(block_end()).alias(output_col))


def clip_blocks(blocks: DataFrame, start: Column, end: Column) -> DataFrame:
    """Clip blocks to the byte range `[start, end)`, dropping those outside it."""
    clip_start = F.greatest("byte_offset", start)
    clip_end = F.least(block_end(), end)
    index = clip_start - F.col("byte_offset") + 1
    payload = F.substring(
        "payload", index.try_cast("int"), (clip_end - clip_start).try_cast("int")
    )
    # The first predicate is implied by the second, but can be pushed down to the scan.
    overlapping = blocks.filter((F.col("byte_offset") < end) & (clip_start < clip_end))
    return overlapping.withColumns({"byte_offset": clip_start, "payload": payload})


def explode_pages(start: Column, end: Column, page_bits: int) -> Column:
    """Explode a non-empty range into one row per overlapping page of `2 ** page_bits` bytes."""
    return F.explode(
        F.sequence(F.shiftright(start, page_bits), F.shiftright(end - 1, page_bits))
    )


def split_into_pages(blocks: DataFrame, page_bits: int) -> DataFrame:
    """Split blocks at page boundaries (every `2 ** page_bits` bytes) and add a `page` column."""
    pages = explode_pages(F.col("byte_offset"), block_end(), page_bits)
    paged_blocks = blocks.filter(F.length("payload") > 0).withColumn("page", pages)
    page_start = F.shiftleft("page", page_bits)
    return clip_blocks(paged_blocks, page_start, page_start + (1 << page_bits))


def collect_sorted_blocks() -> Column:
    """Aggregate a group's blocks into an array sorted by offset, for use with `assemble_bytes`."""
    block = F.struct(block_end().alias("end"), "payload")
    return F.sort_array(F.collect_list(F.when(F.isnotnull("payload"), block)))


def assemble_bytes(sorted_blocks: Column, start: Column, length: Column) -> Column:
    """Return `length` bytes from offset `start` as a hex string, zero-filling holes.

    `sorted_blocks` is the output of `collect_sorted_blocks` and must lie within that range.
    """

    def to_padded_hex(block: Column, index: Column) -> Column:
        previous_end = F.coalesce(F.get(sorted_blocks, index - 1)["end"], start)
        return F.lpad(
            F.hex(block["payload"]),
            (2 * (block["end"] - previous_end)).cast("int"),
            "0",
        )

    return F.rpad(
        F.array_join(F.transform(sorted_blocks, to_padded_hex), ""),
        (2 * length).cast("int"),
        "0",
    )
