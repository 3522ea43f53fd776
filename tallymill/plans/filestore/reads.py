"""Serve read requests with columns `range_id`, `file_path`, `byte_offset` and `n_bytes`.

Each request gets one response with its bytes as `content_hex` and a `status`: `ok`, `short` if the
read is cut off by EOF, `no_file`, or `invalid` for nulls and negative numbers. A response larger
than `MAX_ANSWER_BYTES` does not fit in a row, so it has status `too_large` and no content. Use
`split_requests` to split such requests into chunks.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallymill.operators.joins import join_dimension
from tallymill.plans.filestore.blocks import (
    assemble_bytes,
    clip_blocks,
    file_sizes,
    collect_sorted_blocks,
    split_into_pages,
    explode_pages,
)
from tallymill.sources.binary_files import read_ranges
from tallymill.sources.workspace import materialize

PAGE_BITS = 12
MAX_ANSWER_BYTES = 128 << 20
BYTES_PER_PIECE = 4 << 20


def _is_valid_request() -> Column:
    is_non_negative = (F.col("byte_offset") >= 0) & (F.col("n_bytes") >= 0)
    return F.isnotnull("file_path") & F.coalesce(is_non_negative, F.lit(False))


def _read_status(bytes_read: Column) -> Column:
    return F.when(bytes_read < F.col("n_bytes"), "short").otherwise("ok")


def read_from_blocks(requests: DataFrame, blocks: DataFrame) -> DataFrame:
    """Serve requests from a table of blocks.

    Requests are joined to blocks on file and page, so a large or hot file is spread across many
    tasks. Only the requested bytes are collected for each request.
    """
    bytes_remaining = F.greatest(F.try_subtract("file_size", "byte_offset"), F.lit(0))
    error_status = (
        F.when(~_is_valid_request(), "invalid")
        .when(F.isnull("file_size"), "no_file")
        .when(F.least("n_bytes", bytes_remaining) > MAX_ANSWER_BYTES, "too_large")
    )
    bytes_to_read = F.when(error_status.isNull(), F.least("n_bytes", bytes_remaining))
    reads = join_dimension(requests, file_sizes(blocks), "file_path", "left").select(
        "range_id",
        "file_path",
        F.coalesce(error_status, _read_status(bytes_to_read)).alias("status"),
        F.col("byte_offset").alias("start"),
        bytes_to_read.alias("length"),
    )
    reads = materialize(reads, "reads")

    start, length = F.col("start"), F.col("length")
    pages = explode_pages(start, start + length, PAGE_BITS)
    requested_pages = reads.filter(length > 0).withColumn("page", pages)
    joined = join_dimension(
        requested_pages, split_into_pages(blocks, PAGE_BITS), ["file_path", "page"]
    )
    clipped = clip_blocks(joined, start, start + length).unionByName(
        reads, allowMissingColumns=True
    )
    responses = clipped.groupBy("range_id", "status", start, length).agg(
        collect_sorted_blocks().alias("pieces")
    )
    content_hex = assemble_bytes(F.col("pieces"), start, length)
    return responses.select("range_id", "status", content_hex.alias("content_hex"))


def read_from_files(requests: DataFrame, root_dir: str) -> DataFrame:
    """Serve requests from the raw files under `root_dir`, reading only the requested bytes.

    Path traversal (`..`) gives status `invalid`; a file without read permission gives `denied`.
    """
    is_valid = _is_valid_request() & ~F.array_contains(F.split("file_path", "/"), "..")
    responses = read_ranges(
        requests.filter(is_valid), root_dir, MAX_ANSWER_BYTES
    ).select(
        "range_id",
        F.coalesce("problem", _read_status(F.length("payload"))).alias("status"),
        F.hex("payload").alias("content_hex"),
    )
    return responses.union(
        requests.filter(~is_valid).select("range_id", F.lit("invalid"), F.lit(None))
    )


def split_requests(requests: DataFrame) -> DataFrame:
    """Split valid requests into chunks whose `range_id` is a `(range_id, byte_offset)` struct."""
    relative_offset = F.explode(
        F.sequence(F.lit(0), F.col("n_bytes") - 1, F.lit(BYTES_PER_PIECE))
    )
    start = (F.col("byte_offset") + F.col("done")).alias("byte_offset")
    n_bytes = F.least(F.col("n_bytes") - F.col("done"), F.lit(BYTES_PER_PIECE)).alias(
        "n_bytes"
    )
    chunk_id = F.struct("range_id", start).alias("range_id")
    return requests.withColumn("done", relative_offset).select(
        chunk_id, "file_path", start, n_bytes
    )
