"""Ingest text files into the input tables for queries, recording each line's source position."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallymill.operators.joins import join_dimension
from tallymill.sources.datasets import Dataset, Paths
from tallymill.sources.workspace import materialize

# Maps each dataset origin column to its source column in `read_numbered_lines`.
_ORIGIN_COLUMN_MAP = {
    "book_id": "file_no",
    "capture_id": "file_no",
    "line_no": "line_no",
    "line_id": "place",
}


def read_numbered_lines(spark: SparkSession, paths: Paths) -> DataFrame:
    """Read each `line` with its `file_no`, per-file `line_no` and global row number, `place`.

    All numbers are 1-based, and files are ordered by path. Large files are still read in parallel:
    lines are numbered within their input split, and the window functions only process one row per
    split.
    """
    split_keys = ["file_path", "file_block_start"]
    raw_lines = spark.read.text(paths).select(
        F.col("value").alias("line"),
        *(f"_metadata.{name}" for name in split_keys),
        F.monotonically_increasing_id().alias("ticket"),
    )
    lines = materialize(raw_lines, "lines")
    split_stats = lines.groupBy(*split_keys).agg(
        F.count("*").alias("n"), F.max("ticket").alias("last")
    )
    file_window = Window.partitionBy("file_path").orderBy("file_block_start")
    offsets = split_stats.select(
        *split_keys,
        F.dense_rank()
        .over(Window.orderBy("file_path"))
        .cast("bigint")
        .alias("file_no"),
        (F.sum("n").over(file_window) - F.col("last")).alias("line_no"),
        (F.sum("n").over(Window.orderBy(*split_keys)) - F.col("last")).alias("place"),
    )
    position_cols = [
        (F.col(name) + F.col("ticket")).alias(name) for name in ("line_no", "place")
    ]
    return join_dimension(lines, materialize(offsets, "splits"), split_keys).select(
        "file_no", *position_cols, "line"
    )


def read_text_as_table(
    spark: SparkSession, dataset: Dataset, paths: Paths
) -> DataFrame:
    """Read text files into a DataFrame with the dataset's table schema."""
    if not dataset.origin:
        return dataset.read(spark, paths)
    origin_cols = [
        F.col(_ORIGIN_COLUMN_MAP[name]).alias(name) for name in dataset.origin
    ]
    return dataset.parse(read_numbered_lines(spark, paths).select(*origin_cols, "line"))
