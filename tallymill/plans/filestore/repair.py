"""Repair a mirror by computing a byte-level diff against its store and applying it as a patch.

Files are compared page by page, so a large file is spread across many tasks and pages that are
holes on both sides are skipped.
"""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallymill.operators.aggregates import sum_by
from tallymill.operators.joins import join_dimension
from tallymill.operators.running import running_max, with_running_aggregates
from tallymill.plans.filestore.blocks import (
    assemble_bytes,
    clip_blocks,
    file_sizes,
    collect_sorted_blocks,
    split_into_pages,
    explode_pages,
)
from tallymill.sources.datasets import FILE_BLOCKS
from tallymill.sources.sinks import write_table
from tallymill.sources.workspace import materialize

PAGE_BITS = 11

_BLOCK_COLUMNS = list(FILE_BLOCKS.columns)
_PAGE_KEYS = ["file_path", "page"]
_RUN_BLOCK_BITS = 22


class Patch(NamedTuple):
    """The `actions` needed to repair a mirror, and the data `blocks` they write.

    An action is `create`, `delete`, `overwrite`, `append` or `truncate`, and applies to `n_bytes`
    at `byte_offset` in `file_path`. Bytes covered by an action but not by a block are zeros.
    """

    actions: DataFrame
    blocks: DataFrame

    def write(self, patch_dir: str) -> "Patch":
        """Write the patch to `patch_dir` and return the stored copy."""
        return Patch(
            *(
                write_table(df, f"{patch_dir}/{name}")
                for name, df in self._asdict().items()
            )
        )

    @classmethod
    def read(cls, spark: SparkSession, patch_dir: str) -> "Patch":
        """Read a stored patch."""
        return cls(*(spark.read.parquet(f"{patch_dir}/{name}") for name in cls._fields))


def compute_patch(store: DataFrame, mirror: DataFrame) -> Patch:
    """Compute the patch that makes the files in the `mirror` block table match those in `store`."""
    store_size = F.col("file_size")
    mirror_size = F.col("mirror_size")
    sizes = file_sizes(store).join(
        file_sizes(mirror, "mirror_size"), "file_path", "full"
    )
    sizes = materialize(
        sizes.withColumn(
            "shared", F.least(*map(F.zeroifnull, (store_size, mirror_size)))
        ),
        "sizes",
    )
    resize_action = (
        F.when(mirror_size.isNull(), "create")
        .when(store_size.isNull(), "delete")
        .when(store_size > mirror_size, "append")
        .when(store_size < mirror_size, "truncate")
    )
    resizes = sizes.select(
        "file_path",
        "shared",
        F.greatest(store_size, mirror_size) - F.col("shared"),
        resize_action,
    )
    overwrites = _find_diff_ranges(store, mirror, sizes).withColumn(
        "action", F.lit("overwrite")
    )
    actions = materialize(overwrites.union(resizes).dropna(), "actions")

    additions = actions.filter(F.col("action").isin("create", "append"))
    added_blocks = join_dimension(
        store, additions.selectExpr("file_path", "byte_offset AS start"), "file_path"
    )
    added_blocks = clip_blocks(added_blocks, F.col("start"), F.lit(2**63 - 1)).select(
        *_BLOCK_COLUMNS
    )
    overwrite_blocks = (
        split_into_pages(store, PAGE_BITS)
        .join(_get_overwritten_ranges(actions), _PAGE_KEYS)
        .select("*", F.inline("runs"))
    )
    return Patch(
        actions,
        added_blocks.union(
            clip_blocks(overwrite_blocks, F.col("start"), F.col("end")).select(
                *_BLOCK_COLUMNS
            )
        ),
    )


def _page_start_offset() -> Column:
    return F.shiftleft("page", PAGE_BITS)


def _find_diff_ranges(
    store: DataFrame, mirror: DataFrame, sizes: DataFrame
) -> DataFrame:
    """Find the maximal contiguous ranges that differ within each file's first `shared` bytes."""

    def group_by_page(blocks: DataFrame, output_col: str) -> DataFrame:
        return (
            split_into_pages(blocks, PAGE_BITS)
            .groupBy(*_PAGE_KEYS)
            .agg(collect_sorted_blocks().alias(output_col))
        )

    joined = group_by_page(store, "ours").join(
        group_by_page(mirror, "theirs"), _PAGE_KEYS, "full"
    )
    joined = join_dimension(
        joined, sizes.select("file_path", "shared"), "file_path", sample_from=store
    )
    length = F.least(F.col("shared") - _page_start_offset(), F.lit(1 << PAGE_BITS))
    page_contents = {
        side: F.unhex(
            assemble_bytes(
                F.coalesce(side, F.array()),
                _page_start_offset(),
                F.greatest(length, F.lit(0)),
            )
        )
        for side in ("ours", "theirs")
    }
    mismatched_pages = joined.withColumns(page_contents).filter(
        F.col("ours") != F.col("theirs")
    )

    def differs_at(index: Column) -> Column:
        return (index > 0) & (
            F.substring("ours", index, 1) != F.substring("theirs", index, 1)
        )

    # Range starts are +1 and ends are -1, so summing merges ranges that touch at a page boundary.
    boundary_indices = F.filter(
        F.sequence(F.lit(0), F.length("ours")),
        lambda i: differs_at(i) != differs_at(i + 1),
    )
    exploded = mismatched_pages.select(
        *_PAGE_KEYS, F.posexplode(boundary_indices).alias("turn", "index")
    )
    position = _page_start_offset() + F.col("index")
    delta = 1 - 2 * (F.col("turn") % 2)
    boundaries = exploded.select(
        "file_path", position.alias("end"), delta.alias("change")
    )
    boundaries = materialize(
        sum_by(boundaries, "file_path", "end").filter(F.col("change") != 0), "edges"
    )
    ranges = with_running_aggregates(
        boundaries,
        ["file_path"],
        "end",
        _RUN_BLOCK_BITS,
        {"byte_offset": running_max("end")},
    )
    n_bytes = (F.col("end") - F.col("byte_offset")).alias("n_bytes")
    return ranges.filter(F.col("change") < 0).select(
        "file_path", "byte_offset", n_bytes
    )


def _get_overwritten_ranges(actions: DataFrame) -> DataFrame:
    """Collect each page's overwritten `[start, end)` ranges into a sorted `runs` array."""
    start = F.col("byte_offset")
    end = F.col("byte_offset") + F.col("n_bytes")
    overwrites = actions.filter(F.col("action") == "overwrite")
    overwrites = overwrites.withColumn("page", explode_pages(start, end, PAGE_BITS))
    clipped_range = F.struct(
        F.greatest(start, _page_start_offset()).alias("start"),
        F.least(end, _page_start_offset() + (1 << PAGE_BITS)).alias("end"),
    )
    return overwrites.groupBy(*_PAGE_KEYS).agg(
        F.sort_array(F.collect_list(clipped_range)).alias("runs")
    )


def patch_blocks(mirror: DataFrame, patch: Patch) -> DataFrame:
    """Apply a patch and return the repaired mirror's blocks, with an empty block at each EOF."""
    action = F.col("action")
    start = F.col("byte_offset")
    end = start + F.col("n_bytes")
    new_size = F.when(action == "truncate", start).when(action != "delete", end)
    sizes = file_sizes(mirror).join(
        patch.actions.filter(action != "overwrite"), "file_path", "full"
    )
    sizes = sizes.select(
        "file_path", F.nvl2(action, new_size, "file_size").alias("size")
    ).dropna()
    sizes = materialize(sizes, "sizes")

    pages = join_dimension(
        split_into_pages(mirror, PAGE_BITS), sizes, "file_path", sample_from=mirror
    )
    pages = pages.join(_get_overwritten_ranges(patch.actions), _PAGE_KEYS, "left")
    overwritten_ranges = F.coalesce("runs", F.array())
    unchanged_ranges = F.arrays_zip(
        F.concat(F.array(_page_start_offset()), overwritten_ranges["end"]).alias(
            "start"
        ),
        F.concat(overwritten_ranges["start"], F.array("size")).alias("end"),
    )
    unchanged_blocks = clip_blocks(
        pages.select("*", F.inline(unchanged_ranges)), F.col("start"), F.col("end")
    )
    eof_markers = sizes.withColumn("payload", F.lit(b""))
    return (
        unchanged_blocks.select(*_BLOCK_COLUMNS).union(patch.blocks).union(eof_markers)
    )
