"""Running aggregates that handle skew by splitting each key across window partitions."""

from collections.abc import Callable, Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


class RunningAggregate(NamedTuple):
    """A column aggregate and a function that combines two nullable partial results."""

    column: str
    aggregate: Callable[[str], Column]
    combine: Callable[[Column, Column], Column]


def running_sum(column: str) -> RunningAggregate:
    """Define the sum of the preceding values, or 0 if there are none."""
    return RunningAggregate(
        column, F.sum, lambda a, b: F.zeroifnull(a) + F.zeroifnull(b)
    )


def running_max(column: str) -> RunningAggregate:
    """Define the maximum of the preceding values, or null if there are none."""
    return RunningAggregate(column, F.max, F.greatest)


def running_min(column: str) -> RunningAggregate:
    """Define the minimum of the preceding values, or null if there are none."""
    return RunningAggregate(column, F.min, F.least)


def with_running_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    order_col: str,
    block_bits: int,
    measures: Mapping[str, RunningAggregate],
) -> DataFrame:
    """Add `measures` computed over rows with the same key and a strictly smaller `order_col`.

    `order_col` must be an integer column, and neither it nor the keys may be null. Its range is
    split into blocks of `2 ** block_bits`. One window runs within each block, and a second
    accumulates the preceding blocks' totals, so a key can use as many tasks as it has blocks.
    """
    block_keys = [*keys, "_block"]
    df = df.withColumn("_block", F.shiftright(order_col, block_bits))
    frame_bounds = (Window.unboundedPreceding, -1)
    preceding_rows = (
        Window.partitionBy(*block_keys).orderBy(order_col).rangeBetween(*frame_bounds)
    )
    preceding_blocks = (
        Window.partitionBy(*keys).orderBy("_block").rowsBetween(*frame_bounds)
    )

    block_totals = df.groupBy(*block_keys).agg(
        *(
            measure.aggregate(measure.column).alias(name)
            for name, measure in measures.items()
        )
    )
    preceding_totals = block_totals.withColumns(
        {
            name: measure.aggregate(name).over(preceding_blocks)
            for name, measure in measures.items()
        }
    )
    running_cols = {
        name: measure.combine(
            F.col(name), measure.aggregate(measure.column).over(preceding_rows)
        )
        for name, measure in measures.items()
    }
    return (
        df.join(preceding_totals, block_keys).withColumns(running_cols).drop("_block")
    )
