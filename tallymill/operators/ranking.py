"""Top-k rankings. Each task keeps only its local top rows before the shuffle."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def ranking_order(measure: str | Column, *tie_breakers: str) -> list[Column]:
    """Return sort keys: measure descending (nulls last), then tie-breakers ascending (nulls first)."""
    return [F.desc_nulls_last(measure), *map(F.asc_nulls_first, tie_breakers)]


def top_k(
    df: DataFrame, k: int, measure: str | Column, *tie_breakers: str
) -> DataFrame:
    """Return the top `k` rows by `measure`, ranked from 1 in a leading `place` column."""
    sort_keys = ranking_order(measure, *tie_breakers)
    rank = F.row_number().over(Window.orderBy(*sort_keys))
    return df.orderBy(*sort_keys).limit(k).select(rank.alias("place"), *df.columns)


def top_k_per_group(
    df: DataFrame,
    group_cols: Sequence[str],
    k: int,
    measure: str | Column,
    *tie_breakers: str
) -> DataFrame:
    """Return the top `k` rows of each group, with `place` after the grouping columns.

    Spark applies the limit on the map side too (for `k` up to 1,000 by default), so even the
    largest group shuffles only `k` rows per task to its window partition.
    """
    window = Window.partitionBy(*group_cols).orderBy(
        *ranking_order(measure, *tie_breakers)
    )
    other_cols = [name for name in df.columns if name not in group_cols]
    ranked = df.select(
        *group_cols, F.row_number().over(window).alias("place"), *other_cols
    )
    return ranked.filter(F.col("place") <= k)
