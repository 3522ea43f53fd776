"""Output writers. All of them fail rather than overwrite an existing output directory."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from tallymill.functions.fields import TAB_DELIMITED, LineFormat


def write_table(
    rows: DataFrame, path: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Write a Parquet table and return a DataFrame that reads it back."""
    rows.write.partitionBy(*partition_by).parquet(path)
    stored_df = rows.sparkSession.read.schema(rows.schema).parquet(path)
    return stored_df.select(*rows.columns) if partition_by else stored_df


def write_lines(
    rows: DataFrame,
    path: str,
    style: LineFormat = TAB_DELIMITED,
    partition_by: Sequence[str] = (),
) -> None:
    """Write one text line per row, without a header. Sort order is preserved across part files.

    The `partition_by` columns become partition directories and are excluded from the lines.
    """
    data_columns = [name for name in rows.columns if name not in partition_by]
    lines_df = rows.select(style.render(data_columns).alias("value"), *partition_by)
    lines_df.write.partitionBy(*partition_by).text(path)


def write_ranking(
    ranking_df: DataFrame, path: str, style: LineFormat = TAB_DELIMITED
) -> None:
    """Write a top-k report to a single file, sorted by `place`."""
    write_lines(
        ranking_df.coalesce(1).sortWithinPartitions("place").drop("place"), path, style
    )


def write_quarantine(validated_df: DataFrame, path: str) -> None:
    """Write each raw `line` whose `status` is not `ok`, partitioned by `status`."""
    rejected_df = validated_df.filter(validated_df.status != "ok").select(
        "line", "status"
    )
    write_lines(rejected_df, path, partition_by=["status"])
