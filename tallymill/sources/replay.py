"""Backfill helpers that replay a stored table through an incremental job in batches."""

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from tallymill.session import count_files
from tallymill.sources.datasets import Dataset
from tallymill.sources.files import find_last_matching_path
from tallymill.sources.workspace import new_scratch_path

N_REPLAY_BATCHES = 3


def _write_replay_batches(
    spark: SparkSession, dataset: Dataset, path: str, together: str | None
) -> str:
    df = dataset.read(spark, path)
    batch_key = (
        F.monotonically_increasing_id() if together is None else F.xxhash64(together)
    )
    replay_dir = dataset.path(new_scratch_path(spark, "deliveries"))
    batched_df = df.withColumn("delivery", F.pmod(batch_key, F.lit(N_REPLAY_BATCHES)))
    batched_df.write.partitionBy("delivery").parquet(replay_dir)
    return replay_dir


def split_into_batches(
    spark: SparkSession, dataset: Dataset, data_dir: str, together: str | None = None
) -> list[str]:
    """Split a table into batches and return their paths.

    Each row appears unchanged in exactly one batch. Rows with the same value in the column named
    by `together` are assigned to the same batch.
    """
    replay_dir = _write_replay_batches(spark, dataset, dataset.path(data_dir), together)
    paths = [
        f"{replay_dir}/delivery={index}/*.parquet" for index in range(N_REPLAY_BATCHES)
    ]
    return [path for path in paths if find_last_matching_path(spark, path)]


def prepare_stream_source(
    spark: SparkSession, dataset: Dataset, data_dir: str
) -> tuple[str, int]:
    """Return a streaming source path and a files-per-trigger limit giving several micro-batches.

    The table is streamed in place if it has enough files; otherwise it is copied into batches.
    """
    source_path = dataset.path(data_dir)
    n_files = count_files(dataset.read(spark, source_path))
    if n_files < N_REPLAY_BATCHES:
        replay_dir = _write_replay_batches(spark, dataset, source_path, together=None)
        n_files = count_files(dataset.read(spark, replay_dir))
        source_path = f"{replay_dir}/*/*.parquet" if n_files else replay_dir
    return source_path, max(1, n_files // N_REPLAY_BATCHES)
