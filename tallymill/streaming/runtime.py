"""Run streaming queries over the available input, applying each micro-batch exactly once."""

from abc import ABC, abstractmethod
from collections.abc import Callable
from dataclasses import dataclass, fields
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from tallymill.operators.aggregates import latest_by_key
from tallymill.operators.ranking import ranking_order
from tallymill.session import settings
from tallymill.sources.files import find_last_matching_path, read_json, write_json
from tallymill.sources.merged_table import BatchId, MergeFunction, MergedTable

# State grows with key cardinality, so keep it on disk in RocksDB and checkpoint only the changelog.
STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
    # Use one state store per join partition instead of four.
    "spark.sql.streaming.join.stateFormatVersion": "3",
}


@dataclass(frozen=True)
class StreamingView(ABC):
    """A materialized view maintained by a stream, with its checkpoint and tables in `state_dir`.

    Fields added by a subclass are parameters that its state depends on. The first run persists
    them, and later runs raise an error if the values differ.
    """

    spark: SparkSession
    state_dir: str

    @abstractmethod
    def read(self) -> DataFrame:
        """Return the result as of the last completed micro-batch."""

    def _table(
        self, name: str, schema: str, merge_fn: MergeFunction, *keys: str
    ) -> MergedTable:
        return MergedTable(
            self.spark, f"{self.state_dir}/{name}", schema, merge_fn, keys
        )

    def _recorded(self, name: str, compute_value: Callable[[], Any]) -> Any:
        """Return a value persisted as JSON, initializing it with `compute_value` on the first run."""
        path = f"{self.state_dir}/{name}.json"
        if not find_last_matching_path(self.spark, path):
            write_json(self.spark, path, compute_value())
        return read_json(self.spark, path)

    def _appender(self, stream: DataFrame, name: str) -> DataStreamWriter:
        """Return a writer that appends each row exactly once to the Parquet table `name`."""
        checkpoint_dir = f"{self.state_dir}/checkpoint/{name}"
        writer = stream.writeStream.format("parquet").option(
            "checkpointLocation", checkpoint_dir
        )
        return writer.option("path", f"{self.state_dir}/{name}")

    def _apply_batches(
        self,
        stream: DataFrame,
        apply_batch: Callable[[DataFrame, BatchId], None],
        commit_table: MergedTable,
    ) -> None:
        """Call `apply_batch` with the new or updated rows of each micro-batch.

        `apply_batch` must update `commit_table` last, because that write marks the batch as applied.
        """

        def process_batch(batch_df: DataFrame, batch_number: int) -> None:
            batch_id = BatchId("stream", batch_number)
            if commit_table.holds(batch_id):
                # A replayed batch must still be evaluated so that Spark commits its state.
                batch_df.write.format("noop").mode("append").save()
            else:
                apply_batch(batch_df, batch_id)

        writer = stream.writeStream.outputMode("update").foreachBatch(process_batch)
        self._run(writer.option("checkpointLocation", f"{self.state_dir}/checkpoint"))

    def _run(self, *writers: DataStreamWriter) -> None:
        """Run streaming queries concurrently until all currently available input is processed."""
        self._require_original_parameters()
        queries = []
        try:
            with settings(self.spark, STATE_SETTINGS):
                for writer in writers:
                    queries.append(writer.trigger(availableNow=True).start())
            for query in queries:
                query.awaitTermination()
        finally:
            for query in queries:
                query.stop()

    def _require_original_parameters(self) -> None:
        subclass_fields = fields(self)[len(fields(StreamingView)) :]
        params = {field.name: getattr(self, field.name) for field in subclass_fields}
        if (
            params
            and (saved_params := self._recorded("parameters", lambda: params)) != params
        ):
            raise ValueError(
                f"{self.state_dir} began with {saved_params}; cannot go on with {params}"
            )


def with_batch_number(updates: DataFrame, batch_id: BatchId) -> DataFrame:
    """Add the micro-batch number as `batch`, the ordering column for `merge_latest_by_key`."""
    return updates.withColumn("batch", F.lit(batch_id.batch).cast("bigint"))


def merge_latest_by_key(key: str) -> MergeFunction:
    """Return a merge function that keeps the latest row per key (see `with_batch_number`)."""
    return lambda df: latest_by_key(df, [key], "batch")


def leaders(key: str, total_col: str, k: int) -> MergeFunction:
    """Return a merge function that updates the stored top `k` with a batch's changed totals.

    Totals never decrease, so unchanged keys outside the stored top `k` do not need to be read.
    """

    def merge_top_k(df: DataFrame) -> DataFrame:
        # Each key appears at most twice: once with its old total and once with its new total.
        candidates = df.orderBy(ranking_order(total_col, key)).limit(2 * k)
        latest_totals = candidates.groupBy(key).agg(F.max(total_col).alias(total_col))
        return latest_totals.orderBy(ranking_order(total_col, key)).limit(k)

    return merge_top_k
