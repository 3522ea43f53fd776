"""Incremental firewall reports over streams of connections and decisions."""

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallymill.functions.addresses import host_by_protocol
from tallymill.operators.aggregates import count_by, sum_by
from tallymill.operators.joins import join_dimension
from tallymill.operators.ranking import top_k
from tallymill.plans.firewall.decisions import blocks
from tallymill.plans.firewall.log import (
    LOG_COLUMNS,
    to_log_entries,
    select_loggable_rows,
)
from tallymill.sources.datasets import MAX_FILE_AGE
from tallymill.sources.files import find_last_matching_path, ensure_directory
from tallymill.sources.merged_table import BatchId, MergedTable
from tallymill.sources.workspace import batch_table, materialize
from tallymill.streaming.runtime import StreamingView, leaders

_SOURCE_TOTALS = "src_ip string, n_blocked bigint"
_HOT_IDS = "conn_id string, noted_at timestamp"
_BLOCKS = "conn_id string, verdict string"

# An ID is a hot key if it has at least 1/HOT_ONE_IN of a batch's rows and at least MIN_HOT_ROWS.
HOT_ONE_IN = 1_000
MIN_HOT_ROWS = 100

# The IDs to salt are broadcast, so only this many of the most recent hot IDs are salted at once.
MAX_SPREAD_IDS = 100_000


def _find_hot_ids(batch_df: DataFrame) -> DataFrame:
    """Detect a batch's hot IDs with a fixed-size sketch. Estimation errors never affect the log."""
    frequent = F.expr(f"approx_top_k(conn_id, {HOT_ONE_IN})").alias("frequent")
    counts = batch_df.agg(F.count("*").alias("total"), frequent).select(
        "total", F.inline("frequent")
    )
    min_count = F.greatest(F.col("total") / HOT_ONE_IN, F.lit(MIN_HOT_ROWS))
    return counts.filter(F.col("count") >= min_count).select(
        F.col("item").alias("conn_id")
    )


@dataclass(frozen=True)
class FirewallLog(StreamingView):
    """The log of blocked connections, built by a stream-stream join whose state never expires.

    To mitigate skew, a hot ID's connections are salted across `n_salts` join keys and its block
    decisions are replicated to every salt. Other IDs use only salt 0, since each replica adds a
    state row. An ID can become hot at any time, at which point its earlier decisions are replicated.
    """

    n_salts: int = 8

    def salted(self, trace: DataFrame) -> DataFrame:
        """Return the loggable connections with a `salt` that is stable across task retries."""
        connections = select_loggable_rows(trace)
        row_hash = F.hash(*connections.columns, F.spark_partition_id())
        return connections.withColumn("salt", F.pmod(row_hash, F.lit(self.n_salts)))

    def consume(self, trace: DataFrame, decisions: DataFrame) -> DataFrame:
        """Process the available input from both streams and return the updated log."""
        connections = self.salted(trace)
        block_decisions = blocks(decisions)
        all_salts = F.sequence(F.lit(0), F.lit(self.n_salts - 1))
        if self._spreads_every_id():
            salted_decisions = block_decisions.withColumn("salts", all_salts)
        else:
            nonzero_salts = F.array_remove(all_salts, 0)
            hot_decisions = self._hot_blocks(connections, block_decisions).withColumn(
                "salts", nonzero_salts
            )
            salted_decisions = block_decisions.withColumn("salts", F.lit([0])).union(
                hot_decisions
            )
            connections = self._unsalted_unless_hot(connections)
        # Explode even a single salt, or constant folding would remove it from the state key.
        replicas = salted_decisions.select(
            *block_decisions.columns, F.explode("salts").alias("salt")
        )
        joined = connections.join(replicas, ["conn_id", "salt"])
        self._run(self._appender(to_log_entries(joined), "log"))
        return self.read()

    def read(self) -> DataFrame:
        """Return the current log with the columns in `LOG_COLUMNS`."""
        schema = ", ".join(f"{name} string" for name in LOG_COLUMNS)
        return self.spark.read.schema(schema).parquet(f"{self.state_dir}/log")

    def _spreads_every_id(self) -> bool:
        """Return whether the log was started without a hot ID table.

        Such a log must keep salting every ID, because its join state cannot be re-keyed.
        """
        log_exists = (
            find_last_matching_path(self.spark, f"{self.state_dir}/log") is not None
        )
        return log_exists and not find_last_matching_path(
            self.spark, f"{self.state_dir}/hot_ids"
        )

    def _stream_of(self, name: str, schema: str) -> DataFrame:
        """Read an internal table as a stream, even if nothing has been written to it yet."""
        path = f"{self.state_dir}/{name}"
        ensure_directory(self.spark, path)
        return (
            self.spark.readStream.schema(schema)
            .option("maxFileAge", MAX_FILE_AGE)
            .parquet(path)
        )

    def _hot_blocks(
        self, connections: DataFrame, block_decisions: DataFrame
    ) -> DataFrame:
        """Detect new hot IDs and return a stream of block decisions for IDs that were ever hot.

        Until the first hot ID is detected, decisions are only staged in a plain Parquet table.
        """
        all_hot_ids = self._stream_of("hot_ids", _HOT_IDS).select("conn_id").distinct()
        hot_id_writer = connections.select("conn_id").writeStream.foreachBatch(
            self._note_hot_ids
        )
        hot_id_writer = hot_id_writer.option(
            "checkpointLocation", f"{self.state_dir}/checkpoint/hot_ids"
        )
        self._run(hot_id_writer, self._appender(block_decisions, "blocks"))
        if find_last_matching_path(self.spark, f"{self.state_dir}/hot_ids/*.parquet"):
            hot_decisions = self._stream_of("blocks", _BLOCKS).join(
                all_hot_ids, "conn_id"
            )
            self._run(self._appender(hot_decisions, "hot_blocks"))
        return self._stream_of("hot_blocks", _BLOCKS)

    def _note_hot_ids(self, batch_df: DataFrame, _: int) -> None:
        new_hot_ids = _find_hot_ids(batch_df).join(
            self._spread_ids(), "conn_id", "left_anti"
        )
        if not new_hot_ids.isEmpty():
            timestamped_ids = new_hot_ids.withColumn("noted_at", F.current_timestamp())
            timestamped_ids.write.mode("append").parquet(f"{self.state_dir}/hot_ids")

    def _spread_ids(self) -> DataFrame:
        hot_ids = self.spark.read.schema(_HOT_IDS).parquet(f"{self.state_dir}/hot_ids")
        # A replayed batch keeps its timestamp, so it salts the same IDs as its first attempt.
        known_ids = hot_ids.filter(F.col("noted_at") <= F.current_timestamp())
        latest_ids = top_k(known_ids, MAX_SPREAD_IDS, "noted_at", "conn_id")
        return F.broadcast(latest_ids.select("conn_id").distinct())

    def _unsalted_unless_hot(self, connections: DataFrame) -> DataFrame:
        hot_ids = self._spread_ids().withColumn("is_hot", F.lit(True))
        salt = F.when(F.col("is_hot"), F.col("salt")).otherwise(0)
        return (
            connections.join(hot_ids, "conn_id", "left")
            .withColumn("salt", salt)
            .drop("is_hot")
        )


@dataclass(frozen=True)
class TopBlockedSources(StreamingView):
    """The `k` most blocked sources in a static trace, re-ranked after each batch of decisions.

    Both sides are pre-aggregated by ID, so duplicate keys multiply counts instead of fanning out
    the join. The first run stores the trace's counts by ID; each batch looks up only its own IDs.
    """

    k: int = 10

    @cached_property
    def _attempts(self) -> MergedTable:
        schema = "conn_id string, src_ip string, n_timed bigint"
        return self._table("attempts", schema, lambda df: df, "conn_id")

    @cached_property
    def _totals(self) -> MergedTable:
        return self._table(
            "totals", _SOURCE_TOTALS, lambda df: sum_by(df, "src_ip"), "src_ip"
        )

    @cached_property
    def _leaders(self) -> MergedTable:
        return self._table(
            "leaders", _SOURCE_TOTALS, leaders("src_ip", "n_blocked", self.k)
        )

    def consume(self, trace: DataFrame, decisions: DataFrame) -> DataFrame:
        """Process the available decisions against a static trace and return the updated ranking."""
        src_ip = host_by_protocol(F.col("src"), F.col("protocol")).alias("src_ip")
        n_timed = F.count("time_text").alias("n_timed")
        attempts = select_loggable_rows(trace).groupBy("conn_id", src_ip).agg(n_timed)
        self._attempts.merge(attempts, BatchId("trace"))
        self._apply_batches(blocks(decisions), self._add, self._leaders)
        return self.read()

    def read(self) -> DataFrame:
        """Return the current ranking as `place`, `src_ip` and `n_blocked`."""
        return top_k(self._leaders.read(), self.k, "n_blocked", "src_ip")

    def _add(self, batch_df: DataFrame, batch_id: BatchId) -> None:
        with batch_table(count_by(batch_df, "conn_id"), self.spark) as block_counts:
            joined = join_dimension(
                self._attempts.read_keys(block_counts), block_counts, "conn_id"
            )
            increments = joined.select(
                "src_ip", (F.col("n_timed") * F.col("n")).alias("n_blocked")
            )
            increments = materialize(sum_by(increments, "src_ip"), "added")
            self._totals.merge(increments, batch_id)
            self._leaders.rewrite(self._totals.read_keys(increments), batch_id)
