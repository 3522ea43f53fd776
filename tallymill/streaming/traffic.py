"""Streaming packet ingestion and traffic monitoring."""

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallymill.functions.clock import (
    MICROS_PER_SECOND,
    format_micros,
    minutes_since_midnight,
)
from tallymill.operators.packets import get_timed_tcp_packets
from tallymill.operators.ranking import top_k_per_group
from tallymill.operators.sessions import merge_spans, with_clock_times
from tallymill.plans.traffic.captures import with_status
from tallymill.sources.datasets import PACKET_TRACE
from tallymill.sources.merged_table import BatchId, MergedTable
from tallymill.sources.workspace import batch_table, materialize
from tallymill.streaming.runtime import (
    StreamingView,
    merge_latest_by_key,
    with_batch_number,
)


class PacketArchive(StreamingView):
    """Archive deduplicated lines: valid ones to `packets` by hour, the rest to `quarantine`."""

    def consume(self, packets: DataFrame) -> DataFrame:
        """Process a packet stream and return the result of `read`."""
        validated = with_status(packets)
        is_valid = F.col("status") == "ok"
        dedup_keys = ["capture_id", "line_no"]
        valid_writer = self._appender(
            validated.filter(is_valid).dropDuplicates(dedup_keys), "packets"
        )
        quarantine_writer = self._appender(
            validated.filter(~is_valid).dropDuplicates(dedup_keys), "quarantine"
        )
        self._run(valid_writer.partitionBy("hour_of_day"), quarantine_writer)
        return self.read()

    def read(self) -> DataFrame:
        """Return the union of both tables, including `hour_of_day` and `status`."""
        reader = self.spark.read.schema(
            f"{PACKET_TRACE.schema}, hour_of_day int, status string"
        )
        valid_packets = reader.parquet(f"{self.state_dir}/packets")
        return valid_packets.unionByName(reader.parquet(f"{self.state_dir}/quarantine"))


def _aggregate_load_by_start(rows: DataFrame) -> DataFrame:
    return rows.groupBy("start_minute").agg(
        F.sum("n_packets").alias("n_packets"),
        F.sum("n_bytes").alias("n_bytes"),
        F.max("max_bytes").alias("max_bytes"),
    )


@dataclass(frozen=True)
class SlidingWindowLoad(StreamingView):
    """Aggregate TCP load over windows of length `minutes` with a one-minute slide.

    Packets are pre-aggregated per minute, then exploded into windows. Late packets update existing
    windows. A day has few windows, so each micro-batch rewrites the whole table.
    """

    minutes: int = 5

    @cached_property
    def _windows(self) -> MergedTable:
        schema = "start_minute int, n_packets bigint, n_bytes bigint, max_bytes bigint"
        return self._table("windows", schema, _aggregate_load_by_start)

    def consume(self, packets: DataFrame) -> DataFrame:
        """Process a packet stream and return the result of `read`."""
        packet_metrics = get_timed_tcp_packets(packets).select(
            minutes_since_midnight(F.col("time_text")).alias("start_minute"),
            F.lit(1).alias("n_packets"),
            "n_bytes",
            F.col("n_bytes").alias("max_bytes"),
        )
        self._apply_batches(packet_metrics, self._add, self._windows)
        return self.read()

    def read(self) -> DataFrame:
        """Return `start_minute`, `n_packets`, `n_bytes` and `max_bytes` for each window."""
        return self._windows.read()

    def _add(self, batch: DataFrame, batch_id: BatchId) -> None:
        window_starts = F.explode(
            F.sequence(F.col("start_minute") - (self.minutes - 1), "start_minute")
        )
        self._windows.rewrite(
            _aggregate_load_by_start(batch).withColumn("start_minute", window_starts),
            batch_id,
        )


@dataclass(frozen=True)
class HostSessions(StreamingView):
    """Sessionize TCP activity by source IP. A late packet can merge two existing sessions."""

    idle_seconds: int = 300

    @cached_property
    def _sessions(self) -> MergedTable:
        schema = "src_ip string, first_us bigint, last_us bigint, n_packets bigint"
        return self._table("sessions", schema, self._merged)

    def consume(self, packets: DataFrame) -> DataFrame:
        """Process a packet stream and return the result of `read`."""
        events = get_timed_tcp_packets(packets).select(
            "src_ip", "time_us", "time_us", F.lit(1)
        )
        spans = events.toDF("src_ip", "first_us", "last_us", "n_packets")
        self._apply_batches(spans, self._add, self._sessions)
        return self.read()

    def read(self) -> DataFrame:
        """Return `src_ip`, `first_time`, `last_time` and `n_packets` for each session."""
        return with_clock_times(self._sessions.read())

    def _merged(self, spans: DataFrame) -> DataFrame:
        return merge_spans(spans, ["src_ip"], self.idle_seconds * MICROS_PER_SECOND)

    def _add(self, batch: DataFrame, batch_id: BatchId) -> None:
        self._sessions.merge(self._merged(batch), batch_id)


def _get_first_contacts(packets: DataFrame) -> DataFrame:
    return packets.groupBy("src_ip", "dst_ip").agg(F.min("time_us").alias("time_us"))


@dataclass(frozen=True)
class SweepAlerts(StreamingView):
    """Report sources with at least `threshold` TCP destinations and when they reached that count.

    State is keyed by host pair, so a sweeping source is distributed across all partitions.
    Per-source state holds only a count and the `threshold` earliest first contacts. Each
    micro-batch reads state only for the pairs and sources it contains.
    """

    threshold: int = 20

    @cached_property
    def _contacts(self) -> MergedTable:
        schema = "src_ip string, dst_ip string, time_us bigint"
        return self._table("contacts", schema, _get_first_contacts, "src_ip", "dst_ip")

    @cached_property
    def _sources(self) -> MergedTable:
        contacts_type = "array<struct<time_us bigint, dst_ip string>>"
        schema = f"src_ip string, n_destinations bigint, earliest {contacts_type}"
        return self._table("sources", schema, self._combined, "src_ip")

    @cached_property
    def _alerts(self) -> MergedTable:
        schema = "src_ip string, n_destinations bigint, alert_time string, batch bigint"
        return self._table("alerts", schema, merge_latest_by_key("src_ip"))

    def consume(self, packets: DataFrame) -> DataFrame:
        """Process a packet stream and return the result of `read`."""
        self._apply_batches(get_timed_tcp_packets(packets), self._add, self._contacts)
        return self.read()

    def read(self) -> DataFrame:
        """Return `src_ip`, `n_destinations` and `alert_time` for each flagged source."""
        return self._alerts.read().drop("batch")

    def _summarized(self, contacts: DataFrame) -> DataFrame:
        new_counts = contacts.groupBy("src_ip").agg(
            F.count_if("is_new").alias("n_destinations")
        )
        earliest = (
            top_k_per_group(
                contacts, ["src_ip"], self.threshold, -F.col("time_us"), "dst_ip"
            )
            .groupBy("src_ip")
            .agg(
                F.sort_array(F.collect_list(F.struct("time_us", "dst_ip"))).alias(
                    "earliest"
                )
            )
        )
        return new_counts.join(earliest, "src_ip")

    def _combined(self, summaries: DataFrame) -> DataFrame:
        aggregated = summaries.groupBy("src_ip").agg(
            F.sum("n_destinations").alias("n_destinations"),
            F.sort_array(F.flatten(F.collect_list("earliest"))).alias("earliest"),
        )
        dst_ips = F.col("earliest.dst_ip")
        deduplicated = F.filter(
            "earliest", lambda c, i: F.array_position(dst_ips, c.dst_ip) == i + 1
        )
        return aggregated.withColumn(
            "earliest", F.slice(deduplicated, 1, self.threshold)
        )

    def _add(self, batch: DataFrame, batch_id: BatchId) -> None:
        with batch_table(_get_first_contacts(batch), self.spark) as contacts:
            existing = self._contacts.read_keys(contacts).withColumnRenamed(
                "time_us", "known_us"
            )
            joined = contacts.join(existing, ["src_ip", "dst_ip"], "left")
            updates = joined.withColumn("is_new", F.isnull("known_us"))
            updates = materialize(
                updates.filter("is_new OR time_us < known_us"), "news"
            )
            self._sources.merge(self._summarized(updates), batch_id)
            flagged = self._sources.read_keys(updates).filter(
                F.col("n_destinations") >= self.threshold
            )
            alert_time = format_micros(F.get("earliest.time_us", self.threshold - 1))
            alerts = flagged.select(
                "src_ip", "n_destinations", alert_time.alias("alert_time")
            )
            self._alerts.merge(with_batch_number(alerts, batch_id), batch_id)
            # Merge contacts last so that a replayed batch identifies the same contacts as new.
            self._contacts.merge(updates.select(*contacts.columns), batch_id)
