"""Incremental file checksums over a stream of blocks."""

from functools import cached_property

from pyspark.sql import DataFrame

from tallymill.plans.filestore.checksums import manifest
from tallymill.sources.merged_table import BatchId, MergedTable
from tallymill.streaming.runtime import (
    StreamingView,
    merge_latest_by_key,
    with_batch_number,
)


class RunningChecksums(StreamingView):
    """A manifest of each file's size and XOR checksum, independent of block arrival order."""

    @cached_property
    def _manifest(self) -> MergedTable:
        schema = "file_path string, n_bytes bigint, checksum int, batch bigint"
        return self._table("manifest", schema, merge_latest_by_key("file_path"))

    def consume(self, blocks: DataFrame) -> DataFrame:
        """Process the available blocks and return the updated manifest."""
        totals = manifest(blocks).select("file_path", "n_bytes", "checksum")
        self._apply_batches(totals, self._store, self._manifest)
        return self.read()

    def read(self) -> DataFrame:
        """Return the current manifest as `file_path`, `n_bytes` and `checksum`."""
        return self._manifest.read().drop("batch")

    def _store(self, updates: DataFrame, batch_id: BatchId) -> None:
        self._manifest.merge(with_batch_number(updates, batch_id), batch_id)
