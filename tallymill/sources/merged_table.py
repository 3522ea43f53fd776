"""A Parquet table with atomic commits and exactly-once batch updates.

Each update writes a new data directory, then commits a small version manifest listing the table's
directories and applied batches. An update that fails before the commit leaves the previous version
current and is safe to retry. Assumes a single writer.
"""

from collections import deque
from collections.abc import Callable, Iterable
from dataclasses import asdict, dataclass, field
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallymill.operators.joins import join_dimension
from tallymill.sources.files import (
    ManagedFolder,
    ManagedPath,
    find_last_matching_path,
    qualify_path,
    read_json,
    write_json,
)
from tallymill.sources.workspace import write_with_metric

MergeFunction = Callable[[DataFrame], DataFrame]

FOLDERS_PER_TIER = 8
ROWS_PER_BUCKET = 4_000_000

# Number of recent versions whose files a writer retains so that in-flight reads can finish.
KEPT_VERSIONS = 10


class BatchId(NamedTuple):
    """Identifies an update by source name and, for streaming sources, micro-batch number."""

    source: str
    batch: int = 0


@dataclass(frozen=True)
class _TableVersion:
    number: int = 0
    tier_by_folder: dict[str, int] = field(default_factory=dict)
    last_batch_by_source: dict[str, int] = field(default_factory=dict)
    n_buckets_by_folder: dict[str, int] = field(default_factory=dict)


class MergedTable:
    """A stored table whose batches are combined by the merge function `fold`.

    `fold` takes and returns a DataFrame with `schema`, computing, for example, the sum or latest
    row per key. Merging incrementally must give the same result as merging in one pass. If `keys`
    are given, large data directories are hash-bucketed on them so that lookups can prune buckets.

    An instance deletes only the expired directories and manifests that it wrote itself. Files from
    earlier runs are left in place; data directories not listed by `folders` can be cleaned up.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        fold: MergeFunction,
        keys: Iterable[str] = (),
    ):
        self.spark = spark
        self.path = path
        self.schema = schema
        self.fold, self.keys = fold, list(keys)
        self._published: deque[tuple[_TableVersion, ManagedPath]] = deque()
        self._own_folders: dict[str, ManagedFolder] = {}

    def read(self) -> DataFrame:
        """Return the current snapshot, which stays readable for the next few updates."""
        dir_names = list(self._version().tier_by_folder)
        df = self._scan(dir_names)
        return self.fold(df) if len(dir_names) > 1 else df

    def read_buckets(self, keys_df: DataFrame) -> DataFrame:
        """Return all unmerged rows in the buckets that `keys_df` maps to, including other keys."""
        version, buckets = self._version(), []
        if version.n_buckets_by_folder:
            bucket_col = self._bucket(max(version.n_buckets_by_folder.values()))
            buckets = [
                bucket for (bucket,) in keys_df.select(bucket_col).distinct().collect()
            ]
        return self._scan(list(version.tier_by_folder), buckets)

    def read_keys(self, keys_df: DataFrame) -> DataFrame:
        """Return the current rows for the keys in a materialized `keys_df`, with bucket pruning."""
        # Wrap the join key in a struct to make the join null-safe.
        join_key = F.struct(*self.keys).alias("_key")
        df = self.read_buckets(keys_df).select("*", join_key)
        matched_df = join_dimension(
            df, keys_df.select(join_key).distinct(), "_key", "left_semi"
        )
        return self.fold(matched_df.drop("_key"))

    def folders(self) -> list[str]:
        """Return the active data directories. Others can be deleted once no reader needs them."""
        return [f"{self.path}/{name}" for name in self._version().tier_by_folder]

    def holds(self, batch_id: BatchId) -> bool:
        """Return whether the batch has already been applied."""
        return (
            self._version().last_batch_by_source.get(batch_id.source, -1)
            >= batch_id.batch
        )

    def pending(self, paths: Iterable[str]) -> list[BatchId]:
        """Return a batch ID for each unapplied input, using its qualified path as the source."""
        batch_ids = dict.fromkeys(
            BatchId(qualify_path(self.spark, path)) for path in paths
        )
        return [batch_id for batch_id in batch_ids if not self.holds(batch_id)]

    def merge(self, updates_df: DataFrame, batch_id: BatchId) -> None:
        """Apply updates already reduced by `fold`. Does nothing if the batch has been applied.

        Updates are written to a new directory. When a tier is full, its directories are compacted
        into one in the next tier, so each row is rewritten only a logarithmic number of times.
        """
        if self.holds(batch_id):
            return
        version = self._version()
        tiers = list(version.tier_by_folder.values())
        tier = 0
        while tiers.count(tier) + 1 >= FOLDERS_PER_TIER:
            tier += 1
        retained_dirs = {
            name: t for name, t in version.tier_by_folder.items() if t >= tier
        }
        dirs_to_compact = [
            name for name in version.tier_by_folder if name not in retained_dirs
        ]
        if dirs_to_compact:
            updates_df = self.fold(updates_df.unionByName(self._scan(dirs_to_compact)))
        self._publish(version, retained_dirs, updates_df, tier, [batch_id])

    def rewrite(self, updates_df: DataFrame, *batch_ids: BatchId) -> None:
        """Compact the table and updates into one directory, unless all batches have been applied.

        Use this for tables of bounded size or tables whose files must be globally sorted.
        """
        if all(map(self.holds, batch_ids)):
            return
        version = self._version()
        if version.tier_by_folder:
            updates_df = updates_df.unionByName(
                self._scan(list(version.tier_by_folder))
            )
        self._publish(version, {}, self.fold(updates_df), 0, batch_ids)

    def _version(self) -> _TableVersion:
        if self._published:
            return self._published[-1][0]
        manifest_path = find_last_matching_path(
            self.spark, f"{self.path}/_versions/*.json"
        )
        return (
            _TableVersion(**read_json(self.spark, manifest_path))
            if manifest_path
            else _TableVersion()
        )

    def _bucket(self, n_buckets: int) -> Column:
        return F.pmod(F.xxhash64(*self.keys), F.lit(n_buckets)).alias("_bucket")

    def _scan(
        self, dir_names: list[str], buckets: list[int] | None = None
    ) -> DataFrame:
        bucket_counts = self._version().n_buckets_by_folder
        unbucketed_paths = [
            f"{self.path}/{name}" for name in dir_names if name not in bucket_counts
        ]
        df = self.spark.read.schema(self.schema).parquet(*unbucketed_paths)
        for name in bucket_counts.keys() & dir_names:
            bucketed_df = self.spark.read.schema(self.schema).parquet(
                f"{self.path}/{name}"
            )
            if buckets is not None:
                bucketed_df = bucketed_df.filter(
                    F.col("_bucket").isin(
                        {bucket % bucket_counts[name] for bucket in buckets}
                    )
                )
            df = df.union(bucketed_df.drop("_bucket"))
        return df

    def _write(self, df: DataFrame) -> tuple[ManagedFolder, int]:
        """Write a new data directory and return it with its bucket count.

        The count is a power of two, so bucket IDs map onto any smaller count by modulo.
        """
        data_dir = ManagedFolder(self.spark, self.path, "data")
        if not self.keys:
            df.write.parquet(data_dir.path)
            return data_dir, 1
        stored_df, n_rows = write_with_metric(df, data_dir.path, F.count("*"))
        n_buckets = 1 << (n_rows // ROWS_PER_BUCKET).bit_length()
        if n_buckets == 1:
            return data_dir, 1
        bucketed_dir = ManagedFolder(self.spark, self.path, "data")
        bucketed_df = stored_df.select("*", self._bucket(n_buckets)).hint(
            "rebalance", "_bucket"
        )
        bucketed_df.write.partitionBy("_bucket").parquet(bucketed_dir.path)
        data_dir.remove()
        return bucketed_dir, n_buckets

    def _publish(
        self,
        base_version: _TableVersion,
        retained_dirs: dict[str, int],
        df: DataFrame,
        tier: int,
        batch_ids: Iterable[BatchId],
    ) -> None:
        data_dir, n_buckets = self._write(df)
        dir_name = data_dir.path.rpartition("/")[2]
        tiers = retained_dirs | {dir_name: tier}
        bucket_counts = base_version.n_buckets_by_folder | {dir_name: n_buckets}
        bucket_counts = {
            name: n for name, n in bucket_counts.items() if name in tiers and n > 1
        }
        version = _TableVersion(
            base_version.number + 1,
            tiers,
            base_version.last_batch_by_source | dict(batch_ids),
            bucket_counts,
        )
        manifest = write_json(
            self.spark,
            f"{self.path}/_versions/{version.number:012}.json",
            asdict(version),
        )
        self._own_folders[dir_name] = data_dir
        self._published.append((version, manifest))
        while len(self._published) > KEPT_VERSIONS:
            self._published.popleft()[1].remove()
        referenced_dirs = {
            name for version, _ in self._published for name in version.tier_by_folder
        }
        for expired_dir in self._own_folders.keys() - referenced_dirs:
            self._own_folders.pop(expired_dir).remove()
