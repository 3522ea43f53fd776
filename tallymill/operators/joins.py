"""Equi-joins that remain parallel under key skew.

A side within the session's broadcast threshold is broadcast. Otherwise, hot keys are detected by
sampling and salted. Adaptive query execution alone is not enough: it does not split a join whose
input comes from an aggregate, and it misses skew from duplicate rows because they compress so well.
"""

from collections import defaultdict
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallymill.operators.aggregates import count_by
from tallymill.session import fits_broadcast, get_shuffle_partitions

SAMPLE_FRACTION = 0.01
MIN_ROWS_PER_SHARD = 5_000
SHARDS_PER_PARTITION = 4

JoinKeys = str | Sequence[str]


def _as_list(keys: JoinKeys) -> list[str]:
    return [keys] if isinstance(keys, str) else list(keys)


def _key_hash(keys: JoinKeys) -> Column:
    return F.xxhash64(*_as_list(keys))


def _require_same_types(left: DataFrame, right: DataFrame, keys: JoinKeys) -> None:
    """Raise `TypeError` if a join key's type differs between the two sides.

    Hot keys are identified by hash, and equal values of different types hash differently.
    """
    for key in _as_list(keys):
        if left.schema[key].simpleString() != right.schema[key].simpleString():
            raise TypeError(f"the join key {key} must have the same type on both sides")


def find_hot_keys(df: DataFrame, keys: JoinKeys) -> dict[int, int]:
    """Return the shard count, by key hash, for each key with more rows than fit in one shard.

    A shard is a fixed fraction of all rows, so the result has fewer entries than there are shards,
    regardless of table size. A table that is small enough to broadcast has no hot keys.
    """
    if fits_broadcast(df):
        return {}
    sample = df.select(_key_hash(keys).alias("key")).sample(SAMPLE_FRACTION, seed=0)
    counts = count_by(sample, "key")
    n_shards = SHARDS_PER_PARTITION * get_shuffle_partitions(df.sparkSession)
    rows_per_shard = F.greatest(
        F.sum("n") / n_shards, F.lit(MIN_ROWS_PER_SHARD * SAMPLE_FRACTION)
    )
    shard_counts = counts.select(
        "key", F.ceil(F.col("n") / counts.select(rows_per_shard).scalar()).alias("n")
    )
    return dict(shard_counts.filter(F.col("n") > 1).collect())


@dataclass(frozen=True)
class Salt:
    """An extra join column that distributes the rows of each hot key across several shards."""

    keys: JoinKeys
    shards_by_hash: Mapping[int, int]
    name: str = "_salt"

    @property
    def columns(self) -> list[str]:
        """The salt columns to add to the join keys; empty if there are no hot keys."""
        return [self.name] if self.shards_by_hash else []

    def deal(self, df: DataFrame) -> DataFrame:
        """Assign each row to one shard of its key, deterministically across task retries."""
        if not self.shards_by_hash:
            return df
        row_hash = F.hash(*df.columns, F.spark_partition_id())
        return df.withColumn(self.name, self._if_hot(F.pmod(row_hash, self._n_shards)))

    def copy(self, df: DataFrame) -> DataFrame:
        """Replicate each row to every shard of its key."""
        if not self.shards_by_hash:
            return df
        last_shard = self._if_hot(self._n_shards - 1)
        return df.withColumn(self.name, F.explode(F.sequence(F.lit(0), last_shard)))

    @property
    def is_hot(self) -> Column:
        """Whether a row has one of the hot keys."""
        return _key_hash(self.keys).isin(*self.shards_by_hash)

    def _if_hot(self, value: Column) -> Column:
        return F.when(self.is_hot, value).otherwise(0)

    @cached_property
    def _n_shards(self) -> Column:
        """A hot key's shard count, rounded up to a power of two so a few `isin` checks suffice."""
        tiers = defaultdict(list)
        for key_hash, n_shards in self.shards_by_hash.items():
            tiers[1 << (n_shards - 1).bit_length()].append(key_hash)
        return F.coalesce(
            *(F.when(_key_hash(self.keys).isin(tiers[n]), n) for n in tiers)
        )


def join_dimension(
    facts: DataFrame,
    dimension: DataFrame,
    on: JoinKeys,
    how: str = "inner",
    sample_from: DataFrame | None = None,
) -> DataFrame:
    """Inner or left join a fact table (many rows per key) to a dimension (few rows per key).

    `sample_from` is a table with the same keys as `facts` that is cheaper to sample for hot keys.
    """
    if how not in ("inner", "left", "left_semi", "left_anti"):
        raise ValueError(
            f"a lookup cannot be a {how} join, since it may copy dimension rows"
        )
    _require_same_types(facts, dimension, on)
    if fits_broadcast(dimension):
        return facts.join(F.broadcast(dimension), _as_list(on), how)
    salt = Salt(on, find_hot_keys(facts if sample_from is None else sample_from, on))
    joined = salt.deal(facts).join(
        salt.copy(dimension), _as_list(on) + salt.columns, how
    )
    return joined.drop(salt.name)


def join_many_to_many(left: DataFrame, right: DataFrame, on: JoinKeys) -> DataFrame:
    """Inner join two tables, handling hot keys on either or both sides."""
    if fits_broadcast(right) or fits_broadcast(left):
        return left.join(right, _as_list(on))
    _require_same_types(left, right, on)
    left_salt = Salt(on, find_hot_keys(left, on), "_row")
    right_salt = Salt(on, find_hot_keys(right, on), "_column")
    join_keys = _as_list(on) + left_salt.columns + right_salt.columns
    joined = right_salt.copy(left_salt.deal(left)).join(
        left_salt.copy(right_salt.deal(right)), join_keys
    )
    return joined.drop(left_salt.name, right_salt.name)
