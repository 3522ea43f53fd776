"""Group small per-word records across the corpus without creating a Spark row for each.

Documents are hash-partitioned into chunks of a few megabytes, and keys into buckets of a few
million records. The records for each (chunk, bucket) pair are packed into a single binary value for
the shuffle, and each bucket's results are returned the same way. A chunk emits each key once, so a
hot key causes no more skew than in any aggregation with a map-side combine.
"""

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallymill.llm.arrays import from_bytes, get_bytes_and_offsets, runs, stable_argsort
from tallymill.session import get_shuffle_partitions

CHUNK_BYTES = 2 << 20
CHUNKS_PER_BUCKET = 3
PACKED_RECORDS_SCHEMA = "chunk bigint, bucket bigint, records binary"

_ROW_BYTES = 32
_HALF_BITS = np.uint64(32)
_LOW_HALF_MASK = np.uint64((1 << 32) - 1)
_MULTI_VALUE_SENTINEL = 0


@dataclass(frozen=True)
class Chunks:
    """Documents hash-partitioned into chunks by `doc_id`. The chunk count never affects results."""

    docs: DataFrame
    n_chunks: int
    n_buckets: int

    @classmethod
    def of(cls, docs: DataFrame) -> "Chunks":
        """Choose the chunk and bucket counts from the total size of the `text` column."""
        (n_bytes,) = docs.agg(
            F.zeroifnull(F.sum(F.octet_length("text") + _ROW_BYTES))
        ).first()
        min_chunks = n_bytes // CHUNK_BYTES + 1
        n_partitions = get_shuffle_partitions(docs.sparkSession)
        return cls(
            docs,
            max(min_chunks, n_partitions),
            max(min_chunks // CHUNKS_PER_BUCKET, n_partitions),
        )

    def addressed(self, df: DataFrame) -> DataFrame:
        """Add a `chunk` column derived from the hash of `doc_id`."""
        return df.withColumn(
            "chunk", F.pmod(F.xxhash64("doc_id"), F.lit(self.n_chunks))
        )

    def apply(self, func: Callable[[pa.Table], pa.Table], schema: str) -> DataFrame:
        """Apply `func` to the documents in each chunk."""
        return self.addressed(self.docs).groupBy("chunk").applyInArrow(func, schema)

    def join(
        self, df: DataFrame, func: Callable[[pa.Table, pa.Table], pa.Table], schema: str
    ) -> DataFrame:
        """Cogroup the documents with `df` by `chunk` and apply `func` to each pair of groups."""
        cogrouped = (
            self.addressed(self.docs).groupBy("chunk").cogroup(df.groupBy("chunk"))
        )
        return cogrouped.applyInArrow(func, schema)


def pack_records(
    chunk_ids: np.ndarray | int, bucket_ids: np.ndarray | int, records: np.ndarray
) -> pa.Table:
    """Pack records into one binary value per (chunk, bucket) pair.

    All records must share either the same chunk or the same bucket.
    """
    chunk_ids, bucket_ids = (
        np.broadcast_to(x, len(records)).astype(np.int64)
        for x in (chunk_ids, bucket_ids)
    )
    order = stable_argsort(chunk_ids + bucket_ids)
    starts, _ = runs((chunk_ids + bucket_ids)[order])
    offsets = np.append(starts, len(records)) * records.itemsize
    packed = from_bytes(records[order].view(np.uint8), offsets, pa.binary())
    first_indices = order[starts]
    return pa.table(
        {
            "chunk": chunk_ids[first_indices],
            "bucket": bucket_ids[first_indices],
            "records": packed,
        }
    )


def unpack_records(
    packed: pa.Table, dtype: np.dtype | type
) -> tuple[np.ndarray, np.ndarray]:
    """Return the unpacked records and the chunk ID of each."""
    data, offsets = get_bytes_and_offsets(packed["records"])
    records = data.view(dtype)
    return records, np.repeat(
        packed["chunk"].to_numpy(), np.diff(offsets) // records.itemsize
    )


def _compact_keys(hashes: np.ndarray, n_buckets: int) -> np.ndarray:
    """Reduce hashes to a bucket ID (high 32 bits) and a key within that bucket (low 32 bits)."""
    return hashes % np.uint64(n_buckets << 32)


def find_multivalued_keys(
    chunks: Chunks, extract_pairs: Callable[[pa.Table], tuple[np.ndarray, np.ndarray]]
) -> DataFrame:
    """Return packed records listing each chunk's keys that have multiple values across the corpus.

    `extract_pairs` returns a chunk's hashed keys and values. Records store 32 bits of each, so about
    one key in 4,000 is a false positive, and about one pair of values in four billion collides.
    """
    n_buckets = chunks.n_buckets

    def map_chunk(docs: pa.Table) -> pa.Table:
        hashes, values = extract_pairs(docs)
        keys = _compact_keys(hashes, n_buckets)
        order = stable_argsort(keys)
        starts, _ = runs(keys[order])
        combined_values = _single_value_per_group(
            np.maximum(values & _LOW_HALF_MASK, _MULTI_VALUE_SENTINEL + 1)[order],
            starts,
        )
        keys = keys[order[starts]]
        return pack_records(
            docs["chunk"][0].as_py(),
            keys >> _HALF_BITS,
            keys << _HALF_BITS | combined_values,
        )

    def reduce_bucket(packed: pa.Table) -> pa.Table:
        records, chunk_ids = unpack_records(packed, np.uint64)
        order = stable_argsort(records >> _HALF_BITS)
        records = records[order]
        starts, lengths = runs(records >> _HALF_BITS)
        multivalued_mask = np.repeat(
            _single_value_per_group(records & _LOW_HALF_MASK, starts)
            == _MULTI_VALUE_SENTINEL,
            lengths,
        )
        bucket_id = packed["bucket"][0].as_py()
        keys = np.uint64(bucket_id << 32) | records[multivalued_mask] >> _HALF_BITS
        return pack_records(chunk_ids[order[multivalued_mask]], bucket_id, keys)

    return (
        chunks.apply(map_chunk, PACKED_RECORDS_SCHEMA)
        .groupBy("bucket")
        .applyInArrow(reduce_bucket, PACKED_RECORDS_SCHEMA)
    )


def _single_value_per_group(values: np.ndarray, starts: np.ndarray) -> np.ndarray:
    min_values = np.minimum.reduceat(values, starts)
    return np.where(
        min_values == np.maximum.reduceat(values, starts),
        min_values,
        _MULTI_VALUE_SENTINEL,
    )


def is_multivalued(hashes: np.ndarray, packed: pa.Table, n_buckets: int) -> np.ndarray:
    """Return a mask of the chunk's keys that appear in its `find_multivalued_keys` output."""
    multivalued_keys, _ = unpack_records(packed, np.uint64)
    mask = pc.is_in(
        _compact_keys(hashes, n_buckets), value_set=pa.array(multivalued_keys)
    )
    return mask.to_numpy(zero_copy_only=False)
