"""Deduplicate passages across a corpus by compacting its De Bruijn graph.

Every window of `k` words is an edge from its first `k - 1` words to its last `k - 1`. A node is a
junction if its occurrences differ in the preceding or following word, counting a document boundary
as a word. Joining the junctions to the documents splits each into nonbranching paths. A window
always belongs to the same path, so deduplicating paths also deduplicates their windows.

Window hashes only determine split points. Paths are compared by a cryptographic digest of their
source text, so a window hash collision cannot remove a word.
"""

from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallymill.llm.arrays import (
    combine,
    ranges_to_mask,
    concat_ranges,
    get_bytes_and_offsets,
    mask_to_spans,
)
from tallymill.llm.chunks import Chunks, is_multivalued, find_multivalued_keys
from tallymill.llm.corpus import prepare_documents
from tallymill.llm.words import Words, window_hashes

WINDOW_WORDS = 20

_OCCURRENCES_SCHEMA = (
    "digest binary, doc_id bigint, start bigint, n_words bigint, n bigint"
)
_CLEANED_SCHEMA = (
    "doc_id bigint, n_words bigint, n_removed bigint,"
    " spans array<struct<start: bigint, end: bigint>>, text string"
)


def remove_repeats(docs: DataFrame, window_size: int = WINDOW_WORDS) -> DataFrame:
    """Remove every word covered by a window that also occurs earlier in the corpus.

    Words are split on ASCII whitespace and compared without normalization. Occurrences are ordered
    by `doc_id`, then start offset, and duplicates are detected on the input, before any removal.
    Returns `doc_id`, `n_words`, `n_removed`, the removed `spans` as zero-based word offsets, and
    `text`, the remaining words joined by single spaces.

    Null text is treated as empty, and texts shorter than the window keep all their words. Rows with
    a null `doc_id` are dropped, and the rest are deduplicated by `doc_id`.
    """

    def deduplicate_chunk(chunk: pa.Table, first_occurrences: pa.Table) -> pa.Table:
        chunk = chunk.sort_by("doc_id")
        words = Words.of(chunk["text"])
        doc_indices = np.searchsorted(
            chunk["doc_id"].to_numpy(), first_occurrences["doc_id"].to_numpy()
        )
        first_windows = (
            words.bounds[doc_indices] + first_occurrences["start"].to_numpy()
        )
        last_windows = (
            first_windows + first_occurrences["n_words"].to_numpy() - window_size
        )
        is_original = ranges_to_mask(first_windows, last_windows + 1, len(words.starts))
        window_starts = concat_ranges(
            words.bounds[:-1], np.maximum(words.counts - window_size + 1, 0)
        )
        duplicate_starts = window_starts[~is_original[window_starts]]
        is_removed = ranges_to_mask(
            duplicate_starts, duplicate_starts + window_size, len(words.starts)
        )
        return pa.table(
            {
                "doc_id": chunk["doc_id"],
                "n_words": words.counts,
                "n_removed": words.totals(is_removed),
                "spans": mask_to_spans(is_removed, words.bounds),
                "text": words.joined(~is_removed),
            }
        )

    chunks = Chunks.of(prepare_documents(docs))
    first_occurrences = _find_nonbranching_paths(chunks, window_size).select(
        "doc_id", "start", "n_words"
    )
    return chunks.join(
        chunks.addressed(first_occurrences), deduplicate_chunk, _CLEANED_SCHEMA
    )


def find_repeated_passages(
    docs: DataFrame, window_size: int = WINDOW_WORDS
) -> DataFrame:
    """Find passages that always repeat in full: first `doc_id`, `start`, `n_words`, count `n`."""
    return _find_nonbranching_paths(
        Chunks.of(prepare_documents(docs)), window_size
    ).filter(F.col("n") > 1)


def _find_nonbranching_paths(chunks: Chunks, window_size: int) -> DataFrame:
    """Return the earliest occurrence and occurrence count of each nonbranching path."""
    if window_size < 2:
        raise ValueError(f"a window has at least two words, not {window_size}")
    n_buckets = chunks.n_buckets

    def hash_nodes_and_contexts(chunk: pa.Table) -> tuple[np.ndarray, np.ndarray]:
        words = Words.of(chunk["text"])
        padded_hashes, doc_starts = words.padded(words.hashes(), 1)
        node_starts = concat_ranges(
            doc_starts,
            np.where(words.counts < window_size, 0, words.counts - window_size + 2),
        )
        context_hashes = combine(
            padded_hashes[node_starts - 1], padded_hashes[node_starts + window_size - 1]
        )
        return (
            window_hashes(padded_hashes, window_size - 1)[node_starts],
            context_hashes,
        )

    def split_at_junctions(chunk: pa.Table, junctions: pa.Table) -> pa.Table:
        chunk = chunk.sort_by("doc_id")
        words = Words.of(chunk["text"])
        edges = concat_ranges(
            words.bounds[:-1], np.maximum(words.counts - window_size + 1, 0)
        )
        src_hashes = window_hashes(words.hashes(), window_size - 1)[edges]
        is_doc_start = np.diff(edges, prepend=-window_size) > 1
        path_starts = np.flatnonzero(
            is_doc_start | is_multivalued(src_hashes, junctions, n_buckets)
        )
        lengths = np.diff(path_starts, append=len(edges)) + window_size - 1
        return _find_first_occurrences(
            chunk["doc_id"].to_numpy(), words, edges[path_starts], lengths
        )

    occurrences = chunks.join(
        find_multivalued_keys(chunks, hash_nodes_and_contexts),
        split_at_junctions,
        _OCCURRENCES_SCHEMA,
    )
    earliest = F.min(F.struct("doc_id", "start", "n_words")).alias("earliest")
    paths = occurrences.groupBy("digest").agg(earliest, F.sum("n").alias("n"))
    return paths.select("earliest.*", "n")


def _find_first_occurrences(
    doc_ids: np.ndarray, words: Words, starts: np.ndarray, lengths: np.ndarray
) -> pa.Table:
    """Deduplicate a chunk's paths by text, returning each one's first occurrence and count."""
    data, offsets = get_bytes_and_offsets(words.strings())
    text, first_seen = data.tobytes(), {}
    spans = enumerate(zip(offsets[starts].tolist(), offsets[starts + lengths].tolist()))
    canonical_indices = np.fromiter(
        (first_seen.setdefault(text[a:b], i) for i, (a, b) in spans), np.int64
    )
    first_indices, counts = np.unique(canonical_indices, return_counts=True)
    doc_indices = np.searchsorted(words.bounds, starts[first_indices], "right") - 1
    digests = [blake2b(path_text, digest_size=16).digest() for path_text in first_seen]
    return pa.table(
        {
            "digest": pa.array(digests, pa.binary()),
            "doc_id": doc_ids[doc_indices],
            "start": starts[first_indices] - words.bounds[doc_indices],
            "n_words": lengths[first_indices],
            "n": counts,
        }
    )
