"""Detect benchmark contamination in training documents, using one FM-index per corpus shard.

The index is a table with one row per shard of a few megabytes. It is independent of the benchmark,
so it can be persisted and reused across benchmarks. No text is shuffled.
"""

from collections.abc import Callable, Iterator
from functools import partial, reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallymill.llm.arrays import (
    group_into_lists,
    lengths_to_offsets,
    ranges_to_mask,
    from_bytes,
    concat_ranges,
    get_bytes_and_offsets,
    mask_to_spans,
    to_contiguous_array,
)
from tallymill.llm.corpus import prepare_documents, with_cumulative_offsets
from tallymill.llm.fm_index import FmIndex
from tallymill.llm.words import BATCH_BYTES, LOWERCASE_ALNUM_TABLE, Words, split_batches
from tallymill.sources.workspace import (
    materialize,
    materialize_with_metric,
    new_scratch_path,
)

BLOCK_BYTES = 8 << 20
SHARDS_PER_FILE = 64

_END, _BETWEEN_TEXTS, _FIRST_WORD = range(3)
_SPANS = "array<struct<start: bigint, end: bigint>>"
_SHARDS = "doc_ids array<bigint>, n_words array<bigint>, vocabulary string, planes binary, samples binary"
_FINDINGS = f"doc_id bigint, n_words bigint, spans {_SPANS}, item_ids array<string>"

Batches = Iterator[pa.RecordBatch]


class _Phrases(NamedTuple):
    """Dictionary-encoded word n-grams of the benchmark items.

    N-gram `i` is `symbols[starts[i]:][:lengths[i]]` and belongs to `item_ids[items[i]]`.
    """

    vocabulary: pa.Array
    symbols: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray
    items: np.ndarray
    item_ids: pa.Array

    @classmethod
    def of(cls, items: pa.Table, window: int) -> "_Phrases":
        words = Words.of(items["text"], LOWERCASE_ALNUM_TABLE)
        encoded = words.strings().dictionary_encode()
        n_ngrams = np.maximum(words.counts - window + 1, np.minimum(words.counts, 1))
        item_idx = np.repeat(np.arange(len(items)), n_ngrams)
        starts = concat_ranges(words.bounds[:-1], n_ngrams)
        lengths = np.minimum(words.counts, window)
        symbols = encoded.indices.to_numpy()
        item_ids = to_contiguous_array(items["item_id"])
        return cls(
            encoded.dictionary, symbols, starts, lengths[item_idx], item_idx, item_ids
        )


def _shards(batches: Batches, shard_bytes: int = BATCH_BYTES) -> Batches:
    for batch in split_batches(batches, "text", max_bytes=shard_bytes):
        words = Words.of(batch["text"], LOWERCASE_ALNUM_TABLE)
        encoded = words.strings().dictionary_encode()
        symbols, _ = words.padded(
            encoded.indices.to_numpy() + _FIRST_WORD, 1, _BETWEEN_TEXTS
        )
        symbols[-1] = _END
        index = FmIndex.of(symbols)
        vocab_bytes, offsets = get_bytes_and_offsets(encoded.dictionary)
        yield pa.record_batch(
            {
                "doc_ids": [batch["doc_id"].to_numpy()],
                "n_words": [words.counts],
                "vocabulary": from_bytes(vocab_bytes, offsets[[0, -1]], pa.string()),
                "planes": [index.planes.tobytes()],
                "samples": [index.samples.tobytes()],
            }
        )


def build_index(docs: DataFrame, shard_bytes: int = BATCH_BYTES) -> DataFrame:
    """Build a word-level FM-index per roughly `shard_bytes` of text. Documents are never split."""
    return prepare_documents(docs).mapInArrow(
        partial(_shards, shard_bytes=shard_bytes), _SHARDS
    )


def write_index(docs: DataFrame, path: str) -> DataFrame:
    """Build the index, write it to Parquet and return the stored table.

    Each file holds only a few shards, because readers load many rows per batch.
    """
    build_index(docs).write.option("maxRecordsPerFile", SHARDS_PER_FILE).parquet(path)
    return docs.sparkSession.read.schema(_SHARDS).parquet(path)


def _search_shard(shard: pa.RecordBatch, phrases: _Phrases) -> pa.RecordBatch:
    n_words = shard["n_words"].flatten().to_numpy()
    doc_offsets = lengths_to_offsets(n_words + 1) + 1
    planes, samples = (
        get_bytes_and_offsets(shard[name])[0] for name in ("planes", "samples")
    )
    index = FmIndex(doc_offsets[-1], planes.view("<u8"), samples.view("<u4"))

    vocabulary = Words.of(shard["vocabulary"]).strings()
    shard_symbols = pc.add(
        pc.index_in(phrases.vocabulary, vocabulary), _FIRST_WORD
    ).fill_null(-1)
    symbols = shard_symbols.to_numpy()[phrases.symbols]
    first_rows, n_rows = index.search(symbols, phrases.starts, phrases.lengths)

    # Deduplicate the matched n-grams so each is located once, however many items contain it.
    matched = np.flatnonzero(n_rows)
    dedup_keys = phrases.lengths[matched] * index.size + first_rows[matched]
    _, unique_idx, phrase_ids = np.unique(
        dedup_keys, return_index=True, return_inverse=True
    )
    deduped = matched[unique_idx]
    hit_phrase_ids = np.repeat(np.arange(len(deduped)), n_rows[deduped])
    starts = index.locate(concat_ranges(first_rows[deduped], n_rows[deduped]))
    is_hit = ranges_to_mask(
        starts, starts + phrases.lengths[deduped][hit_phrase_ids], index.size
    )

    doc_hits = pa.table(
        {
            "phrase": hit_phrase_ids,
            "doc": np.searchsorted(doc_offsets, starts, "right") - 1,
        }
    )
    item_hits = pa.table({"phrase": phrase_ids, "item": phrases.items[matched]})
    doc_hits, item_hits = (
        _distinct(table, *table.column_names) for table in (doc_hits, item_hits)
    )
    doc_items = doc_hits.join(item_hits, "phrase", join_type="inner", use_threads=False)
    doc_items = _distinct(doc_items, "doc", "item").sort_by("doc")
    item_ids = phrases.item_ids.take(doc_items["item"].to_numpy())
    return pa.record_batch(
        {
            "doc_id": shard["doc_ids"].flatten(),
            "n_words": n_words,
            "spans": mask_to_spans(is_hit, doc_offsets),
            "item_ids": group_into_lists(
                doc_items["doc"].to_numpy(), item_ids, len(n_words)
            ),
        }
    )


def _distinct(table: pa.Table, *columns: str) -> pa.Table:
    return table.group_by(columns, use_threads=False).aggregate([])


def _search(
    df: DataFrame,
    to_shards: Callable[[Batches], Batches],
    items: DataFrame,
    window: int,
) -> DataFrame:
    phrases = _Phrases.of(items.select("item_id", "text").toArrow(), window)

    def search_shards(batches: Batches) -> Batches:
        for batch in to_shards(batches):
            for row in range(len(batch)):
                yield _search_shard(batch.slice(row, 1), phrases)

    return df.mapInArrow(search_shards, _FINDINGS)


def _split_benchmark(benchmark: DataFrame, block_bytes: int) -> list[DataFrame]:
    """Split the benchmark into blocks of at most `block_bytes`, excluding each one's last item."""
    items = benchmark.select(
        F.col("item_id").cast("string"), F.col("text").cast("string")
    )
    size = F.octet_length(F.concat_ws(" ", "item_id", "text")) + 1
    (total_bytes,) = items.agg(F.zeroifnull(F.sum(size))).first()
    if total_bytes <= block_bytes:
        return [items]
    assigned = with_cumulative_offsets(
        items.distinct(), [], F.xxhash64("item_id", "text"), size
    )
    assigned = assigned.withColumn("block", F.floor(F.col("offset") / block_bytes))
    assigned, block_ids = materialize_with_metric(
        assigned, "benchmark", F.collect_set("block")
    )
    return [assigned.filter(F.col("block") == block_id) for block_id in block_ids]


def _merged(spans: Column) -> Column:
    """Sort the spans and merge overlapping or adjacent ones."""

    def merge_span(acc: Column, span: Column) -> Column:
        last = F.try_element_at(acc, F.lit(-1))
        extended = last.withField("end", F.greatest(last.end, span.end))
        merged = F.array_append(F.slice(acc, 1, F.size(acc) - 1), extended)
        return F.when(span.start <= last.end, merged).otherwise(
            F.array_append(acc, span)
        )

    return F.aggregate(F.array_sort(spans), F.array().cast(_SPANS), merge_span)


class ContaminationRule(NamedTuple):
    """The n-gram size in words, and the minimum percentage of matched words to flag a document."""

    window: int = 13
    min_percent: int = 5


def find_contamination(
    docs: DataFrame, benchmark: DataFrame, rule: ContaminationRule = ContaminationRule()
) -> DataFrame:
    """Find each document's n-gram overlap with a benchmark table of `item_id` and `text`.

    Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z lowercased. An n-gram
    is `rule.window` consecutive words of an item, or the whole item if it is shorter. A word is
    matched if it falls within any occurrence of an n-gram. The result has `doc_id`, `n_words`,
    `n_hit`, the merged `spans` of matched words, the matching `item_ids` as sorted strings, and a
    `contaminated` flag. Each shard is indexed once: it is searched by the task that indexed it, or
    persisted if the benchmark is split into multiple blocks.

    Null texts have no words. Duplicate item ids count once, and an item with a null id matches
    words but is not listed. Documents with a null `doc_id` are dropped, and the rest are
    deduplicated by `doc_id`.
    """
    blocks = _split_benchmark(benchmark, BLOCK_BYTES)
    if len(blocks) == 1:
        return _search_blocks(prepare_documents(docs), _shards, blocks, rule)
    index = write_index(docs, new_scratch_path(docs.sparkSession, "index"))
    return _search_blocks(index, iter, blocks, rule)


def search_index(
    index: DataFrame,
    benchmark: DataFrame,
    rule: ContaminationRule = ContaminationRule(),
) -> DataFrame:
    """Like `find_contamination`, but use a stored index to avoid reindexing for each benchmark."""
    return _search_blocks(index, iter, _split_benchmark(benchmark, BLOCK_BYTES), rule)


def _search_blocks(
    df: DataFrame,
    to_shards: Callable[[Batches], Batches],
    blocks: list[DataFrame],
    rule: ContaminationRule,
) -> DataFrame:
    """Send the benchmark to the tasks in size-bounded blocks, and search every shard for each."""
    window, min_percent = rule
    if len(blocks) == 1:
        matches = _search(df, to_shards, blocks[0], window)
    else:
        block_matches = [
            materialize(_search(df, to_shards, block, window), "findings")
            for block in blocks
        ]
        matches = reduce(DataFrame.union, block_matches).groupBy("doc_id", "n_words")
        matches = matches.agg(
            _merged(F.flatten(F.collect_list("spans"))).alias("spans"),
            F.flatten(F.collect_list("item_ids")).alias("item_ids"),
        )
    n_hit = F.aggregate(
        "spans", F.lit(0).cast("bigint"), lambda acc, span: acc + span.end - span.start
    )
    item_ids = F.array_sort(F.array_distinct(F.array_compact("item_ids"))).alias(
        "item_ids"
    )
    result = matches.select(
        "doc_id", "n_words", n_hit.alias("n_hit"), "spans", item_ids
    )
    threshold = F.greatest(min_percent * F.col("n_words"), F.lit(1))
    return result.withColumn("contaminated", 100 * F.col("n_hit") >= threshold)


def remove_spans(text: Column, spans: Column) -> Column:
    """Remove the word `spans` found by `search_index` from `text`. Null text becomes empty."""

    def remove_from_batch(texts: pa.Array, span_lists: pa.Array) -> pa.Array:
        words, (data, offsets) = Words.of(
            texts, LOWERCASE_ALNUM_TABLE
        ), get_bytes_and_offsets(texts)
        text_idx = pc.list_parent_indices(span_lists).to_numpy()
        flat_spans = span_lists.flatten()
        starts, ends = (
            words.bounds[text_idx] + flat_spans.field(name).to_numpy()
            for name in ("start", "end")
        )
        # Word offsets include one separator per preceding text, so subtract the text index.
        keep = ~ranges_to_mask(
            words.starts[starts] - text_idx, words.ends[ends - 1] - text_idx, len(data)
        )
        return from_bytes(data[keep], lengths_to_offsets(keep)[offsets], pa.string())

    def remove_spans_udf(texts: pa.Array, span_lists: pa.Array) -> pa.Array:
        batches = split_batches(
            [pa.record_batch({"text": texts, "spans": span_lists})], "text"
        )
        return pa.concat_arrays(
            [remove_from_batch(*batch.columns) for batch in batches]
        )

    return F.arrow_udf(remove_spans_udf, "string")(text, spans)
