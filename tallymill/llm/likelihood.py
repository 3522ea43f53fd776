"""Score documents by masked pseudo-log-likelihood under a model trained on the corpus.

Each word is predicted from its left and right context, and a document's score is the sum of those
log-probabilities (Salazar et al., ACL 2020). The network predicts a word's symbol: the most
frequent words each have their own, and the rest share one per shape (a hash of the word's prefix
and suffix). A word's probability given its symbol comes from the full vocabulary counts, which
remain a distributed DataFrame.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallymill.llm.arrays import concat_ranges, mix64, stable_argsort
from tallymill.llm.chunks import (
    PACKED_RECORDS_SCHEMA,
    Chunks,
    pack_records,
    unpack_records,
)
from tallymill.llm.corpus import prepare_documents
from tallymill.llm.training import Adam, train_and_average
from tallymill.llm.window_network import WindowNetwork
from tallymill.llm.words import Words, split_batches
from tallymill.sources.files import read_json, write_json
from tallymill.sources.sinks import write_table
from tallymill.sources.workspace import materialize

# The low-order bits of a word's key encode its shape.
N_SHAPES = 256

# Absolute discount subtracted from each count to reserve mass for unseen words of the same shape.
DISCOUNT = 0.75

_KEY_COUNT_DTYPE = np.dtype([("key", "<i8"), ("n", "<u4")])


class LanguageModel(NamedTuple):
    """A trained network, the `frequent` word keys, and a vocabulary of `key` and count `n`.

    `shape_totals` holds the total count of the infrequent words of each shape.
    """

    network: WindowNetwork
    parameters: np.ndarray
    frequent: np.ndarray
    shape_totals: np.ndarray
    vocabulary: DataFrame

    def save(self, path: str) -> None:
        """Write the model to a new directory."""
        write_table(self.vocabulary, f"{path}/vocabulary")
        payload = {
            name: np.asarray(value).tolist()
            for name, value in zip(self._fields, self[:-1])
        }
        write_json(self.vocabulary.sparkSession, f"{path}/network.json", payload)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "LanguageModel":
        """Load a saved model."""
        config, parameters, *int_fields = read_json(
            spark, f"{path}/network.json"
        ).values()
        arrays = [
            np.array(parameters, np.float32),
            *(np.array(field, np.int64) for field in int_fields),
        ]
        return cls(
            WindowNetwork(*config), *arrays, spark.read.parquet(f"{path}/vocabulary")
        )


def _distinct_keys(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct word keys and each word's index into them."""
    prefixes = words.data[words.starts] >> 5
    ends = words.ends
    affixes = (
        prefixes.astype(np.uint64) << 8 | words.data[ends - 2]
    ) << 8 | words.data[ends - 1]
    keys = words.hashes() * N_SHAPES + (mix64(affixes) & (N_SHAPES - 1))
    encoded = pa.array(keys.view(np.int64)).dictionary_encode()
    return encoded.dictionary.to_numpy(), encoded.indices.to_numpy()


def _lookup_indices(keys: np.ndarray, known_keys: np.ndarray) -> np.ndarray:
    """Return the index of each key in `known_keys`, or -1 if it is missing."""
    return pc.index_in(pa.array(keys), pa.array(known_keys)).fill_null(-1).to_numpy()


def _encode_symbols(keys: np.ndarray, frequent_keys: np.ndarray) -> np.ndarray:
    indices = _lookup_indices(keys, frequent_keys)
    return np.where(indices < 0, keys % N_SHAPES, N_SHAPES + indices)


def _assign_buckets(keys: np.ndarray, n_buckets: int) -> np.ndarray:
    return (keys >> 32) % n_buckets


def _count_words(texts: DataFrame) -> DataFrame:
    n_buckets = Chunks.of(texts).n_buckets

    def count_per_batch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches, "text"):
            keys, key_indices = _distinct_keys(Words.of(batch["text"]))
            records = np.empty(len(keys), _KEY_COUNT_DTYPE)
            records["key"], records["n"] = keys, np.bincount(key_indices)
            yield from pack_records(
                0, _assign_buckets(keys, n_buckets), records
            ).to_batches()

    def merge_counts(partial_counts: pa.Table) -> pa.Table:
        records, _ = unpack_records(partial_counts, _KEY_COUNT_DTYPE)
        encoded = pa.array(records["key"].copy()).dictionary_encode()
        totals = np.bincount(encoded.indices.to_numpy(), records["n"]).astype(np.int64)
        return pa.table({"key": encoded.dictionary, "n": totals})

    partial_counts = texts.mapInArrow(count_per_batch, PACKED_RECORDS_SCHEMA)
    return partial_counts.groupBy("bucket").applyInArrow(
        merge_counts, "key bigint, n bigint"
    )


def train_language_model(
    docs: DataFrame,
    network: WindowNetwork = WindowNetwork(),
    *,
    n_epochs: int = 1,
    n_merges: int = 4,
    batch_words: int = 2048,
    learning_rate: float = 0.01,
    seed: int = 0,
) -> LanguageModel:
    """Build the vocabulary and train the network on every word of the corpus in each epoch.

    Each epoch divides the documents into `n_merges` random splits. All tasks start a split from the
    same parameters, which are averaged afterwards. IDs and nulls are handled as in
    `score_documents`.
    """
    if network.n_symbols < N_SHAPES:
        raise ValueError(f"the network needs at least {N_SHAPES} symbols")
    texts = prepare_documents(docs)
    vocabulary = materialize(_count_words(texts), "vocabulary")
    top_words = (
        vocabulary.orderBy(F.desc("n"), "key")
        .limit(network.n_symbols - N_SHAPES)
        .collect()
    )
    frequent_keys, frequencies = np.array(top_words, np.int64).reshape(-1, 2).T.copy()
    counts_by_shape = dict(
        vocabulary.groupBy(F.pmod("key", F.lit(N_SHAPES))).agg(F.sum("n")).collect()
    )
    shape_totals = np.array(
        [counts_by_shape.get(shape, 0) for shape in range(N_SHAPES)]
    )
    np.subtract.at(shape_totals, frequent_keys % N_SHAPES, frequencies)

    def train_partition(
        parameters: np.ndarray, batches: Iterator[pa.RecordBatch]
    ) -> int:
        optimizer = Adam(parameters, learning_rate)
        rng = np.random.default_rng(seed)
        n_words = 0
        for batch in split_batches(batches, "text"):
            words = Words.of(batch["text"])
            keys, key_indices = _distinct_keys(words)
            symbols = _encode_symbols(keys, frequent_keys)[key_indices]
            sequence, doc_starts = words.padded(
                symbols, network.reach, network.n_symbols
            )
            positions = rng.permutation(concat_ranges(doc_starts, words.counts))
            network.train(parameters, optimizer, sequence, positions, batch_words)
            n_words += len(positions)
        return n_words

    symbol_counts = np.ones(network.n_symbols)
    symbol_counts[: N_SHAPES + len(frequent_keys)] += np.concatenate(
        [shape_totals, frequencies]
    )
    parameters = network.initial_parameters(symbol_counts, seed)
    for epoch in range(n_epochs):
        split_col = F.pmod(
            F.xxhash64(F.lit(seed), F.lit(epoch), "doc_id"), F.lit(n_merges)
        )
        for split_id in range(n_merges):
            parameters = train_and_average(
                texts.filter(split_col == split_id), parameters, train_partition
            )
    return LanguageModel(network, parameters, frequent_keys, shape_totals, vocabulary)


def score_documents(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Return `n_words`, the pseudo `log_likelihood` in nats, and `perplexity` for each `doc_id`.

    Text is split on ASCII whitespace without normalisation, and every word is scored. An
    out-of-vocabulary word gets the probability of a word of the same shape that was seen once. Null
    or blank text has a log-likelihood of 0 and a null perplexity. Rows with a null `doc_id` are
    dropped, and the rest are deduplicated by `doc_id`.
    """
    network, parameters, frequent_keys, shape_totals, vocabulary = model
    chunks = Chunks.of(prepare_documents(docs))
    n_buckets = chunks.n_buckets

    def build_requests(chunk: pa.Table) -> pa.Table:
        keys, _ = _distinct_keys(Words.of(chunk.sort_by("doc_id")["text"]))
        return pack_records(
            chunk["chunk"][0].as_py(), _assign_buckets(keys, n_buckets), keys
        )

    def lookup_counts(
        bucket: tuple[pa.Scalar], requests: pa.Table, vocab: pa.Table
    ) -> pa.Table:
        keys, chunk_ids = unpack_records(requests, np.int64)
        counts = np.append(vocab["n"].to_numpy(), 0)[
            _lookup_indices(keys, vocab["key"].to_numpy())
        ]
        return pack_records(chunk_ids, bucket[0].as_py(), counts.astype(np.float32))

    def score_chunk(chunk: pa.Table, responses: pa.Table) -> pa.Table:
        chunk = chunk.sort_by("doc_id")
        words = Words.of(chunk["text"])
        keys, key_indices = _distinct_keys(words)
        symbols = _encode_symbols(keys, frequent_keys)
        counts = np.empty(len(keys))
        # Each bucket returns its counts in request order.
        request_order = stable_argsort(_assign_buckets(keys, n_buckets))
        counts[request_order], _ = unpack_records(
            responses.sort_by("bucket"), np.float32
        )
        p_given_shape = (np.maximum(counts, 1) - DISCOUNT) / np.maximum(
            shape_totals[keys % N_SHAPES], 1
        )
        sequence, doc_starts = words.padded(
            symbols[key_indices], network.reach, network.n_symbols
        )
        log_probs = network.log_probabilities(
            parameters, sequence, concat_ranges(doc_starts, words.counts)
        )
        log_probs += np.where(symbols < N_SHAPES, np.log(p_given_shape), 0)[key_indices]
        scores = np.bincount(words.owners(), log_probs, len(chunk)).astype(float)
        return pa.table(
            {
                "doc_id": chunk["doc_id"],
                "n_words": words.counts,
                "log_likelihood": scores,
            }
        )

    bucketed_vocab = vocabulary.withColumn(
        "bucket", F.pmod(F.shiftright("key", 32), F.lit(n_buckets))
    )
    requests = chunks.apply(build_requests, PACKED_RECORDS_SCHEMA).groupBy("bucket")
    responses = requests.cogroup(bucketed_vocab.groupBy("bucket")).applyInArrow(
        lookup_counts, PACKED_RECORDS_SCHEMA
    )
    scored = chunks.join(
        responses, score_chunk, "doc_id bigint, n_words bigint, log_likelihood double"
    )
    return scored.withColumn(
        "perplexity", F.exp(-F.try_divide("log_likelihood", "n_words"))
    )
