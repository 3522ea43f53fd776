"""Word embeddings from co-occurrence counts.

Embeddings are computed by factorizing the word-context matrix of positive pointwise mutual
information (Levy, Goldberg and Dagan, "Improving Distributional Similarity with
Lessons Learned from Word Embeddings", 2015). Signed feature hashing first maps contexts to a fixed
number of buckets. Only the buckets' Gram matrix is collected to the driver, so unlike with Spark's
Word2Vec, the vocabulary does not have to fit on one machine.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.ml.functions import array_to_vector
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallymill.functions.matrices import matrix_to_lists
from tallymill.functions.text import alnum_tokens
from tallymill.operators.aggregates import count_by, sum_by
from tallymill.operators.edges import symmetrize_edges, join_vertex_attributes
from tallymill.sources.workspace import materialize, materialize_with_metric

N_BUCKETS = 512
CONTEXT_SMOOTHING = 0.75

# PMI floor for contexts no more likely than chance, and an epsilon to prevent zero vectors.
MIN_INFORMATION = 1e-3
_EPSILON = 1e-12


def fit_word_vectors(lines: DataFrame, size: int = 64, window: int = 2) -> DataFrame:
    """Fit a unit-length `vector` for each `word` with at least one co-occurrence.

    Words co-occur if they are at most `window` tokens apart on the same line.
    """
    profiles = materialize(_build_context_profiles(lines, window), "context-profiles")
    _, eigenvectors = np.linalg.eigh(_compute_gram_matrix(profiles))
    project = partial(_project_batches, eigenvectors[:, ::-1][:, :size])
    return profiles.mapInArrow(project, "word string, vector array<float>")


def _count_cooccurrences(lines: DataFrame, window: int) -> DataFrame:
    shifted = [
        F.slice("word", d + 1, F.size("word")).alias("other")
        for d in range(1, window + 1)
    ]
    pairs = F.concat(
        *(F.arrays_zip("word", context_words) for context_words in shifted)
    )
    tokenized = lines.select(alnum_tokens(F.col("line")).alias("word"))
    cooccurrences = tokenized.select(F.inline(pairs)).dropna()
    pair_key = F.least("word", "other").alias("v1"), F.greatest("word", "other").alias(
        "v2"
    )
    return count_by(cooccurrences, *pair_key)


def _build_context_profiles(lines: DataFrame, window: int) -> DataFrame:
    """Build a sparse context `profile` per `word`, with at most `N_BUCKETS` bucket-weight pairs."""
    counts = materialize(_count_cooccurrences(lines, window), "neighbor-counts")
    totals = sum_by(symmetrize_edges(counts).select("src", "n"), "src").toDF(
        "vertex", "total"
    )
    smoothed_sum = F.sum(F.col("total") ** CONTEXT_SMOOTHING)
    totals, context_total = materialize_with_metric(totals, "word-totals", smoothed_sum)
    counts_with_totals = join_vertex_attributes(
        symmetrize_edges(counts), totals, ("src", "dst")
    )

    context_prob = F.col("dst_total") ** CONTEXT_SMOOTHING / F.lit(context_total).cast(
        "double"
    )
    pmi = F.ln(F.col("n") / F.col("src_total") / context_prob)
    sign = F.signum(F.xxhash64("dst"))
    hashed_features = counts_with_totals.select(
        F.col("src").alias("word"),
        F.pmod(F.hash("dst"), F.lit(N_BUCKETS)).alias("bucket"),
        (F.greatest(pmi, F.lit(MIN_INFORMATION)) * sign).alias("weight"),
    )
    profile = F.collect_list(F.struct("bucket", "weight")).alias("profile")
    return sum_by(hashed_features, "word", "bucket").groupBy("word").agg(profile)


def _to_normalized_rows(profiles: pa.Array) -> np.ndarray:
    buckets, weights = (column.to_numpy() for column in profiles.flatten().flatten())
    rows = np.full((len(profiles), N_BUCKETS), _EPSILON)
    rows[np.repeat(np.arange(len(profiles)), profiles.value_lengths()), buckets] = (
        weights
    )
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def _compute_partial_gram(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    gram = np.zeros((N_BUCKETS, N_BUCKETS))
    for batch in batches:
        rows = _to_normalized_rows(batch["profile"])
        gram += rows.T @ rows
    yield pa.record_batch(
        {"bucket": np.arange(N_BUCKETS), "products": matrix_to_lists(gram)}
    )


def _compute_gram_matrix(profiles: DataFrame) -> np.ndarray:
    partial_grams = profiles.mapInArrow(
        _compute_partial_gram, "bucket bigint, products array<double>"
    )
    sums = partial_grams.groupBy("bucket").agg(
        Summarizer.sum(array_to_vector(F.col("products")))
    )
    gram = np.zeros((N_BUCKETS, N_BUCKETS))
    for bucket, products in sums.collect():
        gram[bucket] = products.toArray()
    return gram


def _project_batches(
    axes: np.ndarray, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        vectors = _to_normalized_rows(batch["profile"]) @ axes + _EPSILON
        unit_vectors = (
            vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
        ).astype(np.float32)
        yield pa.record_batch(
            {"word": batch["word"], "vector": matrix_to_lists(unit_vectors)}
        )
