"""A weakly supervised quality classifier that needs no manual labels.

Overlapping heuristic labelling functions vote on every document. Expectation-maximisation estimates
their accuracies from their agreement (Dawid and Skene, 1979), which gives every document a
probability of being good. A logistic regression on hashed features is trained on these soft labels
and makes the final prediction.
"""

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallymill.functions.matrices import matrix_to_lists
from tallymill.llm.arrays import group_into_lists, to_contiguous_array
from tallymill.llm.corpus import hash_to_uniform
from tallymill.llm.heuristics import (
    BAD,
    GOOD,
    LABELLING_FUNCTIONS,
    TextBatch,
    extract_hashed_features,
    votes,
)
from tallymill.llm.training import Adam, train_and_average
from tallymill.llm.words import split_batches
from tallymill.operators.aggregates import sum_by
from tallymill.sources.files import read_json, write_json

MIN_SCORE = 0.5

# Approximate amount of text that each task trains on.
TRAINING_BYTES_PER_TASK = 8 << 20

# Priors: labelling function accuracy on bad and on good texts, the fraction of good texts, and the
# strength of these priors as a pseudo-count of documents.
_PRIOR_ACCURACY = np.array([[0.4], [0.99]])
_PRIOR_GOOD_SHARE = 0.8
_PRIOR_WEIGHT = 5

_N_FITTING_STEPS = 60
_L2_PENALTY = 1e-4


class LabelModel(NamedTuple):
    """The fraction of good texts, and each labelling function's accuracy on bad and good texts."""

    good_share: float
    accuracy: np.ndarray

    def posterior(self, vote_matrix: np.ndarray) -> np.ndarray:
        """Return the posterior probability that a text is good, for each row of votes."""
        accuracy_bad, accuracy_good = self.accuracy
        log_likelihood_ratio = (vote_matrix == GOOD) @ np.log(
            accuracy_good / (1 - accuracy_bad)
        )
        log_likelihood_ratio += (vote_matrix == BAD) @ np.log(
            (1 - accuracy_good) / accuracy_bad
        )
        return _sigmoid(
            log_likelihood_ratio + math.log(self.good_share / (1 - self.good_share))
        )

    @classmethod
    def fit(
        cls, patterns: np.ndarray, counts: np.ndarray, max_steps: int = 500
    ) -> "LabelModel":
        """Fit the model by expectation-maximisation on distinct vote patterns and their counts."""
        model = cls(
            _PRIOR_GOOD_SHARE, np.repeat(_PRIOR_ACCURACY, patterns.shape[1], axis=1)
        )
        for _ in range(max_steps):
            good_counts = counts * model.posterior(patterns)
            class_counts = np.stack([counts - good_counts, good_counts])
            n_correct = np.stack(
                [
                    class_counts[0] @ (patterns == BAD),
                    class_counts[1] @ (patterns == GOOD),
                ]
            )
            n_votes = class_counts @ np.abs(patterns)
            accuracy = (n_correct + _PRIOR_WEIGHT * _PRIOR_ACCURACY) / (
                n_votes + _PRIOR_WEIGHT
            )
            n_good = good_counts.sum() + _PRIOR_WEIGHT * _PRIOR_GOOD_SHARE
            model, previous = (
                cls(float(n_good / (counts.sum() + _PRIOR_WEIGHT)), accuracy),
                model,
            )
            if np.abs(accuracy - previous.accuracy).max() < 1e-7:
                break
        return model


class QualityModel(NamedTuple):
    """A fitted label model and the scorer's `weights`: `2 ** k` coefficients followed by a bias."""

    labels: LabelModel
    weights: np.ndarray

    def score(self, text: Column) -> Column:
        """Return the probability that the full text is good, or 0 if it is null or has no words."""
        weights = self.weights
        feature_bits = len(self.weights).bit_length() - 1

        def score_batch(texts: pa.Array) -> np.ndarray:
            text_batch = TextBatch(texts)
            logits = _compute_logits(
                weights, *extract_hashed_features(text_batch, feature_bits), len(texts)
            )
            return _sigmoid(logits) * (text_batch.words.counts > 0)

        def score_all(texts: pa.Array) -> pa.Array:
            batches = split_batches([pa.record_batch({"text": texts})], "text")
            return pa.array(
                np.concatenate([score_batch(batch["text"]) for batch in batches])
            )

        return F.arrow_udf(score_all, "double")(text.cast("string"))

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the model to a new JSON file."""
        names = [labelling_fn.name for labelling_fn in LABELLING_FUNCTIONS]
        accuracy = dict(zip(names, self.labels.accuracy.T.tolist()))
        payload = {"good_share": self.labels.good_share, "accuracy": accuracy}
        write_json(spark, path, payload | {"weights": self.weights.tolist()})

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "QualityModel":
        """Load a saved model."""
        payload = read_json(spark, path)
        label_model = LabelModel(
            payload["good_share"], np.array(list(payload["accuracy"].values())).T
        )
        return cls(label_model, np.array(payload["weights"], np.float32))


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(logits / 2)


def _compute_logits(
    weights: np.ndarray,
    row_ids: np.ndarray,
    indices: np.ndarray,
    values: np.ndarray,
    n_texts: int,
) -> np.ndarray:
    return np.bincount(row_ids, weights[indices] * values, n_texts) + float(weights[-1])


def fit_label_model(docs: DataFrame) -> LabelModel:
    """Estimate the labelling functions' accuracies from their votes on all documents.

    Only one count per distinct vote pattern is collected to the driver, so the result size is
    bounded in terms of the number of labelling functions.
    """

    def count_votes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches, "text"):
            patterns, counts = np.unique(
                votes(TextBatch(batch["text"])), axis=0, return_counts=True
            )
            yield pa.record_batch({"votes": matrix_to_lists(patterns), "n": counts})

    texts = docs.select(F.col("text").cast("string"))
    partial_counts = texts.mapInArrow(count_votes, "votes array<tinyint>, n bigint")
    rows = sorted(sum_by(partial_counts, "votes").collect())
    patterns = np.array([row.votes for row in rows], np.int8).reshape(
        -1, len(LABELLING_FUNCTIONS)
    )
    return LabelModel.fit(patterns, np.array([row.n for row in rows], float))


def fit_quality_model(
    docs: DataFrame, *, feature_bits: int = 17, training_docs: int = 50_000
) -> QualityModel:
    """Fit the label model on all documents, and the scorer on a sample of about `training_docs`."""
    label_model = fit_label_model(docs)

    def build_examples(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches, "text"):
            text_batch = TextBatch(batch["text"])
            row_ids, *features = extract_hashed_features(text_batch, feature_bits)
            indices, values = (
                group_into_lists(row_ids, column, len(batch)) for column in features
            )
            example_columns = {
                "good": label_model.posterior(votes(text_batch)),
                "indices": indices,
                "values": values,
            }
            yield pa.record_batch(example_columns).filter(text_batch.words.counts > 0)

    def train_partition(weights: np.ndarray, batches: Iterator[pa.RecordBatch]) -> int:
        examples = [batch for batch in build_examples(batches) if len(batch)]
        return _fit_scorer(weights, pa.Table.from_batches(examples)) if examples else 0

    texts = docs.select("doc_id", F.col("text").cast("string"))
    n_docs, n_bytes = texts.agg(
        F.count("*"), F.zeroifnull(F.sum(F.octet_length("text")))
    ).first()
    fraction = min(1.0, training_docs / max(1, n_docs))
    # Include a unique row ID in the hash so that duplicate rows are sampled independently.
    with_sample_key = texts.select(
        "text", hash_to_uniform("doc_id", F.monotonically_increasing_id()).alias("lot")
    )
    n_partitions = int(fraction * n_bytes / TRAINING_BYTES_PER_TASK) + 1
    sample = (
        with_sample_key.filter(F.col("lot") < fraction)
        .select("text")
        .repartition(n_partitions)
    )
    initial_weights = np.zeros((1 << feature_bits) + 1, np.float32)
    initial_weights[-1] = math.log(
        label_model.good_share / (1 - label_model.good_share)
    )
    return QualityModel(
        label_model, train_and_average(sample, initial_weights, train_partition)
    )


def _fit_scorer(weights: np.ndarray, examples: pa.Table) -> int:
    """Update `weights` in place to minimise L2-regularised cross-entropy on the soft labels.

    The bias is fixed at the prior log-odds of a good text, so a text that is too short to classify
    falls back to the prior.
    """
    row_ids = pc.list_parent_indices(
        to_contiguous_array(examples["indices"])
    ).to_numpy()
    indices = (
        to_contiguous_array(examples["indices"]).flatten().to_numpy().astype(np.int64)
    )
    values = to_contiguous_array(examples["values"]).flatten().to_numpy()
    soft_labels = examples["good"].to_numpy()
    optimizer = Adam(weights, rate=0.3, damping=1e-3)
    for _ in range(_N_FITTING_STEPS):
        predictions = _sigmoid(
            _compute_logits(weights, row_ids, indices, values, len(soft_labels))
        )
        errors = (predictions - soft_labels) / len(soft_labels)
        gradient = (
            np.bincount(indices, errors[row_ids] * values, len(weights))
            + _L2_PENALTY * weights
        )
        gradient[-1] = 0
        optimizer.step(gradient)
    return len(soft_labels)


def classify_quality(
    docs: DataFrame, model: QualityModel, min_score: float = MIN_SCORE
) -> DataFrame:
    """Return each row's `doc_id`, its `quality_score`, and whether it meets `min_score` (`kept`).

    Rows are scored independently, so duplicate rows and rows with a null ID are all returned, and
    identical texts get identical scores. Null or blank text scores 0.
    """
    scored = docs.select("doc_id", model.score(F.col("text")).alias("quality_score"))
    return scored.withColumn("kept", F.col("quality_score") >= min_score)
