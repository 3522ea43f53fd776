import math
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from tallymill.llm.likelihood import (
    DISCOUNT,
    LanguageModel,
    _distinct_keys,
    _encode_symbols,
    score_documents,
    train_language_model,
)
from tallymill.llm.training import Adam
from tallymill.llm.window_network import WindowNetwork
from tallymill.llm.words import Words
from tests.llm.corpora import (
    EDGE_CASE_DOCS,
    deduplicate_texts_by_id,
    documents,
    numbered,
    split,
)
from tests.support import make_dataframe

TINY_NETWORK = WindowNetwork(
    reach=2, n_embedding=3, n_hidden=8, n_groups=2, group_size=3
)


def generate_phrases(seed, n_phrases=100):
    """Generate synthetic fixed phrases in which each word predicts its neighbors."""
    topics = random.Random(seed).choices(range(20), k=n_phrases)
    return [
        f"{part}{topic}" for topic in topics for part in ("first", "middle", "last")
    ]


CORPUS = numbered(
    " ".join([*generate_phrases(seed), f"rare{seed}"]) for seed in range(400)
)


@pytest.fixture(scope="module")
def model(spark):
    return train_language_model(documents(spark, CORPUS, 2), batch_words=128)


def test_gradient_matches_finite_differences():
    rng = np.random.default_rng(0)
    parameters = TINY_NETWORK.initial_parameters(np.arange(1.0, 7.0)).astype(float) * 3
    sequence = rng.integers(6, size=40)
    positions = 2 + np.argsort(sequence[2:-2])
    steps = 1e-6 * np.eye(len(parameters))
    perturbed_log_probs = [
        TINY_NETWORK.log_probabilities(parameters + step, sequence, positions).mean()
        for step in steps
    ]
    numerical_gradient = (
        TINY_NETWORK.log_probabilities(parameters, sequence, positions).mean()
        - np.array(perturbed_log_probs)
    ) / 1e-6
    gradient = TINY_NETWORK.gradient(
        parameters, TINY_NETWORK.contexts(sequence, positions), sequence[positions]
    )
    assert gradient == pytest.approx(numerical_gradient, abs=1e-4)


def test_masked_symbol_probabilities_sum_to_one():
    sequence = np.array([[1, 6, masked, 4, 0] for masked in range(6)]).ravel()
    log_probs = TINY_NETWORK.log_probabilities(
        TINY_NETWORK.initial_parameters(np.ones(6)), sequence, np.arange(2, 30, 5)
    )
    assert np.exp(log_probs).sum() == pytest.approx(1, abs=1e-5)


@pytest.mark.parametrize("side", [-2, 2])
def test_network_learns_from_left_and_right_context(side):
    sequence = np.random.default_rng(0).integers(6, size=50_000)
    positions = np.arange(2, len(sequence), 5)
    sequence[positions] = sequence[positions + side]
    parameters = TINY_NETWORK.initial_parameters(np.ones(6))
    TINY_NETWORK.train(
        parameters, Adam(parameters, 0.02), sequence, positions[500:], 32
    )
    assert (
        TINY_NETWORK.log_probabilities(parameters, sequence, positions[:500]).mean()
        > -0.1
    )


def test_vocabulary_counts_match_corpus(model):
    counts = Counter(word for _, text, _ in CORPUS for word in split(text))
    assert sorted(row.n for row in model.vocabulary.collect()) == sorted(
        counts.values()
    )


def test_scores_match_per_word_sum_using_global_counts(spark, model):
    rows = numbered(["rare7 first1 unseen rare399 rare7", "last2"])
    # Vary the counts by word to verify that each word is scored with its own count.
    counts = {key: n + key % 7 for key, n in model.vocabulary.collect()}
    perturbed_model = model._replace(
        vocabulary=make_dataframe(spark, counts.items(), "key bigint, n bigint")
    )

    def compute_log_likelihood(text):
        distinct, inverse = _distinct_keys(Words.of(pa.array([text])))
        symbols = _encode_symbols(distinct[inverse], model.frequent)
        sequence = np.pad(symbols, 2, constant_values=model.network.n_symbols)
        total = 0
        for position, key in enumerate(distinct[inverse].tolist(), 2):
            total += model.network.log_probabilities(
                model.parameters, sequence, np.array([position])
            )[0]
            if key not in model.frequent:
                total += math.log(
                    (counts.get(key, 1) - DISCOUNT)
                    / max(1, model.shape_totals[sequence[position]])
                )
        return total

    scored = sorted(score_documents(documents(spark, rows), perturbed_model).collect())
    expected = [compute_log_likelihood(text) for _, text, _ in rows]
    assert [row.log_likelihood for row in scored] == pytest.approx(expected, abs=1e-4)


def test_held_out_text_has_lower_perplexity_than_shuffled_or_unknown_words(
    spark, model
):
    words = generate_phrases(-1)
    texts = [
        words,
        random.Random(0).sample(words, len(words)),
        [f"{word}?" for word in words],
    ]
    scored = score_documents(documents(spark, numbered(map(" ".join, texts))), model)
    held_out, shuffled, unknown = (row.perplexity for row in sorted(scored.collect()))
    assert held_out < 2 and shuffled > 60 and unknown > 60


def test_edge_case_scores_are_finite_and_unchanged_after_model_reload(
    spark, model, tmp_path
):
    model.save(model_dir := str(tmp_path / "model"))
    scored = sorted(score_documents(documents(spark, EDGE_CASE_DOCS), model).collect())
    rescored = sorted(
        score_documents(
            documents(spark, EDGE_CASE_DOCS, 1), LanguageModel.load(spark, model_dir)
        ).collect()
    )
    assert [row.log_likelihood for row in rescored] == pytest.approx(
        [row.log_likelihood for row in scored]
    )
    assert [row[:2] for row in scored] == [
        (i, len(split(text)))
        for i, text in deduplicate_texts_by_id(EDGE_CASE_DOCS).items()
    ]
    for row in scored:
        assert (
            -math.inf < row.log_likelihood < 0 if row.n_words else row[2:] == (0, None)
        )
