import numpy as np
import pytest

from tallymill.llm.heuristics import BAD, GOOD
from tallymill.llm.quality import (
    LabelModel,
    QualityModel,
    classify_quality,
    fit_quality_model,
)
from tests.llm.corpora import EDGE_CASE_DOCS, documents, numbered, generate_text
from tests.support import collect_sorted_rows

# Deliberate corruptions that produce synthetic low-quality text.
CORRUPTIONS = [
    lambda words: " ".join(f"{word.upper()}??" for word in words),
    lambda words: " > ".join(words),
    lambda words: " ".join(f"{word}~~" for word in words),
    lambda words: " ".join(words[:3] * len(words)),
]


def generate_labelled_corpus(seeds):
    for seed in seeds:
        text = generate_text(seed, 30 + seed * 7 % 300)
        yield (text, True) if seed % 5 else (CORRUPTIONS[seed % 4](text.split()), False)


@pytest.fixture(scope="module")
def model(spark):
    texts = [text for text, _ in generate_labelled_corpus(range(400))]
    return fit_quality_model(
        documents(spark, numbered(texts) + EDGE_CASE_DOCS), training_docs=300
    )


def test_expectation_maximisation_recovers_true_accuracies():
    rng = np.random.default_rng(0)
    accuracy = np.array([[0.9, 0.6, 0.3, 0.7, 0.5], [0.95, 0.8, 0.99, 0.9, 0.5]])
    is_good = rng.random(40_000) < 0.7
    is_correct = rng.random((len(is_good), 5)) < accuracy[is_good.astype(int)]
    votes = np.where(is_correct == is_good[:, None], GOOD, BAD) * (
        rng.random(is_correct.shape) < 0.8
    )
    fitted = LabelModel.fit(*np.unique(votes, axis=0, return_counts=True))
    assert fitted.accuracy == pytest.approx(accuracy, abs=0.02)
    assert fitted.good_share == pytest.approx(0.7, abs=0.02)
    model_preds = fitted.posterior(votes) > 0.5
    majority_preds = votes.sum(axis=1) >= 0
    assert np.mean(model_preds == is_good) > np.mean(majority_preds == is_good)


def test_rejects_corrupted_and_keeps_clean_held_out_texts(spark, model):
    held_out = [
        *generate_labelled_corpus(range(1000, 1300)),
        (generate_text(1, 2), True),
        (generate_text(2, 30_000), True),
    ]
    docs_df = documents(spark, numbered(text for text, _ in held_out))
    scored_rows = collect_sorted_rows(classify_quality(docs_df, model))
    assert [kept for _, _, kept in scored_rows] == [is_good for _, is_good in held_out]


def test_keeps_all_documents_in_clean_corpus(spark):
    docs_df = documents(
        spark, numbered(generate_text(seed, 1 + seed * 3) for seed in range(150))
    )
    assert all(
        row.kept
        for row in classify_quality(docs_df, fit_quality_model(docs_df)).collect()
    )


def test_reloaded_model_scores_edge_cases_identically(spark, model, tmp_path):
    model.save(spark, path := str(tmp_path / "model.json"))
    docs_df = documents(spark, EDGE_CASE_DOCS)
    scored_rows = collect_sorted_rows(classify_quality(docs_df, model))
    assert scored_rows == collect_sorted_rows(
        classify_quality(docs_df, QualityModel.load(spark, path))
    )
    assert len(scored_rows) == len(EDGE_CASE_DOCS)
    assert [doc_id for doc_id, score, _ in scored_rows if score == 0] == [901, 902, 903]
