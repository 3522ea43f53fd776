import random
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from tallymill.llm import near_duplicates
from tallymill.llm.bag_minhash import (
    Bags,
    similarity_matrix,
    paired_similarities,
    compute_signatures,
)
from tallymill.llm.near_duplicates import cluster_near_duplicates
from tallymill.sources.workspace import materialize
from tests.llm.corpora import (
    EDGE_CASE_DOCS,
    deduplicate_texts_by_id,
    documents,
    apply_random_edits,
    numbered,
    generate_text,
    split,
)
from tests.support import assert_rows


def count_shingles(text, width=5):
    words = split(text)
    n_shingles = max(len(words) - width + 1, min(len(words), 1))
    return Counter(tuple(words[start : start + width]) for start in range(n_shingles))


def similarity(left, right):
    intersection = sum(
        min(left[shingle], right[shingle]) for shingle in left.keys() & right.keys()
    )
    return intersection and intersection / (left.total() + right.total() - intersection)


def assert_equals_brute_force(spark, rows, **options):
    bags = {
        doc_id: count_shingles(text)
        for doc_id, text in deduplicate_texts_by_id(rows).items()
    }
    clusters = {doc_id: doc_id for doc_id in bags}
    for left, right in combinations(bags, 2):
        if (
            clusters[left] != clusters[right]
            and similarity(bags[left], bags[right]) >= 0.8
        ):
            low, high = sorted([clusters[left], clusters[right]])
            clusters = {
                doc_id: low if label == high else label
                for doc_id, label in clusters.items()
            }
    expected = [
        (doc_id, label, doc_id == label, bags[doc_id].total())
        for doc_id, label in clusters.items()
    ]
    assert_rows(cluster_near_duplicates(documents(spark, rows), **options), expected)
    return clusters


@pytest.mark.parametrize(
    "left, right",
    [
        ("a " * 100, "a " * 37),
        ("a a a b", "a b b b c"),
        ("a " * 5 + "b c d", "a " * 1000 + "b"),
        ("a", "b"),
    ],
)
def test_signature_match_rate_estimates_weighted_jaccard(left, right):
    left_sig, right_sig = compute_signatures(Bags.of(pa.array([left, right]), 1), 1024)
    expected = similarity(count_shingles(left, 1), count_shingles(right, 1))
    assert np.mean(left_sig == right_sig) == pytest.approx(
        expected, abs=4 * np.sqrt(expected / 1024)
    )


def test_signatures_are_independent_of_batching():
    texts = [generate_text(0, 200), "one", "", "la " * 900]
    batched = compute_signatures(Bags.of(pa.array(texts), 5), 125)
    unbatched = [
        compute_signatures(Bags.of(pa.array([text]), 5), 125)[0] for text in texts
    ]
    assert np.array_equal(batched, unbatched)


def test_similarities_count_repeated_shingles():
    rng = random.Random(0)
    texts = [" ".join(rng.choices("ab", k=rng.randrange(1, 90))) for _ in range(20)]
    expected = np.array(
        [
            [similarity(count_shingles(left), count_shingles(right)) for right in texts]
            for left in texts
        ]
    )
    bags, reversed_bags = (
        Bags.of(pa.array(batch), 5) for batch in (texts, texts[::-1])
    )
    assert similarity_matrix(bags) == pytest.approx(expected)
    assert paired_similarities(bags, reversed_bags) == pytest.approx(
        np.fliplr(expected).diagonal()
    )


def test_clustering_handles_duplicates_transitive_matches_threshold_and_edge_cases(
    spark,
):
    words = generate_text(1, 400).split()
    texts = [
        " ".join(words[:104]),
        " ".join(words[:84]),
        " ".join(words[200:304]),
        " ".join(words[200:283]),
    ]
    texts += [generate_text(2, 150)] * 40 + [
        "too short",
        "too  short",
        "too short too",
        "la " * 100,
        "la " * 50,
    ]
    for seed in range(25):
        texts.append(
            apply_random_edits(texts[-1] if seed else generate_text(3, 200), seed, 3)
        )
    clusters = assert_equals_brute_force(spark, numbered(texts) + EDGE_CASE_DOCS)
    assert (clusters[1], clusters[3], clusters[len(texts) - 1]) == (
        0,
        3,
        len(texts) - 25,
    )


@pytest.fixture
def tile_links(monkeypatch):
    """Capture the links found only by tile comparison, one DataFrame per call."""
    captured = []
    original_tile_links = near_duplicates._tile_links

    def spy_tile_links(*args):
        captured.append(materialize(original_tile_links(*args), "tile-links"))
        return captured[-1]

    monkeypatch.setattr(near_duplicates, "_tile_links", spy_tile_links)
    return captured


def test_hot_buckets_recover_links_missed_by_pivot(
    spark, monkeypatch, salting, tile_links
):
    monkeypatch.setattr(near_duplicates, "TILE_SHINGLES", 2_000)
    template = generate_text(0, 150)
    variants = [f"{template} {generate_text(seed, 40)}" for seed in range(1, 60)]
    texts = [template, *variants, *(f"{text} more" for text in variants)]
    # With so few LSH bands, many pairs collide only in the template's buckets.
    clusters = assert_equals_brute_force(spark, numbered(texts), n_bands=4, band_rows=1)
    assert len(set(clusters.values())) == 60 and tile_links[0].count() > 0


def test_large_group_of_edited_copies_clusters_without_tile_comparison(
    spark, tile_links
):
    original = generate_text(0, 150)
    texts = [apply_random_edits(original, seed, 3) for seed in range(1500)] + [original]
    clusters_df = cluster_near_duplicates(documents(spark, numbered(texts)))
    assert_rows(clusters_df.groupBy("class_id").count(), [(0, len(texts))])
    assert not tile_links
