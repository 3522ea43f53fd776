import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from tallymill.llm.arrays import find_component_roots
from tallymill.llm.embedding_duplicates import _search, cluster_embeddings
from tallymill.llm.pruned_graph import (
    graph_to_adjacency,
    build_graph,
    range_search,
    robust_prune,
)
from tallymill.llm.queries import embedding_duplicates
from tallymill.llm.vector_shards import HOME, VISITOR, build_overlapping_shards
from tests.llm.corpora import with_conflicting_columns
from tests.support import (
    assert_rows,
    make_dataframe,
    collect_sorted_rows,
    write_parquet,
)

EMBEDDINGS_SCHEMA = "vec_id bigint, embedding array<double>, label int"


def normalize_vectors(vectors):
    return vectors / np.linalg.norm(vectors, axis=-1, keepdims=True)


def make_unit_vector(degrees):
    return [math.cos(math.radians(degrees)), math.sin(math.radians(degrees))]


def generate_near_duplicate_vectors():
    """Generate random vectors, some near-duplicates, and a dense cluster of a third of the rows."""
    rng = np.random.default_rng(0)
    base_vectors = normalize_vectors(rng.normal(size=(450, 32)))
    source_indices = np.r_[np.arange(150), np.zeros(300, int)]
    return rng.permutation(
        np.r_[
            base_vectors, base_vectors[source_indices] + rng.normal(0, 0.026, (450, 32))
        ]
    )


def test_robust_prune_drops_edges_covered_by_nearer_neighbor():
    points = np.array(
        [
            make_unit_vector(0),
            make_unit_vector(10),
            make_unit_vector(20),
            make_unit_vector(-30),
        ],
        np.float32,
    )
    assert robust_prune(points, np.ones((4, 4), bool), 3)[0].tolist() == [1, 3, -1]


def test_range_search_from_medoid_has_high_recall():
    points, queries = np.split(
        normalize_vectors(generate_near_duplicate_vectors()).astype(np.float32), [500]
    )
    adjacency = graph_to_adjacency(build_graph(points, 16, 16))
    actual = set(
        zip(
            *range_search(
                points, adjacency, queries, np.zeros((400, 500), bool), 0.04, 16
            )
        )
    )
    expected = set(zip(*np.nonzero(queries @ points.T >= 0.98001)))
    assert adjacency.sum(axis=1).max() <= 16 and len(actual & expected) >= 0.99 * len(
        expected
    )
    assert len({query for query, _ in actual}) >= 0.95 * len(
        {query for query, _ in expected}
    )


def test_parallel_vectors_are_sharded_without_losing_candidate_pairs(spark):
    rows = [(n, "all", [n + 1.0, 2 * n + 2.0]) for n in range(40)]
    vectors = make_dataframe(
        spark, rows, "vec_id bigint, cell string, vector array<double>"
    )
    shards = build_overlapping_shards(vectors, 32, 0.5).groupBy("cell")
    sizes = shards.agg(
        F.count_if(F.col("role") == HOME),
        F.count_if(F.col("role") != VISITOR),
        F.count("*"),
    )
    _, n_home, n_members, n_rows = zip(*sizes.collect())
    assert (
        sum(n_home) == 40
        and max(n_home) <= 32
        and max(n_members) < 40
        and set(n_rows) == {40}
    )


@pytest.mark.parametrize("margin, min_recall", [(2.5, 0.95), (0.6, 0.97)])
def test_sharded_search_meets_min_recall_even_with_narrow_initial_margin(
    spark, margin, min_recall
):
    vectors = generate_near_duplicate_vectors()
    rows = [(n, vector.tolist(), 1) for n, vector in enumerate(vectors)]
    result = cluster_embeddings(
        make_dataframe(spark, rows, EMBEDDINGS_SCHEMA),
        shard_size=128,
        margin=margin,
        min_recall=min_recall,
    )
    _, n_links, components, _ = map(np.array, zip(*collect_sorted_rows(result.vectors)))
    is_link = normalize_vectors(vectors) @ normalize_vectors(vectors).T >= 0.98
    n_expected = is_link.sum(axis=1) - 1
    assert (
        n_links <= n_expected
    ).all() and n_links.sum() / n_expected.sum() >= result.recall >= min_recall
    assert (
        np.mean(components == find_component_roots(*np.nonzero(is_link), len(rows)))
        >= min_recall
    )


def test_search_widens_for_rare_links_outside_initial_audit_sample(spark, monkeypatch):
    def search_with_wide_beam_only(shards, graph, threshold, beam):
        return _search(shards, graph, threshold, beam).filter(F.lit(beam > 16))

    monkeypatch.setattr(
        "tallymill.llm.embedding_duplicates._search", search_with_wide_beam_only
    )
    rng = np.random.default_rng(0)
    base_vectors = normalize_vectors(rng.normal(size=(1100, 32)))
    vectors = np.r_[base_vectors, base_vectors[-5:] + rng.normal(0, 0.01, (5, 32))]
    audit_order = [
        row.id for row in spark.range(1105).orderBy(F.xxhash64("id")).collect()
    ]
    rows = [(n, vector.tolist(), 1) for n, vector in zip(audit_order, vectors)]
    result = cluster_embeddings(make_dataframe(spark, rows, EMBEDDINGS_SCHEMA))
    assert (sum(row.n_links for row in result.vectors.collect()), result.recall) == (
        10,
        1.0,
    )


def test_audited_recall_is_null_without_links(spark, tmp_path):
    rows = [(n, make_unit_vector(30 * n), 1) for n in range(3)]
    write_parquet(tmp_path / "embeddings.parquet", rows, EMBEDDINGS_SCHEMA)
    result = embedding_duplicates(spark, str(tmp_path))
    assert dict(result.dtypes)["audited_recall"] == "double"
    assert_rows(result, [(n, 0, n, True, None) for n in range(3)])


def test_clustering_handles_labels_chains_duplicates_threshold_and_edge_cases(
    spark, salting
):
    max_angle = math.degrees(math.acos(0.98))
    linked = [
        (5, make_unit_vector(0), 1),
        (4, make_unit_vector(10), 1),
        (3, make_unit_vector(20), 1),
        (6, make_unit_vector(20), 1),
        (6, make_unit_vector(20), 1),
        (7, [1e300, 0.0], 1),
    ]
    linked += [
        (8, make_unit_vector(90), 1),
        (9, make_unit_vector(90 + max_angle - 1e-7), 1),
    ]
    singletons = [
        (make_unit_vector(90 - max_angle - 1e-7), 1),
        (make_unit_vector(0), 2),
        ([1.0, 0.0, 0.0], 1),
    ]
    singletons += [
        (make_unit_vector(0), None),
        (None, 1),
        ([], 1),
        ([0.0, 0.0], 1),
        ([1.0, None], 1),
    ] * 2
    singletons += [([math.nan, 1.0], 1), ([math.inf, 1.0], 1)] * 2
    rows = [
        *linked,
        (None, make_unit_vector(0), 1),
        *((100 + n, *row) for n, row in enumerate(singletons)),
    ]
    expected = [
        (3, 2, 3, True),
        (4, 4, 3, False),
        (5, 2, 3, False),
        (6, 2, 3, False),
        (7, 2, 3, False),
    ]
    expected += [
        (8, 1, 8, True),
        (9, 1, 8, False),
        *((100 + n, 0, 100 + n, True) for n in range(len(singletons))),
    ]
    assert_rows(
        cluster_embeddings(
            with_conflicting_columns(make_dataframe(spark, rows, EMBEDDINGS_SCHEMA))
        ).vectors,
        expected,
    )
