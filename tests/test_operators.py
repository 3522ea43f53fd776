"""Test the shared operators against brute-force reference implementations."""

import random
from collections import defaultdict
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

from tallymill.operators import nearest, overlap
from tallymill.operators.aggregates import arg_max, latest_by_key
from tallymill.operators.ranking import top_k, top_k_per_group
from tallymill.operators.running import (
    running_max,
    running_min,
    running_sum,
    with_running_aggregates,
)
from tallymill.operators.sessions import merge_spans
from tallymill.operators.sorting import range_bucket, with_row_numbers
from tallymill.session import settings
from tallymill.sources.workspace import materialize
from tests.support import assert_rows, make_dataframe, collect_sorted_rows


def test_top_k_ranks_null_measures_last_and_breaks_ties_by_key_nulls_first(spark):
    df = make_dataframe(
        spark,
        [("b", 1), ("a", 1), (None, 1), ("z", 2), ("", None)],
        "key string, n int",
    )
    expected = [(1, "z", 2), (2, None, 1), (3, "a", 1), (4, "b", 1), (5, "", None)]
    assert_rows(top_k(df, 9, "n", "key"), expected)
    per_group_df = top_k_per_group(
        df.withColumn("group", F.lit(0)), ["group"], 3, "n", "key"
    )
    assert_rows(per_group_df, [(0, *row) for row in expected[:3]])


def test_arg_max_handles_ties_nulls_and_min_bigint(spark):
    rows = [(1, "b", 5), (1, "a", 5), (2, "a", None), (2, "b", -(2**63))]
    rows += [(3, "b", None), (3, "a", None)]
    groups = make_dataframe(spark, rows, "id int, label string, value bigint").groupBy(
        "id"
    )
    assert_rows(
        groups.agg(arg_max(F.col("label"), F.col("value"))),
        [(1, "a"), (2, "b"), (3, "a")],
    )


def test_latest_by_key_keeps_entire_latest_row(spark):
    rows = [("a", 9, 0), ("a", None, 1), ("b", 1, 0)]
    updates_df = make_dataframe(spark, rows, "key string, n int, batch int")
    assert_rows(
        latest_by_key(updates_df, ["key"], "batch"), [("a", None, 1), ("b", 1, 0)]
    )


@pytest.mark.parametrize("block_bits", [0, 3, 20])
def test_running_aggregates_are_independent_of_block_size(spark, block_bits):
    rng = random.Random(block_bits)
    values = [None, *range(-5, 20)]
    rows = [
        (rng.choice("ab"), rng.randrange(-40, 40), rng.choice(values))
        for _ in range(150)
    ]
    expected = []
    for key, position, value in rows:
        preceding = [
            v for k, p, v in rows if k == key and p < position and v is not None
        ]
        min_max = min(preceding, default=None), max(preceding, default=None)
        expected.append((key, position, value, sum(preceding), *min_max))
    aggregates = {
        "sum": running_sum("v"),
        "min": running_min("v"),
        "max": running_max("v"),
    }
    df = make_dataframe(spark, rows, "key string, position bigint, v bigint")
    assert_rows(
        with_running_aggregates(df, ["key"], "position", block_bits, aggregates),
        expected,
    )


def test_incremental_sessionization_matches_single_batch(spark):
    rng = random.Random(0)
    times = [rng.randrange(1500) for _ in range(200)]
    expected = []
    for time in sorted(times):
        if expected and time - expected[-1][2] <= 10:
            expected[-1] = ("k", expected[-1][1], time, expected[-1][3] + 1)
        else:
            expected.append(("k", time, time, 1))

    def sessionize(event_times):
        events = [("k", time, time, 1) for time in event_times]
        spans_df = make_dataframe(
            spark, events, "key string, first_us bigint, last_us bigint, n bigint"
        )
        return merge_spans(spans_df, ["key"], 10)

    assert_rows(sessionize(times), expected)
    partial_sessions_df = sessionize(times[:150]).union(sessionize(times[150:]))
    assert_rows(merge_spans(partial_sessions_df, ["key"], 10), expected)


def test_row_numbers_are_consecutive_across_partitions_and_files(spark):
    small_files_conf = {
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.files.maxRecordsPerFile": "20",
    }
    with settings(spark, small_files_conf):
        sorted_df = materialize(spark.range(500).orderBy(F.desc("id")), "descending")
    assert len(sorted_df.inputFiles()) > 20
    assert_rows(with_row_numbers(sorted_df), [(n, 500 - n) for n in range(1, 501)])


def test_range_bucket_requires_ascending_boundaries(spark):
    with pytest.raises(ValueError, match="ascend"):
        range_bucket(F.col("key"), ["B", "A"])


@pytest.mark.parametrize("min_common", [1, 3])
def test_overlapping_sets_are_exact_with_prefix_filter_and_tiling(
    spark, monkeypatch, min_common
):
    monkeypatch.setattr(overlap, "MAX_PLAIN_HOLDERS", 4)
    monkeypatch.setattr(overlap, "HOLDERS_PER_TILE", 5)
    rng = random.Random(min_common)
    zipf_weights = [1 / rank for rank in range(1, 81)]
    sets = [
        set(rng.choices(range(80), zipf_weights, k=rng.randrange(1, 14)))
        for _ in range(70)
    ]
    expected = [
        (a, b, len(sets[a]), len(sets[b]), len(sets[a] & sets[b]))
        for a, b in combinations(range(len(sets)), 2)
        if len(sets[a] & sets[b]) >= min_common
    ]
    members = [(set_id, item) for set_id, items in enumerate(sets) for item in items]
    pairs_df = overlap.find_overlapping_sets(
        make_dataframe(spark, members, "set_id int, item int"),
        min_common,
        lambda size: F.lit(min_common),
        lambda size_a, size_b: F.lit(min_common),
    )
    assert_rows(pairs_df, expected)


def test_low_overlap_candidate_pairs_are_not_shuffled(spark, shuffles):
    cells = [(row, column) for row in range(29) for column in range(29)] + [(0, 0)]
    members = [
        (set_id, item)
        for set_id, (row, column) in enumerate(cells)
        for item in (row, 100 + column, 200 + (row + column) % 29)
    ]
    pairs_df = overlap.find_overlapping_sets(
        make_dataframe(spark, members, "set_id int, item int"),
        3,
        lambda _: F.lit(3),
        lambda *_: F.lit(3),
    )
    assert_rows(pairs_df, [(0, 29 * 29, 3, 3, 3)])
    assert max(size for sizes in shuffles.written for size in sizes) <= len(members)


@pytest.mark.parametrize("cells_per_root, min_recall", [(3, 0.95), (0.7, 1.0)])
def test_nearest_neighbors_against_brute_force(
    spark, monkeypatch, cells_per_root, min_recall
):
    monkeypatch.setattr(nearest, "CELLS_PER_ROOT", cells_per_root)
    monkeypatch.setattr(nearest, "SAMPLE_SIZE", 150)
    monkeypatch.setattr(nearest, "MEMBERS_PER_TILE", 20)
    monkeypatch.setattr(nearest, "VISITORS_PER_TILE", 100)
    vectors = np.random.default_rng(0).normal(size=(450, 5)).astype(np.float32)
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    true_neighbors = np.argsort(-vectors @ vectors.T, axis=1)[:, 1:4]
    rows = [(str(i), vector.tolist()) for i, vector in enumerate(vectors)]
    df = make_dataframe(spark, rows, "name string, vector array<float>")

    retrieved = defaultdict(set)
    result_df = nearest.find_nearest_neighbors(df, 3, min_recall)
    for name, _, neighbor, similarity in collect_sorted_rows(result_df):
        assert similarity == pytest.approx(
            vectors[int(name)] @ vectors[int(neighbor)], abs=1e-5
        )
        retrieved[int(name)].add(int(neighbor))
    assert [len(retrieved[i]) for i in range(len(vectors))] == [3] * len(vectors)
    n_correct = sum(
        len(retrieved[i] & set(expected)) for i, expected in enumerate(true_neighbors)
    )
    assert n_correct / true_neighbors.size >= min_recall
    assert nearest.estimate_recall(df, result_df, 3) == pytest.approx(
        n_correct / 1350, abs=0.02
    )
    centroids = nearest._fit_centroids(df)
    assert nearest._estimate_probe_count(df, centroids, 3, 0.95) < len(centroids) / 3
