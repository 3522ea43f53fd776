import random

import numpy as np
import pytest

from tallymill.operators import iteration
from tallymill.plans.traffic import contact_graph, jobs
from tallymill.sources.datasets import PACKET_TRACE
from tests.support import (
    assert_rows,
    make_dataframe,
    read_text,
    collect_sorted_rows,
    write_parquet,
    write_text,
)

# All hosts and packets in this file are synthetic test data.


def format_time(second):
    return f"{second // 3600:02}:{second // 60 % 60:02}:{second % 60:02}.000000"


def make_packet(src, dst, second=0, capture=1, n_bytes=0):
    time = format_time(second)
    return (
        capture,
        0,
        time,
        "IP",
        f"{src}.1",
        ">",
        f"{dst}.80:",
        "tcp",
        str(n_bytes),
        None,
    )


def test_top_fanout_from_text(spark, tmp_path):
    lines = [
        "10:00:01 IP 10.0.0.1.5000 > 10.0.0.9.80: tcp 0",
        "10:00:02 IP 10.0.0.1.5001 > 10.0.0.9.443: tcp 12 not a number",
        "10:00:03 IP 10.0.0.1.5002 > 10.0.0.8.80: tcp",
        "10:00:04 IP 10.0.0.2.5000 > 10.0.0.9.80: tcp 0",
        "10:00:05 IP 10.0.0.2.53 > 10.0.0.7.53: UDP, length 40",
        "10:00:06 IP nodot > 10.0.0.9.80: tcp 0",
        "10:00:07 IP 10.0.0.3.5000 > nodot tcp 0",
        "10:00:08 IP",
    ]
    jobs.top_fanout(spark, write_text(tmp_path / "trace", lines), f"{tmp_path}/out")
    assert read_text(tmp_path / "out") == [
        "10.0.0.1\t2",
        "\t1",
        "10.0.0.2\t1",
        "10.0.0.3\t0",
    ]


def test_merges_stored_sketches_from_overlapping_captures(spark, tmp_path):
    for capture, hosts in enumerate([range(6000), range(4000, 10_000)]):
        rows = [make_packet("sweeper", host, capture=capture) for host in hosts]
        rows += [make_packet("client", "server", capture=capture)] * 2
        trace_path = write_parquet(
            tmp_path / f"{capture}.parquet", rows, PACKET_TRACE.schema
        )
        sketches_df = jobs.sketch_fanout(
            spark, trace_path, f"{tmp_path}/sketches{capture}"
        )
        assert max(len(row.sketch) for row in sketches_df.collect()) < 5000
    sketch_dirs = [f"{tmp_path}/sketches0", f"{tmp_path}/sketches1"]
    estimates = dict(
        collect_sorted_rows(jobs.estimate_fanout(spark, sketch_dirs, f"{tmp_path}/out"))
    )
    assert estimates == {"client": 1, "sweeper": pytest.approx(10_000, rel=0.1)}


def test_exposure_uses_earliest_path_with_strictly_increasing_timestamps(spark):
    rows = [
        make_packet("origin", host, second)
        for host, second in [("a", 1), ("c", 9), ("x", 30)]
    ]
    rows += [
        make_packet("a", "b", 2),
        make_packet("b", "c", 3),
        make_packet("c", "d", 4),
    ]
    rows += [
        make_packet("a", "same_time", 1),
        make_packet("x", "too_early", 29),
        make_packet("d", "origin", 5),
    ]
    exposure_times = {"a": 1, "b": 2, "c": 3, "d": 4, "x": 30}
    expected = [
        (host, f"00:00:{second:02}.000000") for host, second in exposure_times.items()
    ]
    assert_rows(
        contact_graph.compute_earliest_exposure(
            make_dataframe(spark, rows, PACKET_TRACE.schema)
        ),
        expected,
    )


def assert_exposure_matches_simulation(spark, contacts):
    contacts = contacts + [("origin", f"fan{n}", 0) for n in range(20)]
    exposure_times = {"origin": -1}
    for src, dst, second in sorted(contacts, key=lambda contact: contact[2]):
        if exposure_times.get(src, second) < second:
            exposure_times.setdefault(dst, second)
    trace_df = make_dataframe(
        spark, [make_packet(*contact) for contact in contacts], PACKET_TRACE.schema
    )
    expected = [
        (host, format_time(second))
        for host, second in exposure_times.items()
        if host != "origin"
    ]
    assert_rows(contact_graph.compute_earliest_exposure(trace_df), expected)


def test_exposure_converges_quickly_on_long_bidirectional_chain(
    spark, rows_per_step, monkeypatch
):
    monkeypatch.setattr(iteration, "STEPS_PER_PHASE", 4)
    contacts = [("origin", "h0", 0)] + [
        (f"h{n}", f"h{n + 1}", 2 * n + 1) for n in range(2000)
    ]
    contacts += [(dst, src, second + 1) for src, dst, second in contacts]
    assert_exposure_matches_simulation(spark, contacts * 2)
    assert len(rows_per_step) <= 20


def test_path_doubling_preserves_earliest_exposure_with_ties_and_cycles(
    spark, monkeypatch
):
    monkeypatch.setattr(iteration, "STEPS_PER_PHASE", 3)
    monkeypatch.setattr("tallymill.operators.leaps.N_DOUBLINGS", 2)
    rng = random.Random(0)
    contacts = [("origin", f"n{net}h0", 0) for net in range(100)]
    for net in range(100):
        for host in rng.choices(range(10), k=45):
            target = host + rng.choice([-1, 0, 1, 1, 1, 2])
            second = host + rng.randrange(4)
            contacts.append((f"n{net}h{host}", f"n{net}h{target}", second))
    assert_exposure_matches_simulation(spark, contacts)


def test_similarity_threshold_is_inclusive(spark):
    destinations = {"a": range(17), "b": range(3, 20), "c": range(4, 21)}
    destinations |= {"too_few": range(9), "too_few_as_well": range(9)}
    rows = [
        make_packet(source, host)
        for source, hosts in destinations.items()
        for host in hosts
    ]
    pairs_df = contact_graph.find_similar_source_pairs(
        make_dataframe(spark, rows, PACKET_TRACE.schema)
    )
    assert_rows(pairs_df, [("a", "b", 14, 0.7), ("b", "c", 16, 16 / 18)])


def within_cluster_sum_of_squares(points, groups):
    return sum(
        ((points[group] - points[group].mean(axis=0)) ** 2).sum() for group in groups
    )


def test_host_clusters_are_compact_and_reproducible_from_saved_model(
    spark, tmp_path, data_dir
):
    trace_path = PACKET_TRACE.path(data_dir)
    rows = collect_sorted_rows(
        jobs.fit_host_clusters(spark, trace_path, f"{tmp_path}/model")
    )
    points = np.log1p([row[1:4] for row in rows])
    labels = np.array([row[4] for row in rows])
    assert set(labels) == set(range(5))
    cluster_masks = [labels == label for label in range(5)]
    centroids = np.array([points[mask].mean(axis=0) for mask in cluster_masks])
    nearest_labels = np.linalg.norm(points[:, None] - centroids, axis=2).argmin(axis=1)
    assert (nearest_labels == labels).mean() >= 0.95
    packet_count_bins = np.array_split(np.argsort(points[:, 0], kind="stable"), 5)
    assert within_cluster_sum_of_squares(
        points, cluster_masks
    ) <= within_cluster_sum_of_squares(points, packet_count_bins)
    assignments_df = jobs.assign_host_clusters(
        spark, f"{tmp_path}/model", trace_path, f"{tmp_path}/out"
    )
    assert_rows(assignments_df, rows)


@pytest.mark.parametrize("sizes", [[5], [0, 1000, 1001, 1002, 999_999_999]])
def test_up_to_k_distinct_feature_vectors_get_separate_clusters(spark, tmp_path, sizes):
    rows = [make_packet(f"host{size}", "server", n_bytes=size) for size in sizes]
    rows += [make_packet(f"twin{n}", "server", n_bytes=sizes[0]) for n in range(50)]
    trace_path = write_parquet(tmp_path / "trace.parquet", rows, PACKET_TRACE.schema)
    clustered = collect_sorted_rows(
        jobs.fit_host_clusters(spark, trace_path, f"{tmp_path}/model")
    )
    assert (
        len({row[4] for row in clustered})
        == len({row[2::2] for row in clustered})
        == len(sizes)
    )
