"""Test the graph jobs against single-machine reference implementations."""

import json
import random
from collections import Counter, defaultdict
from itertools import combinations
from pathlib import Path

import pytest

from tallymill.operators import components, iteration
from tallymill.plans.graph import clustering, groups, influence, jobs, structure
from tallymill.sources.workspace import scratch_scope, ensure_checkpoint_dir
from tests.support import (
    assert_rows,
    make_dataframe,
    read_text,
    collect_sorted_rows,
    write_text,
)

EDGES_SCHEMA = "src string, dst string"


def generate_mixed_edges():
    """Return random edges plus a hub, clique, linked rings, chain, duplicates, self-loops and unusual IDs."""
    rng = random.Random(1)
    edges = [(str(rng.randrange(40)), str(rng.randrange(40))) for _ in range(70)]
    edges += [(str(n), "hub") for n in range(0, 40, 2)] + [
        ("hub", f"leaf{n}") for n in range(25)
    ]
    edges += combinations(["07", "7", "10", "9", "é", "\uffff", "😀"], 2)
    for ring in "pq":
        edges += [(f"{ring}{n}", f"{ring}{(n + 1) % 5}") for n in range(5)]
    edges += [(f"c{n + 1}", f"c{n}") for n in range(5)] + [("c0", "hub"), ("p0", "q0")]
    return (
        edges
        + edges[:9]
        + [("a", "b"), ("b", "a"), ("x", "y"), ("only_a_loop", "only_a_loop")]
    )


def build_adjacency(edges, forward=True, backward=True):
    neighbors = {
        vertex: set() for edge in edges if edge[0] != edge[1] for vertex in edge
    }
    for src, dst in edges:
        if src != dst and forward:
            neighbors[src].add(dst)
        if src != dst and backward:
            neighbors[dst].add(src)
    return neighbors


def compute_distances(start, neighbors):
    distances, queue = {start: 0}, [start]
    for vertex in queue:
        for neighbor in neighbors[vertex] - distances.keys():
            distances[neighbor] = distances[vertex] + 1
            queue.append(neighbor)
    return distances


@pytest.fixture
def edges(salting):
    """Return the test graph's edges with salting enabled for high-degree vertices."""
    return generate_mixed_edges()


@pytest.fixture
def losing_executors(spark, monkeypatch):
    """Simulate executor loss by dropping cached blocks and shuffle output after each checkpoint."""
    dataframe_cls = type(spark.range(0))
    jsc = spark.sparkContext._jsc
    original_checkpoint = dataframe_cls.checkpoint
    spark_env = jsc.env()

    def checkpoint_with_executor_loss(df):
        checkpointed_df = original_checkpoint(df)
        spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
        for rdd_id in jsc.getPersistentRDDs():
            spark_env.blockManager().master().removeRdd(rdd_id, True)
        return checkpointed_df

    monkeypatch.setattr(dataframe_cls, "checkpoint", checkpoint_with_executor_loss)


def test_connected_components(spark, edges):
    neighbors = build_adjacency(edges)
    reachable = {vertex: compute_distances(vertex, neighbors) for vertex in neighbors}
    expected = [
        (vertex, min(component), len(component))
        for vertex, component in reachable.items()
    ]
    assert_rows(
        components.connected_components(make_dataframe(spark, edges, EDGES_SCHEMA)),
        expected,
    )


def test_long_cycle_is_one_weakly_and_strongly_connected_component(spark):
    cycle_df = make_dataframe(
        spark, [(str(n), str((n + 1) % 400)) for n in range(400)], EDGES_SCHEMA
    )
    expected = [(str(n), "0", 400) for n in range(400)]
    assert_rows(components.connected_components(cycle_df), expected)
    assert_rows(groups.find_strongly_connected_components(cycle_df), expected)


def test_strongly_connected_components(spark, edges):
    cited = build_adjacency(edges, backward=False)
    reachable = {vertex: compute_distances(vertex, cited) for vertex in cited}
    scc_by_vertex = {
        v: [other for other in reachable[v] if v in reachable[other]] for v in cited
    }
    expected = [
        (v, min(scc), len(scc)) for v, scc in scc_by_vertex.items() if len(scc) > 1
    ]
    assert_rows(
        groups.find_strongly_connected_components(
            make_dataframe(spark, edges, EDGES_SCHEMA)
        ),
        expected,
    )


def test_acyclic_graph_yields_no_strongly_connected_components(spark):
    assert_rows(
        groups.find_strongly_connected_components(
            make_dataframe(spark, list(combinations("abcde", 2)), EDGES_SCHEMA)
        ),
        [],
    )


def test_communities(spark, edges):
    neighbors = build_adjacency(edges)

    def select_label(vertex, labels):
        votes = Counter([labels[vertex]])
        for other in neighbors[vertex]:
            votes[labels[other]] += 1 + len(neighbors[vertex] & neighbors[other])
        return min(votes, key=lambda label: (-votes[label], label))

    labels = {vertex: vertex for vertex in neighbors}
    for _ in range(10):
        labels = {vertex: select_label(vertex, labels) for vertex in neighbors}
    sizes = Counter(labels.values())
    expected = [(vertex, label, sizes[label]) for vertex, label in labels.items()]
    assert_rows(
        groups.communities(make_dataframe(spark, edges, EDGES_SCHEMA)), expected
    )


@pytest.mark.usefixtures("losing_executors")
def test_pagerank(spark, edges):
    cited = build_adjacency(edges, backward=False)
    scores = dict.fromkeys(cited, 1 / len(cited))
    for _ in range(20):
        contributions = defaultdict(float)
        for vertex, score in scores.items():
            targets = cited[vertex] or cited.keys()
            for target in targets:
                contributions[target] += score / len(targets)
        scores = {
            vertex: 0.15 / len(cited) + 0.85 * contributions[vertex] for vertex in cited
        }
    assert_rows(
        influence.pagerank(make_dataframe(spark, edges, EDGES_SCHEMA)), scores.items()
    )


def compute_cores(edges):
    neighbors = build_adjacency(edges)
    degrees, core, expected = (
        {vertex: len(adj) for vertex, adj in neighbors.items()},
        0,
        [],
    )
    while degrees:
        vertex = min(degrees, key=degrees.get)
        core = max(core, degrees.pop(vertex))
        expected.append((vertex, len(neighbors[vertex]), core))
        degrees |= {
            other: degrees[other] - 1 for other in neighbors[vertex] if other in degrees
        }
    return expected


@pytest.mark.parametrize("steps_per_phase", [2, iteration.STEPS_PER_PHASE])
def test_core_numbers(spark, edges, monkeypatch, steps_per_phase):
    monkeypatch.setattr(iteration, "STEPS_PER_PHASE", steps_per_phase)
    assert_rows(
        influence.compute_core_numbers(make_dataframe(spark, edges, EDGES_SCHEMA)),
        compute_cores(edges),
    )


def test_core_numbers_peel_long_chain_quickly_and_skip_converged_vertices(
    spark, rows_per_step
):
    edges = [(f"c{n}", f"c{n + 1}") for n in range(2000)] + [("c0", "k0_0")]
    edges += [
        (f"k{n}_{a}", f"k{n}_{b}")
        for n in range(500)
        for a, b in combinations(range(4), 2)
    ]
    edges += [(f"ring{n}", f"ring{(n + 1) % 50}") for n in range(50)]
    assert_rows(
        influence.compute_core_numbers(make_dataframe(spark, edges, EDGES_SCHEMA)),
        compute_cores(edges),
    )
    assert len(rows_per_step) <= 24 and rows_per_step[0] - rows_per_step[-1] >= 2000


def test_core_estimates_are_sent_only_to_neighbors_with_higher_estimates(
    spark, shuffles
):
    edges = [(f"ring{n}", f"ring{(n + 1) % 500}") for n in range(500)] + [
        ("ring0", "leaf")
    ]
    assert_rows(
        influence.compute_core_numbers(make_dataframe(spark, edges, EDGES_SCHEMA)),
        compute_cores(edges),
    )
    assert 0 < sum(map(sum, shuffles.saved[1:])) < 10


def test_scratch_scope_cleans_up_iteration_files(spark):
    checkpoint_dir = Path(ensure_checkpoint_dir(spark).removeprefix("file:"))
    files_before = set(checkpoint_dir.rglob("part-*"))
    with scratch_scope(spark):
        assert_rows(
            influence.compute_core_numbers(
                make_dataframe(spark, generate_mixed_edges(), EDGES_SCHEMA)
            ),
            compute_cores(generate_mixed_edges()),
        )
    assert set(checkpoint_dir.rglob("part-*")) <= files_before


def compute_generations(edges):
    citing = build_adjacency(edges, forward=False)
    cited = build_adjacency(edges, backward=False)
    depths = compute_distances(
        min(citing, key=lambda vertex: (-len(citing[vertex]), vertex)), citing
    )
    return [
        (
            vertex,
            n,
            min(
                (via for via in cited[vertex] if depths.get(via) == n - 1), default=None
            ),
        )
        for vertex, n in depths.items()
    ]


@pytest.mark.usefixtures("losing_executors")
def test_generations(spark, edges):
    assert_rows(
        influence.generations(make_dataframe(spark, edges, EDGES_SCHEMA)),
        compute_generations(edges),
    )


def test_generations_shortcut_chains_and_preserve_shortest_paths(spark, rows_per_step):
    edges = [(f"c{n + 1}", f"c{n}") for n in range(1000)] + [
        (f"fan{n}", "c0") for n in range(3)
    ]
    # This layered subgraph is too wide to shortcut, so the longer chain path reaches `both` first.
    edges += [
        (f"{a}{n + 1}", f"{b}{n}") for n in range(22) for a in "lmnop" for b in "lmnop"
    ]
    edges += [
        ("l0", "c0"),
        ("both", "l22"),
        ("both", "c30"),
        ("next", "both"),
        ("last", "next"),
    ]
    edges += [("ring0", "ring1"), ("ring1", "ring0")]
    assert_rows(
        influence.generations(make_dataframe(spark, edges, EDGES_SCHEMA)),
        compute_generations(edges),
    )
    assert (
        len(rows_per_step) <= 40 and rows_per_step[iteration.STEPS_PER_PHASE + 1] == 6
    )


def test_generations_shortcut_layered_graphs_and_cycles(
    spark, rows_per_step, monkeypatch
):
    monkeypatch.setattr(iteration, "STEPS_PER_PHASE", 4)
    edges = [
        (f"{a}{n + 1}", f"{b}{n}") for n in range(600) for a in "lmr" for b in "lmr"
    ]
    edges += [(f"ring{n}", f"ring{(n + 1) % 7}") for n in range(7)] + [
        ("ring0", "m600")
    ]
    edges += [("side", "l300"), ("side", "r310"), ("m320", "side")]
    assert_rows(
        influence.generations(make_dataframe(spark, edges, EDGES_SCHEMA)),
        compute_generations(edges),
    )
    assert len(rows_per_step) <= 30


def truss_of(edges):
    neighbors = build_adjacency(edges)
    while True:
        support = {
            (a, b): len(adj & neighbors[b]) for a, adj in neighbors.items() for b in adj
        }
        if min(support.values()) >= 2:
            return [(a, b, n) for (a, b), n in support.items() if a < b]
        neighbors = build_adjacency([edge for edge, n in support.items() if n >= 2])


def test_truss_iteratively_prunes_low_support_edges(spark, edges):
    triangle_strip = [(f"s{n}", f"s{n + step}") for n in range(8) for step in (1, 2)]
    edges = [*edges, *triangle_strip, ("s0", "7"), ("s0", "9"), ("s1", "9")]
    assert_rows(
        clustering.compute_truss(make_dataframe(spark, edges, EDGES_SCHEMA)),
        truss_of(edges),
    )


def test_truss_converges_quickly_on_long_pruning_cascade(
    spark, rows_per_step, monkeypatch
):
    monkeypatch.setattr(iteration, "STEPS_PER_PHASE", 3)
    edges = [
        (f"c{n}", other)
        for n in range(300)
        for other in (f"c{n + 1}", "north", "south")
    ]
    edges += [
        *combinations(["north", "c150", "x", "y"], 2),
        *combinations(map(str, range(30)), 2),
    ]
    assert_rows(
        clustering.compute_truss(make_dataframe(spark, edges, EDGES_SCHEMA)),
        truss_of(edges),
    )
    assert len(rows_per_step) <= 12 and rows_per_step[-1] == 6


def test_two_hop_reach_is_within_fifteen_percent(spark, edges):
    edges = edges + [("hub", f"fan{n}") for n in range(3000)]
    neighbors = build_adjacency(edges)
    rows = collect_sorted_rows(
        structure.estimate_two_hop_reach(make_dataframe(spark, edges, EDGES_SCHEMA))
    )
    assert [row[:2] for row in rows] == sorted(
        (v, len(adj)) for v, adj in neighbors.items()
    )
    for vertex, _, estimate in rows:
        reach = len(
            neighbors[vertex].union(*(neighbors[other] for other in neighbors[vertex]))
        )
        assert estimate == pytest.approx(reach, rel=0.15, abs=2)


def test_wedge_sampling_estimates_triangle_count(spark, monkeypatch):
    monkeypatch.setattr(clustering, "FIRST_SAMPLE_WEDGES", 1000)
    rng = random.Random(0)
    edges = [
        pair for pair in combinations(map(str, range(150)), 2) if rng.random() < 0.5
    ]
    neighbors = build_adjacency(edges)
    n_triangles = sum(len(neighbors[a] & neighbors[b]) for a, b in edges) // 3
    n_wedges = sum(len(adj) * (len(adj) - 1) // 2 for adj in neighbors.values())
    row = clustering.estimate_triangles(
        make_dataframe(spark, edges, EDGES_SCHEMA)
    ).first()
    assert (row.n_edges, row.n_wedges) == (len(edges), n_wedges)
    assert row.est_triangles == pytest.approx(n_triangles, rel=0.1)
    assert row.est_transitivity == pytest.approx(3 * row.est_triangles / n_wedges)


def test_single_triangle_among_many_wedges_is_counted_exactly(spark, monkeypatch):
    monkeypatch.setattr(clustering, "FIRST_SAMPLE_WEDGES", 100)
    edges = [(f"left{a}", f"right{b}") for a in range(20) for b in range(20)]
    edges += combinations("abc", 2)
    assert (
        clustering.estimate_triangles(make_dataframe(spark, edges, EDGES_SCHEMA))
        .first()
        .est_triangles
        == 1
    )


def test_hub_adjacency_pages_match_full_adjacency_list(spark):
    edges_df = make_dataframe(
        spark,
        [("hub", str(n % 90)) for n in range(200)] + [("hub", "hub")],
        EDGES_SCHEMA,
    )
    expected = sorted([str(n % 90) for n in range(200)] + ["hub", "hub"])
    pages = [
        ("hub", n // 50, expected[n : n + 50]) for n in range(0, len(expected), 50)
    ]
    assert_rows(
        structure.build_adjacency_pages(edges_df, 50).filter("vertex = 'hub'"), pages
    )
    assert collect_sorted_rows(structure.build_adjacency_lists(edges_df))[-1] == (
        "hub",
        expected,
        len(expected),
    )


@pytest.mark.parametrize(
    "lines, loops, expected",
    [
        (["9 10", "10 11", "11 9", "10 9", "", "9", "9 9"], False, ["t3=(10,11,9)"]),
        (["1 1", "1 2"], True, ["t3=(1,1,1)", "t3=(1,1,2)"]),
    ],
)
def test_triangle_output_lines_and_count(spark, tmp_path, lines, loops, expected):
    jobs.triangles(
        spark, write_text(tmp_path / "edges", lines), f"{tmp_path}/out", loops=loops
    )
    assert sorted(read_text(tmp_path / "out")) == expected
    jobs.triangle_count(spark, f"{tmp_path}/edges", f"{tmp_path}/count", loops=loops)
    assert read_text(tmp_path / "count") == [str(len(expected))]


@pytest.mark.parametrize("n_vertices, expected", [(2, "0"), (6, "20")])
def test_triangle_count_of_complete_graph(spark, tmp_path, n_vertices, expected):
    lines = [f"{a} {b}" for a, b in combinations(range(n_vertices), 2)]
    jobs.triangle_count(spark, write_text(tmp_path / "edges", lines), f"{tmp_path}/out")
    assert read_text(tmp_path / "out") == [expected]


def test_link_model_predicts_held_out_clique_edges(spark, tmp_path):
    cliques = [[f"f{clique}_{n}" for n in range(8)] for clique in range(12)]
    held_out = {(clique[0], clique[1]) for clique in cliques}
    edges = sorted(
        {pair for clique in cliques for pair in combinations(clique, 2)} - held_out
    )
    # Hard negatives: these vertices share three neighbors but are never linked to each other.
    edges += [(f"reader{n}", f"classic{k}") for n in range(25) for k in range(3)]
    path = write_text(tmp_path / "edges", [" ".join(edge) for edge in edges])

    scored = collect_sorted_rows(jobs.fit_link_model(spark, path, f"{tmp_path}/model"))
    predicted = {
        (vertex, other)
        for vertex, _, other, _, p in scored
        if p > 0.5 and vertex < other
    }
    assert predicted == held_out
    metrics = json.loads((tmp_path / "model" / "test_error.json").read_text())
    assert metrics["mean_squared_error"] < metrics["constant_guess_error"] / 4
    assert_rows(
        jobs.suggest_links(spark, f"{tmp_path}/model", path, f"{tmp_path}/out"), scored
    )
