"""Strongly connected components and community detection on raw edge lists."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallymill.operators.aggregates import arg_max, count_by, sum_by
from tallymill.operators.components import label_components
from tallymill.operators.edges import (
    symmetrize_edges,
    to_directed_edges,
    directed_degrees,
    index_vertices,
    join_vertex_attributes,
)
from tallymill.operators.iteration import (
    CheckpointManager,
    PartitionedTable,
    placed,
    propagate_minimum,
)
from tallymill.operators.joins import join_dimension
from tallymill.operators.sorting import with_row_numbers
from tallymill.operators.triangles import list_triangles, triangles_per_edge
from tallymill.plans.graph.clustering import build_simple_graph
from tallymill.sources.workspace import materialize, materialize_with_count


def find_strongly_connected_components(edges: DataFrame) -> DataFrame:
    """Return the vertices on directed cycles, labeled by strongly connected component.

    Vertices are ranked with hubs first. Each phase labels every vertex with its minimum-rank
    ancestor and descendant. If both are the same vertex, it is the component's representative.
    Other vertices can share a component only if they match on both labels, so edges between
    vertices with different labels are dropped and the next phase runs on the remaining edges.
    """
    citations = materialize(to_directed_edges(edges), "citations")
    ranks = _rank_vertices(citations)
    ranked_edges = join_vertex_attributes(citations, ranks, ("src", "dst")).select(
        "src_rank", "dst_rank"
    )
    remaining_edges = materialize(ranked_edges.toDF("src", "dst"), "ranked-citations")
    resolved_by_phase = []
    while True:
        labels = _find_min_reachable_labels(remaining_edges)
        resolved_by_phase.append(
            labels.filter(F.col("above") == F.col("below")).select("vertex", "above")
        )
        remaining_edges, n_edges = materialize_with_count(
            _filter_unresolved_edges(remaining_edges, labels), "undecided"
        )
        if not n_edges:
            break
    members = (
        reduce(DataFrame.union, resolved_by_phase)
        .toDF("rank", "leader")
        .join(ranks, "rank")
    )
    return label_components(members.select("vertex", "leader")).filter(
        F.col("component_size") > 1
    )


def _find_cycle_candidates(edges: DataFrame) -> DataFrame:
    """Return the vertices that could be on a cycle: those with nonzero in-degree and out-degree."""
    return directed_degrees(edges).filter(F.least("n_in", "n_out") > 0)


def _rank_vertices(edges: DataFrame) -> DataFrame:
    n_paths = F.col("n_in").cast("double") * F.col("n_out")
    sorted_vertices = _find_cycle_candidates(edges).orderBy(
        n_paths.desc(), F.xxhash64("vertex"), "vertex"
    )
    ranks = with_row_numbers(
        materialize(sorted_vertices.select("vertex"), "ranked-vertices")
    )
    return materialize(ranks.toDF("rank", "vertex"), "ranks")


def _filter_unresolved_edges(edges: DataFrame, labels: DataFrame) -> DataFrame:
    """Keep the edges that could still be on a cycle in an unresolved component."""
    unresolved_vertices = labels.filter(F.col("above") != F.col("below"))
    same_label_edges = join_vertex_attributes(
        edges, unresolved_vertices, ("src", "dst")
    ).filter(
        (F.col("src_above") == F.col("dst_above"))
        & (F.col("src_below") == F.col("dst_below"))
    )
    same_label_edges = materialize(same_label_edges.select("src", "dst"), "alike")
    return join_vertex_attributes(
        same_label_edges,
        _find_cycle_candidates(same_label_edges).select("vertex"),
        ("src", "dst"),
    )


def _find_min_reachable_labels(edges: DataFrame) -> DataFrame:
    """Find each vertex's minimum ancestor (`above`) and descendant (`below`), including itself.

    The forward and backward searches run together on a graph with two nodes per vertex: even nodes
    follow the original edges and odd nodes follow the reversed edges.
    """
    src, dst = 2 * F.col("src"), 2 * F.col("dst")
    forward = F.struct(src.alias("node"), dst.alias("next_node"))
    backward = F.struct((dst + 1).alias("node"), (src + 1).alias("next_node"))
    doubled_edges = edges.select(F.inline(F.array(forward, backward)))
    nodes = doubled_edges.select(
        F.explode(F.array("node", "next_node")).alias("node")
    ).distinct()
    with placed(doubled_edges, "node") as arcs:
        labels = propagate_minimum(
            nodes.withColumn("label", F.col("node")),
            lambda frontier: arcs.join(frontier).select("next_node", "label"),
            _shortcut_labels,
        )
    is_forward = F.col("node") % 2 == 0
    label_vertex = F.shiftright("label", 1)
    vertex_labels = labels.groupBy(F.shiftright("node", 1).alias("vertex")).agg(
        F.min(F.when(is_forward, label_vertex)).alias("above"),
        F.min(F.when(~is_forward, label_vertex)).alias("below"),
    )
    return materialize(vertex_labels, "relatives")


def _shortcut_labels(labels: DataFrame) -> DataFrame:
    """Generate candidate labels by pointer jumping, so long paths converge in O(log n) iterations."""
    return join_dimension(labels, labels.toDF("label", "its_label"), "label").select(
        "node", "its_label"
    )


def communities(edges: DataFrame, n_steps: int = 10) -> DataFrame:
    """Detect communities by label propagation, weighting each edge by 1 plus its triangle count.

    In each iteration, every vertex adopts the label with the highest total weight among its
    neighbors and itself. Its own vote has weight 1. Ties go to the smallest label.
    """
    simple_graph = build_simple_graph(edges)
    vertices = index_vertices(simple_graph)
    indexed_graph = join_vertex_attributes(
        simple_graph, vertices.drop("degree")
    ).select("v1_number", "v2_number")
    indexed_graph = materialize(indexed_graph.toDF("v1", "v2"), "numbered-edges")
    vertex_degrees = vertices.select(F.col("number").alias("vertex"), "degree")
    support = triangles_per_edge(list_triangles(indexed_graph, vertex_degrees))
    weighted_edges = sum_by(
        indexed_graph.withColumn("weight", F.lit(1)).union(support), "v1", "v2"
    )
    self_loops = vertices.select("number", "number", F.lit(1))
    labels = vertices.selectExpr("number AS src", "number AS label")

    voting_edges = materialize(
        symmetrize_edges(weighted_edges).union(self_loops), "votes"
    )
    with placed(voting_edges, "src") as arcs, CheckpointManager() as checkpoints:
        for _ in range(n_steps):
            labels, _ = checkpoints.save(_select_labels_by_vote(arcs, labels))
        labels = materialize(labels.toDF("number", "label"), "communities")
    vertex_lookup = vertices.select("number", "vertex")
    sizes = count_by(labels, "label", name="community_size")
    sizes = materialize(
        sizes.join(vertex_lookup.toDF("label", "community"), "label"), "community-sizes"
    )
    members = join_dimension(
        labels.join(vertex_lookup, "number"), sizes, "label", sample_from=labels
    )
    return members.select("vertex", "community", "community_size")


def _select_labels_by_vote(arcs: PartitionedTable, labels: DataFrame) -> DataFrame:
    """Select each vertex's next `label` by weighted vote.

    Votes are shuffled once, by receiving vertex. To limit skew, votes for hot keys are first
    aggregated across tasks, and only the top label enters that shuffle.
    """
    votes = arcs.join(labels).select(F.col("dst").alias("src"), "label", "weight")

    def select_top_labels(label_votes: DataFrame) -> DataFrame:
        top_label = arg_max(F.col("label"), F.col("weight")).alias("label")
        return sum_by(label_votes, "src", "label").groupBy("src").agg(top_label)

    if arcs.salt.columns:
        hot_key_labels = select_top_labels(votes.filter(arcs.salt.is_hot)).withColumn(
            "weight", F.lit(1)
        )
        votes = votes.filter(~arcs.salt.is_hot).union(hot_key_labels)
    return select_top_labels(votes.repartition("src"))
