"""Triangle and clustering metrics. `edges` is a raw edge list; `graph` is from `build_simple_graph`."""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallymill.operators import triangles
from tallymill.operators.aggregates import count_by, sum_by
from tallymill.operators.components import find_reachable_vertices
from tallymill.operators.edges import symmetrize_edges, degrees, to_undirected_edges
from tallymill.operators.iteration import PartitionedTable, iterate_until_converged
from tallymill.operators.joins import join_dimension
from tallymill.sources.workspace import materialize

FIRST_SAMPLE_WEDGES = 50_000
SAMPLE_GROWTH = 16


def build_simple_graph(edges: DataFrame) -> DataFrame:
    """Materialize the distinct undirected edges, excluding self-loops."""
    return materialize(to_undirected_edges(edges), "edges")


def _n_pairs(n: Column) -> Column:
    return F.shiftright(n.cast("bigint") * (n - 1), 1)


def _find_self_loop_triangles(edges: DataFrame, graph: DataFrame) -> DataFrame:
    self_loops = (
        edges.filter(F.col("src") == F.col("dst")).select("src", "dst").distinct()
    )
    self_loops = materialize(self_loops, "loops")
    incident_edges = join_dimension(
        symmetrize_edges(graph), self_loops.select("src"), "src", "left_semi"
    ).unionByName(self_loops)
    return incident_edges.select(F.least("src", "dst"), "src", F.greatest("src", "dst"))


def list_all_triangles(edges: DataFrame, loops: bool = False) -> DataFrame:
    """List each triangle once, with its vertices sorted.

    With `loops`, a self-loop on `a` adds `a, a, a`, and `a, a, b` for every neighbor `b`.
    """
    graph = build_simple_graph(edges)
    proper_triangles = triangles.list_triangles(graph)
    return (
        proper_triangles.union(_find_self_loop_triangles(edges, graph))
        if loops
        else proper_triangles
    )


def count_all_triangles(edges: DataFrame, loops: bool = False) -> DataFrame:
    """Return one row with `n_triangles`, the row count of `list_all_triangles`."""
    graph = build_simple_graph(edges)
    proper_count = triangles.count_triangles(graph)
    return (
        sum_by(proper_count.union(count_by(_find_self_loop_triangles(edges, graph))))
        if loops
        else proper_count
    )


def compute_local_clustering(graph: DataFrame) -> DataFrame:
    """Compute each vertex's local clustering coefficient in a graph from `build_simple_graph`."""
    vertices = triangles.triangles_per_vertex(graph).select(
        "vertex", "degree", _n_pairs(F.col("degree")).alias("n_wedges"), "n_triangles"
    )
    return vertices.withColumn(
        "clustering", F.zeroifnull(F.try_divide("n_triangles", "n_wedges"))
    )


def estimate_triangles(edges: DataFrame, standard_error: float = 0.02) -> DataFrame:
    """Return one row with exact edge and wedge counts and estimated triangle count and transitivity.

    Only a sample of the wedges is shuffled and checked for closure. The sample grows until its
    estimated relative error is below `standard_error`. For a graph with few triangles, this falls
    back to an exact count.
    """
    graph = build_simple_graph(edges)
    vertex_degrees = materialize(degrees(graph), "degrees")
    neighbors = triangles.higher_neighbors(graph, vertex_degrees)
    n_candidates = neighbors.agg(F.sum(_n_pairs(F.size("higher")))).first()[0] or 0
    stride = max(1, n_candidates // FIRST_SAMPLE_WEDGES)
    while True:
        n_closed, variance = _sample_closed_wedges(neighbors, stride)
        if stride == 1 or math.sqrt(variance) < standard_error * n_closed:
            break
        stride = max(1, stride // SAMPLE_GROWTH)

    totals = vertex_degrees.agg(
        F.zeroifnull(F.shiftright(F.sum("degree"), 1)).alias("n_edges"),
        F.zeroifnull(F.sum(_n_pairs(F.col("degree")))).alias("n_wedges"),
        F.lit(n_closed * stride).cast("bigint").alias("est_triangles"),
    )
    transitivity = F.try_divide(3 * F.col("est_triangles"), "n_wedges")
    return totals.withColumn("est_transitivity", F.zeroifnull(transitivity))


def _sample_closed_wedges(neighbors: DataFrame, stride: int) -> tuple[int, int]:
    """Sample every `stride`-th wedge; return the closed count and a conservative variance estimate."""
    sample = triangles.sample_wedges(neighbors, stride)
    n_closed = F.size("tops").cast("bigint")
    closed_wedges = triangles.close_wedges(sample, neighbors)
    total, sum_of_squares = closed_wedges.agg(
        F.sum(n_closed), F.sum(n_closed * n_closed)
    ).first()
    return total or 0, sum_of_squares or 0


def compute_truss(edges: DataFrame, min_support: int = 2) -> DataFrame:
    """Return the maximal subgraph in which every edge is in at least `min_support` triangles.

    Triangles are listed and counted once. Each iteration then removes edges below `min_support`
    and decrements `support` only for the other edges of their triangles. Between phases, cascading
    removals through edges with at most `min_support` triangles are resolved in one pass, and edges
    that are not triangle-connected to any edge below the threshold are finalized.
    """
    all_triangles = materialize(
        triangles.list_triangles(build_simple_graph(edges)), "triangles"
    )
    is_below_min_support = F.col("support") < min_support
    remaining_support = (F.col("support") - F.zeroifnull("n_lost")).alias("support")
    edge_keys = ["v1", "v2"]

    def peel_edges(triangle_edges: PartitionedTable, state: DataFrame) -> DataFrame:
        affected_triangles = triangles.in_order(
            triangle_edges.join(state.filter("changed")), *edge_keys, "apex"
        ).distinct()
        # A triangle that lost an edge in an earlier iteration must not be subtracted again.
        existing_edges = triangle_edges.salt.deal(
            triangles.explode_triangle_edges(affected_triangles)
        ).join(triangle_edges.salt.copy(state), triangle_edges.keys, "left_semi")
        decrements = triangles.triangles_per_edge(
            _find_complete_triangles(existing_edges)
        ).toDF(*edge_keys, "n_lost")
        remaining_edges = state.filter("NOT changed").join(
            decrements, edge_keys, "left"
        )
        return remaining_edges.select(*edge_keys, remaining_support).withColumn(
            "changed", is_below_min_support
        )

    def prune_converged_edges(
        state: DataFrame, triangle_edges: DataFrame
    ) -> tuple[DataFrame, DataFrame, DataFrame]:
        remaining_triangles = _find_complete_triangles(
            join_dimension(triangle_edges, state, edge_keys, "left_semi")
        )
        triangle_edges = triangles.explode_triangle_edges(
            materialize(remaining_triangles, "standing")
        )
        below_threshold = state.filter("changed")
        at_or_below_threshold = state.filter(F.col("support") <= min_support)
        reachable_edges = _find_triangle_connected_edges(
            triangle_edges, below_threshold
        )
        edges_to_remove = _find_triangle_connected_edges(
            join_dimension(
                triangle_edges, at_or_below_threshold, edge_keys, "left_semi"
            ),
            below_threshold,
        )
        active = state.drop("changed").join(reachable_edges, edge_keys, "left_semi")
        active = active.join(
            edges_to_remove.withColumn("changed", F.lit(True)), edge_keys, "left"
        )
        converged = state.join(reachable_edges, edge_keys, "left_anti")
        return (
            converged,
            active.fillna({"changed": False}),
            join_dimension(triangle_edges, reachable_edges, edge_keys, "left_semi"),
        )

    initial_state = triangles.triangles_per_edge(all_triangles).withColumn(
        "changed", is_below_min_support
    )
    return iterate_until_converged(
        initial_state,
        triangles.explode_triangle_edges(all_triangles),
        edge_keys,
        peel_edges,
        prune_converged_edges,
    )


def _find_complete_triangles(triangle_edges: DataFrame) -> DataFrame:
    edge_counts = count_by(
        triangles.in_order(triangle_edges, "v1", "v2", "apex"), "v1", "v2", "v3"
    )
    return edge_counts.filter("n = 3").drop("n")


def _find_triangle_connected_edges(
    triangle_edges: DataFrame, seed_edges: DataFrame
) -> DataFrame:
    """Return `seed_edges` and all edges reachable from them through shared triangles."""
    edge = F.array("v1", "v2")
    triangle = F.sort_array(F.array("v1", "v2", "apex"))
    reachable = find_reachable_vertices(
        triangle_edges.select(edge.alias("src"), triangle.alias("dst")),
        seed_edges.select(edge),
    )
    return reachable.filter(F.size("vertex") == 2).selectExpr(
        "vertex[0] AS v1", "vertex[1] AS v2"
    )
