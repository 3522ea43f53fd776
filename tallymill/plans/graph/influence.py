"""Centrality metrics on raw edge lists: PageRank, core numbers and citation generations."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallymill.operators.aggregates import count_by, sum_by
from tallymill.operators.components import find_reachable_vertices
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
    search,
    iterate_until_converged,
)
from tallymill.operators.joins import join_dimension
from tallymill.operators.ranking import ranking_order
from tallymill.plans.graph.clustering import build_simple_graph
from tallymill.sources.workspace import materialize

# Upper bound on any generation. Without it, shortcut arcs on a cycle would keep doubling in length.
MAX_SHORTCUT_LENGTH = (1 << 31) - 1


def pagerank(edges: DataFrame, n_steps: int = 20, damping: float = 0.85) -> DataFrame:
    """Compute each vertex's PageRank `score`. Dangling mass is spread evenly, so scores sum to 1."""
    citations = materialize(to_directed_edges(edges), "citations")
    is_dangling = F.col("n_out") == 0
    receiver = F.col("dst").alias("src")
    inflow = F.sum(F.col("score") / F.col("n_out")).alias("inflow")
    damped_inflow = damping * F.zeroifnull("inflow")
    dangling_mass_expr = F.zeroifnull(F.sum(F.when(is_dangling, F.col("score"))))

    with placed(citations, "src") as arcs, CheckpointManager() as checkpoints:
        vertices, (n_vertices, n_dangling) = checkpoints.save(
            directed_degrees(citations).select(F.col("vertex").alias("src"), "n_out"),
            F.array(F.greatest(F.count("*"), F.lit(1)), F.count_if(is_dangling)),
        )
        scores = vertices.withColumn("score", F.lit(1 / n_vertices))
        dangling_mass = n_dangling / n_vertices
        for _ in range(n_steps):
            base_score = (1 - damping + damping * dangling_mass) / n_vertices
            scores_with_inflow = scores.join(
                arcs.join(scores).groupBy(receiver).agg(inflow), "src", "left"
            )
            updated_scores = scores_with_inflow.select(
                "src", "n_out", (base_score + damped_inflow).alias("score")
            )
            scores, dangling_mass = checkpoints.save(updated_scores, dangling_mass_expr)
        return materialize(
            scores.select(F.col("src").alias("vertex"), "score"), "scores"
        )


def _h_index(histogram: Column, degree: Column, bound: Column) -> Column:
    """Return the largest h up to `bound` such that at least h of the `degree` values are >= h.

    `histogram` maps the values below `bound` to their counts. Other entries have no effect.
    """

    def merge_entry(acc: Column, entry: Column) -> Column:
        n_remaining = acc["n"] - entry["value"]
        return F.struct(
            n_remaining.alias("n"),
            F.least(acc["h"], F.greatest(n_remaining, entry["key"])).alias("h"),
        )

    sorted_entries = F.sort_array(F.map_entries(histogram))
    return F.aggregate(
        sorted_entries, F.struct(degree.alias("n"), bound.alias("h")), merge_entry
    )["h"]


def _filter_below_core(histogram_col: str) -> Column:
    return F.map_filter(
        histogram_col, lambda estimate, n: (estimate < F.col("core")) & (n > 0)
    )


def compute_core_numbers(edges: DataFrame) -> DataFrame:
    """Compute each vertex's `degree` and `core`, the largest k for which it is in the k-core.

    Estimates start at the degree and decrease to the h-index of the neighbors' estimates until
    convergence (Montresor, De Pellegrini and Miorandi, "Distributed k-Core Decomposition", 2013).
    Each vertex stores only a histogram of the estimates below its own, which has at most
    `2 * sqrt(m)` entries for `m` edges. Only vertices whose estimate decreased send updates, and
    only for values below the arc's `bound`, an earlier estimate of the receiver's core number.
    """
    graph = build_simple_graph(edges)
    vertices = index_vertices(graph)
    arcs = join_vertex_attributes(graph, vertices).selectExpr(
        "stack(2, v1_number, v2_number, v2_degree, v2_number, v1_number, v1_degree)"
    )
    arcs = materialize(arcs.toDF("src", "dst", "bound"), "arcs")
    initial_state = vertices.select(
        F.col("number").alias("src"),
        "degree",
        F.create_map().cast("map<bigint, bigint>").alias("tally"),
        F.lit(None).cast("bigint").alias("previous"),
        F.col("degree").alias("core"),
        F.lit(True).alias("changed"),
    ).repartition("src")
    message_exprs = [
        "dst AS src",
        "bound",
        "posexplode(array(previous, core)) AS (is_new, estimate)",
    ]
    corrections_map = F.map_from_entries(
        F.collect_list(F.struct("estimate", "n"))
    ).alias("corrections")
    histogram, core = F.col("tally"), F.col("core")
    merged_histogram = F.map_zip_with(
        histogram,
        "corrections",
        lambda _, n, delta: F.zeroifnull(n) + F.zeroifnull(delta),
    )
    has_corrections = F.isnotnull("corrections")
    updated_histogram = F.when(has_corrections, merged_histogram).otherwise(histogram)
    updated_core = F.when(
        has_corrections, _h_index(histogram, F.col("degree"), core)
    ).otherwise(core)
    pruned_histogram = F.when(has_corrections, _filter_below_core("tally")).otherwise(
        histogram
    )
    has_decreased = core < F.col("previous")

    def update_estimates(arcs: PartitionedTable, state: DataFrame) -> DataFrame:
        senders = state.filter("changed").select("src", "previous", "core")
        messages = (
            arcs.join(senders).selectExpr(*message_exprs).filter("estimate < bound")
        )
        net_deltas = sum_by(
            messages.selectExpr("src", "estimate", "2 * is_new - 1 AS n"),
            "src",
            "estimate",
        )
        # Repartition first: map-side aggregation with collect_list would not reduce shuffle size.
        corrections = (
            net_deltas.filter("n != 0")
            .repartition("src")
            .groupBy("src")
            .agg(corrections_map)
        )
        return (
            state.join(corrections, "src", "left")
            .withColumn("tally", updated_histogram)
            .withColumns({"previous": core, "core": updated_core})
            .withColumns({"tally": pruned_histogram, "changed": has_decreased})
            .drop("corrections")
        )

    converged = iterate_until_converged(
        initial_state, arcs, ["src"], update_estimates, _prune_converged_cores
    )
    cores = converged.select(F.col("src").alias("number"), core.cast("int"))
    return vertices.join(cores, "number").select("vertex", "degree", "core")


def _prune_converged_cores(
    state: DataFrame, arcs: DataFrame
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Split off converged core estimates and apply cascading decrements in one pass.

    A decrease affects only estimates in the range it crosses. A vertex with exactly `core`
    supporting neighbors must decrease whenever a neighbor with the same estimate does, so the
    decrement is propagated through entire chains of such vertices.
    """
    core, changed = F.col("core"), F.col("changed")
    min_core, max_previous = (
        state.filter(changed).agg(F.min(core), F.max("previous")).first()
    )
    is_active = changed | core.between(min_core + 1, max_previous)
    converged = state.filter(~is_active)
    state = state.filter(is_active)

    n_lower = F.aggregate(
        F.map_values(_filter_below_core("tally")), F.expr("0L"), lambda acc, n: acc + n
    )
    has_minimal_support = F.col("degree") - n_lower == core
    level = (
        F.when(changed, F.col("previous"))
        .when(has_minimal_support, core)
        .alias("level")
    )
    arcs = join_vertex_attributes(
        arcs, state.select(F.col("src").alias("vertex"), core, level), ("src", "dst")
    )
    affected_vertices = find_reachable_vertices(
        arcs.filter("src_level = dst_level"), state.filter(changed).select("src")
    )
    should_decrement = F.isnotnull("vertex") & ~changed
    state = state.join(
        affected_vertices, F.col("src") == F.col("vertex"), "left"
    ).withColumns(
        {
            "previous": F.when(should_decrement, core).otherwise(F.col("previous")),
            "core": core - should_decrement.cast("int"),
            "changed": changed | should_decrement,
        }
    )
    return (
        converged,
        state.drop("vertex"),
        arcs.selectExpr("src", "dst", "dst_core AS bound"),
    )


def generations(edges: DataFrame) -> DataFrame:
    """Compute the shortest-path distance to the most-cited vertex from each vertex that reaches it.

    `via` is the next hop on a shortest path, with ties broken by the smallest vertex ID.
    """
    citations = materialize(to_directed_edges(edges), "citations")

    def build_route(generation: Column, via: Column) -> Column:
        return F.struct(generation.alias("generation"), via.cast("string").alias("via"))

    root = count_by(citations, "dst").orderBy(ranking_order("n", "dst")).limit(1)
    routes = search(
        root.select(
            "dst", build_route(F.lit(0).cast("bigint"), F.lit(None)).alias("route")
        ),
        citations.selectExpr("dst", "src AS target", "dst AS via", "1L AS length"),
        build_route(F.col("route.generation") + F.col("length"), F.col("via")),
        _build_shortcut_arcs,
    )
    generation = F.col("route.generation").cast("int").alias("generation")
    return routes.select(F.col("dst").alias("vertex"), generation, "route.via")


def _build_shortcut_arcs(entering: DataFrame, leaving: DataFrame) -> DataFrame:
    """Join `entering` and `leaving` arcs into two-hop paths and keep the shortest per vertex pair."""
    first_hops = entering.select("target", "dst", "length").toDF(
        "dst", "origin", "lead"
    )
    path = F.struct((F.col("lead") + F.col("length")).alias("length"), "via")
    paths_by_endpoints = join_dimension(leaving, first_hops, "dst").groupBy(
        F.col("origin").alias("dst"), "target"
    )
    shortest_paths = paths_by_endpoints.agg(F.min(path).alias("way")).select(
        "dst", "target", "way.*"
    )
    return shortest_paths.filter(F.col("length") <= MAX_SHORTCUT_LENGTH)
