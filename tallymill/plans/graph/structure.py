"""Edge tables, adjacency lists and degrees, computed from raw edges where `src` cites `dst`."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallymill.operators.aggregates import count_by, sum_by
from tallymill.operators.edges import symmetrize_edges, to_undirected_edges
from tallymill.operators.joins import join_dimension
from tallymill.operators.sorting import total_sort, with_row_numbers
from tallymill.sources.workspace import materialize

NEIGHBORS_PER_PAGE = 1_000

# HyperLogLog sketches of 2 ** 10 registers: at most 1 kB each, with a standard error of 3.3%.
SKETCH_BITS = 10


def edge_table(edges: DataFrame) -> DataFrame:
    """Count the edges in each direction per pair `v1 <= v2`. Self-loops count as forward."""
    is_forward = F.col("src") <= F.col("dst")
    endpoints = [
        F.least("src", "dst").alias("v1"),
        F.greatest("src", "dst").alias("v2"),
    ]
    return edges.groupBy(*endpoints).agg(
        F.count_if(is_forward).alias("n_forward"),
        F.count_if(~is_forward).alias("n_backward"),
    )


def build_adjacency_pages(
    edges: DataFrame, page_size: int = NEIGHBORS_PER_PAGE
) -> DataFrame:
    """Split each vertex's sorted neighbors, including duplicates, into pages numbered from 0.

    Prefer this format for storage: the neighbors of a high-degree vertex are sorted across many
    tasks and never have to fit in a single row.
    """
    sorted_arcs = total_sort(symmetrize_edges(edges, ("src", "dst")), "src", "dst")
    numbered_arcs = with_row_numbers(materialize(sorted_arcs, "sorted-arcs"))
    start_offsets = numbered_arcs.groupBy("src").agg(F.min("place").alias("start"))
    page = F.expr(f"(place - start) div {page_size:d}").alias("page")
    return (
        join_dimension(numbered_arcs, start_offsets, "src")
        .groupBy(F.col("src").alias("vertex"), page)
        .agg(F.sort_array(F.collect_list("dst")).alias("neighbors"))
    )


def build_adjacency_lists(edges: DataFrame) -> DataFrame:
    """Return one row per vertex with its sorted neighbors, including duplicates.

    Lists are concatenated from sorted runs, so the neighbors of a high-degree vertex are only
    combined in the output row. Use `build_adjacency_pages` if a list may be too large for one row.
    """
    arcs = symmetrize_edges(edges, ("src", "dst")).repartitionByRange("src", "dst")
    runs = (
        arcs.select(
            F.col("src").alias("vertex"), F.spark_partition_id().alias("run"), "dst"
        )
        .groupBy("vertex", "run")
        .agg(F.sort_array(F.collect_list("dst")).alias("neighbors"))
    )
    sorted_runs = F.sort_array(F.collect_list(F.struct("run", "neighbors")))
    return runs.groupBy("vertex").agg(
        F.flatten(sorted_runs["neighbors"]).alias("neighbors"),
        F.sum(F.size("neighbors")).alias("n_entries"),
    )


def compute_degree_histograms(edges: DataFrame) -> DataFrame:
    """Count vertices by degree for each kind (`in`, `out`, `any`), excluding self-loops."""
    has_forward, has_backward = (
        (F.col(name) > 0).cast("int") for name in ("n_forward", "n_backward")
    )
    endpoints = [
        F.struct(
            F.col("v1").alias("vertex"),
            has_backward.alias("in"),
            has_forward.alias("out"),
        ),
        F.struct(
            F.col("v2").alias("vertex"),
            has_forward.alias("in"),
            has_backward.alias("out"),
        ),
    ]
    edge_counts = edge_table(edges.filter(F.col("src") != F.col("dst")))
    degrees = sum_by(
        edge_counts.select(F.inline(F.array(*endpoints)), F.lit(1).alias("any")),
        "vertex",
    )
    degrees_by_kind = degrees.unpivot([], ["in", "out", "any"], "kind", "degree")
    return count_by(degrees_by_kind, "kind", "degree", name="n_vertices")


def estimate_two_hop_reach(edges: DataFrame) -> DataFrame:
    """Return each vertex's `degree` and estimated two-hop neighborhood size, `est_reach`.

    The estimate includes the vertex itself. Merging the neighbors' HyperLogLog sketches keeps the
    cost linear in the number of edges, even though a high-degree vertex creates a quadratic number
    of two-hop pairs.
    """
    arcs = symmetrize_edges(materialize(to_undirected_edges(edges), "edges"))
    neighborhoods = arcs.select("src", F.explode(F.array("src", "dst")).alias("member"))
    sketches = neighborhoods.groupBy("src").agg(
        F.hll_sketch_agg("member", SKETCH_BITS).alias("sketch")
    )
    reach = F.hll_sketch_estimate(F.hll_union_agg("sketch"))
    return (
        join_dimension(arcs, sketches, "src")
        .groupBy(F.col("dst").alias("vertex"))
        .agg(F.count("*").alias("degree"), reach.alias("est_reach"))
    )
