"""Graph queries over a data directory. Jobs write their output to the shared scratch directory."""

from pyspark.sql import DataFrame, SparkSession

from tallymill.operators import components
from tallymill.plans.graph import clustering, groups, influence, jobs, structure
from tallymill.sources.datasets import CITATION_LINES, read_edges
from tallymill.sources.workspace import new_scratch_path


def _read_citations(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_edges(spark, CITATION_LINES.path(data_dir))


def load_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the distinct undirected edges, recording duplicates, reverse edges and self-loops."""
    return jobs.load_edges(
        spark, CITATION_LINES.path(data_dir), new_scratch_path(spark, "edge-table")
    )


def adjacency_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a sorted adjacency list for each patent."""
    return structure.build_adjacency_lists(_read_citations(spark, data_dir))


def adjacency_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each patent's sorted neighbors into pages of 1,000 to bound the row size for hubs."""
    return structure.build_adjacency_pages(_read_citations(spark, data_dir))


def degree_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute histograms of in-degree, out-degree and undirected degree."""
    return structure.compute_degree_histograms(_read_citations(spark, data_dir))


def approx_two_hop_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of patents within two hops of each patent."""
    return structure.estimate_two_hop_reach(_read_citations(spark, data_dir))


def triangles(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the distinct triangles in the undirected citation graph."""
    return jobs.triangles(
        spark, CITATION_LINES.path(data_dir), new_scratch_path(spark, "triangles")
    )


def triangles_with_loops(spark: SparkSession, data_dir: str) -> DataFrame:
    """List all triangles, including degenerate ones formed by self-citations."""
    return clustering.list_all_triangles(_read_citations(spark, data_dir), loops=True)


def triangle_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the triangles in the undirected citation graph."""
    output_dir = new_scratch_path(spark, "triangle-count")
    return jobs.triangle_count(spark, CITATION_LINES.path(data_dir), output_dir)


def approx_triangle_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the triangle count and transitivity by wedge sampling."""
    return clustering.estimate_triangles(_read_citations(spark, data_dir))


def vertex_clustering(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each patent's wedge count, triangle count and local clustering coefficient."""
    return clustering.compute_local_clustering(
        clustering.build_simple_graph(_read_citations(spark, data_dir))
    )


def triangle_truss(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the 4-truss: the maximal subgraph in which every edge is in at least two triangles."""
    return clustering.compute_truss(_read_citations(spark, data_dir))


def connected_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the connected components of the citation graph."""
    return components.connected_components(_read_citations(spark, data_dir))


def citation_cycles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find strongly connected components of patents. Citation cycles suggest data errors."""
    return groups.find_strongly_connected_components(_read_citations(spark, data_dir))


def triangle_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect patent communities using triangle-weighted label propagation."""
    return groups.communities(_read_citations(spark, data_dir))


def citation_pagerank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each patent's PageRank score."""
    return influence.pagerank(_read_citations(spark, data_dir))


def core_numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each patent's core number by k-core decomposition."""
    return influence.compute_core_numbers(_read_citations(spark, data_dir))


def citation_generations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the hop distance to the most-cited patent from each patent that transitively cites it."""
    return influence.generations(_read_citations(spark, data_dir))


def citation_link_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a link prediction model and return each patent's five most likely missing citations."""
    model_dir = new_scratch_path(spark, "link-model")
    return jobs.fit_link_model(spark, CITATION_LINES.path(data_dir), model_dir)
