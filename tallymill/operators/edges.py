"""Edge table utilities. Directed edges have `src` and `dst`; undirected edges have `v1 < v2`."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallymill.operators.aggregates import count_by
from tallymill.operators.joins import join_dimension
from tallymill.sources.workspace import materialize


def to_directed_edges(edges: DataFrame) -> DataFrame:
    """Return the distinct directed edges, excluding self-loops."""
    return edges.filter(F.col("src") != F.col("dst")).select("src", "dst").distinct()


def to_undirected_edges(edges: DataFrame) -> DataFrame:
    """Return the distinct undirected edges, excluding self-loops."""
    endpoints = [
        F.least("src", "dst").alias("v1"),
        F.greatest("src", "dst").alias("v2"),
    ]
    return edges.filter(F.col("src") != F.col("dst")).select(*endpoints).distinct()


def symmetrize_edges(
    edges: DataFrame, endpoints: Sequence[str] = ("v1", "v2")
) -> DataFrame:
    """Emit each edge and its reverse as `src` and `dst` in one scan, preserving other columns."""
    v1, v2 = map(F.col, endpoints)
    forward = F.struct(v1.alias("src"), v2.alias("dst"))
    reverse = F.struct(v2.alias("src"), v1.alias("dst"))
    other_columns = [name for name in edges.columns if name not in endpoints]
    return edges.select(F.inline(F.array(forward, reverse)), *other_columns)


def degrees(edges: DataFrame) -> DataFrame:
    """Compute the `degree` of each `vertex` in an undirected edge table."""
    endpoints = edges.select(F.explode(F.array("v1", "v2")).alias("vertex"))
    return count_by(endpoints, "vertex", name="degree")


def directed_degrees(edges: DataFrame) -> DataFrame:
    """Compute in-degree `n_in` and out-degree `n_out` for each `vertex` of a directed graph."""
    endpoints = edges.select(F.posexplode(F.array("src", "dst")).alias("end", "vertex"))
    return endpoints.groupBy("vertex").agg(
        F.count_if(F.col("end") == 1).alias("n_in"),
        F.count_if(F.col("end") == 0).alias("n_out"),
    )


def join_vertex_attributes(
    edges: DataFrame, vertices: DataFrame, endpoints: Sequence[str] = ("v1", "v2")
) -> DataFrame:
    """Join the columns of `vertices` onto each edge endpoint with a prefix, e.g. `v1_degree`."""
    attributes = [name for name in vertices.columns if name != "vertex"]
    joined = edges
    for endpoint in endpoints:
        renames = {"vertex": endpoint} | {
            name: f"{endpoint}_{name}" for name in attributes
        }
        joined = join_dimension(
            joined, vertices.withColumnsRenamed(renames), endpoint, sample_from=edges
        )
    return joined


def index_vertices(edges: DataFrame) -> DataFrame:
    """Materialize `degrees` with a numeric ID (`number`) per vertex, which is cheaper to shuffle.

    IDs follow the order of the vertex names but are not consecutive.
    """
    sorted_vertices = materialize(degrees(edges), "degrees").orderBy("vertex")
    return materialize(
        sorted_vertices.withColumn("number", F.monotonically_increasing_id()), "numbers"
    )
