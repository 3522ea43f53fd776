"""Find triangles in an undirected graph, with work bounded by `m ** 1.5` for `m` edges.

Vertices are ranked by degree, and each triangle is found once, from its lowest-ranked vertex (Suri
and Vassilvitskii, "Counting Triangles and the Curse of the Last Reducer", 2011). A vertex has at
most `sqrt(2 * m)` higher-ranked neighbours and a hub has almost none, so a hub's full adjacency
list is never collected or paired. Edge tables are read several times, so materialize them first.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallymill.operators.aggregates import count_by
from tallymill.operators.edges import degrees, join_vertex_attributes
from tallymill.operators.joins import join_dimension
from tallymill.session import choose_num_partitions
from tallymill.sources.workspace import materialize


def orient_by_degree(edges: DataFrame, vertex_degrees: DataFrame) -> DataFrame:
    """Orient each edge from `low` to `high` by endpoint degree. On a tie, `v1` is `low`."""
    v1_is_low = F.col("v1_degree") <= F.col("v2_degree")
    return join_vertex_attributes(edges, vertex_degrees).select(
        F.when(v1_is_low, F.col("v1")).otherwise(F.col("v2")).alias("low"),
        F.when(v1_is_low, F.col("v2")).otherwise(F.col("v1")).alias("high"),
        F.greatest("v1_degree", "v2_degree").alias("high_degree"),
    )


def higher_neighbors(
    edges: DataFrame, vertex_degrees: DataFrame | None = None
) -> DataFrame:
    """Materialize each `vertex` with its `higher` neighbours, sorted by ascending rank."""
    if vertex_degrees is None:
        vertex_degrees = materialize(degrees(edges), "degrees")
    sorted_neighbors = F.sort_array(F.collect_list(F.struct("high_degree", "high")))
    # Repartition first, since building partial lists on the map side would not shrink the shuffle.
    oriented = orient_by_degree(edges, vertex_degrees).repartition(
        choose_num_partitions(edges), "low"
    )
    adjacency_lists = (
        oriented.groupBy("low").agg(sorted_neighbors["high"]).toDF("vertex", "higher")
    )
    return materialize(adjacency_lists, "higher-neighbors")


def build_wedges(neighbors: DataFrame) -> DataFrame:
    """Build wedges whose `center` is their lowest-ranked vertex, grouped by `center` and `middle`.

    Each element of `tops` is the third vertex of one wedge.
    """
    exploded = neighbors.select(
        F.col("vertex").alias("center"),
        "higher",
        F.posexplode("higher").alias("index", "middle"),
    )
    n_tops = F.size("higher") - F.col("index") - 1
    tops = F.slice("higher", F.col("index") + 2, n_tops)
    return exploded.filter(n_tops > 0).select("center", "middle", tops.alias("tops"))


def sample_wedges(neighbors: DataFrame, stride: int) -> DataFrame:
    """Sample every `stride`-th wedge of each `build_wedges` group, from a random offset.

    Only the sampled wedges are generated.
    """
    exploded = neighbors.select(
        "vertex", "higher", F.posexplode("higher").alias("index", "middle")
    )
    start_index = (
        F.col("index") + 1 + F.pmod(F.xxhash64("vertex", "middle"), F.lit(stride))
    )
    indices = F.sequence(start_index, F.size("higher") - 1, F.lit(stride))
    tops = F.transform(indices, lambda i: F.col("higher")[i])
    sampled = exploded.filter(start_index < F.size("higher")).select(
        "vertex", "middle", tops
    )
    return sampled.toDF("center", "middle", "tops")


def close_wedges(wedges: DataFrame, neighbors: DataFrame) -> DataFrame:
    """Keep the `tops` that are also neighbours of `middle`, and so complete a triangle."""
    joined = join_dimension(
        wedges, neighbors.withColumnRenamed("vertex", "middle"), "middle"
    )
    return joined.select(
        "center", "middle", F.array_intersect("tops", "higher").alias("tops")
    )


def find_closed_wedges(
    edges: DataFrame, vertex_degrees: DataFrame | None = None
) -> DataFrame:
    """Return all triangles in the grouped format of `close_wedges`."""
    neighbors = higher_neighbors(edges, vertex_degrees)
    return close_wedges(build_wedges(neighbors), neighbors)


def in_order(df: DataFrame, *vertex_cols: str) -> DataFrame:
    """Sort three vertex columns into `v1 <= v2 <= v3`, giving each triangle a canonical form."""
    triples = df.select(F.sort_array(F.array(*vertex_cols)).alias("corners"))
    return triples.selectExpr(
        "corners[0] AS v1", "corners[1] AS v2", "corners[2] AS v3"
    )


def list_triangles(
    edges: DataFrame, vertex_degrees: DataFrame | None = None
) -> DataFrame:
    """Return each triangle once, as `v1 < v2 < v3`."""
    triangles = find_closed_wedges(edges, vertex_degrees).withColumn(
        "top", F.explode("tops")
    )
    return in_order(triangles, "center", "middle", "top")


def count_triangles(edges: DataFrame) -> DataFrame:
    """Return one row with `n_triangles`, counted without exploding the triangles into rows."""
    return find_closed_wedges(edges).agg(
        F.zeroifnull(F.sum(F.size("tops"))).alias("n_triangles")
    )


def triangles_per_vertex(edges: DataFrame) -> DataFrame:
    """Return each `vertex` with its `degree` and triangle count, `n_triangles`."""
    vertex_degrees = materialize(degrees(edges), "degrees")
    vertex = F.explode(F.array("v1", "v2", "v3")).alias("vertex")
    triangle_vertices = list_triangles(edges, vertex_degrees).select(vertex)
    counts = count_by(triangle_vertices, "vertex", name="n_triangles")
    return vertex_degrees.join(counts, "vertex", "left").fillna({"n_triangles": 0})


def explode_triangle_edges(triangles: DataFrame) -> DataFrame:
    """Return the three edges `v1 < v2` of each triangle, each with its opposite vertex, `apex`."""
    return triangles.selectExpr(
        "stack(3, v1, v2, v3, v1, v3, v2, v2, v3, v1) AS (v1, v2, apex)"
    )


def triangles_per_edge(triangles: DataFrame) -> DataFrame:
    """Return each triangle edge with its `support`, the number of triangles that contain it."""
    return count_by(explode_triangle_edges(triangles), "v1", "v2", name="support")
