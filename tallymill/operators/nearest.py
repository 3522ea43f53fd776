"""Approximate nearest neighbour search over unit vectors, using an inverted file (IVF) index.

The vectors are partitioned into k-means cells, and each is compared with all members of its
nearest cells. The number of cells to probe for a target recall is estimated from a sample whose
exact neighbours are found by brute force.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F

from tallymill.functions.matrices import matrix_to_lists, lists_to_matrix
from tallymill.operators.joins import join_dimension
from tallymill.operators.ranking import top_k_per_group
from tallymill.sources.workspace import materialize

# The cell count scales with sqrt(vector count), so a billion vectors have under 8,000 centroids.
CELLS_PER_ROOT = 0.25
K_MEANS_STEPS = 4
SAMPLE_SIZE = 1000

# A task processes one tile of a cell at a time, regardless of the cell's size.
MEMBERS_PER_TILE = 1024
VISITORS_PER_TILE = 8192

_MATCHES = "name string, neighbor string, similarity double"


def find_nearest_neighbors(vectors: DataFrame, k: int, min_recall: float) -> DataFrame:
    """Return the top `k` `neighbor`s of each `name` by cosine `similarity`, with rank in `place`.

    `vectors` must be materialized, with a unique string `name` and a unit-length float `vector`.
    """
    centroids = _fit_centroids(vectors)
    n_probes = (
        1
        if centroids is None
        else _estimate_probe_count(vectors, centroids, k, min_recall)
    )

    @F.arrow_udf("array<int>")
    def find_probe_cells(vector: pa.Array) -> pa.Array:
        return _nearest_cells(centroids, n_probes, vector)

    assigned = materialize(
        vectors.withColumn("cells", find_probe_cells("vector")), "placed-vectors"
    )
    probes = assigned.select(
        "name", "vector", F.posexplode("cells").alias("choice", "cell")
    )
    is_member = F.col("choice") == 0
    grids = probes.groupBy("cell").agg(
        F.ceil(F.count("*") / VISITORS_PER_TILE).alias("n_rows"),
        F.ceil(F.count_if(is_member) / MEMBERS_PER_TILE).alias("n_columns"),
    )
    probes = join_dimension(
        probes, materialize(grids.filter(F.col("n_columns") > 0), "grids"), "cell"
    )
    query_tiles = _group_by_tile(probes, own="row", every="column")
    member_tiles = _group_by_tile(probes.filter(is_member), own="column", every="row")
    matches = query_tiles.cogroup(member_tiles).applyInArrow(
        lambda queries, members: _best_matches(queries, members, k + 1), _MATCHES
    )
    candidates = matches.filter(F.col("name") != F.col("neighbor"))
    return top_k_per_group(candidates, ["name"], k, "similarity", "neighbor")


def estimate_recall(vectors: DataFrame, neighbors: DataFrame, k: int) -> float:
    """Estimate recall@k on a sample, counting results that tie with an exact neighbour as hits."""
    min_similarity = F.min("similarity").alias("least")
    exact = (
        _sample_exact_neighbors(vectors, k, seed=1)
        .groupBy("name")
        .agg(F.count("*").alias("n"), min_similarity)
    )
    hits = F.count_if(F.col("similarity") >= F.col("least") - 1e-6).alias("hits")
    hit_counts = exact.join(neighbors, "name", "left").groupBy("name", "n").agg(hits)
    return hit_counts.agg(F.coalesce(F.sum("hits") / F.sum("n"), F.lit(1.0))).first()[0]


def _sample_exact_neighbors(vectors: DataFrame, k: int, seed: int) -> DataFrame:
    """Return the exact neighbours of `SAMPLE_SIZE` random vectors."""
    sample = (
        vectors.orderBy(F.xxhash64("name", F.lit(seed))).limit(SAMPLE_SIZE).toArrow()
    )

    def search_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from _best_matches(sample, pa.table(batch), k + 1).to_batches()

    candidates = vectors.mapInArrow(search_batches, _MATCHES).filter(
        F.col("name") != F.col("neighbor")
    )
    return top_k_per_group(candidates, ["name"], k, "similarity", "neighbor")


def _estimate_probe_count(
    vectors: DataFrame, centroids: np.ndarray, k: int, min_recall: float
) -> int:
    """Estimate the probes needed to reach `min_recall` plus two standard errors on a sample."""
    pairs = _sample_exact_neighbors(vectors, k, seed=0).join(vectors, "name")
    pairs = pairs.join(vectors.toDF("neighbor", "its_vector"), "neighbor").toArrow()
    query_scores, neighbor_scores = (
        lists_to_matrix(pairs[column].combine_chunks()) @ centroids.T
        for column in ("vector", "its_vector")
    )
    neighbor_cell_score = np.take_along_axis(
        query_scores, neighbor_scores.argmax(axis=1, keepdims=True), axis=1
    )
    target_recall = min(
        1.0, min_recall + 2 * math.sqrt(min_recall * (1 - min_recall) / SAMPLE_SIZE)
    )
    n_probes = np.quantile(
        (query_scores >= neighbor_cell_score).sum(axis=1),
        target_recall,
        method="higher",
    )
    return len(centroids) if min_recall == 1 else max(int(n_probes), k + 1)


def _fit_centroids(vectors: DataFrame) -> np.ndarray | None:
    """Return a unit-length centroid for each cell, or None if one cell is enough."""
    n_cells = int(CELLS_PER_ROOT * math.sqrt(vectors.count()))
    if n_cells < 2:
        return None
    k_means = KMeans(
        k=n_cells,
        distanceMeasure="cosine",
        initMode="random",
        maxIter=K_MEANS_STEPS,
        solver="row",
        seed=0,
    )
    model = k_means.fit(vectors.select(array_to_vector("vector").alias("features")))
    return np.array(model.clusterCenters(), np.float32)


def _group_by_tile(probes: DataFrame, own: str, every: str) -> GroupedData:
    """Group vectors by tile, hashing on grid axis `own` and replicating along axis `every`."""
    tile_keys = ["cell", "row", "column"]
    replicated = (
        probes.withColumn(own, F.pmod(F.xxhash64("name"), f"n_{own}s"))
        .withColumn(every, F.explode(F.sequence(F.lit(0), F.col(f"n_{every}s") - 1)))
        .select(*tile_keys, "name", "vector")
    )
    # Both sides of the cogroup share a lineage; re-alias the columns to avoid ambiguous references.
    return replicated.toDF(*replicated.columns).groupBy(*tile_keys)


def _top_n_indices(values: np.ndarray, n: int) -> np.ndarray:
    n = min(n, values.shape[1])
    return np.argpartition(values, -n, axis=1)[:, -n:]


def _nearest_cells(
    centroids: np.ndarray | None, n_probes: int, vectors: pa.Array
) -> pa.Array:
    if centroids is None:
        return pa.array([[0]] * len(vectors), pa.list_(pa.int32()))
    similarity = lists_to_matrix(vectors) @ centroids.T
    top_cells = _top_n_indices(similarity, n_probes)
    sort_order = np.argsort(-np.take_along_axis(similarity, top_cells, axis=1), axis=1)
    return matrix_to_lists(
        np.take_along_axis(top_cells, sort_order, axis=1).astype(np.int32)
    )


def _best_matches(queries: pa.Table, members: pa.Table, n: int) -> pa.Table:
    if not queries.num_rows or not members.num_rows:
        empty_names = pa.array([], pa.string())
        return pa.table(
            {"name": empty_names, "neighbor": empty_names, "similarity": np.empty(0)}
        )
    query_matrix, member_matrix = (
        lists_to_matrix(table["vector"].combine_chunks())
        for table in (queries, members)
    )
    similarity = query_matrix @ member_matrix.T
    top_indices = _top_n_indices(similarity, n)
    return pa.table(
        {
            "name": queries["name"].take(
                np.repeat(np.arange(len(top_indices)), top_indices.shape[1])
            ),
            "neighbor": members["name"].take(top_indices.ravel()),
            "similarity": np.take_along_axis(similarity, top_indices, axis=1)
            .ravel()
            .astype(np.float64),
        }
    )
