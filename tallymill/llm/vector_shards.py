"""Partition vectors into overlapping shards of bounded size using hierarchical k-means.

Each vector has one primary shard (`HOME`). It is also replicated to the second-nearest cell of each
split (`SPARE`), so that the graphs of adjacent shards share points, and is routed as a query only
(`VISITOR`) to every shard whose boundary is within a margin of it. Cells are split recursively
until they meet the size limit, regardless of density.
"""

from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallymill.functions.matrices import lists_to_matrix
from tallymill.llm.arrays import combine, mix64, to_contiguous_array
from tallymill.llm.corpus import hash_to_uniform
from tallymill.operators.joins import join_dimension
from tallymill.sources.workspace import materialize, materialize_with_metric

HOME, SPARE, VISITOR = range(3)

# Approximate number of a cell's rows processed by one task.
BLOCK_ROWS = 4096

_MAX_CHILDREN = 256
_SAMPLES_PER_CHILD = 40
_KMEANS_ITERATIONS = 8
_TIE_TOLERANCE = 1e-12


def normalize_vectors(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """L2-normalize finite, non-zero vectors of equal dimension, in double precision."""
    matrix = lists_to_matrix(to_contiguous_array(vectors)).astype(np.float64)
    matrix /= np.abs(matrix).max(axis=1, keepdims=True)
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def build_overlapping_shards(
    vectors: DataFrame, shard_size: int, margin: float
) -> DataFrame:
    """Split each `cell` of `vec_id`s and `vector`s until none has over `shard_size` `HOME` rows.

    Returns one row per vector and shard, with the shard as `cell`, the vector's `role` in it, and
    the shard's block count as `n_blocks`. `SPARE` rows are limited to about half the shard size,
    and the rest are demoted to `VISITOR`. `margin` is in units of `1 / sqrt(dimension)`.
    """
    if shard_size < 8:
        raise ValueError(f"a shard must hold at least 8 vectors, not {shard_size}")
    radius = margin / F.sqrt(F.size("vector"))
    assignments = vectors.withColumns(
        {"role": F.lit(HOME).cast("bigint"), "reach": radius}
    )
    shards = []
    is_oversized = F.col("n_home") > shard_size
    is_surplus = hash_to_uniform("vec_id", "cell") * F.col("n_spare") > shard_size / 2
    role = F.when((F.col("role") == SPARE) & is_surplus, VISITOR).otherwise(
        F.col("role")
    )
    while True:
        cell_sizes = assignments.groupBy("cell").agg(
            F.count_if(F.col("role") == HOME).alias("n_home"),
            F.count_if(F.col("role") == SPARE).alias("n_spare"),
            F.ceil(F.count("*") / BLOCK_ROWS).alias("n_blocks"),
        )
        non_empty_cells = cell_sizes.filter(F.col("n_home") > 0)
        cell_sizes, n_oversized = materialize_with_metric(
            non_empty_cells, "cells", F.count_if(is_oversized)
        )
        with_sizes = join_dimension(assignments, cell_sizes, "cell")
        within_limit = with_sizes.filter(~is_oversized)
        shards.append(
            within_limit.select(*vectors.columns, role.alias("role"), "n_blocks")
        )
        if not n_oversized:
            return reduce(DataFrame.union, shards)
        assignments = materialize(
            _split_oversized_cells(
                with_sizes.filter(is_oversized), assignments.columns, shard_size
            ),
            "cell-rows",
        )


def _split_oversized_cells(
    oversized: DataFrame, columns: list[str], shard_size: int
) -> DataFrame:
    """Fit centroids on a bounded sample of each cell, then assign all of its rows to them."""
    # Target child cells at one third of capacity, so that few of them need another split.
    n_children = F.least(F.ceil(3 * F.col("n_home") / shard_size), F.lit(_MAX_CHILDREN))
    is_sampled = (
        hash_to_uniform("cell", "vec_id") * F.col("n_home")
        < n_children * _SAMPLES_PER_CHILD
    )
    sample = oversized.filter((F.col("role") == HOME) & is_sampled)
    sample = sample.select(
        "cell", "vec_id", "vector", "n_blocks", n_children.alias("n_children")
    )
    fitted = sample.groupBy("cell").applyInArrow(
        _fit_centroids, "cell string, n_blocks bigint, centres binary"
    )
    all_blocks = F.explode(F.sequence(F.lit(0), F.col("n_blocks") - 1)).alias("block")
    centroids = fitted.select("cell", all_blocks, "centres")

    block = F.pmod(F.xxhash64("vec_id"), "n_blocks").alias("block")
    blocks = oversized.select(*columns, block).groupBy("cell", "block")
    cogrouped = blocks.cogroup(centroids.groupBy("cell", "block"))
    return cogrouped.applyInArrow(
        _assign_to_centroids, oversized.select(*columns).schema.toNullable()
    )


def _fit_centroids(sample: pa.Table) -> pa.Table:
    points = normalize_vectors(sample.sort_by("vec_id")["vector"])
    centroids = np.random.default_rng(0).permutation(points)[
        : sample["n_children"][0].as_py()
    ]
    for _ in range(_KMEANS_ITERATIONS):
        sums = centroids * 1e-3
        np.add.at(sums, np.argmax(points @ centroids.T, axis=1), points)
        centroids = sums / np.linalg.norm(sums, axis=1, keepdims=True)
    cell = sample.select(["cell", "n_blocks"]).slice(0, 1)
    return cell.append_column("centres", pa.array([centroids.tobytes()]))


def _assign_to_centroids(rows: pa.Table, fitted: pa.Table) -> pa.Table:
    """Assign each row to its nearest centroid and to any cell within its search radius (`reach`).

    Crossing a cell boundary reduces the remaining radius. Ties are broken by hash-based jitter, so
    even indistinguishable vectors are spread across the cells, while still querying all of them.
    """
    points = normalize_vectors(rows["vector"])
    roles = rows["role"].to_numpy()
    centroids = np.frombuffer(fitted["centres"][0].as_py()).reshape(-1, points.shape[1])
    depth = len(rows["cell"][0].as_py())
    seeds = mix64(rows["vec_id"].to_numpy().view(np.uint64))[:, None]
    jitter = combine(seeds, depth * _MAX_CHILDREN + np.arange(len(centroids))) / 2.0**64
    similarity = points @ centroids.T + _TIE_TOLERANCE * jitter
    row_idx = np.arange(len(points))
    nearest = similarity.argmax(axis=1)

    centroid_distances = np.stack(
        [np.linalg.norm(centroids - centroid, axis=1) for centroid in centroids]
    )
    similarity_gap = np.maximum(
        similarity[row_idx, nearest, None] - similarity - 2 * _TIE_TOLERANCE, 0
    )
    remaining_radius_sq = (
        rows["reach"].to_numpy()[:, None] ** 2
        - (similarity_gap / (centroid_distances[nearest] + _TIE_TOLERANCE)) ** 2
    )
    new_roles = np.where(remaining_radius_sq >= 0, VISITOR, -1)
    similarity[row_idx, nearest] = -np.inf
    new_roles[roles == HOME, similarity.argmax(axis=1)[roles == HOME]] = SPARE
    new_roles[row_idx, nearest] = roles

    source_idx, child_idx = np.nonzero(new_roles >= 0)
    assigned = rows.drop_columns("block").take(source_idx)
    updated_columns = {
        "cell": pc.binary_join_element_wise(
            assigned["cell"], pa.array(child_idx).cast(pa.string()), "/"
        ),
        "role": new_roles[source_idx, child_idx],
        "reach": np.sqrt(np.maximum(remaining_radius_sq[source_idx, child_idx], 0)),
    }
    return pa.table(
        {
            name: updated_columns.get(name, assigned[name])
            for name in assigned.column_names
        }
    )
