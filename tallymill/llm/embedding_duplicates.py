"""Cluster near-duplicate embeddings by cosine similarity, with a pruned graph over overlapping shards.

Each shard builds a graph of its members, and each vector's neighbour lists are merged across its
shards. Every vector is then queried against nearby shards. A pair is verified and counted only in
the home shard of its larger id, which emits one row per linked vector rather than the pairs.
"""

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallymill.llm.arrays import (
    group_into_lists,
    find_component_roots,
    to_contiguous_array,
)
from tallymill.llm.corpus import merged_classes, deduplicate_by_id
from tallymill.llm.pruned_graph import build_graph, paired_dot_products, range_search
from tallymill.llm.vector_shards import (
    HOME,
    VISITOR,
    build_overlapping_shards,
    normalize_vectors,
)
from tallymill.operators.aggregates import sum_by
from tallymill.operators.joins import join_dimension
from tallymill.sources.workspace import materialize, materialize_with_count

MAX_ATTEMPTS = 4

# Maximum number of audited vectors sent to the tasks at once, and per matrix multiplication.
_AUDIT_BLOCK_SIZE = 16_000
_AUDIT_SLICE_SIZE = 1000

# Graph search runs in single precision, so it accepts candidates this far past the distance limit.
_ROUNDING_TOLERANCE = 1e-4


class DeduplicationResult(NamedTuple):
    """One row per vector, and the audited link recall (None if there are no links)."""

    vectors: DataFrame
    recall: float | None


def cluster_embeddings(
    embeddings: DataFrame,
    *,
    threshold: float = 0.98,
    shard_size: int = 512,
    degree: int = 16,
    beam: int = 16,
    margin: float = 2.5,
    min_recall: float = 0.95,
    audit_size: int = 1000,
    min_linked: int = 100,
) -> DeduplicationResult:
    """Link rows with the same `label` and an `embedding` cosine similarity of at least `threshold`.

    Each `vec_id` is returned with `n_links`, `component_id` (the smallest id in its connected
    component) and `kept` (whether it has that id). Every link is verified in double precision.

    A vector is queried against shards whose boundaries are within `margin` standard deviations of
    the endpoint of a maximum-length link in a random direction. Recall is audited by counting the
    links of a random sample by brute force. The sample starts at `audit_size` vectors and grows
    until `min_linked` of them have links or all are audited, so the rarer links are, the closer the
    audit gets to an all-pairs comparison. If recall is below `min_recall`, the search is retried
    with double the margin and beam width, and raises RuntimeError after `MAX_ATTEMPTS` attempts.
    Recall is None only if no two distinct vectors are linked.

    A vector has no links if it or its label is null, if it is zero, or if an element is null or
    non-finite. Vectors of different dimensions are never linked. Identical vectors are deduplicated
    before the search. Rows with a null `vec_id` are dropped, and the rest are deduplicated by
    `vec_id`.
    """
    keyed = _with_grouping_keys(embeddings)
    groups = keyed.filter(F.isnotnull("cell")).groupBy("cell", "vector", "copy_key")
    distinct = groups.agg(
        F.min("vec_id").alias("vec_id"), F.count("*").alias("n_copies")
    )
    distinct = materialize(distinct, "distinct-vectors")
    vectors = distinct.drop("copy_key")
    ground_truth = _sample_ground_truth(vectors, threshold, audit_size, min_linked)

    radius = math.sqrt(max(0.0, 2 - 2 * threshold) + _ROUNDING_TOLERANCE)
    for attempt in range(MAX_ATTEMPTS):
        shards = build_overlapping_shards(
            vectors, shard_size, radius * margin * 2**attempt
        )
        graph = _build_merged_graph(shards, degree, beam << attempt)
        matches = materialize(
            _search(shards, graph, threshold, beam << attempt), "found"
        )
        counts = materialize(
            sum_by(matches.select("vec_id", "n_found"), "vec_id"), "link-counts"
        )
        recall = _compute_recall(ground_truth, counts)
        if recall is None or recall >= min_recall:
            break
    else:
        raise RuntimeError(
            f"the search reached a recall of only {recall:.3f}; raise the degree"
        )

    n_links = F.zeroifnull("n_found") + F.col("n_copies") - 1
    clusters = distinct.join(counts, "vec_id", "left").select(
        "copy_key", n_links, "vec_id"
    )
    clusters = clusters.toDF("copy_key", "n_links", "component_id")
    clusters = merged_classes(
        clusters, "component_id", matches.select("vec_id", "peer")
    )
    component_id = F.coalesce("component_id", "vec_id")
    result = join_dimension(
        keyed.select("vec_id", "copy_key"), clusters, "copy_key", "left"
    ).select(
        "vec_id",
        F.zeroifnull("n_links").alias("n_links"),
        component_id.alias("component_id"),
        (component_id == F.col("vec_id")).alias("kept"),
    )
    return DeduplicationResult(result, recall)


def _with_grouping_keys(embeddings: DataFrame) -> DataFrame:
    """Add the blocking key `cell` (null if unlinkable) and the exact-duplicate hash `copy_key`."""
    vector = F.col("vector")
    label = F.col("label").cast("string")
    df = embeddings.select(
        F.col("vec_id").cast("bigint"), F.col("embedding").alias("vector"), label
    )
    is_finite = F.forall(
        vector, lambda x: F.coalesce(F.abs(x) < math.inf, F.lit(False))
    )
    is_valid = is_finite & F.exists(vector, lambda x: x != 0)
    cell = F.when(is_valid, F.concat(F.hex(label), F.lit(":"), F.size(vector)))
    hashes = F.concat_ws(
        ":", *(F.hex(F.xxhash64(F.lit(seed), "cell", vector)) for seed in (0, 1))
    )
    return (
        deduplicate_by_id(df, "vec_id")
        .withColumn("cell", cell)
        .withColumn("copy_key", hashes)
    )


def _build_merged_graph(shards: DataFrame, degree: int, beam: int) -> DataFrame:
    """Build a graph per shard, and union each vector's `neighbours` across its member shards."""

    def build_shard_graph(members: pa.Table) -> pa.Table:
        members = members.sort_by("vec_id")
        graph = build_graph(
            normalize_vectors(members["vector"]).astype(np.float32), degree, beam
        )
        ids = members["vec_id"].to_numpy()
        is_edge = graph >= 0
        neighbours = group_into_lists(
            np.nonzero(is_edge)[0], ids[graph[is_edge]], len(ids)
        )
        return pa.table({"vec_id": ids, "neighbours": neighbours})

    members = shards.filter(F.col("role") != VISITOR).select("cell", "vec_id", "vector")
    adjacency = members.groupBy("cell").applyInArrow(
        build_shard_graph, "vec_id bigint, neighbours array<bigint>"
    )
    merged = F.array_distinct(F.flatten(F.collect_list("neighbours")))
    return adjacency.groupBy("vec_id").agg(merged.alias("neighbours"))


def _search(
    shards: DataFrame, graph: DataFrame, threshold: float, beam: int
) -> DataFrame:
    """Return each linked vector's `n_found` and a connected `peer`, per shard and query block."""

    def search_shard(shard: pa.Table) -> pa.Table:
        shard = shard.sort_by("vec_id")
        ids, roles, n_copies = (
            shard[name].to_numpy() for name in ("vec_id", "role", "n_copies")
        )
        members = np.flatnonzero(roles != VISITOR)
        queries = np.flatnonzero(shard["asks"].to_numpy())
        normalized = normalize_vectors(shard["vector"])
        neighbours = to_contiguous_array(shard["neighbours"])
        edges = np.zeros((len(shard), len(members) + 1), bool)
        targets = pc.index_in(neighbours.flatten(), pa.array(ids[members])).fill_null(
            -1
        )
        edges[pc.list_parent_indices(neighbours).to_numpy(), targets.to_numpy()] = True
        edges[members, np.arange(len(members))] = True

        points = normalized.astype(np.float32)
        max_sq_dist = 2 - 2 * threshold + _ROUNDING_TOLERANCE
        query_idx, member_idx = range_search(
            points[members],
            edges[members, :-1],
            points[queries],
            edges[queries, :-1],
            max_sq_dist,
            beam,
        )
        low = queries[query_idx]
        high = members[member_idx]
        is_home_pair = (low < high) & (roles[high] == HOME)
        low, high = low[is_home_pair], high[is_home_pair]
        is_link = paired_dot_products(normalized, low, normalized, high) >= threshold
        low, high = low[is_link], high[is_link]

        n_found = np.zeros(len(shard), np.int64)
        np.add.at(n_found, np.r_[low, high], n_copies[np.r_[high, low]])
        peers = ids[find_component_roots(low, high, len(shard))]
        return pa.table({"vec_id": ids, "n_found": n_found, "peer": peers}).filter(
            n_found > 0
        )

    query_block = F.pmod(F.xxhash64("vec_id"), "n_blocks")
    all_blocks = F.sequence(F.lit(0), F.col("n_blocks") - 1)
    block = F.explode(
        F.when(F.col("role") == VISITOR, F.array(query_block)).otherwise(all_blocks)
    )
    tasks = shards.join(graph, "vec_id").withColumn("block", block)
    tasks = tasks.withColumn("asks", F.col("block") == query_block).groupBy(
        "cell", "block"
    )
    return tasks.applyInArrow(
        search_shard, "vec_id bigint, n_found bigint, peer bigint"
    )


def _sample_ground_truth(
    vectors: DataFrame, threshold: float, audit_size: int, min_linked: int
) -> DataFrame:
    """Return exact link counts (`n_true`) for a random sample of linked vectors.

    The sample has at least `min_linked` vectors, or every linked vector if there are fewer.
    """
    if audit_size < 1:
        raise ValueError("the audit needs at least one vector")
    vectors = vectors.select("vec_id", "cell", "vector", "n_copies")
    # This hash is collision-free on 64-bit ids, so paginating by it never skips a vector.
    remaining = hashed = vectors.withColumn("ticket", F.xxhash64("vec_id"))
    ground_truth, block_size = None, audit_size
    while True:
        block = remaining.orderBy("ticket").limit(block_size).toArrow()
        counts = _count_exact_links(vectors, block, threshold)
        counts = counts if ground_truth is None else ground_truth.unionByName(counts)
        ground_truth, n_linked = materialize_with_count(counts, "audit")
        if n_linked >= min_linked or len(block) < block_size:
            return ground_truth
        remaining = hashed.filter(F.col("ticket") > pc.max(block["ticket"]).as_py())
        block_size = min(2 * block_size, _AUDIT_BLOCK_SIZE)


def _count_exact_links(
    vectors: DataFrame, sample: pa.Table, threshold: float
) -> DataFrame:
    """Compare `sample` with all vectors, and return `n_true` for sampled vectors with links."""

    def count_links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            batch = batch.filter(pc.is_in(batch["cell"], sample["cell"]))
            for cell in batch["cell"].unique():
                queries, candidates = (
                    rows.filter(pc.equal(rows["cell"], cell))
                    for rows in (sample, batch)
                )
                for chunk in queries.combine_chunks().to_batches(_AUDIT_SLICE_SIZE):
                    cosines = (
                        normalize_vectors(chunk["vector"])
                        @ normalize_vectors(candidates["vector"]).T
                    )
                    not_self = (
                        chunk["vec_id"].to_numpy()[:, None]
                        != candidates["vec_id"].to_numpy()
                    )
                    n_true = ((cosines >= threshold) & not_self) @ candidates[
                        "n_copies"
                    ].to_numpy()
                    counts = pa.record_batch(
                        {"vec_id": chunk["vec_id"], "n_true": n_true}
                    )
                    yield counts.filter(n_true > 0)

    return sum_by(
        vectors.mapInArrow(count_links, "vec_id bigint, n_true bigint"), "vec_id"
    )


def _compute_recall(ground_truth: DataFrame, counts: DataFrame) -> float | None:
    """Return the lower of per-link and per-vector recall, so large clusters can't mask small ones."""
    n_found = F.zeroifnull("n_found")
    n_true = F.col("n_true")
    recall = F.least(
        F.sum(n_found) / F.sum(n_true), F.avg(n_found / n_true), F.lit(1.0)
    )
    return (
        ground_truth.join(counts, "vec_id", "left")
        .agg(F.when(F.count("*") > 0, recall))
        .first()[0]
    )
