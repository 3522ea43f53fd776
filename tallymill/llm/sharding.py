"""Build evenly sized shards that co-locate linked documents, using balanced label propagation.

Linked documents start in random shards. In each iteration they propose a move to the shard with
most of their neighbours, and each shard accepts moves up to its quota, highest gain first (based on
Ugander and Backstrom, WSDM 2013). Unlinked documents then fill the remaining capacity.
"""

from itertools import accumulate

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallymill.llm.corpus import hash_to_uniform, with_cumulative_offsets
from tallymill.operators.aggregates import count_by
from tallymill.operators.edges import (
    symmetrize_edges,
    to_undirected_edges,
    join_vertex_attributes,
)
from tallymill.operators.joins import Salt, find_hot_keys, join_dimension
from tallymill.operators.sorting import range_bucket, total_sort, with_row_numbers
from tallymill.sources.sinks import write_table
from tallymill.sources.workspace import (
    IterationState,
    materialize,
    materialize_with_metric,
)

BALANCE_MODES = ("bytes", "rows")

_MAX_RANKED_GAIN = 15


def shard_documents(
    docs: DataFrame,
    n_shards: int,
    *,
    law: str = "bytes",
    links: DataFrame | None = None,
) -> DataFrame:
    """Assign each row a `shard` and a `slot` within it, co-locating most exact duplicates.

    `links` optionally lists other document pairs to co-locate, as two ID columns. The result also
    has `doc_id`, `size` (UTF-8 byte length plus 1), `text_crc32` and `text_digest`. `law` sets the
    balance mode. With `bytes`, each shard is within one average document of the mean size, unless
    individual documents approach the size of a shard. With `rows`, row counts differ by at most
    one. Groups too large for one shard are split.

    Null text is treated as empty. Every row gets a slot, including duplicates and rows with a null
    ID. The result does not depend on input order or partitioning.
    """
    if law not in BALANCE_MODES:
        raise ValueError(
            f"the law must be one of {', '.join(BALANCE_MODES)}, not {law}"
        )
    content = _content_bytes()
    metadata = docs.select(
        "doc_id",
        (F.length(content).cast("bigint") + 1).alias("size"),
        F.crc32(content).alias("text_crc32"),
        _content_digest().alias("text_digest"),
    )
    sorted_metadata = total_sort(
        materialize(metadata, "measured"), "text_digest", "doc_id"
    )
    numbered = with_row_numbers(
        materialize(sorted_metadata, "in-order")
    ).withColumnRenamed("place", "node")
    nodes = materialize(numbered, "numbered")

    edges = _build_star_edges(nodes, "text_digest")
    if links is not None:
        first_nodes = nodes.groupBy("doc_id").agg(F.min("node")).toDF("vertex", "node")
        endpoints = join_vertex_attributes(
            links.toDF("v1", "v2"), materialize(first_nodes, "first-nodes")
        )
        edges = edges.union(endpoints.select("v1_node", "v2_node"))
    weight = F.col("size") if law == "bytes" else F.lit(1).cast("bigint")
    assignments = assign_shards(
        nodes.select("node", weight.alias("weight")), edges, n_shards
    )
    return nodes.join(assignments, "node").drop("node")


def write_shards(docs: DataFrame, assignments: DataFrame, path: str) -> DataFrame:
    """Write `slot`, `doc_id` and `text`, partitioned by `shard` and sorted by `slot`."""
    texts = docs.select(
        _content_digest().alias("text_digest"),
        _content_bytes().cast("string").alias("text"),
    )
    sharded_docs = join_dimension(
        assignments, texts.dropDuplicates(["text_digest"]), "text_digest"
    )
    sorted_docs = sharded_docs.select("shard", "slot", "doc_id", "text").orderBy(
        "shard", "slot"
    )
    return write_table(sorted_docs, path, ["shard"])


def _content_bytes() -> Column:
    return F.coalesce(F.col("text").cast("string"), F.lit("")).cast("binary")


def _content_digest() -> Column:
    return F.unhex(F.sha2(_content_bytes(), 256))


def _build_star_edges(nodes: DataFrame, key: str) -> DataFrame:
    """Link each node to the smallest node with the same key, keeping the edge count linear."""
    groups = nodes.groupBy(key).agg(F.min("node").alias("hub"), F.count("*").alias("n"))
    hubs = materialize(groups.filter(F.col("n") > 1).drop("n"), "hubs")
    return join_dimension(nodes.select(key, "node"), hubs, key).select("node", "hub")


def assign_shards(
    nodes: DataFrame, links: DataFrame, n_shards: int, max_iterations: int = 12
) -> DataFrame:
    """Assign each `node` a `shard` and `slot`, balancing `weight` and keeping the edge cut small.

    Node IDs must be distinct bigints, and `links` has two columns of them. Propagation stops on
    convergence or after `max_iterations`, which affects the edge cut but never the balance.
    """
    if n_shards < 1:
        raise ValueError(f"there must be at least one shard, not {n_shards}")
    totals = F.array(F.zeroifnull(F.sum("weight")), F.count("*"))
    nodes, (total_weight, n_nodes) = materialize_with_metric(
        nodes.select("node", "weight"), "nodes", totals
    )
    quotas = total_weight // n_shards + (np.arange(n_shards) < total_weight % n_shards)
    edges = materialize(
        symmetrize_edges(to_undirected_edges(links.toDF("src", "dst"))).toDF(
            "node", "peer"
        ),
        "arcs",
    )
    linked_nodes = _propagate_labels(nodes, edges, quotas, max_iterations)
    balanced = _rebalance_shards(
        nodes, linked_nodes, quotas, total_weight / max(1, n_nodes)
    )
    assignments = with_cumulative_offsets(
        balanced, ["shard"], F.xxhash64(F.lit("slot"), "node"), F.lit(1), "slot"
    )
    return assignments.select("node", "shard", "slot")


def _propagate_labels(
    nodes: DataFrame, edges: DataFrame, quotas: np.ndarray, max_iterations: int
) -> DataFrame:
    """Run label propagation and return each linked node's `weight`, `degree` and `shard`."""
    salt = Salt("peer", find_hot_keys(edges, "peer"))
    initial_shard = F.pmod(F.xxhash64("node"), F.lit(len(quotas))).cast("int")
    linked_nodes = nodes.join(
        count_by(edges, "node", name="degree"), "node"
    ).withColumn("shard", initial_shard)
    checkpoint = IterationState("shards")
    state, _ = checkpoint.save(linked_nodes, F.count("*"))
    n_idle_iterations = 0
    for iteration in range(max_iterations):
        state, n_improvable = checkpoint.save(
            _propose_moves(state, edges, salt, iteration), F.count_if("restless")
        )
        if not n_improvable:
            break
        state, n_moved = checkpoint.save(
            _apply_moves(state, quotas, iteration), F.count_if("moved")
        )
        n_idle_iterations = 0 if n_moved else n_idle_iterations + 1
        if n_idle_iterations == 2:
            break
    return state.select("node", "weight", "degree", "shard")


def _propose_moves(
    state: DataFrame, edges: DataFrame, salt: Salt, iteration: int
) -> DataFrame:
    """Add each node's target shard (`wish`), if any, and its `gain` in co-located neighbours.

    A node only moves to the shard of a higher-ranked neighbour, so two neighbours never just swap
    shards. Rank is by degree on even iterations and pseudorandom on odd ones.
    """
    node_cols = ["node", "weight", "degree", "shard"]
    rank = hash_to_uniform(F.lit(iteration), "node") + (
        F.lit(0) if iteration % 2 else F.col("degree")
    )
    peers = state.select("node", "shard", rank).toDF("peer", "wish", "top_rank")
    messages = salt.deal(edges).join(salt.copy(peers), ["peer", *salt.columns])
    votes = messages.groupBy("node", "wish").agg(
        F.count("*").alias("n"), F.max("top_rank").alias("top_rank")
    )
    candidate = F.struct(
        "n", F.xxhash64(F.lit(iteration), "node", "wish").alias("lot"), "wish"
    )
    vote_stats = (
        state.select(*node_cols).join(votes, "node", "left").groupBy(*node_cols)
    )
    vote_stats = vote_stats.agg(
        F.zeroifnull(F.max(F.when(F.col("wish") == F.col("shard"), F.col("n")))).alias(
            "here"
        ),
        F.max("n").alias("most"),
        F.max(F.when(F.col("top_rank") > rank, candidate)).alias("best"),
    )
    gain = F.col("best.n") - F.col("here")
    target_shard = F.when(gain > 0, F.col("best.wish"))
    can_improve = F.col("most") > F.col("here")
    return vote_stats.select(
        *node_cols,
        target_shard.alias("wish"),
        gain.alias("gain"),
        can_improve.alias("restless"),
    )


def compute_inflow_limits(flows: np.ndarray, free_capacity: np.ndarray) -> np.ndarray:
    """Compute the weight each shard can accept, given proposed `flows[source, target]`.

    A shard can accept its free capacity plus its outflow. Rejected moves free no capacity in their
    source shards, so the limits are lowered iteratively until they converge.
    """
    requested_inflow = flows.sum(axis=0)
    limits = requested_inflow
    while True:
        new_limits = np.minimum(
            limits, free_capacity + flows @ (limits / np.maximum(requested_inflow, 1))
        )
        if np.allclose(new_limits, limits, rtol=1e-4, atol=1e-3):
            return new_limits
        limits = new_limits


def _apply_moves(proposals: DataFrame, quotas: np.ndarray, iteration: int) -> DataFrame:
    """Apply moves that fit the target shard. Only per-shard-pair totals are collected."""
    flows = np.zeros((len(quotas), len(quotas)))
    flow_totals = proposals.groupBy("shard", F.coalesce("wish", "shard")).agg(
        F.sum("weight")
    )
    for shard, target_shard, weight in flow_totals.collect():
        flows[shard, target_shard] = weight
    free_capacity = np.maximum(quotas - flows.sum(axis=1), 0)
    np.fill_diagonal(flows, 0)
    limit = F.get(F.lit(compute_inflow_limits(flows, free_capacity).tolist()), "wish")

    tiebreaker = F.shiftrightunsigned(F.xxhash64(F.lit(iteration), "node"), 5)
    sort_key = F.shiftleft(-F.least("gain", F.lit(_MAX_RANKED_GAIN)), 59) + tiebreaker
    ranked_moves = with_cumulative_offsets(
        proposals.filter(F.isnotnull("wish")), ["wish"], sort_key, F.col("weight")
    )
    decisions = ranked_moves.withColumn(
        "moved", F.col("offset") + F.col("weight") <= F.round(limit)
    )
    all_nodes = decisions.unionByName(
        proposals.filter(F.isnull("wish")), allowMissingColumns=True
    )
    shard = F.when(F.col("moved"), F.col("wish")).otherwise(F.col("shard"))
    return all_nodes.select("node", "weight", "degree", shard.alias("shard"), "moved")


def _rebalance_shards(
    nodes: DataFrame, linked_nodes: DataFrame, quotas: np.ndarray, mean_weight: float
) -> DataFrame:
    """Trim each shard to its quota, then assign the remaining nodes, above-average weights first."""
    weight = F.col("weight")
    with_offsets = with_cumulative_offsets(
        linked_nodes, ["shard"], F.xxhash64(F.lit("stay"), "node"), weight
    )
    within_quota = F.col("offset") + weight <= F.get(F.lit(quotas.tolist()), "shard")
    retained = with_offsets.filter(within_quota).select("node", "shard")
    nodes = materialize(nodes.join(retained, "node", "left"), "staying")
    return _fill_remaining_capacity(
        _fill_remaining_capacity(nodes, weight > mean_weight, quotas),
        F.lit(True),
        quotas,
    )


def _fill_remaining_capacity(
    nodes: DataFrame, is_eligible: Column, quotas: np.ndarray
) -> DataFrame:
    """Range-partition eligible unassigned nodes in proportion to each shard's free capacity."""
    should_assign = F.isnull("shard") & is_eligible
    included_nodes = nodes.filter(F.isnotnull("shard") | is_eligible)
    loads = dict(included_nodes.groupBy("shard").agg(F.sum("weight")).collect())
    if None not in loads:
        return nodes
    free_capacity = [
        max(0, int(quota) - loads.get(shard, 0)) for shard, quota in enumerate(quotas)
    ]
    boundaries = [
        end * loads[None] / max(1, sum(free_capacity))
        for end in accumulate(free_capacity[:-1])
    ]
    weight = F.col("weight")
    sort_key = F.xxhash64(F.lit("pour"), "node")
    with_offsets = with_cumulative_offsets(
        nodes.filter(should_assign), [], sort_key, weight
    )
    assigned = with_offsets.select(
        "node", weight, range_bucket(F.col("offset") + weight / 2, boundaries)
    )
    return materialize(nodes.filter(~should_assign).union(assigned), "poured")
