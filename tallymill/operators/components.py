"""Connected components of a `src`/`dst` edge table, ignoring edge direction."""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallymill.operators.edges import (
    symmetrize_edges,
    to_undirected_edges,
    join_vertex_attributes,
)
from tallymill.operators.joins import join_dimension
from tallymill.sources.workspace import IterationState, materialize


def label_components(members: DataFrame) -> DataFrame:
    """Label each `vertex` with the smallest vertex and the size of its `leader`'s component."""
    members = materialize(members, "component-members")
    components = members.groupBy("leader").agg(
        F.min("vertex").alias("component"), F.count("*").alias("component_size")
    )
    return join_dimension(members, components, "leader").select(
        "vertex", "component", "component_size"
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """Return each vertex with the ID (smallest vertex) and size of its connected component.

    Vertices are contracted into a nearby leader until no edges remain. Two of every three steps
    choose leaders by vertex ID, which collapses any star. The third chooses by hash, which removes
    a constant fraction of the vertices, so even a path graph converges in O(log n) steps.
    """
    edge_state = IterationState("contracted-edges")
    remaining, _ = edge_state.save(to_undirected_edges(edges), F.count("*"))
    leader_mappings = []
    while True:
        leader_mappings.append(
            materialize(_leaders(remaining, step=len(leader_mappings)), "leaders")
        )
        contracted = join_vertex_attributes(remaining, leader_mappings[-1]).select(
            "v1_leader", "v2_leader"
        )
        remaining, n_edges = edge_state.save(
            to_undirected_edges(contracted.toDF("src", "dst")), F.count("*")
        )
        if not n_edges:
            return label_components(reduce(_resolve_leaders, reversed(leader_mappings)))


def _leaders(edges: DataFrame, step: int) -> DataFrame:
    """Map each vertex to the lowest-ranked of itself and its neighbours, then pointer-jump once."""

    def rank(vertex_col: str) -> Column:
        priority = F.xxhash64(vertex_col, F.lit(step)) if step % 3 == 2 else F.lit(0)
        return F.struct(priority.alias("lot"), F.col(vertex_col).alias("name"))

    leader = F.least(rank("src"), F.min(rank("dst")))["name"]
    leaders = (
        symmetrize_edges(edges).groupBy("src").agg(leader).toDF("vertex", "leader")
    )
    leaders = materialize(leaders, "picks")
    return _resolve_leaders(leaders, leaders)


def _resolve_leaders(later: DataFrame, earlier: DataFrame) -> DataFrame:
    """Replace each leader in `earlier` with its own leader in `later`, if it has one."""
    joined = join_dimension(
        earlier, later.toDF("leader", "next_leader"), "leader", "left"
    )
    return joined.select("vertex", F.coalesce("next_leader", "leader").alias("leader"))


def find_reachable_vertices(edges: DataFrame, seeds: DataFrame) -> DataFrame:
    """Materialize every `vertex` that is in the single-column `seeds` or connected to a seed."""
    seeds = seeds.toDF("vertex")
    members = connected_components(edges)
    seed_components = (
        members.join(seeds, "vertex", "left_semi").select("component").distinct()
    )
    reachable = join_dimension(
        members, materialize(seed_components, "seeded"), "component", "left_semi"
    )
    return materialize(reachable.select("vertex").union(seeds).distinct(), "connected")
