"""Incremental triangle counts over a stream of edges."""

from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallymill.operators.aggregates import count_by, sum_by
from tallymill.operators.edges import symmetrize_edges, degrees, to_undirected_edges
from tallymill.operators.joins import join_many_to_many
from tallymill.operators.triangles import orient_by_degree
from tallymill.session import settings
from tallymill.sources.merged_table import BatchId, MergedTable
from tallymill.sources.workspace import batch_table, materialize
from tallymill.streaming.runtime import StreamingView, with_batch_number

# Wedges far outnumber edges. A shuffled hash join avoids sorting them, provided each edge
# partition fits in a hash table.
_HASH_JOIN_SETTINGS = {
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "32m",
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "32m",
}


class TriangleCounts(StreamingView):
    """Per-vertex triangle counts, updated by adding only the triangles each batch completes.

    The stream deduplicates edges regardless of direction. Each new edge is joined to the neighbours
    of its lower-degree endpoint, and the resulting wedges are checked for a closing edge. This
    avoids scanning the neighbours of a high-degree endpoint.
    """

    @cached_property
    def _edges(self) -> MergedTable:
        return self._table(
            "edges", "v1 string, v2 string, batch bigint", lambda df: df, "v1", "v2"
        )

    @cached_property
    def _arcs(self) -> MergedTable:
        return self._table(
            "arcs", "src string, dst string, batch bigint", lambda df: df, "src"
        )

    @cached_property
    def _degrees(self) -> MergedTable:
        schema = "vertex string, degree bigint"
        return self._table("degrees", schema, lambda df: sum_by(df, "vertex"), "vertex")

    @cached_property
    def _counts(self) -> MergedTable:
        schema = "vertex string, n_triangles bigint"
        return self._table("counts", schema, lambda df: sum_by(df, "vertex"))

    def consume(self, edges: DataFrame) -> DataFrame:
        """Process the available edges and return the updated triangle counts."""
        self._apply_batches(to_undirected_edges(edges), self._add, self._counts)
        return self.read()

    def read(self) -> DataFrame:
        """Return `vertex` and `n_triangles` for each vertex in at least one triangle."""
        return self._counts.read()

    def _add(self, batch_df: DataFrame, batch_id: BatchId) -> None:
        with batch_table(batch_df, self.spark) as new_edges, settings(
            self.spark, _HASH_JOIN_SETTINGS
        ):
            degree_deltas = materialize(degrees(new_edges), "new-degrees")
            self._edges.merge(with_batch_number(new_edges, batch_id), batch_id)
            self._arcs.merge(
                with_batch_number(symmetrize_edges(new_edges), batch_id), batch_id
            )
            self._degrees.merge(degree_deltas, batch_id)
            oriented_edges = orient_by_degree(
                new_edges,
                materialize(self._degrees.read_keys(degree_deltas), "degrees"),
            )
            self._counts.merge(
                self._closed_by(oriented_edges, batch_id.batch), batch_id
            )

    def _closed_by(self, oriented_edges: DataFrame, batch_number: int) -> DataFrame:
        """Return `vertex` and `n_triangles` for the triangles that include an edge from this batch.

        The batch's edges must already be stored. To avoid double counting, each triangle is found
        only from the new edge whose opposite vertex has the largest ID.
        """
        src = F.col("src")
        high = F.col("high")
        dst = F.col("dst")
        is_old = (F.col("batch") != batch_number).alias("is_old")
        oriented_edges = materialize(
            oriented_edges.select(F.col("low").alias("src"), high), "new-edges"
        )
        arcs = self._arcs.read_buckets(oriented_edges).select(src, dst, is_old)
        wedges = join_many_to_many(oriented_edges, arcs, "src")
        wedges = wedges.filter((dst > high) | (F.col("is_old") & (dst != high))).select(
            src,
            F.least(high, dst).alias("v1"),
            F.greatest(high, dst).alias("v2"),
            (dst > src).alias("goes_first"),
        )
        closing_edges = self._edges.read_buckets(wedges).select("v1", "v2", is_old)
        triangles = wedges.join(closing_edges, ["v1", "v2"]).filter(
            "is_old OR goes_first"
        )
        vertices = triangles.select(
            F.explode(F.array("src", "v1", "v2")).alias("vertex")
        )
        return count_by(vertices, "vertex", name="n_triangles")
