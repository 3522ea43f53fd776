"""Shortcut long paths in a graph by pointer doubling, so that a search needs fewer iterations.

Vertices in chains, trees and ladders have a low in-degree. An edge leaving such a vertex can start
at its predecessors instead. Rewriting all these edges at once halves the length of each such path.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallymill.operators.aggregates import count_by
from tallymill.operators.joins import join_dimension
from tallymill.sources.workspace import IterationState

# Both settings affect only the number of search iterations, never the result.
MAX_SHORTCUT_DEGREE = 4
N_DOUBLINGS = 5

ExtendFn = Callable[[DataFrame, DataFrame], DataFrame]


class PathShortcutter:
    """Rewrites directed edges from `key` to `target`, retaining only the latest iteration's tables.

    `extend_fn` receives the incoming and outgoing edges of low in-degree vertices. It returns
    shortcut edges that give each target the best result of the corresponding two-hop paths.
    """

    def __init__(self, key: str, extend_fn: ExtendFn):
        self._key, self._extend = key, extend_fn
        self._arcs, self._ways, self._proposed = map(
            IterationState, ("leaps", "ways", "proposed")
        )

    def shortened(self, edges: DataFrame, reached: DataFrame) -> DataFrame:
        """Return edges with fewer hops from the `reached` vertices, which are never bypassed."""
        checksum = F.sum(F.hash(*edges.columns))
        edges, prev_checksum = self._arcs.save(edges, checksum)
        for _ in range(N_DOUBLINGS):
            edges, new_checksum = self._arcs.save(
                self._doubled(edges, reached), checksum
            )
            if new_checksum == prev_checksum:
                break
            prev_checksum = new_checksum
        return edges

    def _doubled(self, edges: DataFrame, reached: DataFrame) -> DataFrame:
        """Run one round of pointer doubling.

        A target keeps its existing edges if its new edge count would exceed both its current
        count and `MAX_SHORTCUT_DEGREE`.
        """
        key, n_rows = self._key, F.count("*")
        in_degrees = edges.groupBy("target").agg(
            n_rows.alias("n"), F.count_distinct(key).alias("n_ways")
        )
        in_degrees = in_degrees.join(reached, F.col("target") == F.col(key), "left")
        in_degrees, _ = self._ways.save(in_degrees, n_rows)
        low_degree = in_degrees.filter(
            F.isnull(key) & (F.col("n_ways") <= MAX_SHORTCUT_DEGREE)
        ).select("target")

        incoming = join_dimension(edges, low_degree, "target", "left_semi")
        outgoing = join_dimension(edges, low_degree.toDF(key), key, "left_semi")
        unchanged = join_dimension(edges, low_degree.toDF(key), key, "left_anti")
        candidates = unchanged.unionByName(self._extend(incoming, outgoing))
        candidates, _ = self._proposed.save(
            candidates.filter(F.col(key) != F.col("target")), n_rows
        )

        edge_counts = count_by(candidates, "target", name="n_new").join(
            in_degrees, "target"
        )
        over_limit = edge_counts.filter(
            F.col("n_new") > F.greatest("n", F.lit(MAX_SHORTCUT_DEGREE))
        ).select("target")
        retained = join_dimension(edges, over_limit, "target", "left_semi")
        return join_dimension(
            candidates, over_limit, "target", "left_anti"
        ).unionByName(retained)
