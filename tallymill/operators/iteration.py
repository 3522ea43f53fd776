"""Iterative message passing over a static table of directed edges.

The edges are shuffled once and cached. The state is checkpointed after every step, so losing an
executor costs at most that step, and it keeps its partitioning, so only messages are shuffled.
Long iterations run in phases, between which converged rows are pruned from the state and the edges.
"""

from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import AbstractContextManager, contextmanager
from dataclasses import dataclass
from functools import partial
from itertools import cycle, repeat
from typing import Any

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from tallymill.operators.joins import Salt, find_hot_keys, join_dimension
from tallymill.operators.leaps import ExtendFn, PathShortcutter
from tallymill.session import (
    choose_num_partitions,
    settings,
    override_shuffle_partitions,
)
from tallymill.sources.files import ManagedPath
from tallymill.sources.workspace import (
    IterationState,
    materialize,
    new_scratch_path,
    ensure_checkpoint_dir,
)

STEPS_PER_FAR_STEP = 4
STEPS_PER_PHASE = 16

# A checkpoint preserves its partitioning only if adaptive query execution is off. Broadcast joins
# are disabled because both sides of every join are already co-partitioned.
_KEEP_PARTITIONS = {
    "spark.sql.adaptive.enabled": "false",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}

Step = Callable[[DataFrame], DataFrame]


@dataclass(frozen=True)
class PartitionedTable:
    """A cached DataFrame partitioned and sorted by `keys`, which include any salt column."""

    rows: DataFrame
    keys: list[str]
    salt: Salt

    def join(self, state: DataFrame) -> DataFrame:
        """Inner join with a state table that has one row per key."""
        return self.rows.join(self.salt.copy(state), self.keys)


@contextmanager
def placed(rows: DataFrame, *keys: str) -> Iterator[PartitionedTable]:
    """Repartition and cache a materialized table, salting hot keys, for repeated joins.

    Other shuffles in the `with` block use the same partition count, so build the state inside it.
    Cached partitions lost with an executor are recomputed from the materialized table.
    """
    n_partitions = choose_num_partitions(rows)
    salt = Salt(keys, find_hot_keys(rows, keys))
    salted_keys = [*keys, *salt.columns]
    cached = salt.deal(rows).repartition(n_partitions, *salted_keys)
    cached = cached.sortWithinPartitions(salted_keys)
    with _cached_partition_scope(cached, n_partitions):
        yield PartitionedTable(cached, salted_keys, salt)


@contextmanager
def _cached_partition_scope(rows: DataFrame, n_partitions: int) -> Iterator[None]:
    with settings(rows.sparkSession, _KEEP_PARTITIONS):
        rows.persist()
    try:
        with override_shuffle_partitions(rows.sparkSession, n_partitions):
            yield
    finally:
        rows.unpersist()


@dataclass(frozen=True)
class TiledTable:
    """A cached DataFrame with one partition per `tile`, plus key-to-tile routing tables."""

    rows: DataFrame
    n_tiles: int
    routes: dict[str, DataFrame]

    def join(self, **states: DataFrame) -> DataFrame:
        """Inner join with one table per key, shuffling its rows once per tile that needs them."""
        joined = self.rows
        for key, state in states.items():
            replicated = (
                self.routes[key].join(state, key).repartitionById(self.n_tiles, "tile")
            )
            joined = joined.join(replicated.hint("shuffle_hash"), ["tile", key])
        return joined


@contextmanager
def tiled(rows: DataFrame, n_tiles: int, *keys: str) -> Iterator[TiledTable]:
    """Repartition a materialized table by `tile` and cache it for repeated joins on several keys.

    Tiles are numbered from 0. The state for one tile's keys must fit in a task's memory.
    """
    cached = rows.repartitionById(n_tiles, "tile")
    with _cached_partition_scope(cached, n_tiles), settings(
        rows.sparkSession, _KEEP_PARTITIONS
    ):
        routes = {
            key: materialize(cached.select("tile", key).distinct(), "routes")
            for key in keys
        }
        yield TiledTable(cached, n_tiles, routes)


class CheckpointManager(AbstractContextManager):
    """Manage iteration checkpoints, deleting each once the next is saved and the last on exit."""

    def __init__(self) -> None:
        self._latest: ManagedPath | None = None

    def save(
        self, state: DataFrame, metric: Column | None = None
    ) -> tuple[DataFrame, Any]:
        """Checkpoint `state` with its partitioning; return it with `metric` or its row count."""
        spark = state.sparkSession
        observation = Observation()
        metric = F.count("*") if metric is None else metric
        ensure_checkpoint_dir(spark)
        with settings(spark, _KEEP_PARTITIONS):
            checkpointed = state.observe(
                observation, metric.alias("measure")
            ).checkpoint()
        self.__exit__()
        self._latest = ManagedPath(
            spark, checkpointed._jdf.logicalPlan().rdd().getCheckpointFile().get()
        )
        return checkpointed, observation.get["measure"]

    def __exit__(self, *exc_info: object) -> None:
        if self._latest is not None:
            self._latest.remove()


def _run_steps(
    state: DataFrame, steps: Iterable[Step], state_store: IterationState
) -> tuple[DataFrame, int]:
    """Apply steps while any row is `changed`. Return the state and its count of changed rows."""
    changed_metric = F.count_if("changed")
    with CheckpointManager() as checkpoints:
        state, _ = checkpoints.save(state)
        for step in steps:
            state, n_changed = checkpoints.save(step(state), changed_metric)
            if not n_changed:
                break
        return state_store.save(state, changed_metric)


def iterate_until_converged(
    state: DataFrame,
    edges: DataFrame,
    keys: Sequence[str],
    step: Callable[[PartitionedTable, DataFrame], DataFrame],
    prune: Callable[[DataFrame, DataFrame], tuple[DataFrame, DataFrame, DataFrame]],
) -> DataFrame:
    """Apply `step` to the state and edges until no row is flagged in the `changed` column.

    After each phase, `prune` takes both and returns the converged rows, the active rows, and the
    edges that the active rows still need. Converged rows are written once and never read by a step.
    """
    spark = state.sparkSession
    state_store = IterationState("state")
    edge_store = IterationState("open-arcs")
    path = new_scratch_path(spark, "settled")
    while True:
        with placed(edges, *keys) as table:
            state, n_changed = _run_steps(
                state, repeat(partial(step, table), STEPS_PER_PHASE), state_store
            )
        if not n_changed:
            state.write.mode("append").parquet(path)
            return spark.read.schema(state.drop("changed").schema).parquet(path)
        converged, state, edges = prune(state, edges)
        converged.write.mode("append").parquet(path)
        edges, _ = edge_store.save(edges, F.count("*"))


def search(
    start: DataFrame, edges: DataFrame, candidate_value: Column, extend: ExtendFn
) -> DataFrame:
    """Compute each reachable key's minimum value over all paths from the `start` rows.

    `start` has a key and a value column. `edges` lead from that key to a `target`, and
    `candidate_value` gives the target's value, which must be greater than the source's, or null.
    The state holds only recently reached keys. Between phases, `extend` joins the active edges into
    shortcut edges; see `PathShortcutter`.
    """
    key, value = start.columns
    shortcutter = PathShortcutter(key, extend)
    min_value = F.least(F.min("held"), F.min("offer"))
    aggregates = min_value.alias(value), (~min_value.eqNullSafe(F.min("held"))).alias(
        "changed"
    )

    def step(table: PartitionedTable, state: DataFrame) -> DataFrame:
        messages = (
            table.join(state.filter("changed"))
            .select("target", candidate_value)
            .toDF(key, "offer")
        )
        current = state.select(key, F.col(value).alias("held"))
        combined = current.unionByName(messages.dropna(), allowMissingColumns=True)
        return combined.groupBy(key).agg(*aggregates)

    def prune(
        state: DataFrame, edges: DataFrame
    ) -> tuple[DataFrame, DataFrame, DataFrame]:
        frontier_min = state.filter("changed").select(F.min(value)).scalar()
        is_converged = ~F.col("changed") & (F.col(value) <= frontier_min)
        converged = state.filter(is_converged)
        state = state.filter(~is_converged)
        active_edges = edges
        for endpoint in (key, "target"):
            active_edges = join_dimension(
                active_edges,
                converged.select(key).toDF(endpoint),
                endpoint,
                "left_anti",
                edges,
            )
        return converged, state, shortcutter.shortened(active_edges, state.select(key))

    return iterate_until_converged(
        start.withColumn("changed", F.lit(True)), edges, [key], step, prune
    )


def propagate_minimum(
    start: DataFrame, send_messages: Step, send_shortcut_messages: Step
) -> DataFrame:
    """Propagate minimum values by message passing until no key's value decreases.

    `start` has two columns: every key and its value. `send_messages` takes the rows updated by the
    previous step and returns candidate values in the schema of `start`. `send_shortcut_messages` is
    a more expensive way to speed up convergence. It takes all rows and also runs every few steps.
    """
    key, value = start.columns
    min_message = F.min("offer").alias("offer")
    new_value = F.least(value, "offer")
    output_columns = [
        key,
        new_value.alias(value),
        (new_value != F.col(value)).alias("changed"),
    ]

    def apply_messages(state: DataFrame, messages: DataFrame) -> DataFrame:
        min_by_key = messages.toDF(key, "offer").groupBy(key).agg(min_message)
        return state.join(min_by_key, key, "left").select(*output_columns)

    def step(state: DataFrame) -> DataFrame:
        return apply_messages(state, send_messages(state.filter("changed")))

    def shortcut_step(state: DataFrame) -> DataFrame:
        shortcut_messages = send_shortcut_messages(
            materialize(state.select(key, value), "state")
        )
        return apply_messages(
            state, send_messages(state.filter("changed")).union(shortcut_messages)
        )

    steps = cycle([step] * (STEPS_PER_FAR_STEP - 1) + [shortcut_step])
    converged, _ = _run_steps(
        start.withColumn("changed", F.lit(True)), steps, IterationState("state")
    )
    return converged.drop("changed")
