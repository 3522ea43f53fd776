"""Data-parallel training of small NumPy models using parameter averaging."""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

# Number of tasks that pre-aggregate model replicas, so the driver collects only partial sums.
N_PARTIAL_SUMS = 16

_PARTIAL_SUM_SCHEMA = "n bigint, total binary"

TrainFn = Callable[[np.ndarray, Iterator[pa.RecordBatch]], int]


class Adam:
    """Adam optimizer (Kingma and Ba, ICLR 2015) that updates a parameter vector in place."""

    def __init__(self, parameters: np.ndarray, rate: float, damping: float = 1e-8):
        self._parameters = parameters
        self._rate = rate
        self._damping = damping
        self._mean, self._square = np.zeros((2, len(parameters)), parameters.dtype)
        self._n_steps = 0

    def step(self, gradient: np.ndarray) -> None:
        """Perform one optimization step with the given gradient."""
        self._n_steps += 1
        self._mean += 0.1 * (gradient - self._mean)
        self._square += 0.01 * (gradient * gradient - self._square)
        step_size = (
            self._rate * (1 - 0.99**self._n_steps) ** 0.5 / (1 - 0.9**self._n_steps)
        )
        self._parameters -= (
            step_size * self._mean / (np.sqrt(self._square) + self._damping)
        )


def train_and_average(
    df: DataFrame, initial_params: np.ndarray, train_fn: TrainFn
) -> np.ndarray:
    """Train a model replica on each partition and return the weighted average of the parameters.

    `train_fn` updates its replica in place and returns the example count, used as the weight.
    """

    def train_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        params = initial_params.copy()
        if n := int(train_fn(params, batches)):
            yield pa.record_batch(
                {"n": [n], "total": [(n * params.astype(float)).tobytes()]}
            )

    def sum_replicas(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        n, total = _merge_partial_sums(batches, len(initial_params))
        if n:
            yield pa.record_batch({"n": [n], "total": [total.tobytes()]})

    partial_sums = (
        df.mapInArrow(train_partition, _PARTIAL_SUM_SCHEMA)
        .repartition(N_PARTIAL_SUMS)
        .mapInArrow(sum_replicas, _PARTIAL_SUM_SCHEMA)
    )
    n, total = _merge_partial_sums(
        partial_sums.toArrow().to_batches(), len(initial_params)
    )
    return (total / n).astype(initial_params.dtype) if n else initial_params


def _merge_partial_sums(
    batches: Iterator[pa.RecordBatch], n_params: int
) -> tuple[int, np.ndarray]:
    n, total = 0, np.zeros(n_params)
    for batch in batches:
        for weight, serialized_sum in zip(batch["n"], batch["total"]):
            n += weight.as_py()
            total += np.frombuffer(serialized_sum.as_buffer())
    return n, total
