"""Distributed training of a NumPy model: each task trains on its partition, and Spark averages the parameters.

See McDonald, Hall and Mann, "Distributed training strategies for the structured perceptron", 2010.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from crashcast.llm.arrays import to_list_array
from crashcast.session import register_pickle_by_value

register_pickle_by_value(__name__)

# Updates the parameters in place from a partition's rows and returns their weight in the average.
LocalTrainer = Callable[[np.ndarray, Iterator[pa.RecordBatch]], int]

_NUM_BLOCKS = 64
_SCHEMA = "block INT, weight BIGINT, values ARRAY<FLOAT>"


def split_parameters(
    parameters: np.ndarray, shapes: list[tuple[int, ...]]
) -> list[np.ndarray]:
    """Split a flat parameter vector into views with the given shapes."""
    parts = np.split(parameters, np.cumsum([math.prod(shape) for shape in shapes])[:-1])
    return [part.reshape(shape) for part, shape in zip(parts, shapes)]


def train_with_parameter_averaging(
    df: DataFrame, parameters: np.ndarray, local_trainer: LocalTrainer
) -> np.ndarray:
    """Run `local_trainer` on a copy of the float32 parameters in each partition and return the weighted mean.

    The vectors are averaged in blocks on the executors, so the driver collects only one vector regardless
    of the partition count. If every partition has zero weight, the parameters are returned unchanged.
    """
    offsets = np.linspace(0, len(parameters), _NUM_BLOCKS + 1).astype(np.int64)

    def to_record_batch(
        block_ids: np.ndarray, weights: np.ndarray, values: np.ndarray
    ) -> pa.RecordBatch:
        blocks = to_list_array(values.astype(np.float32), offsets).take(block_ids)
        return pa.record_batch(
            {
                "block": block_ids.astype(np.int32),
                "weight": weights[block_ids],
                "values": blocks,
            }
        )

    def train_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        local_parameters = parameters.copy()
        if weight := local_trainer(local_parameters, batches):
            yield to_record_batch(
                np.arange(_NUM_BLOCKS), np.full(_NUM_BLOCKS, weight), local_parameters
            )

    def average_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros(offsets[-1])
        weights = np.zeros(_NUM_BLOCKS, np.int64)
        for batch in batches:
            for block, weight, values in zip(
                batch["block"].to_pylist(), batch["weight"].to_numpy(), batch["values"]
            ):
                sums[offsets[block] : offsets[block + 1]] += (
                    weight * values.values.to_numpy()
                )
                weights[block] += weight
        yield to_record_batch(
            np.flatnonzero(weights),
            weights,
            sums / np.repeat(np.maximum(weights, 1), np.diff(offsets)),
        )

    num_tasks = min(_NUM_BLOCKS, df.sparkSession.sparkContext.defaultParallelism)
    means = (
        df.mapInArrow(train_partition, _SCHEMA)
        .repartitionById(num_tasks, "block")
        .mapInArrow(average_blocks, _SCHEMA)
        .toArrow()
    )
    return (
        means.sort_by("block")["values"].combine_chunks().flatten().to_numpy()
        if means.num_rows
        else parameters
    )
