"""Tree aggregation of fixed-shape per-partition arrays, such as counts and matrix products."""

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, floor, spark_partition_id

from haulsight.llm.arrays import list_array, flatten_lists

# A task sums at most FAN_IN slices of SLICE_CELLS elements at a time.
SLICE_CELLS = 8192
FAN_IN = 256

_SLICES = "slice bigint, cells array<double>"


def sum_over_tasks(
    df: DataFrame,
    shape: tuple[int, ...],
    accumulate: Callable[[np.ndarray, pa.RecordBatch], None],
) -> np.ndarray:
    """Aggregate ``df`` into an array that ``accumulate(total, batch)`` adds to in place.

    Partial sums are tree-reduced slice by slice, so the driver collects only one array.
    """
    size = math.prod(shape)
    offsets = np.append(np.arange(0, size, SLICE_CELLS), size)

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            total = np.zeros(shape) if total is None else total
            accumulate(total, batch)
        if total is not None:
            cells = list_array(total.ravel(), offsets)
            yield pa.record_batch({"slice": offsets[:-1], "cells": cells})

    def sum_slices(slices: pa.Table) -> pa.Table:
        total = flatten_lists(slices["cells"])[0].reshape(len(slices), -1).sum(axis=0)
        return (
            slices[:1].drop_columns("cells").append_column("cells", pa.array([total]))
        )

    partials = df.mapInArrow(sum_partition, _SLICES).withColumn(
        "part", spark_partition_id()
    )
    num_partitions = df.rdd.getNumPartitions()
    while num_partitions > 1:
        grouped = partials.withColumn("part", floor(col("part") / FAN_IN)).groupBy(
            "slice", "part"
        )
        partials = grouped.applyInArrow(sum_slices, f"{_SLICES}, part bigint")
        num_partitions = math.ceil(num_partitions / FAN_IN)
    total = np.zeros(size)
    for batch in partials.toArrow().to_batches():
        for start, cells in zip(batch["slice"].to_pylist(), batch["cells"]):
            total[start : start + len(cells)] = cells.values
    return total.reshape(shape)
