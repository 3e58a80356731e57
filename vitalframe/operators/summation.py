"""Distributed summation of fixed-size NumPy statistics, for iteratively fitted models."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.ml.functions import array_to_vector
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame

_SLICE_LENGTH = 4_096


def sum_statistics(
    df: DataFrame,
    compute_statistics: Callable[[pa.RecordBatch], np.ndarray],
    length: int,
) -> np.ndarray:
    """Compute a statistics vector of size ``length`` per Arrow batch and return the sum.

    Each partition is summed locally, then the partial sums are merged slice by slice in a shuffle,
    so only the final vector is collected to the driver.
    """

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = sum(map(compute_statistics, batches), np.zeros(length))
        starts = range(0, length, _SLICE_LENGTH)
        slices = [total[start : start + _SLICE_LENGTH] for start in starts]
        yield pa.record_batch({"start": pa.array(starts), "slice": pa.array(slices)})

    slice_sums = (
        df.mapInArrow(sum_partition, "start bigint, slice array<double>")
        .groupBy("start")
        .agg(Summarizer.sum(array_to_vector("slice")))
    )
    total = np.zeros(length)
    for start, vector in slice_sums.collect():
        total[start : start + _SLICE_LENGTH] = vector.toArray()
    return total
