"""Matrix operations on Arrow record batches within Spark tasks."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from panelspark.session import register_pickle_by_value

register_pickle_by_value(__name__)


def as_matrix(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert an Arrow column of equal-length arrays to a matrix with one row per array."""
    return pc.list_flatten(column).to_numpy().reshape(len(column), -1)


def as_column(matrix: np.ndarray) -> pa.Array:
    """Convert a matrix to an Arrow column with one array per row."""
    return pa.ListArray.from_arrays(
        np.arange(0, matrix.size + 1, matrix.shape[1]), matrix.ravel()
    )


def aggregate_blocks(
    df: DataFrame,
    batch_fn: Callable[[pa.RecordBatch], np.ndarray],
    shape: tuple[int, ...],
) -> np.ndarray:
    """Sum the fixed-shape arrays from ``batch_fn`` within each partition, then across partitions."""

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = sum(map(batch_fn, batches), np.zeros(shape)).ravel()
        indices = np.flatnonzero(total)
        yield pa.record_batch({"place": indices, "amount": total[indices]})

    partial_sums_df = df.mapInArrow(sum_partition, "place long, amount double")
    indices, values = partial_sums_df.groupBy("place").sum("amount").toArrow().columns
    total = np.zeros(shape)
    total.flat[indices.to_numpy()] = values.to_numpy()
    return total
