"""Utilities for converting Arrow batches to NumPy and merging per-partition aggregates."""

import math
import operator
import pickle
from collections.abc import Callable, Hashable, Iterable, Iterator, Sequence
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame

from riskfold.functions.sql import quoted
from riskfold.runtime import parallelism

# Maximum number of task results to collect directly; beyond this, they are first merged on the executors.
MAX_FAN_IN = 64

Partials = Iterable[tuple[Hashable, Any]]


def feature_array(columns: Sequence[str]) -> str:
    """Build a SQL expression that assembles the feature columns into an array of doubles."""
    return f"array({', '.join(f'double({quoted(name)})' for name in columns)})"


def to_matrix(arrays: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert a non-empty column of list or binary feature arrays to a matrix. Null (dropped) features become 0."""
    if isinstance(arrays, pa.ChunkedArray):
        arrays = arrays.combine_chunks()
    if pa.types.is_binary(arrays.type) or pa.types.is_large_binary(arrays.type):
        _, offsets, data = pa.concat_arrays([arrays.cast(pa.large_binary())]).buffers()
        return np.frombuffer(
            data[: np.frombuffer(offsets, np.int64)[len(arrays)]]
        ).reshape(len(arrays), -1)
    return arrays.flatten().fill_null(0.0).to_numpy().reshape(len(arrays), -1)


def as_bytes(arrays: pa.Array) -> pa.Array:
    """Serialize each feature array to a binary value, which Spark stores and transfers much faster than an array."""
    values = arrays.flatten().fill_null(0.0).to_numpy().astype(np.float64)
    offsets = np.append(
        0, arrays.value_lengths().to_numpy().cumsum() * values.itemsize
    ).astype(np.int32)
    return pa.Array.from_buffers(
        pa.binary(), len(arrays), [None, pa.py_buffer(offsets), pa.py_buffer(values)]
    )


def fold_masks(folds: pa.Array | pa.ChunkedArray) -> Iterator[tuple[int, np.ndarray]]:
    """Yield each fold in a batch with a boolean mask of its rows."""
    fold_ids = folds.to_numpy()
    for fold in np.unique(fold_ids):
        yield int(fold), fold_ids == fold


def merged(
    partials: Partials, combine_fn: Callable[[Any, Any], Any] = operator.add
) -> dict:
    """Reduce partial aggregates by key using ``combine_fn``."""
    totals = {}
    for key, value in partials:
        totals[key] = combine_fn(totals[key], value) if key in totals else value
    return totals


def aggregate_partitions(
    df: DataFrame,
    map_fn: Callable[[Iterator[pa.RecordBatch]], Partials],
    combine_fn: Callable[[Any, Any], Any] = operator.add,
    partitions: int | None = None,
) -> dict:
    """Run ``map_fn`` on every partition and reduce the results by key.

    Intended for sufficient statistics, such as gradients, whose size does not depend on the number of rows.
    Uses a two-level tree aggregation unless ``partitions`` is given and is at most ``MAX_FAN_IN``.
    """

    def serialize(partials: Partials) -> Iterator[pa.RecordBatch]:
        yield pa.record_batch(
            {"summary": [cloudpickle.dumps(merged(partials, combine_fn))]}
        )

    def deserialize(summaries: Iterable[bytes]) -> Partials:
        return (item for summary in summaries for item in pickle.loads(summary).items())

    def merge_summaries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return serialize(
            deserialize(
                summary.as_py() for batch in batches for summary in batch["summary"]
            )
        )

    summaries_df = df.mapInArrow(
        lambda batches: serialize(map_fn(batches)), "summary binary"
    )
    if partitions is None or partitions > MAX_FAN_IN:
        n_reducers = math.isqrt(partitions or parallelism(df.sparkSession))
        summaries_df = summaries_df.repartition(n_reducers).mapInArrow(
            merge_summaries, "summary binary"
        )
    return merged(
        deserialize(row.summary for row in summaries_df.collect()), combine_fn
    )
