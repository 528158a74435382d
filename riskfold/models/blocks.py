"""Pack training rows into NumPy blocks for models that MLlib cannot fit, or cannot fit for many folds at once.

These models are fitted in multiple passes. Rows are packed once into a cached DataFrame with one row per block, which
avoids converting them on every pass. In each pass, tasks compute statistics over their blocks for every fold and
candidate, and only those statistics are shuffled or collected.
"""

import itertools
import math
import pickle
import uuid
from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, replace
from typing import Any, NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, expr, lit

from riskfold.functions.numeric import deterministic_uniform
from riskfold.operators.batches import (
    MAX_FAN_IN,
    Partials,
    feature_array,
    fold_masks,
    aggregate_partitions,
    to_matrix,
)
from riskfold.operators.frames import split_codegen_stage
from riskfold.operators.sampling import compute_class_weights
from riskfold.operators.steps import fold_index, with_fold
from riskfold.runtime import SEED, cached, checkpoint, overridden, choose_task_count

# Rows are counted in four channels: training rows with label 0 and 1, then held-out rows with label 0 and 1.
CHANNELS = 4

# Bytes that a task buffers before flushing.
_BUFFER_BYTES = 32 << 20
# Bytes packed or sent to Python per batch. Unpacking and processing a batch takes several times as much memory.
_PACK_BUFFER_BYTES = 4 << 20
# Target size of a recoded block, and the cap on a task's buffer while it builds one block per fold.
_RECODED_BYTES = 16 << 20
_MAX_RECODED_BYTES = 80 << 20
# Rows per recoded block, assuming a few dozen features.
_RECODED_ROWS = 250_000
# Maximum repartitioned rows per task in a pass. Task startup costs as much as processing a few hundred thousand rows.
_REPARTITION_ROWS_PER_TASK = 2_000_000
# Intermediate values that a model computes per chunk of rows, sized to fit in the CPU cache.
_CHUNK_VALUES = 1 << 17
# Below this many rows, matrix multiplication overhead outweighs the benefit of cache locality.
_MIN_CHUNK_ROWS = 1_144
# Sums with at most this many values in total are collected, as they are too small to justify a shuffle.
MAX_COLLECTED_VALUES = 1 << 17

_BLOCK_SCHEMA = "block binary"
_SPARSE_VECTOR_SCHEMA = (
    "key bigint, size bigint, filled binary, value_type string, values binary"
)

_Vectors = Iterable[tuple[int, np.ndarray]]


@dataclass(frozen=True)
class DictionaryEncodedMatrix:
    """A matrix stored as its ``distinct`` values and an index into them per cell. Rows are decoded on demand."""

    distinct: np.ndarray
    codes: np.ndarray

    @property
    def size(self) -> int:
        """The number of cells."""
        return self.codes.size

    def __getitem__(self, rows: np.ndarray) -> np.ndarray:
        indices = np.flatnonzero(rows) if rows.dtype == bool else rows
        return self.distinct.take(self.codes.take(indices, axis=0), mode="wrap")


class Block(NamedTuple):
    """A batch of rows from one fold. ``draws`` are uniform in [0, 1) and depend on row keys, not on partitioning."""

    fold: int
    x: np.ndarray | DictionaryEncodedMatrix | tuple[np.ndarray, ...]
    labels: np.ndarray
    held_out: np.ndarray
    draws: np.ndarray

    @property
    def channels(self) -> np.ndarray:
        """The channel index of each row."""
        return self.labels + 2 * self.held_out


class BlockAggregator(NamedTuple):
    """Aggregates statistics needed before a model's first pass: ``of`` summarises a block, ``merge`` combines two."""

    of: Callable[[Block], Any]
    merge: Callable[[Any, Any], Any]


@dataclass(frozen=True)
class FoldSummary:
    """A fold's row count per channel and, if requested, the ``BlockAggregator`` result over all its training rows."""

    counts: tuple[int, ...]
    digest: Any

    def class_weights(self, class_weight: str) -> np.ndarray:
        """Compute the class weights for labels 0 and 1 from the training row counts."""
        return np.array(compute_class_weights(class_weight, self.counts[:2]))


@dataclass(frozen=True)
class TrainingBlocks:
    """Cached blocks with methods for running passes over them. Spark recomputes lost partitions from source rows."""

    frame: DataFrame
    cache: DataFrame
    partitions: int
    folds: dict[int, FoldSummary]

    def summarise(self, map_fn: Callable[[Iterator[Block]], Partials]) -> dict:
        """Sum by key the small partial aggregates that ``map_fn`` yields for each partition's blocks."""
        return aggregate_partitions(
            self.frame,
            lambda batches: map_fn(_unpack_blocks(batches)),
            partitions=self.partitions,
        )

    def reduce_by_key[T](
        self,
        map_fn: Callable[[Block], _Vectors],
        finalise_fn: Callable[[int, np.ndarray], T],
        shape: tuple[int, int],
    ) -> dict[int, T]:
        """Sum by key the vectors that ``map_fn`` yields per block, apply ``finalise_fn`` to each sum and collect.

        ``shape`` is (number of keys, vector length). Unless it is small, the sums stay on the executors. With many
        partitions, vectors are pre-aggregated on a salted key to limit each task's fan-in.
        """
        if math.prod(shape) <= MAX_COLLECTED_VALUES:
            sums = self.summarise(
                lambda blocks: itertools.chain.from_iterable(map(map_fn, blocks))
            )
            return {key: finalise_fn(key, vector) for key, vector in sums.items()}

        def map_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            return _encode_sparse_vectors(
                _sum_buffered_vectors(
                    item for block in _unpack_blocks(batches) for item in map_fn(block)
                )
            )

        def reduce_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            results = {
                key: finalise_fn(key, vector)
                for key, vector in _sum_sorted_vectors(batches)
            }
            yield pa.record_batch({"results": [pickle.dumps(results)]})

        vectors = self.frame.mapInArrow(map_partition, _SPARSE_VECTOR_SCHEMA)
        if self.partitions > MAX_FAN_IN:
            salt = expr(f"pmod(xxhash64(values), {math.isqrt(self.partitions)})")
            salted = vectors.repartition(
                self.partitions, "key", salt
            ).sortWithinPartitions("key")
            vectors = salted.mapInArrow(
                lambda batches: _encode_sparse_vectors(_sum_sorted_vectors(batches)),
                _SPARSE_VECTOR_SCHEMA,
            )
        by_key = vectors.repartitionById(
            min(shape[0], self.partitions), expr("int(key)")
        ).sortWithinPartitions("key")
        results = by_key.mapInArrow(reduce_partition, "results binary").collect()
        return {
            key: result
            for row in results
            for key, result in pickle.loads(row.results).items()
        }

    @contextmanager
    def recoded(
        self, recode_fn: Callable[[Block], tuple[np.ndarray, ...]]
    ) -> Iterator["TrainingBlocks"]:
        """Yield blocks with features replaced by ``recode_fn(block)`` and draws dropped, unpersisting the originals.

        The last axis of each code array indexes rows. Adjacent blocks of a fold are concatenated into larger ones,
        because some passes emit thousands of vectors per block regardless of its row count.
        """
        max_bytes = min(_RECODED_BYTES * len(self.folds), _MAX_RECODED_BYTES)
        n_rows = sum(sum(fold.counts) for fold in self.folds.values())
        n_cores = self.frame.sparkSession.sparkContext.defaultParallelism
        rows_per_task = max_bytes // _RECODED_BYTES * _RECODED_ROWS
        n_tasks = min(
            self.partitions, n_cores * math.ceil(n_rows / rows_per_task / n_cores)
        )

        def recode_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            chunks = (
                (block.fold, block.labels, block.held_out, *recode_fn(block))
                for block in _unpack_blocks(batches)
            )
            for fold, labels, held_out, *codes in _concat_by_fold(
                chunks, max_bytes, axis=-1
            ):
                yield _pack_block(
                    Block(fold, tuple(codes), labels, held_out, np.empty(0))
                )

        with cached(
            checkpoint(
                self.frame.coalesce(n_tasks).mapInArrow(recode_partition, _BLOCK_SCHEMA)
            )
        ) as recoded_df:
            self.cache.unpersist()
            yield replace(self, frame=recoded_df, cache=recoded_df, partitions=n_tasks)


@contextmanager
def training_blocks(
    rows: DataFrame,
    columns: Sequence[str],
    held_out: str = "false",
    digest: BlockAggregator | None = None,
    block_rows: int | None = None,
    seed: int = SEED,
) -> Iterator[TrainingBlocks]:
    """Pack ``columns``, the label and the ``held_out`` condition into blocks that stay cached until the context exits.

    By default, rows are packed within their existing partitions, which suits any model that only sums over them. With
    ``block_rows``, they are bucketed by draw into blocks of about that size, so the blocks do not depend on the input
    partitioning. These blocks store features as a ``DictionaryEncodedMatrix`` and keep draws only if ``digest`` is set.
    """
    # Synthetic rows have no id, so their features serve as the key.
    draw_expr = f"IF(row_id IS NULL, {deterministic_uniform('blocks', seed, 'x')}, {deterministic_uniform('blocks', seed, 'row_id')})"
    inputs = (
        "fold",
        f"{feature_array(columns)} AS x",
        "tinyint(label) AS label",
        f"{held_out} AS held_out",
        "row_id",
    )
    input_df = (
        split_codegen_stage(with_fold(rows))
        .selectExpr(*inputs)
        .selectExpr("* EXCEPT (row_id)", f"{draw_expr} AS draw")
    )
    packed_df = (
        input_df.mapInArrow(_pack_partition, _BLOCK_SCHEMA)
        if block_rows is None
        else _repartition_into_blocks(input_df, block_rows, bool(digest))
    )
    # Spark shares cached data between identical plans. A unique tag stops one fit from unpersisting another's blocks.
    with (
        overridden(
            rows.sparkSession,
            "spark.sql.execution.arrow.maxBytesPerBatch",
            str(_PACK_BUFFER_BYTES),
        ),
        cached(packed_df.withColumn("tag", lit(uuid.uuid4().hex))) as df,
    ):
        n_partitions = df.rdd.getNumPartitions()
        folds = _summarise_folds(df, n_partitions, digest)
        # Every task emits its own statistics on every pass, so coalesce small partitions.
        n_tasks = min(
            n_partitions,
            choose_task_count(
                rows.sparkSession, sum(sum(fold.counts) for fold in folds.values())
            ),
        )
        # Coalesced tasks only get host-level locality, so they may not run on the executor that cached their blocks.
        yield TrainingBlocks(
            df.coalesce(n_tasks) if n_tasks < n_partitions else df, df, n_tasks, folds
        )


def with_prediction(
    rows: DataFrame,
    name: str,
    predict: Callable[..., np.ndarray],
    parameters: Sequence[tuple],
    columns: Sequence[str],
) -> DataFrame:
    """Add a prediction column by calling ``predict`` in batches with each row's features and its fold's parameters."""
    broadcast_params = rows.sparkSession.sparkContext.broadcast(parameters)

    def predict_batch(folds: pa.Array, vectors: pa.Array) -> pa.Array:
        predictions = np.empty(len(folds))
        matrix = to_matrix(vectors)
        for fold, mask in fold_masks(folds):
            predictions[mask] = predict(matrix[mask], *broadcast_params.value[fold])
        return pa.array(predictions)

    inputs = expr(fold_index(len(parameters))), expr(feature_array(columns))
    # Mark the UDF nondeterministic so the optimiser evaluates it once instead of inlining it into downstream filters.
    return rows.withColumn(
        name, arrow_udf(predict_batch, "double").asNondeterministic()(*inputs)
    )


def with_candidate_predictions(
    rows: DataFrame,
    name: str,
    predict: Callable[..., np.ndarray],
    parameters: Sequence[tuple],
    columns: Sequence[str],
    n_folds: int,
) -> DataFrame:
    """Add predictions like ``with_prediction``, returning one row per input row and ``candidate``.

    ``parameters`` is ordered by candidate, then fold. Rows are exploded after prediction so that their features are
    sent to Python only once.
    """
    broadcast_params = rows.sparkSession.sparkContext.broadcast(
        [parameters[fold::n_folds] for fold in range(n_folds)]
    )
    n_candidates = len(parameters) // n_folds

    def predict_batch(folds: pa.Array, vectors: pa.Array) -> pa.Array:
        predictions = np.empty((len(folds), n_candidates))
        matrix = to_matrix(vectors)
        for fold, mask in fold_masks(folds):
            x = matrix[mask]
            predictions[mask] = np.column_stack(
                [predict(x, *params) for params in broadcast_params.value[fold]]
            )
        return pa.ListArray.from_arrays(
            np.arange(len(folds) + 1) * n_candidates, predictions.ravel()
        )

    inputs = expr(fold_index(n_folds)), expr(feature_array(columns))
    predictions_df = rows.withColumn(
        name, arrow_udf(predict_batch, "array<double>").asNondeterministic()(*inputs)
    )
    return predictions_df.selectExpr(
        f"* EXCEPT ({name})", f"posexplode({name}) AS (candidate, {name})"
    )


def _pack_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    chunks = (
        Block(
            fold,
            x[mask],
            *(
                batch[name].to_numpy(False)[mask]
                for name in ("label", "held_out", "draw")
            ),
        )
        for batch in batches
        for x in [to_matrix(batch["x"])]
        for fold, mask in fold_masks(batch["fold"])
    )
    return (
        _pack_block(Block(*fields))
        for fields in _concat_by_fold(chunks, _PACK_BUFFER_BYTES, axis=0)
    )


def _concat_by_fold(
    chunks: Iterable[tuple], max_bytes: int, axis: int
) -> Iterator[tuple]:
    """Buffer ``(fold, *arrays)`` chunks and concatenate them by fold each time the buffer reaches ``max_bytes``."""
    for buffer in buffers(
        chunks, lambda chunk: sum(array.nbytes for array in chunk[1:]), max_bytes
    ):
        for fold in sorted({chunk[0] for chunk in buffer}):
            arrays = zip(
                *(chunk[1:] for chunk in buffer if chunk[0] == fold), strict=True
            )
            yield fold, *(np.concatenate(parts, axis) for parts in arrays)


def _repartition_into_blocks(
    rows: DataFrame, block_rows: int, keep_draws: bool
) -> DataFrame:
    def pack_group(group: pa.Table) -> pa.Table:
        order = group["draw"].to_numpy().argsort(kind="stable")
        labels, held_out, draws = (
            group[name].to_numpy()[order] for name in ("label", "held_out", "draw")
        )
        distinct, codes = _dictionary_encode(to_matrix(group["x"]).ravel())
        x = DictionaryEncodedMatrix(
            distinct, codes.reshape(len(order), -1).take(order, axis=0)
        )
        fold = group["number"][0].as_py() // blocks_per_fold
        return pa.Table.from_batches(
            [
                _pack_block(
                    Block(
                        fold, x, labels, held_out, draws if keep_draws else np.empty(0)
                    )
                )
            ]
        )

    fold_sizes = [size for _, size in rows.groupBy("fold").count().collect()]
    blocks_per_fold = math.ceil(max(fold_sizes, default=1) / block_rows)
    bucketed_df = rows.selectExpr(
        "* EXCEPT (fold)",
        f"int(fold * {blocks_per_fold} + floor(draw * {blocks_per_fold})) AS number",
    )
    n_tasks = min(
        choose_task_count(
            rows.sparkSession, sum(fold_sizes), _REPARTITION_ROWS_PER_TASK
        ),
        max(len(fold_sizes), 1) * blocks_per_fold,
    )
    # Rows are several times larger before packing, so each task sorts its input as several smaller partitions.
    n_partitions = n_tasks * math.ceil(
        choose_task_count(rows.sparkSession, sum(fold_sizes)) / n_tasks
    )
    return (
        bucketed_df.repartitionById(n_partitions, "number")
        .groupBy("number")
        .applyInArrow(pack_group, _BLOCK_SCHEMA)
        .coalesce(n_tasks)
    )


def _summarise_folds(
    df: DataFrame, n_partitions: int, digest: BlockAggregator | None
) -> dict[int, FoldSummary]:
    def summarise_partition(batches: Iterator[pa.RecordBatch]) -> Partials:
        for block in _unpack_blocks(batches):
            block_stats = digest and digest.of(
                Block(block.fold, *(values[~block.held_out] for values in block[1:]))
            )
            yield block.fold, (
                np.bincount(block.channels, minlength=CHANNELS),
                block_stats,
            )

    def merge_summaries(a: tuple, b: tuple) -> tuple:
        return a[0] + b[0], digest and digest.merge(a[1], b[1])

    summaries = aggregate_partitions(
        df, summarise_partition, merge_summaries, n_partitions
    )
    if not summaries:
        raise ValueError("There are no rows to train on")
    return {
        fold: FoldSummary(tuple(summaries[fold][0].tolist()), summaries[fold][1])
        for fold in sorted(summaries)
    }


def _dictionary_encode(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    codes, distinct = pd.factorize(values, use_na_sentinel=False)
    return distinct, codes.astype(np.min_scalar_type(len(distinct)))


def _pack_block(block: Block) -> pa.RecordBatch:
    """Serialise a block with dictionary-encoded features, which take a fraction of the space of doubles."""
    x = block.x
    if isinstance(x, np.ndarray):
        x = list(map(_dictionary_encode, x.T))
    elif isinstance(x, DictionaryEncodedMatrix):
        x = vars(x)
    return pa.record_batch({"block": [pickle.dumps(tuple(block._replace(x=x)))]})


def _unpack_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[Block]:
    for block in (
        Block(*pickle.loads(cell.as_buffer()))
        for batch in batches
        for cell in batch["block"]
    ):
        if isinstance(block.x, list):
            features = np.empty((len(block.x), len(block.labels)))
            for values, (distinct, codes) in zip(features, block.x, strict=True):
                distinct.take(codes, out=values, mode="clip")
            block = block._replace(x=features.T)
        elif isinstance(block.x, dict):
            block = block._replace(x=DictionaryEncodedMatrix(**block.x))
        yield block


def row_chunks(n_rows: int, values_per_row: int) -> list[slice]:
    """Split rows into slices sized for the CPU cache, given that each row produces ``values_per_row`` values."""
    chunk_size = max(_CHUNK_VALUES // values_per_row, _MIN_CHUNK_ROWS)
    return [
        slice(start, min(start + chunk_size, n_rows))
        for start in range(0, n_rows, chunk_size)
    ]


def buffers[T](
    items: Iterable[T], size_fn: Callable[[T], int], max_bytes: int = _BUFFER_BYTES
) -> Iterator[list[T]]:
    """Batch items into lists of about ``max_bytes``. The yielded list is cleared and reused on the next iteration."""
    buffer, buffered_bytes = [], 0
    for item in items:
        buffer.append(item)
        buffered_bytes += size_fn(item)
        if buffered_bytes >= max_bytes:
            yield buffer
            buffer.clear()
            buffered_bytes = 0
    if buffer:
        yield buffer


def _sum_buffered_vectors(vectors: _Vectors) -> _Vectors:
    sums = {}
    for key, vector in vectors:
        sums[key] = sums[key] + vector if key in sums else vector
        if len(sums) * vector.nbytes >= _BUFFER_BYTES:
            yield from sums.items()
            sums = {}
    yield from sums.items()


def _encode_sparse_vectors(vectors: _Vectors) -> Iterator[pa.RecordBatch]:
    """Encode vectors as ``_SPARSE_VECTOR_SCHEMA`` rows, omitting zeros as small tree nodes have sparse histograms.

    A bitmap marks the non-zero entries, and counts are downcast to the smallest type that fits their maximum.
    """

    def encode_vector(key: int, vector: np.ndarray) -> dict:
        nonzero_mask = vector != 0
        values = vector.compress(nonzero_mask)
        if values.dtype.kind == "i" and values.min(initial=0) == 0:
            values = values.astype(np.min_scalar_type(values.max(initial=0)))
        metadata = {
            "size": len(vector),
            "filled": np.packbits(nonzero_mask).tobytes(),
            "value_type": values.dtype.str,
        }
        return {"key": key, **metadata, "values": values.tobytes()}

    rows = itertools.starmap(encode_vector, vectors)
    row_batches = buffers(
        rows, lambda row: len(row["filled"]) + len(row["values"]), _PACK_BUFFER_BYTES
    )
    return map(pa.RecordBatch.from_pylist, row_batches)


def _sum_sorted_vectors(batches: Iterator[pa.RecordBatch]) -> _Vectors:
    """Sum consecutive ``_SPARSE_VECTOR_SCHEMA`` rows that share a key."""
    rows = (row for batch in batches for row in batch.to_pylist())
    for (key, size), partials in itertools.groupby(
        rows, lambda row: (row["key"], row["size"])
    ):
        total = np.zeros(size)
        for partial in partials:
            (indices,) = (
                np.unpackbits(np.frombuffer(partial["filled"], np.uint8))
                .view(bool)
                .nonzero()
            )
            np.add.at(
                total,
                indices,
                np.frombuffer(partial["values"], partial["value_type"]).astype(
                    np.float64
                ),
            )
        yield key, total
